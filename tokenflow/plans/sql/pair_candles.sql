-- Hourly candles of every pair: prices are token0 per token1, volumes are net amounts.
WITH swaps AS (
  SELECT DISTINCT ON (lower(tx_hash), log_index) lower(pair_address) AS pair_address, lower(tx_hash) AS tx,
         log_index, block_number, date_trunc('hour', timezone('UTC', block_time)) AS hour,
         CAST(abs(amount0_in - amount0_out) AS DOUBLE) AS raw0, CAST(abs(amount1_in - amount1_out) AS DOUBLE) AS raw1
  FROM pair_swaps WHERE amount0_in <> amount0_out AND amount1_in <> amount1_out
), places AS (
  SELECT lower(token_address) AS token, any_value(decimals) AS decimals
  FROM erc20_tokens WHERE blockchain = 'ethereum' GROUP BY 1
), sized AS (
  SELECT s.*, raw0 / pow(10, a.decimals) AS net0, raw1 / pow(10, b.decimals) AS net1
  FROM swaps s JOIN pair_created p ON lower(p.pair_address) = s.pair_address
  LEFT JOIN places a ON a.token = lower(p.token0) LEFT JOIN places b ON b.token = lower(p.token1)
)
SELECT pair_address, hour, first(net0 / net1 ORDER BY block_number, log_index, tx) AS open,
       max(net0 / net1) AS high, min(net0 / net1) AS low,
       last(net0 / net1 ORDER BY block_number, log_index, tx) AS close,
       sum(net0) AS volume0, sum(net1) AS volume1, count(*) AS swaps
FROM sized GROUP BY pair_address, hour
