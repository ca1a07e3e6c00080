-- Pair TVL report of the sushiswap ORBT/WETH pair, one row per reserve update, newest first.
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), quo AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'WETH'
), pair AS (
  SELECT lower(pair_address) AS a FROM pair_created
  WHERE venue = 'sushiswap' AND lower(token0) = (SELECT a FROM quo) AND lower(token1) = (SELECT a FROM tok)
), sw AS (
  SELECT DISTINCT ON (lower(tx_hash), log_index) *
  FROM pair_swaps WHERE lower(pair_address) = (SELECT a FROM pair)
), ratios AS (
  SELECT CAST(timezone('UTC', block_time) AS DATE) AS day,
         abs(CAST(amount0_out AS DOUBLE) / CAST(amount1_in AS DOUBLE)) AS ratio
  FROM sw WHERE amount1_in <> 0
  UNION
  SELECT CAST(timezone('UTC', block_time) AS DATE) AS day,
         abs(CAST(amount0_in AS DOUBLE) / CAST(amount1_out AS DOUBLE)) AS ratio
  FROM sw WHERE amount1_out <> 0
), ratio AS (
  SELECT day, avg(ratio) AS ratio FROM ratios GROUP BY day
), qp AS (
  SELECT CAST(timezone('UTC', minute) AS DATE) AS day, avg(price) AS quote_price
  FROM minute_prices WHERE symbol = 'WETH' AND price IS NOT NULL GROUP BY 1
), tp AS (
  SELECT r.day, r.ratio * qp.quote_price AS token_price FROM ratio r LEFT JOIN qp ON r.day = qp.day
), sy AS (
  SELECT DISTINCT ON (lower(tx_hash), log_index) *, CAST(timezone('UTC', block_time) AS DATE) AS day
  FROM pair_syncs
  WHERE lower(pair_address) = (SELECT a FROM pair) AND block_time > TIMESTAMPTZ '2021-12-16 00:00:00+00'
), last AS (
  SELECT day, arg_max(reserve0, (block_number, log_index)) AS r0, arg_max(reserve1, (block_number, log_index)) AS r1
  FROM sy GROUP BY day
), res AS (
  SELECT sy.day, CAST(last.r0 AS DOUBLE) / 1e18 AS quote_reserve, CAST(last.r1 AS DOUBLE) / 1e18 AS token_reserve
  FROM sy JOIN last ON sy.day = last.day
)
SELECT res.day, tp.token_price, res.token_reserve, res.token_reserve * tp.token_price AS token_liquidity,
       qp.quote_price, res.quote_reserve, res.quote_reserve * qp.quote_price AS quote_liquidity,
       res.token_reserve * tp.token_price + res.quote_reserve * qp.quote_price AS tvl
FROM res JOIN tp ON tp.day = res.day LEFT JOIN qp ON qp.day = res.day
ORDER BY res.day DESC
