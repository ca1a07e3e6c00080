-- Reserves of the uniswap ORBT/WETH pair from ORBT and WETH transfers paired by time and direction.
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), quo AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'WETH'
), pool AS (
  SELECT lower(pair_address) AS a FROM pair_created
  WHERE venue = 'uniswap' AND lower(token0) = (SELECT a FROM quo) AND lower(token1) = (SELECT a FROM tok)
), ev AS (
  SELECT DISTINCT ON (lower(tx_hash), log_index)
         CAST(timezone('UTC', block_time) AS DATE) AS day, block_time, lower(token_address) AS token_address,
         lower(from_address) AS from_address, lower(to_address) AS to_address, CAST(value AS HUGEINT) AS v
  FROM token_transfers
  WHERE lower(token_address) IN ((SELECT a FROM tok), (SELECT a FROM quo)) AND regexp_full_match(value, '[0-9]+')
), moves AS (
  SELECT token_address, block_time, day, 'in' AS dir, v AS amount FROM ev WHERE to_address = (SELECT a FROM pool)
  UNION ALL
  SELECT token_address, block_time, day, 'out' AS dir, -v AS amount FROM ev WHERE from_address = (SELECT a FROM pool)
), pairs AS (
  SELECT DISTINCT t.day, t.amount AS ta, q.amount AS qa
  FROM moves t JOIN moves q ON t.block_time = q.block_time AND t.dir = q.dir
  WHERE t.token_address = (SELECT a FROM tok) AND q.token_address = (SELECT a FROM quo)
), daily AS (
  SELECT day, sum(ta) AS ta, sum(qa) AS qa FROM pairs GROUP BY day
)
SELECT day, CAST(sum(ta) OVER (ORDER BY day) AS DOUBLE) / 1e18 AS token_reserve,
       CAST(sum(qa) OVER (ORDER BY day) AS DOUBLE) / 1e18 AS quote_reserve
FROM daily
