-- Daily token USD price: mean swap ratio times the WETH price of the day.
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), quo AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'WETH'
), pair AS (
  SELECT lower(pair_address) AS a FROM pair_created
  WHERE venue = 'uniswap' AND lower(token0) = (SELECT a FROM quo) AND lower(token1) = (SELECT a FROM tok)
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
)
SELECT day, token_price FROM tp
