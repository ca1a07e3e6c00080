-- Daily WETH volume (in plus out on side 0) of the uniswap ORBT/WETH pair and its USD value.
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
), vol AS (
  SELECT CAST(timezone('UTC', block_time) AS DATE) AS day,
         CAST(sum(amount0_in + amount0_out) AS DOUBLE) / 1e18 AS quote_volume
  FROM sw GROUP BY 1
), qp AS (
  SELECT CAST(timezone('UTC', minute) AS DATE) AS day, avg(price) AS quote_price
  FROM minute_prices WHERE symbol = 'WETH' AND price IS NOT NULL GROUP BY 1
)
SELECT vol.day, vol.quote_volume, vol.quote_volume * qp.quote_price AS volume_usd
FROM vol LEFT JOIN qp ON vol.day = qp.day
