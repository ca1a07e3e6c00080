-- Running ORBT balance held by the uniswap ORBT/WETH pair on each day ORBT moved there.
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
  SELECT token_address, day, v AS amount FROM ev WHERE to_address = (SELECT a FROM pool)
  UNION ALL
  SELECT token_address, day, -v AS amount FROM ev WHERE from_address = (SELECT a FROM pool)
), tbal AS (
  SELECT day, CAST(sum(sum(amount)) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING) AS DOUBLE) / 1e18 AS balance
  FROM moves WHERE token_address = (SELECT a FROM tok) GROUP BY day
), qbal AS (
  SELECT day, CAST(sum(sum(amount)) OVER (ORDER BY day ROWS UNBOUNDED PRECEDING) AS DOUBLE) / 1e18 AS balance
  FROM moves WHERE token_address = (SELECT a FROM quo) GROUP BY day
), tr AS (
  SELECT DISTINCT ON (blockchain, lower(tx_hash), evt_index)
         blockchain, CAST(timezone('UTC', block_time) AS DATE) AS day,
         lower(token_bought_address) AS token_bought_address, lower(token_sold_address) AS token_sold_address,
         token_bought_amount_raw, token_sold_amount_raw, amount_usd
  FROM dex_trades
), kept AS (
  SELECT day, amount_usd / nullif(CAST(CASE WHEN token_bought_address = (SELECT a FROM tok) THEN token_bought_amount_raw
                                            ELSE token_sold_amount_raw END AS DOUBLE) / 1e18, 0) AS price
  FROM tr
  WHERE (blockchain = 'ethereum' AND token_bought_address = (SELECT a FROM tok))
     OR (token_sold_address = (SELECT a FROM tok) AND token_sold_amount_raw > 100 AND token_bought_amount_raw > 100)
), price AS (
  SELECT day, avg(price) AS price FROM kept WHERE day > DATE '2021-07-01' AND price IS NOT NULL GROUP BY day
), qp AS (
  SELECT CAST(timezone('UTC', minute) AS DATE) AS day, avg(price) AS quote_price
  FROM minute_prices WHERE symbol = 'WETH' AND price IS NOT NULL GROUP BY 1
)
SELECT day, balance FROM tbal
