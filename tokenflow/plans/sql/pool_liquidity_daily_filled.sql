-- Uniswap ORBT/WETH pair balances on every calendar day from 2021-06-01, carried over quiet days,
-- with each side valued at the latest known USD price (trade price for ORBT, minute-price mean for WETH).
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), quo AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'WETH'
), pool AS (
  SELECT lower(pair_address) AS a FROM pair_created
  WHERE venue = 'uniswap' AND lower(token0) = (SELECT a FROM quo) AND lower(token1) = (SELECT a FROM tok)
), ev AS (
  SELECT DISTINCT ON (lower(tx_hash), log_index)
         CAST(timezone('UTC', block_time) AS DATE) AS day, lower(token_address) AS token_address,
         lower(from_address) AS from_address, lower(to_address) AS to_address, CAST(value AS HUGEINT) AS v
  FROM token_transfers
  WHERE lower(token_address) IN ((SELECT a FROM tok), (SELECT a FROM quo)) AND regexp_full_match(value, '[0-9]+')
), moves AS (
  SELECT token_address, day, v AS amount FROM ev WHERE to_address = (SELECT a FROM pool)
  UNION ALL
  SELECT token_address, day, -v AS amount FROM ev WHERE from_address = (SELECT a FROM pool)
), flow_days AS (
  SELECT day,
         sum(CASE WHEN token_address = (SELECT a FROM tok) THEN amount ELSE 0 END) AS t_flow,
         sum(CASE WHEN token_address = (SELECT a FROM quo) THEN amount ELSE 0 END) AS q_flow
  FROM moves GROUP BY day
), bal AS (
  SELECT day, sum(t_flow) OVER (ORDER BY day) AS t_bal, sum(q_flow) OVER (ORDER BY day) AS q_bal
  FROM flow_days
), cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-06-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)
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
), tp AS (
  SELECT day, avg(price) AS price FROM kept WHERE day > DATE '2021-07-01' AND price IS NOT NULL GROUP BY day
), qp AS (
  SELECT CAST(timezone('UTC', minute) AS DATE) AS day, avg(price) AS quote_price
  FROM minute_prices WHERE symbol = 'WETH' AND price IS NOT NULL GROUP BY 1
), filled AS (
  SELECT cal.day,
         (SELECT CAST(b.t_bal AS DOUBLE) / 1e18 FROM bal b WHERE b.day <= cal.day ORDER BY b.day DESC LIMIT 1) AS token_balance,
         (SELECT CAST(b.q_bal AS DOUBLE) / 1e18 FROM bal b WHERE b.day <= cal.day ORDER BY b.day DESC LIMIT 1) AS quote_balance,
         (SELECT p.price FROM tp p WHERE p.day <= cal.day ORDER BY p.day DESC LIMIT 1) AS token_price,
         (SELECT q.quote_price FROM qp q WHERE q.day <= cal.day ORDER BY q.day DESC LIMIT 1) AS quote_price
  FROM cal
  WHERE cal.day >= (SELECT min(day) FROM bal)
)
SELECT day, token_balance, quote_balance, token_price, quote_price,
       token_balance * token_price + quote_balance * quote_price AS liquidity
FROM filled
