-- Daily USD value, from 2021-07-01, of every weighted pool whose snapshots hold ORBT: each asset's latest
-- snapshot balance (the larger of a day's repeats) times the latest daily mean minute price of its contract
-- on the pool's chain.
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), holding AS (
  SELECT DISTINCT lower(pool_id) AS pool_id FROM pool_liquidity WHERE lower(token_address) = (SELECT a FROM tok)
), snaps AS (
  SELECT day, blockchain, lower(pool_id) AS pool_id, lower(token_address) AS token_address, max(token_balance) AS balance
  FROM pool_liquidity WHERE lower(pool_id) IN (SELECT pool_id FROM holding)
  GROUP BY 1, 2, 3, 4
), spans AS (
  SELECT *, lead(day, 1, DATE '2024-01-01') OVER (PARTITION BY blockchain, pool_id, token_address ORDER BY day) AS next_day
  FROM snaps
), cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-07-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)
), filled AS (
  SELECT cal.day, s.blockchain, s.pool_id, s.token_address, s.balance
  FROM spans s JOIN cal ON s.day <= cal.day AND cal.day < s.next_day
), daily_prices AS (
  SELECT CAST(timezone('UTC', minute) AS DATE) AS day, blockchain, lower(contract_address) AS token_address,
         avg(price) AS price
  FROM minute_prices WHERE price IS NOT NULL GROUP BY 1, 2, 3
), valued AS (
  SELECT f.day, f.pool_id, f.balance *
         (SELECT p.price FROM daily_prices p
          WHERE p.blockchain = f.blockchain AND p.token_address = f.token_address AND p.day <= f.day
          ORDER BY p.day DESC LIMIT 1) AS value
  FROM filled f
)
SELECT day, pool_id, CAST(count(*) AS BIGINT) AS assets, CAST(count(value) AS BIGINT) AS priced_assets,
       sum(value) AS tvl_usd
FROM valued GROUP BY day, pool_id
