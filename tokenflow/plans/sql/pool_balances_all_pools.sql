-- Gap-filled daily balance of every (pool, token) from 2021-01-01 to 2023-12-31.
WITH daily AS (
  SELECT day, lower(pool_id) AS pool_id, lower(token_address) AS token_address, max(token_balance) AS balance
  FROM pool_liquidity GROUP BY 1, 2, 3
), iv AS (
  SELECT *, lead(day, 1, DATE '2024-01-01') OVER (PARTITION BY pool_id, token_address ORDER BY day) AS next_day
  FROM daily
), cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)
)
SELECT cal.day, iv.pool_id, iv.token_address, iv.balance
FROM iv JOIN cal ON iv.day <= cal.day AND cal.day < iv.next_day
