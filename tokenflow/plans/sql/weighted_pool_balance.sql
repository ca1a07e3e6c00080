-- Gap-filled daily balance per (pool, symbol) in the pools holding ORBT, oldest first.
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), pools AS (
  SELECT DISTINCT lower(pool_id) AS pool_id FROM pool_liquidity WHERE lower(token_address) = (SELECT a FROM tok)
), labelled AS (
  SELECT day, lower(pool_id) AS pool_id,
         CASE WHEN lower(token_address) = (SELECT a FROM tok) THEN 'ORBT' ELSE token_symbol END AS symbol,
         CASE WHEN lower(token_address) = (SELECT a FROM tok) THEN token_balance END AS balance
  FROM pool_liquidity
  WHERE lower(pool_id) IN (SELECT pool_id FROM pools) AND day >= DATE '2021-07-01'
), daily AS (
  SELECT day, pool_id, symbol, max(balance) AS balance FROM labelled GROUP BY day, pool_id, symbol
), iv AS (
  SELECT *, lead(day, 1, DATE '2024-01-01') OVER (PARTITION BY pool_id, symbol ORDER BY day) AS next_day FROM daily
), cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-07-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)
)
SELECT cal.day, iv.pool_id, iv.symbol, iv.balance
FROM iv JOIN cal ON iv.day <= cal.day AND cal.day < iv.next_day
ORDER BY cal.day
