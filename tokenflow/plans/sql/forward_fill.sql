-- Each address's raw balance on every calendar day from 2021-06-01 to 2023-12-31
-- within its validity interval, written as a range join against a calendar.
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), ev AS (
  SELECT DISTINCT ON (lower(tx_hash), log_index)
         CAST(timezone('UTC', block_time) AS DATE) AS day,
         lower(from_address) AS from_address, lower(to_address) AS to_address,
         CAST(value AS HUGEINT) AS v
  FROM token_transfers
  WHERE lower(token_address) = (SELECT a FROM tok) AND regexp_full_match(value, '[0-9]+')
), legs AS (
  SELECT day, to_address AS address, v AS amount FROM ev
  UNION ALL
  SELECT day, from_address AS address, -v AS amount FROM ev
), flows AS (
  SELECT address, day, sum(amount) AS amount FROM legs GROUP BY address, day
), iv AS (
  SELECT address, day, sum(amount) OVER (PARTITION BY address ORDER BY day) AS balance,
         lead(day, 1, DATE '2024-01-01') OVER (PARTITION BY address ORDER BY day) AS next_day
  FROM flows
), cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-06-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)
)
SELECT iv.address, cal.day, CAST(iv.balance AS DECIMAL(38,0)) AS balance
FROM iv JOIN cal ON iv.day <= cal.day AND cal.day < iv.next_day
