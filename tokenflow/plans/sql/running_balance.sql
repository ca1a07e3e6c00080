-- End-of-day raw balance of each address on each day it moved the studied token.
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
)
SELECT address, day,
       CAST(sum(amount) OVER (PARTITION BY address ORDER BY day) AS DECIMAL(38,0)) AS balance
FROM flows
