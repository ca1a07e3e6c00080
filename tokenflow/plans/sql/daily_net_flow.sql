-- Exact net amount per (day, address) of the studied token.
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), ev AS (
  SELECT DISTINCT ON (lower(tx_hash), log_index)
         CAST(timezone('UTC', block_time) AS DATE) AS day, lower(token_address) AS token_address,
         lower(from_address) AS from_address, lower(to_address) AS to_address,
         CAST(value AS HUGEINT) AS v
  FROM token_transfers
  WHERE lower(token_address) = (SELECT a FROM tok) AND regexp_full_match(value, '[0-9]+')
), legs AS (
  SELECT day, to_address AS address, token_address, v AS amount FROM ev
  UNION ALL
  SELECT day, from_address AS address, token_address, -v AS amount FROM ev
)
SELECT day, address, token_address, CAST(sum(amount) AS DECIMAL(38,0)) AS amount
FROM legs GROUP BY day, address, token_address
