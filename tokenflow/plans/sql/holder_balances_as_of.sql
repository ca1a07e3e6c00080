-- Holders of the studied token and their scaled balances at the end of 2023-12-31.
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
  SELECT to_address AS address, v AS amount FROM ev WHERE day <= DATE '2023-12-31'
  UNION ALL
  SELECT from_address AS address, -v AS amount FROM ev WHERE day <= DATE '2023-12-31'
)
SELECT address, CAST(sum(amount) AS DOUBLE) / 1e18 AS balance
FROM legs GROUP BY address HAVING sum(amount) > 0
