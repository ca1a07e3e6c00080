-- Exact all-history balance of every (token, address), as digit strings.
WITH ev AS (
  SELECT DISTINCT ON (lower(tx_hash), log_index)
         lower(token_address) AS token_address, lower(from_address) AS from_address,
         lower(to_address) AS to_address, CAST(value AS BIGNUM) AS v
  FROM token_transfers
  WHERE regexp_full_match(value, '[0-9]+')
), legs AS (
  SELECT token_address, to_address AS address, v AS amount FROM ev
  UNION ALL
  SELECT token_address, from_address AS address, -v AS amount FROM ev
)
SELECT token_address, address, CAST(sum(amount) AS VARCHAR) AS balance FROM legs GROUP BY 1, 2
