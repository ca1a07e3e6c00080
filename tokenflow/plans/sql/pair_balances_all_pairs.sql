-- Exact running balance of each registered pair's token0 and token1 held at the pair address.
WITH ev AS (
  SELECT DISTINCT ON (lower(tx_hash), log_index)
         CAST(timezone('UTC', block_time) AS DATE) AS day, lower(token_address) AS token_address,
         lower(from_address) AS from_address, lower(to_address) AS to_address, CAST(value AS BIGNUM) AS v
  FROM token_transfers
  WHERE regexp_full_match(value, '[0-9]+')
), legs AS (
  SELECT day, token_address, to_address AS address, v AS amount FROM ev
  UNION ALL
  SELECT day, token_address, from_address AS address, -v AS amount FROM ev
), assets AS (
  SELECT DISTINCT lower(pair_address) AS pair_address, lower(token0) AS token_address FROM pair_created
  UNION
  SELECT DISTINCT lower(pair_address), lower(token1) FROM pair_created
), daily AS (
  SELECT a.pair_address, a.token_address, l.day, sum(l.amount) AS amount
  FROM legs l JOIN assets a ON l.address = a.pair_address AND l.token_address = a.token_address
  GROUP BY 1, 2, 3
)
SELECT pair_address, token_address, day,
       CAST(sum(amount) OVER (PARTITION BY pair_address, token_address ORDER BY day) AS VARCHAR) AS balance_raw
FROM daily
