-- Scaled daily sum burned (sent to the zero address) of the studied token, negative.
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), ev AS (
  SELECT DISTINCT ON (lower(tx_hash), log_index)
         CAST(timezone('UTC', block_time) AS DATE) AS day,
         lower(to_address) AS to_address, CAST(value AS HUGEINT) AS v
  FROM token_transfers
  WHERE lower(token_address) = (SELECT a FROM tok) AND regexp_full_match(value, '[0-9]+')
)
SELECT day, CAST(-sum(v) AS DOUBLE) / 1e18 AS amount
FROM ev WHERE to_address = '0x0000000000000000000000000000000000000000'
GROUP BY day
