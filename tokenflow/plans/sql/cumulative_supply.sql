-- Running supply (minted less burned) on every calendar day and every mint or burn day.
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), ev AS (
  SELECT DISTINCT ON (lower(tx_hash), log_index)
         CAST(timezone('UTC', block_time) AS DATE) AS day,
         lower(from_address) AS from_address, lower(to_address) AS to_address,
         CAST(value AS HUGEINT) AS v
  FROM token_transfers
  WHERE lower(token_address) = (SELECT a FROM tok) AND regexp_full_match(value, '[0-9]+')
), tx AS (
  SELECT day, v AS s FROM ev WHERE from_address = '0x0000000000000000000000000000000000000000'
  UNION ALL
  SELECT day, -v AS s FROM ev WHERE to_address = '0x0000000000000000000000000000000000000000'
  UNION ALL
  SELECT CAST(d AS DATE) AS day, 0 AS s
  FROM range(DATE '2021-06-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)
)
SELECT day, CAST(sum(sum(s)) OVER (ORDER BY day) AS DOUBLE) / 1e18 AS supply
FROM tx GROUP BY day
