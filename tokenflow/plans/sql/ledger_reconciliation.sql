-- Per calendar day: exact supply against the summed balances of non-zero addresses.
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), ev AS (
  SELECT DISTINCT ON (lower(tx_hash), log_index)
         CAST(timezone('UTC', block_time) AS DATE) AS day,
         lower(from_address) AS from_address, lower(to_address) AS to_address,
         CAST(value AS HUGEINT) AS v
  FROM token_transfers
  WHERE lower(token_address) = (SELECT a FROM tok) AND regexp_full_match(value, '[0-9]+')
), cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-06-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)
), supply AS (
  SELECT cal.day,
         coalesce(sum(CASE WHEN ev.from_address = '0x0000000000000000000000000000000000000000' THEN ev.v ELSE 0 END)
                - sum(CASE WHEN ev.to_address = '0x0000000000000000000000000000000000000000' THEN ev.v ELSE 0 END), 0) AS s
  FROM cal LEFT JOIN ev ON ev.day <= cal.day GROUP BY cal.day
), legs AS (
  SELECT day, to_address AS address, v AS amount FROM ev
  UNION ALL
  SELECT day, from_address AS address, -v AS amount FROM ev
), held AS (
  SELECT cal.day, coalesce(sum(legs.amount), 0) AS h
  FROM cal LEFT JOIN legs ON legs.day <= cal.day
       AND legs.address <> '0x0000000000000000000000000000000000000000'
  GROUP BY cal.day
)
SELECT supply.day, CAST(s AS VARCHAR) AS supply_raw, CAST(h AS VARCHAR) AS balance_sum_raw, s = h AS matches
FROM supply JOIN held ON supply.day = held.day
