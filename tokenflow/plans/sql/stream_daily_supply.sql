-- Daily minted, burned and cumulative supply of the studied token.
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), ev AS (
  SELECT DISTINCT ON (lower(tx_hash), log_index)
         CAST(timezone('UTC', block_time) AS DATE) AS day,
         lower(from_address) AS from_address, lower(to_address) AS to_address, CAST(value AS HUGEINT) AS v
  FROM token_transfers
  WHERE lower(token_address) = (SELECT a FROM tok) AND regexp_full_match(value, '[0-9]+')
), daily AS (
  SELECT day,
         sum(CASE WHEN from_address = '0x0000000000000000000000000000000000000000' THEN v ELSE 0 END) AS minted,
         sum(CASE WHEN to_address = '0x0000000000000000000000000000000000000000' THEN v ELSE 0 END) AS burned
  FROM ev
  WHERE from_address = '0x0000000000000000000000000000000000000000'
     OR to_address = '0x0000000000000000000000000000000000000000'
  GROUP BY day
)
SELECT day, CAST(minted AS DOUBLE) / 1e18 AS minted, CAST(burned AS DOUBLE) / 1e18 AS burned,
       CAST(sum(minted - burned) OVER (ORDER BY day) AS DOUBLE) / 1e18 AS supply
FROM daily
