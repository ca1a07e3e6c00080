-- On each calendar day: addresses whose flows up to that day add up to more than
-- zero, and the supply, which is what the zero address has given out by then.
WITH moves AS (
  SELECT day, unnest([struct_pack(address := receiver, amount := units),
                      struct_pack(address := sender, amount := -units)], recursive := true)
  FROM (SELECT DISTINCT lower(tx_hash), log_index, CAST(timezone('UTC', block_time) AS DATE) AS day,
               lower(to_address) AS receiver, lower(from_address) AS sender, CAST(value AS HUGEINT) AS units
        FROM token_transfers JOIN erc20_tokens t ON lower(token_transfers.token_address) = lower(t.token_address)
        WHERE t.symbol = 'ORBT' AND t.blockchain = 'ethereum' AND regexp_full_match(value, '[0-9]+'))
), balances AS (
  SELECT CAST(calendar.day AS DATE) AS day, address, sum(amount) AS balance
  FROM range(DATE '2021-06-01', DATE '2024-01-01', INTERVAL 1 DAY) calendar(day)
  JOIN moves ON moves.day <= calendar.day
  GROUP BY ALL
)
SELECT day, count(*) FILTER (balance > 0) AS holders,
       CAST(-coalesce(sum(balance) FILTER (address = '0x' || repeat('0', 40)), 0) AS DOUBLE) / 1e18 AS supply
FROM balances GROUP BY day HAVING holders > 0 ORDER BY day DESC
