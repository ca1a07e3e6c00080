-- Daily ORBT balance in the uniswap and sushiswap ORBT/WETH pairs (rebuilt from transfers, carried over
-- quiet days) and in every weighted pool holding it (latest snapshot carried forward), from 2021-06-01,
-- valued at the latest known ORBT trade price.
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), quo AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'WETH'
), pairs AS (
  SELECT venue, lower(pair_address) AS a FROM pair_created
  WHERE venue IN ('uniswap', 'sushiswap') AND lower(token0) = (SELECT a FROM quo) AND lower(token1) = (SELECT a FROM tok)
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
  SELECT address, day, sum(amount) AS amount FROM legs
  WHERE address IN (SELECT a FROM pairs) GROUP BY address, day
), iv AS (
  SELECT address, day, sum(amount) OVER (PARTITION BY address ORDER BY day) AS balance,
         lead(day, 1, DATE '2024-01-01') OVER (PARTITION BY address ORDER BY day) AS next_day
  FROM flows
), cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-06-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)
), pair_rows AS (
  SELECT cal.day, p.venue, iv.address AS holder, CAST(iv.balance AS DOUBLE) / 1e18 AS token_balance
  FROM iv JOIN cal ON iv.day <= cal.day AND cal.day < iv.next_day JOIN pairs p ON p.a = iv.address
), snaps AS (
  SELECT lower(pool_id) AS pool_id, day, max(token_balance) AS balance FROM pool_liquidity
  WHERE lower(token_address) = (SELECT a FROM tok) GROUP BY 1, 2
), siv AS (
  SELECT pool_id, day, balance,
         lead(day, 1, DATE '2024-01-01') OVER (PARTITION BY pool_id ORDER BY day) AS next_day
  FROM snaps
), pool_rows AS (
  SELECT cal.day, 'weighted' AS venue, siv.pool_id AS holder, siv.balance AS token_balance
  FROM siv JOIN cal ON siv.day <= cal.day AND cal.day < siv.next_day
), tr AS (
  SELECT DISTINCT ON (blockchain, lower(tx_hash), evt_index)
         blockchain, CAST(timezone('UTC', block_time) AS DATE) AS day,
         lower(token_bought_address) AS token_bought_address, lower(token_sold_address) AS token_sold_address,
         token_bought_amount_raw, token_sold_amount_raw, amount_usd
  FROM dex_trades
), kept AS (
  SELECT day, amount_usd / nullif(CAST(CASE WHEN token_bought_address = (SELECT a FROM tok) THEN token_bought_amount_raw
                                            ELSE token_sold_amount_raw END AS DOUBLE) / 1e18, 0) AS price
  FROM tr
  WHERE (blockchain = 'ethereum' AND token_bought_address = (SELECT a FROM tok))
     OR (token_sold_address = (SELECT a FROM tok) AND token_sold_amount_raw > 100 AND token_bought_amount_raw > 100)
), tp AS (
  SELECT day, avg(price) AS price FROM kept WHERE day > DATE '2021-07-01' AND price IS NOT NULL GROUP BY day
), priced AS (
  SELECT r.day, r.venue, r.holder, r.token_balance,
         (SELECT p.price FROM tp p WHERE p.day <= r.day ORDER BY p.day DESC LIMIT 1) AS token_price
  FROM (SELECT * FROM pair_rows UNION ALL SELECT * FROM pool_rows) r
)
SELECT day, venue, holder, token_balance, token_price, token_balance * token_price AS value_usd
FROM priced
