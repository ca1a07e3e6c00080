-- Daily mean trade price of every token maintained from the trade stream: equal to a full recompute.
WITH tr AS (
  SELECT DISTINCT ON (blockchain, lower(tx_hash), evt_index)
         blockchain, CAST(timezone('UTC', block_time) AS DATE) AS day,
         lower(token_bought_address) AS tb, lower(token_sold_address) AS ts,
         token_bought_amount_raw AS rb, token_sold_amount_raw AS rs, amount_usd
  FROM dex_trades
), meta AS (
  SELECT DISTINCT lower(token_address) AS token_address, decimals
  FROM erc20_tokens WHERE blockchain = 'ethereum' AND decimals IS NOT NULL
), legs AS (
  SELECT day, tb AS token_address, rb AS raw, amount_usd FROM tr WHERE blockchain = 'ethereum'
  UNION ALL
  SELECT day, ts AS token_address, rs AS raw, amount_usd FROM tr WHERE rb > 100 AND rs > 100
), priced AS (
  SELECT l.token_address, l.day,
         l.amount_usd / nullif(CAST(l.raw AS DOUBLE) / pow(10, m.decimals), 0) AS price
  FROM legs l JOIN meta m ON l.token_address = m.token_address
)
SELECT token_address, day, avg(price) AS price FROM priced WHERE price IS NOT NULL GROUP BY 1, 2
