-- Daily mean unit price of the studied token over priceable trades after 2021-07-01.
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), tr AS (
  SELECT DISTINCT ON (blockchain, lower(tx_hash), evt_index)
         blockchain, lower(tx_hash) AS tx_hash, evt_index, block_time,
         CAST(timezone('UTC', block_time) AS DATE) AS day,
         lower(token_bought_address) AS token_bought_address, lower(token_sold_address) AS token_sold_address,
         token_bought_amount_raw, token_sold_amount_raw, amount_usd
  FROM dex_trades
), kept AS (
  SELECT * FROM tr
  WHERE (blockchain = 'ethereum' AND token_bought_address = (SELECT a FROM tok))
     OR (token_sold_address = (SELECT a FROM tok) AND token_sold_amount_raw > 100 AND token_bought_amount_raw > 100)
), strict AS (
  SELECT * FROM tr
  WHERE blockchain = 'ethereum'
    AND (token_bought_address = (SELECT a FROM tok) OR token_sold_address = (SELECT a FROM tok))
    AND token_sold_amount_raw > 100 AND token_bought_amount_raw > 100
), unit AS (
  SELECT blockchain, tx_hash, evt_index, day,
         amount_usd / nullif(CAST(CASE WHEN token_bought_address = (SELECT a FROM tok) THEN token_bought_amount_raw
                                       ELSE token_sold_amount_raw END AS DOUBLE) / 1e18, 0) AS price
  FROM tr WHERE token_bought_address = (SELECT a FROM tok) OR token_sold_address = (SELECT a FROM tok)
), kept_unit AS (
  SELECT u.* FROM unit u JOIN kept k USING (blockchain, tx_hash, evt_index)
), strict_unit AS (
  SELECT u.* FROM unit u JOIN strict k USING (blockchain, tx_hash, evt_index)
), price AS (
  SELECT day, avg(price) AS price FROM kept_unit
  WHERE day > DATE '2021-07-01' AND price IS NOT NULL GROUP BY day
)
SELECT day, price FROM price
