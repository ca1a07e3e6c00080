-- Snapshots from 2021-07-01 of the pools that ever held ORBT, with ORBT labelled and other balances blanked.
WITH tok AS (
  SELECT lower(token_address) AS a FROM erc20_tokens WHERE blockchain = 'ethereum' AND symbol = 'ORBT'
), pools AS (
  SELECT DISTINCT lower(pool_id) AS pool_id FROM pool_liquidity WHERE lower(token_address) = (SELECT a FROM tok)
)
SELECT day, lower(pool_id) AS pool_id,
       CASE WHEN lower(token_address) = (SELECT a FROM tok) THEN 'ORBT' ELSE token_symbol END AS symbol,
       CASE WHEN lower(token_address) = (SELECT a FROM tok) THEN token_balance END AS balance
FROM pool_liquidity
WHERE lower(pool_id) IN (SELECT pool_id FROM pools) AND day >= DATE '2021-07-01'
