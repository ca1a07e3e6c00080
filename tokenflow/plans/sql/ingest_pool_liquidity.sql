-- Clean weighted-pool snapshots: lower-case ids, exact repeats removed.
SELECT DISTINCT day, blockchain, lower(pool_id) AS pool_id, lower(token_address) AS token_address,
       token_symbol, token_balance
FROM pool_liquidity
