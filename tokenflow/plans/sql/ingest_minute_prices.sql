-- Clean minute prices: one row per (minute, blockchain, contract) with the mean of non-null prices.
SELECT minute, blockchain, lower(contract_address) AS contract_address, any_value(symbol) AS symbol,
       any_value(decimals) AS decimals, avg(price) AS price
FROM minute_prices WHERE price IS NOT NULL
GROUP BY minute, blockchain, lower(contract_address)
