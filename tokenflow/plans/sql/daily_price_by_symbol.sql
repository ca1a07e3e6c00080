-- Daily mean of non-null minute prices per symbol.
SELECT CAST(timezone('UTC', minute) AS DATE) AS day, symbol, avg(price) AS price
FROM minute_prices WHERE price IS NOT NULL
GROUP BY 1, 2
