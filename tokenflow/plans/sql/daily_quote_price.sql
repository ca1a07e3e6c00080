-- Plain daily mean of non-null minute prices of symbol WETH, every row counted.
SELECT CAST(timezone('UTC', minute) AS DATE) AS day, avg(price) AS quote_price
FROM minute_prices WHERE symbol = 'WETH' AND price IS NOT NULL
GROUP BY 1
