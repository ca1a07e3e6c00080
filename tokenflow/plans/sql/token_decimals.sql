-- Decimals of the studied token (symbol ORBT on ethereum).
SELECT decimals
FROM erc20_tokens
WHERE blockchain = 'ethereum'
  AND lower(token_address) = (SELECT lower(token_address) FROM erc20_tokens
                              WHERE blockchain = 'ethereum' AND symbol = 'ORBT')
