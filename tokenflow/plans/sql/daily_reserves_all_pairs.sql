-- Each registered pair's last raw reserves and number of distinct updates per day.
WITH sy AS (
  SELECT DISTINCT ON (lower(tx_hash), log_index) lower(pair_address) AS pair_address, block_number, log_index,
         reserve0, reserve1, CAST(timezone('UTC', block_time) AS DATE) AS day
  FROM pair_syncs
  WHERE lower(pair_address) IN (SELECT lower(pair_address) FROM pair_created)
)
SELECT pair_address, day, arg_max(reserve0, (block_number, log_index)) AS reserve0,
       arg_max(reserve1, (block_number, log_index)) AS reserve1, CAST(count(*) AS BIGINT) AS updates
FROM sy GROUP BY pair_address, day
