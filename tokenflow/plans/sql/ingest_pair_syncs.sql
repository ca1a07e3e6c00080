-- Clean reserve-update events of registered pairs, one per (tx_hash, log_index), hex lower-cased.
SELECT DISTINCT ON (lower(tx_hash), log_index)
       lower(pair_address) AS pair_address, venue, lower(tx_hash) AS tx_hash, log_index, block_number, block_time,
       reserve0, reserve1
FROM pair_syncs
WHERE lower(pair_address) IN (SELECT lower(pair_address) FROM pair_created)
