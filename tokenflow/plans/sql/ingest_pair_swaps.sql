-- Clean swap events of registered pairs, one per (tx_hash, log_index), hex lower-cased.
SELECT DISTINCT ON (lower(tx_hash), log_index)
       lower(pair_address) AS pair_address, venue, lower(tx_hash) AS tx_hash, log_index, block_number, block_time,
       lower(sender) AS sender, lower(to_address) AS to_address, amount0_in, amount1_in, amount0_out, amount1_out
FROM pair_swaps
WHERE lower(pair_address) IN (SELECT lower(pair_address) FROM pair_created)
