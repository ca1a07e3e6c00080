"""tokenflow: token-ledger and liquidity-pool analytics on Apache Spark.

The package turns raw, decoded on-chain event tables (token transfers, pair
swaps, reserve updates, DEX trades, minute prices and weighted-pool
snapshots) into daily balances, holder counts, token supply, prices, pool
reserves and total value locked.

Layout:

* ``sources``   -- explicit schemas, readers, cleaning, ingestion and upserts
* ``functions`` -- column-level helpers (UTC days, scaling, exact wide sums)
* ``operators`` -- composable DataFrame operators (ledger, pricing, pools)
* ``plans``     -- the reports and the named jobs that run them on a data folder
* ``streaming`` -- Structured Streaming and incremental refresh jobs
"""

__version__ = "0.1.0"
