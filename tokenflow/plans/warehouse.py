"""Clean event tables that the reports can read instead of the raw deliveries.

Raw deliveries carry mixed-case addresses and repeated rows, so every report
over them must lower-case (which Parquet cannot filter on) and de-duplicate
(a shuffle).  Ingesting once into clean tables -- lower-case, one row per
event, partitioned by day -- lets a daily report push its address filter
into the Parquet scan and skip the de-duplication shuffle:
``Study(spark, data_dir, clean_dir=...)``.

Minute prices and pool snapshots stay raw: the reports count repeated price
rows and keep repeated snapshots, as defined.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tokenflow.sources import ingest
from tokenflow.sources.tables import read_table

CLEAN_TABLES = ("token_transfers", "pair_swaps", "pair_syncs", "dex_trades")


def build_clean_tables(spark: SparkSession, data_dir: str, clean_dir: str) -> dict[str, str]:
    """Ingest the event tables of ``data_dir`` into ``clean_dir``; return their paths."""
    raw = {name: read_table(spark, data_dir, name)
           for name in CLEAN_TABLES + ("pair_created",)}
    results = {
        "token_transfers": (ingest.clean_token_transfers(raw["token_transfers"]), "day"),
        "pair_swaps": (ingest.clean_pair_swaps(raw["pair_swaps"], raw["pair_created"]), "day"),
        "pair_syncs": (ingest.clean_pair_syncs(raw["pair_syncs"], raw["pair_created"]), "day"),
        "dex_trades": (ingest.clean_dex_trades(raw["dex_trades"]), "block_date"),
    }
    paths = {}
    for name, (result, partition) in results.items():
        path = f"{clean_dir.rstrip('/')}/{name}"
        ingest.write_partitioned(result.clean, path, partition)
        result.quarantine.write.mode("overwrite").parquet(f"{clean_dir.rstrip('/')}/quarantine/{name}")
        paths[name] = path
    return paths
