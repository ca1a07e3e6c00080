"""Alerts for swaps that are still missing from the curated trades a day later.

Both tables arrive as streams.  One keeps every swap, the other the earliest
delivery of every trade; after each run the swaps whose time is up are held
against the trades.  An alert is written once and stays, even if the trade comes
later.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.sources.cleaning import norm_hex, normalise_trades
from tokenflow.sources.tables import read_stream
from tokenflow.streaming.storage import latest_rows, read_or_none
from tokenflow.streaming.streams import StreamJob, run_available

KEY = ["pair_address", "tx_hash", "log_index"]


@dataclass
class AlertJob:
    """Folders of the swaps, the trades and the alerts raised so far."""

    root: str

    def part(self, name: str) -> StreamJob:
        return StreamJob(f"{self.root.rstrip('/')}/{name}")

    @property
    def alerts(self) -> str:
        return f"{self.root.rstrip('/')}/alerts"


def run_trade_alerts(spark: SparkSession, swaps_source: str, trades_source: str, job: AlertJob, chain: str = "ethereum",
                     hours: int = 24, now: dt.datetime | None = None, max_files: int | None = None) -> None:
    """Read what both streams have delivered and raise the alerts that are due.

    A swap is due ``hours`` after its block.  While deliveries go on, pass the
    time up to which both tables are complete as ``now``; without it every swap
    read counts as due.
    """
    swaps = read_stream(spark, swaps_source, "pair_swaps", max_files).select(
        norm_hex("pair_address").alias("pair_address"), norm_hex("tx_hash").alias("tx_hash"), "log_index", "block_time")
    run_available(spark, swaps.dropDuplicates(["tx_hash", "log_index"]), job.part("swaps"), mode="append")
    trades = (normalise_trades(read_stream(spark, trades_source, "dex_trades", max_files)).where(F.col("blockchain") == chain)
              .groupBy(F.col("project_contract_address").alias("pair_address"), "tx_hash", F.col("evt_index").alias("log_index"))
              .agg(F.min("loaded_at").alias("loaded_at")))
    run_available(spark, trades, job.part("trades"))

    limit = F.col("block_time") + F.make_dt_interval(hours=F.lit(hours))
    due = spark.read.parquet(job.part("swaps").changelog).drop("epoch")
    if now is not None:
        due = due.where(limit < F.lit(now))
    arrived = latest_rows(spark, job.part("trades").changelog, KEY)
    late = due.join(arrived, KEY, "left").where(F.col("loaded_at").isNull() | (F.col("loaded_at") > limit)).select(*KEY, "block_time")
    raised = read_or_none(spark, job.alerts)
    if raised is not None:
        late = late.join(raised.select(*KEY), KEY, "left_anti")
    late.write.mode("append").parquet(job.alerts)


def trade_alerts(spark: SparkSession, job: AlertJob) -> DataFrame:
    """Every alert raised so far: pair_address, tx_hash, log_index, block_time."""
    return spark.read.parquet(job.alerts)
