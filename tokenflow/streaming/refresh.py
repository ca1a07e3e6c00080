"""Incremental refresh of the supply and holders report as transfers land.

Each run reads only the deliveries of its ``loaded_at`` window and keeps
three pieces of state under the job folder:

* ``events``: the studied token's transfer events seen so far, partitioned by
  run and month, used to drop redelivered events (an anti-join that reads only
  the months the new events fall in);
* ``flows``: exact net flow per (address, day) -- the per-address balance
  state -- and ``changes``: exact minted-minus-burned per day;
* ``report``: the report table.

A run rewrites only report days from the earliest day its new events touch;
earlier days are copied from the previous report version.  Every run writes
new, run-numbered versions and is recorded in the progress log last, so a run
stopped midway is simply repeated: its partial folders are overwritten and the
result is the same as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.amounts import RAW_TYPE
from tokenflow.operators import ledger
from tokenflow.sources import cleaning
from tokenflow.streaming import storage
from tokenflow.streaming.batches import delivered_rows, in_batch


class SupplyHoldersRefresh:
    """State and runs of the incremental supply and holders report for one token."""

    def __init__(self, spark: SparkSession, root: str, token: str, start: str | dt.date,
                 as_of: str | dt.date, decimals: int = 18):
        self.spark = spark
        self.root = root.rstrip("/")
        self.token = token.lower()
        self.start, self.as_of, self.decimals = start, as_of, decimals

    def _path(self, kind: str, run: int | None = None) -> str:
        return f"{self.root}/{kind}" + ("" if run is None else f"/v={run}")

    def committed(self) -> dict[int, object]:
        return storage.committed_runs(self.spark, self._path("progress"))

    def report(self) -> DataFrame | None:
        done = self.committed()
        if not done:
            return None
        return self.spark.read.parquet(self._path("report", max(done))).orderBy(F.desc("day"))

    def run_once(self, run: int, deliveries: DataFrame, cutoff, rows: int | None = None) -> None:
        """Apply one window of deliveries; safe to repeat after a stop."""
        rows = deliveries.count() if rows is None else rows
        spark = self.spark
        previous = max((r for r in self.committed() if r < run), default=None)
        new = (cleaning.transfer_events(deliveries, token=self.token)
               .withColumn("month", F.trunc("day", "month")))
        seen = storage.read_or_none(spark, self._path("events"))
        if seen is not None:
            months = [r["month"] for r in new.select("month").distinct().collect()]
            seen = seen.where((F.col("run") < run) & F.col("month").isin(months))
            new = new.join(seen.select("tx_hash", "log_index"), ["tx_hash", "log_index"], "left_anti")
        (new.repartitionByRange("month", "tx_hash").write.mode("overwrite").partitionBy("month")
         .parquet(f"{self._path('events')}/run={run}"))
        fresh = spark.read.schema(new.schema).parquet(f"{self._path('events')}/run={run}")
        first_day = fresh.agg(F.min("day")).first()[0]

        flows = ledger.daily_net_flow(ledger.signed_legs(fresh, self.token)).select(
            "address", "day", "amount")
        changes = ledger.daily_supply_change(fresh, self.token)
        if previous is not None:
            flows = flows.unionByName(spark.read.parquet(self._path("flows", previous)))
            changes = changes.unionByName(spark.read.parquet(self._path("changes", previous)))
        (flows.groupBy("address", "day").agg(F.sum("amount").cast(RAW_TYPE).alias("amount"))
         .write.mode("overwrite").parquet(self._path("flows", run)))
        (changes.groupBy("day").agg(F.sum("change").cast(RAW_TYPE).alias("change"))
         .write.mode("overwrite").parquet(self._path("changes", run)))

        old = None if previous is None else spark.read.parquet(self._path("report", previous))
        if first_day is None and old is not None:
            report = old
        else:
            recomputed = ledger.holders_and_supply_from_flows(
                spark.read.parquet(self._path("flows", run)),
                spark.read.parquet(self._path("changes", run)),
                self.start, self.as_of, self.decimals)
            if old is not None:
                report = (old.where(F.col("day") < F.lit(first_day))
                          .unionByName(recomputed.where(F.col("day") >= F.lit(first_day))))
            else:
                report = recomputed
        report.coalesce(1).write.mode("overwrite").parquet(self._path("report", run))
        storage.record_run(spark, self._path("progress"), run, cutoff, rows)

    def run(self, deliveries: DataFrame, cutoffs: list, stop_after: int | None = None) -> None:
        """Apply, in order, every window with deliveries that no run has covered.

        A window that gets more rows later is read again by a new run; events
        seen before are dropped there.
        """
        finished = storage.finished_runs(self.spark, self._path("progress"))
        covered = {r["cutoff"].timestamp(): r["rows"] for r in sorted(finished, key=lambda r: r["run"])}
        number = max((r["run"] for r in finished), default=-1) + 1
        previous = None
        for i, (cutoff, rows) in enumerate(zip(cutoffs, delivered_rows(deliveries, cutoffs))):
            if stop_after is not None and i >= stop_after:
                return
            if covered.get(cutoff.timestamp()) != rows:
                self.run_once(number, deliveries.where(in_batch(previous, cutoff)), cutoff, rows)
                number += 1
            previous = cutoff
