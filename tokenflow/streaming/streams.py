"""Structured Streaming jobs over delivery folders.

Each job reads a folder of Parquet deliveries as a stream (new files are new
deliveries), drops repeated events with streaming de-duplication state keyed
on the event identity, aggregates with streaming state, and writes each
micro-batch's updated keys to a changelog through ``foreachBatch``.  The
checkpoint folder records progress, so a restarted job resumes after the last
committed micro-batch; replaying an epoch overwrites the same changelog
folder, so the output is exact after any restart.  The current result is the
newest changelog row per key (:func:`tokenflow.streaming.storage.latest_rows`).

De-duplication state holds every event key seen so far: repeats may arrive
any time later, so no watermark can safely expire it.  Jobs run with the
RocksDB state store so that state lives on local disk and in checkpoints
rather than in executor memory.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenflow.functions import wide
from tokenflow.functions.amounts import RAW_TYPE, raw_amount, scale
from tokenflow.functions.dates import utc_day, utc_midnight
from tokenflow.operators import ledger, pools, pricing, wide_ledger
from tokenflow.sources import cleaning
from tokenflow.sources.tables import read_stream
from tokenflow.streaming import storage

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class StreamJob:
    """Folders of one streaming job: its checkpoint and its changelog."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoint"

    @property
    def changelog(self) -> str:
        return f"{self.root.rstrip('/')}/changelog"


def run_available(spark: SparkSession, result: DataFrame, job: StreamJob, mode: str = "update") -> None:
    """Process everything available now, then stop (the job can be re-run later)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    query = (result.writeStream.outputMode(mode)
             .foreachBatch(storage.changelog_writer(job.changelog))
             .option("checkpointLocation", job.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _transfer_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    raw = read_stream(spark, source, "token_transfers", max_files)
    norm = cleaning.normalise_transfers(raw)
    return norm.where(cleaning.transfer_rejection(norm).isNull())


# ------------------------------------------------------------ address balances


def run_address_balances(spark: SparkSession, source: str, job: StreamJob,
                         max_files: int | None = None) -> None:
    """Maintain every (token, address) exact balance from the transfer stream."""
    events = _transfer_stream(spark, source, max_files).where(
        wide.is_wide_digit_string(F.col("value")))
    events = events.dropDuplicates(["tx_hash", "log_index"])
    totals = wide_ledger.wide_legs(events).groupBy("token_address", "address").agg(*wide.sum_limbs())
    run_available(spark, totals, job)


def address_balances(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Current balances: newest limb sums per key, rendered as digit strings."""
    latest = storage.latest_rows(spark, job.changelog, ["token_address", "address"])
    return wide.normalise(latest).select("token_address", "address",
                                         wide.to_digits().alias("balance"))


# ------------------------------------------------------------ daily supply


def run_daily_supply(spark: SparkSession, source: str, job: StreamJob, token: str,
                     max_files: int | None = None) -> None:
    """Maintain raw minted and burned amounts per day of one token."""
    zero = F.lit(cleaning.ZERO_ADDRESS)
    events = (_transfer_stream(spark, source, max_files)
              .where((F.col("token_address") == token.lower())
                     & ((F.col("from_address") == zero) | (F.col("to_address") == zero)))
              .dropDuplicates(["tx_hash", "log_index"])
              .withColumn("value_raw", raw_amount(F.col("value"))))
    daily = events.groupBy("day").agg(
        F.sum(F.when(F.col("from_address") == zero, F.col("value_raw")).otherwise(0))
        .cast(RAW_TYPE).alias("minted_raw"),
        F.sum(F.when(F.col("to_address") == zero, F.col("value_raw")).otherwise(0))
        .cast(RAW_TYPE).alias("burned_raw"))
    run_available(spark, daily, job)


def daily_supply(spark: SparkSession, job: StreamJob, decimals: int = 18) -> DataFrame:
    """Current daily minted, burned and cumulative supply (a window over daily rows)."""
    daily = storage.latest_rows(spark, job.changelog, ["day"])
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.col("minted_raw") - F.col("burned_raw")).over(w).cast(RAW_TYPE)
    return daily.select("day", scale(F.col("minted_raw"), decimals).alias("minted"),
                        scale(F.col("burned_raw"), decimals).alias("burned"),
                        scale(running, decimals).alias("supply"))


# ------------------------------------------------------------ holder counts


def run_daily_flows(spark: SparkSession, source: str, job: StreamJob,
                    max_files: int | None = None) -> None:
    """Maintain exact net flows per (token, address, day) from the transfer stream.

    Late transfers update the flows of their own day; holder counts are then
    derived from the flows, so every day from the earliest changed day on is
    recomputed.
    """
    events = _transfer_stream(spark, source, max_files).where(
        wide.is_wide_digit_string(F.col("value")))
    events = events.dropDuplicates(["tx_hash", "log_index"])
    flows = (wide_ledger.wide_legs(events)
             .groupBy("token_address", "address", "day").agg(*wide.sum_limbs()))
    run_available(spark, flows, job)


def holder_counts(spark: SparkSession, job: StreamJob, start: str | dt.date,
                  as_of: str | dt.date) -> DataFrame:
    """Daily holder counts of every token from the current flows."""
    key = ["token_address", "address", "day"]
    # In this order an address stands beside itself, so its rows compress well when shuffled for the windows.
    flows = storage.latest_rows(spark, job.changelog, key).sortWithinPartitions(*key)
    w = Window.partitionBy("token_address", "address").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = flows.select("token_address", "address", "day",
                           *[F.sum(n).over(w).cast(RAW_TYPE).alias(n) for n in wide.LIMBS])
    order = Window.partitionBy("token_address", "address").orderBy("day")
    positive = wide.is_sum_positive().cast("int")
    changes = (running.select("token_address", "day",
                               (positive - F.coalesce(F.lag(positive).over(order), F.lit(0)))
                               .alias("delta"))
               .where(F.col("delta") != 0))
    return ledger.step_counts(changes, start, as_of, group=["token_address"])


# ------------------------------------------------------------ trade prices


def run_trade_prices(spark: SparkSession, source: str, job: StreamJob, tokens: DataFrame,
                     chain: str = "ethereum", min_raw: int = 100,
                     max_files: int | None = None) -> None:
    """Maintain per (token, day) sums and counts of trade-implied unit prices.

    The token metadata is a static table joined to the stream by key.
    """
    raw = read_stream(spark, source, "dex_trades", max_files)
    trades = cleaning.normalise_trades(raw).dropDuplicates(["blockchain", "tx_hash", "evt_index"])
    limit = F.lit(min_raw).cast(RAW_TYPE)
    not_dust = (F.col("token_bought_amount_raw") > limit) & (F.col("token_sold_amount_raw") > limit)
    sides = F.array(
        F.when(F.col("blockchain") == chain,
               F.struct(F.col("token_bought_address").alias("token_address"),
                        F.col("token_bought_amount_raw").alias("raw"))),
        F.when(not_dust,
               F.struct(F.col("token_sold_address").alias("token_address"),
                        F.col("token_sold_amount_raw").alias("raw"))))
    legs = (trades.select(utc_day("block_time").alias("day"), "amount_usd",
                          F.explode(sides).alias("leg"))
            .where(F.col("leg").isNotNull())
            .select("day", "amount_usd", "leg.token_address", "leg.raw"))
    meta = (tokens.where(F.col("blockchain") == chain)
            .select(F.lower("token_address").alias("token_address"), "decimals")
            .where(F.col("decimals").isNotNull()).dropDuplicates(["token_address"]))
    whole = F.col("raw").cast("double") / F.pow(F.lit(10.0), F.col("decimals").cast("double"))
    priced = (legs.join(meta, "token_address")
              .select("token_address", "day", F.try_divide(F.col("amount_usd"), whole).alias("price"))
              .where(F.col("price").isNotNull()))
    sums = priced.groupBy("token_address", "day").agg(F.sum("price").alias("price_sum"),
                                                      F.count("price").alias("price_count"))
    run_available(spark, sums, job)


def trade_prices(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Current daily mean trade price per token."""
    latest = storage.latest_rows(spark, job.changelog, ["token_address", "day"])
    return latest.select("token_address", "day",
                         (F.col("price_sum") / F.col("price_count")).alias("price"))


# ------------------------------------------------------------ pair reserves


def run_daily_reserves(spark: SparkSession, source: str, job: StreamJob, pairs: DataFrame,
                       max_files: int | None = None, since: str | dt.date | None = None) -> None:
    """Maintain each registered pair's last reserves and update count per day.

    With ``since``, only updates strictly after midnight UTC of that day count.
    """
    raw = read_stream(spark, source, "pair_syncs", max_files)
    syncs = cleaning.sync_events(raw).join(pairs.select("pair_address"), "pair_address", "left_semi")
    if since is not None:
        syncs = syncs.where(F.col("block_time") > F.lit(utc_midnight(since)))
    last = F.max_by(F.struct("reserve0", "reserve1"), F.struct("block_number", "log_index"))
    daily = (syncs.groupBy("pair_address", utc_day("block_time").alias("day"))
             .agg(last.alias("last"), F.count(F.lit(1)).alias("updates"))
             .select("pair_address", "day", "last.reserve0", "last.reserve1", "updates"))
    run_available(spark, daily, job)


def daily_reserves(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Current last reserves per pair and day."""
    return storage.latest_rows(spark, job.changelog, ["pair_address", "day"]).select(
        "pair_address", "day", "reserve0", "reserve1", F.col("updates").cast("bigint"))


# ------------------------------------------------------------ one token's flows


def run_token_flows(spark: SparkSession, source: str, job: StreamJob, token: str,
                    max_files: int | None = None) -> None:
    """Maintain exact net flows per (address, day) of one token from the transfer stream.

    Repeated events are dropped with de-duplication state; a late transfer
    updates the flows of its own day.
    """
    events = (_transfer_stream(spark, source, max_files)
              .where(F.col("token_address") == token.lower())
              .dropDuplicates(["tx_hash", "log_index"])
              .withColumn("value_raw", raw_amount(F.col("value"))))
    run_available(spark, ledger.daily_net_flow(ledger.signed_legs(events, token)), job)


def token_flows(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Current daily net flows: day, address, token_address, amount."""
    return storage.latest_rows(spark, job.changelog, ["day", "address", "token_address"])


# ------------------------------------------------------------ pair TVL


@dataclass
class PairTvlJob:
    """The three streaming aggregates behind one pair's TVL report."""

    root: str

    def part(self, name: str) -> StreamJob:
        return StreamJob(f"{self.root.rstrip('/')}/{name}")

    @property
    def ratios(self) -> StreamJob:
        return self.part("ratios")

    @property
    def quote_prices(self) -> StreamJob:
        return self.part("quote_prices")

    @property
    def reserves(self) -> StreamJob:
        return self.part("reserves")


def run_pair_tvl(spark: SparkSession, swaps_source: str, syncs_source: str,
                 prices_source: str, job: PairTvlJob, pair: str, pairs: DataFrame,
                 quote_symbol: str, since: str | dt.date, max_files: int | None = None) -> None:
    """Maintain the daily inputs of one pair's TVL report from three streams.

    * swaps: the distinct (day, ratio) pairs of the pair's swaps, kept as
      streaming de-duplication state, then a per-day sum and count, so a
      repeated swap never changes the unweighted mean;
    * minute prices of the quote symbol: a per-day sum and count of every
      row, repeats included, as in the batch mean;
    * reserve updates after ``since``: the day's last reserves and its count
      of updates (see :func:`run_daily_reserves`).

    Each aggregate has its own checkpoint; re-running processes only new files.
    """
    raw_swaps = read_stream(spark, swaps_source, "pair_swaps", max_files)
    ratios = pricing.swap_ratios(
        raw_swaps.withColumn("pair_address", cleaning.norm_hex("pair_address")), pair)
    run_available(spark, ratios.groupBy("day").agg(F.sum("ratio").alias("ratio_sum"),
                                          F.count("ratio").alias("ratio_count")), job.ratios)
    raw_prices = read_stream(spark, prices_source, "minute_prices", max_files)
    quote = (raw_prices.where((F.col("symbol") == quote_symbol) & F.col("price").isNotNull())
             .groupBy(utc_day("minute").alias("day"))
             .agg(F.sum("price").alias("price_sum"), F.count("price").alias("price_count")))
    run_available(spark, quote, job.quote_prices)
    registry = pairs.where(F.col("pair_address") == pair.lower())
    run_daily_reserves(spark, syncs_source, job.reserves, registry, max_files, since)


def pair_tvl(spark: SparkSession, job: PairTvlJob, decimals: int = 18,
             per_event: bool = True) -> DataFrame:
    """The current TVL report from the maintained daily inputs.

    The same columns and rows as the batch pair TVL report: with
    ``per_event`` a day's row repeats once per reserve update.  Every input
    here is one row per day, so the joins are small.
    """
    ratios = storage.latest_rows(spark, job.ratios.changelog, ["day"]).select(
        "day", (F.col("ratio_sum") / F.col("ratio_count")).alias("ratio"))
    quote = storage.latest_rows(spark, job.quote_prices.changelog, ["day"]).select(
        "day", (F.col("price_sum") / F.col("price_count")).alias("quote_price"))
    daily = storage.latest_rows(spark, job.reserves.changelog, ["pair_address", "day"])
    reserves = daily.select("day", scale(F.col("reserve0"), decimals).alias("quote_reserve"),
                            scale(F.col("reserve1"), decimals).alias("token_reserve"), "updates")
    valued = pools.reserve_valuation(reserves, pricing.cross_price(ratios, quote), quote)
    return pools.repeat_per_update(valued) if per_event else valued.drop("updates")
