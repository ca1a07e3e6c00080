"""Ledger operators for one token: legs, flows, balances, holders and supply.

Inputs are transfer *events* (see :func:`tokenflow.sources.cleaning.transfer_events`)
with a ``value_raw`` amount.  Amounts stay exact ``decimal(38,0)`` through every
sum and comparison and are scaled to whole tokens last, so a balance that is
exactly zero is never counted as a holder because of floating-point residue.

Scale notes:

* Legs are produced from one scan with ``inline`` (credit and debit from the
  same row), never by reading transfers twice.
* Flows are aggregated per (address, day) *before* any per-address window, so
  a hot address (a router, a pool, a whale) contributes at most one row per
  day to its window partition, and the aggregation itself combines map-side.
* Windows ordered by day without a partition key only ever run over daily
  rows (one per calendar day), whose number is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenflow.functions.amounts import RAW_TYPE, negate, scale
from tokenflow.functions.dates import as_date, date_spine, expand_intervals
from tokenflow.session import ensure_checkpoint_dir
from tokenflow.sources.cleaning import ZERO_ADDRESS


def _running(keys: list[str], order: str = "day"):
    base = Window.partitionBy(*keys) if keys else Window
    return base.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def signed_legs(events: DataFrame, token: str) -> DataFrame:
    """A credit (+value) for the receiver and a debit (-value) for the sender.

    Two rows per transfer event of ``token``; the legs of one event sum to zero
    and a self-transfer yields both.  Columns: day, address, token_address,
    amount (``decimal(38,0)``).
    """
    t = events.where(F.col("token_address") == F.lit(token.lower()))
    return t.select(
        "day", "token_address",
        F.inline(F.array(
            F.struct(F.col("to_address").alias("address"),
                     F.col("value_raw").cast(RAW_TYPE).alias("amount")),
            F.struct(F.col("from_address").alias("address"),
                     negate(F.col("value_raw")).alias("amount")),
        )),
    ).select("day", "address", "token_address", "amount")


def daily_net_flow(legs: DataFrame) -> DataFrame:
    """Exact net amount per (day, address, token_address); zero-net days stay."""
    return (legs.groupBy("day", "address", "token_address")
            .agg(F.sum("amount").cast(RAW_TYPE).alias("amount")))


def running_balance(flows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """End-of-day balance on each active day: a running sum of daily flows per key."""
    keys = keys or ["address"]
    w = _running(keys)
    return flows.select(*keys, "day", F.sum("amount").over(w).cast(RAW_TYPE).alias("balance"))


def validity_intervals(balances: DataFrame, as_of: str | dt.date,
                       keys: list[str] | None = None) -> DataFrame:
    """Add ``next_day``: the key's next active day, or ``as_of + 1`` for its last row.

    Each row's values then hold on ``[day, next_day)``, a step function.
    """
    keys = keys or ["address"]
    w = Window.partitionBy(*keys).orderBy("day")
    last = F.date_add(F.lit(as_date(as_of)), 1)
    return balances.withColumn("next_day", F.coalesce(F.lead("day").over(w), last))


def forward_fill(intervals: DataFrame, start: str | dt.date, as_of: str | dt.date) -> DataFrame:
    """Repeat each interval's row on every calendar day in ``[day, next_day)``
    within ``[start, as_of]``; nothing before a key's first active day."""
    return expand_intervals(intervals, start, as_of)


def active_balances(events: DataFrame, token: str) -> DataFrame:
    """Running raw balance per (address, day) on the address's active days."""
    return running_balance(daily_net_flow(signed_legs(events, token)))


def daily_holder_balances(events: DataFrame, token: str, start: str | dt.date,
                          as_of: str | dt.date, decimals: int = 18) -> DataFrame:
    """Scaled balance of every address on every calendar day it is above zero.

    The positive-balance filter is applied to the intervals, after the next
    change day is known, so an emptied account is not carried forward.
    """
    intervals = validity_intervals(active_balances(events, token), as_of)
    held = intervals.where(F.col("balance") > 0)
    filled = forward_fill(held, start, as_of)
    return filled.select("day", "address", scale(F.col("balance"), decimals).alias("balance"))


def holder_transitions(balances: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """+1 on the day a key's balance turns positive, -1 on the day it stops.

    Only days where the holder status changes produce a row, so counting
    holders needs no row per holder per day.
    """
    keys = keys or ["address"]
    group = [k for k in keys if k != "address"]
    w = Window.partitionBy(*keys).orderBy("day")
    positive = (F.col("balance") > 0).cast("int")
    before = F.coalesce(F.lag(positive).over(w), F.lit(0))
    return (balances.select(*group, "day", (positive - before).alias("delta"))
            .where(F.col("delta") != 0))


def step_counts(changes: DataFrame, start: str | dt.date, as_of: str | dt.date,
                group: list[str] | None = None) -> DataFrame:
    """Turn dated +/-1 changes into a count on every calendar day where it is positive.

    The running count is computed on change days only and then spread over
    the calendar as a step function, so the work is proportional to change
    days plus output rows.  Columns: group..., day, holders.
    """
    group = group or []
    daily = changes.groupBy(*group, "day").agg(F.sum("delta").alias("delta"))
    counted = daily.select(*group, "day", F.sum("delta").over(_running(group)).alias("holders"))
    spans = validity_intervals(counted, as_of, keys=group) if group else counted.withColumn(
        "next_day", F.coalesce(F.lead("day").over(Window.orderBy("day")),
                               F.date_add(F.lit(as_date(as_of)), 1)))
    held = spans.where(F.col("holders") > 0)
    return forward_fill(held, start, as_of).select(
        *group, "day", F.col("holders").cast("bigint").alias("holders"))


def daily_holder_count(events: DataFrame, token: str, start: str | dt.date,
                       as_of: str | dt.date) -> DataFrame:
    """Number of addresses with a positive balance on each calendar day that has any."""
    return step_counts(holder_transitions(active_balances(events, token)), start, as_of)


def _zero_side(events: DataFrame, token: str, side: str) -> DataFrame:
    return events.where((F.col("token_address") == F.lit(token.lower()))
                        & (F.col(side) == F.lit(ZERO_ADDRESS)))


def daily_mints(events: DataFrame, token: str, decimals: int = 18) -> DataFrame:
    """Scaled daily sum of transfers from the zero address."""
    return (_zero_side(events, token, "from_address").groupBy("day")
            .agg(scale(F.sum("value_raw"), decimals).alias("amount")))


def daily_burns(events: DataFrame, token: str, decimals: int = 18) -> DataFrame:
    """Scaled daily sum of transfers to the zero address, as a negative number."""
    return (_zero_side(events, token, "to_address").groupBy("day")
            .agg(scale(negate(F.sum("value_raw")), decimals).alias("amount")))


def daily_supply_change(events: DataFrame, token: str) -> DataFrame:
    """Exact raw minted minus burned per day with a mint or burn: day, change."""
    t = events.where((F.col("token_address") == F.lit(token.lower()))
                     & ((F.col("from_address") == ZERO_ADDRESS)
                        | (F.col("to_address") == ZERO_ADDRESS)))
    minted = F.when(F.col("from_address") == ZERO_ADDRESS, F.col("value_raw")).otherwise(F.lit(0))
    burned = F.when(F.col("to_address") == ZERO_ADDRESS, F.col("value_raw")).otherwise(F.lit(0))
    return t.groupBy("day").agg((F.sum(minted) - F.sum(burned)).cast(RAW_TYPE).alias("change"))


def supply_change_from_flows(flows: DataFrame) -> DataFrame:
    """Daily supply change as the zero address's daily net flow with its sign reversed.

    Mints debit and burns credit the zero address, so this is minted minus
    burned, computed from flows the holder count needs anyway: the report
    reads and shuffles the transfers once.
    """
    return (flows.where(F.col("address") == F.lit(ZERO_ADDRESS))
            .select("day", negate(F.col("amount")).alias("change")))


def cumulative_from_changes(changes: DataFrame, start: str | dt.date,
                            as_of: str | dt.date) -> DataFrame:
    """Running raw total of daily ``change`` rows, on every calendar day and change day."""
    spark = changes.sparkSession
    padded = changes.select("day", "change").unionByName(
        date_spine(spark, start, as_of).select("day", F.lit(0).cast(RAW_TYPE).alias("change")))
    daily = padded.groupBy("day").agg(F.sum("change").cast(RAW_TYPE).alias("change"))
    return daily.select("day", F.sum("change").over(_running([])).cast(RAW_TYPE).alias("supply_raw"))


def cumulative_supply_raw(events: DataFrame, token: str, start: str | dt.date,
                          as_of: str | dt.date) -> DataFrame:
    """Exact raw supply on every calendar day and on every mint or burn day."""
    return cumulative_from_changes(daily_supply_change(events, token), start, as_of)


def cumulative_supply(events: DataFrame, token: str, start: str | dt.date,
                      as_of: str | dt.date, decimals: int = 18) -> DataFrame:
    """Running total supply (mints less burns, scaled) per calendar or mint/burn day."""
    raw = cumulative_supply_raw(events, token, start, as_of)
    return raw.select("day", scale(F.col("supply_raw"), decimals).alias("supply"))


def holders_and_supply_from_flows(flows: DataFrame, supply_changes: DataFrame,
                                  start: str | dt.date, as_of: str | dt.date,
                                  decimals: int = 18) -> DataFrame:
    """The supply and holders report from daily net flows and daily supply changes.

    ``flows`` has one row per (address, day) with an exact ``amount``;
    ``supply_changes`` one row per day with an exact ``change``.  Both are
    already aggregated, so the report's cost depends on active address-days,
    not on transfers.
    """
    holders = step_counts(holder_transitions(running_balance(flows)), start, as_of)
    supply = cumulative_from_changes(supply_changes, start, as_of).select(
        "day", scale(F.col("supply_raw"), decimals).alias("supply"))
    return holders.join(supply, "day", "left").select("day", "holders", "supply")


def supply_and_holders(events: DataFrame, token: str, start: str | dt.date,
                       as_of: str | dt.date, decimals: int = 18) -> DataFrame:
    """Holders and cumulative supply for each calendar day that has a holder.

    Transfers before ``start`` count toward balances and supply.  Holders are
    all addresses above zero, pools included; the zero address drops out
    because mints make its balance negative.  Newest day first.
    """
    flows = daily_net_flow(signed_legs(events, token))
    report = holders_and_supply_from_flows(flows, supply_change_from_flows(flows), start, as_of,
                                           decimals)
    return report.orderBy(F.desc("day"))


def holder_balances_as_of(events: DataFrame, token: str, as_of: str | dt.date,
                          decimals: int = 18) -> DataFrame:
    """Every address above zero at the end of ``as_of``, with its scaled balance."""
    legs = signed_legs(events.where(F.col("day") <= F.lit(as_date(as_of))), token)
    totals = legs.groupBy("address").agg(F.sum("amount").cast(RAW_TYPE).alias("balance"))
    return (totals.where(F.col("balance") > 0)
            .select("address", scale(F.col("balance"), decimals).alias("balance")))


def ledger_reconciliation(events: DataFrame, token: str, start: str | dt.date,
                          as_of: str | dt.date) -> DataFrame:
    """Per calendar day: supply from mints and burns against the summed balances
    of all non-zero addresses, computed independently from daily net flows."""
    spark = events.sparkSession
    supply = cumulative_supply_raw(events, token, start, as_of)
    flows = daily_net_flow(signed_legs(events, token)).where(F.col("address") != ZERO_ADDRESS)
    per_day = flows.groupBy("day").agg(F.sum("amount").cast(RAW_TYPE).alias("change"))
    padded = per_day.unionByName(
        date_spine(spark, start, as_of).select("day", F.lit(0).cast(RAW_TYPE).alias("change")))
    daily = padded.groupBy("day").agg(F.sum("change").cast(RAW_TYPE).alias("change"))
    held = daily.select("day", F.sum("change").over(_running([])).cast(RAW_TYPE).alias("held_raw"))
    lo, hi = F.lit(as_date(start)), F.lit(as_date(as_of))
    joined = (supply.where(F.col("day").between(lo, hi))
              .join(held.where(F.col("day").between(lo, hi)), "day", "full"))
    return joined.select(
        "day",
        F.coalesce(F.col("supply_raw"), F.lit(0).cast(RAW_TYPE)).cast("string").alias("supply_raw"),
        F.coalesce(F.col("held_raw"), F.lit(0).cast(RAW_TYPE)).cast("string").alias("balance_sum_raw"),
        (F.coalesce(F.col("supply_raw"), F.lit(0)) == F.coalesce(F.col("held_raw"), F.lit(0)))
        .alias("matches"),
    )


# Holder balance bands in whole tokens: [lower bound, label), ascending.
DEFAULT_BANDS = ((0, "<1"), (1, "1-1k"), (1_000, "1k-1M"), (1_000_000, ">=1M"))


def balance_band(balance_raw, decimals: int = 18, bands=DEFAULT_BANDS):
    """Label of the band a positive raw balance falls in; null for zero or negative."""
    expr = None
    for lower, label in reversed(bands):
        bound = F.lit(str(lower * 10 ** decimals)).cast(RAW_TYPE)
        cond = (balance_raw >= bound) if lower > 0 else (balance_raw > 0)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def holder_distribution(events: DataFrame, token: str, start: str | dt.date,
                        as_of: str | dt.date, decimals: int = 18, bands=DEFAULT_BANDS) -> DataFrame:
    """Daily number of holders per balance band, over the calendar ``[start, as_of]``.

    An address entering a band adds one to it and leaving takes one away; the
    per-band counts are running sums of those changes spread over the
    calendar, like :func:`daily_holder_count`.  Columns: day, band, holders.
    """
    balances = active_balances(events, token)
    w = Window.partitionBy("address").orderBy("day")
    banded = balances.select("address", "day", balance_band(F.col("balance"), decimals, bands)
                             .alias("band"))
    prev = F.lag("band").over(w)
    moves = banded.select("day", "band", prev.alias("prev")).where(
        ~F.col("band").eqNullSafe(F.col("prev")))
    changes = moves.select("day", F.inline(F.array(
        F.struct(F.col("band").alias("band"), F.lit(1).alias("delta")),
        F.struct(F.col("prev").alias("band"), F.lit(-1).alias("delta"))))).where(
        F.col("band").isNotNull())
    return step_counts(changes, start, as_of, group=["band"]).select("day", "band", "holders")


def _daily_floors(held: DataFrame, start: str | dt.date, as_of: str | dt.date, n: int,
                  candidates: int) -> list[float]:
    """A lower bound of each calendar day's ``n``-th largest balance, as doubles.

    The bound is the ``n``-th largest balance that day among the
    ``candidates`` addresses with the highest peak balance (0 where fewer than
    ``n`` of them hold): those are real balances of that day, so the true
    ``n``-th largest can only be higher.  Only the candidates are spread over
    the calendar, and the result has one value per calendar day, so what
    reaches the driver is bounded by the calendar, not by the data.
    """
    lo, hi = as_date(start), as_date(as_of)
    floors = [0.0] * max(0, (hi - lo).days + 1)
    peaks = held.groupBy("address").agg(F.max("balance").alias("peak"))
    top = (peaks.orderBy(F.desc(F.col("peak").cast("double")), F.desc("peak"), F.asc("address"))
           .limit(candidates).select("address"))
    daily = forward_fill(held.join(top, "address", "left_semi"), lo, hi)
    w = Window.partitionBy("day").orderBy(F.desc(F.col("balance").cast("double")))
    nth = (daily.select("day", F.col("balance").cast("double").alias("b"),
                        F.row_number().over(w).alias("rank"))
           .where(F.col("rank") == n))
    for row in nth.select("day", "b").collect():
        floors[(row["day"] - lo).days] = row["b"]
    return floors


def top_holders_share(events: DataFrame, token: str, start: str | dt.date, as_of: str | dt.date,
                      n: int = 10, excluded: DataFrame | None = None,
                      decimals: int = 18, candidates: int | None = None) -> DataFrame:
    """Daily share of the supply held by the ``n`` largest holders.

    ``excluded`` (a DataFrame with an ``address`` column, such as the exchange
    pairs) is left out of the ranking but still counts toward the supply.

    Balances are step functions (one interval per address and active day).
    Before any interval is spread over its days, intervals whose balance is
    below the smallest daily floor of their span (see :func:`_daily_floors`,
    from ``candidates`` addresses, by default ``4 * n``) are dropped: on each
    of their days at least ``n`` other addresses hold more, so they can never
    rank.  What is spread over the calendar is then the large holders, not
    every holder.  Each day's ranking is a ``row_number() <= n`` filter,
    which Spark runs as a partial top-n inside every task before the shuffle
    on day.  The summed balance of the top ``n`` does not depend on how ties
    are broken.  The intervals are checkpointed and the floors computed when
    this function is called; the ranking itself stays lazy.
    Columns: day, top_holders, top_balance, supply, share (null unless the
    supply is positive); only days with a counted holder have a row.
    """
    flows = daily_net_flow(signed_legs(events, token))
    return top_holders_from_flows(flows, start, as_of, n, excluded, decimals, candidates)


def top_holders_from_flows(flows: DataFrame, start: str | dt.date, as_of: str | dt.date,
                           n: int = 10, excluded: DataFrame | None = None,
                           decimals: int = 18, candidates: int | None = None) -> DataFrame:
    """:func:`top_holders_share` from daily net flows (address, day, amount) of one token."""
    lo_day, hi_day = as_date(start), as_date(as_of)
    supply = cumulative_from_changes(supply_change_from_flows(flows), start, as_of)
    ranked_flows = flows
    if excluded is not None:
        ranked_flows = flows.join(excluded.select("address").distinct(), "address", "left_anti")
    held = validity_intervals(running_balance(ranked_flows), as_of).where(F.col("balance") > 0)
    # The intervals feed the floors and the ranking: they are written once to
    # the shared checkpoint folder instead of being recomputed from the
    # transfers, and a lost executor re-reads them rather than the lineage.
    ensure_checkpoint_dir(held.sparkSession)
    held = held.checkpoint()
    floors = _daily_floors(held, lo_day, hi_day, n, candidates or 4 * n)
    lo = F.greatest(F.col("day"), F.lit(lo_day))
    hi = F.least(F.date_sub(F.col("next_day"), 1), F.lit(hi_day))
    span_floor = F.array_min(F.slice(F.array(*[F.lit(x) for x in floors]),
                                     F.datediff(lo, F.lit(lo_day)) + 1, F.datediff(hi, lo) + 1))
    # Rounding to double keeps order, so a balance at or above its exact floor passes.
    contenders = (held.where(lo <= hi)
                  .where(F.col("balance").cast("double") >= span_floor))
    daily = forward_fill(contenders, start, as_of)
    # The double leads the order so the sort can compare cheap key prefixes; the
    # exact balance breaks the rare ties between doubles, keeping the ranking exact.
    w = Window.partitionBy("day").orderBy(F.desc(F.col("balance").cast("double")),
                                          F.desc("balance"), F.asc("address"))
    top = (daily.select("day", "balance", F.row_number().over(w).alias("rank"))
           .where(F.col("rank") <= n))
    summed = top.groupBy("day").agg(F.count("*").alias("top_holders"),
                                    F.sum("balance").cast(RAW_TYPE).alias("top_raw"))
    joined = summed.join(supply, "day", "left")
    share = F.when(F.col("supply_raw") > 0,
                   F.col("top_raw").cast("double") / F.col("supply_raw").cast("double"))
    return joined.select("day", "top_holders",
                         scale(F.col("top_raw"), decimals).alias("top_balance"),
                         scale(F.col("supply_raw"), decimals).alias("supply"),
                         share.alias("share"))


def holder_churn(events: DataFrame, token: str, start: str | dt.date,
                 as_of: str | dt.date) -> DataFrame:
    """Per calendar day: addresses that start holding, that stop, and the holders at day's end.

    Built from the same status changes as :func:`daily_holder_count`, so the
    work is proportional to changes, not to holders times days.  Every
    calendar day has a row (zeros on quiet days).
    Columns: day, new_holders, lost_holders, holders.
    """
    return holder_churn_from_flows(daily_net_flow(signed_legs(events, token)), start, as_of)


def holder_churn_from_flows(flows: DataFrame, start: str | dt.date,
                            as_of: str | dt.date) -> DataFrame:
    """:func:`holder_churn` from daily net flows (address, day, amount) of one token."""
    changes = holder_transitions(running_balance(flows))
    lo, hi = F.lit(as_date(start)), F.lit(as_date(as_of))
    daily = (changes.where(F.col("day").between(lo, hi)).groupBy("day")
             .agg(F.count(F.when(F.col("delta") > 0, 1)).alias("new_holders"),
                  F.count(F.when(F.col("delta") < 0, 1)).alias("lost_holders")))
    holders = step_counts(changes, start, as_of)
    spine = date_spine(flows.sparkSession, start, as_of)
    zero = F.lit(0).cast("bigint")
    return (spine.join(daily, "day", "left").join(holders, "day", "left")
            .select("day", F.coalesce("new_holders", zero).alias("new_holders"),
                    F.coalesce("lost_holders", zero).alias("lost_holders"),
                    F.coalesce("holders", zero).alias("holders")))


def holder_cohorts(events: DataFrame, token: str, start: str | dt.date,
                   as_of: str | dt.date) -> DataFrame:
    """Holders grouped by the month they first held, counted on every calendar day.

    An address's cohort is the first day of the month in which its balance
    first turned positive (before ``start`` included).  Its status changes
    are counted per cohort like :func:`daily_holder_count`, so the work is
    proportional to changes, not to holders times days.  A cohort has a row
    on each day it has a holder.  Columns: day, cohort, holders.
    """
    balances = active_balances(events, token)
    w = Window.partitionBy("address").orderBy("day")
    positive = (F.col("balance") > 0).cast("int")
    delta = positive - F.coalesce(F.lag(positive).over(w), F.lit(0))
    marked = balances.select("address", "day", delta.alias("delta")).where(F.col("delta") != 0)
    first = F.min(F.when(F.col("delta") > 0, F.col("day"))).over(Window.partitionBy("address"))
    changes = marked.select("day", "delta", F.trunc(first, "month").alias("cohort"))
    return step_counts(changes, start, as_of, group=["cohort"]).select("day", "cohort", "holders")
