"""What holders paid, what they gained, and how holdings are spread.

Prices are daily means; the price of a day is the latest known up to that day,
or the first known one before prices begin.  Every address has at most one row
per active day in any window or array here, however often it moved the token.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenflow.functions.amounts import RAW_TYPE, scale
from tokenflow.functions.dates import as_date, expand_intervals
from tokenflow.operators.ledger import active_balances, daily_net_flow, running_balance, signed_legs, validity_intervals
from tokenflow.session import written
from tokenflow.sources.cleaning import ZERO_ADDRESS

PERCENTILES = {"median": 50, "p75": 75, "p90": 90, "p95": 95, "p99": 99}
# Leading digits by which balances are grouped in turn, before they are compared whole.
DIGITS = (2, 4, 7)


def prices_on(days: DataFrame, prices: DataFrame) -> DataFrame:
    """The price known on each of ``days``; ``prices`` has one row per day.

    The windows have no partition key: both inputs are bounded by the calendar.
    """
    known = days.select("day").distinct().join(prices.select("day", "price"), "day", "full")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return known.select("day", F.coalesce(F.last("price", True).over(before), F.first("price", True).over(after)).alias("price"))


def holder_cost_basis(events: DataFrame, token: str, prices: DataFrame, as_of: str | dt.date, decimals: int = 18) -> DataFrame:
    """What each present holding cost when it was built up, and what it is worth.

    On a day a holding rises, the rise is bought at the day's price; when it
    falls, the cost shrinks in proportion.  A negative balance counts as none.
    Each day's cost depends on the day before, so an address's active days are
    folded in order.  Columns: address, balance, cost_usd, value_usd.
    """
    last = as_date(as_of)
    balances = active_balances(events.where(F.col("day") <= F.lit(last)), token)
    days = balances.select("day").union(events.sparkSession.range(1).select(F.lit(last)))
    daily = written(prices_on(days, prices.where(F.col("day") <= F.lit(last))), "known-prices")
    held = balances.join(daily, "day").select(
        "address", F.struct("day", scale(F.greatest("balance", F.lit(0)), decimals).alias("holding"), "price").alias("state"))

    def step(before: Column, now: Column) -> Column:
        risen = before.cost + (now.holding - before.holding) * now.price
        fallen = F.when(now.holding > 0, before.cost * now.holding / before.holding).otherwise(0.0)
        return F.struct(now.holding.alias("holding"), F.when(now.holding > before.holding, risen)
                        .when(now.holding < before.holding, fallen).otherwise(before.cost).alias("cost"))

    start = F.struct(F.lit(0.0).alias("holding"), F.lit(0.0).alias("cost"))
    final = held.groupBy("address").agg(F.aggregate(F.array_sort(F.collect_list("state")), start, step).alias("final"))
    price_now = F.lit(daily.where(F.col("day") == F.lit(last)).first()["price"]).cast("double")
    return final.where("final.holding > 0").select(
        "address", F.col("final.holding").alias("balance"), F.col("final.cost").alias("cost_usd"),
        (F.col("final.holding") * price_now).alias("value_usd"))


def realised_profit_fifo(events: DataFrame, token: str, prices: DataFrame, decimals: int = 18) -> DataFrame:
    """Yearly proceeds and cost of what each address sent, first in, first out.

    The n-th unit an address sends is the n-th it ever receives.  Received and
    sent amounts, added up by day, cut the line of an address's units into
    ranges; every range has one day of receipt and one of sending, so no lot is
    paired with all others.  Units that are never received stay unmatched.
    Columns: address, year, sold, matched, proceeds_usd, cost_usd.
    """
    moved = events.where((F.col("token_address") == token.lower()) & (F.col("from_address") != F.col("to_address")))
    zero = F.lit(0).cast(RAW_TYPE)
    value = F.col("value_raw")
    legs = moved.select("day", F.inline(F.array(
        F.struct(F.col("to_address").alias("address"), value.alias("received"), zero.alias("sent")),
        F.struct(F.col("from_address").alias("address"), zero.alias("received"), value.alias("sent")))))
    daily = (legs.where(F.col("address") != ZERO_ADDRESS).groupBy("address", "day")
             .agg(F.sum("received").cast(RAW_TYPE).alias("received"), F.sum("sent").cast(RAW_TYPE).alias("sent")))
    running = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    no_day = F.lit(None).cast("date")
    ends = daily.withColumns({c + "_end": F.sum(c).over(running).cast(RAW_TYPE) for c in ("received", "sent")}).select(
        "address", F.inline(F.array(
            F.struct(F.col("received_end").alias("end"), F.when(F.col("received") > 0, F.col("day")).alias("bought"), no_day.alias("sold")),
            F.struct(F.col("sent_end").alias("end"), no_day.alias("bought"), F.when(F.col("sent") > 0, F.col("day")).alias("sold")))))
    ends = ends.where("bought IS NOT NULL OR sold IS NOT NULL")
    line = Window.partitionBy("address").orderBy("end")
    onward = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranges = ends.select("address", (F.col("end") - F.lag("end", 1, 0).over(line)).cast(RAW_TYPE).alias("units"),
                         F.first("bought", True).over(onward).alias("bought"), F.first("sold", True).over(onward).alias("sold"))
    lots = (ranges.where("units > 0 AND sold IS NOT NULL").groupBy("address", "bought", "sold")
            .agg(F.sum("units").cast(RAW_TYPE).alias("units")))
    known = written(prices_on(daily, prices), "known-prices")
    for side in ("bought", "sold"):
        lots = lots.join(known.select(F.col("day").alias(side), F.col("price").alias(f"{side}_price")), side, "left")
    matched = F.when(F.col("bought").isNotNull(), F.col("units")).otherwise(0)
    worth = {c: F.when(F.sum(matched) > 0, F.sum(scale(matched, decimals) * F.col(p))).otherwise(0.0).alias(c)
             for c, p in (("proceeds_usd", "sold_price"), ("cost_usd", "bought_price"))}
    return lots.withColumn("bought_price", F.when(F.col("bought").isNull(), 0.0).otherwise(F.col("bought_price"))).groupBy(
        "address", F.year("sold").alias("year")).agg(
        scale(F.sum("units"), decimals).alias("sold"), scale(F.sum(matched), decimals).alias("matched"), *worth.values())


def share_of(amount: int, part: Column, total: Column) -> Column:
    """``amount * part / total`` rounded down, exact although the product may be far beyond 38 digits.

    Long division, one decimal digit of ``amount`` at a time, for ``part`` up to
    ``total`` and a total below ``10^38 / 19``.
    """
    def step(state: Column, digit: Column) -> Column:
        rest = (state.rest * 10 + part * digit).cast(RAW_TYPE)
        left = (rest % total).cast(RAW_TYPE)
        return F.struct((state.share * 10 + (rest - left) / total).cast(RAW_TYPE).alias("share"), left.alias("rest"))

    zero = F.lit(0).cast(RAW_TYPE)
    start = F.struct(zero.alias("share"), zero.alias("rest"))
    return F.aggregate(F.array(*[F.lit(int(d)) for d in str(amount)]), start, step, lambda state: state.share)


def holder_rewards(events: DataFrame, token: str, pairs: DataFrame, start: str | dt.date, as_of: str | dt.date,
                   reward: int = 10 ** 22) -> DataFrame:
    """Share ``reward`` raw units out among each month's holders, by balance and time.

    An address weighs the sum of its balances at the end of every day of the
    month.  A balance that stays the same counts once for each month, times the
    days it stood, so no row per holder and day is made.  The zero address and
    exchange pairs get nothing.  What rounding down leaves over stays unpaid.
    Columns: month, address, reward_raw.
    """
    first, last = as_date(start), as_date(as_of)
    flows = daily_net_flow(signed_legs(events.where(F.col("day") <= F.lit(last)), token)).where(F.col("address") != ZERO_ADDRESS)
    own = flows.join(pairs.select(F.col("pair_address").alias("address")), "address", "left_anti")
    held = validity_intervals(running_balance(own), last).where("balance > 0").select(
        "address", "balance", F.greatest("day", F.lit(first)).alias("since"), F.date_sub("next_day", 1).alias("until"))
    months = held.where("since <= until").withColumn(
        "month", F.explode(F.sequence(F.trunc("since", "month"), F.col("until"), F.expr("INTERVAL 1 MONTH"))))
    days = F.datediff(F.least("until", F.last_day("month")), F.greatest("since", "month")) + 1
    weights = written(months.groupBy("month", "address").agg(
        F.sum((F.col("balance") * days).cast(RAW_TYPE)).cast(RAW_TYPE).alias("weight")), "reward-weights")
    totals = weights.groupBy("month").agg(F.sum("weight").cast(RAW_TYPE).alias("total"))
    return weights.join(totals, "month").select("month", "address", share_of(reward, F.col("weight"), F.col("total")).alias("reward_raw"))


def _leading(balance: Column, digits: int) -> Column:
    """A text that sorts like the balance and keeps its length and first digits."""
    whole = balance.cast("string")
    return F.concat(F.lpad(F.length(whole).cast("string"), 2, "0"), F.rpad(F.substring(whole, 1, digits), digits, "0"))


def _narrowed(wanted: DataFrame, changes: DataFrame, key: Column, start: dt.date, as_of: dt.date) -> DataFrame:
    """Which part of its group holds the wanted rank of each day.

    ``changes`` tells by how many holders a balance gains or loses each day;
    ``key`` divides every group into parts.  The parts' daily counts come from
    running sums of changes, so no row per holder and day is made.
    """
    parts = changes.groupBy("group", key.alias("part"), "day").agg(F.sum("delta").alias("delta"))
    order = Window.partitionBy("group", "part").orderBy("day")
    counts = parts.select("group", "part", "day", F.sum("delta").over(order).alias("holders"),
                          F.coalesce(F.lead("day").over(order), F.date_add(F.lit(as_of), 1)).alias("next_day"))
    spread = expand_intervals(counts.where("holders > 0"), start, as_of)
    spread = spread.join(wanted.select("group", "day").distinct(), ["group", "day"], "left_semi")
    upto = F.sum("holders").over(Window.partitionBy("group", "day").orderBy("part"))
    places = spread.select("group", "day", "part", upto.alias("upto"), (upto - F.col("holders")).alias("below"))
    return (wanted.join(places, ["group", "day"]).where("below < rank AND rank <= upto")
            .select("day", "percentile", (F.col("rank") - F.col("below")).alias("rank"), F.col("part").alias("group")))


def holder_balance_percentiles(events: DataFrame, token: str, start: str | dt.date, as_of: str | dt.date,
                               decimals: int = 18) -> DataFrame:
    """Exact median and upper percentiles of the holders' balances on every day.

    A percentile is the smallest balance that at least that share of the day's
    holders do not exceed.  Balances are counted by their leading digits first;
    only the group that holds a wanted rank is looked at more closely, until
    whole balances are left.  Holders with one balance are one row throughout.
    Columns: day, median, p75, p90, p95, p99.
    """
    first, last = as_date(start), as_date(as_of)
    held = validity_intervals(active_balances(events.where(F.col("day") <= F.lit(last)), token), last).where("balance > 0")
    steps = held.select("balance", F.inline(F.array(
        F.struct(F.greatest("day", F.lit(first)).alias("day"), F.lit(1).alias("delta")),
        F.struct(F.greatest("next_day", F.lit(first)).alias("day"), F.lit(-1).alias("delta")))))
    changes = written(steps.groupBy("balance", "day").agg(F.sum("delta").alias("delta"))
                      .where((F.col("delta") != 0) & (F.col("day") <= F.lit(last))), "balance-changes")

    daily = changes.groupBy("day").agg(F.sum("delta").alias("delta"))
    order = Window.orderBy("day")
    totals = daily.select("day", F.sum("delta").over(order).alias("holders"),
                          F.coalesce(F.lead("day").over(order), F.date_add(F.lit(last), 1)).alias("next_day"))
    shares = F.array(*[F.lit(p) for p in PERCENTILES.values()])
    wanted = (expand_intervals(totals.where("holders > 0"), first, last).withColumn("percentile", F.explode(shares))
              .select("day", "percentile", F.ceil(F.col("holders") * F.col("percentile") / 100).alias("rank"), F.lit("").alias("group")))
    balance = F.col("balance")
    group = F.lit("")
    for digits in (*DIGITS, None):
        key = _leading(balance, digits) if digits else balance
        inside = changes.withColumn("group", group).join(wanted.select("group").distinct(), "group", "left_semi")
        wanted = written(_narrowed(wanted, inside, key, first, last), "wanted-ranks")
        group = key
    return wanted.groupBy("day").agg(*[F.max(F.when(F.col("percentile") == p, scale(F.col("group"), decimals))).alias(name)
                                       for name, p in PERCENTILES.items()])
