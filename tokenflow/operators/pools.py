"""Pools: pair reserves, reserve valuation, pool balances and weighted pools."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenflow.functions.amounts import RAW_TYPE, negate, scale
from tokenflow.functions.dates import as_date, expand_intervals, utc_day, utc_midnight
from tokenflow.operators.ledger import daily_net_flow, running_balance, signed_legs, validity_intervals


def _last_of_day(syncs: DataFrame, keys: list[str]) -> DataFrame:
    """The day's last reserves by (block_number, log_index) and the day's update count.

    ``max_by`` on a struct ordering key is a two-phase aggregate, so a hot
    pair's many updates per day are reduced on each partition first.
    """
    order = F.struct("block_number", "log_index")
    last = F.max_by(F.struct("reserve0", "reserve1"), order)
    return (syncs.groupBy(*keys, utc_day("block_time").alias("day"))
            .agg(last.alias("last"), F.count(F.lit(1)).alias("updates"))
            .select(*keys, "day", "last.reserve0", "last.reserve1", "updates"))


def last_reserves(syncs: DataFrame, pair: str, since: str | dt.date, decimals: int = 18) -> DataFrame:
    """The pair's last scaled reserves of each day, for updates after ``since``.

    One row per day: day, quote_reserve, token_reserve and ``updates``, the
    number of reserve updates of the day.
    """
    s = syncs.where((F.col("pair_address") == F.lit(pair.lower()))
                    & (F.col("block_time") > F.lit(utc_midnight(since))))
    return _last_of_day(s, []).select("day", scale(F.col("reserve0"), decimals).alias("quote_reserve"),
                                      scale(F.col("reserve1"), decimals).alias("token_reserve"), "updates")


def repeat_per_update(daily: DataFrame) -> DataFrame:
    """Each day's row once per reserve update, the reports' form.  Comes last,
    since joins and sorts on the day are cheap as long as a day is one row."""
    return daily.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("updates").cast("int")))).drop("_n", "updates")


def daily_reserves(syncs: DataFrame, pair: str, since: str | dt.date, decimals: int = 18) -> DataFrame:
    """The pair's last reserves of each day, repeated once per reserve update of
    that day.  Columns: day, quote_reserve, token_reserve."""
    return repeat_per_update(last_reserves(syncs, pair, since, decimals))


def daily_reserves_all_pairs(syncs: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Each pair's last raw reserves and update count on every day with an update.

    With ``pairs`` given, only registered pairs are kept (a key join against
    the small pair registry).
    """
    if pairs is not None:
        syncs = syncs.join(pairs.select("pair_address"), "pair_address", "left_semi")
    return _last_of_day(syncs, ["pair_address"]).select(
        "pair_address", "day", "reserve0", "reserve1", F.col("updates").cast("bigint"))


def reserve_valuation(reserves: DataFrame, token_prices: DataFrame,
                      quote_prices: DataFrame) -> DataFrame:
    """USD value of each side of the reserves and their sum (total value locked).

    Reserve rows on days without a token price row are dropped; a missing
    quote price leaves nulls.  Newest day first.  A column ``updates`` is kept.
    """
    j = reserves.join(token_prices, "day", "inner").join(quote_prices, "day", "left")
    token_liq = F.col("token_reserve") * F.col("token_price")
    quote_liq = F.col("quote_reserve") * F.col("quote_price")
    return j.select(
        "day", "token_price", "token_reserve", token_liq.alias("token_liquidity"),
        "quote_price", "quote_reserve", quote_liq.alias("quote_liquidity"),
        (token_liq + quote_liq).alias("tvl"), *[c for c in reserves.columns if c == "updates"],
    ).orderBy(F.desc("day"))


def pool_asset_balance(events: DataFrame, pool: str, asset: str,
                       decimals: int = 18) -> DataFrame:
    """Running balance of ``asset`` held by address ``pool`` on each day it moved there.

    Inflows less outflows over all history, scaled last; a self-transfer nets
    to zero.  Columns: day, balance.
    """
    p = pool.lower()
    touching = events.where((F.col("from_address") == p) | (F.col("to_address") == p))
    legs = signed_legs(touching, asset).where(F.col("address") == p)
    balances = running_balance(daily_net_flow(legs), keys=["address"])
    return balances.select("day", scale(F.col("balance"), decimals).alias("balance"))


def _pool_running(events: DataFrame, pool: str, token: str, quote: str) -> DataFrame:
    """Exact running balances of both assets at ``pool`` on each day either moved there.

    Both assets' movements are aggregated per day in a single aggregate over
    the pool's transfers (a self-transfer nets to zero), then running sums run
    over daily rows.  Columns: day, t_moves, q_moves, t_bal, q_bal.
    """
    p, t, q = pool.lower(), token.lower(), quote.lower()
    moves = events.where(F.col("token_address").isin(t, q)
                         & ((F.col("from_address") == p) | (F.col("to_address") == p)))
    zero = F.lit(0).cast(RAW_TYPE)
    signed = ((F.when(F.col("to_address") == p, F.col("value_raw")).otherwise(zero)
               - F.when(F.col("from_address") == p, F.col("value_raw")).otherwise(zero))
              .cast(RAW_TYPE))
    is_t, is_q = F.col("token_address") == t, F.col("token_address") == q
    daily = moves.groupBy("day").agg(
        F.sum(F.when(is_t, signed).otherwise(zero)).cast(RAW_TYPE).alias("t_flow"),
        F.count(F.when(is_t, 1)).alias("t_moves"),
        F.sum(F.when(is_q, signed).otherwise(zero)).cast(RAW_TYPE).alias("q_flow"),
        F.count(F.when(is_q, 1)).alias("q_moves"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", "t_moves", "q_moves",
                        F.sum("t_flow").over(w).cast(RAW_TYPE).alias("t_bal"),
                        F.sum("q_flow").over(w).cast(RAW_TYPE).alias("q_bal"))


def pool_balances(events: DataFrame, pool: str, token: str, quote: str,
                  decimals: int = 18) -> DataFrame:
    """Running balances of a token and its quote asset held at ``pool``, in one pass.

    One row per day the token moved from or to the pool; ``quote_balance`` is
    null on days the quote asset did not move there.
    Columns: day, token_balance, quote_balance.
    """
    running = _pool_running(events, pool, token, quote)
    return (running.where(F.col("t_moves") > 0)
            .select("day", scale(F.col("t_bal"), decimals).alias("token_balance"),
                    F.when(F.col("q_moves") > 0, scale(F.col("q_bal"), decimals))
                    .alias("quote_balance")))


def carry_forward(series: DataFrame, start: str | dt.date, as_of: str | dt.date) -> DataFrame:
    """A series with one row per day, repeated on every calendar day in
    ``[start, as_of]`` until its next row: each day gets the latest row at or
    before it.  Days before the first row get nothing.

    The window has no partition key, so ``series`` must be daily rows of one
    asset or pool, whose number the calendar bounds.
    """
    nxt = F.coalesce(F.lead("day").over(Window.orderBy("day")),
                     F.date_add(F.lit(as_date(as_of)), 1))
    return expand_intervals(series.withColumn("next_day", nxt), start, as_of)


def filled_pool_liquidity(events: DataFrame, pool: str, token: str, quote: str,
                          token_prices: DataFrame, quote_prices: DataFrame,
                          start: str | dt.date, as_of: str | dt.date,
                          decimals: int = 18) -> DataFrame:
    """Pool balances and USD liquidity on every calendar day in ``[start, as_of]``.

    Unlike :func:`pool_valuation`, balances are carried over days without a
    transfer at the pool and each side is valued with the latest known USD
    price at or before the day (``token_prices``: day, price; ``quote_prices``:
    day, quote_price).  Rows start on the first day either asset moved at the
    pool; liquidity stays null until both prices are known.
    Columns: day, token_balance, quote_balance, token_price, quote_price, liquidity.
    """
    balances = carry_forward(_pool_running(events, pool, token, quote)
                             .select("day", "t_bal", "q_bal"), start, as_of)
    tp = carry_forward(token_prices.where(F.col("price").isNotNull())
                       .select("day", F.col("price").alias("token_price")), start, as_of)
    qp = carry_forward(quote_prices.where(F.col("quote_price").isNotNull())
                       .select("day", "quote_price"), start, as_of)
    j = balances.join(tp, "day", "left").join(qp, "day", "left")
    tb, qb = scale(F.col("t_bal"), decimals), scale(F.col("q_bal"), decimals)
    return j.select("day", tb.alias("token_balance"), qb.alias("quote_balance"),
                    "token_price", "quote_price",
                    (tb * F.col("token_price") + qb * F.col("quote_price")).alias("liquidity"))


def pool_valuation(balances: DataFrame, price: DataFrame,
                   quote_prices: DataFrame | None = None) -> DataFrame:
    """Liquidity on each day the token moved at the pool, matched on exact days.

    ``token_balance * price + quote_balance``; with ``quote_prices`` the quote
    side is valued in USD too.  Nothing is carried forward, so a day without
    a quote movement or a price has null liquidity.
    """
    j = balances.join(price, "day", "left")
    quote_value = F.col("quote_balance")
    if quote_prices is not None:
        j = j.join(quote_prices, "day", "left")
        quote_value = quote_value * F.col("quote_price")
    liquidity = F.col("token_balance") * F.col("price") + quote_value
    return j.select("token_balance", "day", liquidity.alias("liquidity"), "quote_balance")


_PAIR_GROUP = ["day", "block_time", "direction"]


def _paired_side_total(mine: DataFrame, other: DataFrame, m: str) -> DataFrame:
    """Per day, the sum of ``m`` over the distinct (``m``, other) pairs of the day.

    ``mine`` and ``other`` hold distinct amounts per group (day, block time,
    direction).  An amount found in one group only pairs with exactly that
    group's distinct counterparts, so it adds ``amount * count`` and no pair
    is built.  Only an amount repeated across groups of its day can meet the
    same counterpart twice; for those amounts alone the pairs are listed and
    made distinct.  Columns: day, ``m``.
    """
    counterparts = other.groupBy(*_PAIR_GROUP).agg(F.count(F.lit(1)).alias("_n"))
    groups = mine.groupBy("day", m).agg(F.count(F.lit(1)).alias("_groups"))
    annotated = mine.join(groups, ["day", m])
    once = (annotated.where(F.col("_groups") == 1).join(counterparts, _PAIR_GROUP)
            .select("day", (F.col(m) * F.col("_n")).cast(RAW_TYPE).alias("_part")))
    repeated = (annotated.where(F.col("_groups") > 1).drop("_groups")
                .join(other, _PAIR_GROUP).drop("block_time", "direction").distinct()
                .select("day", F.col(m).alias("_part")))
    return (once.unionByName(repeated).groupBy("day")
            .agg(F.sum("_part").cast(RAW_TYPE).alias(m)))


def paired_transfer_reserves(events: DataFrame, pool: str, token: str, quote: str,
                             decimals: int = 18) -> DataFrame:
    """Pool reserves from token and quote transfers paired by timestamp and direction.

    Each transfer into the pool is signed +, out of it -.  Every token
    movement pairs with every quote movement of the pool at the same block
    time and direction; unpaired movements are lost.  Repeated (day, token
    amount, quote amount) pairs count once, and the result is the running sum
    of the remaining pairs through each day.

    The pairs are never listed group by group: the day's sums over distinct
    pairs are counted from distinct amounts per group (see
    :func:`_paired_side_total`), so a block with many movements costs its
    movements, not their product.
    """
    p = pool.lower()
    moves = (events.where((F.col("from_address") == p) | (F.col("to_address") == p))
             .select("token_address", "block_time", "day",
                     F.inline(F.array(
                         F.struct(F.lit("in").alias("direction"),
                                  F.when(F.col("to_address") == p, F.col("value_raw"))
                                  .cast(RAW_TYPE).alias("amount")),
                         F.struct(F.lit("out").alias("direction"),
                                  F.when(F.col("from_address") == p, negate(F.col("value_raw")))
                                  .alias("amount"))))))
    moves = moves.where(F.col("amount").isNotNull())

    def side(asset: str, name: str) -> DataFrame:
        return (moves.where(F.col("token_address") == asset.lower())
                .select(*_PAIR_GROUP, F.col("amount").alias(name)).distinct())

    tokens, quotes = side(token, "t"), side(quote, "q")
    daily = (_paired_side_total(tokens, quotes, "t")
             .join(_paired_side_total(quotes, tokens, "q"), "day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day",
                        scale(F.sum("t").over(w).cast(RAW_TYPE), decimals).alias("token_reserve"),
                        scale(F.sum("q").over(w).cast(RAW_TYPE), decimals).alias("quote_reserve"))


def label_snapshots(snapshots: DataFrame, token: str, label: str,
                    start: str | dt.date, pool_ids: list[str] | None = None) -> DataFrame:
    """The studied pools' snapshots from ``start``, with the token labelled.

    Pools are ``pool_ids`` if given, else every pool that ever held ``token``
    (a semi-join on the distinct pool ids).  The token's rows get ``label``
    as symbol; other assets keep their symbol with a null balance.  Columns:
    day, pool_id, symbol, balance.
    """
    t = token.lower()
    if pool_ids is not None:
        chosen = snapshots.where(F.col("pool_id").isin([x.lower() for x in pool_ids]))
    else:
        holders = snapshots.where(F.col("token_address") == t).select("pool_id").distinct()
        chosen = snapshots.join(holders, "pool_id", "left_semi")
    is_token = F.col("token_address") == t
    return (chosen.where(F.col("day") >= F.lit(as_date(start)))
            .select("day", "pool_id",
                    F.when(is_token, F.lit(label)).otherwise(F.col("token_symbol")).alias("symbol"),
                    F.when(is_token, F.col("token_balance")).alias("balance")))


def gap_filled_balances(rows: DataFrame, keys: list[str], start: str | dt.date,
                        as_of: str | dt.date, value: str = "balance") -> DataFrame:
    """The latest snapshot value per group on every calendar day in ``[start, as_of]``.

    Several rows of a group on one day collapse to the largest value (nulls
    lowest).  A snapshot holds until the day before the group's next
    snapshot, the last one through ``as_of``; nothing precedes a group's first
    snapshot.  Null keys form their own group.
    """
    daily = rows.groupBy(*keys, "day").agg(F.max(value).alias(value))
    w = Window.partitionBy(*keys).orderBy("day")
    spans = daily.withColumn("next_day", F.coalesce(F.lead("day").over(w),
                                                    F.date_add(F.lit(as_date(as_of)), 1)))
    return expand_intervals(spans, start, as_of).select("day", *keys, value)


def weighted_pool_balance(snapshots: DataFrame, token: str, label: str,
                          start: str | dt.date, as_of: str | dt.date,
                          pool_ids: list[str] | None = None) -> DataFrame:
    """Gap-filled daily balance of the token, with rows for co-held assets, oldest first."""
    labelled = label_snapshots(snapshots, token, label, start, pool_ids)
    return (gap_filled_balances(labelled, ["pool_id", "symbol"], start, as_of)
            .select("day", "pool_id", "symbol", "balance").orderBy("day"))


def token_holdings_by_venue(events: DataFrame, pairs: dict[str, str], snapshots: DataFrame,
                            token: str, token_prices: DataFrame, start: str | dt.date,
                            as_of: str | dt.date, decimals: int = 18) -> DataFrame:
    """Daily balance and USD value of ``token`` held in each liquidity venue.

    ``pairs`` maps a venue name to its pair address; the pairs' balances are
    rebuilt from transfers in one pass (a transfer between two pairs moves
    both) and carried over days without a transfer.  Every weighted pool
    whose snapshots hold the token is a ``weighted`` venue, its latest
    snapshot carried forward (earlier snapshots seed the calendar).  Values
    use the latest known token price (``token_prices``: day, price) at or
    before the day.  Rows cover ``[start, as_of]`` from each holder's first
    balance on.  Columns: day, venue, holder, token_balance, token_price,
    value_usd.
    """
    venues = {address.lower(): venue for venue, address in pairs.items()}
    addresses = list(venues)
    venue_of = F.create_map(*[F.lit(x) for a, v in venues.items() for x in (a, v)])
    touching = events.where(F.col("from_address").isin(addresses)
                            | F.col("to_address").isin(addresses))
    legs = signed_legs(touching, token).where(F.col("address").isin(addresses))
    intervals = validity_intervals(running_balance(daily_net_flow(legs), keys=["address"]),
                                   as_of, keys=["address"])
    pair_rows = expand_intervals(intervals, start, as_of).select(
        "day", venue_of[F.col("address")].alias("venue"), F.col("address").alias("holder"),
        scale(F.col("balance"), decimals).alias("token_balance"))
    held = snapshots.where(F.col("token_address") == F.lit(token.lower())).select(
        "day", "pool_id", F.col("token_balance").alias("balance"))
    pool_rows = gap_filled_balances(held, ["pool_id"], start, as_of).select(
        "day", F.lit("weighted").alias("venue"), F.col("pool_id").alias("holder"),
        F.col("balance").alias("token_balance"))
    prices = carry_forward(token_prices.where(F.col("price").isNotNull())
                           .select("day", F.col("price").alias("token_price")), start, as_of)
    return (pair_rows.unionByName(pool_rows).join(prices, "day", "left")
            .select("day", "venue", "holder", "token_balance", "token_price",
                    (F.col("token_balance") * F.col("token_price")).alias("value_usd")))


def weighted_pool_tvl(snapshots: DataFrame, prices: DataFrame, token: str,
                      start: str | dt.date, as_of: str | dt.date) -> DataFrame:
    """Daily USD value of every weighted pool whose snapshots hold ``token``.

    Each asset of such a pool keeps its latest snapshot balance (see
    :func:`gap_filled_balances`) and is valued at the latest daily mean
    minute price of its contract on the pool's chain, at or before the day
    (earlier days seed the calendar).  Everything joined is one row per day
    and asset, so the joins are small and keyed.
    Columns: day, pool_id, assets, priced_assets, tvl_usd (the sum over
    assets with both a balance and a price; null when there is none).
    """
    holding = snapshots.where(F.col("token_address") == F.lit(token.lower())).select("pool_id")
    held = (snapshots.join(holding.distinct(), "pool_id", "left_semi")
            .select("day", "blockchain", "pool_id", "token_address",
                    F.col("token_balance").alias("balance")))
    filled = gap_filled_balances(held, ["blockchain", "pool_id", "token_address"], start, as_of)
    daily_prices = (prices.where(F.col("price").isNotNull())
                    .groupBy(utc_day("minute").alias("day"), "blockchain",
                             F.lower("contract_address").alias("token_address"))
                    .agg(F.avg("price").alias("price")))
    latest = expand_intervals(validity_intervals(daily_prices, as_of,
                                                 keys=["blockchain", "token_address"]),
                              start, as_of)
    value = F.col("balance") * F.col("price")
    return (filled.join(latest, ["day", "blockchain", "token_address"], "left")
            .groupBy("day", "pool_id")
            .agg(F.count(F.lit(1)).alias("assets"), F.count(value).alias("priced_assets"),
                 F.sum(value).alias("tvl_usd")))
