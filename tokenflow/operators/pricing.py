"""Prices: minute-price means, swap ratios, cross prices and trade prices.

All means are plain (unweighted) ``avg`` aggregates, which Spark computes as
partial sums and counts on each partition before the shuffle, so a hot day or
a hot pair never lands on one task as raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenflow.functions.dates import as_date, utc_day
from tokenflow.sources.cleaning import norm_hex


def daily_quote_price(prices: DataFrame, symbol: str = "WETH") -> DataFrame:
    """Plain daily mean of minute USD prices of ``symbol`` (matched exactly).

    Contracts sharing the symbol are averaged together and every row counts,
    repeats and outliers included.  Columns: day, quote_price.
    """
    return (prices.where((F.col("symbol") == symbol) & F.col("price").isNotNull())
            .groupBy(utc_day("minute").alias("day"))
            .agg(F.avg("price").alias("quote_price")))


def daily_price_by_symbol(prices: DataFrame) -> DataFrame:
    """Daily mean minute USD price of every symbol.  Columns: day, symbol, price."""
    return (prices.where(F.col("price").isNotNull())
            .groupBy(utc_day("minute").alias("day"), "symbol")
            .agg(F.avg("price").alias("price")))


def daily_contract_price(prices: DataFrame, chain: str = "ethereum") -> DataFrame:
    """Daily mean minute price of every token contract of one chain."""
    return (prices.where((F.col("blockchain") == chain) & F.col("price").isNotNull())
            .groupBy(norm_hex("contract_address").alias("token_address"), utc_day("minute").alias("day"))
            .agg(F.avg("price").alias("price")))


def _dbl(name: str) -> Column:
    return F.col(name).cast("double")


def swap_ratios(swaps: DataFrame, pair: str) -> DataFrame:
    """Distinct (day, ratio) quote-per-token exchange ratios of one pair's swaps.

    A swap gives ``|amount0_out / amount1_in|`` when ``amount1_in`` is non-zero
    and ``|amount0_in / amount1_out|`` when ``amount1_out`` is non-zero, as
    doubles; one swap can give both.  The ratios assume side 0 is the quote
    and both assets have the same decimals.
    """
    s = swaps.where(F.col("pair_address") == F.lit(pair.lower()))
    ratios = F.array(
        F.when(F.col("amount1_in") != 0, F.abs(_dbl("amount0_out") / _dbl("amount1_in"))),
        F.when(F.col("amount1_out") != 0, F.abs(_dbl("amount0_in") / _dbl("amount1_out"))),
    )
    return (s.select(utc_day("block_time").alias("day"), F.explode(ratios).alias("ratio"))
            .where(F.col("ratio").isNotNull()).distinct())


def daily_swap_ratio(ratios: DataFrame) -> DataFrame:
    """Daily mean of the distinct ratios, not weighted by volume."""
    return ratios.groupBy("day").agg(F.avg("ratio").alias("ratio"))


def cross_price(daily_ratio: DataFrame, quote_prices: DataFrame) -> DataFrame:
    """Token USD price per swap day: ratio times the day's quote price (null without one)."""
    return (daily_ratio.join(quote_prices, "day", "left")
            .select("day", (F.col("ratio") * F.col("quote_price")).alias("token_price")))


def _is_token(col: str, token: str) -> Column:
    return F.col(col) == F.lit(token.lower())


def priceable_trades(trades: DataFrame, token: str, chain: str = "ethereum",
                     min_raw: int = 100, strict: bool = False) -> DataFrame:
    """Trades that may price ``token``.

    By default: buys of the token on ``chain``, and sells of the token on any
    chain whose two raw amounts are both above ``min_raw`` (buys skip the dust
    test, sells skip the chain test).  ``strict`` applies every test to both.
    """
    bought, sold = _is_token("token_bought_address", token), _is_token("token_sold_address", token)
    limit = F.lit(min_raw).cast("decimal(38,0)")
    not_dust = (F.col("token_bought_amount_raw") > limit) & (F.col("token_sold_amount_raw") > limit)
    on_chain = F.col("blockchain") == chain
    keep = (on_chain & (bought | sold) & not_dust) if strict else ((on_chain & bought) | (sold & not_dust))
    return trades.where(keep)


def trade_unit_price(trades: DataFrame, token: str, decimals: int = 18) -> DataFrame:
    """USD price per whole token implied by each trade of ``token``.

    ``amount_usd`` over the token-side amount in whole tokens, the bought side
    first; null when that amount is zero or ``amount_usd`` is null.  Columns:
    blockchain, tx_hash, evt_index, day, price.
    """
    bought, sold = _is_token("token_bought_address", token), _is_token("token_sold_address", token)
    raw = F.when(bought, F.col("token_bought_amount_raw")).otherwise(F.col("token_sold_amount_raw"))
    whole = raw.cast("double") / F.lit(float(10 ** decimals))
    return (trades.where(bought | sold)
            .select("blockchain", "tx_hash", "evt_index", utc_day("block_time").alias("day"),
                    F.try_divide(F.col("amount_usd"), whole).alias("price")))


def daily_trade_price(trades: DataFrame, token: str, since: str | dt.date,
                      chain: str = "ethereum", min_raw: int = 100, strict: bool = False,
                      decimals: int = 18) -> DataFrame:
    """Unweighted daily mean unit price over priceable trades, days after ``since``."""
    kept = priceable_trades(trades, token, chain, min_raw, strict)
    priced = trade_unit_price(kept, token, decimals)
    return (priced.where((F.col("day") > F.lit(as_date(since))) & F.col("price").isNotNull())
            .groupBy("day").agg(F.avg("price").alias("price")))


def trade_price_all_tokens(trades: DataFrame, tokens: DataFrame, chain: str = "ethereum",
                           min_raw: int = 100) -> DataFrame:
    """Daily mean USD price of every token on ``chain``, from the trades that price it.

    A trade prices its bought token when it is on ``chain`` and its sold token
    when both raw amounts are above ``min_raw``.  Decimals come from the
    token's metadata row on ``chain``; without it there is no price.  The
    metadata table is a small dimension, joined by key (Spark broadcasts it
    when its measured size allows).
    """
    limit = F.lit(min_raw).cast("decimal(38,0)")
    not_dust = (F.col("token_bought_amount_raw") > limit) & (F.col("token_sold_amount_raw") > limit)
    sides = F.array(
        F.when(F.col("blockchain") == chain,
               F.struct(F.col("token_bought_address").alias("token_address"),
                        F.col("token_bought_amount_raw").alias("raw"))),
        F.when(not_dust,
               F.struct(F.col("token_sold_address").alias("token_address"),
                        F.col("token_sold_amount_raw").alias("raw"))),
    )
    legs = (trades.select(utc_day("block_time").alias("day"), "amount_usd",
                          F.explode(sides).alias("leg"))
            .where(F.col("leg").isNotNull() & F.col("amount_usd").isNotNull())
            .select("day", "amount_usd", "leg.token_address", "leg.raw"))
    meta = (tokens.where(F.col("blockchain") == chain)
            .select(norm_hex("token_address").alias("token_address"), "decimals")
            .where(F.col("decimals").isNotNull()).dropDuplicates(["token_address"]))
    priced = legs.join(meta, "token_address").select(
        "token_address", "day",
        F.try_divide(F.col("amount_usd"),
                     F.col("raw").cast("double") / F.pow(F.lit(10.0), F.col("decimals").cast("double"))
                     ).alias("price"))
    return (priced.where(F.col("price").isNotNull())
            .groupBy("token_address", "day").agg(F.avg("price").alias("price")))


def daily_swap_volume(swaps: DataFrame, pair: str, quote_prices: DataFrame,
                      decimals: int = 18) -> DataFrame:
    """Daily traded amount of the pair's side-0 (quote) asset and its USD value.

    Each swap's quote volume is what went in plus what came out on side 0,
    summed exactly per day and scaled last; the USD value uses the day's mean
    quote price (null without one).  Columns: day, quote_volume, volume_usd.
    """
    s = swaps.where(F.col("pair_address") == F.lit(pair.lower()))
    daily = s.groupBy(utc_day("block_time").alias("day")).agg(
        F.sum(F.col("amount0_in") + F.col("amount0_out")).cast("decimal(38,0)").alias("raw"))
    volume = daily.select("day", (F.col("raw").cast("double") / F.lit(float(10 ** decimals)))
                          .alias("quote_volume"))
    return (volume.join(quote_prices, "day", "left")
            .select("day", "quote_volume", (F.col("quote_volume") * F.col("quote_price"))
                    .alias("volume_usd")))
