"""Named jobs: each reads a data folder of raw tables and returns one result.

Every function here takes ``(spark, data_dir)``, reads the raw tables it
needs with their schemas, applies the standard report parameters
(:data:`tokenflow.plans.context.DEFAULT_PARAMS`) and returns a lazy DataFrame.
Jobs that keep state also take ``state_dir``, a shared folder to resume from.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.dates import as_date
from tokenflow.operators import activity, holdings, ledger, markets, networks, pools, pricing, wide_ledger
from tokenflow.session import scratch_path, written
from tokenflow.sources import cleaning, ingest
from tokenflow.plans.context import DEFAULT_PARAMS, Study
from tokenflow.sources import lookups

# ------------------------------------------------------------------ ledger


def token_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimals of the studied token in its chain's metadata."""
    s = Study(spark, data_dir)
    return lookups.token_decimals(s.raw("erc20_tokens"), s.token, s.params.chain)


def signed_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit and debit legs of every transfer of the studied token."""
    s = Study(spark, data_dir)
    return ledger.signed_legs(s.token_events(), s.token)


def daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact net amount per address and day of the studied token."""
    s = Study(spark, data_dir)
    return ledger.daily_net_flow(ledger.signed_legs(s.token_events(), s.token))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day raw balance of each address on its active days."""
    s = Study(spark, data_dir)
    return ledger.active_balances(s.token_events(), s.token)


def validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active-day balances with the day each stops holding."""
    s = Study(spark, data_dir)
    return ledger.validity_intervals(ledger.active_balances(s.token_events(), s.token),
                                     s.params.as_of)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's raw balance on every calendar day of the report window."""
    s = Study(spark, data_dir)
    p = s.params
    intervals = ledger.validity_intervals(ledger.active_balances(s.token_events(), s.token), p.as_of)
    return ledger.forward_fill(intervals, p.holders_start, p.as_of).select("address", "day", "balance")


def daily_holder_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled balance of every holder on every calendar day it holds."""
    s = Study(spark, data_dir)
    p = s.params
    return ledger.daily_holder_balances(s.token_events(), s.token, p.holders_start, p.as_of,
                                        p.decimals)


def daily_holder_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of positive-balance addresses per calendar day."""
    s = Study(spark, data_dir)
    p = s.params
    return ledger.daily_holder_count(s.token_events(), s.token, p.holders_start, p.as_of)


def daily_mints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled amount minted per day."""
    s = Study(spark, data_dir)
    return ledger.daily_mints(s.token_events(), s.token, s.params.decimals)


def daily_burns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled amount burned per day, negative."""
    s = Study(spark, data_dir)
    return ledger.daily_burns(s.token_events(), s.token, s.params.decimals)


def cumulative_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running supply on every calendar and mint/burn day."""
    s = Study(spark, data_dir)
    p = s.params
    return ledger.cumulative_supply(s.token_events(), s.token, p.holders_start, p.as_of, p.decimals)


def supply_and_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supply and holders report, newest day first."""
    s = Study(spark, data_dir)
    p = s.params
    return ledger.supply_and_holders(s.token_events(), s.token, p.holders_start, p.as_of,
                                     p.decimals)


def holder_balances_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holder and its balance at the end of the report's last day."""
    s = Study(spark, data_dir)
    return ledger.holder_balances_as_of(s.token_events(), s.token, s.params.as_of, s.params.decimals)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily supply against summed balances; raises if any day disagrees."""
    s = Study(spark, data_dir)
    p = s.params
    result = written(ledger.ledger_reconciliation(s.token_events(), s.token, p.holders_start, p.as_of), "reconciliation")
    bad = result.where("NOT matches").limit(1).collect()
    if bad:
        raise AssertionError(f"ledger does not reconcile on {bad[0]['day']}: {bad[0].asDict()}")
    return result


# ------------------------------------------------------------------ prices


def daily_quote_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean minute price of the quote symbol."""
    s = Study(spark, data_dir)
    return pricing.daily_quote_price(s.prices(), s.params.quote_symbol)


def daily_price_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean minute price of every symbol."""
    return pricing.daily_price_by_symbol(Study(spark, data_dir).prices())


def _uniswap_pair(s: Study) -> str:
    return s.pair("uniswap")


def swap_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct daily swap ratios of the studied uniswap pair."""
    s = Study(spark, data_dir)
    return pricing.swap_ratios(s.swaps(), _uniswap_pair(s))


def daily_swap_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of the distinct swap ratios of the studied uniswap pair."""
    s = Study(spark, data_dir)
    return pricing.daily_swap_ratio(pricing.swap_ratios(s.swaps(), _uniswap_pair(s)))


def cross_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily token USD price from the swap ratio and the quote price."""
    s = Study(spark, data_dir)
    ratio = pricing.daily_swap_ratio(pricing.swap_ratios(s.swaps(), _uniswap_pair(s)))
    return pricing.cross_price(ratio, pricing.daily_quote_price(s.prices(), s.params.quote_symbol))


def priceable_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that may price the studied token."""
    s = Study(spark, data_dir)
    p = s.params
    kept = pricing.priceable_trades(s.token_trades(), s.token, p.chain, p.dust_raw)
    return kept.select("blockchain", "tx_hash", "evt_index", "block_time", "token_bought_address",
                       "token_sold_address", "token_bought_amount_raw", "token_sold_amount_raw",
                       "amount_usd")


def trade_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD price per whole studied token of each trade involving it."""
    s = Study(spark, data_dir)
    return pricing.trade_unit_price(s.token_trades(), s.token, s.params.decimals)


def daily_trade_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean trade price of the studied token after the cutoff day."""
    s = Study(spark, data_dir)
    p = s.params
    return pricing.daily_trade_price(s.token_trades(), s.token, p.trade_price_since, p.chain, p.dust_raw)


def daily_trade_price_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean trade price with every filter applied to buys and sells alike."""
    s = Study(spark, data_dir)
    p = s.params
    return pricing.daily_trade_price(s.token_trades(), s.token, p.trade_price_since, p.chain,
                                     p.dust_raw, strict=True)


def trade_price_all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean trade-implied USD price of every token with chain metadata."""
    s = Study(spark, data_dir)
    return pricing.trade_price_all_tokens(s.trades(), s.raw("erc20_tokens"), s.params.chain,
                                          s.params.dust_raw)


# ------------------------------------------------------------------ pairs


def daily_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last scaled reserves per day of the studied uniswap pair, one row per update."""
    s = Study(spark, data_dir)
    return pools.daily_reserves(s.syncs(), _uniswap_pair(s), s.params.tvl_since["uniswap"],
                                s.params.decimals)


def daily_reserves_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last raw reserves per registered pair and day."""
    s = Study(spark, data_dir)
    return pools.daily_reserves_all_pairs(s.syncs(), s.pairs())


def _pair_tvl(spark: SparkSession, data_dir: str, venue: str, per_event: bool = True) -> DataFrame:
    s = Study(spark, data_dir)
    p = s.params
    pair = s.pair(venue)
    quote_prices = pricing.daily_quote_price(s.prices(), p.quote_symbol)
    ratio = pricing.daily_swap_ratio(pricing.swap_ratios(s.swaps(), pair))
    token_prices = pricing.cross_price(ratio, quote_prices)
    reserves = pools.last_reserves(s.syncs(), pair, p.tvl_since[venue], p.decimals)
    daily = pools.reserve_valuation(reserves, token_prices, quote_prices)
    return pools.repeat_per_update(daily) if per_event else daily.drop("updates")


def reserve_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD value of the studied uniswap pair's reserves per reserve update."""
    return _pair_tvl(spark, data_dir, "uniswap")


def pair_tvl_uniswap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair TVL report of the uniswap ORBT/WETH pair, one row per reserve update."""
    return _pair_tvl(spark, data_dir, "uniswap")


def pair_tvl_sushiswap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair TVL report of the sushiswap ORBT/WETH pair, one row per reserve update."""
    return _pair_tvl(spark, data_dir, "sushiswap")


def pair_tvl_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair TVL report of the uniswap pair with one row per day."""
    return _pair_tvl(spark, data_dir, "uniswap", per_event=False)


# ------------------------------------------------------------------ pools


def _pool_inputs(spark: SparkSession, data_dir: str, venue: str):
    s = Study(spark, data_dir)
    pool = s.pair(venue)
    events = s.asset_events([s.token, s.quote])
    return s, pool, events


def pool_asset_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running token balance held by the studied uniswap pair."""
    s, pool, events = _pool_inputs(spark, data_dir, "uniswap")
    return pools.pool_asset_balance(events, pool, s.token, s.params.decimals)


def _pool_liquidity(spark: SparkSession, data_dir: str, venue: str, strict: bool = False,
                    usd_quote: bool = False) -> DataFrame:
    s, pool, events = _pool_inputs(spark, data_dir, venue)
    p = s.params
    balances = pools.pool_balances(events, pool, s.token, s.quote, p.decimals)
    price = pricing.daily_trade_price(s.token_trades(), s.token, p.trade_price_since, p.chain,
                                      p.dust_raw, strict)
    quote_prices = pricing.daily_quote_price(s.prices(), p.quote_symbol) if usd_quote else None
    return pools.pool_valuation(balances, price, quote_prices)


def pool_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liquidity of the uniswap pair from its balances and the trade price."""
    return _pool_liquidity(spark, data_dir, "uniswap")


def pool_liquidity_uniswap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool liquidity report of the uniswap ORBT/WETH pair."""
    return _pool_liquidity(spark, data_dir, "uniswap")


def pool_liquidity_sushiswap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool liquidity report of the sushiswap ORBT/WETH pair."""
    return _pool_liquidity(spark, data_dir, "sushiswap")


def pool_liquidity_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool liquidity of the uniswap pair with the quote side valued in USD."""
    return _pool_liquidity(spark, data_dir, "uniswap", usd_quote=True)


def paired_transfer_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserves of the uniswap pair from token and quote transfers paired in time."""
    s, pool, events = _pool_inputs(spark, data_dir, "uniswap")
    return pools.paired_transfer_reserves(events, pool, s.token, s.quote, s.params.decimals)


# ------------------------------------------------------------------ weighted pools


def label_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of the pools holding the studied token, labelled."""
    s = Study(spark, data_dir)
    p = s.params
    return pools.label_snapshots(s.snapshots(), s.token, p.weighted_pool_label, p.weighted_pool_start)


def weighted_pool_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled daily balances in the weighted pools holding the studied token."""
    s = Study(spark, data_dir)
    p = s.params
    return pools.weighted_pool_balance(s.snapshots(), s.token, p.weighted_pool_label,
                                       p.weighted_pool_start, p.as_of)


def pool_balances_all_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled daily balance of every token in every weighted pool."""
    s = Study(spark, data_dir)
    p = s.params
    snaps = s.snapshots().withColumnRenamed("token_balance", "balance")
    return pools.gap_filled_balances(snaps, ["pool_id", "token_address"], p.all_tokens_start, p.as_of)


# ------------------------------------------------------------------ all tokens, exact


def wide_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily net flow per address and token, any amount size."""
    return wide_ledger.wide_net_flow(Study(spark, data_dir).all_events())


def supply_all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cumulative supply of every token on its mint and burn days."""
    return wide_ledger.supply_all_tokens(Study(spark, data_dir).all_events())


def holders_all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily holder count of every token over the full calendar."""
    s = Study(spark, data_dir)
    return wide_ledger.holders_all_tokens(s.all_events(), s.params.all_tokens_start, s.params.as_of)


def pair_balances_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact running balance of each registered pair's two assets at the pair."""
    s = Study(spark, data_dir)
    return wide_ledger.pair_balances_all_pairs(s.all_events(), s.pairs())


def scaled_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer event with its amount in whole tokens."""
    s = Study(spark, data_dir)
    events = cleaning.transfer_events_any_value(s.raw("token_transfers"))
    return wide_ledger.scaled_transfers(events, s.raw("erc20_tokens"), s.params.chain)


# ------------------------------------------------------------------ ingestion


def _ingest(spark: SparkSession, result: ingest.Ingested, name: str, partition_by: str,
            columns: list[str]) -> DataFrame:
    """Write the clean table (partitioned) and its quarantine; return the clean table."""
    out = scratch_path(spark, f"ingest-{name}")
    ingest.write_partitioned(result.clean, f"{out}/clean", partition_by)
    result.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean").select(*columns)


def ingest_token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transfer events, partitioned by day, with bad rows quarantined."""
    s = Study(spark, data_dir)
    return _ingest(spark, ingest.clean_token_transfers(s.raw("token_transfers")),
                   "token_transfers", "day", ingest.CLEAN_TRANSFER_COLUMNS)


def ingest_dex_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trades keyed by chain, transaction and log position, partitioned by day."""
    raw = Study(spark, data_dir).raw("dex_trades")
    return _ingest(spark, ingest.clean_dex_trades(raw), "dex_trades", "block_date", raw.columns)


def ingest_pair_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean swap events of registered pairs, partitioned by day."""
    s = Study(spark, data_dir)
    raw = s.raw("pair_swaps")
    return _ingest(spark, ingest.clean_pair_swaps(raw, s.raw("pair_created")), "pair_swaps", "day",
                   raw.columns)


def ingest_pair_syncs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reserve-update events of registered pairs, partitioned by day."""
    s = Study(spark, data_dir)
    raw = s.raw("pair_syncs")
    return _ingest(spark, ingest.clean_pair_syncs(raw, s.raw("pair_created")), "pair_syncs", "day",
                   raw.columns)


def ingest_minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean minute prices, one per minute and contract, partitioned by day."""
    raw = Study(spark, data_dir).raw("minute_prices")
    return _ingest(spark, ingest.clean_minute_prices(raw), "minute_prices", "day", raw.columns)


def ingest_pool_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean weighted-pool snapshots, partitioned by day."""
    raw = Study(spark, data_dir).raw("pool_liquidity")
    result = ingest.clean_pool_liquidity(raw)
    out = scratch_path(spark, "ingest-pool_liquidity")
    ingest.write_partitioned(result.clean.withColumn("snapshot_day", F.col("day")), f"{out}/clean", "snapshot_day")
    return spark.read.parquet(f"{out}/clean").select(*raw.columns)


def _state_path(spark: SparkSession, name: str, state_dir: str | None) -> str:
    """Where a job keeps its state.

    Below ``state_dir`` a later call goes on from what earlier ones processed;
    without it every call starts afresh in a scratch folder.
    """
    return f"{state_dir.rstrip('/')}/{name}" if state_dir else scratch_path(spark, name)


def upsert_token_transfers(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge transfer deliveries year by year into a clean table; return the table."""
    from tokenflow.sources.upsert import TransferTable
    from tokenflow.streaming.batches import delivery_cutoffs

    raw = Study(spark, data_dir).raw("token_transfers")
    table = TransferTable(spark, _state_path(spark, "upsert-token_transfers", state_dir))
    table.run(raw, delivery_cutoffs(raw, months=12))
    return table.read()


# ------------------------------------------------------------------ streams


def _stream_job(spark: SparkSession, name: str, state_dir: str | None):
    from tokenflow.streaming.streams import StreamJob

    return StreamJob(_state_path(spark, f"stream-{name}", state_dir))


def stream_address_balances(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Exact balance of every address and token, maintained from the transfer stream."""
    from tokenflow.sources.tables import table_path
    from tokenflow.streaming import streams

    job = _stream_job(spark, "address_balances", state_dir)
    streams.run_address_balances(spark, table_path(data_dir, "token_transfers"), job)
    return streams.address_balances(spark, job)


def stream_daily_supply(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily minted, burned and cumulative supply of the studied token, from the stream."""
    from tokenflow.sources.tables import table_path
    from tokenflow.streaming import streams

    s = Study(spark, data_dir)
    job = _stream_job(spark, "daily_supply", state_dir)
    streams.run_daily_supply(spark, table_path(data_dir, "token_transfers"), job, s.token)
    return streams.daily_supply(spark, job, s.params.decimals)


def stream_holder_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily holder counts of every token, maintained from the transfer stream."""
    from tokenflow.sources.tables import table_path
    from tokenflow.streaming import streams

    s = Study(spark, data_dir)
    job = _stream_job(spark, "holder_counts", state_dir)
    streams.run_daily_flows(spark, table_path(data_dir, "token_transfers"), job)
    return streams.holder_counts(spark, job, s.params.all_tokens_start, s.params.as_of)


def stream_trade_prices(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily mean trade price of every token with chain metadata, from the trade stream."""
    from tokenflow.sources.tables import table_path
    from tokenflow.streaming import streams

    s = Study(spark, data_dir)
    job = _stream_job(spark, "trade_prices", state_dir)
    streams.run_trade_prices(spark, table_path(data_dir, "dex_trades"), job, s.raw("erc20_tokens"),
                             s.params.chain, s.params.dust_raw)
    return streams.trade_prices(spark, job)


def trading_sessions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bursts of trades of every pool, ended by six quiet hours, from the trade stream."""
    from tokenflow.sources.tables import table_path
    from tokenflow.streaming import sessions

    job = _stream_job(spark, "trading_sessions", state_dir)
    sessions.run_trading_sessions(spark, table_path(data_dir, "dex_trades"), job)
    return sessions.trading_sessions(spark, job)


def stream_trade_reconciliation(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Swaps whose trade had not reached the curated table a day later, from both streams."""
    from tokenflow.sources.tables import table_path
    from tokenflow.streaming import trade_alerts

    job = trade_alerts.AlertJob(_state_path(spark, "stream-trade_alerts", state_dir))
    trade_alerts.run_trade_alerts(spark, table_path(data_dir, "pair_swaps"), table_path(data_dir, "dex_trades"), job)
    return trade_alerts.trade_alerts(spark, job)


def stream_daily_reserves_all_pairs(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each registered pair's last daily reserves, maintained from the reserve-update stream."""
    from tokenflow.sources.tables import table_path
    from tokenflow.streaming import streams

    s = Study(spark, data_dir)
    job = _stream_job(spark, "daily_reserves", state_dir)
    streams.run_daily_reserves(spark, table_path(data_dir, "pair_syncs"), job, s.pairs())
    return streams.daily_reserves(spark, job)


def stream_pair_tvl(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The uniswap pair TVL report, maintained from the swap, reserve-update and price streams."""
    from tokenflow.sources.tables import table_path
    from tokenflow.streaming import streams

    s = Study(spark, data_dir)
    p = s.params
    job = streams.PairTvlJob(_state_path(spark, "stream-pair_tvl", state_dir))
    streams.run_pair_tvl(spark, table_path(data_dir, "pair_swaps"), table_path(data_dir, "pair_syncs"),
                         table_path(data_dir, "minute_prices"), job, _uniswap_pair(s), s.pairs(),
                         p.quote_symbol, p.tvl_since["uniswap"])
    return streams.pair_tvl(spark, job, p.decimals)


def stream_top_holders_share(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The top-holders concentration report from flows maintained by the transfer stream."""
    from tokenflow.sources.tables import table_path
    from tokenflow.streaming import streams

    s = Study(spark, data_dir)
    p = s.params
    job = _stream_job(spark, "token_flows", state_dir)
    streams.run_token_flows(spark, table_path(data_dir, "token_transfers"), job, s.token)
    pairs = s.pairs().select(F.col("pair_address").alias("address"))
    return ledger.top_holders_from_flows(streams.token_flows(spark, job), p.holders_start, p.as_of,
                                         p.top_holders, pairs, p.decimals)


def stream_holder_churn(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily new and lost holders of the studied token from flows maintained by the transfer stream."""
    from tokenflow.sources.tables import table_path
    from tokenflow.streaming import streams

    s = Study(spark, data_dir)
    p = s.params
    job = _stream_job(spark, "token_flows", state_dir)
    streams.run_token_flows(spark, table_path(data_dir, "token_transfers"), job, s.token)
    return ledger.holder_churn_from_flows(streams.token_flows(spark, job), p.holders_start, p.as_of)


def refresh_supply_and_holders(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Refresh the supply and holders report year by year of deliveries; return the table."""
    from tokenflow.streaming.batches import delivery_cutoffs
    from tokenflow.streaming.refresh import SupplyHoldersRefresh

    s = Study(spark, data_dir)
    p = s.params
    raw = s.raw("token_transfers")
    job = SupplyHoldersRefresh(spark, _state_path(spark, "refresh-supply_and_holders", state_dir), s.token,
                               p.holders_start, p.as_of, p.decimals)
    job.run(raw, delivery_cutoffs(raw, months=12))
    return job.report()


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six reports for the standard as-of date; return one row per written report."""
    from tokenflow.plans.reports import run_all_reports as write_reports

    paths = write_reports(spark, data_dir, scratch_path(spark, "reports"))
    summary = None
    for name, path in paths.items():
        part = spark.read.parquet(path).select(F.lit(name).alias("report"), F.lit(path).alias("path"),
                                               F.count(F.lit(1)).alias("rows"))
        summary = part if summary is None else summary.unionByName(part)
    return summary


# ------------------------------------------------------------------ further reports


def holder_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily holders of the studied token per balance band."""
    s = Study(spark, data_dir)
    p = s.params
    return ledger.holder_distribution(s.token_events(), s.token, p.holders_start, p.as_of, p.decimals)


def pair_volume_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quote-asset volume and its USD value for the studied uniswap pair."""
    s = Study(spark, data_dir)
    quote_prices = pricing.daily_quote_price(s.prices(), s.params.quote_symbol)
    return pricing.daily_swap_volume(s.swaps(), _uniswap_pair(s), quote_prices, s.params.decimals)


def top_holders_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of the studied token's supply held by its largest holders, pairs excluded."""
    s = Study(spark, data_dir)
    p = s.params
    pairs = s.pairs().select(F.col("pair_address").alias("address"))
    return ledger.top_holders_share(s.token_events(), s.token, p.holders_start, p.as_of,
                                    p.top_holders, pairs, p.decimals)


def pool_liquidity_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniswap pair balances on every calendar day, both sides valued at the latest USD price."""
    s, pool, events = _pool_inputs(spark, data_dir, "uniswap")
    p = s.params
    token_prices = pricing.daily_trade_price(s.token_trades(), s.token, p.trade_price_since, p.chain,
                                             p.dust_raw)
    quote_prices = pricing.daily_quote_price(s.prices(), p.quote_symbol)
    return pools.filled_pool_liquidity(events, pool, s.token, s.quote, token_prices, quote_prices,
                                       p.holders_start, p.as_of, p.decimals)


def token_holdings_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily balance and USD value of the studied token in each exchange pair and weighted pool."""
    s = Study(spark, data_dir)
    p = s.params
    pairs = {venue: s.pair(venue) for venue in ("uniswap", "sushiswap")}
    token_prices = pricing.daily_trade_price(s.token_trades(), s.token, p.trade_price_since, p.chain,
                                             p.dust_raw)
    return pools.token_holdings_by_venue(s.token_events(), pairs, s.snapshots(), s.token,
                                         token_prices, p.holders_start, p.as_of, p.decimals)


def holder_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily numbers of new and lost holders of the studied token, and its holders."""
    s = Study(spark, data_dir)
    p = s.params
    return ledger.holder_churn(s.token_events(), s.token, p.holders_start, p.as_of)


def weighted_pool_tvl_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily USD value of all assets in the weighted pools that hold the studied token."""
    s = Study(spark, data_dir)
    p = s.params
    return pools.weighted_pool_tvl(s.snapshots(), s.prices(), s.token, p.weighted_pool_start,
                                   p.as_of)


def holder_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily holders of the studied token by the month they first held it."""
    s = Study(spark, data_dir)
    p = s.params
    return ledger.holder_cohorts(s.token_events(), s.token, p.holders_start, p.as_of)


def pair_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly open, high, low, close and volume of every exchange pair."""
    s = Study(spark, data_dir)
    return markets.pair_candles(s.swaps(), s.pairs(), s.tokens(), s.params.chain)


def reconcile_trades_with_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the curated trades miss or contradict the swap events of the exchange pairs."""
    s = Study(spark, data_dir)
    return markets.trade_problems(s.trades(), s.swaps(), s.pairs(), s.params.chain)


def wallet_net_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD worth of everything each address holds at the end of the report's last day."""
    s = Study(spark, data_dir)
    prices = pricing.daily_contract_price(s.prices(), s.params.chain)
    return wide_ledger.wallet_net_worth(s.all_events(), s.tokens(), prices, s.params.as_of, s.params.chain)


def token_report_to_date(spark: SparkSession, data_dir: str, token_symbol: str = "USDX",
                         as_of: str | dt.date | None = None) -> DataFrame:
    """Holders, supply, price and market value of any token for every day up to ``as_of``.

    ``as_of`` is today (UTC) unless given.  The report is written as a table
    below the job's scratch folder and read back.
    """
    last = as_date(as_of) if as_of else dt.datetime.now(dt.timezone.utc).date()
    s = Study(spark, data_dir, replace(DEFAULT_PARAMS, token_symbol=token_symbol, as_of=last))
    p = s.params
    decimals = lookups.token_decimals(s.raw("erc20_tokens"), s.token, p.chain).first()["decimals"]
    report = ledger.supply_and_holders(s.token_events(), s.token, p.holders_start, last, decimals)
    prices = (pricing.daily_contract_price(s.prices(), p.chain).where(F.col("token_address") == s.token)
              .select("day", "price"))
    path = scratch_path(spark, "token-report")
    (report.join(pools.carry_forward(prices, p.holders_start, last), "day", "left")
     .withColumn("market_value", F.col("supply") * F.col("price")).write.parquet(path))
    return spark.read.parquet(path)


# ------------------------------------------------------------------ holders in depth


def _token_prices(s: Study) -> DataFrame:
    """Daily mean price of the studied token's contract."""
    return pricing.daily_contract_price(s.prices(), s.params.chain).where(F.col("token_address") == s.token)


def holder_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source that each holder's first tokens came from, through any number of senders."""
    s = Study(spark, data_dir)
    return networks.holder_origins(s.first_token_events(), s.token, s.pairs())


def holder_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each present holding of the studied token cost, and what it is worth."""
    s = Study(spark, data_dir)
    return holdings.holder_cost_basis(s.first_token_events(), s.token, _token_prices(s), s.params.as_of, s.params.decimals)


def holder_balance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily median and upper percentiles of holder balances of the studied token."""
    s = Study(spark, data_dir)
    p = s.params
    return holdings.holder_balance_percentiles(s.first_token_events(), s.token, p.holders_start, p.as_of, p.decimals)


def realised_profit_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly proceeds and cost of disposals of the studied token, first in, first out."""
    s = Study(spark, data_dir)
    return holdings.realised_profit_fifo(s.first_token_events(), s.token, _token_prices(s), s.params.decimals)


def holder_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed monthly reward shared out among the holders of the studied token."""
    s = Study(spark, data_dir)
    return holdings.holder_rewards(s.first_token_events(), s.token, s.pairs(), s.params.holders_start, s.params.as_of)


def missing_transfer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that had sent more of a token than the delivered transfers gave them."""
    return wide_ledger.missing_transfer_history(Study(spark, data_dir).first_events())


def venue_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which two exchange pairs priced the same assets differently."""
    s = Study(spark, data_dir)
    return markets.venue_price_gaps(s.syncs(), s.pairs())


def liquidity_provider_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fees and price effect of providing liquidity to each exchange pair."""
    s = Study(spark, data_dir)
    return markets.liquidity_provider_returns(s.swaps(), s.syncs())


def transfers_at_minute_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer valued at the last minute price known when it happened."""
    s = Study(spark, data_dir)
    return markets.transfers_at_minute_price(s.first_events(), s.prices(), s.tokens(), s.params.chain)


def circular_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of addresses that send a token round in circles within a month."""
    s = Study(spark, data_dir)
    return networks.circular_transfers(s.first_events(), s.pairs())


def active_addresses_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of addresses that used each token in every month and year and over all days."""
    s = Study(spark, data_dir)
    summaries = written(activity.daily_summaries(s.raw("token_transfers")), "active-addresses")
    return activity.active_addresses(summaries, activity.calendar_ranges(s.params.all_tokens_start, s.params.as_of))
