"""The six standard reports, written together for one ``as_of`` date.

:func:`run_all_reports` reads each raw table once.  The studied token's and
the quote asset's transfer events feed three reports, so they are cleaned
once and checkpointed to the shared checkpoint folder: the lineage is cut and
a lost executor costs a re-read of the checkpoint, not of the raw table.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.dates import as_date
from tokenflow.operators import ledger, pools, pricing
from tokenflow.plans.context import DEFAULT_PARAMS, ReportParams, Study
from tokenflow.session import ensure_checkpoint_dir

REPORTS = ("supply_and_holders", "pair_tvl_uniswap", "pair_tvl_sushiswap",
           "pool_liquidity_uniswap", "pool_liquidity_sushiswap", "weighted_pool_balance")


def build_reports(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS,
                  clean_dir: str | None = None) -> dict[str, DataFrame]:
    """Lazy DataFrames of the six reports over one data folder (and its clean tables)."""
    ensure_checkpoint_dir(spark)
    s = Study(spark, data_dir, params, clean_dir)
    p = params
    events = s.asset_events([s.token, s.quote]).checkpoint()
    token_events = events.where(F.col("token_address") == s.token)
    pairs = {venue: s.pair(venue) for venue in ("uniswap", "sushiswap")}
    studied = F.col("pair_address").isin(*pairs.values())
    swaps, syncs = s.swaps().where(studied).checkpoint(), s.syncs().where(studied).checkpoint()
    quote_prices = pricing.daily_quote_price(s.prices(), p.quote_symbol).checkpoint()
    trade_price = pricing.daily_trade_price(s.token_trades(), s.token, p.trade_price_since, p.chain,
                                            p.dust_raw).checkpoint()
    out: dict[str, DataFrame] = {
        "supply_and_holders": ledger.supply_and_holders(token_events, s.token, p.holders_start,
                                                        p.as_of, p.decimals),
        "weighted_pool_balance": pools.weighted_pool_balance(
            s.snapshots(), s.token, p.weighted_pool_label, p.weighted_pool_start, p.as_of),
    }
    for venue, pair in pairs.items():
        ratio = pricing.daily_swap_ratio(pricing.swap_ratios(swaps, pair))
        reserves = pools.last_reserves(syncs, pair, p.tvl_since[venue], p.decimals)
        out[f"pair_tvl_{venue}"] = pools.repeat_per_update(pools.reserve_valuation(
            reserves, pricing.cross_price(ratio, quote_prices), quote_prices))
        balances = pools.pool_balances(events, pair, s.token, s.quote, p.decimals)
        out[f"pool_liquidity_{venue}"] = pools.pool_valuation(balances, trade_price)
    return out


def run_all_reports(spark: SparkSession, data_dir: str, out_dir: str,
                    as_of: str | dt.date | None = None,
                    params: ReportParams = DEFAULT_PARAMS,
                    clean_dir: str | None = None) -> dict[str, str]:
    """Write the six reports for ``as_of`` (default: the parameters' date) as Parquet.

    With ``clean_dir`` the event tables are read from ingested clean tables
    (:func:`tokenflow.plans.warehouse.build_clean_tables`).  Returns the path
    of each written report table.
    """
    if as_of is not None:
        params = dataclasses.replace(params, as_of=as_date(as_of))
    paths = {}
    for name, df in build_reports(spark, data_dir, params, clean_dir).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths
