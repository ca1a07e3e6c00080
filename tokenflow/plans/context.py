"""The studied token, its quote asset, its pairs and the reports' parameters.

A :class:`Study` reads the raw tables of one data folder (lazily, with their
explicit schemas), resolves the studied token and quote asset by symbol in the
token metadata, and exposes cleaned event DataFrames for the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.functions.amounts import raw_amount
from tokenflow.sources import cleaning
from tokenflow.sources.lookups import resolve_pair, resolve_token
from tokenflow.sources.tables import read_table


@dataclass(frozen=True)
class ReportParams:
    """Parameters of the standard reports (symbols, chain, calendars, cutoffs)."""

    token_symbol: str = "ORBT"          # the studied token
    quote_symbol: str = "WETH"          # the asset it trades against
    chain: str = "ethereum"             # chain whose metadata names both assets
    decimals: int = 18                  # places of both assets
    holders_start: dt.date = dt.date(2021, 6, 1)
    as_of: dt.date = dt.date(2023, 12, 31)
    tvl_since: dict = field(default_factory=lambda: {
        "uniswap": dt.date(2021, 12, 12), "sushiswap": dt.date(2021, 12, 16)})
    trade_price_since: dt.date = dt.date(2021, 7, 1)
    dust_raw: int = 100                 # trades at or below this raw amount are dust
    weighted_pool_start: dt.date = dt.date(2021, 7, 1)
    weighted_pool_label: str = "ORBT"
    all_tokens_start: dt.date = dt.date(2021, 1, 1)
    top_holders: int = 10               # holders counted in the concentration report


DEFAULT_PARAMS = ReportParams()


class Study:
    """Raw tables of one data folder plus the resolved studied assets.

    With ``clean_dir`` (see :mod:`tokenflow.plans.warehouse`) the transfer,
    swap, sync and trade events come from clean tables: already lower-case
    and one row per event, so filters reach the Parquet scan and no
    de-duplication shuffle runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str,
                 params: ReportParams = DEFAULT_PARAMS, clean_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.params = params
        self.clean_dir = clean_dir.rstrip("/") if clean_dir else None

    # Parameter lookups read small dimension tables; they are remembered per
    # session and data folder so that a run of many jobs resolves each once.
    _lookups: dict[tuple, str] = {}

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _remember(self, key: tuple, compute) -> str:
        full = (self.spark.sparkContext.applicationId, self.data_dir) + key
        if full not in Study._lookups:
            Study._lookups[full] = compute()
        return Study._lookups[full]

    @cached_property
    def token(self) -> str:
        p = self.params
        return self._remember(("token", p.token_symbol, p.chain), lambda: resolve_token(
            self.raw("erc20_tokens"), p.token_symbol, p.chain))

    @cached_property
    def quote(self) -> str:
        p = self.params
        return self._remember(("token", p.quote_symbol, p.chain), lambda: resolve_token(
            self.raw("erc20_tokens"), p.quote_symbol, p.chain))

    def pair(self, venue: str) -> str:
        """The venue's pair with the quote on side 0 and the token on side 1."""
        return self._remember(("pair", venue, self.quote, self.token), lambda: resolve_pair(
            self.raw("pair_created"), venue, self.quote, self.token))

    def clean(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.clean_dir}/{name}")

    # ---- cleaned inputs
    def _clean_transfers(self) -> DataFrame:
        return self.clean("token_transfers").drop("loaded_at")

    @staticmethod
    def _exact(events: DataFrame) -> DataFrame:
        """The amount from its digits: too wide a one fails instead of being null."""
        return events.withColumn("value_raw", raw_amount(F.col("value")))

    def token_events(self) -> DataFrame:
        """Events of the studied token only (filtered before de-duplication)."""
        if self.clean_dir:
            return self._exact(self._clean_transfers().where(F.col("token_address") == self.token))
        return cleaning.transfer_events(self.raw("token_transfers"), token=self.token)

    def first_token_events(self) -> DataFrame:
        """As :meth:`token_events`, each event as it was first delivered."""
        return self.token_events() if self.clean_dir else cleaning.first_deliveries(self.raw("token_transfers"), self.token)

    def first_events(self) -> DataFrame:
        """As :meth:`all_events`, each event as it was first delivered."""
        return self.all_events() if self.clean_dir else cleaning.first_deliveries(self.raw("token_transfers"))

    def asset_events(self, assets: list[str]) -> DataFrame:
        """Transfer events of a few assets (filtered before de-duplication)."""
        if self.clean_dir:
            return self._exact(self._clean_transfers().where(
                F.col("token_address").isin([a.lower() for a in assets])))
        return cleaning.transfer_events(self.raw("token_transfers"), token=list(assets))

    def all_events(self) -> DataFrame:
        """Transfer events of every token (digit values only)."""
        if self.clean_dir:
            return self._clean_transfers()
        return cleaning.transfer_events(self.raw("token_transfers"))

    def swaps(self) -> DataFrame:
        if self.clean_dir:
            return self.clean("pair_swaps").drop("day")
        return cleaning.swap_events(self.raw("pair_swaps"))

    def syncs(self) -> DataFrame:
        if self.clean_dir:
            return self.clean("pair_syncs").drop("day")
        return cleaning.sync_events(self.raw("pair_syncs"))

    def trades(self) -> DataFrame:
        if self.clean_dir:
            return self.clean("dex_trades")
        return cleaning.trade_events(self.raw("dex_trades"))

    def token_trades(self) -> DataFrame:
        """Trades that buy or sell the studied token (filtered before de-duplication)."""
        if self.clean_dir:
            return self.clean("dex_trades").where(
                (F.col("token_bought_address") == self.token) | (F.col("token_sold_address") == self.token))
        return cleaning.trade_events(self.raw("dex_trades"), token=self.token)

    def prices(self) -> DataFrame:
        return self.raw("minute_prices")

    def snapshots(self) -> DataFrame:
        return cleaning.snapshot_rows(self.raw("pool_liquidity"))

    def tokens(self) -> DataFrame:
        return cleaning.token_registry(self.raw("erc20_tokens"))

    def pairs(self) -> DataFrame:
        return cleaning.pair_registry(self.raw("pair_created"))
