"""Parameter lookups in the small, fixed-size dimension tables.

Token metadata and pair registrations do not grow with the event tables, so
resolving a report's parameters (the studied token's address, its pair) reads
at most a handful of rows on the driver.  The event tables are never
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.sources.cleaning import pair_registry, token_registry


def _single(rows: list, what: str) -> str:
    values = sorted({r[0] for r in rows})
    if len(values) != 1:
        raise LookupError(f"expected exactly one {what}, found {values!r}")
    return values[0]


def resolve_token(raw_tokens: DataFrame, symbol: str, blockchain: str = "ethereum") -> str:
    """Lower-case address of the token with this exact symbol on ``blockchain``."""
    rows = (token_registry(raw_tokens)
            .where((F.col("blockchain") == blockchain) & (F.col("symbol") == symbol))
            .select("token_address").limit(5).collect())
    return _single(rows, f"{blockchain} token with symbol {symbol!r}")


def resolve_pair(raw_pairs: DataFrame, venue: str, token0: str, token1: str) -> str:
    """Lower-case address of the venue's pair with these side-0 and side-1 assets."""
    rows = (pair_registry(raw_pairs)
            .where((F.col("venue") == venue) & (F.col("token0") == token0.lower())
                   & (F.col("token1") == token1.lower()))
            .select("pair_address").limit(5).collect())
    return _single(rows, f"{venue} pair {token0}/{token1}")


def token_decimals(raw_tokens: DataFrame, token: str, blockchain: str = "ethereum") -> DataFrame:
    """The ``decimals`` column of every metadata row of ``token`` on ``blockchain``."""
    return (raw_tokens
            .where((F.col("blockchain") == blockchain)
                   & (F.lower("token_address") == token.lower()))
            .select("decimals"))
