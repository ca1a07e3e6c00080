"""Small hand-built input tables for unit tests.

Every address, hash and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession

from tokenflow.sources import schemas

ZERO = "0x" + "0" * 40
WHOLE = 10 ** 18


def addr(n: int) -> str:
    return "0x" + f"{n:040x}"


TOKEN, QUOTE, OTHER = addr(0x1001), addr(0x1002), addr(0x1003)
POOL = addr(0x2000)
A, B, C, D = addr(0xA), addr(0xB), addr(0xC), addr(0xD)

_counter = itertools.count(1)


def ts(day: str, hh: int = 12, mm: int = 0) -> dt.datetime:
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hh, mm, tzinfo=dt.timezone.utc)


def transfers(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (time, token, from, to, raw value as int or str)."""
    out = []
    for when, token, src, dst, value in rows:
        n = next(_counter)
        out.append((token, "0x" + f"{n:064x}", n % 7, 1000 + n, when, src, dst, str(value),
                    when + dt.timedelta(minutes=5)))
    return spark.createDataFrame(out, schemas.TOKEN_TRANSFERS)


def swaps(spark: SparkSession, pair: str, rows: list[tuple]) -> DataFrame:
    """Rows of (time, amount0_in, amount1_in, amount0_out, amount1_out)."""
    from decimal import Decimal
    out = []
    for when, a0i, a1i, a0o, a1o in rows:
        n = next(_counter)
        out.append((pair, "uniswap", "0x" + f"{n:064x}", 1, n, when, A, B,
                    Decimal(a0i), Decimal(a1i), Decimal(a0o), Decimal(a1o)))
    return spark.createDataFrame(out, schemas.PAIR_SWAPS)


def syncs(spark: SparkSession, pair: str, rows: list[tuple]) -> DataFrame:
    """Rows of (time, reserve0, reserve1); block numbers follow the row order."""
    from decimal import Decimal
    out = []
    for when, r0, r1 in rows:
        n = next(_counter)
        out.append((pair, "uniswap", "0x" + f"{n:064x}", 0, n, when, Decimal(r0), Decimal(r1)))
    return spark.createDataFrame(out, schemas.PAIR_SYNCS)


def prices(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (minute, symbol, price)."""
    out = [(when, "ethereum", QUOTE, sym, 18, p) for when, sym, p in rows]
    return spark.createDataFrame(out, schemas.MINUTE_PRICES)


def trades(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (time, chain, bought, sold, bought raw, sold raw, usd)."""
    from decimal import Decimal
    out = []
    for when, chain, tb, tsold, rb, rs, usd in rows:
        n = next(_counter)
        out.append((chain, "uniswap", "2", when.date(), when, n, "0x" + f"{n:064x}", n, POOL, A,
                     tb, tsold, None, "X", Decimal(rb), Decimal(rs), usd, when))
    return spark.createDataFrame(out, schemas.DEX_TRADES)


def snapshots(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (day, pool_id, token_address, symbol, balance)."""
    out = [(dt.date.fromisoformat(d), "ethereum", pool, token, sym, bal)
           for d, pool, token, sym, bal in rows]
    return spark.createDataFrame(out, schemas.POOL_LIQUIDITY)
