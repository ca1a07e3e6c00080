"""DuckDB statements that state what each named job returns.

Each ``sql/<name>.sql`` file is a single statement over views named after the
raw tables (``token_transfers``, ``erc20_tokens``, ...).  They are written in
the plain form (range joins against a calendar, repeated scans, ``UNION``),
independently of the Spark plans, and serve as executable specifications in
the test suite.
"""

from __future__ import annotations

from importlib import resources

RAW_TABLES = ("erc20_tokens", "pair_created", "token_transfers", "pair_swaps", "pair_syncs",
              "dex_trades", "minute_prices", "pool_liquidity")


def names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    folder = resources.files("tokenflow.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The reference statement for job ``name``."""
    return (resources.files("tokenflow.plans") / "sql" / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
