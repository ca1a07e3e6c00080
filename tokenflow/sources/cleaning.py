"""Normalisation, validation and de-duplication of raw deliveries.

The loader delivers rows more than once: exact repeats, redeliveries with a
later ``loaded_at`` and late rows.  An on-chain event is identified by its
transaction hash and log position, so every operator works on *events*: rows
normalised to lower-case hex, validated, and reduced to one row per event key.
De-duplication is a hash aggregation on the event key, whose keys are close to
unique, so it spreads evenly over the cluster whatever the skew of senders,
receivers or tokens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenflow.functions.amounts import is_digit_string, raw_amount, raw_amount_if_fits, strip_leading_zeros
from tokenflow.functions.dates import utc_day

ZERO_ADDRESS = "0x" + "0" * 40
ADDRESS_PATTERN = r"^0x[0-9a-f]{40}$"
HASH_PATTERN = r"^0x[0-9a-f]{64}$"
POOL_ID_PATTERN = r"^0x[0-9a-f]{64}$"


def norm_hex(col: str | Column) -> Column:
    """Lower-case hex text; addresses and hashes compare case-insensitively."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def is_address(col: Column) -> Column:
    """True for ``0x`` plus 40 hex digits (after lower-casing); false for null."""
    return F.coalesce(col.rlike(ADDRESS_PATTERN), F.lit(False))


def is_hash(col: Column) -> Column:
    """True for ``0x`` plus 64 hex digits (after lower-casing); false for null."""
    return F.coalesce(col.rlike(HASH_PATTERN), F.lit(False))


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The reason of the first failing check, or null when every check passes."""
    return reduce(lambda acc, chk: acc.when(~chk[1], F.lit(chk[0])),
                  checks[1:], F.when(~checks[0][1], F.lit(checks[0][0])))


# ---------------------------------------------------------------- transfers

TRANSFER_HEX_COLUMNS = ("token_address", "tx_hash", "from_address", "to_address")


def normalise_transfers(raw: DataFrame) -> DataFrame:
    """Lower-case hex columns, canonical digits and the UTC day; no rows removed."""
    return raw.select(
        norm_hex("token_address").alias("token_address"),
        norm_hex("tx_hash").alias("tx_hash"),
        "log_index", "block_number", "block_time",
        utc_day("block_time").alias("day"),
        norm_hex("from_address").alias("from_address"),
        norm_hex("to_address").alias("to_address"),
        F.when(is_digit_string(F.col("value")), strip_leading_zeros(F.col("value")))
         .otherwise(F.col("value")).alias("value"),
        "loaded_at",
    )


def transfer_rejection(df: DataFrame) -> Column:
    """Why a normalised transfer row is unusable, or null if it is valid."""
    return first_failure([
        ("bad token_address", is_address(F.col("token_address"))),
        ("bad tx_hash", is_hash(F.col("tx_hash"))),
        ("bad from_address", is_address(F.col("from_address"))),
        ("bad to_address", is_address(F.col("to_address"))),
        ("bad log_index", F.col("log_index").isNotNull()),
        ("bad block_time", F.col("block_time").isNotNull()),
        ("bad value", F.coalesce(is_digit_string(F.col("value")), F.lit(False))),
    ])


def transfer_events(raw: DataFrame, token: str | list[str] | None = None,
                    with_raw: bool = True) -> DataFrame:
    """One valid row per transfer event ``(tx_hash, log_index)``.

    ``token`` (an address or a list of them) restricts the events to those
    tokens before the de-duplication shuffle, so a single-token report only
    moves that token's rows.  With ``with_raw`` the amount is also given as ``value_raw``
    (``decimal(38,0)``).  For chosen tokens a wider amount fails the query, so no
    report loses it silently; over all tokens, where spam has such amounts, it is
    null and exact sums use ``value``.
    """
    df = normalise_transfers(raw)
    if isinstance(token, str):
        df = df.where(F.col("token_address") == F.lit(token.lower()))
    elif token is not None:
        df = df.where(F.col("token_address").isin([t.lower() for t in token]))
    df = df.where(transfer_rejection(df).isNull())
    # The rows of one event agree once normalised (only loaded_at differs), so
    # a distinct over the event columns is one row per (tx_hash, log_index);
    # it runs as a hash aggregate, which a key-based first() would not.
    events = df.drop("loaded_at").distinct()
    if with_raw:
        amount = raw_amount_if_fits if token is None else raw_amount
        events = events.withColumn("value_raw", amount(F.col("value")))
    return events


def first_deliveries(raw: DataFrame, token: str | None = None) -> DataFrame:
    """One valid row per transfer event, with the content of its first delivery.

    Unlike :func:`transfer_events` this also decides between deliveries that
    disagree.  ``token`` keeps one token's events, before the shuffle; its
    amounts are then also given as ``value_raw`` and fail beyond 38 digits.
    """
    df = normalise_transfers(raw)
    if token is not None:
        df = df.where(F.col("token_address") == token.lower())
    key = ["tx_hash", "log_index"]
    rest = [c for c in df.columns if c not in (*key, "loaded_at")]
    events = (df.where(transfer_rejection(df).isNull())
              .groupBy(*key).agg(F.min(F.struct("loaded_at", *rest)).alias("first"))
              .select(*key, *[f"first.{c}" for c in rest]))
    return events if token is None else events.withColumn("value_raw", raw_amount(F.col("value")))


def transfer_events_any_value(raw: DataFrame) -> DataFrame:
    """One row per transfer event keeping rows whose value is not a number.

    Only the identity columns are validated; used where an unusable amount
    should surface as a null rather than remove the event.
    """
    df = normalise_transfers(raw)
    ok = is_hash(F.col("tx_hash")) & F.col("log_index").isNotNull()
    return df.where(ok).dropDuplicates(["tx_hash", "log_index"]).drop("loaded_at")


# ---------------------------------------------------------------- pair events

def swap_events(raw: DataFrame) -> DataFrame:
    """One row per swap event, hex columns lower-cased (repeated rows agree)."""
    df = raw.select(
        norm_hex("pair_address").alias("pair_address"), "venue",
        norm_hex("tx_hash").alias("tx_hash"), "log_index", "block_number", "block_time",
        norm_hex("sender").alias("sender"), norm_hex("to_address").alias("to_address"),
        "amount0_in", "amount1_in", "amount0_out", "amount1_out",
    )
    return df.distinct()


def sync_events(raw: DataFrame) -> DataFrame:
    """One row per reserve-update event, hex columns lower-cased (repeated rows agree)."""
    df = raw.select(
        norm_hex("pair_address").alias("pair_address"), "venue",
        norm_hex("tx_hash").alias("tx_hash"), "log_index", "block_number", "block_time",
        "reserve0", "reserve1",
    )
    return df.distinct()


TRADE_HEX_COLUMNS = ("tx_hash", "project_contract_address", "taker",
                     "token_bought_address", "token_sold_address")


def normalise_trades(raw: DataFrame) -> DataFrame:
    """Trades with lower-case hex columns; other columns unchanged."""
    return raw.select(*[norm_hex(c).alias(c) if c in TRADE_HEX_COLUMNS else F.col(c)
                        for c in raw.columns])


def trade_events(raw: DataFrame, token: str | None = None) -> DataFrame:
    """One row per trade ``(blockchain, tx_hash, evt_index)``, hex lower-cased.

    ``token`` keeps the trades that buy or sell it, before the de-duplication
    shuffle; all deliveries of a trade name the same tokens.
    Deliveries of one trade can differ in their symbols, so the trade key, not
    the whole row, decides what is a repeat.
    """
    trades = normalise_trades(raw)
    if token is not None:
        sides = (F.col("token_bought_address"), F.col("token_sold_address"))
        trades = trades.where((sides[0] == token.lower()) | (sides[1] == token.lower()))
    return trades.dropDuplicates(["blockchain", "tx_hash", "evt_index"])


def pair_registry(raw_pairs: DataFrame) -> DataFrame:
    """Pair metadata with lower-case addresses (a small, non-growing table)."""
    return raw_pairs.select(
        norm_hex("pair_address").alias("pair_address"), "venue",
        norm_hex("token0").alias("token0"), norm_hex("token1").alias("token1"),
        "block_number", "block_time",
    ).dropDuplicates(["pair_address"])


def token_registry(raw_tokens: DataFrame) -> DataFrame:
    """Token metadata with lower-case addresses, one row per (blockchain, address)."""
    return raw_tokens.select(
        norm_hex("token_address").alias("token_address"), "blockchain",
        "symbol", "name", "decimals",
    ).dropDuplicates(["blockchain", "token_address"])


def snapshot_rows(raw: DataFrame) -> DataFrame:
    """Weighted-pool snapshots with lower-case pool ids and token addresses."""
    return raw.select(
        "day", "blockchain", norm_hex("pool_id").alias("pool_id"),
        norm_hex("token_address").alias("token_address"), "token_symbol", "token_balance",
    )
