"""Explicit schemas of the raw, decoded event tables as a loader delivers them.

Reading with these schemas (instead of inferring) pins every column type, so
a delivery with a drifted type fails at the read instead of deep in a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW = T.DecimalType(38, 0)

ERC20_TOKENS = T.StructType([
    T.StructField("token_address", T.StringType()),
    T.StructField("blockchain", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("decimals", T.IntegerType()),
])

PAIR_CREATED = T.StructType([
    T.StructField("pair_address", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("token0", T.StringType()),
    T.StructField("token1", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_time", T.TimestampType()),
])

TOKEN_TRANSFERS = T.StructType([
    T.StructField("token_address", T.StringType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("log_index", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PAIR_SWAPS = T.StructType([
    T.StructField("pair_address", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("log_index", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("sender", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("amount0_in", RAW),
    T.StructField("amount1_in", RAW),
    T.StructField("amount0_out", RAW),
    T.StructField("amount1_out", RAW),
])

PAIR_SYNCS = T.StructType([
    T.StructField("pair_address", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("log_index", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("reserve0", RAW),
    T.StructField("reserve1", RAW),
])

DEX_TRADES = T.StructType([
    T.StructField("blockchain", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("block_date", T.DateType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("evt_index", T.LongType()),
    T.StructField("project_contract_address", T.StringType()),
    T.StructField("taker", T.StringType()),
    T.StructField("token_bought_address", T.StringType()),
    T.StructField("token_sold_address", T.StringType()),
    T.StructField("token_bought_symbol", T.StringType()),
    T.StructField("token_sold_symbol", T.StringType()),
    T.StructField("token_bought_amount_raw", RAW),
    T.StructField("token_sold_amount_raw", RAW),
    T.StructField("amount_usd", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MINUTE_PRICES = T.StructType([
    T.StructField("minute", T.TimestampType()),
    T.StructField("blockchain", T.StringType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("decimals", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
])

POOL_LIQUIDITY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("blockchain", T.StringType()),
    T.StructField("pool_id", T.StringType()),
    T.StructField("token_address", T.StringType()),
    T.StructField("token_symbol", T.StringType()),
    T.StructField("token_balance", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "erc20_tokens": ERC20_TOKENS,
    "pair_created": PAIR_CREATED,
    "token_transfers": TOKEN_TRANSFERS,
    "pair_swaps": PAIR_SWAPS,
    "pair_syncs": PAIR_SYNCS,
    "dex_trades": DEX_TRADES,
    "minute_prices": MINUTE_PRICES,
    "pool_liquidity": POOL_LIQUIDITY,
}
