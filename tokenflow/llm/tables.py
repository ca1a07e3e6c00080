"""Reading the input tables and keeping intermediate ones."""

from __future__ import annotations

import gc
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.session import scratch_path

PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])
# Bits of the mask that tells which ids a table may hold: 8 MB at most.
MASK_BITS = 2**26


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder.

    Python workers also look for this package where the driver has it, so a
    local session needs no installation.  On a cluster, install the package on
    the executors or pass it with ``--py-files``.
    """
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(":")
    if PACKAGE_ROOT not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = ":".join([*filter(None, paths), PACKAGE_ROOT])
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps start from the files, so nothing before them runs again, also
    when an executor is lost.  Spark deletes the shuffle files of earlier steps
    once the driver has collected their plans; asking for that here keeps a
    long job from holding the shuffles of all its steps at once.
    """
    gc.collect()
    df.sparkSession._jvm.System.gc()
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by_id(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``doc_id`` may be among those of ``ids``, and the others.

    The first part holds every row with such an id and a few more.  A join with
    ``ids`` needs that part alone, so the texts of all other rows are not
    shuffled.  ``ids`` is read once for each part; pass a table that is saved.
    """
    bit = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MASK_BITS))
    masks = (ids.filter("doc_id IS NOT NULL").select(bit.alias("bit"))
             .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("mask")))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring(masks["mask"], (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")), F.lit(0)) == 1
    marked = rows.join(F.broadcast(masks), F.bitmap_bucket_number(bit) == masks["bucket"], "left")
    return tuple(marked.filter(own).drop(masks["bucket"], masks["mask"]) for own in (found, ~found))
