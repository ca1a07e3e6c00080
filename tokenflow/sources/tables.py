"""Readers for the raw tables.

A data folder holds one Parquet file or folder per table, named after the
table (``token_transfers.parquet``).  Every read uses the explicit schema from
:mod:`tokenflow.sources.schemas`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tokenflow.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the deliveries of table ``name``.

    ``path`` is normally a folder that receives delivery files.  A single
    Parquet file is streamed through its parent folder, restricted to that
    file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, file_name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", file_name).parquet(parent)
