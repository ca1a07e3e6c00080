"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back for testing: a quarter, by its id's checksum."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` labelled documents outside the
    held-out part, drawn by a hash of their id.

    Only the drawn ids, at most ``rows``, are sent to every executor.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).alias("label")).dropna()
    drawn = known.filter(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(F.broadcast(drawn), "doc_id").select("text", "label"))


def training_sample_per_label(documents: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` documents of every label outside
    the held-out part, drawn by a hash of their id; all documents of a label
    that has no more than ``rows``.

    Each row is drawn on its own, by its label's share, so frequent labels are
    neither sorted nor gathered in one place.
    """
    known = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col(label).alias("label"))
             .dropna(subset=["doc_id", "label"]).filter(~held_out(F.col("doc_id"))))
    shares = known.groupBy("label").agg((F.lit(rows) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return known.join(F.broadcast(shares), "label").filter(place < F.col("share")).select("text", "label")
