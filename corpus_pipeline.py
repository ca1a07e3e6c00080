"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and writes its result,
so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenflow.llm.near_duplicates import keep_one_of_each_group
from tokenflow.llm.packing import pack, sequences
from tokenflow.llm.passage_attention import fit_quality_model, keep_quality_documents
from tokenflow.llm.quality_rules import fit_quality_rules, keep_good_documents
from tokenflow.llm.queries import tokenizer_file
from tokenflow.llm.repeated_passages import remove_repeated_passages
from tokenflow.llm.tables import saved, table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose statistics are those of junk."""
    return keep_good_documents(docs, fit_quality_rules(docs, table(spark, data_dir, "labels")))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the trained classifier takes for bad ones.

    It learns from the raw documents, since the rules have already removed most
    bad examples from ``docs``."""
    raw = table(spark, data_dir, "documents")
    return keep_quality_documents(docs, fit_quality_model(raw, table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group."""
    return keep_one_of_each_group(docs, percent=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    return remove_repeated_passages(docs, window=50)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of up to 1,024 tokens, with the documents in each."""
    return sequences(*pack(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=0))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the last one's result."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
