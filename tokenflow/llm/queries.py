"""The operators applied to the tables of a data folder, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.llm.bpe import decode, encode
from tokenflow.llm.centroid_clusters import cluster_vectors, with_inertia
from tokenflow.llm.fill_in_middle import fill_in_middle, index_boundaries, restored
from tokenflow.llm.fingerprints import similar_fingerprints
from tokenflow.llm.language_id import fit_language_filters, predict_languages
from tokenflow.llm.license_scan import known_licenses, scan_licenses
from tokenflow.llm.near_duplicates import near_duplicates
from tokenflow.llm.passage_attention import fit_quality_model, score_documents
from tokenflow.llm.quality_rules import fit_quality_rules, judge_documents
from tokenflow.llm.repeated_passages import repeated_passages
from tokenflow.llm.packing import pack
from tokenflow.llm.tables import table
from tokenflow.llm.token_files import read_token_files, write_token_files
from tokenflow.llm.vector_search import nearest_vectors
from tokenflow.session import scratch_path


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat a passage of an earlier document,
    and the SHA-256 of the words left."""
    found = repeated_passages(table(spark, data_dir, "documents"), window=50)
    digest = F.coalesce(F.sha2("kept_text", 256), F.lower(F.hex("digest")))
    return found.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its group of near duplicates at 85 % common shingles."""
    found = near_duplicates(table(spark, data_dir, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, digests of its token ids and of the text they decode to."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    found = decode(encode(table(spark, data_dir, "documents"), tokenizer), tokenizer)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files and read them back: where
    each document starts, its length and the CRC-32 of its ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path, end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return pack(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=0)[1].drop("ids")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its statistics and whether the quality rules keep it."""
    documents = table(spark, data_dir, "documents")
    return judge_documents(documents, fit_quality_rules(documents, table(spark, data_dir, "labels")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how likely a reader would call it good."""
    documents = table(spark, data_dir, "documents")
    return score_documents(documents, fit_quality_model(documents, table(spark, data_dir, "labels")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, nearest=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the language of its text."""
    documents = table(spark, data_dir, "documents")
    return predict_languages(documents, fit_language_filters(documents))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licence that it is, and the licences that it names."""
    return scan_licenses(table(spark, data_dir, "documents"), known_licenses(spark))


def middle_filling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how it was cut and rearranged, and digests of the result and of the text rebuilt from it."""
    made = fill_in_middle(index_boundaries(table(spark, data_dir, "documents")), seed=42, percent=50, suffix_first=80)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and its group at 2 differing bits."""
    return similar_fingerprints(table(spark, data_dir, "documents"), radius=2)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, its cluster of eight, with distances and the centroid's digest."""
    return with_inertia(*cluster_vectors(table(spark, data_dir, "embeddings")))
