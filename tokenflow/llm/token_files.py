"""Compressed token files.

A file set is a Parquet folder with one row per block of consecutive documents:
their ids as one Huffman-coded bit string, bit offsets of every 256th id, and
each document's length.  ``codes`` beside it holds the code length of each id.
Blocks are independent, so any number of tasks can write and read them, and
Spark commits them whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.llm.bpe import OUTPUT_ROWS, word_encoder
from tokenflow.llm.huffman import Code, code_lengths
from tokenflow.llm.tables import saved
from tokenflow.llm.words import list_column

# Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 1 << 18
CODE_BITS = 16

BLOCKS = "part int, start long, doc_ids array<long>, lengths array<long>, ids binary"
CODED = "part int, start long, doc_ids array<long>, lengths array<long>, checkpoints binary, bits binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def _blocks(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode sorted documents and gather them to blocks; ``start`` counts the
    ids before a block in its partition."""
    encoder, part, end = word_encoder(path), TaskContext.get().partitionId(), np.array([end_id], dtype="<u4").tobytes()
    docs, ids, start = [], [], 0

    def block() -> pa.RecordBatch:
        lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int32()), pa.array([start]), pa.array([docs], pa.list_(pa.int64())),
            list_column(lengths, [len(lengths)]), pa.array([b"".join(ids)], pa.binary())],
            names=["part", "start", "doc_ids", "lengths", "ids"])

    size = 0
    for batch in batches:
        for at in range(0, batch.num_rows, OUTPUT_ROWS):
            rows = batch.slice(at, OUTPUT_ROWS)
            for doc, own in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text").cast(pa.binary()).to_pylist())):
                docs.append(doc)
                ids.append(own + end)
                size += len(own) // 4 + 1
                if size >= BLOCK_IDS:
                    yield block()
                    docs, ids, start, size = [], [], start + size, 0
    if docs:
        yield block()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for ids in batch.column("ids").to_pylist():
            own = np.bincount(np.frombuffer(ids, dtype="<u4"), minlength=len(total))
            own[:len(total)] += total
            total = own
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["id", "n"])


def _compress(batches: Iterator[pa.RecordBatch], ids: np.ndarray, lengths: np.ndarray, before: dict[int, int]) -> Iterator[pa.RecordBatch]:
    code = Code(ids, lengths)
    for batch in batches:
        coded = [code.encode(np.frombuffer(x, dtype="<u4")) for x in batch.column("ids").to_pylist()]
        starts = [before[p] + s for p, s in zip(batch.column("part").to_pylist(), batch.column("start").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("part"), pa.array(starts, pa.int64()), batch.column("doc_ids"), batch.column("lengths"),
             pa.array([c for _, c in coded], pa.binary()), pa.array([b for b, _ in coded], pa.binary())],
            names=["part", "start", "doc_ids", "lengths", "checkpoints", "bits"])


def _expand(batches: Iterator[pa.RecordBatch], ids: np.ndarray, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    code = Code(ids, lengths)
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.cumsum(row["lengths"])
            data = code.decode(row["bits"], row["checkpoints"], int(ends[-1])).astype("<u4").tobytes()
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + starts), pa.array(row["lengths"], pa.int64()),
                 pa.array([data[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode every text, append ``end_id``, and write the ids to ``path`` in
    ascending ``doc_id`` order.

    ``tokenizer`` is the file of a vocabulary that drops white space.  A null
    text is an empty one; rows without an id come first, rows that repeat an id
    stand side by side.  An empty table gives an empty file set.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = saved(ordered.mapInArrow(partial(_blocks, path=tokenizer, end_id=end_id), BLOCKS), "token-blocks")

    # One row per vocabulary entry, and one per partition.
    counts = blocks.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    totals = (blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
              .groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect())
    before, ids = {}, 0
    for row in totals:
        before[row.part], ids = ids, ids + row.n
    used = counts["id"].to_numpy()
    limit = max(CODE_BITS, len(used).bit_length())
    lengths = code_lengths(counts["n"].to_numpy(), limit) if len(used) else np.zeros(0, dtype=np.int64)

    coded = blocks.mapInArrow(partial(_compress, ids=used, lengths=lengths, before=before), CODED)
    coded.write.option("compression", "none").partitionBy("part").parquet(f"{path}/blocks")
    spark = documents.sparkSession
    table = [(int(i), int(n)) for i, n in zip(used, lengths)]
    spark.createDataFrame(table, "id long, bits int").coalesce(1).write.parquet(f"{path}/codes")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    codes = spark.read.schema("id long, bits int").parquet(f"{path}/codes").toPandas()
    blocks = spark.read.schema(CODED).parquet(f"{path}/blocks")
    expand = partial(_expand, ids=codes["id"].to_numpy(), lengths=codes["bits"].to_numpy().astype(np.int64))
    return blocks.drop("part").mapInArrow(expand, DOCUMENTS)
