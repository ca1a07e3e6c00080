"""Packing of token ids into sequences of one length.

Documents are cut into full sequences and one shorter rest each.  How the rests
are combined depends only on how many there are of each length: lengths are
placed from the longest down, each into the sequences that are the least full
and can still take it.  That plan is a few thousand rules whatever the size of
the corpus; a piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenflow.llm.bpe import byte_encoder, text_slices
from tokenflow.llm.tables import saved

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, part int, place long"


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rules that place all pieces: columns length, first rank, first sequence,
    offset.  A rule holds up to the next one of its length, and gives
    consecutive ranks consecutive sequences.

    ``counts`` has the number of pieces of each length.
    """
    rules, open_groups, sequences = [], [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if open_groups and open_groups[0][0] + length <= capacity:
                used, first, size = heapq.heappop(open_groups)
                taken = min(left, size)
                if taken < size:
                    heapq.heappush(open_groups, (used, first + taken, size - taken))
            else:
                used, first, taken = 0, sequences, left
                sequences += left
            rules.append((length, rank, first, used))
            if used + length < capacity:
                heapq.heappush(open_groups, (used + length, first, taken))
            rank, left = rank + taken, left - taken
    return np.array(rules, dtype=np.int64).reshape(-1, 4)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """Encode and cut documents; ``place`` numbers a partition's pieces of one length."""
    encoder, part, end = byte_encoder(path), TaskContext.get().partitionId(), np.array([end_id], dtype="<u4").tobytes()
    seen: Counter[int] = Counter()
    for batch in batches:
        for rows in text_slices(batch):
            out = []
            for doc, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text").to_pylist())):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    out.append((doc, start, length, total, ids[4 * start:4 * (start + length)], part, seen[length]))
                    seen[length] += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)],
                                             names=["doc_id", "start", "length", "doc_tokens", "ids", "part", "place"])


def _rule_table(spark: SparkSession, counts: dict[int, int], capacity: int) -> DataFrame:
    """The packing plan as a table: pieces of length ``rule_length`` and a rank
    from ``first_rank`` to below ``end_rank`` go to consecutive sequences from
    ``first_sequence`` on, at ``offset``."""
    rules = sorted(packing_plan(counts, capacity).tolist())
    ends = [after[1] if after[0] == rule[0] else counts[rule[0]] for rule, after in zip(rules, [*rules[1:], [None]])]
    columns = [*np.array(rules, dtype=np.int64).reshape(-1, 4).T, np.array(ends, dtype=np.int64)]
    return spark.createDataFrame(pa.table(columns, names=["rule_length", "first_rank", "first_sequence", "offset", "end_rank"]))


def pack(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """Encode every text, append ``end_id`` and pack the ids into sequences of
    at most ``capacity`` tokens.

    Returns the pieces with their ids (``doc_id``, ``start``, ``length``,
    ``doc_tokens``, ``ids``) and the plan: the same pieces with ``sequence_id``,
    ``offset`` in that sequence and ``ids_crc32``.  Both have the key
    ``length``, ``part`` and ``place``, and ``full`` for a piece that fills a
    sequence alone.

    A null text is an empty one and still has its end id.  Each input row is a
    document of its own, also when ids repeat or are null.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = saved(texts.mapInArrow(partial(_pieces, path=tokenizer, end_id=end_id, capacity=capacity), PIECES), "packing-pieces")
    pieces = pieces.withColumn("full", F.col("length") == capacity)
    own = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in own.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # One row for each partition, with at most `capacity` numbers: pieces find their places without being shuffled.
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    before = (own.select("part", F.struct("length", before.alias("n")).alias("before"))
              .groupBy("part").agg(F.map_from_entries(F.collect_list("before")).alias("before")))
    rules = F.broadcast(_rule_table(documents.sparkSession, counts, capacity))
    ranked = pieces.join(F.broadcast(before), "part").withColumn("rank", F.col("before")[F.col("length")] + F.col("place"))
    plan = (ranked.join(rules, F.expr("length = rule_length AND rank >= first_rank AND rank < end_rank"))
            .select("doc_id", "start", "length", "doc_tokens", F.crc32("ids").alias("ids_crc32"), "part", "place",
                    F.expr("first_sequence + rank - first_rank").alias("sequence_id"), "offset", "full", "ids"))
    return pieces, plan


def sequences(pieces: DataFrame, plan: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``n_tokens``, ``ids``,
    the concatenated ids of the sequence's pieces, and ``doc_ids``, the
    documents that these come from in that order.

    A full piece is a sequence already.  Full pieces of one partition have
    consecutive sequences, so one number for each partition of the input tells
    where they go, and their ids are never shuffled.  That is less than Spark's
    driver keeps for a task, which bounds the broadcast.  The ids of other
    pieces are shuffled once, by their sequence.
    """
    first = plan.where("full AND place = 0").select("part", F.col("sequence_id").alias("first"))
    whole = pieces.where("full").join(F.broadcast(first), "part").select(
        (F.col("first") + F.col("place")).alias("sequence_id"), "ids", F.array("doc_id").alias("doc_ids"))
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    mixed = plan.where("NOT full").groupBy("sequence_id").agg(joined.alias("ids"), parts["doc_id"].alias("doc_ids"))
    return whole.union(mixed).select("sequence_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", "doc_ids")
