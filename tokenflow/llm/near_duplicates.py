"""Near-duplicate documents by set sketches.

A document is the set of its five-word shingles.  Its sketch holds registers of
truncated minima on an exponential scale: register ``i`` is the level of the
smallest of the shingles' ``i``-th hash values.  Equal registers are about as
frequent as common shingles, and the sketch of a union is the register-wise
maximum.  Documents that agree in a band of registers are compared: first by
the likelihood of their registers, then on their full shingle sets.

A bucket of ``n`` similar documents has ``n ** 2 / 2`` pairs.  Its members are
first compared with the bucket's least document alone; only those that this
does not connect are compared with the others.  In large buckets the shingles
that each document has in common with any other bound the similarity of a pair
before it is made: two copies with many changes of their own cannot be linked.
Every document also has a cell parity: for each of 512 cells, whether an odd
number of its shingles falls there.  Two sets differ in at least as many
shingles as cells, which rules out most other pairs without an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.llm.components import connected_components
from tokenflow.llm.tables import saved, split_by_id
from tokenflow.llm.words import list_column, mix, run_hashes, word_blocks

SHINGLE = 5
BANDS, BAND_ROWS = 28, 5
REGISTERS = 256
CELLS = 512
# Neighbouring levels of a register stand for minima that differ by this factor.
SPACING = 1.15
# Level of a minimum of 1, so that one-shingle documents still differ.
UNIT_LEVEL = 30
# Standard deviations that an estimate for a true link may be off.
CONFIDENCE = 4.5
# Members from which on a bucket's shingles are counted.  Results do not depend on it.
LARGE_BUCKET = 16

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2**64, REGISTERS, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 2**64, REGISTERS, dtype=np.uint64)
_BAND_CODES = _random.integers(0, 2**64, (BANDS, BAND_ROWS), dtype=np.uint64)
_BAND_SALT = _random.integers(0, 2**64, BANDS, dtype=np.uint64)

PROFILE = ("doc_id long, n_shingles long, digest binary, registers binary, "
           "bands array<long>, parity array<long>, cells array<long>")


def least_estimate(similarity: float) -> float:
    """The smallest share of equal registers that two such documents have."""
    return similarity - CONFIDENCE * (similarity * (1 - similarity) / REGISTERS) ** 0.5


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes; fewer than five words are one shingle."""
    if not len(words):
        return words
    return np.unique(run_hashes(words, min(SHINGLE, len(words))))


def sketch(members: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes."""
    least = np.full(REGISTERS, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(members), 256):
        part = members[start:start + 256, None] * _FACTORS
        part += _SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-12))
    return np.clip(UNIT_LEVEL - np.log(exponential) / np.log(SPACING), 0, 255).astype(np.uint8)


def cell_parity(members: np.ndarray) -> np.ndarray:
    """Whether an odd number of hashes falls into each cell, as 64-bit words."""
    counts = np.bincount((members % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _differing_bits(a: str, b: str, bits: int) -> str:
    return " + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(bits // 64))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text"), lower=True):
            hashes = block.hashes()
            sets = [shingles(hashes[a:b]) for a, b in zip(block.bounds, block.bounds[1:])]
            registers = np.stack([sketch(s) for s in sets])
            keys = mix((registers[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64) * _BAND_CODES).sum(axis=2) + _BAND_SALT)
            parity = np.packbits(registers & 1, axis=1).view(np.int64)
            cells = np.stack([cell_parity(s) for s in sets])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(block.first, len(block)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([r.tobytes() for r in registers], pa.binary()),
                list_column(keys.view(np.int64).ravel(), np.full(len(sets), BANDS)),
                list_column(parity.ravel(), np.full(len(sets), parity.shape[1])),
                list_column(cells.ravel(), np.full(len(sets), cells.shape[1])),
            ], names=["doc_id", "n_shingles", "digest", "registers", "bands", "parity", "cells"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and shingle."""
    for batch in batches:
        for block in word_blocks(batch.column("text"), lower=True):
            hashes = block.hashes()
            sets = [shingles(hashes[a:b]) for a, b in zip(block.bounds, block.bounds[1:])]
            ids = np.repeat(np.asarray(batch.column("doc_id").slice(block.first, len(block))), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))], names=["member", "shingle"])


def _log_likelihood(jaccard: float, share: np.ndarray, above, below, equal) -> np.ndarray:
    """Of a Jaccard similarity, given how many registers of the first sketch
    are above, below and equal to the second's; ``share`` is the first's part
    of both set sizes."""
    level = lambda x: -np.log1p(-np.maximum(x, 1e-9) * (SPACING - 1) / SPACING) / np.log(SPACING)
    up, down = level(share - (1 - share) * jaccard), level(1 - share - share * jaccard)
    return above * np.log(up) + below * np.log(down) + equal * np.log(1 - up - down)


def _likely(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose most likely similarity is not clearly below the threshold."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS)
                for c in ("low_registers", "high_registers"))
        n, m = (np.asarray(batch.column(c)) for c in ("low_size", "high_size"))
        counts = (a > b).sum(axis=1), (a < b).sum(axis=1), (a == b).sum(axis=1)
        least = least_estimate(threshold)
        rising = _log_likelihood(least + 1e-3, n / (n + m), *counts) > _log_likelihood(least, n / (n + m), *counts)
        yield batch.select(["low", "high"]).filter(pa.array(rising))


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets reach the threshold."""
    for batch in batches:
        kept = np.zeros(batch.num_rows, dtype=bool)
        for start in range(0, batch.num_rows, 64):
            part = batch.slice(start, 64)
            sets = []
            for name in ("low_text", "high_text"):
                own = []
                for block in word_blocks(part.column(name), lower=True):
                    hashes = block.hashes()
                    own += [shingles(hashes[a:b]) for a, b in zip(block.bounds, block.bounds[1:])]
                sets.append(own)
            for i, (a, b) in enumerate(zip(*sets)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                kept[start + i] = 100 * common >= percent * (len(a) + len(b) - common)
        yield batch.select(["low", "high"]).filter(pa.array(kept))


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` alike.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the least
    id among the documents connected by links, the document itself included.

    A document without words (null, empty or blank) is linked with nothing.
    A row without a ``doc_id`` takes no part and has a null component.  Rows
    that repeat an id stand for one document.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = saved(texts.mapInArrow(_profile, PROFILE), "near-profile")
    known = profile.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    # Documents with one shingle set are one class, named by its least id.
    fields = ["doc_id", "n_shingles", "registers", "bands", "parity", "cells"]
    classes = saved(known.groupBy("digest").agg(F.min(F.struct(*fields)).alias("c")).select("digest", "c.*"), "near-classes")
    members = classes.select(F.posexplode("bands").alias("band", "bucket"), F.col("doc_id").alias("member"))
    hubs = (members.groupBy("bucket").agg(F.min("member").alias("hub"), F.max("member").alias("last"), F.count("*").alias("size"))
            .filter("hub < last").drop("last"))
    crowded = saved(members.join(hubs, "bucket"), "near-buckets")
    compared = crowded.select(F.col("member").alias("doc_id")).distinct()
    candidates = saved(split_by_id(texts, compared)[0].join(compared, "doc_id").dropDuplicates(["doc_id"]), "near-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        for side in ("low", "high"):
            own = classes.select(F.col("doc_id").alias(side), F.col("registers").alias(f"{side}_registers"),
                                 F.col("n_shingles").alias(f"{side}_size"), F.col("cells").alias(f"{side}_cells"))
            pairs = pairs.join(own, side)
        pairs = pairs.filter(F.least("low_size", "high_size") * 100 >= F.greatest("low_size", "high_size") * percent)
        pairs = pairs.filter(f"({_differing_bits('low_cells', 'high_cells', CELLS)}) * (100 + {percent}) <= (low_size + high_size) * (100 - {percent})")
        # Written before texts are joined, so that a task never runs two Python workers at once.
        pairs = saved(pairs.mapInArrow(lambda batches: _likely(batches, percent / 100), "low long, high long"), "near-likely")
        for side in ("low", "high"):
            pairs = pairs.join(candidates.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")), side)
        return saved(pairs.mapInArrow(lambda batches: _confirm(batches, percent), "low long, high long"), "near-links")

    stars = linked(crowded.filter("member != hub").select(F.col("hub").alias("low"), F.col("member").alias("high")).distinct())

    # Whom a link or two connect with the same document needs no more comparing.
    near = stars.groupBy(F.col("high").alias("member")).agg(F.min("low").alias("centre"))
    far = near.select(F.col("member").alias("centre"), F.col("centre").alias("next"))
    near = near.join(far, "centre", "left").select("member", F.coalesce("next", "centre").alias("centre"))
    # One row per bucket: a single document can be the least of very many.
    mains = crowded.filter("member = hub").join(near, "member").select("bucket", F.col("centre").alias("main"))
    placed = saved(
        crowded.join(near, "member", "left").withColumn("centre", F.coalesce("centre", "member"))
        .join(mains, "bucket", "left")
        .withColumn("apart", F.col("centre") != F.coalesce("main", "hub")), "near-placed")

    large = F.col("size") >= LARGE_BUCKET
    inside = (candidates.join(placed.filter(large).select(F.col("member").alias("doc_id")).distinct(), "doc_id")
              .mapInArrow(_members, "member long, shingle long"))
    common = inside.groupBy("shingle").agg(F.min("member").alias("first"), F.max("member").alias("last")).filter("first < last")
    common = inside.join(common.select("shingle"), "shingle", "left_semi").groupBy("member").agg(F.count("*").alias("common"))
    # Two members meet in many buckets; they are compared in the first.
    own = classes.select(F.col("doc_id").alias("member"), "n_shingles", "parity", "cells", "bands")
    placed = saved(
        placed.join(own, "member").join(common, "member", "left")
        .withColumn("common", F.when(large, F.coalesce("common", F.lit(0))).otherwise(F.col("n_shingles")))
        .withColumn("earlier", F.when(large, F.slice("bands", F.lit(1), F.col("band")))).drop("bands"), "near-compared")
    a, b = placed.filter("apart").alias("a"), placed.alias("b")
    share = (1 - percent / 100) / 2
    most = REGISTERS * share + CONFIDENCE * (REGISTERS * share * (1 - share)) ** 0.5
    rest = (
        a.join(b, F.expr(
            f"""a.bucket = b.bucket AND a.centre != b.centre AND b.member != b.hub AND a.member != b.member
            AND (NOT b.apart OR a.member < b.member)
            AND least(a.common, b.common) * (100 + {percent}) >= (a.n_shingles + b.n_shingles) * {percent}
            AND ({_differing_bits("a.cells", "b.cells", CELLS)}) * (100 + {percent}) <= (a.n_shingles + b.n_shingles) * (100 - {percent})
            AND {_differing_bits("a.parity", "b.parity", REGISTERS)} <= {most} AND NOT coalesce(arrays_overlap(a.earlier, b.earlier), false)"""))
        .select(F.least("a.member", "b.member").alias("low"), F.greatest("a.member", "b.member").alias("high")).distinct())
    found = connected_components(stars.union(linked(rest)))

    named = (classes.select("digest", F.col("doc_id").alias("node")).join(found, "node", "left")
             .select("digest", F.coalesce("component_id", "node").alias("component_id")))
    return (profile.select("doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"), F.col("digest")).alias("digest"))
            .join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each_group(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` without near duplicates of a document with a smaller id.

    All columns stay.  Rows without an id or without words stay too.  Of rows
    that repeat an id one stays.
    """
    found = saved(near_duplicates(documents, percent).filter("doc_id IS NOT NULL"), "near-groups")
    copies = found.filter("doc_id != component_id").select("doc_id").distinct()
    repeated = found.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id")
    touched, others = split_by_id(documents, saved(copies.union(repeated), "near-touched"))
    kept = touched.join(copies, "doc_id", "left_anti").select(*documents.columns)
    if repeated.isEmpty():
        return others.unionByName(kept)
    return others.unionByName(kept.join(repeated, "doc_id", "left_anti").select(*documents.columns)).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(*documents.columns).dropDuplicates(["doc_id"]))
