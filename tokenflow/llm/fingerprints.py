"""Near-identical texts by SimHash, found by exact comparison in tiles.

A fingerprint has a bit set where more than half of the text's shingle hashes
have it set, so texts with mostly the same shingles differ in few bits.  Two
fingerprints within the radius agree in at least two of ``radius + 2`` parts of
their bits; only those that share two parts are compared.  Groups that are
still large are divided once more by the bits left, after which a group cannot
have more than 65,536 fingerprints at a radius of 2, whatever the data.

Inside a group the fingerprints are sorted by how many bits they have set and
cut into tiles.  Tiles whose counts differ by more than the radius hold no
link; the others are compared in full by exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tokenflow.llm.components import connected_components
from tokenflow.llm.tables import saved
from tokenflow.llm.words import WordBlock, word_blocks

SHINGLE = 3
HASH_SEED = 42
BITS = 64
TILE = 256
# Fingerprints from which on a group is divided again.  Results do not depend on it.
LARGE_GROUP = 4096
# Shingles hashed at a time, which bounds the memory that a long text takes.
HASH_ROWS = 1 << 16


def _single_spaced(block: WordBlock) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The block's words with one space before each, and where they start and end."""
    before = np.maximum(block.starts - 1, 0)
    kept = block.filled.copy()
    kept[before] = True
    data = np.where(block.filled, block.data, np.uint8(32))[kept]
    places = np.concatenate([[0], np.cumsum(kept)])
    return data.tobytes(), places[block.starts], places[block.ends]


def _set_bits(text: bytes, starts: np.ndarray, ends: np.ndarray) -> int:
    """The fingerprint of the shingles that start and end at these bytes."""
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), HASH_ROWS):
        spans = zip(starts[at:at + HASH_ROWS].tolist(), ends[at:at + HASH_ROWS].tolist())
        hashes = np.fromiter(map(xxh64_intdigest, [text[a:b] for a, b in spans], repeat(HASH_SEED)), dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text"), lower=True):
            text, starts, ends = _single_spaced(block)
            found = []
            for first, last in zip(block.bounds, block.bounds[1:]):
                size = min(SHINGLE, last - first)
                found.append(_set_bits(text, starts[first:last - size + 1], ends[first + size - 1:last]) if size else 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, len(block)), pa.array(found, pa.int64())],
                                             names=["doc_id", "fingerprint"])


def shared_parts(free: list[int], radius: int) -> list[tuple[int, list[int]]]:
    """Masks of which at least one covers only equal bits of any two
    fingerprints within ``radius``, each with the ``free`` bits outside it."""
    parts = [part.tolist() for part in np.array_split(free, radius + 2)]
    return [(sum(1 << bit for bit in a + b), [bit for bit in free if bit not in a + b]) for a, b in combinations(parts, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def linked_in_tiles(fingerprints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each of the distinct ``fingerprints`` (64-bit integers) that links
    connect with a smaller one, and the least such fingerprint."""
    values = np.sort(fingerprints)
    bits = values.view(np.uint64)
    count = np.bitwise_count(bits).astype(np.int64)
    ranked = np.argsort(count, kind="stable")
    tiles = [ranked[at:at + TILE] for at in range(0, len(ranked), TILE)]
    group = np.arange(len(values))
    for i, a in enumerate(tiles):
        for b in tiles[i:]:
            if count[b[0]] - count[a[-1]] > radius:
                break
            row, column = np.nonzero(np.bitwise_count(bits[a][:, None] ^ bits[b]) <= radius)
            one, other = a[row], b[column]
            while (apart := group[one] != group[other]).any():
                one, other = one[apart], other[apart]
                below = np.arange(len(values))
                np.minimum.at(below, np.maximum(group[one], group[other]), np.minimum(group[one], group[other]))
                group = below[group]
    moved = np.flatnonzero(group != np.arange(len(values)))
    return values[moved], values[group[moved]]


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        none = np.empty(0, dtype=np.int64)
        found = [(none, none), *(linked_in_tiles(np.asarray(members.values), radius) for members in batch.column("members"))]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["high", "low"])


def _groups(rows: DataFrame, masks: list[int]) -> DataFrame:
    """``rows`` once for each of the ``masks``, with the bits that it covers, where others share them."""
    keys = [F.struct(F.lit(_signed(m)).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("shared")) for m in masks]
    placed = rows.select("fingerprint", F.inline(F.array(*keys)))
    sizes = placed.groupBy("mask", "shared").agg(F.count("*").alias("size")).filter("size > 1")
    return placed.join(sizes, ["mask", "shared"])


def similar_fingerprints(documents: DataFrame, radius: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``radius`` bits.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the least id among the documents connected by links, the
    document itself included.

    Shingles are three lower-cased words.  A shorter text is one shingle; a text
    without words, null included, has the fingerprint zero and is linked like
    any other.  A row without a ``doc_id`` takes no part and has a null
    component.  Rows that repeat an id are judged each by its own text.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = saved(texts.mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    known = saved(profile.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-holders")

    wide = shared_parts(list(range(BITS)), radius)
    groups = saved(_groups(known, [mask for mask, _ in wide]), "fingerprint-groups")
    large = groups.filter(F.col("size") > LARGE_GROUP)
    compared = groups.filter(F.col("size") <= LARGE_GROUP)
    for mask, free in wide:
        narrow = [mask | inner for inner, _ in shared_parts(free, radius)]
        compared = compared.unionByName(_groups(large.filter(F.col("mask") == _signed(mask)).select("fingerprint"), narrow))
    members = compared.groupBy("mask", "shared").agg(F.collect_list("fingerprint").alias("members"))
    found = connected_components(members.select("members").mapInArrow(partial(_links, radius=radius), "high long, low long"))

    placed = (known.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first", F.coalesce("component_id", "fingerprint").alias("group")))
    least = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "group").select("fingerprint", "component_id")
    return (profile.join(named, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
