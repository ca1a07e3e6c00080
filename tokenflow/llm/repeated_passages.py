"""Removal of passages that repeat across documents.

A passage is a window of consecutive words (50 by default).  Looking up every
window of a corpus would move several times its size, so windows grow level by
level: runs of a quarter of the window's length are compared first, those that
occur in different texts are extended to twice their length to either side, and
only windows around a run that is still repeated are compared in full.

The first level need not hold every run.  Of the runs inside one window it
keeps the one with the smallest hash, a choice that depends on the words alone;
two texts that share a window therefore keep the same run of it, and no shared
window is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.llm.tables import saved, split_by_id
from tokenflow.llm.words import SECOND_BASE, list_column, mix, run_hashes, word_blocks

PROFILE = "doc_id long, digest binary, fingerprint long, n_words long, short array<long>, right array<long>, left array<long>"
WINDOWS = "doc_id long, first_hash long, second_hash long"
TRIMMED = "doc_id long, digest binary, n_removed long, kept_text string"


def _smallest(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The extreme of every ``width`` consecutive values, by doubling spans."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


def _anchors(short: np.ndarray, whole: np.ndarray, width: int) -> np.ndarray:
    """Starts of the short runs that are the smallest of some whole window.

    ``whole`` tells for each start whether a full window begins there.
    """
    if len(short) < width:
        return np.empty(0, dtype=np.int64)
    least = np.where(whole, _smallest(short, width), np.uint64(0))
    edge = np.zeros(width - 1, dtype=np.uint64)
    return np.flatnonzero(_smallest(np.concatenate([edge, least, edge]), width, np.maximum) == short)


def _profile(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    middle = -(-window // 2)
    short = -(-middle // 2)
    for batch in batches:
        ids = batch.column("doc_id")
        for block in word_blocks(batch.column("text")):
            digests = [hashlib.sha256(b" ".join(block.words(i))).digest() for i in range(len(block))]
            hashes, rows = block.hashes(), block.rows()
            ends = block.bounds[1:][rows]
            starts = np.arange(len(rows))
            runs, doubles = run_hashes(hashes, short), run_hashes(hashes, middle)
            width = window - short + 1
            whole = (starts + window <= ends)[:max(0, len(runs) - width + 1)]
            at = _anchors(runs, whole, width)
            at = at[at + short <= ends[at]]
            right = np.zeros(len(at), dtype=np.uint64)
            fits = at + middle <= ends[at]
            right[fits] = doubles[at[fits]]
            left = np.zeros(len(at), dtype=np.uint64)
            before = at + short - middle
            fits = before >= block.bounds[rows[at]]
            left[fits] = doubles[before[fits]]
            # Texts made of one repeated phrase have the same run again and again.
            same = mix(mix(mix(runs[at]) + right) + left) + rows[at].astype(np.uint64)
            kept = np.sort(np.unique(same, return_index=True)[1])
            at, right, left = at[kept], right[kept], left[kept]
            counts = np.bincount(rows[at], minlength=len(block))
            yield pa.RecordBatch.from_arrays([
                ids.slice(block.first, len(block)), pa.array(digests, pa.binary()),
                pa.array(np.frombuffer(b"".join(x[:8] for x in digests), dtype=np.int64)),
                pa.array(np.diff(block.bounds)),
                *(list_column(x.view(np.int64), counts) for x in (runs[at], right, left)),
            ], names=["doc_id", "digest", "fingerprint", "n_words", "short", "right", "left"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each text that hold one of its marked runs."""
    middle = -(-window // 2)
    for batch in batches:
        marks = batch.column("marks")
        for block in word_blocks(batch.column("text")):
            hashes = block.hashes()
            found = []
            for i in range(len(block)):
                words = hashes[block.bounds[i]:block.bounds[i + 1]]
                if len(words) < window:
                    continue
                wanted = np.asarray(marks[block.first + i].values).view(np.uint64)
                marked = np.isin(run_hashes(words, middle), wanted)
                near = _smallest(marked, window - middle + 1, np.logical_or)
                first = run_hashes(words, window)[near]
                first, at = np.unique(first, return_index=True)
                second = run_hashes(words, window, SECOND_BASE)[near][at]
                doc = np.full(len(first), batch.column("doc_id")[block.first + i].as_py())
                found.append((doc, first.view(np.int64), second.view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 names=["doc_id", "first_hash", "second_hash"])


def _trim(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each text without the words that its repeated windows cover."""
    for batch in batches:
        out = []
        for block in word_blocks(batch.column("text")):
            hashes = block.hashes()
            for i in range(len(block)):
                row = block.first + i
                repeated = np.asarray(batch.column("repeated")[row].values).view(np.uint64)
                starts = np.isin(run_hashes(hashes[block.bounds[i]:block.bounds[i + 1]], window), repeated)
                edge = np.zeros(window - 1, dtype=bool)
                covered = _smallest(np.concatenate([edge, starts, edge]), window, np.logical_or)
                words = block.words(i)
                out.append({
                    "doc_id": batch.column("doc_id")[row].as_py(),
                    "digest": hashlib.sha256(b" ".join(words)).digest(),
                    "n_removed": int(covered.sum()),
                    "kept_text": b" ".join(compress(words, ~covered)).decode(),
                })
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("doc_id", pa.int64()), ("digest", pa.binary()), ("n_removed", pa.int64()), ("kept_text", pa.string())]))


def _shared(runs: DataFrame, key: str) -> DataFrame:
    """The rows whose run occurs in texts with different words."""
    spread = (runs.groupBy(key).agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .filter("low < high").select(key))
    return runs.join(spread, key, "left_semi")


def repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Find the words covered by a window that a document with a smaller id has too.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_removed``, ``digest`` (SHA-256
    of the original words joined by one space) and ``kept_text`` (the words
    left, joined by one space; null where nothing was removed).

    Windows are judged on the input.  A null text has no words.  Rows without
    a ``doc_id``, and copies of a row under the same id, are returned but
    never make another row lose words; a row without an id loses none.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = saved(texts.mapInArrow(partial(_profile, window=window), PROFILE), "passage-profile")
    known = profile.filter(F.col("doc_id").isNotNull() & (F.col("n_words") >= window))

    runs = known.select("fingerprint", F.explode(F.arrays_zip("short", "right", "left")).alias("run"))
    runs = _shared(runs.select("fingerprint", "run.*"), "short")
    doubled = (runs.select("fingerprint", F.explode(F.array("right", "left")).alias("double"))
               .filter("double != 0"))
    marks = (_shared(doubled, "double").groupBy("fingerprint")
             .agg(F.collect_set("double").alias("marks")))

    # A text that several documents hold is judged once, under its smallest id.
    originals = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("fingerprint").alias("fingerprint"))
    marked = saved(originals.join(marks, "fingerprint").groupBy("doc_id")
                   .agg(F.flatten(F.collect_list("marks")).alias("marks")), "passage-marks")
    suspects = saved(split_by_id(texts, marked)[0].join(marked, "doc_id").distinct(), "passage-suspects")
    windows = suspects.mapInArrow(partial(_windows, window=window), WINDOWS)
    holders = (windows.groupBy("first_hash", "second_hash")
               .agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"))
               .filter("holder < last").drop("last"))
    repeated = (windows.join(holders, ["first_hash", "second_hash"]).filter("doc_id > holder")
                .groupBy("doc_id").agg(F.collect_set("first_hash").alias("repeated")))
    trimmed = suspects.join(repeated, "doc_id").mapInArrow(partial(_trim, window=window), TRIMMED)

    copies = originals.select("digest", "doc_id", F.lit(True).alias("original"))
    whole = (F.col("n_words") >= window) & F.col("original").isNull() & F.col("doc_id").isNotNull()
    return (
        profile.select("doc_id", "digest", "n_words")
        .join(copies, ["doc_id", "digest"], "left")
        .join(trimmed, ["doc_id", "digest"], "left")
        .select(
            "doc_id", "n_words",
            F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
            "digest", F.when(whole, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"))
    )


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """``documents`` with repeated passages taken out of ``text``.

    Keeps every row and column.  A changed text has single spaces between its
    words, and a column ``n_chars`` follows it; other texts stay as they are.
    """
    edits = (repeated_passages(documents, window).filter(F.col("kept_text").isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.lower(F.hex("digest")).alias("digest"), "kept_text").dropDuplicates(["doc_id", "digest"]))
    edits = saved(edits, "passage-edits")
    touched, others = split_by_id(documents, edits)
    own = {c: F.col(f"own.`{c}`") for c in documents.columns}
    words = F.trim(F.regexp_replace(own["text"], r"[\x20\x09-\x0D]+", " "))
    same = (own["doc_id"] == F.col("edit.doc_id")) & (F.sha2(words, 256) == F.col("edit.digest"))
    changed = {"text": F.coalesce("edit.kept_text", own["text"])}
    if "n_chars" in own:
        changed["n_chars"] = F.when(F.col("edit.kept_text").isNull(), own["n_chars"]).otherwise(F.length("edit.kept_text"))
    joined = touched.alias("own").join(edits.alias("edit"), same, "left")
    return others.union(joined.select(*(changed.get(c, column).cast(documents.schema[c].dataType).alias(c) for c, column in own.items())))
