"""Quality rules over document statistics.

Fixed limits reject very short and very repetitive documents.  The rest is
judged by boosted trees over the same kind of statistics.  More symbols, copied
lines and repeated words can only lower a document's score: the trees are
constrained to that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from tokenflow.llm.labelled import training_sample
from tokenflow.llm.words import SPACE, WordBlock, run_hashes, word_blocks

SAMPLE_ROWS = 10_000
KEEP_SCORE = 0.5
PHRASE = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# How the score may change as a statistic grows: -1 only down, 0 either way.
# In order: length, mean word length, shares of symbols, copied lines, repeated
# words, capitals, digits, other punctuation, line ends.
SIGNS = np.array([0, 0, -1, -1, -1, -1, 0, 0, 0])

_kinds = np.zeros((256, 5), dtype=np.int32)
_kinds[:, 0] = ~SPACE
_kinds[128:192, 0] = 0  # bytes that continue a character
for _column, _characters in enumerate((b"#*$%&|<>", bytes(range(65, 91)), b"0123456789", b"!\"'()+,-./:;=?@[\\]^_`{}~"), 1):
    _kinds[list(_characters), _column] = 1


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


def _copied_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _repeated_words(block: WordBlock) -> np.ndarray:
    """Words in phrases found twice or more in their text."""
    rows, phrases = block.rows(), run_hashes(block.hashes(), PHRASE)
    if not len(phrases):
        return np.zeros(len(block), dtype=np.int64)
    inside = rows[:len(phrases)] == rows[PHRASE - 1:]
    at = np.flatnonzero(inside)
    keys = phrases[at] + rows[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(at), dtype=bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    covered = np.zeros(len(rows), dtype=bool)
    for shift in range(PHRASE):
        covered[at[found] + shift] = True
    return np.bincount(rows[covered], minlength=len(block))


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the five counts of ``COUNTS``, and the trees' statistics."""
    counts, features = [], []
    for block in word_blocks(texts):
        kinds = [_per_text(_kinds[block.data, k], block.offsets) for k in range(5)]
        lines = _per_text(block.data == 10, block.offsets) + 1
        data = block.data.tobytes()
        copied = [_copied_lines(data[a:b]) for a, b in zip(block.offsets, block.offsets[1:])]
        own = np.stack([np.diff(block.bounds), kinds[0], kinds[1], copied, _repeated_words(block)], axis=1).astype(np.int64)
        words, chars = np.maximum(own[:, 0], 1), np.maximum(own[:, 1], 1)
        counts.append(own)
        features.append(np.stack([np.log1p(own[:, 0]), chars / words, kinds[1] / words, own[:, 3] / lines, own[:, 4] / words,
                                  kinds[2] / chars, kinds[3] / chars, kinds[4] / chars, lines / words], axis=1))
    if not counts:
        return np.zeros((0, len(COUNTS)), dtype=np.int64), np.zeros((0, len(SIGNS)))
    return np.concatenate(counts), np.concatenate(features)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = statistics(batch.column("text"))[1]
        yield pa.RecordBatch.from_arrays([pa.array(values.tolist(), pa.list_(pa.float64())), batch.column("label")], names=["features", "label"])


def fit_quality_rules(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit the trees to ``labels.quality`` of at most ``rows`` documents."""
    sample = training_sample(documents, labels.withColumn("quality", F.col("quality").cast("long")), "quality", rows)
    found = sample.mapInArrow(_features, "features array<double>, label long").toPandas()
    order = np.lexsort([*np.array(found["features"].tolist()).reshape(len(found), -1).T, found["label"]]) if len(found) else []
    values = np.array(found["features"].tolist()).reshape(len(found), len(SIGNS))[order]
    return fit_boosted_trees(values, found["label"].to_numpy(dtype=np.float64)[order], SIGNS)


def _verdict(counts: np.ndarray, features: np.ndarray, model: BoostedTrees) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, repeated = counts[:, 0], counts[:, 4]
    failed = (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)
    scores = model.scores(features)
    return failed, scores, ~failed & (scores >= KEEP_SCORE)


def _judge(batches: Iterator[pa.RecordBatch], model: BoostedTrees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, features = statistics(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c.copy()) for c in counts.T), *map(pa.array, _verdict(counts, features, model))],
            names=["doc_id", *COUNTS, "base_failed", "score", "kept"])


def _filter(batches: Iterator[pa.RecordBatch], model: BoostedTrees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(_verdict(*statistics(batch.column("text")), model)[2]))


def judge_documents(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """One row per input row: ``doc_id``, the counts, ``base_failed``,
    ``score`` (0 to 1) and ``kept``.

    Lines count as copied if they hold a word and equal an earlier line.  A
    null or empty text has no words and fails; ids may be null or repeat; other
    columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double, kept boolean"
    return texts.mapInArrow(partial(_judge, model=model), schema)


def keep_good_documents(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns."""
    return documents.mapInArrow(partial(_filter, model=model), documents.schema)
