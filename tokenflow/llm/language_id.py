"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of the byte sequences that are typical of it.
All filters share their hash functions and are stored slice by slice: one word
holds the same bit of every filter, so a few lookups give the set of languages
that contain a sequence.  A text's language is the one that contains most of
its sequences, after the share that its filter reports by accident is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenflow.llm.labelled import held_out, training_sample_per_label
from tokenflow.llm.words import LOWER, WordBlock, word_blocks

# Documents of each language to learn from, about.
SAMPLE_ROWS = 20_000
# Typical sequences kept per language, the most frequent first.
PROFILE_SIZE = 20_000
# A sequence is typical where it is at least this frequent, measured against
# the language that uses it most.
TYPICAL_SHARE = 0.5
GRAM = 4
SLOT_BITS = 18
UNKNOWN = "und"

_FACTORS = np.random.default_rng(9).integers(0, 2**63, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_plain = LOWER.copy()
_plain[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _grams(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Every run of four bytes inside a text, letters lower-cased and the other
    ASCII characters blank, and how many there are before each text."""
    data = _plain[block.data].astype(np.uint32)
    if len(data) < GRAM:
        return np.empty(0, dtype=np.uint32), np.zeros(len(block.offsets), dtype=np.int64)
    codes = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    inside = np.ones(len(codes) + GRAM, dtype=bool)
    for back in range(1, GRAM):
        inside[np.maximum(block.offsets[1:] - back, 0)] = False
    inside = inside[:len(codes)] & (codes != 0x20202020)
    return codes[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(block.offsets, len(codes))]


@dataclass
class LanguageFilters:
    """``slots[w][s]`` holds bit ``s`` of the filters of languages ``64 * w`` on."""

    languages: list[str]
    slots: list[np.ndarray]
    accident: np.ndarray

    @classmethod
    def build(cls, profiles: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(profiles)
        slots = [np.zeros(1 << SLOT_BITS, dtype=np.uint64) for _ in range(0, len(languages), 64)]
        filled = np.zeros(len(languages))
        for i, language in enumerate(languages):
            at = np.unique(np.concatenate(_slots(profiles[language].astype(np.uint32))))
            slots[i // 64][at] |= np.uint64(1 << i % 64)
            filled[i] = len(at) / (1 << SLOT_BITS)
        return cls(languages, slots, filled ** len(_FACTORS))

    def shares(self, grams: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Per text and language, the corrected share of contained sequences."""
        at, sizes = _slots(grams), np.maximum(np.diff(before), 1)
        found = np.zeros((len(before) - 1, len(self.languages)))
        for word, slots in enumerate(self.slots):
            masks = slots[at[0]] & slots[at[1]] & slots[at[2]]
            for i in range(word * 64, min(len(self.languages), word * 64 + 64)):
                bits = (masks >> np.uint64(i % 64)) & np.uint64(1)
                found[:, i] = np.diff(np.concatenate([[0], np.cumsum(bits.astype(np.int64))])[before]) / sizes
        return np.maximum(found - self.accident, 0) / (1 - self.accident)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams.astype(np.uint64) * f) >> np.uint64(64 - SLOT_BITS) for f in _FACTORS]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column("label").to_pylist(), dtype=object)
        for language in sorted(set(languages)):
            own = batch.column("text").filter(pa.array(languages == language))
            for block in word_blocks(own, block_bytes=1 << 23):
                grams, n = np.unique(_grams(block)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)], names=["language", "gram", "n"])


def fit_language_filters(documents: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageFilters:
    """Learn from ``text`` and ``lang`` of about ``rows`` documents of each
    language, or all if it has fewer, that are not held out."""
    sample = training_sample_per_label(documents, "lang", rows)
    counts = sample.mapInArrow(_count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("language")))
    typical = shares.withColumn("most", F.max("share").over(Window.partitionBy("gram"))).filter(F.col("share") >= TYPICAL_SHARE * F.col("most"))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    kept = typical.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= PROFILE_SIZE).select("language", "gram").toPandas()
    return LanguageFilters.build({language: own.to_numpy() for language, own in kept.groupby("language")["gram"]})


def _predict(batches: Iterator[pa.RecordBatch], filters: LanguageFilters) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, scores = [], []
        for block in word_blocks(batch.column("text")):
            shares = filters.shares(*_grams(block)) if filters.languages else np.zeros((len(block), 1))
            best, total = shares.argmax(axis=1), shares.sum(axis=1)
            texts = batch.column("text").slice(block.first, len(block)).to_pylist()
            for text, at, own, whole in zip(texts, best, shares, total):
                known = bool(filters.languages) and any(map(str.isalpha, text or ""))
                languages.append(filters.languages[at] if known else UNKNOWN)
                scores.append(float(own[at] / whole) if known and whole else 0.0)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])


def predict_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """One row per input row: ``doc_id``, ``held_out``, ``lang_pred`` and
    ``score``, the language's part of all languages' shares (0 to 1).

    The prediction depends on the text alone.  Texts that are null or have no
    letter get ``und``, as do all texts if no language was learned.  Ids may be
    null (never held out) or repeat; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(partial(_predict, filters=filters), "doc_id long, lang_pred string, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
