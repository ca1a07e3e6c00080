"""Quality classifier with attention over passages.

A document is a bag of passages and has one label for all of them.  Every
passage is described by its byte pairs and word shapes; a hidden layer encodes
it; gated attention learns which passages tell the label; the document's score
comes from the weighted mean of its encoded passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.llm.labelled import held_out, training_sample
from tokenflow.llm.words import LOWER, SPACE, word_blocks

# Documents used for fitting, each with all its passages.  This bounds the memory that fitting takes.
SAMPLE_ROWS = 6_000
PASSAGE_WORDS = 64
PAIRS = 96
SHAPES = 6
HIDDEN, GATE = 24, 12
POSITIVE_SCORE = 0.7

_pair_codes = np.random.default_rng(5).integers(0, PAIRS, 65536).astype(np.int32)
_shape_of = np.full(256, -1, dtype=np.int8)
_shape_of[65:91] = 0
_shape_of[48:58] = 1
_shape_of[list(b".,;:'\"-?()")] = 2
_shape_of[list(b"!#*$%&|<>@^~_=+/\\[]{}`")] = 3


def passages(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first row, each text's first passage (with one
    more at the end), and the description of every passage.  A text without
    words has one empty passage."""
    for block in word_blocks(texts):
        sizes = np.diff(block.bounds)
        pieces = np.maximum(-(-sizes // PASSAGE_WORDS), 1)
        first = np.concatenate([[0], np.cumsum(pieces)])
        total = int(first[-1])
        rows = block.rows()
        own = first[rows] + (np.arange(len(rows)) - block.bounds[rows]) // PASSAGE_WORDS
        lengths = block.ends - block.starts
        of_byte = np.repeat(own, lengths)
        data = block.data[block.filled]
        lowered = LOWER[data].astype(np.int32)
        pairs = _pair_codes[lowered[:-1] * 256 + lowered[1:]] if len(data) else np.empty(0, dtype=np.int32)
        table = np.bincount(of_byte[:-1] * PAIRS + pairs, minlength=total * PAIRS).reshape(total, PAIRS)
        bytes_, words = (np.maximum(np.bincount(x, minlength=total), 1)[:, None] for x in (of_byte, own))
        shape = _shape_of[data]
        marked = shape >= 0
        shapes = np.bincount(of_byte[marked] * 4 + shape[marked], minlength=total * 4).reshape(total, 4) / bytes_
        hashes = own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + block.hashes()
        distinct = np.unique(hashes, return_index=True)[1]
        variety = np.bincount(own[distinct], minlength=total)[:, None] / words
        described = np.concatenate([np.sqrt(table / bytes_), 4 * shapes, variety, bytes_ / words / 10], axis=1)
        yield block.first, first, described.astype(np.float32)


def _by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first[:-1], axis=0)


class PassageAttention:
    """The network and its gradient.  Without fitting it knows only a constant."""

    def __init__(self, prior: float = 0.5):
        random, inputs = np.random.default_rng(3), PAIRS + SHAPES
        scaled = lambda *size: random.normal(0, size[0] ** -0.5, size)
        self.weights = {"encode": scaled(inputs, HIDDEN), "encode_shift": np.zeros(HIDDEN), "tanh": scaled(HIDDEN, GATE),
                        "gate": scaled(HIDDEN, GATE), "attend": scaled(GATE), "out": np.zeros(HIDDEN),
                        "out_shift": np.array([np.log(prior / (1 - prior))])}

    def _forward(self, x: np.ndarray, first: np.ndarray):
        w = self.weights
        hidden = np.tanh(x @ w["encode"] + w["encode_shift"])
        direct, gate = np.tanh(hidden @ w["tanh"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        weight = np.exp(np.clip((direct * gate) @ w["attend"], -30, 30))
        weight /= np.repeat(_by_text(weight, first), np.diff(first))
        pooled = _by_text(weight[:, None] * hidden, first)
        return hidden, direct, gate, weight, pooled, 1 / (1 + np.exp(-(pooled @ w["out"] + w["out_shift"])))

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 per text."""
        return self._forward(x, first)[-1]

    def gradient(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss."""
        w = self.weights
        hidden, direct, gate, weight, pooled, score = self._forward(x, first)
        error = (score - labels) / len(labels)
        spread = np.repeat(error, np.diff(first))
        worth = hidden @ w["out"]
        mean = np.repeat(_by_text(weight * worth, first), np.diff(first))
        attend = spread * weight * (worth - mean)
        inner = attend[:, None] * w["attend"]
        to_tanh, to_gate = inner * gate * (1 - direct**2), inner * direct * gate * (1 - gate)
        back = (spread * weight)[:, None] * w["out"] + to_tanh @ w["tanh"].T + to_gate @ w["gate"].T
        back *= 1 - hidden**2
        return {"encode": x.T @ back, "encode_shift": back.sum(axis=0), "tanh": hidden.T @ to_tanh, "gate": hidden.T @ to_gate,
                "attend": (direct * gate).T @ attend, "out": pooled.T @ error, "out_shift": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 25, batch: int = 128, rate: float = 0.01) -> None:
        random, step = np.random.default_rng(4), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = random.permutation(len(bags))
            for start in range(0, len(bags), batch):
                own, step = order[start:start + batch], step + 1
                first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in own])])
                found = self.gradient(np.concatenate([bags[i] for i in own]), first, labels[own])
                for name, (mean, square) in moments.items():
                    mean += 0.1 * (found[name] - mean)
                    square += 0.001 * (found[name] ** 2 - square)
                    change = (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                    self.weights[name] -= rate * (change + 1e-3 * self.weights[name])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, first, described in passages(batch.column("text")):
            found = [described[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("label").slice(row, len(found))], names=["bag", "label"])


def fit_quality_model(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> PassageAttention:
    """Fit to ``labels.quality`` of at most ``rows`` documents that are not held
    out.  With one label only, or none, the model is constant."""
    sample = training_sample(documents, labels.withColumn("quality", F.col("quality").cast("long")), "quality", rows)
    found = sample.mapInArrow(_bags, "bag binary, label long").toPandas().sort_values(["label", "bag"])
    known = found["label"].to_numpy(dtype=np.float64)
    model = PassageAttention((known.sum() + 1) / (len(known) + 1.5))
    if len(np.unique(known)) == 2:
        model.fit([np.frombuffer(b, dtype=np.float32).reshape(-1, PAIRS + SHAPES) for b in found["bag"]], known)
    return model


def _all_scores(texts: pa.Array, model: PassageAttention) -> np.ndarray:
    found = [model.scores(described, first) for _, first, described in passages(texts)]
    return np.concatenate(found) if found else np.zeros(0)


def _score(batches: Iterator[pa.RecordBatch], model: PassageAttention) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_all_scores(batch.column("text"), model))], names=["doc_id", "score"])


def _filter(batches: Iterator[pa.RecordBatch], model: PassageAttention) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(_all_scores(batch.column("text"), model) >= POSITIVE_SCORE))


def score_documents(documents: DataFrame, model: PassageAttention) -> DataFrame:
    """One row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from 0.7 on).

    The score depends on the text alone.  A null text is an empty one; ids may
    be null (never held out) or repeat; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(partial(_score, model=model), "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= POSITIVE_SCORE).cast("int").alias("predicted"))


def keep_quality_documents(documents: DataFrame, model: PassageAttention) -> DataFrame:
    """The rows of ``documents`` predicted to be good, with all their columns."""
    return documents.mapInArrow(partial(_filter, model=model), documents.schema)
