"""Fill-in-middle examples, cut at token boundaries by a learned index of ranks.

A text is a row of units: a word with the white space before it, and white space
left at the end.  The boundary with rank ``k`` lies after ``k`` units.  Instead
of all offsets, a text keeps a few straight segments that predict each boundary
to within an error bound, and one byte per boundary with what the prediction
misses.  The index depends on the text alone, so every epoch can cut anew
without splitting the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenflow.llm.words import SPACE, word_blocks

MARKS = ("<P>", "<S>", "<M>")
# Largest miss of a prediction, so that a residual fits in a signed byte.
ERROR = 127
# Ranks that the longest segment covers.
LONGEST_SEGMENT = 1 << 12

INDEXED = ("doc_id long, text string, n long, segment_ranks array<long>, segment_offsets array<long>, "
           "segment_steps array<double>, residuals binary")
CUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def fit_segments(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments over rising ``offsets`` (first rank, first offset, offsets per
    rank) and the residual of every rank.

    Starts with segments of equal length and halves those that miss a rank by
    more than the error bound; a segment of one rank misses nothing.
    """
    ranks = np.arange(len(offsets))
    starts = np.arange(0, len(offsets), LONGEST_SEGMENT)
    while True:
        sizes = np.diff(starts, append=len(offsets))
        rises = offsets[starts + sizes - 1] - offsets[starts]
        steps = rises / np.maximum(sizes - 1, 1)
        own = np.repeat(np.arange(len(starts)), sizes)
        misses = offsets - predict(ranks, starts[own], offsets[starts][own], steps[own])
        wide = np.unique(own[np.abs(misses) > ERROR])
        if not len(wide):
            return starts, offsets[starts], steps, misses.astype(np.int8)
        starts = np.union1d(starts, starts[wide] + sizes[wide] // 2)


def predict(rank, first_rank, first_offset, step):
    """The offset that a segment gives for a rank."""
    return first_offset + np.rint((rank - first_rank) * step).astype(np.int64)


def boundary(rank: int, ranks: np.ndarray, offsets: np.ndarray, steps: np.ndarray, residuals: np.ndarray) -> int:
    """The exact offset of a boundary: the prediction of its segment and its residual."""
    own = np.searchsorted(ranks, rank, side="right") - 1
    return int(predict(rank, ranks[own], offsets[own], steps[own]) + residuals[rank])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text")):
            fitted = []
            for i in range(len(block)):
                first, last = block.offsets[i:i + 2]
                ends = block.ends[block.bounds[i]:block.bounds[i + 1]] - first
                tail = [last - first] if last > first and SPACE[block.data[last - 1]] else []
                fitted.append(fit_segments(np.concatenate([[0], ends, tail]).astype(np.int64)))
            rows = slice(block.first, block.first + len(block))
            ranks, offsets, steps, residuals = zip(*fitted)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id")[rows], batch.column("text")[rows].cast(pa.string()).fill_null(""),
                pa.array([len(r) - 1 for r in residuals], pa.int64()),
                pa.array(ranks, pa.list_(pa.int64())), pa.array(offsets, pa.list_(pa.int64())), pa.array(steps, pa.list_(pa.float64())),
                pa.array([r.tobytes() for r in residuals], pa.binary())],
                names=["doc_id", "text", "n", "segment_ranks", "segment_offsets", "segment_steps", "residuals"])


def index_boundaries(documents: DataFrame) -> DataFrame:
    """Each whole text with the number of its units, ``n``, and its boundary index.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null text is an
    empty one.  Ids may repeat or be null.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_index, INDEXED)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forms = batch.column("form").to_pylist()
        texts = batch.column("text")
        outputs, prefixes, middles = [], [], []
        for i, form in enumerate(forms):
            if form == "plain":
                outputs.append(texts[i].as_py())
                prefixes.append(None)
                middles.append(None)
                continue
            index = [np.asarray(batch.column(c)[i].values) for c in ("segment_ranks", "segment_offsets", "segment_steps")]
            residuals = np.frombuffer(batch.column("residuals")[i].as_py(), dtype=np.int8)
            a, b = (boundary(batch.column(c)[i].as_py(), *index, residuals) for c in ("first_cut", "second_cut"))
            text = texts[i].as_py().encode()
            prefix, middle, suffix = text[:a].decode(), text[a:b].decode(), text[b:].decode()
            prefixes.append(len(prefix))
            middles.append(len(middle))
            outputs.append(f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n"), batch.column("form"), pa.array(prefixes, pa.int64()),
             pa.array(middles, pa.int64()), pa.array(outputs, pa.string())],
            names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(indexed: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the texts so that a middle part comes last.

    Takes the result of :func:`index_boundaries`.  Cuts and forms are drawn from
    a hash of ``seed`` and ``doc_id``, so a repeated run gives the same result.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first, for
    ``suffix_first`` percent of the rearranged texts) or ``plain``.  Texts that
    are empty or hold one of the marks stay plain, and so do rows without an id.
    Returns ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    draw = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cuts = [draw[i] % (F.col("n") + 1) for i in range(2)]
    marked = (F.col("text") == "") | F.contains("text", F.lit(MARKS[0])) | F.contains("text", F.lit(MARKS[1])) | F.contains("text", F.lit(MARKS[2]))
    form = (F.when(marked | F.col("doc_id").isNull() | (draw[2] % 100 >= percent), "plain")
            .when(draw[3] % 100 < suffix_first, "spm").otherwise("psm"))
    return (indexed.withColumn("digest", digest)
            .withColumns({"form": form, "first_cut": F.least(*cuts), "second_cut": F.greatest(*cuts)})
            .drop("digest").mapInArrow(_cut, CUT))


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
