"""Nearest vectors by cosine, with an adaptive scan of an inverted index.

Vectors are normalised, so the largest cosine is the smallest distance, and
randomly rotated, so any few dimensions tell about all of them.  Every row is
indexed under its nearest centroid, in blocks that hold one dimension after the
other.  A scan adds up distances some dimensions at a time and abandons a
candidate as soon as its partial distance would be too large by chance alone.

What counts as too large is known before the first list is opened: the sample on
which the index is fitted holds rows of the table, so a query's nearest rows are
at least as near as those of the sample.  These anchors are never abandoned, so
every query keeps as many neighbours as it asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
# Rows of the sample that each list needs at least to find its centroid.
ROWS_PER_LIST = 10
# Queries and neighbours per query used to choose how many lists are probed,
# and the recall that this choice must reach on the sample.
TRIAL_QUERIES, TRIAL_NEIGHBOURS, TRIAL_RECALL = 300, 5, 0.97
BLOCK_ROWS = 2048
QUERY_ROWS = 128
STEP = 16
# Width of the test: how many standard deviations a partial distance may exceed
# its share of the limit.
CONFIDENCE = 2.1
# Neighbours that a task gathers before it passes the best of them on.
HELD_ROWS = 1 << 18


@dataclass
class Index:
    """Rotation, centroids (rotated), how many lists a query probes, and the
    sample's ids, lists and rotated rows."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int
    sample_ids: np.ndarray
    sample_lists: np.ndarray
    sample: np.ndarray


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vectors: Column, size: int | Column) -> Column:
    """Whether a vector has ``size`` finite components that are not all zero."""
    finite = F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vectors) == size) & finite & F.exists(vectors, lambda x: x != 0), F.lit(False))


def fit_index(vectors: DataFrame, size: int, count: int, rows: int = SAMPLE_ROWS) -> Index:
    """Choose centroids and probes for ``count`` vectors on at most ``rows`` of
    them, drawn by a hash of their id.  The probes suffice for the wanted recall
    on that sample."""
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).select("vec_id", "embedding").toPandas().drop_duplicates("vec_id")
    random = np.random.default_rng(1)
    rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
    if not len(drawn):
        return Index(rotation, np.zeros((1, size)), 1, *np.zeros((2, 0), dtype=np.int64), np.zeros((0, size), dtype=np.float32))
    sample = _unit(np.stack(drawn["embedding"].to_list()).astype(np.float64)) @ rotation
    lists = max(1, min(int(count**0.5), len(sample) // ROWS_PER_LIST))
    centroids = sample[random.choice(len(sample), lists, replace=False)]
    for _ in range(8):
        own = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centroids)
    own = (sample @ centroids.T).argmax(axis=1)
    trial = sample[:TRIAL_QUERIES]
    near = np.argsort(-(trial @ sample.T), axis=1)[:, 1:TRIAL_NEIGHBOURS + 1]
    places = np.argsort(np.argsort(-(trial @ centroids.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(places, own[near], axis=1).ravel()) + 1
    probes = int(needed[int(np.ceil(TRIAL_RECALL * len(needed))) - 1]) if len(needed) else lists
    return Index(rotation, centroids, probes, drawn["vec_id"].to_numpy(), own, sample.astype(np.float32))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([np.asarray(x, dtype=np.float64) for x in batch.column("embedding").to_numpy(zero_copy_only=False)])


def _blocks(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of one list: ids, rotated dimensions, original rows."""
    waiting: dict[int, list] = {}
    held = 0

    def block(place: int) -> pa.RecordBatch:
        ids, turned, rows = (np.concatenate(x) for x in zip(*waiting.pop(place)))
        return pa.RecordBatch.from_arrays(
            [pa.array([place]), pa.array([ids.astype("<i8").tobytes()], pa.binary()),
             pa.array([turned.T.astype("<f4").tobytes()], pa.binary()), pa.array([rows.astype("<f8").tobytes()], pa.binary())],
            names=["list", "ids", "columns", "rows"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows, ids = _matrix(batch), np.asarray(batch.column("vec_id"))
        turned = _unit(rows) @ index.rotation
        places = (turned @ index.centroids.T).argmax(axis=1)
        for place in np.unique(places):
            own = np.flatnonzero(places == place)
            for start in range(0, len(own), BLOCK_ROWS):
                part = own[start:start + BLOCK_ROWS]
                waiting.setdefault(int(place), []).append((ids[part], turned[part], rows[part]))
                if sum(len(x[0]) for x in waiting[int(place)]) >= BLOCK_ROWS:
                    yield block(int(place))
        held += batch.num_rows
        if held >= 100 * BLOCK_ROWS:
            for place in list(waiting):
                yield block(place)
            held = 0
    for place in list(waiting):
        yield block(place)


def _anchors(ids: np.ndarray, turned: np.ndarray, lists: np.ndarray, index: Index, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``nearest`` rows of the sample in each query's lists, and the squared
    distance of the last of them."""
    if len(index.sample) <= nearest:
        return np.zeros((len(ids), nearest), dtype=np.int64), np.full(len(ids), np.inf)
    distance = 2 - 2 * turned.astype(np.float32) @ index.sample.T
    probed = np.zeros((len(ids), len(index.centroids)), dtype=bool)
    np.put_along_axis(probed, lists, True, axis=1)
    distance[(ids[:, None] == index.sample_ids) | ~probed[:, index.sample_lists]] = np.inf
    best = np.argpartition(distance, nearest - 1, axis=1)[:, :nearest]
    limits = np.take_along_axis(distance, best, axis=1).max(axis=1).astype(np.float64)
    return index.sample_ids[best], limits * (1 + 1e-5) + 1e-5


def _probes(batches: Iterator[pa.RecordBatch], index: Index, nearest: int) -> Iterator[pa.RecordBatch]:
    """For each probed list, the queries that probe it, up to a bounded number per row."""
    for batch in batches:
        for start in range(0, batch.num_rows, QUERY_ROWS):
            part = batch.slice(start, QUERY_ROWS)
            rows, ids = _matrix(part), np.asarray(part.column("vec_id"))
            turned = _unit(rows) @ index.rotation
            order = np.argsort(-(turned @ index.centroids.T), axis=1)[:, :index.probes]
            anchors, limits = _anchors(ids, turned, order, index, nearest)
            found = [(int(place), np.flatnonzero((order == place).any(axis=1))) for place in np.unique(order)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([place for place, _ in found]),
                 pa.array([ids[own].astype("<i8").tobytes() for _, own in found], pa.binary()),
                 pa.array([rows[own].astype("<f8").tobytes() for _, own in found], pa.binary()),
                 pa.array([anchors[own].astype("<i8").tobytes() for _, own in found], pa.binary()),
                 pa.array([limits[own].astype("<f8").tobytes() for _, own in found], pa.binary())],
                names=["list", "query_ids", "queries", "anchors", "limits"])


def _best(found: list[tuple[np.ndarray, ...]], nearest: int) -> tuple[np.ndarray, ...]:
    """The ``nearest`` different rows of each query, of all found so far."""
    query, row, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((-score, row, query))
    query, row, score = query[order], row[order], score[order]
    new = np.ones(len(query), dtype=bool)
    new[1:] = (query[1:] != query[:-1]) | (row[1:] != row[:-1])
    query, row, score = query[new], row[new], score[new]
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < nearest
    return query[kept], row[kept], score[kept]


def _scan(batches: Iterator[pa.RecordBatch], index: Index, nearest: int) -> Iterator[pa.RecordBatch]:
    size, held, found = len(index.rotation), 0, []
    slack = lambda seen: seen / size * (1 + CONFIDENCE / seen**0.5) ** 2 if seen < size else 1.0

    def gathered() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in _best(found, nearest)], names=["query_id", "vec_id", "score"])

    for batch in batches:
        for row in batch.to_pylist():
            ids, query_ids = (np.frombuffer(row[c], dtype="<i8") for c in ("ids", "query_ids"))
            columns = np.frombuffer(row["columns"], dtype="<f4").reshape(size, -1)
            rows, queries = (np.frombuffer(row[c], dtype="<f8").reshape(-1, size) for c in ("rows", "queries"))
            anchors, limit = np.frombuffer(row["anchors"], dtype="<i8").reshape(-1, nearest), np.frombuffer(row["limits"], dtype="<f8")
            turned = (_unit(queries) @ index.rotation).astype(np.float32)
            part, own = columns[:STEP], turned[:, :STEP]
            near = (own**2).sum(axis=1)[:, None] + (part**2).sum(axis=0) - 2 * own @ part
            stay = near <= limit[:, None] * slack(min(STEP, size))
            for anchor in anchors.T:
                stay |= anchor[:, None] == ids
            query, candidate = np.nonzero(stay & (query_ids[:, None] != ids))
            distance = near[query, candidate]
            for start in range(STEP, size, STEP):
                stop = min(size, start + STEP)
                distance = distance + ((columns[start:stop, candidate] - turned[query, start:stop].T) ** 2).sum(axis=0)
                stay = (distance <= limit[query] * slack(stop)) | (anchors[query] == ids[candidate][:, None]).any(axis=1)
                query, candidate, distance = query[stay], candidate[stay], distance[stay]
            scores = np.einsum("ij,ij->i", queries[query], rows[candidate])
            scores /= np.linalg.norm(queries, axis=1)[query] * np.linalg.norm(rows, axis=1)[candidate]
            found.append((query_ids[query], ids[candidate], scores))
            held += len(query)
            if held > HELD_ROWS:
                found = [_best(found, nearest)]
                held = len(found[0][0])
                if held > HELD_ROWS // 2:
                    yield gathered()
                    held, found = 0, []
    if found:
        yield gathered()


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = 5) -> DataFrame:
    """The ``nearest`` rows of largest cosine for every row where ``is_query`` holds.

    Takes ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score`` (the cosine of the original vectors); ties go to
    the smaller ``vec_id``.  A row is no candidate for its own id.  Rows that
    repeat an id are one item with several vectors: the nearest pair counts.  Rows whose
    id or vector is null, whose vector is zero, has a null or non-finite
    component or another length than most usable vectors, take no part.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                             is_query.alias("is_query")).filter("vec_id IS NOT NULL")
    length = F.size("embedding")
    lengths = vectors.filter(usable(F.col("embedding"), length)).groupBy(length.alias("size")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), "size").first()
    size, count = common or (1, 0)
    vectors = vectors.filter(usable(F.col("embedding"), size))
    index = fit_index(vectors, size, count)
    blocks = vectors.select("vec_id", "embedding").mapInArrow(partial(_blocks, index=index), "list long, ids binary, columns binary, rows binary")
    probes = (vectors.filter("is_query").select("vec_id", "embedding")
              .mapInArrow(partial(_probes, index=index, nearest=nearest), "list long, query_ids binary, queries binary, anchors binary, limits binary"))
    found = blocks.join(probes, "list").mapInArrow(partial(_scan, index=index, nearest=nearest), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))
