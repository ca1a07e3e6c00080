"""Exact k-means on integer vectors with remembered second-nearest centroids.

Every vector keeps its centroid, the second nearest one, an upper bound of the
distance to the first and a lower bound of the distance to all others.  While
the bounds prove that nothing changed, the vector is not measured.  Otherwise
the search starts from whichever of the two remembered centroids is closer and
visits the others by their distance from it.  It ends where the triangle
inequality rules out the rest, a limit that shrinks with each better find.
Distances that decide are compared as integers, so results are exact.

Vectors travel in blocks with their bounds.  A round is one pass over the blocks
that returns a sum per block and centroid; only centroids reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenflow.llm.tables import saved

BLOCK_ROWS = 4096
# Largest component: squared distances of up to 128 components then fit in 64 bits.
LARGEST = 1 << 27
# Relative slack of floating-point bounds, far above their rounding errors.
SLACK = 1e-9

BLOCKS = "ids binary, vectors binary, state binary, sums binary"
STATE = np.dtype([("own", "<i4"), ("second", "<i4"), ("upper", "<f8"), ("lower", "<f8")])


@dataclass
class Centroids:
    """Centroids of a round and how far each moved since the round before."""

    places: np.ndarray
    moved: np.ndarray


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances."""
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def search(vectors: np.ndarray, centroids: np.ndarray, own: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid of each vector with their squared
    distances, found from two remembered ones; ties go to the smaller number."""
    first, next_ = own.copy(), second.copy()
    d1, d2 = (np.einsum("ij,ij->i", x, x) for x in (vectors - centroids[own], vectors - centroids[second]))

    def order() -> None:
        swap = (d2 < d1) | ((d2 == d1) & (next_ < first))
        first[swap], next_[swap] = next_[swap], first[swap]
        d1[swap], d2[swap] = d2[swap], d1[swap]

    order()
    between = np.sqrt(((centroids[:, None].astype(np.float64) - centroids) ** 2).sum(axis=2))
    for start in np.unique(first):
        rows = np.flatnonzero(first == start)
        from_start = np.sqrt(d1[rows].astype(np.float64))
        met = {int(start)}
        for other in np.argsort(between[start], kind="stable"):
            if int(other) in met:
                continue
            # A centroid farther from the start than both distances together is farther than the second.
            near = between[start, other] <= (from_start + np.sqrt(d2[rows].astype(np.float64))) * (1 + SLACK)
            rows, from_start = rows[near], from_start[near]
            if not len(rows):
                break
            new = rows[(first[rows] != other) & (next_[rows] != other)]
            distance = squared(vectors[new], centroids[other])
            best = (distance < d1[new]) | ((distance == d1[new]) & (other < first[new]))
            better = ~best & ((distance < d2[new]) | ((distance == d2[new]) & (other < next_[new])))
            up = new[best]
            next_[up], d2[up] = first[up], d1[up]
            first[up], d1[up] = other, distance[best]
            up = new[better]
            next_[up], d2[up] = other, distance[better]
    return first, next_, d1, d2


def to_integers(rows: list[np.ndarray], scale: int) -> np.ndarray:
    """Each component times ``scale``, rounded down."""
    values = np.floor(np.stack(rows).astype(np.float64) * scale)
    if (np.abs(values) > LARGEST).any():
        raise ValueError(f"a component times {scale} exceeds {LARGEST}: squared distances would not fit in 64 bits")
    return values.astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], scale: int, second: int) -> Iterator[pa.RecordBatch]:
    """Integer vectors in blocks, with bounds that prove nothing yet."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            vectors = to_integers(part.column("embedding").to_numpy(zero_copy_only=False), scale)
            state = np.zeros(len(vectors), dtype=STATE)
            state["second"], state["upper"] = second, np.inf
            ids = np.asarray(part.column("vec_id")).astype("<i8")
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], pa.binary()) for x in (ids.tobytes(), vectors.astype("<i4").tobytes(), state.tobytes(), b"")],
                names=["ids", "vectors", "state", "sums"])


def assign(vectors: np.ndarray, state: np.ndarray, centroids: Centroids) -> None:
    """Bring ``state`` up to date with centroids that have moved."""
    places, moved = centroids.places, centroids.moved
    if len(places) == 1:
        return
    between = np.sqrt(((places[:, None].astype(np.float64) - places) ** 2).sum(axis=2))
    np.fill_diagonal(between, np.inf)
    half_gap = between.min(axis=1) / 2
    farthest = np.argsort(moved)[::-1]
    others = np.full(len(moved), moved[farthest[0]])
    others[farthest[0]] = moved[farthest[1]]
    state["upper"] += moved[state["own"]]
    state["lower"] -= others[state["own"]]

    def unsettled(rows: np.ndarray) -> np.ndarray:
        limit = np.maximum(state["lower"][rows], half_gap[state["own"][rows]])
        return rows[~(state["upper"][rows] * (1 + SLACK) < limit * (1 - SLACK))]

    rows = unsettled(np.arange(len(state)))
    state["upper"][rows] = np.sqrt(squared(vectors[rows], places[state["own"][rows]]))
    rows = unsettled(rows)
    own, second, d1, d2 = search(vectors[rows], places, state["own"][rows], state["second"][rows])
    state["own"][rows], state["second"][rows] = own, second
    state["upper"][rows], state["lower"][rows] = np.sqrt(d1), np.sqrt(d2)


def _round(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[pa.RecordBatch]:
    """Blocks with new assignments; ``sums`` has each centroid's vectors, added up, and their number."""
    clusters, size = centroids.places.shape
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            vectors = np.frombuffer(row.column("vectors")[0].as_py(), dtype="<i4").reshape(-1, size).astype(np.int64)
            state = np.frombuffer(row.column("state")[0].as_py(), dtype=STATE).copy()
            assign(vectors, state, centroids)
            sums = np.zeros((clusters, size + 1), dtype="<i8")
            order = np.argsort(state["own"], kind="stable")
            present, first = np.unique(state["own"][order], return_index=True)
            sums[present, :size] = np.add.reduceat(vectors[order], first, axis=0)
            sums[present, size] = np.diff(first, append=len(order))
            yield pa.RecordBatch.from_arrays([row.column("ids"), row.column("vectors"), pa.array([state.tobytes()], pa.binary()),
                                              pa.array([sums.tobytes()], pa.binary())], names=["ids", "vectors", "state", "sums"])


def _total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of a partition's blocks, one row per centroid and component."""
    total = np.zeros(1, dtype=np.int64)
    for batch in batches:
        for sums in batch.column("sums").to_pylist():
            total = total + np.frombuffer(sums, dtype="<i8")
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "total"])


def _results(batches: Iterator[pa.RecordBatch], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, vectors, state in zip(*(batch.column(c).to_pylist() for c in ("ids", "vectors", "state"))):
            own = np.frombuffer(state, dtype=STATE)["own"]
            apart = squared(np.frombuffer(vectors, dtype="<i4").reshape(len(own), -1).astype(np.int64), places[own])
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(ids, dtype="<i8")), pa.array(own), pa.array(apart)],
                                             names=["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, size: int = 64, clusters: int = 8, rounds: int = 10, scale: int = 1024,
                    seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors of ``size`` components, multiplied by ``scale`` and rounded down.

    The first centroids are the ``clusters`` vectors with the smallest hash of
    ``seed`` and ``vec_id`` (all vectors, if fewer).  Each round assigns every
    vector to the nearest centroid, ties to the smaller number, and moves each
    centroid to the rounded-down mean of its vectors; one without vectors stays.

    Takes ``vec_id`` and ``embedding``.  Returns one row per vector, ``vec_id``,
    ``cluster`` and ``distance`` (squared), and the final centroids.  Rows whose
    id or vector is null, or whose vector has another length or a null or
    non-finite component, take no part.  Rows that repeat an id count each.  A
    component too large for exact distances raises an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
               .filter(F.col("vec_id").isNotNull() & (F.size("embedding") == size)).filter(finite))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(digest, "embedding").limit(clusters).collect()
    places = to_integers([np.array(r.embedding) for r in first], scale) if first else np.zeros((1, size), dtype=np.int64)
    moved = np.zeros(len(places))
    blocks = vectors.mapInArrow(partial(_blocks, scale=scale, second=min(1, len(places) - 1)), BLOCKS)
    for left in reversed(range(rounds + 1)):
        # Blocks stay on the executors; lost ones are computed again from the input.
        last, blocks = blocks, blocks.mapInArrow(partial(_round, centroids=Centroids(places, moved)), BLOCKS).persist(StorageLevel.MEMORY_AND_DISK)
        totals = blocks.mapInArrow(_total, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
        last.unpersist()
        if left and len(totals) > 1:
            sums = np.zeros((len(places), size + 1), dtype=np.int64)
            sums.ravel()[[r.place for r in totals]] = [r.total for r in totals]
            counts = sums[:, size:]
            new = np.where(counts > 0, sums[:, :size] // np.maximum(counts, 1), places)
            moved = np.sqrt(squared(new, places).astype(np.float64)) * (1 + SLACK)
            places = new
    found = saved(blocks.mapInArrow(partial(_results, places=places), "vec_id long, cluster int, distance long"), "clustered")
    blocks.unpersist()
    return found, places


def with_inertia(found: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the summed distances of a vector's cluster (``cluster_inertia``) and
    of all vectors (``inertia``), and the SHA-256 of its centroid's components,
    written as decimal integers joined by commas."""
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest() for row in centroids]
    by_cluster = [F.array(*(F.lit(x) for x in values)) for values in ([sums.get(i, 0) for i in range(len(digests))], digests)]
    own = [F.get(values, F.col("cluster")) for values in by_cluster]
    return found.select("vec_id", "cluster", "distance", own[0].cast("long").alias("cluster_inertia"),
                        F.lit(sum(sums.values())).cast("long").alias("inertia"), own[1].alias("centroid_sha256"))
