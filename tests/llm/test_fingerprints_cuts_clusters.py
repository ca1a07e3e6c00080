"""SimHash groups, fill-in-middle cuts and exact clusters against plain Python.  All rows are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tokenflow.llm import fingerprints
from tokenflow.llm.centroid_clusters import Centroids, STATE, assign, cluster_vectors, with_inertia
from tokenflow.llm.fill_in_middle import fill_in_middle, fit_segments, boundary, index_boundaries, restored
from tokenflow.llm.fingerprints import linked_in_tiles, similar_fingerprints
from tokenflow.llm.tables import table

SCHEMA = "doc_id long, text string, fingerprint string, form string, n long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    long = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(4000)]
    rows = [(1, " ".join(long)), (2, " ".join(long[:-1])), (3, "\n".join(long).upper()), (4, " ".join(long[:2000] + ["new"] + long[2000:])),
            (5, None), (6, ""), (7, " \t\r\n "), (8, "one"), (9, "one TWO"), (10, "One two"), (11, "  naïve café \U0001f600 end\n"), (12, "a <P> b c"),
            (13, "x" * 3000 + " " + "y " * 700), (14, "a b\x85c d"), (None, "one"), (8, "one"), (8, "another text here now")]
    near = [" ".join(long[:900])] * 80
    rows += [(20 + i, " ".join([t, *rng.choices(long, k=i % 9)])) for i, t in enumerate(near)]
    return rows + [(100 + i, " ".join(rng.choices(["go", "stop", "wait"], k=rng.randrange(60))) + rng.choice(["", " ", "\n\n"])) for i in range(300)]


@pytest.fixture(scope="module")
def documents(spark, texts, tiny_dir):
    table(spark, tiny_dir, "documents")  # lets Python workers find the package
    return spark.createDataFrame([(i, t, "x", "y", 0) for i, t in texts], SCHEMA).repartition(3).persist()


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(3, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("large_group", [4096, 3])
def test_fingerprint_groups_match_a_comparison_of_all_pairs(documents, texts, monkeypatch, large_group):
    monkeypatch.setattr(fingerprints, "LARGE_GROUP", large_group)
    known = {(i, t): plain_fingerprint(t) for i, t in texts}
    group = {f: f for (i, _), f in known.items() if i is not None}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {f: new if g == old else g for f, g in group.items()}
    least = {g: min(i for (i, _), f in known.items() if i is not None and group[f] == g) for g in group.values()}
    expected = sorted((i or -1, f"{known[i, t]:016x}", least[group[known[i, t]]] if i else -1) for i, t in texts)
    found = similar_fingerprints(documents).collect()
    assert sorted((r.doc_id or -1, r.fingerprint, r.component_id or -1) for r in found) == expected
    assert 200 < len({r.component_id for r in found}) < len(texts) - 80


def test_tiles_give_the_groups_of_all_pairs():
    rng = np.random.default_rng(4)
    values = np.unique(rng.integers(0, 1 << 14, 3000)) * np.int64(1 << 50)
    high, low = linked_in_tiles(rng.permutation(values), radius=1)
    group = dict(zip(values.tolist(), values.tolist())) | dict(zip(high.tolist(), low.tolist()))
    for value, own in group.items():
        for bit in range(14):
            other = (value ^ 1 << 50 + bit) if bit < 13 else value ^ -(1 << 63)
            assert group.get(other, own) == own


def test_cuts_match_offsets_and_texts_come_back(documents, texts):
    expected = []
    for i, text in texts:
        text = text or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        if i is None:
            expected.append((-1, len(units), "plain", None, None, text))
            continue
        digest = hashlib.sha256(f"42:{i}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
            expected.append((i, len(units), "plain", None, None, text))
        elif h4 % 100 < 80:
            expected.append((i, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"))
        else:
            expected.append((i, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"))
    made = fill_in_middle(index_boundaries(documents)).withColumn("text", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(((r.doc_id or -1, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made), key=repr) == sorted(expected, key=repr)
    assert sorted((r.doc_id or -1, r.text) for r in made) == sorted((i or -1, t or "") for i, t in texts)
    assert {"plain", "psm", "spm"} == {r.form for r in made}


def test_the_learned_index_gives_every_offset():
    rng = np.random.default_rng(2)
    steps = np.concatenate([rng.integers(1, 9, 20_000), [50_000, 1, 90_000], rng.integers(1, 4000, 3000), np.ones(9000, int)])
    offsets = np.concatenate([[0], np.cumsum(steps)])
    ranks, starts, rises, residuals = fit_segments(offsets)
    assert [boundary(k, ranks, starts, rises, residuals) for k in range(len(offsets))] == offsets.tolist()
    assert len(fit_segments(np.arange(0, 70_000, 7))[0]) == 3 and len(residuals.tobytes()) == len(offsets)


def plain_clusters(rows: list[tuple], size: int, clusters: int, rounds: int) -> tuple[dict, np.ndarray]:
    kept = [(i, np.floor(np.array(v) * 1024).astype(int)) for i, v in rows if i is not None and v and len(v) == size and None not in v and np.isfinite(v).all()]
    kept.sort(key=lambda x: hashlib.sha256(f"3:{x[0]}".encode()).hexdigest())
    centroids = np.array([v for _, v in kept[:clusters]])
    vectors = np.array([v for _, v in kept])
    for left in reversed(range(rounds + 1)):
        distance = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        own = distance.argmin(axis=1)
        if left:
            centroids = np.array([vectors[own == c].sum(axis=0) // max(1, (own == c).sum()) if (own == c).any() else centroids[c] for c in range(len(centroids))])
    return {i: (int(c), int(d[c])) for (i, _), c, d in zip(kept, own, distance)}, centroids


@pytest.mark.parametrize("clusters, values", [(8, 3), (8, None), (1, None), (600, 3)])
def test_clusters_match_a_full_comparison(spark, documents, clusters, values):
    rng = np.random.default_rng(clusters)
    points = rng.integers(0, values, (500, 4)) / 8 if values else rng.normal(size=(500, 4)) + rng.integers(0, 5, (500, 1))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(None, [1.0] * 4), (501, None), (502, [1.0]), (503, [1.0, None, 1.0, 1.0]), (504, [float("nan")] * 4), (505, [float("inf")] * 4), (506, [0.0] * 4)]
    found, centroids = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), size=4, clusters=clusters)
    expected, places = plain_clusters(rows, 4, clusters, 10)
    assert np.array_equal(centroids, places)
    result = with_inertia(found, centroids).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in result} == expected
    assert {r.inertia for r in result} == {sum(d for _, d in expected.values())}
    assert all(r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster) for r in result[:20])


def test_settled_vectors_are_not_measured_again():
    vectors = np.array([[0, 0], [1, 1], [100, 100]])
    state = np.zeros(3, dtype=STATE)
    state["second"], state["upper"] = 1, np.inf
    places = np.array([[0, 0], [100, 101]])
    assign(vectors, state, Centroids(places, np.zeros(2)))
    before = state.copy()
    assign(vectors + 7, state, Centroids(places, np.zeros(2)))
    assert state["own"].tolist() == [0, 0, 1] and np.array_equal(state, before)


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    assert similar_fingerprints(none).count() == 0
    assert fill_in_middle(index_boundaries(none)).count() == 0
    assert with_inertia(*cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))).count() == 0
