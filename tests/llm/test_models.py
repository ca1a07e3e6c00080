"""Trained operators: held-out accuracy, constraints, and odd rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from tokenflow.llm.boosted_trees import fit_boosted_trees
from tokenflow.llm.huffman import Code, code_lengths
from tokenflow.llm.language_id import fit_language_filters, predict_languages
from tokenflow.llm.passage_attention import fit_quality_model, score_documents
from tokenflow.llm.quality_rules import fit_quality_rules, judge_documents
from tokenflow.llm.tables import table
from tokenflow.llm.vector_search import nearest_vectors

ODD = [(1, None), (2, ""), (3, "12 34 !!"), (None, "the and of"), (3, "x")]


def test_quality_operators_on_held_out_documents(spark, sf_dir):
    documents, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    model = fit_quality_model(documents, labels)
    scored = score_documents(documents, model).filter("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.95
    assert all(0 <= r.score <= 1 for r in score_documents(odd, model).collect())
    rules = fit_quality_rules(documents, labels)
    good = judge_documents(documents, rules).join(labels, "doc_id").filter("quality = 1 AND NOT base_failed")
    assert good.agg(F.avg(F.col("kept").cast("double"))).first()[0] > 0.98
    assert [r.base_failed for r in judge_documents(odd, rules).collect()] == [True] * len(ODD)


def test_one_bad_passage_of_a_long_document_is_learned(spark, sf_dir):
    table(spark, sf_dir, "documents")
    random = np.random.default_rng(6)

    def text(bad: bool) -> str:
        """Forty made-up passages; the third of a bad text is made of signs."""
        passages = [" ".join("".join(random.choice(list("abcdeinorst"), 5)) for _ in range(64)) for _ in range(40)]
        return " ".join([*passages[:2], " ".join(["#$%&|"] * 64) if bad else passages[2], *passages[3:]])

    documents = spark.createDataFrame([(i, text(i % 2 == 0)) for i in range(600)], "doc_id long, text string")
    scored = score_documents(documents, fit_quality_model(documents, documents.select("doc_id", (F.col("doc_id") % 2).alias("quality"))))
    right = (F.col("score") > 0.5) == (F.col("doc_id") % 2 == 1)
    assert scored.filter("held_out").agg(F.avg(right.cast("double"))).first()[0] > 0.95


def test_models_without_labels_are_constant(spark, sf_dir):
    documents, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels").limit(0)
    assert score_documents(documents, fit_quality_model(documents, labels)).select("score").distinct().count() == 1
    none = documents.withColumn("lang", F.lit(None).cast("string"))
    assert predict_languages(documents, fit_language_filters(none)).filter("lang_pred != 'und'").count() == 0


def test_languages_of_held_out_documents(spark, sf_dir):
    documents = table(spark, sf_dir, "documents")
    filters = fit_language_filters(documents)
    found = predict_languages(documents, filters).filter("held_out").join(documents.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.97
    odd = predict_languages(spark.createDataFrame(ODD, "doc_id long, text string"), filters).collect()
    assert [r.lang_pred for r in odd[:3]] == ["und"] * 3


def test_a_rare_language_is_learned_from_a_small_sample(spark, sf_dir):
    documents = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    # Three documents in a language made up for the test.
    rare = spark.createDataFrame([(-i, "zyxo qwuvi xhoqq vuwyz kquxi " * 20, "qq") for i in range(1, 4)], documents.schema)
    filters = fit_language_filters(documents.union(rare), rows=50)
    assert set(filters.languages) == {r.lang for r in documents.select("lang").distinct().dropna().collect()} | {"qq"}
    assert {r.lang_pred for r in predict_languages(rare, filters).collect()} == {"qq"}


def test_trees_obey_their_constraints():
    random = np.random.default_rng(0)
    rows = random.normal(size=(2000, 2))
    labels = (rows[:, 0] + 0.5 * np.sin(4 * rows[:, 1]) + random.normal(size=2000) > 0).astype(float)
    model = fit_boosted_trees(rows, labels, np.array([1, -1]))
    line = np.linspace(-3, 3, 200)
    for other in (-1.0, 0.0, 1.0):
        assert (np.diff(model.scores(np.stack([line, np.full(200, other)], axis=1))) >= -1e-12).all()
        assert (np.diff(model.scores(np.stack([np.full(200, other), line], axis=1))) <= 1e-12).all()


def test_codes_are_limited_and_reversible():
    counts = np.array([2**i for i in range(24)])
    lengths = code_lengths(counts, 8)
    assert lengths.max() <= 8 and (0.5**lengths).sum() <= 1
    ids = np.random.default_rng(1).integers(0, 24, 5000)
    for size in (0, 1, 255, 256, 257, 5000):
        code = Code(np.arange(24), lengths)
        packed, checkpoints = code.encode(ids[:size])
        assert code.decode(packed, checkpoints, size).tolist() == ids[:size].tolist()


def test_nearest_vectors_on_few_and_odd_rows(spark, sf_dir):
    table(spark, sf_dir, "embeddings")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]), (6, [float("nan"), 1.0]),
            (7, [3.0, 0.0]), (None, [1.0, 0.0]), (8, [1.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id) for r in sorted(found, key=lambda r: r.rank)] == [(1, 1), (2, 7), (3, 2)]
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_nearest_vectors_have_the_most_frequent_length_of_all_rows(spark, sf_dir):
    table(spark, sf_dir, "embeddings")
    rows = [(i, [1.0, float(i)]) for i in range(1100)] + [(i, [1.0, float(i), 1.0]) for i in range(1100, 2400)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    found = nearest_vectors(vectors, F.col("vec_id").isin(5, 2399)).collect()
    assert {r.query_id for r in found} == {2399} and len(found) == 5 and all(r.vec_id >= 1100 for r in found)


def test_nearest_vectors_recall(spark, sf_dir):
    vectors = table(spark, sf_dir, "embeddings")
    rows = [(r.vec_id, np.array(r.embedding, dtype=float)) for r in vectors.collect()]
    unit = {i: v / np.linalg.norm(v) for i, v in rows if np.linalg.norm(v)}
    found, hits = {}, 0
    for r in nearest_vectors(vectors, F.col("vec_id") % 10 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    for query, near in found.items():
        hits += len(near & set(sorted((i for i in unit if i != query), key=lambda i: (-unit[i] @ unit[query], i))[:5]))
    assert hits >= 0.9 * 5 * len(found)
