"""The whole pipeline on odd rows, and the named queries against plain Python.  Odd rows are made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tokenflow.llm import queries
from tokenflow.llm.near_duplicates import keep_one_of_each_group
from tokenflow.llm.repeated_passages import remove_repeated_passages
from tokenflow.llm.tables import table
from tokenflow.llm.vector_search import nearest_vectors
from tokenflow.llm.words import PIECE, WordBlock, run_hashes


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text for r in table(spark, odd_dir, "documents").collect()}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_all_stages_run_on_odd_rows(spark, odd_dir):
    documents = table(spark, odd_dir, "documents")
    row = documents.filter("length(text) > 2000").first()
    extra = spark.createDataFrame([row, row, row.__class__(*[None] * len(row))], documents.schema)
    docs = documents.union(extra).withColumns({"edited_id": F.lit(1), "digest": F.lit("x")})
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, odd_dir).persist()
        assert docs.columns == columns and 0 < docs.count() <= before.count(), name
    repeated = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1")
    assert repeated.count() == 0
    made = corpus_pipeline.pack_sequences(spark, docs, odd_dir).collect()
    assert {i for r in made for i in r.doc_ids} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(len(r.ids) == 4 * r.n_tokens <= 4096 for r in made)
    assert all(stage(spark, documents.limit(0), odd_dir).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_of_rows_that_repeat_an_id_one_stays(spark, odd_dir):
    table(spark, odd_dir, "documents")
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (2, "other words than these are"), (2, "and more of them here now"), (None, "x"), (None, "x")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r.doc_id for r in kept) == {1: 1, 2: 1, None: 2}
    assert remove_repeated_passages(spark.createDataFrame([(1, "a", 3)], "doc_id long, text string, kept_text int")).first().kept_text == 3


def test_hashes_do_not_depend_on_where_a_text_is_cut():
    def hashes(text: bytes) -> list[int]:
        return WordBlock(0, np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)])).hashes().tolist()

    long = b"word" * 90_000 + b" "
    assert len(long) > 2 * PIECE
    assert hashes(long + b"ab cde f " * 60_000) == hashes(long) + hashes(b"ab cde f") * 60_000
    runs = run_hashes(np.tile(np.arange(4, dtype=np.uint64), PIECE), 5).tolist()
    assert runs == (runs[:4] * PIECE)[:4 * PIECE - 4] and len(set(runs)) == 4


def test_statistics_of_the_quality_rules(spark, odd_dir, texts):
    for r in queries.quality_rule_verdicts(spark, odd_dir).collect():
        text, own = texts[r.doc_id] or "", words_of(texts[r.doc_id])
        lines = [x for x in text.split("\n") if words_of(x)]
        windows = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
        twice = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)), r
        assert r.base_failed == (len(own) < 10 or 100 * len(covered) > 20 * len(own)) and not (r.kept and r.base_failed)


def test_packed_pieces_hold_the_tokenizer_s_ids(spark, odd_dir, texts):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(own.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in texts.items()}
    found = queries.packed_sequences(spark, odd_dir).collect()
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id]) for r in found)
    assert sum(r.length for r in found) == sum(map(len, ids.values()))


def test_held_out_rows_and_thresholds(spark, odd_dir, texts):
    for job, column in ((queries.quality_scores, "predicted"), (queries.document_languages, "lang_pred")):
        found = job(spark, odd_dir).collect()
        assert len(found) == len(texts)
        for r in found:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
            assert r[column] == int(r.score >= 0.7) if column == "predicted" else (r.lang_pred == "und") <= (not re.search(r"[^\W\d_]", texts[r.doc_id] or ""))


def test_scores_are_the_cosines_of_the_original_vectors(spark, odd_dir):
    vectors = {r.vec_id: np.array(r.embedding, dtype=float) for r in table(spark, odd_dir, "embeddings").collect()
               if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    found = queries.nearest_embeddings(spark, odd_dir).collect()
    for r in found:
        a, b = vectors[r.query_id], vectors[r.vec_id]
        assert r.score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), rel=1e-12) and r.vec_id != r.query_id
    assert Counter(r.query_id for r in found) == {i: 5 for i in vectors if i % 50 == 0}


def test_an_id_with_several_vectors_is_one_item(spark, odd_dir):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), *[(1, [1.0, 0.1 * k]) for k in range(9)], (2, [1.0, 1.0]), (3, [0.0, 1.0]), (4, [-1.0, 0.0]), (5, [-1.0, -1.0]), (6, [1.0, 2.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 1), (2, 2), (3, 6), (4, 3), (5, 5)] and found[0].score == 1.0


def test_digests_of_whole_texts(spark, odd_dir, texts):
    for r in queries.token_round_trip(spark, odd_dir).collect():
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
