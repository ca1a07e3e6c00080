"""Operators on documents against plain Python, with odd rows.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest

from tokenflow.llm.bpe import WordEncoder, byte_encoder, decode, encode, text_slices
from tokenflow.llm.license_scan import known_licenses, scan_licenses
from tokenflow.llm.license_texts import LICENSE_TEXTS, long_license_texts
from tokenflow.llm.near_duplicates import cell_parity, keep_one_of_each_group, near_duplicates
from tokenflow.llm.packing import pack, packing_plan, sequences
from tokenflow.llm.repeated_passages import remove_repeated_passages, repeated_passages
from tokenflow.llm.tables import split_by_id, table
from tokenflow.llm.token_files import read_token_files, write_token_files

SCHEMA = "doc_id long, text string, n_chars long, digest string, score string, ids string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=3)) for _ in range(n)]


def split(text: str | None) -> list[str]:
    """At ASCII white space only."""
    return [w.decode() for w in (text or "").encode().split()]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    shared, long = words(1, 80), words(2, 3000)
    near = words(3, 300)
    return [
        (1, " ".join(words(4, 30) + shared + words(5, 30))),
        (2, " ".join(shared[5:70] + words(6, 20))),
        (3, "\n".join(long)), (4, " ".join(long)), (5, " ".join(long[1000:1049])),
        (6, " ".join(near)), (7, " ".join(near[:150] + ["changed"] + near[151:])), (8, " ".join(near[:100])),
        (9, None), (10, ""), (11, " \t\n"), (12, "Two words"), (13, "two WORDS"), (14, "go " * 500),
        (15, "It's 12,5 — naïve café “quoted”  <|endoftext|> \U0001f600!'s ¿'s\r\n end "),
        (None, " ".join(shared)), (12, "Two words"),
    ]


@pytest.fixture(scope="module")
def documents(spark, texts, tiny_dir):
    table(spark, tiny_dir, "documents")  # lets Python workers find the package
    rows = [(i, t, len(t or ""), "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def test_repeated_passages_match_a_plain_search(documents, texts):
    first = {}
    for i, text in texts:
        own = split(text)
        for k in range(len(own) - 49):
            if i is not None:
                first[tuple(own[k:k + 50])] = min(i, first.get(tuple(own[k:k + 50]), i))
    expected = []
    for i, text in texts:
        own = split(text)
        gone = {k + j for k in range(len(own) - 49) if i is not None and first[tuple(own[k:k + 50])] < i for j in range(50)}
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        expected.append((i or -1, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = [(r.doc_id or -1, r.n_words, r.n_removed,
              r.digest.hex() if r.kept_text is None else hashlib.sha256(r.kept_text.encode()).hexdigest())
             for r in repeated_passages(documents).collect()]
    assert sorted(found) == sorted(expected)
    trimmed = remove_repeated_passages(documents)
    assert trimmed.columns == documents.columns and trimmed.count() == len(texts)
    assert trimmed.filter("doc_id = 4").first().text == ""


def test_near_duplicates_match_full_comparison(documents, texts):
    sets = {}
    for i, text in texts:
        own = split((text or "").lower())
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets if i is not None}
    for a in sorted(group):
        for b in sorted(group):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = {k: min(group[a], group[b]) if v in (group[a], group[b]) else v for k, v in group.items()}
    for r in near_duplicates(documents, percent=85).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group.get(r.doc_id)), r
    kept = keep_one_of_each_group(documents, percent=85)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if group.get(i) == i}


def test_cell_parities_never_differ_in_more_cells_than_the_sets_in_members():
    rng = np.random.default_rng(5)
    for common, extra in [(0, 1), (100, 0), (100, 7), (20_000, 40), (3, 5000)]:
        a = rng.integers(0, 2**64, common, dtype=np.uint64)
        b = np.concatenate([a, rng.integers(0, 2**64, extra, dtype=np.uint64)])
        differing = int(np.bitwise_count(cell_parity(a) ^ cell_parity(b)).sum())
        assert differing <= extra and (extra > 10 or differing % 2 == extra % 2)


def test_fragments_give_the_tokenizer_s_own_ids(documents, texts):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    expected = sorted((i or -1, own.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in texts)
    found = decode(encode(documents, path), path).collect()
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in found) == expected


def test_token_files_give_back_every_id_in_order(spark, documents, texts, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    write_token_files(documents, path, str(tmp_path / "tokens"))
    start = 0
    found = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    for r, (i, text) in zip(found, sorted(texts, key=lambda x: (x[0] or -1)), strict=True):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (i, start, len(ids), ids)
        start += len(ids)


def test_a_repeated_word_is_looked_up_once_for_all_texts():
    looked_up = []

    class Memory(dict):
        def get(self, word):
            looked_up.append(word)
            return super().get(word)

        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    encoder = WordEncoder(tokenizer("word_bpe_49k.json"))
    encoder.known = Memory()
    texts = [None, b"", b" \x0b ", " The caf\u00e9\t\u6f22\u5b57\x1cx\u00a0y \n".encode(), b"the\rend", b"The end " * 500]
    found = encoder.encode(texts)
    for text, ids in zip(texts, found):
        whole = encoder.tokenizer.encode((text or b"").decode(), add_special_tokens=False).ids
        assert np.frombuffer(ids, dtype="<u4").tolist() == whole
    assert len(looked_up) <= 2 * len(encoder.known)


def test_packing_places_each_id_once(documents, texts):
    pieces, plan = pack(documents, tokenizer("byte_bpe_50k.json"), capacity=64)
    found = plan.collect()
    assert sum(r.length for r in found if r.start == 0 and r.doc_tokens == r.length) > 0
    filled: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert sum(filled.values()) == sum(r.doc_tokens for r in found if r.start == 0)
    assert {r.ids_crc32 for r in found} == {zlib.crc32(r.ids) for r in pieces.collect()}
    made = {r.sequence_id: r for r in sequences(pieces, plan).collect()}
    assert made.keys() == filled.keys() and all(made[i].n_tokens == n for i, n in filled.items())
    docs = {i: [] for i in filled}
    for r in sorted(found, key=lambda r: r.offset):
        assert zlib.crc32(made[r.sequence_id].ids[4 * r.offset:4 * (r.offset + r.length)]) == r.ids_crc32
        docs[r.sequence_id].append(r.doc_id)
    assert docs == {i: r.doc_ids for i, r in made.items()}


def test_pieces_are_placed_without_waiting_for_python(documents):
    plan = pack(documents, tokenizer("byte_bpe_50k.json"))[1]._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "SortMergeJoin" not in plan


def test_texts_are_encoded_in_slices_of_bounded_size_and_long_fragments_forgotten():
    texts = ["a\u00a0b " * 100_000, None, *["The end " * 50_000] * 9, *[""] * 1500]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    slices = list(text_slices(batch))
    assert [t for part in slices for t in part.column("text").to_pylist()] == texts
    assert all(part.num_rows <= 1000 and part.num_rows and part.slice(1).nbytes <= 1 << 22 for part in slices)
    encoder = byte_encoder(tokenizer("byte_bpe_50k.json"))
    assert np.frombuffer(encoder.encode(texts[:2])[0], "<u4").tolist() == encoder.tokenizer.encode(texts[0], add_special_tokens=False).ids
    assert encoder.encode([]) == [] and encoder.encode([None, ""]) == [b"", b""]
    assert max(map(len, encoder.known)) < 1000


def test_packing_plan_fills_the_least_full_sequences():
    assert packing_plan({6: 2, 4: 1, 3: 2}, 10).tolist() == [[6, 0, 0, 0], [4, 0, 0, 6], [3, 0, 1, 6], [3, 1, 2, 0]]


def test_licences_are_found_whatever_their_layout(spark):
    text = "Copyright (c) 2020 Somebody\n\n" + LICENSE_TEXTS["MIT"].upper().replace("\n", "  \n * ")
    rows = [(1, text), (2, "made up words\nReleased under the MIT Licence!\nmore"), (3, None), (None, text), (4, text + " more")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known_licenses(spark)).collect()
    assert {(r.doc_id, r.license_id, tuple(r.notices)) for r in found} == {
        (1, "MIT", ()), (2, None, ("MIT",)), (3, None, ()), (None, "MIT", ()), (4, None, ())}


def test_long_licences_are_found_with_and_without_their_appendix(spark):
    files = {f.name.removesuffix(".txt"): f.read_text() for f in (resources.files("tokenflow.llm") / "licenses").iterdir()}
    assert {"Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0"} <= set(files)
    rows = [(name, text.replace("\n", "\r\n  ")) for name, text in files.items()]
    rows += [(name, files[name].split("END OF TERMS AND CONDITIONS")[0]) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0")]
    rows += [("GPL-2.0", re.sub(r"51 Franklin\s+Street, Fifth\s+Floor, Boston, MA\s+02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307", files["GPL-2.0"]))]
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in scan_licenses(documents, known_licenses(spark)).collect()}
    assert [found[i] for i in range(len(rows))] == [name for name, _ in rows]


def test_licences_are_found_under_any_copyright_line_and_heading(spark):
    lines = ["Copyright Jane Doe, 2020", "Copyright: 2020 Jane Doe", "Portions Copyright (c) 2019 X", "Copyright Node.js contributors. All rights reserved.",
             "(c) Jane Doe, 2020", "Copyright The Authors", "The MIT License (MIT)", "The MIT License", "# MIT License", "(The MIT License)\n\nCopyright Jane Doe"]
    rows = [("MIT", f"{line}\n{LICENSE_TEXTS['MIT']}") for line in lines]
    rows += [("ISC", f"The ISC License\n\nCopyright (c) Jane Doe\n{LICENSE_TEXTS['ISC']}"), (None, f"Pay first.\n{LICENSE_TEXTS['MIT']}")]
    # A line break before or after "copyright" leaves the wording of a licence as it is.
    known = [*LICENSE_TEXTS.items(), *long_license_texts()]
    rows += [(name, re.sub(r"(?i)\s+(\W?copyright\b)(?! \(c\)| \[yyyy| owner\])", r"\n\1", text)) for name, text in known]
    rows += [(name, re.sub(r"(?i)\b(copyright)\s+(?=\w)(?!owner\])", r"\1\n", text)) for name, text in known]
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in scan_licenses(documents, known_licenses(spark)).collect()}
    assert [found[i] for i in range(len(rows))] == [name for name, _ in rows]


@pytest.mark.parametrize("operator", [repeated_passages, near_duplicates, lambda d: encode(d, tokenizer("byte_bpe_50k.json")),
                                      lambda d: pack(d, tokenizer("byte_bpe_50k.json"))[1]])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_that_nothing_changes_are_not_shuffled(spark, tiny_dir):
    table(spark, tiny_dir, "documents")
    own = {i: " ".join(f"w{i}x{k}" for k in range(90)) for i in range(40, 0, -1)}
    own[31] = own[2]
    own[25] = f"{own[25]} {own[3]}"
    documents = spark.createDataFrame([*own.items(), (None, own[5])], "doc_id long, text string").coalesce(1)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = [r.doc_id for r in keep_one_of_each_group(documents).collect()]
        trimmed = [(r.doc_id, r.text) for r in remove_repeated_passages(documents).collect()]
        made = sequences(*pack(documents, tokenizer("byte_bpe_50k.json")))
        plan = made._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Rows stay in the order of the input unless they are shuffled.
    assert kept == [i for i in [*own, None] if i != 31]
    same = [i for i in [*own, None] if i not in (31, 25)]
    assert [i for i, _ in trimmed[:-2]] == same
    assert dict(trimmed[-2:]) == {31: "", 25: " ".join(f"w25x{k}" for k in range(90))}
    assert len(re.findall(r"Exchange hashpartitioning\(sequence_id", plan)) == 1 and "SortMergeJoin" not in plan


def test_rows_are_split_by_the_ids_of_a_table(spark):
    rows = spark.range(-3000, 3000).selectExpr("id AS doc_id", "id AS mask").union(spark.createDataFrame([(None, 1)], "doc_id long, mask long"))
    touched, others = split_by_id(rows, spark.range(-2**40, 2**40, 2**40 // 500).union(spark.range(-3000, 3000, 7)).toDF("doc_id"))
    a, b = ([r.doc_id for r in part.collect()] for part in (touched, others))
    assert touched.columns == others.columns == rows.columns
    assert len(a) + len(b) == 6001 and {*a, *b} == {*range(-3000, 3000), None}
    assert {*range(-3000, 3000, 7)} <= {*a} and len(a) < 900 and None in b
