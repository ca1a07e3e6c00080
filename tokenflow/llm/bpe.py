"""Byte-pair encoding in fragments with certain boundaries.

Two bytes that never stand side by side inside a vocabulary entry can never end
up in one token.  A text is cut between such bytes, each distinct fragment is
encoded once per worker, and the ids are concatenated.  A few pairs are not
used as cuts because the tokenizer's own pre-splitting looks at what precedes:
after white space, before an apostrophe, and inside a multi-byte character.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fragments, and parts of words, that a worker remembers before it starts afresh.
MEMORY, PART_MEMORY = 1 << 19, 1 << 17
# Bytes of the longest fragment that is remembered.  Longer ones are whole texts
# as a rule, which would fill the memory and are hardly met again.
LONGEST_REMEMBERED = 256
# White space beyond ASCII.  It is rare; a text that holds it is not cut.
WIDE_SPACE = "[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
OUTPUT_ROWS = 1000
# Bytes of text that are encoded together; a longer text stands alone.
SLICE_BYTES = 1 << 21


@lru_cache(maxsize=1)
def byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character:
    printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token, by id, of a byte-level vocabulary."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    values, characters = content["model"]["vocab"], byte_characters()
    table = [b""] * (max([*values.values(), *added]) + 1)
    for token, i in values.items():
        table[i] = bytes(characters[c] for c in token)
    for i, token in added.items():
        table[i] = token
    return table


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes, whether a text is cut between them."""
    cuts = np.ones((256, 256), dtype=bool)
    joined = np.frombuffer(b"".join(tokens), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in tokens])
    inside = np.ones(len(joined), dtype=bool)
    inside[ends[ends < len(joined)]] = False
    at = np.flatnonzero(inside[1:]) + 1
    cuts[joined[at - 1], joined[at]] = False
    cuts[:33] = False
    cuts[:, ord("'")] = False
    cuts[:, 128:192] = False
    return cuts.ravel()


class FragmentEncoder:
    """Encodes texts of one tokenizer file, remembering fragments.

    ``split`` turns an array of texts into one of lists of fragments, which are
    encoded independently.
    """

    def __init__(self, path: str, split: Callable[[pa.Array], pa.Array]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task uses one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.split = split
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null is an empty text.

        A fragment is looked up once for all texts together."""
        fragments = self.split(pa.array(texts, pa.large_string()).fill_null(""))
        coded = fragments.values.dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > MEMORY:
            self.known = {}
        known = self.known
        known[b""] = b""  # stands before and after white space at a text's ends
        ids = list(map(known.get, distinct))
        new = [fragment for fragment, own in zip(distinct, ids) if own is None]
        self.remember(new)
        ids = [known[fragment] if own is None else own for fragment, own in zip(distinct, ids)]
        for fragment in new:
            if len(fragment) > LONGEST_REMEMBERED:
                del known[fragment]
        _, offsets, data = pa.array(ids, pa.large_binary()).take(coded.indices).buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[fragments.offsets.to_numpy()].tolist() if len(texts) else [0]
        data = data.to_pybytes() if data is not None else b""
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def remember(self, new: list[bytes]) -> None:
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            self.known.update(zip(part, self.encode_new([p.decode() for p in part])))

    def encode_new(self, fragments: list[str]) -> list[bytes]:
        """The ids of fragments that are met for the first time."""
        return [np.array(x.ids, dtype="<u4").tobytes() for x in self.tokenizer.encode_batch_fast(fragments, add_special_tokens=False)]


class WordEncoder(FragmentEncoder):
    """For vocabularies that drop white space and case: fragments are words.

    A new word is cut by the tokenizer's own splitting pattern and its parts go
    straight to the tokenizer's model, which spares most of the work that a
    whole encoding does around it.  Words with characters beyond Western
    European letters, whose lower case or composition may need that work, are
    encoded as a whole.  Texts are given in UTF-8.
    """

    LETTERS = "a-z\u00df-\u00f6\u00f8-\u00ff"
    PLAIN = "!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
    # Words are handled line by line in one text.  A line's end stands among the
    # ids as a number that no vocabulary reaches.
    LINE_END = b"\xff" * 4

    def __init__(self, path: str):
        super().__init__(path, pc.ascii_split_whitespace)
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        pattern = steps[0]["pattern"]["Regex"].replace(r"\p{L}", self.LETTERS).replace(r"\p{N}", "0-9")
        self.parts = re.compile(pattern + "|\n").findall
        self.others = re.compile(f"^[{self.PLAIN}]*+[^\n{self.PLAIN}].*$|^.*<[|].*$", re.MULTILINE).findall
        self.characters = {byte: character for character, byte in byte_characters().items()}
        self.model = self.tokenizer.model
        self.known_parts = {"\n": self.LINE_END}

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids of each part, which the model takes with every byte written as a character."""
        texts = "\n".join(parts).encode().decode("latin-1").translate(self.characters).split(self.characters[10])
        tokenize, token_id = self.model.tokenize, attrgetter("id")
        return [array("I", map(token_id, tokenize(text))).tobytes() for text in texts]

    def encode_new(self, fragments: list[str]) -> list[bytes]:
        others = list(set(self.others("\n".join(fragments))))
        found = dict(zip(others, super().encode_new(others)))
        plain = [word for word in fragments if word not in found] if found else fragments
        parts = self.parts("\n".join(plain).lower())
        if len(self.known_parts) > PART_MEMORY:
            self.known_parts = {"\n": self.LINE_END}
        known = self.known_parts
        new = list(set(parts).difference(known))
        known.update(zip(new, self.encode_parts(new)))
        ids = b"".join(map(known.__getitem__, parts)).split(self.LINE_END) if plain else []
        if not found:
            return ids
        rest = iter(ids)
        return [found[word] if word in found else next(rest) for word in fragments]


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> FragmentEncoder:
    """For byte-level vocabularies: fragments end at certain cuts."""
    cuts = certain_cuts(token_bytes(path))

    def split(texts: pa.Array) -> pa.Array:
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[:len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
        codes = np.frombuffer(data or b"", dtype=np.uint8)[:ends[-1]]
        cut = np.ones(len(codes) + 1, dtype=bool)
        cut[1:-1] = cuts[codes[:-1].astype(np.uint16) << 8 | codes[1:]]
        for i in np.flatnonzero(pc.match_substring_regex(texts, WIDE_SPACE)):
            cut[ends[i]:ends[i + 1]] = False
        cut[ends] = True
        at = np.flatnonzero(cut)
        fragments = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), data])
        return pa.ListArray.from_arrays(np.searchsorted(at, ends).astype(np.int32), fragments)

    return FragmentEncoder(path, split)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """For vocabularies that drop white space: fragments are words."""
    return WordEncoder(path)


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``SLICE_BYTES`` of text and at most ``OUTPUT_ROWS`` rows."""
    sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    starts = {*range(0, batch.num_rows, OUTPUT_ROWS), *(np.flatnonzero(np.diff(parts)) + 1).tolist()}
    for start, end in pairwise([*sorted(starts), batch.num_rows]):
        yield batch.slice(start, end - start)


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder = byte_encoder(path)
    for batch in batches:
        for part in text_slices(batch):
            ids = encoder.encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "n_tokens", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokens = token_bytes(path)
    for batch in batches:
        texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist())).decode(errors="replace")
                 for ids in batch.column("ids").to_pylist()]
        columns = [batch.column("doc_id"), batch.column("n_tokens"), batch.column("ids"), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids", "decoded"])


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode each whole text with a byte-level tokenizer file.

    Returns ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers), one row per input row.  A null text is encoded as an empty one;
    ids may repeat or be null; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(partial(_encode, path=tokenizer), "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add the text of ``ids`` as ``decoded``; bytes that form no character
    become the replacement character."""
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        partial(_decode, path=tokenizer), "doc_id long, n_tokens long, ids binary, decoded string")
