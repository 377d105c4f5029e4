"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

A pre-token starts as single bytes. Each leaf of a segment tree holds the merge
rank of a symbol and its right neighbour, and the root yields the leftmost pair of
lowest rank. A merge changes three leaves, so a pre-token of n bytes takes
O(n log n) steps however long it is. Distinct pre-tokens are merged once per
Python worker; texts are encoded where they lie, without a shuffle.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.memory import WordMemory

#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NO_PAIR = 1 << 62
_WORKER_CODECS: dict[str, ByteBpe] = {}


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def merge(symbols: list[int], pairs: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbours by lowest rank, leftmost first, until no pair is left.

    ``pairs`` maps two symbols to (rank, merged symbol).
    """
    n = len(symbols)
    if n < 2:
        return symbols
    symbols = list(symbols)
    width = 1 << (n - 1).bit_length()
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # A node is rank * width + place, so the least node is the leftmost of the lowest rank.
    tree = [_NO_PAIR] * (2 * width)

    def leaf(i: int) -> int:
        found = pairs.get((symbols[i], symbols[after[i]])) if after[i] < n else None
        return found[0] * width + i if found else _NO_PAIR

    for i in range(n - 1):
        tree[width + i] = leaf(i)
    for k in range(width - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])

    def update(i: int, value: int) -> None:
        k = width + i
        tree[k] = value
        while k > 1:
            k >>= 1
            least = min(tree[2 * k], tree[2 * k + 1])
            if tree[k] == least:
                break
            tree[k] = least

    while tree[1] != _NO_PAIR:
        i = tree[1] % width
        gone = after[i]
        symbols[i] = pairs[symbols[i], symbols[gone]][1]
        after[i] = after[gone]
        if after[i] < n:
            before[after[i]] = i
        symbols[gone] = -1
        update(gone, _NO_PAIR)
        update(i, leaf(i))
        if before[i] >= 0:
            update(before[i], leaf(before[i]))
    return [s for s in symbols if s >= 0]


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary file (``tokenizers`` JSON)."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        to_byte = byte_alphabet()
        self.bytes_of = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items()}
        self.byte_ids = [0] * 256
        for c, b in to_byte.items():
            self.byte_ids[b] = vocab[c]
        self.pairs = {}
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.pairs[vocab[a], vocab[b]] = (rank, vocab[a + b])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: s.encode() for s, i in self.special.items()}
        marks = sorted(self.special, key=len, reverse=True)
        self.parts = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self.words = regex.compile(SPLIT).findall
        self.cache = WordMemory(110_000_000)

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; the strings of special tokens become their ids."""
        if not text:
            return []
        if self.parts and any(s in text for s in self.special):
            ids = []
            for part in self.parts.split(text):
                ids += [self.special[part]] if part in self.special else self._plain(part)
            return ids
        return self._plain(text)

    def _plain(self, text: str) -> list[int]:
        words = self.words(text)
        for word in self.cache.missing(words):
            self.cache[word] = tuple(merge([self.byte_ids[b] for b in word.encode()], self.pairs))
        return list(chain.from_iterable(map(self.cache.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def worker_codec(path: str) -> ByteBpe:
    """The codec of this Python worker for ``path``; its memory outlives a task."""
    if path not in _WORKER_CODECS:
        _WORKER_CODECS[path] = ByteBpe(path)
    return _WORKER_CODECS[path]


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of token ids) of every row; null texts have none."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(tokenizer)
        for batch in batches:
            ids = pa.array([codec.encode(t) for t in batch.column(1).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, schema)


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded text as UTF-8).
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType()),
    ])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(tokenizer)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py())
                counts.append(len(ids))
                ids_sha.append(sha(",".join(map(str, ids))))
                text_sha.append(sha(codec.decode(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha), pa.array(text_sha)],
                names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(digest, schema)
