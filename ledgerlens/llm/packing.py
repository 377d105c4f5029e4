"""Best-two-fit packing of tokenized documents into fixed-size training sequences.

Documents become pieces of at most ``capacity`` tokens. Full pieces fill a
sequence each. The others are dealt at random into groups of bounded size, and
each group is packed by lengths alone: a bin is filled greedily with the longest
pieces that fit; if a gap stays, its smallest piece is taken out when two unpacked
pieces fill the widened gap better. Only (id, piece, length) rows are shuffled,
never texts or ids, and a group leaves at most a few open bins among thousands.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.encoder import WORD_BYTES, worker_encoder
from ledgerlens.llm.memory import free_memory
from ledgerlens.llm.storage import stored, unused_name


class _Lengths:
    """A multiset of piece lengths, with the lengths present also as bits of two integers:
    bit n of ``mask``, and bit capacity - n of ``mirror``, say that length n is there."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.tolist()
        self.capacity = len(self.counts) - 1
        present = [n for n, c in enumerate(self.counts) if c]
        self.mask = sum(1 << n for n in present)
        self.mirror = sum(1 << (self.capacity - n) for n in present)

    def at_most(self, limit: int) -> int:
        """The largest length present that is not above ``limit``, or 0."""
        return max(0, (self.mask & ((2 << limit) - 1)).bit_length() - 1)

    def _flip(self, n: int) -> None:
        self.mask ^= 1 << n
        self.mirror ^= 1 << (self.capacity - n)

    def take(self, n: int) -> None:
        self.counts[n] -= 1
        if not self.counts[n]:
            self._flip(n)

    def put(self, n: int) -> None:
        if not self.counts[n]:
            self._flip(n)
        self.counts[n] += 1

    def best_pair(self, gap: int, above: int) -> tuple[int, int] | None:
        """Two lengths whose sum is the largest in (``above``, ``gap``]."""
        for total in range(gap, above, -1):
            firsts = self.mask & (self.mirror >> (self.capacity - total))
            if total % 2 == 0 and self.counts[total // 2] == 1:
                firsts &= ~(1 << (total // 2))  # one piece can't be taken twice
            if firsts:
                first = firsts.bit_length() - 1
                return first, total - first
        return None


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` (1..capacity) into bins; returns each item's bin and offset.

    Items of one length are interchangeable, so bins are built from counts of
    lengths and the items are dealt to them afterwards.
    """
    left = _Lengths(np.bincount(lengths, minlength=capacity + 1))
    order = np.argsort(lengths, kind="stable")
    ends = np.cumsum(np.bincount(lengths, minlength=capacity + 1)).tolist()
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number = 0
    while left.mask:
        held, gap = [], capacity
        while n := left.at_most(gap):
            left.take(n)
            held.append(n)
            gap -= n
        if gap and left.mask:
            smallest = held[-1]  # greedy filling adds lengths in falling order
            pair = left.best_pair(gap + smallest, smallest)
            if pair:
                left.put(held.pop())
                for n in pair:
                    left.take(n)
                held.extend(pair)
        at = 0
        for n in held:
            ends[n] -= 1
            item = order[ends[n]]
            bins[item], offsets[item] = number, at
            at += n
        number += 1
    return bins, offsets


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are held as Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text", word_bytes: int = WORD_BYTES) -> DataFrame:
    """Every document's token ids cut into pieces of at most ``capacity``.

    Returns per piece: ``doc_id``, ``piece``, ``start`` (ids before it), ``length`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers). ``end_id``
    closes each document, so even an empty or null text has one piece. A Python worker
    remembers the ids of words in about ``word_bytes``; less takes more time.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ])
    end, width = int(end_id).to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        encoder = worker_encoder(tokenizer, word_bytes)
        for batch in _slices(batches):
            source, piece, start, length, crc = [], [], [], [], []
            for row, ids in enumerate(encoder.encode(batch.column(1).to_pylist(), block=1_000_000)):
                ids += end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    source.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=schema.names,
            )

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int, length_col: str = "length",
         group_rows: int = 100_000) -> DataFrame:
    """Assign every row of ``pieces`` a ``sequence_id`` and an ``offset`` in it.

    ``length_col`` holds 1..``capacity``. The pieces of a sequence lie without gaps
    from offset 0. Groups hold about ``group_rows`` rows, dealt by a hash of the
    whole row; an empty input gives no rows.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    group_col = unused_name("packing_group", pieces.columns)
    groups = max(1, -(-pieces.where(F.col(length_col) < capacity).count() // group_rows))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def pack_group(table: pa.Table) -> pa.Table:
        lengths = table.column(length_col).to_numpy()
        group = table.column(group_col)[0].as_py()
        bins, offsets = pack_lengths(lengths, capacity)
        return (table.drop_columns([group_col])
                .append_column("sequence_id", pa.array(bins * groups + group, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64())))

    whole = F.col(length_col) >= capacity
    packed = (
        pieces.where(~whole)
        .withColumn(group_col, F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
        .groupBy(group_col).applyInArrow(pack_group, schema)
    )
    alone = pieces.where(whole).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"),
    })
    return packed.unionByName(alone)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", word_bytes: int = WORD_BYTES) -> DataFrame:
    """Tokenize ``docs`` and pack them: the columns of :func:`token_pieces` plus
    ``sequence_id`` and ``offset``. Other columns of ``docs`` are ignored."""
    return pack(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col, word_bytes), capacity)
