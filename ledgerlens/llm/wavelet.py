"""Token ids as wavelet matrices: one compressed, searchable file per shard.

A wavelet matrix stores a sequence of ids as one bit-plane per binary digit, most
significant first. In each plane the ids stand in the order given by the planes
before it, zeros first. With running counts of ones (rank) a reader gets any
token, counts an id in any range or finds its k-th occurrence without unpacking
the rest.

A shard is one row of one Parquet file (zstd): its documents' ids and ends, the
planes' bits and the number of zeros in each plane. Spark writes the files, so any
store that Spark reaches will do, and a retried task leaves no half-written shard.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.encoder import worker_encoder
from ledgerlens.session import work_dir

_BLOCK = 64  # bits between two stored ranks, in memory only


class WaveletMatrix:
    """A sequence of unsigned integers with random access, counting and search."""

    def __init__(self, size: int, planes: list[bytes], zeros: list[int]):
        self.size, self.planes, self.zeros = size, planes, zeros
        self._bits: list[np.ndarray] = []
        self._ranks: list[np.ndarray] = []

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        top = int(ids.max(initial=0))
        ids = ids.astype(np.uint16 if top < 1 << 16 else np.uint32)
        planes, zeros = [], []
        for level in reversed(range(max(1, top.bit_length()))):
            ones = (ids & ids.dtype.type(1 << level)) != 0
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            low, high = np.flatnonzero(~ones), np.flatnonzero(ones)
            zeros.append(len(low))
            ids = np.concatenate([ids[low], ids[high]])
        return cls(len(ids), planes, zeros)

    def _open(self) -> None:
        if not self._bits:
            for plane in self.planes:
                words = np.frombuffer(plane + b"\0" * (-len(plane) % 8 + 8), dtype="<u8")
                self._bits.append(words)
                self._ranks.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        word, bit = divmod(at, _BLOCK)
        return int(self._ranks[level][word]) + (int(self._bits[level][word]) & ((1 << bit) - 1)).bit_count()

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        self._open()
        value = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, at)
            bit = int(self._bits[level][at // _BLOCK]) >> (at % _BLOCK) & 1
            at = zeros + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _span(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` in [start, end) lie after the last plane."""
        self._open()
        depth = len(self.zeros)
        if value < 0 or value >> depth:
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, start), self._rank(level, end)
            start, end = (zeros + a, zeros + b) if value >> (depth - 1 - level) & 1 else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often ``value`` stands in positions [start, end)."""
        a, b = self._span(value, start, self.size if end is None else end)
        return b - a

    def _select(self, level: int, bit: int, k: int) -> int:
        """The position of the k-th (from 0) 0 or 1 of a plane, by binary search on ranks."""
        low, high = 0, self.size
        while low < high:
            mid = (low + high) // 2
            ones = self._rank(level, mid + 1)
            if (ones if bit else mid + 1 - ones) > k:
                high = mid
            else:
                low = mid + 1
        return low

    def locate(self, value: int, k: int) -> int:
        """The position of the k-th occurrence (from 0) of ``value``."""
        start, end = self._span(value, 0, self.size)
        if not 0 <= k < end - start:
            raise IndexError(k)
        at, depth = start + k, len(self.zeros)
        for level in reversed(range(depth)):
            bit = value >> (depth - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence: the planes are undone from the last to the first."""
        depth = len(self.zeros)
        ids = np.zeros(self.size, np.uint16 if depth <= 16 else np.uint32)
        for level in reversed(range(depth)):
            ones = np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.size,
                                 bitorder="little").view(bool)
            below, zeros, bit = np.empty_like(ids), self.zeros[level], ids.dtype.type(1 << (depth - 1 - level))
            below[np.flatnonzero(~ones)] = ids[:zeros]
            below[np.flatnonzero(ones)] = ids[zeros:] | bit
            ids = below
        return ids


def _shard_schema(id_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("part_start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("doc_ids", T.ArrayType(id_type)),
        T.StructField("doc_ends", T.ArrayType(T.LongType())), T.StructField("zeros", T.ArrayType(T.LongType())),
        T.StructField("planes", T.ArrayType(T.BinaryType())),
    ])


def write_token_shards(docs: DataFrame, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                       text_col: str = "text", shard_tokens: int = 4_000_000,
                       partitions: int | None = None) -> str:
    """Encode ``docs`` in ascending id order into shard files; returns their folder.

    Each document's ids are followed by ``end_id``, so a null or empty text is that
    id alone. A shard closes with the document that takes it to ``shard_tokens``.
    Null ids come first; rows with equal ids follow in the order of their texts.
    """
    spark = docs.sparkSession
    partitions = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                   spark.sparkContext.defaultParallelism)
    schema = _shard_schema(docs.schema[id_col].dataType)
    end = int(end_id).to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before = TaskContext.get().partitionId(), 0
        encoder = worker_encoder(tokenizer)
        held: list[bytes] = []
        names: list = []
        ends: list[int] = []
        size = 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(held), dtype="<u4"))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "part_start": pa.array([before], pa.int64()),
                "n_tokens": pa.array([size], pa.int64()), "doc_ids": pa.array([names], pa.list_(id_type)),
                "doc_ends": pa.array([ends], pa.list_(pa.int64())),
                "zeros": pa.array([matrix.zeros], pa.list_(pa.int64())),
                "planes": pa.array([matrix.planes], pa.list_(pa.binary())),
            })

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                held.append(ids + end)
                names.append(name)
                size += len(ids) // 4 + 1
                ends.append(size)
                if size >= shard_tokens:
                    yield close()
                    before += size
                    held, names, ends, size = [], [], [], 0
        if size:
            yield close()

    folder = work_dir(spark, "token-shards")
    (
        docs.select(F.col(id_col), F.col(text_col))
        .repartitionByRange(partitions, id_col).sortWithinPartitions(id_col, text_col)
        .mapInArrow(shards, schema)
        .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(folder)
    )
    return folder


def _part_starts(files: DataFrame) -> DataFrame:
    """(part, before): the number of ids in all parts before each one."""
    # One row per written partition, whose number is bounded by the writing job's task count.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    return totals.select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"),
    )


def read_documents(spark, folder: str) -> DataFrame:
    """What the shard files of ``folder`` hold, per document.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
    """
    files = spark.read.parquet(folder)
    id_type = files.schema["doc_ids"].dataType.elementType
    starts = _part_starts(files)
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("part", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                get = lambda name, row=row: row.column(name)[0]
                matrix = WaveletMatrix(get("n_tokens").as_py(), get("planes").as_py(), get("zeros").as_py())
                raw = memoryview(matrix.decode().astype("<u4").tobytes())
                ends = get("doc_ends").values.to_numpy()
                starts_in = np.concatenate([[0], ends[:-1]])
                n = len(ends)
                yield pa.RecordBatch.from_arrays([
                    get("doc_ids").values, pa.array(np.full(n, get("part").as_py()), pa.int32()),
                    pa.array(starts_in + get("part_start").as_py(), pa.int64()),
                    pa.array(ends - starts_in, pa.int64()),
                    pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts_in.tolist(), ends.tolist())], pa.int64()),
                ], names=schema.names)

    return (
        files.mapInArrow(unpack, schema).join(F.broadcast(starts), "part")
        .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
    )


def _ask_shards(spark, folder: str, answer: Callable[[WaveletMatrix, int], Iterable[tuple[int, int]]],
                first: str, second: str) -> DataFrame:
    """Pairs of numbers that ``answer`` gives for each shard's matrix and its first position."""
    files = spark.read.parquet(folder)
    shards = files.join(F.broadcast(_part_starts(files)), "part").select(
        (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "planes", "zeros")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                found = iter(answer(WaveletMatrix(row["n_tokens"], row["planes"], row["zeros"]), row["start"]))
                while some := list(islice(found, 10_000)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, pa.int64()) for column in zip(*some)], names=[first, second])

    return shards.mapInArrow(ask, f"{first} long, {second} long")


def read_tokens(spark, folder: str, positions: Iterable[int]) -> DataFrame:
    """(position, token) for positions in the whole sequence; those outside it give no row."""
    wanted = sorted(set(positions))

    def access(matrix: WaveletMatrix, start: int) -> Iterator[tuple[int, int]]:
        here = wanted[bisect_left(wanted, start):bisect_left(wanted, start + matrix.size)]
        return ((at, matrix.access(at - start)) for at in here)

    return _ask_shards(spark, folder, access, "position", "token")


def count_occurrences(spark, folder: str, tokens: Iterable[int]) -> DataFrame:
    """(token, occurrences) in all shards of ``folder``, 0 for a token that none holds."""
    wanted = sorted(set(tokens))
    counts = _ask_shards(spark, folder, lambda matrix, start: ((t, matrix.count(t)) for t in wanted), "token", "n")
    return counts.groupBy("token").agg(F.sum("n").alias("occurrences"))


def find_occurrences(spark, folder: str, tokens: Iterable[int]) -> DataFrame:
    """(token, position) of every occurrence in the whole sequence."""
    wanted = sorted(set(tokens))

    def locate(matrix: WaveletMatrix, start: int) -> Iterator[tuple[int, int]]:
        return ((t, start + matrix.locate(t, k)) for t in wanted for k in range(matrix.count(t)))

    return _ask_shards(spark, folder, locate, "token", "position")
