"""Language-model scores by Katz backoff over word pairs.

A pair seen in training has its count discounted by Good-Turing; any other pair gets
its context's backoff weight times the probability of the single word, which is
discounted in turn and leaves the rest to unknown words. Backoff weights are exact:
each context's probabilities sum to 1 over all words, unknown ones included.

The text is read once and kept as blocks of word numbers. A block asks for the count
of each distinct n-gram it holds once; counts are made in tables partitioned by a hash
of the n-gram and sent back to the block. So a word or pair, however common, is one
row of traffic a block, and no task holds more than one partition or one block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.memory import free_memory
from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import pair_hashes, split_words, word_hashes

#: Hashes of the marks before and after a text; words hash to any other value.
START, END = np.uint64(1), np.uint64(2)
#: Good-Turing discounts counts up to here. Larger ones lose a thousandth, so that a
#: context followed by frequent words alone still leaves something for others.
RELIABLE, LARGE = 5, 0.999


def discounts(seen: np.ndarray) -> np.ndarray:
    """Katz's discount of counts 0..RELIABLE + 1 (the last stands for all larger ones).

    ``seen[r]`` is the number of n-grams counted r times. Where a sample is too small for
    Good-Turing (no such counts, or a discount outside (0, 1)), half a count is taken off.
    """
    out = np.array([0.0, *(1 - 0.5 / r for r in range(1, RELIABLE + 1)), LARGE])
    tail = (RELIABLE + 1) * seen[RELIABLE + 1] / seen[1] if seen[1] else 1.0
    for r in range(1, RELIABLE + 1):
        if seen[r] and tail < 1:
            d = ((r + 1) * seen[r + 1] / (seen[r] * r) - tail) / (1 - tail)
            if 0 < d < 1:
                out[r] = d
    return out


@dataclass
class Totals:
    """What every block must know: training tokens, distinct ones, and the discounts."""

    tokens: int
    words: int
    one: np.ndarray
    two: np.ndarray
    unknown: float

    def word(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by their training count; 0 means unknown."""
        known = self.one[np.minimum(counts, RELIABLE + 1)] * counts / max(1, self.tokens)
        return np.where(counts > 0, known, self.unknown)


def _planes(values: np.ndarray, kind: type) -> bytes:
    """Numbers as all their lowest bytes, then all their next ones. Most high bytes are 0
    and side by side here, so files and shuffles hold them in almost no space."""
    return values.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def _numbers(raw: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _blocks(docs: DataFrame, id_col: str, text_col: str, block_tokens: int) -> DataFrame:
    """Texts as numbers of distinct words, about ``block_tokens`` tokens a row."""
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("ids", T.ArrayType(docs.schema[id_col].dataType)),
        T.StructField("lengths", T.BinaryType()), T.StructField("held_out", T.BinaryType()),
        T.StructField("codes", T.BinaryType()), T.StructField("words", T.BinaryType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("n_words", T.LongType()),
    ])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def close() -> pa.RecordBatch:
            hashes = np.concatenate(texts)
            words, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")  # common words get small numbers, which pack well
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order), dtype=np.int32)
            held = np.array([zlib.crc32(str(i).encode()) % 10 == 0 for i in ids], bool)
            return pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int64()), "ids": pa.array([ids], pa.list_(id_type)),
                "lengths": [np.array([len(t) for t in texts], np.int32).tobytes()], "held_out": [held.tobytes()],
                "codes": [_planes(place[codes], np.int32)], "words": [words[order].tobytes()],
                "n_tokens": pa.array([len(hashes)], pa.int64()), "n_words": pa.array([len(words)], pa.int64()),
            })

        for batch in batches:
            id_type = batch.schema.field(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(name)
                texts.append(np.append(word_hashes(split_words(text.as_py())), END))
                size += len(texts[-1])
                if size >= block_tokens:
                    yield close()
                    ids, texts, size, block = [], [], 0, block + 1
        if ids:
            yield close()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(number, schema)


class _Block:
    """A block's arrays. The mark before a text is word number ``len(words) - 1``."""

    def __init__(self, row: dict):
        get = lambda name, kind: np.frombuffer(row[name], kind)
        self.lengths, self.held = get("lengths", np.int32), get("held_out", bool)
        self.codes = _numbers(row["codes"], np.int32).astype(np.int64)
        self.words = np.append(get("words", np.uint64), START)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]]).astype(np.int64)
        self.before = np.empty_like(self.codes)
        self.before[1:] = self.codes[:-1]
        self.before[self.starts] = len(self.words) - 1
        self.training = np.repeat(~self.held, self.lengths)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct n-grams as hashes, their training counts, and a further column:
        for words, whether a held-out text has them; for pairs, each token's pair."""
        if n == 1:
            size = len(self.words)
            counts = np.bincount(self.codes[self.training], minlength=size)
            counts[-1] = np.count_nonzero(~self.held)
            asked = np.bincount(self.codes[~self.training], minlength=size) > 0
            asked[-1] = self.held.any()
            return self.words, counts, asked
        size = len(self.words)
        pairs, of = np.unique(self.before * size + self.codes, return_inverse=True)
        self.first, self.second = pairs // size, pairs % size
        counts = np.bincount(of[self.training], minlength=len(pairs))
        return pair_hashes(self.words[self.first], self.words[self.second]), counts, of


def _shares(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``hashes`` by partition, and where each partition's part begins."""
    part = (hashes >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part.astype(np.uint16 if parts < 1 << 16 else np.uint32), kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _six(values: np.ndarray) -> bytes:
    """The low 48 bits of each hash; an odd number of partitions tells the others apart."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _eight(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _halves(answers: np.ndarray) -> tuple[bytes, bytes | None]:
    """The low 32 bits of each number and, if any number is larger, the high 32 bits."""
    high = answers >> 32
    return _planes(answers, np.uint32), _planes(high, np.uint32) if high.any() else None


def _whole(low: bytes, high: bytes | None) -> np.ndarray:
    answers = _numbers(low, np.uint32).astype(np.int64)
    return answers if high is None else answers + (_numbers(high, np.uint32).astype(np.int64) << 32)


def _total(table: pa.Table, n: int) -> pa.Table:
    """Add up one partition's counts and answer every block that asked; see :func:`_counts`."""
    free_memory()
    table = table.sort_by("block")
    grams = [_eight(g) for g in table.column("grams").to_pylist()]
    values = np.concatenate([_numbers(c, np.uint32) for c in table.column("counts").to_pylist()])
    distinct, first, of = np.unique(np.concatenate(grams), return_index=True, return_inverse=True)
    counts = np.bincount(of, values >> 1, len(distinct)).astype(np.int64)
    asked = np.bincount(of, values & 1, len(distinct)) > 0
    answer = (counts * 4 + asked)[of]
    answer[first] += 2
    usual = counts[distinct != START] if n == 1 else counts  # the mark before a text is no token
    seen = [*np.bincount(np.minimum(usual, RELIABLE + 2), minlength=RELIABLE + 3).tolist(), int(usual.sum())]
    found, high = zip(*map(_halves, np.split(answer, np.cumsum([len(g) for g in grams])[:-1])))
    return pa.table({
        "block": table.column("block"), "n": pa.array([n] * len(grams), pa.int32()), "part": table.column("part"),
        "found": pa.array(found, pa.binary()), "high": pa.array(high, pa.binary()),
        "seen": pa.array([seen] + [None] * (len(grams) - 1), pa.list_(pa.int64())),
    })


def _counts(blocks: DataFrame, n: int, parts: int) -> DataFrame:
    """Corpus counts of all n-grams, in ``parts`` partitions by hash, per asking block.

    ``found`` holds for each of the block's n-grams: its count times 4, plus 2 if this
    block is the one that reports it, plus 1 if a held-out text asks for it. These are the
    low 32 bits; ``high`` has the others and is null where all of them are 0. ``seen`` has,
    once a partition, the number of n-grams by count and, last, the sum of counts.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        for batch in batches:
            for k in range(batch.num_rows):  # a batch can hold many blocks
                row = batch.slice(k, 1).to_pylist()[0]
                hashes, counts, asked = _Block(row).grams(n)
                order, ends = _shares(hashes, parts)
                values = counts * 2 + (asked if n == 1 else 0)
                spans = [(p, order[a:b]) for p, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([p for p, _ in spans], pa.int64()),
                    "block": pa.array([row["block"]] * len(spans), pa.int64()),
                    "grams": [_six(hashes[s]) for _, s in spans],
                    "counts": [_planes(values[s], np.uint32) for _, s in spans],
                })

    asked = blocks.mapInArrow(ask, "part long, block long, grams binary, counts binary")
    return asked.groupBy("part").applyInArrow(
        lambda table: _total(table, n), "block long, n int, part long, found binary, high binary, seen array<long>")


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_tokens: int = 1_000_000,
          part_grams: int = 1_000_000) -> DataFrame:
    """Train on the documents whose crc32(id) mod 10 is not 0, and score every one.

    Words lie between spaces, tabs and line ends, A-Z lower-cased; each text ends with
    one more token. Returns per row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (log10 probability from single words with 0.1 added to
    each count) and ``score`` (log10 probability by the Katz model). A null or empty text
    is its end alone; repeated rows are scored each, null ids count as the text 'None'.
    """
    blocks = stored(_blocks(docs, id_col, text_col, block_tokens), "word-blocks")
    sizes = blocks.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    parts = {n: -(-(size or 0) // part_grams) | 1 for n, size in zip((1, 2), sizes)}
    counts = stored(_counts(blocks, 1, parts[1]).unionByName(_counts(blocks, 2, parts[2])), "ngram-counts")
    seen = {1: np.zeros(RELIABLE + 4, np.int64), 2: np.zeros(RELIABLE + 4, np.int64)}
    sums = [F.sum(F.col("seen")[i]).alias(f"s{i}") for i in range(RELIABLE + 4)]
    for row in counts.where("seen is not null").groupBy("n").agg(*sums).collect():  # one row for each n
        seen[row["n"]] = np.array(row[1:], np.int64)
    one, tokens = discounts(seen[1]), int(seen[1][-1])
    small = sum(seen[1][r] * r for r in range(RELIABLE + 1))
    kept = sum(seen[1][r] * r * one[r] for r in range(RELIABLE + 1)) + (tokens - small) * LARGE
    totals = Totals(tokens, int(seen[1][1:-1].sum()), one, discounts(seen[2]), 1 - kept / tokens if tokens else 1.0)

    def evaluate(left: pa.Table, right: pa.Table) -> pa.Table:
        free_memory()
        row = left.to_pylist()[0]
        block = _Block(row)
        answers = {1: [], 2: []}
        for n, part, *found in sorted(zip(*(right.column(c).to_pylist() for c in ("n", "part", "found", "high")))):
            answers[n].append(found)

        def placed(n: int) -> tuple[np.ndarray, np.ndarray]:
            hashes, _, more = block.grams(n)
            order, out, at = _shares(hashes, parts[n])[0], np.empty(len(hashes), np.int64), 0
            for found in answers.pop(n):
                part = _whole(*found)
                out[order[at:at + len(part)]] = part
                at += len(part)
            return out, more

        word_answer, _ = placed(1)
        words = word_answer >> 2
        pair_answer, pair_of = placed(2)
        pairs = pair_answer >> 2
        alone = totals.word(words)
        seen_pair = pairs > 0
        given = np.zeros(len(pairs))  # the discounted probability of each pair seen in training
        given[seen_pair] = (totals.two[np.minimum(pairs, RELIABLE + 1)] * pairs)[seen_pair] / words[block.first[seen_pair]]
        log_pair = np.log10(np.where(seen_pair, given, alone[block.second]))
        base = np.log10((words + 0.1) / (totals.tokens + 0.1 * (totals.words + 1)))
        by_text = lambda values: np.add.reduceat(values, block.starts)
        n_docs, size = len(block.lengths), len(words)
        # Sums for backoff weights: each pair is reported by one block, if its context is asked for.
        mine = seen_pair & (pair_answer & 2 > 0) & (word_answer[block.first] & 1 > 0)
        context = np.flatnonzero(np.bincount(block.first[mine], minlength=size))
        sums_of = lambda values: np.bincount(block.first[mine], values[mine], size)[context]
        # Pairs not seen in training still lack their context's weight.
        doc = np.repeat(np.arange(n_docs), block.lengths)
        open_ = ~seen_pair[pair_of] & (words[block.before] > 0)
        lacking, times = np.unique(doc[open_] * size + block.before[open_], return_counts=True)
        n, m = len(context), len(lacking)
        none = lambda k, kind: pa.nulls(k, kind)
        column = lambda values, before, after, kind: pa.concat_arrays(
            [none(before, kind), pa.array(values).cast(kind), none(after, kind)])
        hashes = block.words.view(np.int64)
        return pa.table({
            "block": pa.array(np.full(n_docs + n + m, row["block"])),
            "at": pa.concat_arrays([pa.array(np.arange(n_docs)), none(n, pa.int64()), pa.array(lacking // size)]),
            "doc_id": pa.concat_arrays([left.column("ids").combine_chunks().flatten(), none(n + m, left.schema.field("ids").type.value_type)]),
            "held_out": column(block.held, 0, n + m, pa.bool_()),
            "n_tokens": column(block.lengths, 0, n + m, pa.int64()),
            "n_known": column(by_text((words[block.codes] > 0).astype(np.int64)), 0, n + m, pa.int64()),
            "base_score": column(by_text(base[block.codes]), 0, n + m, pa.float64()),
            "part_score": column(by_text(log_pair[pair_of]), 0, n + m, pa.float64()),
            "context": column(np.concatenate([hashes[context], hashes[lacking % size]]), n_docs, 0, pa.int64()),
            "given": column(sums_of(given), n_docs, m, pa.float64()),
            "alone": column(sums_of(alone[block.second]), n_docs, m, pa.float64()),
            "times": column(times, n_docs + n, 0, pa.int64()),
        })

    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("at", T.LongType()),
        T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("held_out", T.BooleanType()),
        *(T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known")),
        *(T.StructField(c, T.DoubleType()) for c in ("base_score", "part_score")),
        T.StructField("context", T.LongType()), T.StructField("given", T.DoubleType()),
        T.StructField("alone", T.DoubleType()), T.StructField("times", T.LongType()),
    ])
    found = stored(
        blocks.groupBy("block").cogroup(counts.drop("seen").groupBy("block")).applyInArrow(evaluate, schema), "scores")
    weights = found.where("given is not null").groupBy("context").agg(
        F.log10((1 - F.sum("given")) / (1 - F.sum("alone"))).alias("weight"))
    backed_off = (
        found.where("times is not null").join(weights, "context")
        .groupBy("block", "at").agg(F.sum(F.col("times") * F.col("weight")).alias("backoff"))
    )
    return found.where("held_out is not null").join(backed_off, ["block", "at"], "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("part_score") + F.coalesce("backoff", F.lit(0.0))).alias("score"),
    )
