"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents with equal shingle sets are one class from the start. Class signatures are
cut into bands, and classes that agree in a band are candidates. A candidate pair's
signatures are compared a batch of hashes at a time; as soon as the posterior
probability that the similarity reaches the threshold falls below ``miss``, the pair
is dropped. Pairs that survive are decided on their full shingle sets.

A band shared by many classes does not make all their pairs. All are first compared
with one in their middle, which joins groups of near copies at once; afterwards only
pairs from components that are still apart are compared, and of these only such as
could be similar at all, by two exact bounds: how many of their shingles no other
candidate has, and how far the parities of their shingle counts differ.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.memory import free_memory
from ledgerlens.llm.storage import stored
from ledgerlens.llm.words import mixed, ngram_hashes, split_words, word_hashes

_BLOCK = 1 << 15  # shingles hashed at a time, to stay within the processor's cache
_PARITY_WORDS = 16  # 64-bit words of a set's parity bits


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run."""
    hashes = word_hashes(split_words(text))
    if not len(hashes):
        return hashes
    if len(hashes) < words:
        return mixed(np.array([int(np.bitwise_xor.reduce(mixed(hashes + np.arange(len(hashes), dtype=np.uint64)))) ^ len(hashes)], np.uint64))
    return np.unique(ngram_hashes(hashes, words))


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """``size`` MinHash values of each set (none of them empty), one row a set."""
    rng = np.random.default_rng(12345)
    factors = rng.integers(1, 1 << 63, size, np.uint64) * np.uint64(2) + np.uint64(1)
    masks = rng.integers(0, 1 << 63, size, np.uint64)
    out = np.full((len(sets), size), np.uint32(0xFFFFFFFF))
    first = 0
    while first < len(sets):  # whole sets up to a block, or one long set in slices
        last, total = first, 0
        while last < len(sets) and (last == first or total + len(sets[last]) <= _BLOCK):
            total += len(sets[last])
            last += 1
        flat = np.concatenate(sets[first:last])
        starts = np.cumsum([0, *map(len, sets[first:last - 1])])
        for at in range(0, len(flat), _BLOCK) if last == first + 1 else (0,):
            part = flat[at:at + _BLOCK] if last == first + 1 else flat
            for k in range(size):
                values = (((part ^ masks[k]) * factors[k]) >> np.uint64(32)).astype(np.uint32)
                out[first:last, k] = np.minimum(out[first:last, k], np.minimum.reduceat(values, starts))
        first = last
    return out


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """1024 bits, each telling whether an odd number of the shingles falls to it.

    Shingles that two sets share cancel out, so the sets differ in at least as many
    shingles as their parity bits differ in places.
    """
    places = (shingles >> np.uint64(32)).astype(np.int64) % (64 * _PARITY_WORDS)
    odd = np.bincount(places, minlength=64 * _PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def least_matches(checked: int, threshold: float, miss: float) -> int:
    """The fewest agreeing hashes of ``checked`` with which a pair may still be similar.

    With a uniform prior, P(similarity >= t | m of n agree) = P(Binomial(n + 1, t) <= m).
    """
    total = 0.0
    for m in range(checked + 1):
        total += math.comb(checked + 1, m) * threshold ** m * (1 - threshold) ** (checked + 1 - m)
        if total >= miss:
            return m
    return checked


def _columns(batch: pa.RecordBatch, **new: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, *new.values()], names=[*batch.schema.names, *new])


def sketch(docs: DataFrame, shingle_words: int, bands: int, rows: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: ``id``, ``n_shingles``, ``digest`` of its set, ``signature`` and band ``keys``."""
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.BinaryType()), T.StructField("signature", T.BinaryType()),
        T.StructField("keys", T.ArrayType(T.LongType())),
    ])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                sets = [shingle_set(t.as_py(), shingle_words) for t in batch.column(1)]
                full = [i for i, s in enumerate(sets) if len(s)]
                digests, signed, keys = ([None] * len(sets) for _ in range(3))
                if full:
                    found = signatures([sets[i] for i in full], bands * rows)
                    wide = found.reshape(len(full), bands, rows).astype(np.uint64)
                    band_keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), wide.shape[:2])
                    for k in range(rows):
                        band_keys = mixed(band_keys * np.uint64(0x9E3779B97F4A7C15) + wide[:, :, k])
                    for i, s, k in zip(full, found, band_keys.view(np.int64)):
                        digests[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
                        signed[i], keys[i] = s.tobytes(), k
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(signed, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(make, schema)


def likely_pairs(pairs: DataFrame, classes: DataFrame, threshold: float, miss: float, batch_hashes: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose signatures leave at least ``miss`` probability of a link."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1)
                    for c in ("signature_a", "signature_b"))
            alive, agreed = np.arange(len(a)), np.zeros(len(a), int)
            for at in range(0, a.shape[1], batch_hashes):
                end = min(at + batch_hashes, a.shape[1])
                agreed[alive] += (a[alive, at:end] == b[alive, at:end]).sum(1)
                alive = alive[agreed[alive] >= least_matches(end, threshold, miss)]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    one, two = (classes.select(F.col("class").alias(c), F.col("signature").alias(f"signature_{c}")) for c in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "signature_a", "signature_b").mapInArrow(
        prune, pairs.select("a", "b").schema)


def full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``shingles`` (64-bit hashes) and their ``parity`` bits, of the documents named in ``wanted``."""
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([
        named.schema["id"], T.StructField("shingles", T.BinaryType()), T.StructField("parity", T.ArrayType(T.LongType()))])

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array([parity_bits(s) for s in sets], pa.list_(pa.int64()))], names=schema.names)

    sets = named.join(wanted, "id", "left_semi").mapInArrow(shingles, schema)
    return stored(sets.dropDuplicates(["id"]), "shingles")


def own_shingles(sets: DataFrame) -> DataFrame:
    """``id``, its set's ``size``, and ``own``: how many of its shingles no other set has."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sizes = [len(s.as_py()) // 8 for s in part.column("shingles")]
                hashes = np.frombuffer(b"".join(part.column("shingles").to_pylist()), np.int64)
                ids = part.column("id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(hashes)], names=["id", "shingle"])

    spread_schema = T.StructType([sets.schema["id"], T.StructField("shingle", T.LongType())])
    own = (
        sets.mapInArrow(spread, spread_schema).groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).where("n = 1")
        .groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    )
    return sets.select("id", (F.length("shingles") / 8).cast("long").alias("size")).join(own, "id", "left").fillna(0, ["own"])


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: tuple[int, int]) -> DataFrame:
    """The pairs whose full sets have ``threshold[1]`` * intersection >= ``threshold[0]`` * union."""
    part, whole = threshold

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        for batch in batches:
            linked = []
            for i, (a, b) in enumerate(zip(batch.column("set_a"), batch.column("set_b"))):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                if whole * min(len(a), len(b)) < part * max(len(a), len(b)):
                    continue
                common = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                if whole * common >= part * (len(a) + len(b) - common):
                    linked.append(i)
            yield batch.select(["a", "b"]).take(pa.array(linked, pa.int64()))

    one, two = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "set_a", "set_b").mapInArrow(
        decide, pairs.select("a", "b").schema)


def near_duplicates(docs: DataFrame, threshold: tuple[int, int] = (80, 100), shingle_words: int = 5,
                    id_col: str = "doc_id", text_col: str = "text", bands: int = 28, rows: int = 6,
                    miss: float = 1e-4, batch_hashes: int = 24) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least a / b.

    One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, itself included) and ``kept`` (it is that smallest one).
    Texts without words have no shingles and are linked with nothing. Null ids are never
    linked; of rows repeated with one id, all show the same component. Candidates come
    from ``bands`` bands of ``rows`` hashes: at a similarity of 0.85, all but about two
    linked pairs in a million share a band.
    """
    level = threshold[0] / threshold[1]
    sketches = stored(sketch(docs, shingle_words, bands, rows, id_col, text_col), "sketches")
    usable = sketches.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    members = usable.groupBy("digest").agg(F.min("id").alias("class"))
    classes = stored(
        usable.join(members, (usable.digest == members.digest) & (usable.id == members["class"]))
        .select("class", "signature", "keys").dropDuplicates(["class"]), "classes")
    banded = classes.select("class", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = stored(banded.join(shared.drop("n"), "key"), "candidates")
    sets = full_sets(docs, candidates.select(F.col("class").alias("id")).distinct(), shingle_words, id_col, text_col)
    sized = candidates.join(own_shingles(sets).withColumnRenamed("id", "class"), "class")
    # The member with the fewest shingles of its own lies in the middle of its copies.
    hubs = sized.groupBy("key").agg(F.min(F.struct("own", "class"))["class"].alias("hub"))
    buckets = stored(sized.join(hubs, "key"), "buckets")

    def links(pairs: DataFrame) -> DataFrame:
        likely = stored(likely_pairs(pairs, classes, level, miss, batch_hashes), "likely-pairs")
        return stored(confirmed(likely, sets, threshold), "confirmed-pairs")

    hub_pairs = buckets.where("class <> hub").select(
        F.least("hub", "class").alias("a"), F.greatest("hub", "class").alias("b")).distinct()
    found = [links(hub_pairs)]
    groups = connected_components(found[0])
    label = lambda c, name: groups.select(F.col("node").alias(c), F.col("component").alias(name))
    labelled = (
        buckets.join(label("class", "of"), "class", "left").join(label("hub", "hub_of"), "hub", "left")
        .select("key", "class", "size", "own", F.coalesce("of", "class").alias("of"), F.coalesce("hub_of", "hub").alias("hub_of"))
        .withColumn("apart", F.col("of") != F.col("hub_of"))
    )
    # Shingles that no other candidate has can't be shared. They bound the similarity of a pair
    # from its two sizes alone, which settles most heavily edited copies without comparing them.
    part, whole = threshold
    apart = stored(labelled.where((F.col("size") - F.col("own")) * whole >= F.col("size") * part), "apart")
    apart = apart.join(classes.select("class", "keys"), "class").join(sets.select(F.col("id").alias("class"), "parity"), "class")
    columns = ("class", "of", "apart", "size", "own", "keys", "parity")
    x, y = (apart.select("key", *(F.col(c).alias(f"{n}_{c}") for c in columns)) for n in "xy")
    common = F.least(F.col("x_size") - F.col("x_own"), F.col("y_size") - F.col("y_own"))
    rest = x.where("x_apart").join(y, "key").where(
        "x_of <> y_of and (x_class < y_class or not y_apart)"
    ).where(common * whole >= (F.col("x_size") + F.col("y_size") - common) * part)
    # Linked sets differ in at most (whole - part) / (whole + part) of their sizes' sum.
    differing = sum(F.bit_count(F.col("x_parity")[i].bitwiseXOR(F.col("y_parity")[i])) for i in range(_PARITY_WORDS))
    rest = rest.where(differing * (whole + part) <= (F.col("x_size") + F.col("y_size")) * (whole - part))
    # A pair comes from the first band it shares, not from each of them.
    rest = rest.where(F.array_intersect("x_keys", "y_keys")[0] == F.col("key"))
    rest = rest.select(F.least("x_class", "y_class").alias("a"), F.greatest("x_class", "y_class").alias("b")).distinct()
    found.append(links(rest.join(hub_pairs, ["a", "b"], "left_anti")))
    groups = connected_components(reduce(DataFrame.unionByName, found))
    return (
        sketches.select("id", "n_shingles", "digest").join(members, "digest", "left")
        .join(label("class", "component"), "class", "left")
        .select(
            F.col("id").alias("doc_id"), "n_shingles",
            F.coalesce("component", "class", "id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
