"""Text operators against plain versions of themselves, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, importance, katz, licenses, minhash, packing, token_counts, wavelet, words
from ledgerlens.llm.encoder import ChunkEncoder, tokenizer_path, worker_encoder
from ledgerlens.llm.exact_dedup import DigestIndex
from ledgerlens.llm.memory import free_memory

#: Made-up odd texts: null, empty, blank, runs of white space, a special token's string, emoji, one long word.
ODD = [None, "", "  \n\t ", "a  b \n\n c ", "x<|endoftext|> y", "日本 👩‍👩‍👧 é", "ab" * 4000, "a\n ", "The THE the", "\x85 a\x1c b"]
SCHEMA = "doc_id long, text string, kept string, length string"  # the last two clash with result columns


def made_up_texts(n=60, seed=3):
    """Random words, some texts repeated and some edited slightly."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(n)]
    for i in range(0, n, 4):
        edited = texts[i].split()
        edited[rng.randrange(len(edited))] = "changed"
        texts += [" ".join(edited), texts[i]]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "x", "y") for i, t in enumerate(ODD + made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_chunked_encoding_equals_the_library(rows):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = tokenizer_path(name)
        whole, texts = Tokenizer.from_file(path), [r[1] for r in rows]
        texts += ["Word.\nWord\nÜber,\n\nnaïve's d'or\n1.\n", "don't DON'T we'll.'s \u0130stanbul e\u0301t\u00e9 \u00d7\u00f7"]
        for text, ids in zip(texts, ChunkEncoder(path, max_bytes=5000).encode(texts, block=900)):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_encoder_learns_a_word_once_whatever_follows_it():
    made_up = ["".join(p) for p in product("bdg", "aeo", "lmn", "iu")]
    ends = ["", ",", ".", "?!", ")\n", ".\n\n"]
    texts = ["".join(f" {w}{end}" for w in made_up) for end in ends] + ["end\n\n", "Next\nline\n\n(a)", "\n\n", "b"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = tokenizer_path(name)
        whole, encoder = Tokenizer.from_file(path), ChunkEncoder(path)
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert len(encoder.cache) < len(made_up) + 20


def test_encoder_memory_is_bounded():
    # Indented lines, made up like source code: each text is one chunk.
    texts = [f"if x{i}:\n" + "".join(f"        y{i * k} = {k}\n" for k in range(100)) for i in range(200)]
    path = tokenizer_path("byte_bpe_50k.json")
    whole, encoder = Tokenizer.from_file(path), ChunkEncoder(path, max_bytes=100_000)
    for i, ids in enumerate(encoder.encode(texts + [f"w{i}" for i in range(3000)], block=50_000)):
        if i < 200:
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(texts[i], add_special_tokens=False).ids
        assert sum(map(len, encoder.cache)) < 200_000
    assert encoder.held_bytes < 100_000


def test_bpe_round_trip(docs, rows):
    path = tokenizer_path("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.doc_id: r for r in bpe.round_trip(docs, path).collect()}
    for i, text, *_ in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert got[i].decoded_sha256 == sha(whole.decode(ids, skip_special_tokens=False))
    assert {r.doc_id: len(r.ids) for r in bpe.encode_documents(docs, path).collect()} == {i: r.n_tokens for i, r in got.items()}


def test_packing_places_every_piece_once(docs, rows):
    path = tokenizer_path("word_bpe_49k.json")
    got = packing.pack_documents(docs, path, capacity=64, end_id=1).toPandas()
    assert (got.groupby("doc_id").length.sum() > 0).all() and set(got.doc_id) == {r[0] for r in rows}
    got = got.sort_values(["sequence_id", "offset"])
    filled = got.groupby("sequence_id").length
    assert (filled.cumsum() - got.length == got.offset).all() and filled.sum().max() <= 64
    assert filled.ngroups <= 1.05 * got.length.sum() / 64 + 1
    whole, places = Tokenizer.from_file(path), got.set_index(["doc_id", "piece"])
    for i, text, *_ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part, found = np.array(ids[start:start + 64], "<u4"), places.loc[i, piece]
            assert (found.start, found.length, found.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes()))
        assert (i, piece + 1) not in places.index


def test_best_pair_fills_the_gap():
    # 50 + 30 leaves 20; taking 30 out again makes room for 26 + 24
    lengths = np.array([50, 30, 26, 24])
    bins, offsets = packing.pack_lengths(lengths, 100)
    assert bins[0] == bins[2] == bins[3] != bins[1] and sorted(offsets[[0, 2, 3]]) == [0, 50, 76]


def test_wavelet_matrix_answers_like_a_list():
    values = np.minimum(np.random.default_rng(1).zipf(1.4, 700), 70_000).astype(np.uint32)
    matrix, listed = wavelet.WaveletMatrix.build(values), values.tolist()
    assert [matrix.access(i) for i in range(700)] == listed == matrix.decode().tolist()
    for v in {1, 2, 3, 70_000, 99_999_999, *listed[:20]}:
        places = [i for i, x in enumerate(listed) if x == v]
        assert matrix.count(v) == len(places) and matrix.count(v, 50, 600) == sum(50 <= p < 600 for p in places)
        assert [matrix.locate(v, k) for k in range(len(places))] == places
    assert wavelet.WaveletMatrix.build(np.array([], np.uint32)).decode().tolist() == []


def test_token_shards_hold_all_texts_in_order(spark, docs, rows):
    path = tokenizer_path("byte_bpe_50k.json")
    folder = wavelet.write_token_shards(docs, path, shard_tokens=500)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in wavelet.read_documents(spark, folder).collect()}
    whole, start = Tokenizer.from_file(path), 0
    for i, text, *_ in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_written_shards_answer_like_the_whole_sequence(spark, docs, rows):
    path = tokenizer_path("byte_bpe_50k.json")
    folder = wavelet.write_token_shards(docs, path, shard_tokens=500)
    whole = Tokenizer.from_file(path)
    ids = [t for r in rows for t in [*whole.encode(r[1] or "", add_special_tokens=False).ids, 0]]
    places = [0, 499, 500, 501, len(ids) // 2, len(ids) - 1]
    got = wavelet.read_tokens(spark, folder, [*places, -1, len(ids)]).collect()
    assert sorted(map(tuple, got)) == [(p, ids[p]) for p in places]
    asked = {0, ids[700], ids[-2], 49_999_999}
    assert dict(map(tuple, wavelet.count_occurrences(spark, folder, asked).collect())) == {t: ids.count(t) for t in asked}
    got = wavelet.find_occurrences(spark, folder, asked).collect()
    assert sorted(map(tuple, got)) == sorted((t, p) for p, t in enumerate(ids) if t in asked)


def test_token_counts_equal_a_search_over_all_splits(docs, rows):
    scores = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.5, "ab": -3.0, "cd": -4.0, "c": -3.0, "d": -3.0, "e": -3.0, "▁ab": -5.0}
    counter = token_counts.UnigramCounter(scores)
    counter.cache.max_bytes = 1000

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + counter.unknown * size, best[end - 1][1] - size)]
            ways += [(best[i][0] + scores[word[i:end]], best[i][1] - 1) for i in range(end) if word[i:end] in scores]
            best.append(max(ways))
        return -best[-1][1]

    texts = [r[1] for r in rows if not r[1] or len(r[1]) < 2000]
    for text, (words, tokens) in zip(texts, counter.count(texts, block=5)):
        assert (words, tokens) == (len((text or "").split()), sum(plain("▁" + w) for w in (text or "").split()))
    assert token_counts.count_tokens(docs, tokenizer_path("piece_bpe_32k.model")).count() == len(rows)


def test_token_counts_search_the_vocabulary_once_for_an_ending():
    class Vocabulary(dict):
        asked = 0

        def __contains__(self, piece):
            self.asked += 1
            return super().__contains__(piece)

        def get(self, piece, default=None):
            self.asked += 1
            return super().get(piece, default)

    scores = Vocabulary({"▁": -3.0, "a": -2.5, "b": -2.5, "ab": -3.0, "abba": -4.0})
    counter = token_counts.UnigramCounter(scores)
    list(counter.count(["abba baab"]))
    few = scores.asked
    words = [f"{i:b}".replace("0", "a").replace("1", "b") for i in range(1, 2000)]
    assert [n for n, _ in counter.count([" ".join(words)])] == [len(words)]
    assert scores.asked < few + 100


def test_licenses_found_exactly_and_with_edits(spark):
    # made-up notices, some misspelt on purpose
    texts = {1: "Foo. Released under the MIT License!", 2: "CC BY, cc-by and the Apache License.", 3: None,
             4: "Permission is herby granted, free of charge, to any persn obtaining a copy", 5: "commit licenses of apache"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in licenses.license_summary(licenses.scan_licenses(docs)).collect()}
    assert got[1] == (6, 1, 4, 4, "mit", "mit", 1.0)
    assert got[2] == (8, 3, 0, 6, "apache,cc-by", "apache,cc-by", 1.0)
    assert got[3] == (0, 0, None, None, "", "", 0.0)
    assert got[4][1:6] == (0, None, None, "", "mit") and 0.9 < got[4][6] < 1
    assert got[5] == (4, 0, None, None, "", "", 0.0)


def test_license_names_equal_a_search_of_all_places(spark):
    rng = random.Random(4)
    words = ["gnu", "General", "public", "license", "apache", "cc", "BY", "mit", "é", "x1"]
    marks = [" ", "-", ".\n", "_", "\x7f", ", "]
    texts = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:3])), "doc_id long, text string")
    got = licenses.license_summary(licenses.scan_licenses(docs)).collect()
    assert len(got) == 303
    for r in got:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts + texts[:3])[r.doc_id].lower())
        places = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(found))
                        if found[i:i + len(phrase.split())] == phrase.split())
        first, last = (places[0][0], places[-1][0]) if places else (None, None)
        labels = {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(found), len(places), first, last)
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(","))  | {""}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_exact_duplicates(spark, docs, rows):
    index = DigestIndex(spark, buckets=2)
    got = {r.doc_id: r for r in index.decisions(docs).collect()}
    texts = [r[1] or "" for r in rows]
    last, sizes = {t: i for i, t in enumerate(texts)}, Counter(texts)
    for i, t in enumerate(texts):
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (last[t], sizes[t], last[t] == i)
        assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    more = spark.createDataFrame([(900, texts[20], "", ""), (901, "new text", "", ""), (901, "new text", "", "")], SCHEMA)
    assert [r.doc_id for r in index.unseen(more).collect()] == [901]
    assert DigestIndex(spark, buckets=2).unseen(docs.limit(0)).count() == 0


def test_ranges_of_one_batch_are_compared_with_the_index(spark, docs, rows, monkeypatch):
    appended, append = [], DigestIndex._append
    monkeypatch.setattr(DigestIndex, "_append", lambda self, fresh: append(self, fresh) or appended.append(fresh.count()))
    index = DigestIndex(spark, buckets=2)
    sizes = Counter(r[1] or "" for r in rows)
    batch = index.add(docs).collect()
    assert len(appended) == 4 and sum(appended) == spark.table(index.table).count() == len(sizes)
    assert sorted(r.group_size for r in batch) == sorted(sizes.values()) and not any(r.known for r in batch)
    assert all(r.known for r in index.add(docs).collect())


def test_a_batch_run_again_keeps_the_same_rows(spark, docs, tmp_path):
    folder = str(tmp_path / "index")
    first = DigestIndex(spark, folder, buckets=2)
    kept = sorted(r.doc_id for r in first.unseen(docs, batch="monday").collect())
    # The result is lost; a new session opens the folder and runs the batch again.
    again = DigestIndex(spark.newSession(), folder)
    assert sorted(r.doc_id for r in again.unseen(docs, batch="monday").collect()) == kept
    assert again.buckets == 2 and spark.read.parquet(f"{folder}/digests").count() == len(kept)
    assert again.unseen(docs, batch="tuesday").count() == 0


def test_index_writes_one_file_a_bucket(spark, docs, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3, ranges=1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        index.add(docs.repartition(16))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list((tmp_path / "digests").glob("*.parquet"))) == 3


def groups_of_all_pairs(texts):
    """Per text: its number of 3-word shingles, its group's first text, and whether it is that one."""
    def shingles(text):
        w = (text or "").encode().lower().split()
        return frozenset(zip(w, w[1:], w[2:])) if len(w) > 2 else frozenset([tuple(w)] if w else [])

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    return {i: (len(sets[i]), parent[i], parent[i] == i) for i in range(len(texts))}


def test_near_duplicates_equal_all_pairs(docs, rows):
    got = minhash.near_duplicates(docs, (85, 100), 3).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == groups_of_all_pairs([r[1] for r in rows])


def test_chains_of_edits_stay_whole(spark):
    """Made-up copies of copies: only neighbours in a chain are alike, so no single text links to all."""
    rng = random.Random(5)
    start = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = []
    for _ in range(6):
        words = list(start)
        for step in range(20):
            for _ in range(1 if step else 9):  # a chain's first text lies far from the common start
                words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    expected = groups_of_all_pairs(texts)
    assert 1 < sum(kept for *_, kept in expected.values()) < 60
    got = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), (85, 100), 3)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == expected


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(1)
    for size, changed in ((5, 1), (150, 20), (5000, 900), (1, 1)):
        a = rng.integers(0, 1 << 63, size, np.uint64)
        b = np.concatenate([a[changed:], rng.integers(0, 1 << 63, changed // 2, np.uint64)])
        x, y = (int.from_bytes(minhash.parity_bits(s).tobytes(), "little") for s in (a, b))
        assert 0 < (x ^ y).bit_count() <= len(np.setxor1d(a, b))


def test_language_model_scores(docs, rows):
    got = {r.doc_id: r for r in katz.score(docs, block_tokens=300, part_grams=100).collect()}
    texts = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in rows}
    train = {i for i in texts if zlib.crc32(str(i).encode()) % 10}
    one, two, contexts = Counter(), Counter(), Counter()
    for i in train:
        before = ["", *texts[i][:-1]]
        one.update(texts[i])
        two.update(zip(before, texts[i]))
        contexts.update(before)

    def cut(counts):
        seen = Counter(min(c, katz.RELIABLE + 2) for c in counts.values())
        d = katz.discounts(np.array([seen[r] for r in range(katz.RELIABLE + 3)]))
        return lambda c: d[min(c, katz.RELIABLE + 1)] * c

    total, cut_one, cut_two = sum(one.values()), cut(one), cut(two)
    unknown = 1 - sum(map(cut_one, one.values())) / total
    alone = lambda w: cut_one(one[w]) / total if one[w] else unknown

    def given(w, c):
        if two[c, w]:
            return cut_two(two[c, w]) / contexts[c]
        after = [x for b, x in two if b == c]
        return alone(w) * (1 - sum(cut_two(two[c, x]) for x in after) / contexts[c]) / (1 - sum(map(alone, after))) if after else alone(w)

    for c in ("", *list(contexts)[1:6]):  # probabilities after a context sum to 1
        assert sum(given(w, c) for w in [*one, "never seen"]) == pytest.approx(1)
    for i, words in texts.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i not in train, len(words), total)
        assert r.n_known == sum(one[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(np.log10((one[w] + 0.1) / (total + 0.1 * (len(one) + 1))) for w in words))
        assert r.score == pytest.approx(sum(np.log10(given(w, c)) for c, w in zip(["", *words], words)))


def test_any_number_of_ngram_partitions():
    hashes = np.random.default_rng(2).integers(0, 1 << 64, 400_000, np.uint64, endpoint=False)
    for parts in (1, 5, 90_001):
        order, ends = katz._shares(hashes, parts)
        sizes = np.diff(ends)
        assert np.array_equal(np.sort(order), np.arange(len(hashes)))
        assert len(sizes) == parts and (sizes > 0).mean() > 0.95 and sizes.max() < 3 * sizes.mean() + 20


def test_counts_of_very_common_words_stay_exact():
    """Made-up counts of three blocks for two words, one of them seen more than 2^31 times."""
    common, rare = 12345, 67890
    asked = [([common, rare], [2**30, 3]), ([common], [2**30 + 7]), ([rare], [1])]
    table = pa.table({
        "part": [0, 0, 0], "block": [0, 1, 2], "grams": [katz._six(np.array(g, np.uint64)) for g, _ in asked],
        "counts": [katz._planes(np.array(c) * 2, np.uint32) for _, c in asked],
    })
    got = katz._total(table, 1)
    found = [katz._whole(*halves) >> 2 for halves in zip(got["found"].to_pylist(), got["high"].to_pylist())]
    assert [f.tolist() for f in found] == [[2**31 + 7, 4], [2**31 + 7], [4]]
    assert got["high"].to_pylist()[2] is None


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    folder = os.path.dirname(tokenizer_path("byte_bpe_50k.json"))
    for found in (packing.pack_documents(none, os.path.join(folder, "word_bpe_49k.json")), katz.score(none),
                  minhash.near_duplicates(none), licenses.scan_licenses(none), DigestIndex(spark).decisions(none),
                  wavelet.read_documents(spark, wavelet.write_token_shards(none, os.path.join(folder, "byte_bpe_50k.json")))):
        assert found.count() == 0


def test_packing_holds_few_texts_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2500))})
    parts = list(packing._slices(iter([batch])))
    assert [p.num_rows for p in parts] == [1000, 1000, 500] and pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()


def test_steps_start_with_the_memory_of_earlier_ones_freed():
    importance.ngram_buckets("some words", 64)
    minhash.shingle_set("some words", 2)
    assert importance._WORKER_HASHES and words._WORKER_HASHES
    free_memory()
    assert not importance._WORKER_HASHES and not words._WORKER_HASHES


def test_packing_remembers_words_within_the_memory_given():
    path = tokenizer_path("word_bpe_49k.json")
    small = worker_encoder(path, 1000)
    assert small is worker_encoder(path, 1000) and small is not worker_encoder(path) and small.max_bytes == 1000
    texts = made_up_texts()
    assert list(small.encode(texts, block=200)) == list(worker_encoder(path).encode(texts)) and small.held_bytes <= 1000
