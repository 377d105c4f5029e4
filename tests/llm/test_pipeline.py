"""Each stage of the corpus pipeline, and all of them, on made-up documents."""

import random

import pytest

import corpus_pipeline

WORDS = ["river", "stone", "light", "under", "garden", "walks", "slowly", "paper", "house", "green", "door", "seven"]
SCHEMA = "doc_id long, text string, selected string, log_weight long, packing_group string"


def made_up_documents():
    """Good prose (0-199), shouting (200-239), an exact copy of 0 (240) and a near copy of 1 (241)."""
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS, k=60)) + "." for _ in range(200)]
    texts += [" ".join(f"{w.upper()}!!" for w in rng.choices(WORDS, k=60)) for _ in range(40)]
    return [*texts, texts[0], texts[1] + " end"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, f"s{i}", i, "g") for i, t in enumerate(made_up_documents())]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(0, 240, 2)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    """The ids of whole documents, whose own columns must have kept their values."""
    rows = df.collect()
    assert df.columns == ["doc_id", "text", "selected", "log_weight", "packing_group"]
    assert all((r.selected, r.log_weight, r.packing_group) == (f"s{r.doc_id}", r.doc_id, "g") for r in rows)
    return sorted(r.doc_id for r in rows)


def test_quality_stage_drops_what_is_unlike_good_text(spark, docs, folder):
    assert ids(corpus_pipeline.select_quality(spark, docs, folder)) == [*range(200), 240, 241]


def test_exact_copies_stage_keeps_one_of_each_text(spark, docs, folder):
    assert ids(corpus_pipeline.drop_copies(spark, docs, folder)) == list(range(1, 242))


def test_near_copies_stage_keeps_one_of_each_group(spark, docs, folder):
    assert ids(corpus_pipeline.drop_near_copies(spark, docs, folder)) == list(range(240))


def test_packing_stage_places_every_document(spark, docs, folder):
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert sorted(r.doc_id for r in packed) == list(range(242))


def test_the_stages_build_on_each_other(spark, folder):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "exact copies", "near copies", "packing"]
    left = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert left == {*range(1, 200), 240}
