"""The stages of the corpus pipeline on small texts that the test makes up."""

from __future__ import annotations

import pytest

import corpus_pipeline
from faregrid.session import fresh_path

COLUMNS = "doc_id long, source string, text string, n_chars long, kept string, n_removed int, shard int, toxicity string"
#: Invented passages without any meaning.
WORDS = " ".join(f"word{i} é{i * 7}" for i in range(30))


@pytest.fixture()
def docs(spark):
    texts = [WORDS, "start " + WORDS + " end", "", None, "alone here", WORDS]
    rows = [(i, "ab"[i % 2], t, len(t or ""), "mine", 5, 6, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def test_repeats_are_cut_and_clashing_columns_stay(spark, docs):
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert {i: r.text for i, r in found.items()} == {0: WORDS, 1: "start  end", 2: "", 3: "", 4: "alone here"}
    assert found[1].n_chars == 10 and found[0].n_chars == len(WORDS)
    assert {(r.kept, r.n_removed, r.shard, r.toxicity) for r in found.values()} == {("mine", 5, 6, "own")}


def test_copies_leave_the_smallest_id(spark, docs):
    found = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert found.columns == docs.columns and sorted(r.doc_id for r in found.collect()) == [0, 2, 3, 4]


def test_mix_keeps_rows_whole(spark, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())


def test_toxicity_without_labels_keeps_every_document(spark, docs):
    folder = fresh_path(spark, "test-labels")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert sorted(map(str, corpus_pipeline.drop_toxic(spark, docs, folder).collect())) == sorted(map(str, docs.collect()))
