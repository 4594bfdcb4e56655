"""The stages from documents to sequences, each with nulls, repeated rows, clashing names and an empty table."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bad boolean, kept string, id string"


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    """A folder with real labels and documents, and some rows made up for the test."""
    path = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(2)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr(
        "doc_id", "text", "lang", "source", "cast(n_chars as long) n_chars", "true bad", "'k' kept", "'i' id")
    junk = [" ".join("".join(rng.choice("qxzjwvkbcdfg") for _ in range(6)) for _ in range(60)) for _ in range(5)]
    made_up = [(10_000_000 + k, t, None, "s", 0, None, None, None) for k, t in enumerate([*junk, None, "", "12 34 !"])]
    made_up += [(None, None, None, None, None, None, None, None)] * 2
    docs.unionByName(spark.createDataFrame(made_up, SCHEMA)).unionByName(docs.where("doc_id < 5")).write.parquet(
        f"{path}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda s: s[0])
def test_each_stage_takes_an_empty_table(spark, folder, docs, stage):
    out = stage[1](spark, docs.limit(0), folder)
    assert out.collect() == []
    assert stage is corpus_pipeline.STAGES[-1] or out.columns == docs.columns


def test_bad_documents_go(spark, folder, docs):
    kept = corpus_pipeline.keep_good(spark, docs, folder).select("doc_id").collect()
    ids = {r.doc_id for r in kept}
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(
        docs.where("size(split(text, ' ')) >= 40").select("doc_id").distinct(), "doc_id").collect()
    good, bad = ([r.doc_id in ids for r in labels if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.35 * len(bad)
    assert not {None, 10_000_005, 10_000_006, 10_000_007} & ids


def test_letter_junk_goes_and_clean_texts_stay(spark, folder, docs):
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, folder).select("doc_id").collect()}
    assert not {i for i in kept if i is None or i >= 10_000_000}
    clean = {r.doc_id for r in docs.where("lang is not null and size(split(text, ' ')) >= 40").select("doc_id").collect()}
    assert clean <= kept


def test_one_of_each_group_of_copies_stays(spark, folder, docs):
    some = docs.where("doc_id < 200 or doc_id is null")
    copies = some.where("doc_id < 50").selectExpr("doc_id + 500 doc_id", *[c for c in docs.columns if c != "doc_id"])
    kept = [r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(
        spark, some.unionByName(copies), folder).select("doc_id").collect()]
    assert all(i is None or i < 500 for i in kept) and kept.count(None) == 2


def test_repeated_strings_go_and_other_columns_stay(spark, folder):
    rng = random.Random(3)
    line = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(30))
    shared, own = line(), line()
    rows = [(1, shared, "en", "s", 9, True, "k", "i"), (2, own + shared, "en", "t", 9, None, "k", "i"),
            (3, None, None, None, None, None, None, None), (None, shared, "en", "u", 9, False, "k", "j")]
    got = corpus_pipeline.cut_repeated_strings(spark, spark.createDataFrame(rows, SCHEMA), folder)
    by_source = {r.source: r for r in got.collect()}
    assert by_source["s"].text == shared and by_source["t"].text == own and by_source["u"].text == ""
    assert by_source["t"].n_chars == len(own) and by_source["u"].id == "j" and by_source[None].text == ""


def test_the_whole_way(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    filled = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(rows) > 500
    for places in filled.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
        assert sum(n for _, n in places) <= 1024
