"""The corpus pipeline on small made-up tables with nulls, copies and repeated passages."""

import numpy as np
import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe") for b in ("", "ta", "ve", "xo", "zu")]


def sentence(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: sentence(i, 60) for i in range(120)} | {i: "!! ".join(sentence(i, 60).upper().split()) for i in range(120, 180)}
    passage = sentence(999, 70)
    texts |= {200: texts[3], 201: texts[4] + " end", 202: sentence(202, 60) + " " + passage, 203: passage + " " + sentence(203, 60), 204: None, 205: ""}
    docs = [(i, t, "xx", "made up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120), 0) for i in range(180)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        docs.write.parquet(f"{folder}/{len(seen)}")
        docs = spark.read.parquet(f"{folder}/{len(seen)}")
        seen.append({r.doc_id for r in docs.collect()})
        if len(seen) == 4:
            left = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    good, distinct, dissimilar, unrepeated, packed = seen
    assert good & set(range(180)) == set(range(120)) and {200, 201, 202, 203} <= good
    assert len(distinct & {3, 200}) == 1 and good - distinct <= {3, 200, 204, 205}
    assert len(dissimilar & {4, 201}) == 1 and dissimilar == unrepeated == packed
    assert all(len(left[i]) < 500 for i in (202, 203))


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
