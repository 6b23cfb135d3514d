"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ENGLISH, RUSSIAN, GREEK = "the river runs to the sea", "река бежит к морю", "το ποτάμι τρέχει στη θάλασσα"


def test_texts_in_several_languages_stay(spark, documents):
    rows = [(1, ENGLISH, None, "en"), (2, RUSSIAN, None, "ru"), (3, GREEK, None, "el")]
    rows += [(4, f"{ENGLISH}\n{RUSSIAN} {RUSSIAN[:4]}\n{GREEK}"), (5, "12 + 30", None, "en"), (6, RUSSIAN, None, None)]
    kept = corpus_pipeline.in_known_language(spark, documents(rows), "").collect()
    assert {r.doc_id: r.lang for r in kept} == {1: "en", 2: "ru", 3: "el", 4: "el", 6: "ru"}


def test_a_corpus_without_labels_stays(spark, documents):
    docs = documents([(1, ENGLISH), (2, RUSSIAN), (3, "12 + 30"), (4, None)])
    assert sorted(r.doc_id for r in corpus_pipeline.in_known_language(spark, docs, "").collect()) == [1, 2]


def test_columns_named_like_results_stay(spark, documents):
    docs = documents([(1, ENGLISH, "a", "en"), (2, "12 + 30", "a", "en")])
    docs = docs.withColumn("score", F.lit(7)).withColumn("spans", F.lit("x")).withColumn("lang_pred", F.lit(None))
    assert [tuple(r) for r in corpus_pipeline.in_known_language(spark, docs, "").collect()] == [(1, ENGLISH, "en", "a", len(ENGLISH), 7, "x", None)]


def test_whole_pipeline_resumes_after_a_failure(spark, documents, scratch_dir, monkeypatch):
    # Made-up documents: near copies, a repeated line, a leaked item and one without letters.
    licence, item = "all rights to this page are reserved by its owner", "which river is the longest one of all rivers on the whole earth"
    own = [" ".join(f"{w}{i}" for w in ("alpha", "beta", "gamma", "delta", "epsilon", "zeta")) for i in range(8)]
    rows = [(i, f"{text}\n{licence}", "s", "en") for i, text in enumerate(own)]
    rows += [(20, own[3].upper() + " \n" + "another line of this very document", "s", "en"), (21, f"so {item}", "t", "en"), (22, "1 2 3", "s", "en"), (23, licence, "t", "en")]
    rows += [(24, "another line of this very document", "t", "en"), (25, own[4] + " ", "t", "en")]
    documents(rows).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    stages, calls = corpus_pipeline.STAGES, []

    def counted(name, stage, fails):
        def run(*args):
            calls.append(name)
            if fails:
                raise RuntimeError(name)
            return stage(*args)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, s, n == "benchmark_leaks") for n, s in stages])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, scratch_dir, f"{scratch_dir}/run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, s, False) for n, s in stages])
    mixed = corpus_pipeline.run(spark, scratch_dir, f"{scratch_dir}/run").collect()
    assert calls == [n for n, _ in stages[:4]] + [n for n, _ in stages[3:]]
    left = {r.doc_id for r in spark.read.parquet(f"{scratch_dir}/run/v=000004").collect()}
    # 22 has no letters, 21 holds the item; 23 and 24 consist of repeated lines, 25 is a near copy.
    assert left == {0, 1, 2, 3, 4, 5, 6, 7, 20}
    assert {r.doc_id for r in mixed} <= left
