"""The whole pipeline on small tables with odd rows added."""

from __future__ import annotations

import shutil

import pytest
from conftest import data_dir

import corpus_pipeline


@pytest.fixture
def folder(spark, tmp_path):
    source = data_dir("sf0.01")
    for table in ("benchmark", "labels"):
        shutil.copy(f"{source}/{table}.parquet", tmp_path / f"{table}.parquet")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    words = " ".join(f"word{i}" for i in range(50))
    #: Made up, the token too: nothing, copies, a secret, nulls in all columns, and names that operators use themselves.
    odd = spark.createDataFrame([(90_001, None, None, None, None), (90_002, "", "en", "s", 0), (90_003, words, "en", None, 0),
                                 (90_004, words + " end", "en", "s", 1), (None, words + " token=abc123def", None, None, None)],
                                docs.schema)
    docs.union(odd).selectExpr("*", "'own' kept", "1 rate", "'x' secrets").write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_stages_in_order(spark, folder):
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == first.columns
        docs = corpus_pipeline.stored(docs, "stage")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0
    assert docs.where("kept <> 'own' or secrets <> 'x'").count() == 0
    texts = {r.doc_id: r.text for r in docs.where("doc_id is null or doc_id > 90000").collect()}
    assert set(texts) == {90_003, None} and texts[None].endswith("word49 [secret]")


def test_short_benchmark_items_are_cut_out(spark, tmp_path):
    # Made up: one item of two common words, one of twelve words.
    item = " ".join(f"q{i}" for i in range(12))
    spark.createDataFrame([("a", "of the"), ("b", item), ("c", None), ("d", "")], "item_id string, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "end of the day", "en", "s", 14), (2, f"x {item} y", "en", "s", 0), (3, None, "en", "s", None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in left} == {1: ("end  day", 8), 3: (None, None)}


def test_run(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r.rate >= 0 for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)
