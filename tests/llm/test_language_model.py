"""The language model against plain counts, and its probabilities against one."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir

from starmart.llm import jobs
from starmart.llm import language_model as LM
from starmart.llm import word_model as WM

TEXTS = ["The cat sat.", "the  dog sat\non the mat", None, "", " é cat ", "a" * 300]  # made up


def test_base_scores_match_plain_counts(spark):
    folder = data_dir("sf0.01")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held_out = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in docs}

    def tokens(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]

    counts = Counter(t for d in docs if not held_out[d] for t in tokens(docs[d]))
    n, v = sum(counts.values()), len(counts)
    rows = jobs.text_probabilities(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        own = tokens(docs[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == \
            (held_out[r.doc_id], len(own), sum(t in counts for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), rel=1e-9)
        assert -math.inf < r.score < 0
    unseen = [r for r in rows if r.held_out]
    # Far better than chance: less than a third of the digits that equally likely bytes would need.
    assert sum(r.score for r in unseen) > -math.log10(256) / 3 * sum(len((docs[r.doc_id] or "").encode()) for r in unseen)


def test_probabilities_sum_to_one_and_parts_agree(spark):
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    model = LM.katz_table(texts)
    whole = LM._Model(pa.Table.from_pandas(model.toPandas()), np.ones(256, bool))
    for context in (b"\0\0\0\0\0", b"\0\0the", b"e cat", b"zzzzz", b"aaaaa", b"the c", b"at sa"):
        grams = int.from_bytes(context[1 - LM.ORDER:], "big") << 8 | np.arange(256)
        assert (10 ** whole.log10(grams)).sum() == pytest.approx(1, abs=1e-4), context
    together = [r.score for r in LM.score_texts(texts, model).collect()]
    split = [r.score for r in LM.score_texts(texts, model, entries_at_once=20).collect()]
    assert split == pytest.approx(together) and together[2] == together[3]
    assert LM.score_texts(texts.limit(0), model).count() == 0


def test_a_model_of_nothing_is_uniform(spark):
    texts = spark.createDataFrame([("ab",)], "text string")
    score = LM.score_texts(texts, LM.katz_table(texts.limit(0))).first().score
    assert score == pytest.approx(-3 * math.log10(256))


def test_word_order_is_learnt_beyond_a_few_letters(spark):
    # Made up: the first words differ only in letters far before the second ones.
    train = spark.createDataFrame([("northwards one",), ("southwards two",)] * 20, "text string")
    docs = spark.createDataFrame([(1, "northwards one"), (2, "northwards two"), (3, "northwards xyz"), (4, None)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in WM.score_by_words(docs, train).collect()}
    assert score[1] > score[2] + 0.5 and score[2] > score[3] + 0.5 and score[4] < 0
    untrained = {r.doc_id: r.score for r in WM.score_by_words(docs, train.limit(0)).collect()}
    assert untrained[4] == pytest.approx(-math.log10(256)) and untrained[1] == pytest.approx(-16 * math.log10(256))


def test_documents_without_an_id(spark, tmp_path):
    docs = spark.createDataFrame([(None, "the cat"), (None, None), (1, "the cat"), (2, "")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in jobs.text_probabilities(spark, str(tmp_path)).collect()}
    assert {i: (r.n_tokens, r.held_out) for i, r in rows.items()} == {None: (4, False), 1: (3, True), 2: (1, False)}
    assert rows[None].score < rows[1].score < 0
    docs.limit(0).write.parquet(str(tmp_path / "none/documents.parquet"))
    assert jobs.text_probabilities(spark, str(tmp_path / "none")).collect() == []
