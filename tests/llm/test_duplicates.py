"""Near duplicates and repeated passages against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from conftest import data_dir

from starmart.llm import jobs
from starmart.llm import near_duplicates as ND
from starmart.llm import repeats as RP


def _made_up_texts(rng):
    """Texts of random words with shared passages, shifted copies, repeats inside a text, and odd ones."""
    def words(n):
        return [rng.choice("ab cd ef gh é ü 漢 x1 y2 z3".split()) + str(rng.randint(0, 99)) for _ in range(n)]
    shared = [words(rng.choice([49, 50, 51, 80, 200])) for _ in range(6)]
    texts = [None, "", " ", "x" * 400, "x" * 99, "ab " * 200, " ".join(shared[1] + shared[1])]
    for _ in range(60):
        parts = [words(rng.randint(0, 60)), rng.choice(shared), words(rng.randint(0, 60)), rng.choice(shared)[rng.randint(0, 30):]]
        texts.append("  \n".join(" ".join(p) for p in parts if p))
    return texts + texts[20:24]


def _without_passages(texts):
    first = {}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    for doc, words in enumerate(tokens):
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), doc)
    for doc, words in enumerate(tokens):
        cut = {j for i in range(len(words) - 49) if first[tuple(words[i:i + 50])] < doc for j in range(i, i + 50)}
        left = " ".join(w for i, w in enumerate(words) if i not in cut)
        yield len(words), len(cut), hashlib.sha256(left.encode()).hexdigest()


def _without_strings(texts):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        cut = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                cut[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        left = bytes(b for b, c in zip(data, cut) if not c)
        yield len(data), sum(cut), len(re.findall(b"\1+", bytes(cut))), hashlib.sha256(left).hexdigest()


@pytest.mark.parametrize("job,plain", [("repeated_passages", _without_passages), ("repeated_substrings", _without_strings)])
@pytest.mark.parametrize("given", [True, False])
def test_repeats_match_plain_search(spark, tmp_path, job, plain, given):
    if given:
        rows = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").orderBy("doc_id").collect()
        texts = [r.text for r in rows]
    else:
        texts = _made_up_texts(random.Random(3))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in getattr(jobs, job)(spark, str(tmp_path)).collect()}
    want = dict(enumerate(plain(texts)))
    assert {k: (got[k], want[k]) for k in want if got[k] != want[k]} == {}
    assert any(x[1] for x in want.values())


def test_blocks_are_compared_before_all_have_come():
    """Memory for comparing blocks does not grow with a task's texts, and each repeat is still found once."""
    rng = np.random.default_rng(3)
    taken = 0

    def blocks():
        nonlocal taken
        for doc in range(100):
            taken += 1
            content = rng.integers(0, 400, 50)
            yield {"core": content, "content": content, "own": content, "doc_id": np.full(50, doc), "place": np.arange(50) * 200,
                   "n": np.ones(50, np.int64)}

    tables = RP._compared(blocks(), RP.BYTE_STRINGS, at_once=1000)
    first = next(tables)
    assert taken < 30
    rows = [r for t in (first, *tables) for r in t.to_pylist()]
    assert len(rows) == 5000
    assert len({r["content"] for r in rows if not r["known"]}) == sum(not r["known"] for r in rows) == 400


def test_repeats_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert RP.remove_repeats(docs.limit(0), RP.WORD_PASSAGES).count() == 0
    assert {r.doc_id: bytes(r.kept) for r in RP.remove_repeats(docs, RP.BYTE_STRINGS).collect()} == {1: b"a", 2: b""}


@pytest.mark.parametrize("all_pairs", [ND.ALL_PAIRS, 0])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, all_pairs):
    """With 0, all buckets count as large, where texts meet leaders and then other groups."""
    monkeypatch.setattr(ND, "ALL_PAIRS", all_pairs)
    rng = random.Random(5)
    texts = {}
    for origin in range(40):
        words = [f"w{rng.randint(0, 9999)}" for _ in range(rng.choice([3, 30, 120, 400]))]
        texts[len(texts)] = " ".join(words)
        for _ in range(rng.choice([0, 1, 3, 30])):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"v{rng.randint(0, 9999)}"
            texts[len(texts)] = " ".join(copy).title()
    odd = {10_000: None, 10_001: "", 10_002: "...", 10_003: ""}
    docs = spark.createDataFrame([(k, v, "x") for k, v in {**texts, **odd}.items()], "doc_id long, text string, group_id string")
    got = {r.doc_id: r.group_id for r in ND.near_duplicate_groups(docs).collect()}

    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    sets = {k: shingles(v) for k, v in texts.items()}
    group = {k: k for k in texts}
    def root(x):
        while group[x] != x:
            x = group[x]
        return x
    for a in texts:
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    assert {k: got[k] for k in texts} == {k: root(k) for k in texts}
    assert all(got[k] == k for k in odd)
    kept = ND.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(got.values()))
    assert ND.near_duplicate_groups(docs.limit(0)).count() == 0


def test_copies_that_repeat_a_line_are_found(spark):
    rng = random.Random(6)
    rows = []
    for pair in range(20):
        words = [f"w{rng.randint(0, 99_999)}" for _ in range(420)]
        rows += [(2 * pair, " ".join(words[:400])), (2 * pair + 1, " ".join(words[:400] + words[400:] * 50))]
    groups = ND.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in groups} == {i: i // 2 * 2 for i in range(40)}


def test_texts_of_one_template_form_no_pairs(spark):
    """Texts that share four fifths of their words, in one piece, are too different to be near copies."""
    rng = random.Random(8)
    template = [f"t{i}" for i in range(170)]
    rows = [(i, " ".join(template + [f"w{rng.randint(0, 10**9)}" for _ in range(37)])) for i in range(300)]
    rows += [(1000 + i, text.replace("t7 ", "t8 ")) for i, text in rows[:5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in ND.near_duplicate_groups(docs).collect()}
    assert groups == {i: i % 1000 for i in groups}
