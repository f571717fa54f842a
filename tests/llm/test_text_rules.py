"""Decontamination and quality rules against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from conftest import data_dir

from starmart.llm import decontamination as DC
from starmart.llm import jobs
from starmart.llm import quality_rules as QR

#: Made-up texts: nothing, blanks, one word, repeats, ties, other scripts, a long one.
ODD_TEXTS = [None, "", "  \n\t", "word", "a b c d e f g h i j", "A b, c d e f g h I j k l", "x " * 60,
             "one two three four five six\none two three four five six\n\none two", "é ü ß 漢字 | # <b>", "y\n" * 3,
             "Lorem ipsum " + "q w e r t z u i o p " * 3000, "a b c d e f g h i j"]


def _normalised(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _contamination(texts, items):
    windows = defaultdict(set)
    for item, text in items:
        words = _normalised(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(item)
    sizes = {len(w) for w in windows}
    for text in texts:
        words = _normalised(text)
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        joined = ",".join(sorted(map(str, found)))
        yield len(words), len(hit), len(found), hashlib.sha256(joined.encode()).hexdigest(), bool(hit)


def _quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = Counter(x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(n - 1 for n in lines.values()), len(repeated))


@pytest.mark.parametrize("at_once", [500_000, 300])
def test_contamination_matches_plain_search(spark, at_once):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    items += [(900, "word"), (901, None), (902, " . "), (None, "x x x"), (7, "c d e")]  # made-up items
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = [(r.doc_id, r.text, "kept") for r in docs.collect()] + [(-i - 1, t, None) for i, t in enumerate(ODD_TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_hit string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in
           DC.find_contamination(table, bench, windows_at_once=at_once).collect()}
    want = _contamination([r[1] for r in rows], [(i, t) for i, t in items])
    for (doc, _, _), (n, hit, _, _, _) in zip(rows, want):
        assert got[doc][:2] == (n, hit), doc
    assert got[-6][2] == ["7"]


def test_contamination_digest(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_contamination(spark, folder).collect()}
    want = dict(zip([r.doc_id for r in docs], _contamination([r.text for r in docs], items)))
    assert got == want and any(x[4] for x in want.values())


def test_passages_are_cut_or_documents_removed(spark):
    bench = spark.createDataFrame([(1, "one two three")], "item_id long, text string")  # made up
    docs = spark.createDataFrame([(1, "Say: One, two three! Go."), (2, "two three one"), (3, None)],
                                 "doc_id long, text string")
    cut = {r.doc_id: r.text for r in DC.remove_contaminated(docs, bench, whole_documents=False).collect()}
    assert cut == {1: "Say: ! Go.", 2: "two three one", 3: None}
    assert {r.doc_id for r in DC.remove_contaminated(docs, bench).collect()} == {2, 3}
    assert DC.remove_contaminated(docs, bench.limit(0)).count() == 3
    assert DC.find_contamination(docs.limit(0), bench).count() == 0


def test_quality_counts_match_plain_counts(spark):
    texts = [r.text for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").collect()] + ODD_TEXTS
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in QR.judge_quality(table).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == _quality(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_longest_repeat(spark):
    text = "a b c d e f g x a b c d e f g y c d e f g"  # made up
    row = QR.measure_quality(spark.createDataFrame([(text,), ("x " * 9,)], "text string")).collect()
    assert [r.longest_repeat for r in row] == [7, 8]
