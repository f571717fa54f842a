"""The dataset manifest against a plain Python tree."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from starmart.llm import merkle

VALUES = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, _tree int"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return _hash("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def _tree(leaves):
    """The root, and for each leaf its siblings as (before, after)."""
    steps, nodes, below = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        pairs = range(0, len(nodes), 2)
        for i in pairs:
            for leaf in below[i]:
                steps[leaf].append(("", "".join(nodes[i + 1:i + 2])))
            for leaf in below[i + 1] if i + 1 < len(nodes) else []:
                steps[leaf].append((nodes[i], ""))
        below = [sum(below[i:i + 2], []) for i in pairs]
        nodes = [_hash("".join(nodes[i:i + 2])) for i in pairs]
    return nodes[0], steps


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in rows:
        groups[lang].append((doc_id is None, doc_id or 0, _leaf(doc_id, source, lang, n_chars, text),
                             _leaf(doc_id, source, lang, None if n_chars is None else n_chars + 1, text)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for _, _, leaf, _ in sorted(groups[g])]) for g in order}
    root, upper = _tree([trees[g][0] for g in order])
    found = []
    for g, above in zip(order, upper):
        for (missing, doc_id, leaf, tampered), steps in zip(sorted(groups[g]), trees[g][1]):
            steps = steps + above
            node = tampered if not missing and zlib.crc32(str(doc_id).encode()) % 7 == 0 else leaf
            for before, after in steps:
                node = _hash(before + node + after)
            proof = _hash("".join(before + after for before, after in steps))
            found.append((None if missing else doc_id, leaf, trees[g][0], root, proof, node, node == root))
    return found


def _found(docs):
    """The manifest's rows, folded from a wrong leaf where 7 divides the checksum of the id."""
    wrong = merkle.row_hash([F.expr("n_chars + 1") if v == "n_chars" else F.col(v) for v in VALUES])
    claimed = {"claimed": F.when(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 7 == 0, wrong)}
    rows = merkle.build_manifest(docs, "doc_id", "lang", VALUES, claimed).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("steps")), 256),
        merkle.fold(F.coalesce("claimed", "leaf"), F.col("steps")).alias("folded"), F.expr("folded = root"))
    return [tuple(r) for r in rows.collect()]


def _by_text(rows):
    return sorted(rows, key=repr)


#: Made-up rows: languages of 1, 2, 23 and 40 rows, nulls in all columns, equal ids and equal rows, other scripts.
ODD_ROWS = [
    *((i * 3 % 40, f"text {i}", "en", "web", i, "x", 1) for i in range(40)),
    *((100 + i, None if i % 5 else "é漢", "", None, None, "x", 1) for i in range(23)),
    (7, "a:b", None, "-", 0, None, None), (None, "", None, "", 1, None, None), (None, None, "é", None, None, None, None),
    (200, "same", "zz", "s", 4, None, None), (200, "same", "zz", "s", 4, None, None), (200, "other", "zz", "s", 5, None, None)]


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 1 << levels)
    found = _found(spark.createDataFrame(ODD_ROWS, SCHEMA))
    assert _by_text(found) == _by_text(_expected(ODD_ROWS))
    assert {row[-1] for row in found} == {True, False}


@pytest.mark.parametrize("rows", [[], ODD_ROWS[:1]])
def test_few_rows(spark, rows):
    assert _found(spark.createDataFrame(rows, SCHEMA)) == (_expected(rows) if rows else [])


def test_given_documents(spark, sf01_dir):
    docs = spark.read.parquet(f"{sf01_dir}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    assert _by_text(_found(docs)) == _by_text(_expected(docs.collect()))
