"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random

from starmart.llm import spelling

#: Made-up words: changes at both ends, repeated letters, other letters than a to z, and words that stand alone.
WORDS = {"colour": 100, "color": 50, "colur": 30, "colours": 40, "xcolour": 3, "dolour": 7, "colouu": 3, "loucor": 9,
         "aaaaaa": 12, "aaaaa": 5, "aaaaaaa": 6, "aabaaa": 3, "étude": 8, "Étude": 4, "etude": 8, "étudé": 3, "alone": 90,
         "wordy": 16, "words": 8, "wards": 4, "warts": 2, "parts": 1, "ab": 3, "ac": 9}


def _one_letter_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _expected(words):
    near = {a: [b for b in words if _one_letter_apart(a, b)] for a in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda b: (-words[b], b), default=None)
        forms[word] = best if others and words[best] >= 2 * words[word] else None
    rows = []
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, form, root, words[word], len(near[word]), words.get(form)))
    return sorted(rows)


def _found(spark, words):
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    return sorted(tuple(r) for r in spelling.group_spellings(table).collect())


def test_made_up_words(spark):
    assert _found(spark, WORDS) == _expected(WORDS)


def test_random_words(spark):
    draw = random.Random(7)
    words = {"".join(draw.choices("abcé", k=draw.randint(2, 9))): draw.randint(1, 200) for _ in range(1500)}
    assert _found(spark, words) == _expected(words)


def test_long_chain_of_forms(spark):
    chain = {"b" * i + "a" * (20 - i): 2 ** i for i in range(20)}
    assert {r[2] for r in _found(spark, chain)} == {"b" * 19 + "a"}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Wört wört WÖRT, don't x2y"), (2, None), (None, "wört"), (3, "")], "doc_id long, text string")
    words = spelling.count_words(spelling.letter_runs(docs), 1, 1)
    assert {tuple(r) for r in words.collect()} == {("wört", 3), ("wÖrt", 1), ("don", 1), ("t", 1), ("x", 1), ("y", 1)}
    assert spelling.group_spellings(spelling.count_words(spelling.letter_runs(docs), 9, 1)).collect() == []
