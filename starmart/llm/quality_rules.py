"""Rules that reject unusable texts, above all texts that repeat themselves.

Each text gets a suffix array over its words, built by prefix doubling for all
texts of a slice together. Neighbouring suffixes with a common prefix of
`min_repeat` words or more belong to the same interval of longest common
prefixes, that is, to a maximal repeated passage. The spans of all of these are
united; a text fails when they cover too much of it or when one is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns, by_slice, keep_where
from starmart.llm.textbytes import (NOT_BLANK, Slice, Words, byte_sums, covered, find_words, per_text,
                                    word_hashes)

MIN_WORDS = 10
MIN_REPEAT = 5
MAX_REPEATED_PERCENT = 20
MAX_REPEAT_WORDS = 100
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def repeated_prefixes(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of each text over its words, and each suffix's common prefix with the one before.

    Suffixes are ordered by text, then by the hashes of their words.
    """
    n = len(hashes)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = np.repeat(bounds[1:], np.diff(bounds))
    key = (text.astype(np.uint64) << np.uint64(49)) | (hashes >> np.uint64(15))
    order = np.argsort(key)
    ordered = key[order]
    new = np.ones(n, bool)
    new[1:] = ordered[1:] != ordered[:-1]
    ranks = []
    group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = group, -1
    length = 1
    while True:
        ranks.append(rank)
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)  # places in the order that still share their first `length` words
        if not len(at):
            break
        suffix = order[at]
        after = suffix + length
        follows = np.where(after < end[suffix], rank[np.minimum(after, n)], -1) + 1
        refined = rank[suffix] * (n + 1) + follows
        by = np.argsort(refined)
        order[at] = suffix[by]
        refined = refined[by]
        new[at[1:]] = refined[1:] != refined[:-1]
        new[at[0]] = True
        rank = rank.copy()
        rank[order[at]] = np.maximum.accumulate(np.where(new[at], at, 0))
        length *= 2
    common = np.zeros(n, np.int64)
    at = np.arange(1, n)
    left, right = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        same = (ranks[level][left] == ranks[level][right]) & (left != right)
        common[at[same]] += 1 << level
        left[same] += 1 << level
        right[same] += 1 << level
    return order, common


def _repeats(hashes: np.ndarray, words: Words, min_repeat: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text: words inside repeated passages, and words of the longest one."""
    order, common = repeated_prefixes(hashes, words.bounds)
    at = np.flatnonzero(common >= min_repeat)
    starts = np.concatenate((order[at], order[at - 1]))
    inside = covered(len(hashes), starts, starts + np.tile(common[at], 2))
    longest = np.zeros(len(words.bounds) - 1, np.int64)
    np.maximum.at(longest, np.searchsorted(words.bounds, order[at], "right") - 1, common[at])
    return per_text(inside, words.bounds), longest


def _repeated_lines(part: Slice, words: Words) -> np.ndarray:
    """For each text: lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(part.data == 10)
    starts = np.union1d(part.offsets[:-1], breaks + 1)
    starts = starts[starts < len(part.data)]
    text = np.searchsorted(part.offsets, starts, "right") - 1
    stops = np.concatenate((starts[1:], [len(part.data)])) if len(starts) else starts
    stops = stops - (part.data[stops - 1] == 10)
    filled = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops, text = starts[filled], stops[filled], text[filled]
    hashes = byte_sums(part.data).spans(starts, stops)
    order = np.lexsort((hashes, text))
    again = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order][1:][again], minlength=len(part))


def measure_quality(docs: DataFrame, text: str = "text", min_repeat: int = MIN_REPEAT) -> DataFrame:
    """`docs` with counts about each text, all of them long.

    n_words: words between blanks; word_chars: their characters; n_symbols:
    characters of #*$%&|<>; n_dup_lines: lines with a word that equal an earlier
    line; n_repeat_words: words in passages of `min_repeat` words or more that occur
    at least twice in the text, the first occurrence included; longest_repeat: words
    of the longest such passage.

    A null or empty text has zeros. Columns of `docs` with these names are replaced.
    """
    def measure(part: Slice) -> list[list]:
        words = find_words(part, NOT_BLANK)
        characters = (part.data & 0xC0) != 0x80
        repeated, longest = _repeats(word_hashes(words, part.data), words, min_repeat)
        return [words.counts, per_text(characters & NOT_BLANK[part.data], part.offsets),
                per_text(_SYMBOLS[part.data], part.offsets), _repeated_lines(part, words), repeated, longest]

    return add_columns(
        docs, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long",
        lambda batch: by_slice(batch.column(text), measure, [pa.int64()] * 6))


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """`measure_quality` with base_failed and kept.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEATED_PERCENT of the
    words in repeated passages. kept: not base_failed, and no repeated passage of more
    than MAX_REPEAT_WORDS words.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measure_quality(docs, text).withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("longest_repeat") <= MAX_REPEAT_WORDS)})


def drop_low_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` that `judge_quality` keeps."""
    return keep_where(docs, text, lambda rows: judge_quality(rows, text), F.col("kept"))
