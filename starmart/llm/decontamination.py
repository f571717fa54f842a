"""Finds passages of benchmark items in training documents and removes them.

The word windows of the benchmark are hashed and sent to every executor; each
document's windows are looked up there, and hits are compared word by word. The
documents are not shuffled. A benchmark of more than `WINDOWS_AT_ONCE` windows
is split into blocks below that bound, and the documents pass them one by one.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns, by_slice, keep_where
from starmart.llm.textbytes import (NORMALISED, Slice, Sums, covered, find_words, lower, per_text, slices,
                                    window_starts, word_hashes)

#: Benchmark windows held by an executor at once, about 200 bytes each.
WINDOWS_AT_ONCE = 500_000
_FILTER_BITS = np.uint64(64 - 20)


class Windows:
    """The distinct word windows of some benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str | None, str]], length: int):
        self.lengths: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.found: dict[tuple[int, int], dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        seen = defaultdict(set)
        for item, text in items:
            for part in slices(pa.array([text])):
                data, words, hashes = _prepared(part)
                size = min(length, len(hashes))
                for at, value in enumerate(Sums(hashes).windows(size).tolist() if size else ()):
                    holders = self.found[size, value][_phrase(data, words, at, size)]
                    if item is not None:
                        holders.add(item)
                    seen[size].add(value)
        self.found = {key: dict(texts) for key, texts in self.found.items()}
        for size, values in seen.items():
            ordered = np.sort(np.fromiter(values, np.uint64, len(values)))
            likely = np.zeros(1 << 20, bool)
            likely[ordered >> _FILTER_BITS] = True
            self.lengths[size] = ordered, likely

    def hits(self, part: Slice):
        """Yields (text, first word, end word, items) of each occurrence, after the normalised text and its words."""
        data, words, hashes = _prepared(part)
        sums, text, spans = Sums(hashes), words.text, []
        for size, (ordered, likely) in self.lengths.items():
            at = window_starts(words.bounds, size)
            values = sums.windows(size)[at]
            maybe = np.flatnonzero(likely[values >> _FILTER_BITS])
            near = np.minimum(np.searchsorted(ordered, values[maybe]), len(ordered) - 1)
            for i in maybe[ordered[near] == values[maybe]].tolist():
                start = int(at[i])
                items = self.found[size, int(values[i])].get(_phrase(data, words, start, size))
                if items is not None:
                    spans.append((int(text[start]), start, start + size, items))
        return words, spans


def _prepared(part: Slice):
    data = lower(part.data)
    words = find_words(part, NORMALISED, data)
    return data, words, word_hashes(words, data)


def _phrase(data: np.ndarray, words, at: int, size: int) -> bytes:
    return b" ".join(data[s:e].tobytes() for s, e in zip(words.starts[at:at + size], words.ends[at:at + size]))


def _scan(docs: DataFrame, windows: Windows, text: str) -> DataFrame:
    """Adds the hit word spans and items of one block to those of earlier blocks."""
    earlier = "hit_spans" in docs.columns

    def compute(batch: pa.RecordBatch) -> list:
        def measure(part: Slice) -> list[list]:
            words, found = windows.hits(part)
            spans, items = [[] for _ in range(len(part))], [set() for _ in range(len(part))]
            for doc, start, end, holders in found:
                first = int(words.bounds[doc])
                if spans[doc] and start - first <= spans[doc][-1][1] and start - first >= spans[doc][-1][0]:
                    spans[doc][-1][1] = max(spans[doc][-1][1], end - first)
                else:
                    spans[doc].append([start - first, end - first])
                items[doc] |= holders
            return [words.counts, spans, [sorted(x) for x in items]]

        counts, spans, items = by_slice(batch.column(text), measure,
                                        [pa.int64(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.string())])
        if earlier:
            spans = pa.array([a + b for a, b in zip(batch.column("hit_spans").to_pylist(), spans.to_pylist())], spans.type)
            items = pa.array([sorted({*a, *b}) for a, b in zip(batch.column("items").to_pylist(), items.to_pylist())],
                             items.type)
        return [counts, spans, items]

    return add_columns(docs, "n_words long, hit_spans array<array<long>>, items array<string>", compute)


def count_words(text: Column) -> Column:
    """The number of words of a benchmark item; null for a null text."""
    return F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", length: int = 10, windows_at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """`docs` with n_words, n_hit, items and hit_spans.

    Words are lower-cased runs of letters, digits and characters outside ASCII. A
    window is `length` consecutive words of an item; a shorter item is one window,
    and an item without words is none. n_hit counts the document's words in any
    window, items lists the ids of the items concerned, hit_spans their word spans.

    Null texts have no words. Items without an id mark words but are not listed;
    repeated items and documents are each judged alike. Columns of `docs` with one of
    the four names are replaced. An empty benchmark marks nothing.
    """
    docs = docs.drop("hit_spans", "items", "n_hit")
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("t")) \
        .where("t is not null").distinct()
    n = items.select(F.sum(count_words(F.col("t")))).first()[0] or 0
    blocks = max(1, math.ceil(n / windows_at_once))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("t"), F.lit(blocks)) == block).collect()
        docs = _scan(docs, Windows([(r.id, r.t) for r in rows], length), text)
    return _counted(docs)


def _counted(docs: DataFrame) -> DataFrame:
    def compute(batch: pa.RecordBatch) -> list:
        hit = [int(covered(n, *np.array(s, np.int64).reshape(-1, 2).T).sum()) if s else 0
               for n, s in zip(batch.column("n_words").to_pylist(), batch.column("hit_spans").to_pylist())]
        return [pa.array(hit, pa.int64())]

    return add_columns(docs, "n_hit long", compute)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = True, **options) -> DataFrame:
    """The columns of `docs`, without documents that hold benchmark passages.

    With whole_documents=False the documents stay and only the passages are cut
    out of their texts, from the first to the last word of each.
    """
    text = options.get("text", "text")
    if whole_documents:
        return keep_where(docs, text, lambda rows: find_contamination(rows, benchmark, **options), F.col("n_hit") == 0)
    marked = find_contamination(docs, benchmark, **options)

    def compute(batch: pa.RecordBatch) -> list:
        spans = batch.column("hit_spans").to_pylist()

        def measure(part: Slice) -> list[list]:
            words = find_words(part, NORMALISED, lower(part.data))
            starts, ends = [], []
            for doc in range(len(part)):
                for start, end in spans[part.first_row + doc]:
                    starts.append(words.starts[words.bounds[doc] + start])
                    ends.append(words.ends[words.bounds[doc] + end - 1])
            keep = ~covered(len(part.data), np.array(starts, np.int64), np.array(ends, np.int64))
            bounds = np.concatenate(([0], np.cumsum(per_text(keep, part.offsets))))
            kept = part.data[keep]
            return [[kept[a:b].tobytes().decode() for a, b in zip(bounds, bounds[1:])]]

        new, = by_slice(batch.column(text), measure, [pa.string()])
        missing = batch.column(text).is_null()
        return [pc.if_else(missing, pa.scalar(None, pa.string()), new)]

    return add_columns(marked, f"`{text}` string", compute).select(*docs.columns)
