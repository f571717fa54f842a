"""Word frequencies of a training corpus, and texts scored by them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.textbytes import NOT_BLANK, Slice, find_words, lower, slices, word_hashes

#: Words that make up 1 / COMMON of all tokens or more are looked up in every task; there are COMMON of them at most.
COMMON = 1 << 17
#: The token after the last word of each text.
END = np.uint64(1)


def _tokens(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The text and hash of each token of a slice: lower-cased words between blanks, and an end for each text."""
    data = lower(part.data)
    words = find_words(part, NOT_BLANK, data)
    texts = np.arange(len(part))
    return np.concatenate((words.text, texts)), np.concatenate((word_hashes(words, data), np.full(len(part), END)))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): the hash and the number of each token of a table with a text column."""
    def run(batches):
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            found = [np.unique(_tokens(p)[1], return_counts=True) for p in slices(batch.column("text"))]
            words, at = np.unique(np.concatenate([words, *(f[0] for f in found)]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, *(f[1] for f in found)]), len(words)).astype(np.int64)
        if len(words):
            yield from pa.table({"word": words.view(np.int64), "n": counts}).to_batches(max_chunksize=100_000)

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_by_frequency(docs: DataFrame, train: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score) of each document.

    base_score is the log10 probability under add-one smoothed word frequencies of
    `train`. Null texts are only an end; rows with the same id are one document, and so are those without one.
    """
    counts = stored(count_words(train), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = counts.where(F.col("n") * COMMON >= total).orderBy("word").collect()
    common = np.array([r.word for r in rows], np.int64).view(np.uint64)
    order = np.argsort(common)
    common, common_n = common[order], np.array([r.n for r in rows], np.int64)[order]

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for part in slices(batch.column("text")):
                text, word = _tokens(part)
                own = ids.slice(part.first_row, len(part))
                near = np.minimum(np.searchsorted(common, word), max(0, len(common) - 1))
                hit = common[near] == word if len(common) else np.zeros(len(word), bool)
                score = np.bincount(text[hit], np.log10(common_n[near[hit]] + 1.0), len(part))
                # One row without a word for each text, then its other words.
                rest_text, rest = text[~hit], word[~hit]
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([own, own.take(pa.array(rest_text))]),
                    pa.concat_arrays([pa.nulls(len(part), pa.int64()), pa.array(rest.view(np.int64))]),
                    pa.array(np.concatenate((np.bincount(text, minlength=len(part)), np.zeros(len(rest), np.int64)))),
                    pa.array(np.concatenate((np.bincount(text[hit], minlength=len(part)), np.zeros(len(rest), np.int64)))),
                    pa.array(np.concatenate((score, np.zeros(len(rest)))))],
                    names=["doc_id", "word", "n_tokens", "n_known", "score"])

    found = docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, word long, n_tokens long, n_known long, score double")
    whole = found.where("word is null").drop("word")
    rare = found.where("word is not null").select("doc_id", "word").join(counts, "word") \
        .select("doc_id", F.lit(0).cast("long").alias("n_tokens"), F.lit(1).cast("long").alias("n_known"),
                F.log10(F.col("n") + 1.0).alias("score"))
    sums = whole.union(rare).groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "score")))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       (F.col("score") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"))
