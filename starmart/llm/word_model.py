"""Texts scored by a word n-gram model with Katz backoff, counted and looked up on Spark.

Its tokens are lower-cased words between blanks and an end for each text. A seen n-gram
has its Good-Turing discounted share of its context; an unseen one the probability of
the n-gram without its first word, times the backoff weight of the context. Words never
seen have the probability of their spelling, by a model of the bytes of known words.

Every table is keyed by hashes of n-grams. The log probability of a text is a sum over
its n-grams: starting from the spelling, each seen n-gram adds what it changes against
backing off, and each seen context its backoff weight. So texts are scored by a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.language_model import discount, katz_table, score_texts
from starmart.llm.storage import stored
from starmart.llm.textbytes import NOT_BLANK, Slice, Sums, find_words, lower, slices, window_starts, word_hashes
from starmart.llm.word_frequencies import END

ORDER = 3


def _tokens(part: Slice) -> tuple[Sums, np.ndarray, pa.Array]:
    """Hashes of runs of tokens, the bounds of the texts in tokens, and the tokens; an end is an empty one."""
    data = lower(part.data)
    words = find_words(part, NOT_BLANK, data)
    hashes = np.insert(word_hashes(words, data), words.bounds[1:], END)
    sizes = np.insert(words.ends - words.starts, words.bounds[1:], 0)
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    spelled = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[NOT_BLANK[data]]))
    return Sums(hashes), words.bounds + np.arange(len(words.bounds)), spelled


def _vocabulary(texts: DataFrame) -> DataFrame:
    """(gram, text, n) of each distinct token."""
    def run(batches):
        for batch in batches:
            for part in slices(batch.column("text")):
                sums, _, spelled = _tokens(part)
                grams, at, n = np.unique(sums.windows(1), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), spelled.take(pa.array(at)).cast(pa.string()),
                                                  pa.array(n)], names=["gram", "text", "n"])

    return texts.select("text").mapInArrow(run, "gram long, text string, n long") \
        .groupBy("gram").agg(F.any_value("text").alias("text"), F.sum("n").alias("n"))


def _count(texts: DataFrame, length: int) -> DataFrame:
    """(gram, context, suffix, n) of each distinct run of `length` tokens, two or more."""
    def run(batches):
        for batch in batches:
            for part in slices(batch.column("text")):
                sums, bounds, _ = _tokens(part)
                at = window_starts(bounds, length)
                grams, first, n = np.unique(sums.windows(length)[at], return_index=True, return_counts=True)
                shorter = sums.windows(length - 1)
                columns = (grams, shorter[at[first]], shorter[at[first] + 1])
                yield pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in columns), pa.array(n)],
                                                 names=["gram", "context", "suffix", "n"])

    return texts.select("text").mapInArrow(run, "gram long, context long, suffix long, n long").groupBy("gram") \
        .agg(F.any_value("context").alias("context"), F.any_value("suffix").alias("suffix"), F.sum("n").alias("n"))


def _weigh(counts: DataFrame, *context: str) -> tuple[DataFrame, DataFrame]:
    """`counts`, which has `shorter`, the probability without the first word, with p and weight; and backoff by context.

    A context holds back one count more than its n-grams are discounted, so that
    something is left for unseen ones after every context.
    """
    kept = discount(counts)
    sums = counts.withColumn("kept", kept).groupBy(*context).agg(
        (F.coalesce(F.sum("n"), F.lit(0)) + 1).alias("total"), F.coalesce(F.sum("kept"), F.lit(0.0)).alias("kept"),
        F.coalesce(F.sum("shorter"), F.lit(0.0)).alias("other"))
    backoff = F.log10((1 - F.col("kept") / F.col("total")) / F.greatest(1 - F.col("other"), F.lit(1e-12)))
    contexts = stored(sums.select(*context, "total", backoff.alias("backoff")), "word-contexts")
    joined = counts.join(contexts, list(context)) if context else counts.crossJoin(F.broadcast(contexts))
    p = joined.withColumn("p", kept / F.col("total"))
    return stored(p.select("gram", "p", (F.log10("p") - F.col("backoff") - F.log10("shorter")).alias("weight")), "word-shares"), contexts


def score_by_words(docs: DataFrame, train: DataFrame) -> DataFrame:
    """(doc_id, score): the log10 probability of each document; rows with the same id are added up."""
    words = stored(_vocabulary(train), "vocabulary")
    spelling = katz_table(words)
    known = stored(score_texts(words, spelling).select("gram", "n", F.pow(F.lit(10.0), "score").alias("shorter")), "spelled-words")
    shares, unseen = _weigh(known)
    weights = shares.select("gram", "weight")
    for length in range(2, ORDER + 1):
        counts = stored(_count(train, length), "word-ngrams")
        shorter = shares.select(F.col("gram").alias("suffix"), F.col("p").alias("shorter"))
        shares, contexts = _weigh(stored(counts.join(shorter, "suffix").drop("suffix"), "word-ngrams-shorter"), "context")
        weights = weights.union(contexts.select("context", "backoff")).union(shares.select("gram", "weight"))

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for part in slices(batch.column("text")):
                sums, bounds, _ = _tokens(part)
                for length in range(1, ORDER + 1):
                    at = window_starts(bounds, length)
                    text = np.searchsorted(bounds, at, "right") - 1
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(text + part.first_row)),
                                                      pa.array(sums.windows(length)[at].view(np.int64))], names=["doc_id", "gram"])

    grams = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, gram long")
    seen = grams.groupBy("doc_id", "gram").agg(F.count("*").alias("n")).join(weights, "gram") \
        .select("doc_id", (F.col("n") * F.col("weight")).alias("score"))
    # Each token may be unseen until its n-grams are added.
    spelled = score_texts(docs.select("doc_id", "text"), spelling, by_word=True, start=unseen.first().backoff)
    return spelled.select("doc_id", "score").union(seen).groupBy("doc_id").agg(F.sum("score").alias("score"))
