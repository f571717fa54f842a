"""Sampling rates that give a corpus the wanted mix of domains.

A naive Bayes classifier, learnt from a labelled table, gives each document its
probability of each domain. Rates then solve a least squares problem by projected
gradient steps: the expected tokens of each domain, summed over all documents,
shall equal the targets, and no rate is negative. Only sums for each domain come
to the driver. All steps are Spark's own functions.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Up to so many words of the labelled texts are sent to every executor; more are joined by a shuffle.
WORDS_SENT = 1_000_000
SMOOTHING = 0.5
STEPS = 60
#: A rate formula of so many steps is written out before it grows further.
STORED_EVERY = 10
TOLERANCE = 1e-4
_LOG = logging.getLogger(__name__)
_BREAKS = r"[^\p{L}\p{N}]+"


def _words(text: str) -> Column:
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _BREAKS)


def word_weights(labelled: DataFrame, domains: list[str], text: str = "text", label: str = "domain") -> DataFrame:
    """(word, w0, w1, ...): the log probability of each word of the labelled texts in each domain."""
    counts = [F.count(F.when(F.col(label) == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)]
    words = labelled.where(F.col(label).isin(domains)).select(label, F.explode(_words(text)).alias("word")) \
        .where("word <> ''").groupBy("word").agg(*counts)
    totals = words.agg(F.count("*").alias("distinct"), *(F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"t{i}") for i in range(len(domains))))
    return words.crossJoin(F.broadcast(totals)).select("word", *(
        F.log((F.col(f"n{i}") + SMOOTHING) / (F.col(f"t{i}") + SMOOTHING * F.col("distinct"))).alias(f"w{i}")
        for i in range(len(domains))))


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], doc_id: str = "doc_id",
                      text: str = "text", label: str = "domain") -> DataFrame:
    """(doc_id, n_tokens, p0, p1, ...): words of each document and its probability of each domain.

    Rows with the same id are one document. A text without known words has the
    domains' shares of the labelled texts; without labelled texts all are alike.
    """
    k = range(len(domains))
    share = {r[0]: r[1] for r in labelled.where(F.col(label).isin(domains)).groupBy(label).count().collect()}
    prior = [float(np.log((share.get(d, 0) + 1) / (sum(share.values()) + len(domains)))) for d in domains]
    weights = stored(word_weights(labelled, domains, text, label), "domain-words")
    if weights.count() <= WORDS_SENT:
        weights = F.broadcast(weights)
    sums = docs.select(F.col(doc_id).alias("doc_id"), F.explode(_words(text)).alias("word")) \
        .join(weights, "word", "left").groupBy("doc_id") \
        .agg(F.count(F.when(F.col("word") != "", 1)).alias("n_tokens"),
             *(F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"s{i}") for i in k))
    score = [F.col(f"s{i}") + prior[i] for i in k]
    top = F.greatest(*score) if len(domains) > 1 else score[0]
    odds = sums.select("doc_id", "n_tokens", *(F.exp(s - top).alias(f"o{i}") for i, s in enumerate(score)))
    total = sum(F.col(f"o{i}") for i in k)
    return odds.select("doc_id", "n_tokens", *((F.col(f"o{i}") / total).alias(f"p{i}") for i in k))


def fit_rates(posteriors: DataFrame, targets: list[float], total_tokens: float | None = None) -> DataFrame:
    """`posteriors`, a stored table, with rate: how often to take each document on average, 1 before fitting.

    `targets` are the domains' shares of `total_tokens`, by default all tokens. A
    domain that no document can belong to stays short of its target; if targets are
    missed after STEPS steps, a warning says by how much.
    """
    k = range(len(targets))
    product = {(i, j): F.sum(F.col("n_tokens") * F.col(f"p{i}") * F.col(f"p{j}")) for i in k for j in k if i <= j}
    first = posteriors.agg(F.sum("n_tokens"), *product.values()).first()
    tokens = float(first[0] or 0)
    wanted = np.array(targets, float) / sum(targets) * (tokens if total_tokens is None else total_tokens)
    scale = np.zeros((len(targets), len(targets)))
    for (i, j), value in zip(product, first[1:]):
        scale[i, j] = scale[j, i] = value or 0
    # The gradient in the metric of this matrix has steps of exactly the right length.
    inverse = np.linalg.pinv(scale, rcond=1e-9)
    rows, rate = posteriors.withColumn("rate", F.lit(1.0)), F.col("rate")
    for step in range(STEPS if tokens else 0):
        expected = rows.agg(*(F.sum(rate * F.col("n_tokens") * F.col(f"p{i}")) for i in k)).first()
        missing = wanted - np.array(expected, float)
        if np.abs(missing).max() <= TOLERANCE * wanted.sum():
            break
        change = inverse @ missing
        rate = F.greatest(F.lit(0.0), rate + sum(F.col(f"p{i}") * float(change[i]) for i in k))
        if step % STORED_EVERY == STORED_EVERY - 1:
            rows, rate = stored(rows.withColumn("rate", rate), "mixing-rates"), F.col("rate")
    else:
        if tokens:
            _LOG.warning("Rates miss their targets by up to %.2g of all tokens", np.abs(missing).max() / wanted.sum())
    return rows.withColumn("rate", rate)


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], **columns) -> DataFrame:
    """For each document id: n_tokens, membership (a map of domain to probability) and rate.

    `labelled` has texts with their domains; `targets` maps domains to their wanted
    shares of tokens. Labels of other domains are left out.
    """
    domains = sorted(targets)
    posteriors = stored(domain_posteriors(docs, labelled, domains, **columns), "domain-posteriors")
    rates = fit_rates(posteriors, [targets[d] for d in domains])
    pairs = [x for i, d in enumerate(domains) for x in (F.lit(d), F.col(f"p{i}"))]
    return rates.select("doc_id", "n_tokens", F.create_map(*pairs).alias("membership"), "rate")
