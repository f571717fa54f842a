"""A quality score learnt from trusted good texts and unlabelled ones.

No bad examples are needed: the classifier minimises the non-negative unbiased
risk of positive-unlabelled learning. With logistic loss and a linear score g it is

    prior * mean(loss(g, good)) over trusted texts
    + max(0, mean(loss(g, bad)) over all texts - prior * mean(loss(g, bad)) over trusted texts)

where prior is the share of good texts, estimated from the scores themselves. All
texts take part in every step; Spark sums the derivatives, and only those sums,
whose size is that of the feature list squared, come to the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns, by_slice
from starmart.llm.storage import stored
from starmart.llm.textbytes import NOT_BLANK, Slice, Sums, byte_set, find_words, per_text, window_starts, word_hashes

_CLASSES = {
    "upper": byte_set((0x41, 0x5A)), "lower": byte_set((0x61, 0x7A)), "digit": byte_set((0x30, 0x39)),
    "stop": byte_set((0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F)),
    "symbol": byte_set((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x5B, 0x60), (0x7B, 0x7F)),
    "quote": byte_set((0x22, 0x22), (0x27, 0x29), (0x2D, 0x2D), (0x2F, 0x2F)),
    "exclaimed": byte_set((0x21, 0x21)), "line": byte_set((0x0A, 0x0A)), "other": byte_set((0x80, 0xFF)),
}
N_FEATURES = 2 * (len(_CLASSES) + 4) + 2
RIDGE = 1e-3
STEPS = 12
BINS = 200
_LOG = logging.getLogger(__name__)


def _features(part: Slice) -> list[list[np.ndarray]]:
    """Shares of character classes, of word shapes and of repetition, each with its square root, length and a constant."""
    words = find_words(part, NOT_BLANK)
    n_words, n_bytes = np.maximum(words.counts, 1), np.maximum(np.diff(part.offsets), 1)
    shares = [per_text(table[part.data], part.offsets) / n_bytes for table in _CLASSES.values()]
    lengths = words.ends - words.starts
    shares += [per_text(lengths == 1, words.bounds) / n_words, per_text(lengths > 15, words.bounds) / n_words]
    hashes = word_hashes(words, part.data)
    for size in (1, 3):
        at = window_starts(words.bounds, size)
        text = np.searchsorted(words.bounds, at, "right") - 1
        keys = np.unique((text.astype(np.uint64) << np.uint64(49)) | (Sums(hashes).windows(size)[at] >> np.uint64(15)))
        distinct = np.bincount((keys >> np.uint64(49)).astype(np.int64), minlength=len(part))
        shares.append(1 - distinct / np.maximum(words.counts - size + 1, 1))
    shares = np.clip(np.stack(shares, 1), 0, 1)
    columns = [shares, np.sqrt(shares), np.log10(n_words)[:, None], np.ones((len(part), 1))]
    return [list(np.concatenate(columns, 1))]


def text_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without the text, with an array column of features."""
    return add_columns(docs, "features array<double>",
                       lambda b: by_slice(b.column(text), _features, [pa.list_(pa.float64())]), drop=(text,))


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        g = np.clip((features - self.mean) / self.scale @ self.weights, -30, 30)
        return 1 / (1 + np.exp(-g))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("features")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, measure) -> np.ndarray:
    """The sum over all rows of the vectors that `measure` returns for (features, trusted)."""
    def run(batches):
        total = 0
        for batch in batches:
            total = total + measure(_matrix(batch), batch.column("trusted").to_numpy(zero_copy_only=False))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["i", "x"])

    sums = rows.select("features", "trusted").mapInArrow(run, "i long, x double").groupBy("i").agg(F.sum("x").alias("x"))
    return np.array([r.x for r in sums.orderBy("i").collect()])


def _fit(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, prior: float, n_all: float, n_trusted: float) -> Model:
    """Newton steps on the risk; a step that would make the bad part of the risk negative is halved."""
    d = len(mean)
    weights, step, best = np.zeros(d), np.zeros(d), None
    for _ in range(STEPS):
        tried = weights + step

        def measure(features, trusted, w=tried):
            x = (features - mean) / scale
            g = np.clip(x @ w, -30, 30)
            p = 1 / (1 + np.exp(-g))
            loss = np.logaddexp(0, g)
            slope = x.T @ p
            bend = (x * (p * (1 - p))[:, None]).T @ x
            return np.concatenate(([loss.sum(), loss[trusted].sum(), g[trusted].sum()], slope, x[trusted].sum(0), bend.ravel()))

        sums = _summed(rows, measure)
        bad = sums[0] / n_all - prior * sums[1] / n_trusted
        risk = sums[0] / n_all - prior * sums[2] / n_trusted + RIDGE / 2 * tried @ tried
        if best is not None and (bad < 0 or risk > best + 1e-9):
            step = step / 2
            continue
        improved = np.inf if best is None else best - risk
        weights, best = tried, risk
        if improved < 1e-6:
            break
        slope = sums[3:3 + d] / n_all - prior * sums[3 + d:3 + 2 * d] / n_trusted + RIDGE * weights
        step = -np.linalg.solve(sums[3 + 2 * d:].reshape(d, d) / n_all + RIDGE * np.eye(d), slope)
    else:
        _LOG.warning("Fitting ended after %d steps, before the risk had settled", STEPS)
    return Model(mean, scale, weights, prior)


def _estimated_prior(rows: DataFrame, model: Model, n_all: float, n_trusted: float) -> float:
    """The share of good texts: the least ratio of all to trusted texts above any score.

    Above a score that bad texts do not reach, all texts are good, and their share is
    the prior times that of the trusted ones.
    """
    def measure(features, trusted):
        bins = np.minimum((model.scores(features) * BINS).astype(int), BINS - 1)
        return np.concatenate([np.bincount(b, minlength=BINS) for b in (bins, bins[trusted])]).astype(float)

    counts = _summed(rows, measure)
    above_all, above_trusted = (np.cumsum(c[::-1]) for c in (counts[:BINS], counts[BINS:]))
    # Half of the trusted texts at least, and an allowance for chance.
    enough = above_trusted >= n_trusted / 2
    chance = 1 / np.sqrt(np.maximum(above_trusted, 1))
    ratios = (above_all / n_all) / (np.maximum(above_trusted, 1) / n_trusted) * (1 + chance)
    return float(np.clip(ratios[enough].min(), 0.01, 0.99))


def train(rows: DataFrame) -> Model:
    """Fits the classifier to stored rows of (features, trusted); all of them count as unlabelled texts.

    Without trusted texts, or with only one kind of text, all scores are near the prior.
    """
    sums = _summed(rows, lambda x, t: np.concatenate(([len(x), t.sum()], x.sum(0), (x * x).sum(0))))
    if not len(sums) or not sums[1]:
        return Model(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.5)
    n_all, n_trusted = sums[0], sums[1]
    mean, square = sums[2:].reshape(2, -1) / n_all
    scale = np.sqrt(np.maximum(square - mean * mean, 0))
    mean, scale = np.where(scale > 1e-9, mean, 0), np.where(scale > 1e-9, scale, 1)
    first = _fit(rows, mean, scale, 0.5, n_all, n_trusted)
    return _fit(rows, mean, scale, _estimated_prior(rows, first, n_all, n_trusted), n_all, n_trusted)


def score_quality(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without the text, with score: the probability that the text is good.

    `trusted` holds the ids of good texts. Null and empty texts are scored like any
    other. Repeated rows are scored alike; columns of `docs` named score, trusted or
    features are replaced.
    """
    known = trusted.select(F.col(doc_id).alias("_known")).where("_known is not null").distinct()
    features = text_features(docs.drop("trusted", "score"), text)
    rows = stored(features.join(known, F.col(doc_id) == F.col("_known"), "left")
                  .withColumn("trusted", F.col("_known").isNotNull()).drop("_known"), "quality-features")
    model = train(rows)
    return add_columns(rows, "score double", lambda b: [pa.array(model.scores(_matrix(b)))], drop=("features", "trusted"))
