"""A linear classifier of toxic texts over their character n-grams.

The value of an n-gram is its naive Bayes log-count ratio: how much more often
toxic texts hold it than others do. A logistic regression weighs these values. The
n-grams that tell the classes apart best have weights of their own; all others share
one weight with those that are about as telling, so that rare toxic words count too.
Whole texts are read, in training and scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns, by_slice
from starmart.llm.textbytes import Slice, byte_sums, lower, slices

LENGTHS = (4, 5, 6)
#: N-grams are told apart by this many bits of their hashes.
BUCKET_BITS = 20
#: N-grams with a weight of their own.
FEATURES = 1000
#: The others share weights by how many standard errors the classes lie apart, between these bounds.
SHARED_BOUNDS = (1.0, 2.0, 3.0, 4.0)
#: Labelled texts that the classifier is fitted on, at most.
MAX_LABELLED = 20_000
SMOOTHING = 1.0
RIDGE = 1e-3


@dataclass
class Model:
    """The weight of each n-gram bucket, 0 for n-grams that no labelled text holds."""

    weights: np.ndarray
    bias: float


def _grams(part: Slice, wanted: np.ndarray | None = None) -> np.ndarray:
    """Distinct (text << BUCKET_BITS | n-gram bucket) of a slice, sorted; only the wanted buckets, if given."""
    data = lower(part.data)
    sums, starts_character = byte_sums(data), (data & 0xC0) != 0x80
    left = np.repeat(part.offsets[1:], np.diff(part.offsets)) - np.arange(len(data))
    text = np.repeat(np.arange(len(part)), np.diff(part.offsets))
    found = []
    for length in LENGTHS:
        buckets = (sums.windows(length) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        inside = starts_character[:len(buckets)] & (left[:len(buckets)] >= length)
        if wanted is not None:
            inside &= wanted[buckets]
        at = np.flatnonzero(inside)
        found.append(text[at] << BUCKET_BITS | buckets[at])
    grams = np.sort(np.concatenate(found))  # far faster than np.unique for so many numbers
    return grams[np.diff(grams, prepend=-1) != 0]


def _count(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts by (half, label), and those that hold each n-gram bucket by (half, label, bucket)."""
    def run(batches):
        totals = np.zeros((4, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            kind = batch.column("kind").to_numpy()
            for part in slices(batch.column("text")):
                grams = _grams(part)
                each = kind[part.first_row + (grams >> BUCKET_BITS)]
                for k in range(4):
                    totals[k] += np.bincount(grams[each == k] & ((1 << BUCKET_BITS) - 1), minlength=totals.shape[1])
        seen = np.flatnonzero(totals.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(t[seen]) for t in totals)], names=["bucket", *names])

    names = [f"n{k}" for k in range(4)]
    kinds = labelled.select("text", (F.col("half") * 2 + F.col("label")).alias("kind"))
    rows = kinds.mapInArrow(run, "bucket long, n0 long, n1 long, n2 long, n3 long") \
        .groupBy("bucket").agg(*(F.sum(n).cast("int").alias(n) for n in names)).toArrow()
    counts = np.zeros((4, 1 << BUCKET_BITS), np.int32)
    counts[:, rows["bucket"].to_numpy()] = [rows[n].to_numpy() for n in names]
    texts = {r.kind: r.n for r in kinds.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    return np.array([texts.get(k, 0) for k in range(4)]).reshape(2, 2), counts.reshape(2, 2, -1)


def _compare(texts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each n-gram bucket, its log-count ratio, 0 if unseen, and how many standard errors the classes lie apart."""
    other, toxic = np.maximum(texts, 1)
    pooled = counts.sum(0) / (other + toxic)
    # Each class is smoothed towards the share of all texts.
    shares = [(counts[i] + SMOOTHING * pooled) / (n + SMOOTHING) for i, n in enumerate((other, toxic))]
    seen = pooled > 0
    ratio = np.log(shares[1], where=seen, out=np.zeros(len(seen))) - np.log(shares[0], where=seen, out=np.zeros(len(seen)))
    error = np.sqrt(pooled * (1 - pooled) * (1 / other + 1 / toxic) + 1e-12)
    return ratio.astype(np.float32), np.abs(shares[1] - shares[0]) / error


def _regression(x: np.ndarray, y: np.ndarray, ridge: float, steps: int = 300) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; the last weight is the bias, without penalty."""
    scale = np.full(x.shape[1], ridge, np.float32)
    scale[-1] = 0
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature
        v = x.T @ (x @ (v / np.linalg.norm(v)))
    rate = 1 / (np.linalg.norm(v) / len(x) / 4 + ridge)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - rate * (x.T @ (p - y) / len(x) + scale * ahead)
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


def train(labelled: DataFrame, features: int = FEATURES) -> Model:
    """Fits the classifier to (text, label); label 1 is toxic.

    `labelled` must be of bounded size (see `labels.bounded_labels`): one bit for
    each row and feature comes to the driver. Without texts of both classes, every
    text gets the share of toxic ones, or 0.5 without any text.

    Shared weights are fitted on values that a text had no part in: those of its n-grams
    in the other half of the texts.
    """
    labelled = labelled.select("text", F.col("label").cast("int").alias("label"),
                               F.pmod(F.crc32(F.coalesce("text", F.lit("")).cast("binary")), F.lit(2)).cast("int").alias("half"))
    texts, counts = _count(labelled)
    n, toxic = int(texts.sum()), int(texts[:, 1].sum())
    if toxic in (0, n):
        odds = (toxic + 1) / (n + 2)
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(odds / (1 - odds))))
    ratio, distance = _compare(texts.sum(0), counts.sum(0))
    own = np.argsort(-distance, kind="stable")[:features]
    own = own[distance[own] > 0]
    slots = np.full(1 << BUCKET_BITS, -1, np.int16)
    slots[own] = np.arange(len(own))
    n_shared = len(SHARED_BOUNDS) + 1
    values, shared = [], []  # by half, from the other one
    for half in (1, 0):
        value, apart = _compare(texts[half], counts[half])
        values.append(np.where(slots < 0, value, 0))
        shared.append(np.digitize(apart, SHARED_BOUNDS).astype(np.int8))

    def describe(batches):
        for batch in batches:
            flags, sums = np.zeros((batch.num_rows, len(own)), bool), np.zeros((batch.num_rows, n_shared))
            halves = batch.column("half").to_numpy()
            for part in slices(batch.column("text")):
                grams = _grams(part)
                row, bucket = part.first_row + (grams >> BUCKET_BITS), grams & ((1 << BUCKET_BITS) - 1)
                at = slots[bucket] >= 0
                flags[row[at], slots[bucket[at]]] = True
                for half in (0, 1):
                    at = halves[row] == half
                    np.add.at(sums, (row[at], shared[half][bucket[at]]), values[half][bucket[at]])
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in np.packbits(flags, axis=1)], pa.binary()),
                                              pa.array(list(sums), pa.list_(pa.float64())), batch.column("label")],
                                             names=["bits", "sums", "label"])

    rows = labelled.mapInArrow(describe, "bits binary, sums array<double>, label int").toArrow()
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(len(rows), -1)
    sums = np.array(rows["sums"].to_pylist()).reshape(len(rows), n_shared)
    scale = sums.std(0) + 1e-6
    x = np.ones((len(rows), len(own) + n_shared + 1), np.float32)
    x[:, :len(own)] = np.unpackbits(bits, axis=1)[:, :len(own)] * ratio[own]
    x[:, len(own):-1] = sums / scale
    w = _regression(x, rows["label"].to_numpy().astype(np.float32), RIDGE)
    weights = (w[len(own):-1] / scale)[np.digitize(distance, SHARED_BOUNDS)]
    weights[own] = w[:len(own)]
    return Model((weights * ratio).astype(np.float32), float(w[-1]))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """`docs` with score, the probability that the text is toxic.

    A null or empty text has no n-grams and gets the score of the bias alone. A column
    of `docs` named score is replaced.
    """
    def measure(part: Slice) -> list[np.ndarray]:
        grams = _grams(part, model.weights != 0)
        sums = np.bincount(grams >> BUCKET_BITS, model.weights[grams & ((1 << BUCKET_BITS) - 1)], len(part))
        return [1 / (1 + np.exp(-np.clip(model.bias + sums, -500, 500)))]

    return add_columns(docs, "score double", lambda b: by_slice(b.column(text), measure, [pa.float64()]))
