"""Labelled texts for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the checksum of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def bounded_labels(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, label) of about `max_rows` documents at most, chosen by a hash of their ids.

    Rows without an id or label are left out; of contradicting labels the highest counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, label) of the labelled documents; `labels` comes from `bounded_labels`, so it is broadcast."""
    return docs.join(F.broadcast(labels), "doc_id").select("text", "label")
