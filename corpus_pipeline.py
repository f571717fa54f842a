"""Prepares a document table for training a language model, in five stages.

Each stage is a function of (spark, docs, folder) that returns what is left of the
documents; the folder holds the tables `benchmark` and `labels`. Its result is
written as a table, which the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, jobs, mixing, near_duplicates, quality_rules, secret_scan
from starmart.llm.storage import stored
from starmart.session import new_run_folder


#: A document that shares so many consecutive words with a benchmark item is left out.
WINDOW_WORDS = 10


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out texts that are very short or repeat themselves."""
    return quality_rules.drop_low_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document of least id of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold WINDOW_WORDS consecutive words of a benchmark item.

    Shorter items may be common phrases, so they are only cut out of the texts.
    """
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    n_words = decontamination.count_words(F.col("text"))
    docs = decontamination.remove_contaminated(docs, benchmark.where(n_words >= WINDOW_WORDS), length=WINDOW_WORDS)
    short = benchmark.where((n_words > 0) & (n_words < WINDOW_WORDS))
    if short.isEmpty():
        return docs
    cut = decontamination.remove_contaminated(docs, short, whole_documents=False, length=WINDOW_WORDS)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts, and counts the characters anew."""
    clean = secret_scan.redact_secrets(docs, new_run_folder(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def add_sampling_rates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds rate: how often to take each document, on average, for the wanted mix of languages."""
    labelled = jobs.language_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rates = mixing.mixing_rates(docs, labelled, jobs.LANGUAGE_MIX).select(F.col("doc_id").alias("_id"), "rate")
    return docs.drop("rate").join(rates, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", redact_secrets),
    ("mixing", add_sampling_rates),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents` of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
