"""Published jobs over a corpus: functions of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination as DC
from starmart.llm import labels as LB
from starmart.llm import mixing as MX
from starmart.llm import near_duplicates as ND
from starmart.llm import quality_classifier as QC
from starmart.llm import quality_rules as QR
from starmart.llm import repeats as RP
from starmart.llm import secret_scan as SS
from starmart.llm import toxicity as TX
from starmart.llm import word_frequencies as WF
from starmart.llm import word_model as WM
from starmart.session import new_run_folder

#: Wanted shares of tokens by language.
LANGUAGE_MIX = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
#: Labelled texts that the language classifier learns from, at most.
MAX_LANGUAGE_LABELS = 20_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words stand in passages of benchmark items, and of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = DC.find_contamination(docs, _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, counts of words, symbols and repeated passages, and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return QR.judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                         "n_repeat_words", "longest_repeat", "base_failed", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the probability that it is toxic; a fifth of the labels is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = LB.fold(F.col("doc_id"), 5) == 0
    labels = LB.bounded_labels(_table(spark, folder, "labels").where(~held_out), "toxic", TX.MAX_LABELLED)
    model = TX.train(LB.labelled_texts(docs, labels))
    return TX.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the probability that it is good text; a fifth of the labels is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = LB.fold(F.col("doc_id"), 5) == 0
    trusted = _table(spark, folder, "labels").where(~held_out & (F.col("quality") == 1))
    return QC.score_quality(docs, trusted).select("doc_id", held_out.alias("held_out"), "score",
                                                  (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the places of secrets in it, and counts and a digest of those of the first three kinds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = SS.find_secrets(docs, new_run_folder(spark, "secret-ledger"))
    kinds = [rule.kind for rule in SS.RULES[:3]]
    counts = [F.size(F.filter("secrets", SS.is_kind(k))).cast("long").alias(f"n_{k}") for k in kinds]
    base = F.filter("secrets", SS.is_kind(*kinds))
    return found.select("doc_id", *counts, F.sha2(SS.as_text(base), 256).alias("base_sha256"),
                        SS.as_text(F.col("secrets")).alias("spans"))


def language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, domain) of documents that people have looked at: those with labels; the domain is the language."""
    checked = LB.bounded_labels(labels, "quality", MAX_LANGUAGE_LABELS).select("doc_id")
    return docs.join(F.broadcast(checked), "doc_id").select("text", F.col("lang").alias("domain"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its probable languages and the sampling rate that brings the corpus to LANGUAGE_MIX."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return MX.mixing_rates(docs, language_labels(docs, _table(spark, folder, "labels")), LANGUAGE_MIX)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its group of near copies, named by the least id."""
    return ND.near_duplicate_groups(_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the words left after removing passages of 50 words that start in an earlier document."""
    left = RP.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), RP.WORD_PASSAGES)
    return left.select("doc_id", F.col("n_items").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the bytes left after removing strings of 100 bytes that start earlier in the corpus."""
    left = RP.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), RP.BYTE_STRINGS)
    return left.select("doc_id", F.col("n_items").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its log10 probability by a language model and by word frequencies.

    Both learn from six sevenths of the documents. Documents without an id are learnt from, and scored as one.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(LB.fold(F.col("doc_id"), 7) == 2, F.lit(False))
    train = docs.where(~held_out)
    by_words = WM.score_by_words(docs, train).withColumnRenamed("doc_id", "_id")
    return WF.score_by_frequency(docs, train).join(by_words, F.col("doc_id").eqNullSafe(F.col("_id"))) \
        .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
