"""Type 1 (overwrite-in-place) dimension upsert with stable surrogate keys.

Rules:
    * key in target and source: the target row takes every source attribute,
      NULLs included, and keeps its surrogate key;
    * several source rows matching one target row: the upsert fails and the
      target is unchanged;
    * key only in the source: inserted with a new key above the current maximum
      (every repeat of a new key is inserted);
    * key only in the target: kept unchanged; nothing is ever deleted;
    * NULL natural key: never matches, so it is inserted on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ordering import assign_surrogate_keys


class UpsertConflict(RuntimeError):
    """Several source rows match one existing dimension row."""


def conflicting_keys(target: DataFrame, source: DataFrame, natural_key: str) -> DataFrame:
    """Natural keys that occur more than once in the source and exist in the target."""
    repeated = (
        source.filter(F.col(natural_key).isNotNull())
        .groupBy(natural_key)
        .count()
        .filter(F.col("count") > 1)
        .select(natural_key)
    )
    return repeated.join(target.select(natural_key), natural_key, "left_semi")


def max_key(target: DataFrame, surrogate_key: str) -> int:
    value = target.agg(F.max(surrogate_key)).first()[0]
    return int(value) if value is not None else 0


def upsert_scd1(
    target: DataFrame | None,
    source: DataFrame,
    natural_key: str,
    surrogate_key: str,
    attributes: Sequence[str] | None = None,
) -> DataFrame:
    """The dimension after a Type 1 upsert of ``source`` into ``target``.

    ``source`` holds the natural key and the attributes (in output order);
    ``target`` the surrogate key, the natural key and the same attributes, or
    None for an empty dimension. Raises :class:`UpsertConflict` on several
    matches, before anything is built.
    """
    attrs = list(attributes) if attributes is not None else [
        c for c in source.columns if c != natural_key
    ]
    columns = [surrogate_key, natural_key, *attrs]
    source = source.select(natural_key, *attrs)
    if target is None:
        return assign_surrogate_keys(source, surrogate_key, natural_key).select(*columns)

    target = target.select(*columns)
    if conflicting_keys(target, source, natural_key).limit(1).count() > 0:
        raise UpsertConflict(
            f"several source rows match one existing row on {natural_key}; nothing changed"
        )
    start = max_key(target, surrogate_key)

    # Existing rows: updated from their single matching source row, or kept.
    src = source.select(
        F.col(natural_key).alias("_nk"), F.lit(True).alias("_matched"),
        *[F.col(a).alias(f"_src_{a}") for a in attrs],
    )
    joined = target.join(src, target[natural_key] == src["_nk"], "left")
    existing = joined.select(
        surrogate_key,
        natural_key,
        *[
            F.when(F.col("_matched").isNotNull(), F.col(f"_src_{a}")).otherwise(F.col(a)).alias(a)
            for a in attrs
        ],
    )
    # New rows: source keys with no target row (NULL keys never match).
    new = source.join(target.select(natural_key), natural_key, "left_anti")
    inserted = assign_surrogate_keys(new, surrogate_key, natural_key, start=start)
    return existing.unionByName(inserted.select(*columns))


def upsert_changes(
    target: DataFrame, source: DataFrame, natural_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Counts of what an upsert would do: inserted, updated, unchanged, untouched.

    ``updated`` and ``unchanged`` count matched target rows whose attributes
    differ or not (NULL equal to NULL); ``inserted`` counts source rows with no
    target match, repeats included; ``untouched`` counts target rows without a
    source row.
    """
    src = source.select(
        F.col(natural_key).alias("_nk"),
        F.struct(*[F.col(a) for a in attributes]).alias("_src"),
        F.lit(True).alias("_in_source"),
    )
    tgt = target.select(
        F.col(natural_key).alias("_tk"),
        F.struct(*[F.col(a) for a in attributes]).alias("_tgt"),
        F.lit(True).alias("_in_target"),
    )
    both = tgt.join(src, tgt["_tk"] == src["_nk"], "full_outer")
    matched = F.col("_in_target").isNotNull() & F.col("_in_source").isNotNull()
    return both.agg(
        F.count_if(F.col("_in_target").isNull()).alias("inserted"),
        F.count_if(matched & ~F.col("_tgt").eqNullSafe(F.col("_src"))).alias("updated"),
        F.count_if(matched & F.col("_tgt").eqNullSafe(F.col("_src"))).alias("unchanged"),
        F.count_if(F.col("_in_source").isNull()).alias("untouched"),
    )
