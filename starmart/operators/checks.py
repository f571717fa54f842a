"""Integrity checks that return their violations as DataFrames.

Primary keys, foreign keys and column widths are not enforced by Parquet, so
each is a query. Every check aggregates before it joins: a hot reference value
collapses to one row before any shuffle, so a skewed key costs no more than an
ordinary one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# ---------------------------------------------------------------- primary keys

def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values occurring more than once, plus one row for NULL keys.

    ``identical_rows`` is true when all rows sharing the value are equal in
    every column (NULLs equal). Computed with min and max of the whole row, which
    Spark aggregates partially on each partition.
    """
    whole = F.struct(*[F.col(c) for c in df.columns])
    grouped = df.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("occurrences"),
        F.min(whole).alias("_lo"),
        F.max(whole).alias("_hi"),
    )
    return grouped.filter(
        (F.col("occurrences") > 1) | F.col("key_value").isNull()
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col("key_value").cast("long").alias("key_value"),
        "occurrences",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical_rows"),
    )


def check_primary_keys(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Union of :func:`check_primary_key` over (table name, DataFrame, key) triples."""
    parts = [check_primary_key(df, key, name) for name, df, key in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- foreign keys

def check_foreign_key(
    child: DataFrame, child_name: str, column: str,
    parent: DataFrame, parent_name: str, parent_column: str,
) -> DataFrame:
    """Rows, NULL references and orphans of one relationship, as one row.

    The child is first counted per reference value, so the join meets one row
    per distinct value however skewed the references are.
    """
    per_value = child.groupBy(F.col(column).alias("_ref")).agg(F.count("*").alias("_n"))
    parents = parent.select(F.col(parent_column).alias("_ref")).filter(
        F.col("_ref").isNotNull()
    ).distinct().withColumn("_found", F.lit(True))
    joined = per_value.join(parents, "_ref", "left")
    orphan = F.col("_ref").isNotNull() & F.col("_found").isNull()
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("null_refs"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias(
            "orphan_rows"
        ),
        F.count_if(orphan).cast("long").alias("orphan_values"),
    ).select(
        F.lit(f"{child_name}.{column}").alias("child"),
        F.lit(f"{parent_name}.{parent_column}").alias("parent"),
        "child_rows", "null_refs", "orphan_rows", "orphan_values",
    )


def check_foreign_keys(
    relationships: Sequence[tuple[str, DataFrame, str, str, DataFrame, str]]
) -> DataFrame:
    """Union of :func:`check_foreign_key` over
    (child name, child, column, parent name, parent, parent column) tuples."""
    parts = [check_foreign_key(c, cn, col, p, pn, pc) for cn, c, col, pn, p, pc in relationships]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    return child.filter(F.col(column).isNotNull()).join(keys.distinct(), column, "left_anti")


# ---------------------------------------------------------------- widths

@dataclass(frozen=True)
class Limit:
    """A target column's capacity: a text length, or a numeric ceiling."""

    column: str
    value: Column
    max_chars: int | None = None
    below: float | None = None

    def exceeded(self) -> Column:
        """Whether a row's value does not fit; false for NULL."""
        fits = text_length(self.value) <= self.max_chars if self.max_chars is not None else self.value < F.lit(self.below)
        return F.coalesce(~fits, F.lit(False))


def text_length(c: Column) -> Column:
    """Length in code points with trailing spaces ignored."""
    return F.length(F.rtrim(c))


def check_column_limits(df: DataFrame, table_name: str, limits: Sequence[Limit]) -> DataFrame:
    """Per target column: values that would not fit, and the longest length seen.

    One aggregation pass over ``df``; only columns with violations are returned.
    """
    aggs = []
    for i, lim in enumerate(limits):
        if lim.max_chars is not None:
            bad = text_length(lim.value) > lim.max_chars
            aggs += [F.count_if(bad).alias(f"_v{i}"), F.max(text_length(lim.value)).alias(f"_m{i}")]
        else:
            bad = lim.value >= F.lit(lim.below)
            aggs += [F.count_if(bad).alias(f"_v{i}"), F.lit(None).cast("int").alias(f"_m{i}")]
    counted = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(lim.column).alias("column_name"),
            F.col(f"_v{i}").cast("long").alias("violations"),
            F.col(f"_m{i}").cast("int").alias("max_length"),
        )
        for i, lim in enumerate(limits)
    ])
    return (
        counted.select(F.explode(rows).alias("r"))
        .select(F.lit(table_name).alias("table_name"), "r.*")
        .filter(F.col("violations") > 0)
    )


# ---------------------------------------------------------------- versions

def duplicate_versions(df: DataFrame, key: str) -> DataFrame:
    """Keys with at least two rows that differ in some column (NULLs equal).

    ``versions`` is the number of distinct rows; ``changed_columns`` lists, in
    sorted order, the columns whose values differ among the key's rows.
    """
    others = [c for c in df.columns if c != key]
    # Distinct rows first: exact repeats collapse before the per-key grouping.
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count("*").cast("long").alias("versions"),
        *[F.count_distinct(F.struct(F.col(c))).alias(f"_d_{c}") for c in others],
    ).filter(F.col("versions") > 1)
    changed = F.array_sort(F.filter(
        F.array(*[F.when(F.col(f"_d_{c}") > 1, F.lit(c)) for c in others]),
        lambda x: x.isNotNull(),
    ))
    return per_key.select(
        F.col(key).cast("long").alias(key), "rows", "versions", changed.alias("changed_columns")
    )


# ---------------------------------------------------------------- profile

def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, distinct values and text lengths of every column.

    Each column is read by itself and reduced to its distinct values first, so no task
    holds the values of several columns.
    """
    profiles = [_profile_column(df, f.name, f.dataType.simpleString() == "string", table_name) for f in df.schema.fields]
    return reduce(DataFrame.unionByName, profiles)


def _profile_column(df: DataFrame, name: str, is_text: bool, table_name: str) -> DataFrame:
    value, times = F.col("_value"), F.col("_times")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, times)), F.lit(0)).cast("long")

    text_figures = {
        "blank_values": (rows_where(F.trim(value) == ""), "long"), "min_length": (F.min(F.length(value)), "int"),
        "max_length": (F.max(F.length(value)), "int"),
        "padded_values": (rows_where(value.startswith(" ") | value.endswith(" ")), "long")}
    return df.groupBy(F.col(name).alias("_value")).agg(F.count("*").alias("_times")).agg(
        rows_where(F.lit(True)).alias("rows"),
        rows_where(value.isNull()).alias("nulls"),
        F.count(value).alias("distinct_values"),
        *((figure if is_text else F.lit(None)).cast(kind).alias(label) for label, (figure, kind) in text_figures.items()),
    ).select(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), "*")
