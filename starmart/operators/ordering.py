"""Positions in a global order without funnelling rows through one task.

A plain ``row_number()`` over an unpartitioned window sorts every row in a
single task. Here the order's leading numeric column is cut into value
ranges ("order buckets") at approximate quantiles. Because the buckets follow
the order, a row's global position is

    rows in all earlier buckets + its position inside its own bucket.

The first term comes from a tiny per-bucket aggregate (one row per bucket, so
its size is bounded by the bucket count and it is safe to broadcast); the second
from a window partitioned by bucket, which Spark spreads over the cluster. The
quantiles only balance the work: any monotone bucketing gives the same result,
so the output does not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shuffle_partitions

BUCKET = "_order_bucket"
_BUCKET_INPUT = "_order_bucket_input"
# Upper bound on order buckets; it also bounds the broadcast offsets table.
MAX_BUCKETS = 4096


def _bucket_count(df: DataFrame, requested: int | None) -> int:
    if requested is not None:
        return max(1, min(MAX_BUCKETS, requested))
    return max(1, min(MAX_BUCKETS, 4 * shuffle_partitions(df.sparkSession)))


def with_order_bucket(
    df: DataFrame, bucket_on: Column, buckets: int | None = None
) -> DataFrame:
    """Add ``_order_bucket``: a value range of the numeric ``bucket_on``.

    Buckets grow with the value; NULL values take the last bucket, after all
    others. ``bucket_on`` must be numeric.
    """
    n = _bucket_count(df, buckets)
    staged = df.withColumn(_BUCKET_INPUT, bucket_on.cast("double"))
    splits: list[float] = []
    if n > 1:
        probs = [i / n for i in range(1, n)]
        bounds = staged.approxQuantile(_BUCKET_INPUT, probs, 1.0 / (4 * n))
        splits = sorted({float(b) for b in bounds if b is not None and b == b})
    if not splits:
        # Empty or single-valued input: one bucket for values, one for NULLs.
        return staged.withColumn(
            BUCKET, F.when(F.col(_BUCKET_INPUT).isNull(), 1).otherwise(0).cast("int")
        ).drop(_BUCKET_INPUT)
    full_splits = [float("-inf")] + splits + [float("inf")]
    null_bucket = float(len(full_splits) - 1)
    bucketizer = Bucketizer(
        splits=full_splits, inputCol="_order_bucket_value", outputCol=BUCKET, handleInvalid="keep"
    )
    prepared = staged.withColumn(
        "_order_bucket_value", F.coalesce(F.col(_BUCKET_INPUT), F.lit(0.0))
    )
    bucketed = bucketizer.transform(prepared)
    return bucketed.withColumn(
        BUCKET,
        F.when(F.col(_BUCKET_INPUT).isNull(), F.lit(null_bucket))
        .otherwise(F.col(BUCKET))
        .cast("int"),
    ).drop(_BUCKET_INPUT, "_order_bucket_value")


def _sort_exprs(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def _bucket_offsets(bucketed: DataFrame, value: Column, name: str) -> DataFrame:
    """Per bucket, the total of ``value`` over all earlier buckets (bounded size)."""
    per_bucket = bucketed.groupBy(BUCKET).agg(F.sum(value).alias("_bucket_total"))
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        BUCKET, F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)).alias(name)
    )


def add_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 0,
    bucket_on: Column | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Number rows ``start+1 .. start+n`` in the total order ``order_by``.

    ``order_by`` entries are column names (ascending, NULLs last) or sort
    expressions. ``bucket_on`` is a numeric expression that never decreases
    along the order; by default the first ``order_by`` column. Rows equal in
    every ordering column are interchangeable.
    """
    if bucket_on is None:
        first = order_by[0]
        if not isinstance(first, str):
            raise ValueError("bucket_on is required when the first sort key is an expression")
        bucket_on = F.col(first)
    bucketed = with_order_bucket(df, bucket_on, buckets)
    offsets = _bucket_offsets(bucketed, F.lit(1), "_bucket_offset")
    within = Window.partitionBy(BUCKET).orderBy(*_sort_exprs(order_by))
    return (
        bucketed.join(F.broadcast(offsets), BUCKET)
        .withColumn(
            name,
            (F.lit(start) + F.col("_bucket_offset") + F.row_number().over(within)).cast("long"),
        )
        .drop(BUCKET, "_bucket_offset")
    )


def add_rank(
    df: DataFrame,
    value: str,
    name: str,
    descending: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Competition rank: 1 + rows whose ``value`` comes strictly earlier.

    Ascending puts smaller values first; ``descending=True`` larger ones.
    NULL values rank after all others. Rows are counted per value before anything is
    sorted, so a value that many rows share does not meet in one task.
    """
    v = F.col(value)
    per_value = df.groupBy(v.alias("_value")).agg(F.count("*").alias("_rows"))
    sort = F.desc_nulls_last("_value") if descending else F.asc_nulls_last("_value")
    bucket_on = -F.col("_value") if descending else F.col("_value")
    up_to = add_running_sum(per_value, [sort], "_rows", "_up_to", bucket_on, buckets)
    ranks = up_to.select("_value", (F.col("_up_to") - F.col("_rows") + 1).cast("long").alias(name))
    return df.join(ranks, v.eqNullSafe(F.col("_value"))).drop("_value")


def add_running_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value: str,
    name: str,
    bucket_on: Column | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Running total of ``value`` through each row, in the total order ``order_by``."""
    if bucket_on is None:
        first = order_by[0]
        if not isinstance(first, str):
            raise ValueError("bucket_on is required when the first sort key is an expression")
        bucket_on = F.col(first)
    bucketed = with_order_bucket(df, bucket_on, buckets)
    offsets = _bucket_offsets(bucketed, F.coalesce(F.col(value), F.lit(0)), "_bucket_offset")
    within = (
        Window.partitionBy(BUCKET)
        .orderBy(*_sort_exprs(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(F.broadcast(offsets), BUCKET)
        .withColumn(
            name,
            F.col("_bucket_offset") + F.sum(F.coalesce(F.col(value), F.lit(0))).over(within),
        )
        .drop(BUCKET, "_bucket_offset")
    )


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    natural_key: str,
    start: int = 0,
    other_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Dense integer keys ``start+1..start+n`` in natural-key order, then by the
    other columns in schema order (NULLs last, text by code points).

    The same input always gets the same keys, however it is partitioned.
    The key becomes the first column.
    """
    others = list(other_columns) if other_columns is not None else [
        c for c in df.columns if c != natural_key
    ]
    numbered = add_row_number(df, [natural_key, *others], key, start=start)
    return numbered.select(key, *[c for c in df.columns])
