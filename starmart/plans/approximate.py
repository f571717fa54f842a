"""Dashboard figures computed with sketches or samples where exact answers cost
a full shuffle of raw values, with exact fallbacks where the figure is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import line_amount_2dp

# HyperLogLog++ relative standard deviation: 1%, so the 5% bound is five sigmas.
DISTINCT_RSD = 0.01
# Months whose estimate is below this are recounted exactly (exact below 1,000
# is required; the margin covers the estimate's error).
EXACT_BELOW = 1_200
QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(headers: DataFrame) -> DataFrame:
    """Distinct ordering customers per month: a sketch, exact for small months."""
    h = headers.select(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "customer_id"
    )
    estimate = h.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("_estimate")
    )
    # At most one row per calendar month, so the broadcast is bounded.
    small = estimate.filter(F.col("_estimate") < EXACT_BELOW).select("year", "month")
    exact = h.join(F.broadcast(small), ["year", "month"], "left_semi").groupBy(
        "year", "month"
    ).agg(F.count_distinct("customer_id").alias("_exact"))
    return estimate.join(exact, ["year", "month"], "left").select(
        "year", "month",
        F.coalesce(F.col("_exact"), F.col("_estimate")).cast("long").alias("customers"),
    )


def approx_order_value_quantiles(headers: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order subtotal per year."""
    orders = headers.dropDuplicates(["sales_order_id"]).select(
        F.year("order_date").alias("year"), "sub_total"
    )
    per_year = orders.groupBy("year").agg(
        F.percentile_approx("sub_total", list(QUANTILES), QUANTILE_ACCURACY).alias("_values")
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return per_year.select(
        "year", F.explode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("v"))).alias("z")
    ).select("year", F.col("z.q").alias("q"), F.col("z.v").cast("decimal(19,4)").alias("value_q"))


def heavy_hitter_products(details: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines.

    Counted with a grouped count, which Spark combines on each partition before
    the shuffle, so a product on a third of all lines costs one row per
    partition; the counts are exact, which is within any approximation bound.
    """
    counts = details.groupBy("product_id").agg(F.count("*").alias("lines"))
    total = details.agg(F.count("*")).scalar()
    return counts.filter(F.col("lines") >= F.lit(min_share) * total).select(
        "product_id", "lines", (F.col("lines") / total).alias("share")
    )


def approx_revenue_by_territory_sample(
    details: DataFrame, headers: DataFrame, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """Revenue per order territory estimated from a Bernoulli sample of lines.

    Each sampled line stands for 1/fraction lines (Horvitz-Thompson); the
    standard error follows from the same design. Sampling happens before the
    join, so only the sample is shuffled.
    """
    sample = details.sample(withReplacement=False, fraction=fraction, seed=seed).select(
        "sales_order_id",
        line_amount_2dp("unit_price", "unit_price_discount", "order_qty").alias("_amount"),
    )
    orders = headers.select("sales_order_id", "territory_id").distinct()
    joined = sample.join(orders, "sales_order_id")
    amount = F.coalesce(F.col("_amount"), F.lit(0)).cast("double")
    return joined.groupBy("territory_id").agg(
        F.count("*").alias("sampled_lines"),
        (F.sum(amount) / fraction).alias("estimated_revenue"),
        F.sqrt(F.sum(amount * amount) * (1 - fraction) / (fraction * fraction)).alias(
            "standard_error"
        ),
        (F.count("*") / fraction).alias("estimated_lines"),
    )
