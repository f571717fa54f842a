"""Market-basket pairs: products bought in the same order.

Products in too few baskets can be in no frequent pair, so they go first. Then the pairs
within each order are counted; no larger sets of products are built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.star import Star

MIN_BASKETS = 5


def basket_products(star: Star) -> DataFrame:
    """(sales_order_id, product_id) of the products in each order of the fact, once each."""
    lines = star.fact.join(star.dim_product.select("product_key", "product_id"), "product_key")
    return lines.select("sales_order_id", "product_id").distinct()


def product_pair_affinity(star: Star, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Pairs (product_a < product_b) in at least ``min_baskets`` baskets, with
    support, confidence of a -> b and lift."""
    bought = basket_products(star).checkpoint()
    n = bought.select("sales_order_id").distinct().count()
    products = bought.where("product_id is not null").groupBy("product_id").agg(F.count("*").alias("baskets")) \
        .where(F.col("baskets") >= min_baskets).checkpoint()
    frequent = bought.join(products.select("product_id"), "product_id")
    a, b = (frequent.select("sales_order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = a.join(b, "sales_order_id").where("product_a < product_b") \
        .groupBy("product_a", "product_b").agg(F.count("*").alias("together")).where(F.col("together") >= min_baskets)
    a, b = (products.select(F.col("product_id").alias(f"product_{x}"), F.col("baskets").alias(f"_n{x}")) for x in "ab")
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "together",
        (F.col("together") / F.lit(n)).alias("support"),
        (F.col("together") / F.col("_na")).alias("confidence_a_b"),
        (F.col("together") * F.lit(n) / (F.col("_na") * F.col("_nb"))).alias("lift"),
    )
