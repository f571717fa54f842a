"""Past names, prices and categories of products: one row per version, and what each version sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.dimensions import clean_products
from starmart.plans.star import order_day

#: A change of any of these opens a new version.
VERSIONED = ("product_name", "standard_cost", "list_price", "category_name", "sub_category_name")


def product_versions(products: DataFrame, deliveries: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """The versions of each product: its feed row first, then its deliveries by day.

    A version is valid from the day that opened it (NULL: always, for the feed row) until
    the day before the next one opens. A value that returns later opens a version again.
    """
    rows = products.withColumn("valid_from", F.lit(None).cast("date")).unionByName(
        deliveries.withColumnRenamed("delivered_on", "valid_from"))
    state = F.struct(*VERSIONED)
    in_time = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    opened = clean_products(rows, subcategories, categories, ("valid_from",)) \
        .select("product_id", "valid_from", state.alias("_state")) \
        .withColumn("_before", F.lag("_state").over(in_time)) \
        .where(F.col("_before").isNull() | ~F.col("_state").eqNullSafe(F.col("_before")))
    return opened.select(
        "product_id", F.row_number().over(in_time).alias("version_no"), "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), F.lead("_state").over(in_time).isNull().alias("is_current"), "_state.*")


def latest_products(products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each product as it was delivered last, or as in its feed row if it never was."""
    others = [c for c in products.columns if c != "product_id"]
    rows = products.withColumn("delivered_on", F.lit("0001-01-01").cast("date")).unionByName(deliveries)
    return rows.groupBy("product_id").agg(F.max_by(F.struct(*others), "delivered_on").alias("_last")).select("product_id", "_last.*") \
        .select(*products.columns)


def sales_by_version(versions: DataFrame, fact: DataFrame) -> DataFrame:
    """What each version sold while it was valid, against its own list price and cost.

    ``fact`` has ``product_id``. An order older than the first version counts there; one without a day counts nowhere.
    """
    # An order has one day, so orders that are told apart within each day are told apart over all days.
    # The rows of a product and day move once, and are summed and told apart where they then are.
    daily = fact.where(F.col("order_date_key").isNotNull()) \
        .select(F.col("product_id").alias("_product"), order_day().alias("_day"), "line_total", "order_qty", "sales_order_id") \
        .repartition("_product", "_day").groupBy("_product", "_day").agg(
        F.sum("line_total").alias("_revenue"), F.sum("order_qty").alias("_units"),
        F.count_distinct("sales_order_id").alias("_orders"))
    valid = (F.col("product_id") == F.col("_product")) \
        & ((F.col("version_no") == 1) | (F.col("_day") >= F.col("valid_from"))) \
        & (F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to")))
    of_version = ["product_id", "version_no", "valid_from", "valid_to", "product_name", "category_name", "list_price", "standard_cost"]
    sold = versions.join(daily, valid, "left").groupBy(*of_version).agg(
        *(F.coalesce(F.sum(f"_{name}"), F.lit(0)).cast(kind).alias(name)
          for name, kind in (("orders", "long"), ("units", "long"), ("revenue", "decimal(28,2)"))))
    def worth(price: str) -> Column:
        return F.coalesce(F.col(price) * F.col("units").cast("decimal(18,0)"), F.lit(0)).cast("decimal(38,4)")
    sold = sold.withColumns({"list_value": worth("list_price"), "cost": worth("standard_cost")})
    return sold.withColumn("price_realisation", F.when(
        F.col("list_value") != 0, F.col("revenue").cast("double") / F.col("list_value").cast("double")))


# DuckDB statement of the product versions over the feeds and deliveries registered as views.
PRODUCT_VERSIONS_SQL = """
WITH states AS (
  SELECT p.product_id, p.valid_from, p.name AS product_name, p.standard_cost, p.list_price,
         coalesce(trim(c.name, ' '), 'Uncategorized') AS category_name, coalesce(s.name, 'Uncategorized') AS sub_category_name
  FROM (SELECT product_id, CAST(NULL AS DATE) AS valid_from, name, standard_cost, list_price, product_subcategory_id FROM product
        UNION ALL
        SELECT product_id, delivered_on, name, standard_cost, list_price, product_subcategory_id FROM product_delivery) p
  LEFT JOIN product_subcategory s USING (product_subcategory_id)
  LEFT JOIN product_category c USING (product_category_id)
),
compared AS (
  SELECT *, row_number() OVER w AS nth,
         product_name IS DISTINCT FROM lag(product_name) OVER w OR standard_cost IS DISTINCT FROM lag(standard_cost) OVER w
         OR list_price IS DISTINCT FROM lag(list_price) OVER w OR category_name IS DISTINCT FROM lag(category_name) OVER w
         OR sub_category_name IS DISTINCT FROM lag(sub_category_name) OVER w AS changed
  FROM states WINDOW w AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version_no, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(product_id) OVER w IS NULL AS is_current, product_name, standard_cost, list_price, category_name, sub_category_name
FROM compared WHERE nth = 1 OR changed WINDOW w AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
"""
