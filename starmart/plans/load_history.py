"""What each load did: rejected lines by month, and the snapshots of the dimensions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.upsert import upsert_changes, upsert_scd1
from starmart.plans.facts import judged_order_lines
from starmart.plans.warehouse import Warehouse


def _month(timestamp: str) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def store_monthly_rejections(wh: Warehouse, feeds: dict[str, DataFrame]) -> DataFrame:
    """Stores the lines that monthly fact loads reject, one partition for each month of modified date.

    A line whose id was loaded in an earlier month is skipped, so it is not among them.
    Since only the first month of each id matters, all months are judged in one pass.
    """
    details = feeds["order_detail"].withColumn("load_month", _month("modified_date"))
    judged = judged_order_lines(details, feeds["order_header"], feeds["product"], feeds["individual_customer"],
                                carry=("load_month",))
    loaded = judged.where("reason is null and sales_order_detail_id is not null") \
        .groupBy("sales_order_detail_id").agg(F.min("load_month").alias("first_month"))
    order_months = feeds["order_header"].groupBy("sales_order_id").agg(F.min(_month("order_date")).alias("order_month"))
    rejected = judged.where("reason is not null").join(loaded, "sales_order_detail_id", "left") \
        .where("first_month is null or first_month >= load_month").drop("first_month") \
        .join(order_months, "sales_order_id", "left")
    path = f"{wh.root}/rejected_lines_by_month"
    rejected.write.partitionBy("load_month").parquet(path)
    return wh.spark.read.schema(rejected.schema).parquet(path)


def rejections_report(rejected: DataFrame) -> DataFrame:
    """Rejected lines and their orders by load month, reason and month of the order."""
    return rejected.groupBy("load_month", "reason", "order_month").agg(
        F.count("*").alias("rejected_lines"), F.count_distinct("sales_order_id").alias("rejected_orders"))


CHANGES_SCHEMA = ("dimension string, snapshot_no int, delivered_on date, row_count bigint, "
                  "inserted bigint, updated bigint, unchanged bigint, untouched bigint")


def _publish(wh: Warehouse, name: str, dimension: DataFrame, number: int, day: object, changes: tuple | None) -> None:
    rows = wh.publish_dimension(name, dimension)
    row = (name, number, day, rows, *(changes or (rows, 0, 0, 0)))
    wh.spark.createDataFrame([row], CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{wh.root}/dimension_changes")


def publish_first(wh: Warehouse, name: str, dimension: DataFrame) -> None:
    """Publishes the first snapshot of a dimension, where every row is new."""
    _publish(wh, name, dimension, 1, None, None)


def upsert_deliveries(wh: Warehouse, name: str, deliveries: DataFrame, natural_key: str, surrogate_key: str,
                      clean: Callable[[DataFrame], DataFrame]) -> None:
    """Upserts a feed's deliveries into its dimension, oldest first, with one snapshot for each day."""
    days = [r.delivered_on for r in deliveries.select("delivered_on").distinct().orderBy("delivered_on").collect()]
    for number, day in enumerate(days, start=2):
        current = wh.dimension(name)
        source = clean(deliveries.where(F.col("delivered_on") == F.lit(day)))
        attributes = [c for c in current.columns if c not in (natural_key, surrogate_key)]
        changes = tuple(upsert_changes(current, source, natural_key, attributes).first())
        updated = upsert_scd1(current, source, natural_key, surrogate_key, attributes)
        _publish(wh, name, updated.select(*current.columns), number, day, changes)


def snapshot_history(wh: Warehouse) -> DataFrame:
    """Every snapshot published through this module, with its rows and what the upsert did."""
    return wh.spark.read.schema(CHANGES_SCHEMA).parquet(f"{wh.root}/dimension_changes")


# DuckDB statement of the report of monthly rejections, over the feeds registered as views.
MONTHLY_REJECTIONS_SQL = """
WITH headers AS (
  SELECT sales_order_id, max(customer_id) AS customer_id, min(order_date) AS order_date
  FROM order_header GROUP BY sales_order_id
),
judged AS (
  SELECT d.sales_order_detail_id, d.sales_order_id,
         CAST(date_trunc('month', d.modified_date) AS DATE) AS load_month,
         CAST(date_trunc('month', h.order_date) AS DATE) AS order_month,
         CASE WHEN h.sales_order_id IS NULL THEN 'no_header'
              WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = d.product_id) THEN 'no_product'
              WHEN NOT EXISTS (SELECT 1 FROM individual_customer c WHERE c.customer_id = h.customer_id)
                   THEN 'no_customer' END AS reason
  FROM order_detail d LEFT JOIN headers h ON h.sales_order_id = d.sales_order_id
),
loaded AS (
  SELECT sales_order_detail_id, min(load_month) AS first_month
  FROM judged WHERE reason IS NULL GROUP BY sales_order_detail_id
)
SELECT j.load_month, j.reason, j.order_month, count(*) AS rejected_lines,
       count(DISTINCT j.sales_order_id) AS rejected_orders
FROM judged j LEFT JOIN loaded l ON l.sales_order_detail_id = j.sales_order_detail_id
WHERE j.reason IS NOT NULL AND (l.first_month IS NULL OR l.first_month >= j.load_month)
GROUP BY ALL
"""
