"""Reports read straight from the operational feeds, before any warehouse load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import line_amount_2dp


def distinct_headers(headers: DataFrame) -> DataFrame:
    """Order headers with exact repeats taken once."""
    return headers.distinct()


def open_order_backlog(headers: DataFrame) -> DataFrame:
    """Unshipped orders per territory: count, value, overdue count and oldest date.

    ``as_of`` is the latest order date in the feed; an open order is overdue when
    its due date is before that day.
    """
    orders = distinct_headers(headers)
    as_of = F.to_date(orders.agg(F.max("order_date")).scalar())
    open_orders = orders.filter(F.col("ship_date").isNull())
    return open_orders.groupBy("territory_id").agg(
        F.count("*").alias("open_orders"),
        F.sum("sub_total").cast("decimal(29,4)").alias("open_value"),
        F.count_if(F.to_date("due_date") < as_of).alias("overdue_orders"),
        F.min(F.to_date("order_date")).alias("oldest_order_date"),
    )


def late_arriving_lines(details: DataFrame, headers: DataFrame) -> DataFrame:
    """How late order lines reach the feed after their order, per order month."""
    orders = distinct_headers(headers.select("sales_order_id", "order_date"))
    lines = details.select("sales_order_id", "modified_date").join(orders, "sales_order_id")
    delay = F.datediff(F.to_date("modified_date"), F.to_date("order_date"))
    agg = lines.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(delay > 30).alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
    return agg.withColumn("p_late", F.col("late_lines") / F.col("lines"))


def salesperson_territory_mismatch(headers: DataFrame, people: DataFrame) -> DataFrame:
    """Orders credited to a salesperson whose home territory differs from the order's."""
    orders = distinct_headers(headers).select(
        "sales_order_id", "sales_person_id", F.col("territory_id").alias("_order_territory")
    )
    home = (
        people.select(
            F.col("business_entity_id").alias("sales_person_id"),
            F.col("territory_id").alias("home_territory_id"),
        )
    )
    joined = orders.join(home, "sales_person_id")
    mismatch = (
        F.col("_order_territory").isNotNull() & F.col("home_territory_id").isNotNull()
        & (F.col("_order_territory") != F.col("home_territory_id"))
    )
    agg = joined.groupBy("sales_person_id", "home_territory_id").agg(
        F.count("*").alias("orders"), F.count_if(mismatch).alias("mismatched_orders")
    )
    return agg.withColumn("mismatch_share", F.col("mismatched_orders") / F.col("orders"))


def order_subtotal_mismatch(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Orders whose subtotal differs from the sum of recomputed line totals by more
    than 0.01, including orders with no lines."""
    orders = distinct_headers(headers).select("sales_order_id", "sub_total")
    sums = details.groupBy("sales_order_id").agg(
        F.sum(line_amount_2dp("unit_price", "unit_price_discount", "order_qty")).alias("_sum"),
        F.count("*").alias("_lines"),
    )
    joined = orders.join(sums, "sales_order_id", "left").select(
        "sales_order_id", "sub_total",
        F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(28,2)").alias("line_sum"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("lines"),
    )
    diff = (F.col("sub_total") - F.col("line_sum")).cast("decimal(30,4)")
    return joined.withColumn("difference", diff).filter(F.abs(F.col("difference")) > 0.01)


def price_anomaly_lines(details: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines at non-positive quantity, far above list price, or discounted
    beyond their price, with the first rule that applies."""
    prices = products.select("product_id", "list_price")
    joined = details.join(prices, "product_id")
    rule = (
        F.when(F.col("order_qty") <= 0, "non_positive_qty")
        .when(F.col("unit_price") > F.lit(1.5).cast("decimal(2,1)") * F.col("list_price"),
              "above_list")
        .when(F.col("unit_price_discount") > F.col("unit_price"), "discount_exceeds_price")
    )
    return joined.withColumn("rule", rule).filter(F.col("rule").isNotNull()).select(
        "sales_order_id", "sales_order_detail_id", "product_id", "order_qty", "unit_price",
        "list_price", "rule",
    )


# DuckDB statements of the reports above, over the feeds registered as views.

OPEN_ORDER_BACKLOG_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_header),
     a AS (SELECT max(CAST(order_date AS DATE)) AS as_of FROM o)
SELECT territory_id, count(*) AS open_orders,
       CAST(sum(sub_total) AS DECIMAL(29,4)) AS open_value,
       count(*) FILTER (WHERE CAST(due_date AS DATE) < a.as_of) AS overdue_orders,
       min(CAST(order_date AS DATE)) AS oldest_order_date
FROM o, a WHERE ship_date IS NULL GROUP BY territory_id
"""

LATE_ARRIVING_LINES_SQL = """
WITH h AS (SELECT DISTINCT sales_order_id, order_date FROM order_header),
     l AS (SELECT h.order_date,
                  date_diff('day', CAST(h.order_date AS DATE), CAST(d.modified_date AS DATE)) AS delay
           FROM order_detail d JOIN h USING (sales_order_id))
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS lines, count(*) FILTER (WHERE delay > 30) AS late_lines,
       CAST(max(delay) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE delay > 30) / count(*) AS p_late
FROM l GROUP BY ALL
"""

SALESPERSON_TERRITORY_MISMATCH_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_header)
SELECT o.sales_person_id, p.territory_id AS home_territory_id, count(*) AS orders,
       count(*) FILTER (WHERE o.territory_id IS NOT NULL AND p.territory_id IS NOT NULL
                        AND o.territory_id <> p.territory_id) AS mismatched_orders,
       count(*) FILTER (WHERE o.territory_id IS NOT NULL AND p.territory_id IS NOT NULL
                        AND o.territory_id <> p.territory_id) / count(*) AS mismatch_share
FROM o JOIN sales_person p ON o.sales_person_id = p.business_entity_id
GROUP BY ALL
"""

ORDER_SUBTOTAL_MISMATCH_SQL = """
WITH o AS (SELECT DISTINCT sales_order_id, sub_total FROM
             (SELECT DISTINCT * FROM order_header)),
     s AS (SELECT sales_order_id,
                  sum(CAST((unit_price - unit_price_discount) * order_qty AS DECIMAL(18,2))) AS s,
                  count(*) AS n
           FROM order_detail GROUP BY sales_order_id)
SELECT o.sales_order_id, o.sub_total,
       CAST(coalesce(s.s, 0) AS DECIMAL(28,2)) AS line_sum, coalesce(s.n, 0) AS lines,
       CAST(o.sub_total - coalesce(s.s, 0) AS DECIMAL(30,4)) AS difference
FROM o LEFT JOIN s USING (sales_order_id)
WHERE abs(o.sub_total - coalesce(s.s, 0)) > 0.01
"""

PRICE_ANOMALY_LINES_SQL = """
SELECT d.sales_order_id, d.sales_order_detail_id, d.product_id, d.order_qty, d.unit_price,
       p.list_price,
       CASE WHEN d.order_qty <= 0 THEN 'non_positive_qty'
            WHEN d.unit_price > 1.5 * p.list_price THEN 'above_list'
            WHEN d.unit_price_discount > d.unit_price THEN 'discount_exceeds_price' END AS rule
FROM order_detail d JOIN product p USING (product_id)
WHERE d.order_qty <= 0 OR d.unit_price > 1.5 * p.list_price
   OR d.unit_price_discount > d.unit_price
"""
