"""Customer analytics over the loaded star.

A fact row's customer is the customer_id of its customer-dimension row, and its
order day is the date of its order date key. Ranks and scores use the
value-range ranking operators, so no step sorts all customers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.cleansing import full_name
from starmart.functions.measures import revenue_sum
from starmart.operators.ordering import add_rank
from starmart.plans.facts import FIRST_LOAD_FACT_SQL
from starmart.plans.star import Star, order_day


def customer_lines(star: Star) -> DataFrame:
    """Fact rows with the customer's natural id and the order day."""
    return star.fact.join(
        star.dim_customer.select("customer_key", "customer_id"), "customer_key"
    ).withColumn("order_day", order_day("order_date_key"))


def customer_lifetime_value(star: Star) -> DataFrame:
    """Per customer: first and last order day, orders, units, revenue, order value."""
    agg = customer_lines(star).groupBy("customer_id").agg(
        F.min("order_day").alias("first_order_date"),
        F.max("order_day").alias("last_order_date"),
        F.count_distinct("sales_order_id").alias("orders"),
        F.sum("order_qty").cast("long").alias("units"),
        revenue_sum("line_total").alias("revenue"),
    )
    return agg.withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders"))


def rfm_segments(star: Star) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 per customer.

    ``as_of`` is the day after the last order day. A score is 1 + floor(5 x the
    share of customers that come strictly before in that measure's order).
    """
    lines = customer_lines(star)
    as_of = F.date_add(lines.agg(F.max("order_day")).scalar(), 1)
    per_customer = lines.groupBy("customer_id").agg(
        F.max("order_day").alias("_last"),
        F.count_distinct("sales_order_id").alias("frequency"),
        revenue_sum("line_total").alias("monetary"),
    ).withColumn("recency_days", F.datediff(as_of, F.col("_last")).cast("int")).checkpoint()
    n = per_customer.agg(F.count("*")).scalar()
    scored = add_rank(per_customer, "frequency", "_f_rank")
    scored = add_rank(scored, "monetary", "_m_rank")
    scored = add_rank(scored, "recency_days", "_r_rank", descending=True)

    def score(rank: str) -> F.Column:
        return (F.floor(F.lit(5) * (F.col(rank) - 1) / n) + 1).cast("int")

    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_r_rank").alias("r_score"),
        score("_f_rank").alias("f_score"),
        score("_m_rank").alias("m_score"),
    ).withColumn(
        "segment",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")),
    )


def _first_orders(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("order_day").isNotNull()).groupBy("customer_id").agg(
        F.min("order_day").alias("first_day")
    )


def customer_cohort_retention(star: Star) -> DataFrame:
    """Share of each monthly acquisition cohort ordering in each later month.

    Every month offset from the cohort month up to the last month in the fact
    appears, including offsets with no active customer.
    """
    lines = customer_lines(star).filter(F.col("order_day").isNotNull())
    firsts = _first_orders(lines).withColumn("cohort_month", F.trunc("first_day", "month"))
    last_month = F.trunc(lines.agg(F.max("order_day")).scalar(), "month")
    sizes = firsts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(
            F.sequence(F.lit(0), F.months_between(last_month, F.col("cohort_month")).cast("int"))
        ).alias("month_offset"),
    )
    activity = (
        lines.select("customer_id", F.trunc("order_day", "month").alias("_month"))
        .distinct()
        .join(firsts.select("customer_id", "cohort_month"), "customer_id")
        .withColumn(
            "month_offset", F.months_between("_month", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "month_offset")
        .agg(F.count("*").alias("active_customers"))
    )
    return grid.join(activity, ["cohort_month", "month_offset"], "left").select(
        "cohort_month",
        F.col("month_offset").cast("int").alias("month_offset"),
        "cohort_size",
        F.coalesce(F.col("active_customers"), F.lit(0)).cast("long").alias("active_customers"),
        (F.coalesce(F.col("active_customers"), F.lit(0)) / F.col("cohort_size")).alias(
            "retention"
        ),
    )


def new_vs_returning_customers(star: Star) -> DataFrame:
    """Per month: first-time versus returning customers and their revenue."""
    lines = customer_lines(star).filter(F.col("order_day").isNotNull())
    firsts = _first_orders(lines).withColumn("_first_month", F.trunc("first_day", "month"))
    tagged = lines.join(firsts.select("customer_id", "_first_month"), "customer_id").withColumn(
        "_month", F.trunc("order_day", "month")
    ).withColumn("_is_new", F.col("_first_month") == F.col("_month"))
    agg = tagged.groupBy("_month").agg(
        F.count_distinct(F.when(F.col("_is_new"), F.col("customer_id"))).alias("new_customers"),
        F.count_distinct(F.when(~F.col("_is_new"), F.col("customer_id"))).alias(
            "returning_customers"
        ),
        F.coalesce(F.sum(F.when(F.col("_is_new"), F.col("line_total"))), F.lit(0))
        .cast("decimal(28,2)").alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("_is_new"), F.col("line_total"))), F.lit(0))
        .cast("decimal(28,2)").alias("returning_revenue"),
    )
    return agg.select(
        F.year("_month").alias("year"), F.month("_month").alias("month"),
        "new_customers", "returning_customers", "new_revenue", "returning_revenue",
    )


CUSTOMER_LIFETIME_VALUE_SQL = FIRST_LOAD_FACT_SQL + """
SELECT customer_id,
       min(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE) AS first_order_date,
       max(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE) AS last_order_date,
       count(DISTINCT sales_order_id) AS orders, CAST(sum(order_qty) AS BIGINT) AS units,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(28,2)) / count(DISTINCT sales_order_id)
         AS avg_order_value
FROM fact GROUP BY customer_id
"""


def golden_records(customers: DataFrame, clusters: DataFrame, headers: DataFrame) -> DataFrame:
    """One record per person, who may have several customer ids, with the orders of all of them.

    ``clusters`` (customer_id, cluster_id) names ids of one person; any other id is a person of
    its own. Each attribute is that of the least id which has one, whatever the others come from.
    """
    people = customers.select(
        "customer_id", full_name("first_name", "last_name").alias("full_name"), "email_address", "phone_number"
    ).join(clusters.select("customer_id", "cluster_id"), "customer_id", "left").withColumn(
        "_person", F.coalesce("cluster_id", "customer_id"))
    first = {name: F.min(F.when(F.trim(name) != "", F.struct("customer_id", name)))[name].alias(name)
             for name in ("full_name", "email_address", "phone_number")}
    records = people.groupBy("_person").agg(
        F.min("customer_id").alias("person_id"), F.array_sort(F.collect_set("customer_id")).alias("customer_ids"), *first.values())
    # Orders are summed by id first, so that no person's orders meet in one task.
    orders = headers.select("sales_order_id", "customer_id", "sub_total", "order_date").dropDuplicates(["sales_order_id"])
    by_id = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("sub_total").alias("order_value"), F.max("order_date").alias("last_order"))
    by_person = people.select("customer_id", "_person").distinct().join(by_id, "customer_id").groupBy("_person").agg(
        F.sum("orders").alias("orders"), F.sum("order_value").alias("order_value"), F.max("last_order").alias("last_order"))
    return records.join(by_person, "_person", "left").select(
        "person_id", "customer_ids", "full_name", "email_address", "phone_number",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("order_value", F.lit(0)).cast("decimal(29,4)").alias("order_value"),
        F.to_date("last_order").alias("last_order_date"))
