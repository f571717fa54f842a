"""Sales reports over the loaded star.

Conventions shared by every report: revenue is the sum of the fact's
line_total (NULLs ignored, 0 when none) as decimal(28,2); units the sum of
order_qty; orders the count of distinct sales_order_id. Periods come from the
order date key. Joins to dimensions go through the dimension's surrogate key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import revenue_sum
from starmart.operators.ordering import add_rank, add_running_sum
from starmart.plans.calendar_marks import mark_holidays
from starmart.plans.facts import FIRST_LOAD_FACT_SQL
from starmart.plans.star import Star, order_day


def _measures() -> list[F.Column]:
    return [
        revenue_sum("line_total").alias("revenue"),
        F.sum("order_qty").cast("long").alias("units"),
        F.count_distinct("sales_order_id").alias("orders"),
    ]


def _with_period(fact: DataFrame) -> DataFrame:
    k = F.col("order_date_key")
    return fact.withColumn("year", (k / 10000).cast("int")).withColumn(
        "month", ((k / 100).cast("int") % 100).cast("int")
    )


def _product_lookup(star: Star, *columns: str) -> DataFrame:
    return star.dim_product.select("product_key", *columns)


def monthly_revenue_by_category(star: Star) -> DataFrame:
    """Revenue, units and orders per year, month and product category."""
    fact = _with_period(star.fact).join(
        _product_lookup(star, "category_name"), "product_key"
    )
    return (
        fact.filter(F.col("order_date_key").isNotNull())
        .groupBy("year", "month", "category_name")
        .agg(*_measures())
        .select("year", "month", "category_name", "revenue", "units", "orders")
    )


def _trend(agg: DataFrame, period: list[str], with_pct: bool = True) -> DataFrame:
    """Previous-period comparison over aggregated periods (few rows, one window)."""
    w = Window.orderBy(*period)
    out = agg.withColumn("prev_revenue", F.lag("revenue").over(w)).withColumn(
        "revenue_change", (F.col("revenue") - F.col("prev_revenue")).cast("decimal(28,2)")
    )
    out = out.withColumn("prev_revenue", F.col("prev_revenue").cast("decimal(28,2)"))
    if with_pct:
        out = out.withColumn(
            "change_pct",
            F.when(
                F.col("prev_revenue") != 0,
                F.col("revenue_change").cast("double") * 100.0
                / F.col("prev_revenue").cast("double"),
            ),
        )
    return out


def sales_trend(star: Star, grain: str = "month") -> DataFrame:
    """Revenue, units and orders per period with the change from the previous
    period that had sales. ``grain`` is 'month', 'quarter' or 'week'."""
    fact = star.fact.filter(F.col("order_date_key").isNotNull())
    k = F.col("order_date_key")
    year = (k / 10000).cast("int")
    if grain == "month":
        period = ((k / 100).cast("int") % 100).cast("int").alias("month")
        name = "month"
        fact = fact.select(year.alias("year"), period, "line_total", "order_qty", "sales_order_id")
    elif grain in ("quarter", "week"):
        column = "quarter" if grain == "quarter" else "week_of_year"
        cal = F.broadcast(star.calendar.select("date_key", column))
        fact = fact.join(cal, fact["order_date_key"] == cal["date_key"]).select(
            year.alias("year"), column, "line_total", "order_qty", "sales_order_id"
        )
        name = column
    else:
        raise ValueError("grain must be 'month', 'quarter' or 'week'")
    agg = fact.groupBy("year", name).agg(*_measures())
    out = _trend(agg, ["year", name], with_pct=(grain != "week"))
    cols = ["year", name, "revenue", "units", "orders", "prev_revenue", "revenue_change"]
    if grain != "week":
        cols.append("change_pct")
    return out.select(*cols)


def top_products(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` products with most revenue; ties by product id ascending."""
    per_product = star.fact.groupBy("product_key").agg(*_measures())
    ranked = per_product.join(
        star.dim_product.select("product_key", "product_id", "product_name", "category_name"),
        "product_key",
    )
    top = ranked.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "product_id", "product_name", "category_name", "revenue", "units", "orders"
    )


def top_products_per_category(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by revenue within each category."""
    per_product = star.fact.groupBy("product_key").agg(*_measures()).join(
        star.dim_product.select("product_key", "product_id", "product_name", "category_name"),
        "product_key",
    )
    w = Window.partitionBy("category_name").orderBy(
        F.col("revenue").desc(), F.col("product_id").asc()
    )
    return (
        per_product.withColumn("rank_in_category", F.row_number().over(w).cast("int"))
        .filter(F.col("rank_in_category") <= k)
        .select("category_name", "rank_in_category", "product_id", "product_name", "revenue",
                "units")
    )


def year_over_year_by_category(star: Star) -> DataFrame:
    """Revenue per category and year against the same category's previous year."""
    fact = _with_period(star.fact.filter(F.col("order_date_key").isNotNull())).join(
        _product_lookup(star, "category_name"), "product_key"
    )
    per_year = fact.groupBy("category_name", "year").agg(revenue_sum("line_total").alias("revenue"))
    prior = per_year.select(
        "category_name",
        (F.col("year") + 1).alias("year"),
        F.col("revenue").alias("prior_year_revenue"),
    )
    out = per_year.join(prior, ["category_name", "year"], "left")
    return out.select(
        "category_name",
        "year",
        "revenue",
        F.col("prior_year_revenue").cast("decimal(28,2)").alias("prior_year_revenue"),
        F.when(
            F.col("prior_year_revenue") != 0,
            (F.col("revenue") - F.col("prior_year_revenue")).cast("double") * 100.0
            / F.col("prior_year_revenue").cast("double"),
        ).alias("growth_pct"),
    )


def revenue_rollup_region_territory_year(star: Star) -> DataFrame:
    """Revenue and orders by region group, territory and year with rollup totals.

    ``level`` counts the grouping columns in use: 3 for (region, territory,
    year) down to 0 for the grand total.
    """
    territories = (
        star.dim_territory.select("territory_key", "region_group", "territory_name")
    )
    fact = _with_period(star.fact).join(territories, "territory_key", "left")
    rolled = fact.rollup("region_group", "territory_name", "year").agg(
        revenue_sum("line_total").alias("revenue"),
        F.count_distinct("sales_order_id").alias("orders"),
        (F.lit(3) - F.grouping("region_group") - F.grouping("territory_name")
         - F.grouping("year")).cast("int").alias("level"),
    )
    return rolled.select("level", "region_group", "territory_name", "year", "revenue", "orders")


def order_amounts_per_month(star: Star) -> DataFrame:
    """Freight, tax and total due per month, taken once per order, not per line."""
    fact = _with_period(star.fact.filter(F.col("order_date_key").isNotNull()))
    per_order = fact.groupBy("year", "month", "sales_order_id").agg(
        F.max("freight").alias("freight"),
        F.max("tax_amt").alias("tax_amt"),
        F.max("total_due").alias("total_due"),
        F.sum("line_total").alias("line_total"),
    )
    return per_order.groupBy("year", "month").agg(
        F.count("sales_order_id").alias("orders"),
        F.sum("freight").cast("decimal(29,4)").alias("freight"),
        F.sum("tax_amt").cast("decimal(29,4)").alias("tax_amt"),
        F.sum("total_due").cast("decimal(29,4)").alias("total_due"),
        revenue_sum("line_total").alias("line_revenue"),
    )


def product_abc_classes(star: Star) -> DataFrame:
    """Class A, B or C by cumulative share of revenue, largest products first.

    A while the share before the product is below 0.80, B below 0.95, else C.
    The running total is computed per value range of revenue, not in one task.
    """
    per_product = star.fact.groupBy("product_key").agg(
        revenue_sum("line_total").alias("revenue")
    ).join(star.dim_product.select("product_key", "product_id"), "product_key").checkpoint()
    total = per_product.agg(F.sum("revenue")).scalar()
    running = add_running_sum(
        per_product,
        [F.col("revenue").desc(), F.col("product_id").asc()],
        "revenue",
        "_running",
        bucket_on=-F.col("revenue"),
    )
    share_before = (F.col("_running") - F.col("revenue")).cast("double") / total.cast("double")
    return running.select(
        "product_id",
        "revenue",
        (F.col("_running").cast("double") / total.cast("double")).alias("cum_share"),
        F.when(share_before < 0.80, "A").when(share_before < 0.95, "B").otherwise("C").alias(
            "abc_class"
        ),
    )


def _fact_days(star: Star) -> DataFrame:
    """Calendar days from the first to the last order day in the fact (bounded)."""
    span = star.fact.agg(
        F.min("order_date_key").alias("_lo"), F.max("order_date_key").alias("_hi")
    )
    return star.calendar.filter(
        F.col("date_key").between(span.select("_lo").scalar(), span.select("_hi").scalar())
    )


def daily_revenue_moving_average(star: Star) -> DataFrame:
    """Daily revenue, its trailing 28-day mean and the year-to-date total.

    Every day between the first and last order day appears, with 0 revenue when
    nothing sold. The windows run over at most one row per calendar day.
    """
    daily = star.fact.groupBy("order_date_key").agg(
        F.sum("line_total").alias("_revenue")
    )
    days = _fact_days(star).select("date_key", "year")
    filled = days.join(
        F.broadcast(daily), days["date_key"] == daily["order_date_key"], "left"
    ).select(
        "date_key", "year",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )
    trailing = Window.orderBy("date_key").rowsBetween(-27, Window.currentRow)
    ytd = Window.partitionBy("year").orderBy("date_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return filled.select(
        "date_key",
        "revenue",
        F.avg(F.col("revenue").cast("double")).over(trailing).alias("avg_28d"),
        F.sum("revenue").over(ytd).cast("decimal(28,2)").alias("ytd_revenue"),
    )


def weekday_weekend_revenue(star: Star) -> DataFrame:
    """Revenue and orders on weekdays versus weekend days, per year."""
    cal = F.broadcast(star.calendar.select("date_key", "year", "is_weekday"))
    fact = star.fact.join(cal, star.fact["order_date_key"] == cal["date_key"])
    agg = fact.groupBy("year", "is_weekday").agg(
        F.count_distinct("date_key").alias("days"),
        revenue_sum("line_total").alias("revenue"),
        F.count_distinct("sales_order_id").alias("orders"),
    )
    return agg.withColumn(
        "revenue_per_day", F.col("revenue").cast("double") / F.col("days")
    )


def holiday_revenue_lift(star: Star, holidays: DataFrame) -> DataFrame:
    """Average daily revenue on holidays versus other days, per year.

    Days run from the first to the last order day, sales or not. ``lift`` on the
    holiday row is the holiday average over the other days' average.
    """
    marked = mark_holidays(_fact_days(star), holidays).select(
        "date_key", "year", F.coalesce(F.col("is_holiday_sl"), F.lit(False)).alias("is_holiday")
    )
    daily = star.fact.groupBy("order_date_key").agg(F.sum("line_total").alias("_revenue"))
    days = marked.join(
        F.broadcast(daily), marked["date_key"] == daily["order_date_key"], "left"
    )
    agg = days.groupBy("year", "is_holiday").agg(
        F.count("date_key").alias("days"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    ).withColumn("avg_daily_revenue", F.col("revenue").cast("double") / F.col("days"))
    other = agg.filter(~F.col("is_holiday")).select(
        "year", F.col("avg_daily_revenue").alias("_other_avg")
    )
    return agg.join(other, "year", "left").select(
        "year", "is_holiday", "days", "revenue", "avg_daily_revenue",
        F.when(
            F.col("is_holiday") & (F.col("_other_avg") != 0),
            F.col("avg_daily_revenue") / F.col("_other_avg"),
        ).alias("lift"),
    )


def discount_impact_by_category(star: Star) -> DataFrame:
    """Gross value, discount given and net revenue per product category."""
    fact = star.fact.join(_product_lookup(star, "category_name"), "product_key")
    complete = (
        F.col("unit_price").isNotNull() & F.col("unit_price_discount").isNotNull()
        & F.col("order_qty").isNotNull()
    )
    agg = fact.groupBy("category_name").agg(
        F.coalesce(F.sum(F.when(complete, F.col("unit_price") * F.col("order_qty"))), F.lit(0))
        .cast("decimal(38,4)").alias("gross"),
        F.coalesce(
            F.sum(F.when(complete, F.col("unit_price_discount") * F.col("order_qty"))), F.lit(0)
        ).cast("decimal(38,4)").alias("discount"),
        revenue_sum("line_total").alias("net"),
        F.count_if(F.col("unit_price_discount") > 0).alias("discounted_lines"),
    )
    return agg.withColumn(
        "discount_pct",
        F.when(F.col("gross") != 0,
               F.col("discount").cast("double") * 100.0 / F.col("gross").cast("double")),
    )


def product_margin_by_subcategory(star: Star) -> DataFrame:
    """Revenue, standard cost and gross margin per category and subcategory."""
    fact = star.fact.join(
        _product_lookup(star, "category_name", "sub_category_name", "standard_cost"),
        "product_key",
    )
    has_cost = F.col("standard_cost").isNotNull() & F.col("order_qty").isNotNull()
    agg = fact.groupBy("category_name", "sub_category_name").agg(
        revenue_sum("line_total").alias("revenue"),
        F.coalesce(F.sum(F.when(has_cost, F.col("standard_cost") * F.col("order_qty"))), F.lit(0))
        .cast("decimal(38,4)").alias("cost"),
        F.count_if(~has_cost).alias("lines_without_cost"),
    )
    return agg.select(
        "category_name", "sub_category_name", "revenue", "cost",
        (F.col("revenue") - F.col("cost")).cast("decimal(38,4)").alias("margin"),
        F.when(
            F.col("revenue") != 0,
            (F.col("revenue") - F.col("cost")).cast("double") * 100.0
            / F.col("revenue").cast("double"),
        ).alias("margin_pct"),
        "lines_without_cost",
    )


def salesperson_commission(star: Star) -> DataFrame:
    """Commission owed per salesperson and year from the revenue of their orders."""
    fact = _with_period(star.fact.filter(F.col("sales_person_key").isNotNull()))
    per_year = fact.filter(F.col("order_date_key").isNotNull()).groupBy(
        "sales_person_key", "year"
    ).agg(revenue_sum("line_total").alias("revenue"))
    people = star.dim_sales_person.select(
        "sales_person_key", "sales_person_id", "commission_pct", "bonus"
    )
    joined = per_year.join(people, "sales_person_key")
    commission = F.round(F.col("revenue") * F.col("commission_pct"), 2).cast("decimal(28,2)")
    bonus = F.coalesce(F.col("bonus"), F.lit(0)).cast("decimal(19,4)")
    return joined.select(
        "sales_person_id", "year", "revenue",
        commission.alias("commission"),
        bonus.alias("bonus"),
        (commission + bonus).cast("decimal(30,4)").alias("total_pay"),
    )


def _orders_of_fact(star: Star) -> DataFrame:
    """One row per order in the fact, with its (shared) date and territory keys."""
    return star.fact.groupBy("sales_order_id").agg(
        F.max("order_date_key").alias("order_date_key"),
        F.max("due_date_key").alias("due_date_key"),
        F.max("ship_date_key").alias("ship_date_key"),
        F.max("territory_key").alias("territory_key"),
    )


def shipping_lead_time_by_territory(star: Star) -> DataFrame:
    """Days from order to shipment and late shipments per order territory."""
    orders = _orders_of_fact(star)
    territories = star.dim_territory.select("territory_key", "territory_id")
    orders = orders.join(territories, "territory_key", "left")
    lead = F.datediff(order_day("ship_date_key"), order_day("order_date_key"))
    shipped = F.col("ship_date_key").isNotNull()
    return orders.groupBy("territory_id").agg(
        F.count("sales_order_id").alias("orders"),
        F.count_if(shipped).alias("shipped_orders"),
        F.avg(F.when(shipped, lead).cast("double")).alias("avg_lead_days"),
        F.max(F.when(shipped, lead)).cast("int").alias("max_lead_days"),
        F.count_if(
            shipped & F.col("due_date_key").isNotNull()
            & (F.col("ship_date_key") > F.col("due_date_key"))
        ).alias("late_orders"),
    )


def sales_performance_by_person(star: Star) -> DataFrame:
    """Revenue, orders, rank and quota attainment per salesperson."""
    per_key = star.fact.filter(F.col("sales_person_key").isNotNull()).groupBy(
        "sales_person_key"
    ).agg(
        F.sum("line_total").alias("_revenue"), F.count_distinct("sales_order_id").alias("_orders")
    )
    people = star.dim_sales_person.select(
        "sales_person_key", "sales_person_id", "territory_id", "sales_quota"
    )
    joined = people.join(per_key, "sales_person_key", "left").select(
        "sales_person_id", "territory_id",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("orders"),
        F.col("sales_quota").alias("quota"),
    )
    ranked = add_rank(joined, "revenue", "revenue_rank", descending=True)
    return ranked.select(
        "sales_person_id", "territory_id", "revenue", "orders", "quota",
        F.when(F.col("quota") != 0,
               F.col("revenue").cast("double") / F.col("quota").cast("double")).alias(
            "attainment"
        ),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
    )


def sales_performance_by_territory(star: Star) -> DataFrame:
    """Revenue, orders, share and rank per territory of the order."""
    per_key = star.fact.groupBy("territory_key").agg(
        F.sum("line_total").alias("_revenue"), F.count_distinct("sales_order_id").alias("_orders")
    )
    territories = star.dim_territory.select("territory_key", "territory_id", "territory_name")
    unknown = star.spark.createDataFrame(
        [(None, None, None)], "territory_key bigint, territory_id bigint, territory_name string"
    )
    rows = territories.unionByName(unknown).join(
        per_key, territories["territory_key"].eqNullSafe(per_key["territory_key"]), "left"
    ).select(
        "territory_id", "territory_name",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("orders"),
    )
    total = star.fact.agg(F.sum("line_total")).scalar()
    ranked = add_rank(rows, "revenue", "revenue_rank", descending=True)
    return ranked.select(
        "territory_id", "territory_name", "revenue", "orders",
        (F.col("revenue").cast("double") / total.cast("double")).alias("share"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
    )


def sales_person_ytd_reconciliation(star: Star) -> DataFrame:
    """Stated year-to-date sales against revenue of the salesperson's orders in
    the last year present in the fact."""
    last_year = (star.fact.agg(F.max("order_date_key")).scalar() / 10000).cast("int")
    fact = star.fact.filter(
        ((F.col("order_date_key") / 10000).cast("int") == last_year)
        & F.col("sales_person_key").isNotNull()
    )
    per_key = fact.groupBy("sales_person_key").agg(F.sum("line_total").alias("_ytd"))
    people = star.dim_sales_person.select("sales_person_key", "sales_person_id", "sales_ytd")
    joined = people.join(per_key, "sales_person_key", "left")
    fact_ytd = F.coalesce(F.col("_ytd"), F.lit(0)).cast("decimal(28,2)")
    return joined.select(
        "sales_person_id",
        F.col("sales_ytd").alias("stated_ytd"),
        fact_ytd.alias("fact_ytd"),
        (F.col("sales_ytd") - fact_ytd).cast("decimal(30,4)").alias("gap"),
    )


def revenue_by_customer_geography(star: Star) -> DataFrame:
    """Revenue, customers and orders per customer country and state."""
    fact = star.fact.join(
        star.dim_customer.select(
            "customer_key", "customer_id", "country_region_name", "state_province_name"
        ),
        "customer_key",
    )
    return fact.groupBy("country_region_name", "state_province_name").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("sales_order_id").alias("orders"),
        revenue_sum("line_total").alias("revenue"),
    )


def revenue_by_gender_and_promotion(star: Star) -> DataFrame:
    """Revenue and customers by decoded gender and email promotion preference."""
    fact = star.fact.join(
        star.dim_customer.select("customer_key", "customer_id", "gender", "email_promotion"),
        "customer_key",
    )
    agg = fact.groupBy("gender", "email_promotion").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("sales_order_id").alias("orders"),
        revenue_sum("line_total").alias("revenue"),
    )
    return agg.withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders"))


MONTHLY_REVENUE_BY_CATEGORY_SQL = FIRST_LOAD_FACT_SQL + """
SELECT CAST(order_date_key // 10000 AS INTEGER) AS year,
       CAST(order_date_key // 100 % 100 AS INTEGER) AS month,
       pn.category_name,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(order_qty) AS BIGINT) AS units,
       count(DISTINCT sales_order_id) AS orders
FROM fact JOIN product_names pn USING (product_id)
WHERE order_date_key IS NOT NULL
GROUP BY ALL
"""

TOP_PRODUCTS_SQL = FIRST_LOAD_FACT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, *
FROM (
  SELECT product_id, pn.product_name, pn.category_name,
         CAST(coalesce(sum(line_total), 0) AS DECIMAL(28,2)) AS revenue,
         CAST(sum(order_qty) AS BIGINT) AS units, count(DISTINCT sales_order_id) AS orders
  FROM fact JOIN product_names pn USING (product_id) GROUP BY ALL
)
ORDER BY revenue DESC, product_id LIMIT 10
"""

SALES_TREND_MONTHLY_SQL = FIRST_LOAD_FACT_SQL + """
SELECT year, month, revenue, units, orders, prev_revenue,
       CAST(revenue - prev_revenue AS DECIMAL(28,2)) AS revenue_change,
       CASE WHEN prev_revenue <> 0
            THEN CAST(revenue - prev_revenue AS DOUBLE) * 100 / CAST(prev_revenue AS DOUBLE)
       END AS change_pct
FROM (
  SELECT *, lag(revenue) OVER (ORDER BY year, month) AS prev_revenue FROM (
    SELECT CAST(order_date_key // 10000 AS INTEGER) AS year,
           CAST(order_date_key // 100 % 100 AS INTEGER) AS month,
           CAST(coalesce(sum(line_total), 0) AS DECIMAL(28,2)) AS revenue,
           CAST(sum(order_qty) AS BIGINT) AS units, count(DISTINCT sales_order_id) AS orders
    FROM fact WHERE order_date_key IS NOT NULL GROUP BY ALL
  )
)
"""

DISCOUNT_IMPACT_BY_CATEGORY_SQL = FIRST_LOAD_FACT_SQL + """
SELECT category_name,
       CAST(coalesce(sum(unit_price * order_qty) FILTER (WHERE complete), 0) AS DECIMAL(38,4)) AS gross,
       CAST(coalesce(sum(unit_price_discount * order_qty) FILTER (WHERE complete), 0)
            AS DECIMAL(38,4)) AS discount,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(28,2)) AS net,
       count(*) FILTER (WHERE unit_price_discount > 0) AS discounted_lines
FROM (SELECT *, unit_price IS NOT NULL AND unit_price_discount IS NOT NULL
                AND order_qty IS NOT NULL AS complete FROM fact)
JOIN product_names USING (product_id)
GROUP BY category_name
"""
