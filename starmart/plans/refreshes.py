"""A warehouse that takes deliveries: each run updates the dimensions, then loads the fact.

A run is one commit, so after a stop the next application finds either the state before
it or the state after it, repeats what is missing, and goes on with the stored keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored as stored_table
from starmart.operators.ordering import add_row_number
from starmart.operators.upsert import max_key, upsert_scd1
from starmart.plans import dimensions as D
from starmart.plans.facts import Dimensions, judged_fact_rows, judged_lines, lines_with_orders, measured_lines
from starmart.plans.star import order_day
from starmart.plans.warehouse import Warehouse, store_load, store_rejected
from starmart.schemas import FACT_COLUMNS

#: The dimensions that deliveries change, with their natural and surrogate keys.
DELIVERED = {"dim_customer": ("customer_id", "customer_key"), "dim_product": ("product_id", "product_key")}
FIRST_LOAD, LAST_RUN, WITHDRAWN = "first dimensions", "all lines", "withdrawn "
SUMMARY = "sales_summary"
SUMMARY_KEY = ["order_month", "category_name", "territory_id"]


def delivery_days(*deliveries: DataFrame) -> list[dt.date]:
    """The days on which anything was delivered, ascending."""
    days = deliveries[0].select("delivered_on")
    for other in deliveries[1:]:
        days = days.union(other.select("delivered_on"))
    return [r[0] for r in days.distinct().orderBy("delivered_on").collect()]


def cleaned(name: str, rows: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Delivered customers or products as their dimension holds them, without the surrogate key."""
    if name == "dim_customer":
        return D.clean_customers(rows, feeds["customer_address"])
    return D.clean_products(rows, feeds["product_subcategory"], feeds["product_category"])


def load_first_dimensions(wh: Warehouse, feeds: Mapping[str, DataFrame]) -> None:
    """Loads the four dimensions from the feeds, whatever their widths, unless that was done before."""
    if wh.log.counts_of(FIRST_LOAD) is not None:
        return
    rows = {"dim_customer": D.load_dim_customer(feeds["individual_customer"], feeds["customer_address"]),
            "dim_product": D.load_dim_product(feeds["product"], feeds["product_subcategory"], feeds["product_category"]),
            "dim_sales_person": D.load_dim_sales_person(feeds["sales_person"]),
            "dim_territory": D.load_dim_territory(feeds["sales_territory"])}
    wh.log.commit({name: [wh.write_snapshot(name, df)] for name, df in rows.items()}, FIRST_LOAD)


def refresh(wh: Warehouse, run: str, feeds: Mapping[str, DataFrame], delivered: Mapping[str, DataFrame],
            lines: DataFrame) -> DataFrame:
    """One run: upserts the delivered rows of each dimension, then loads the new ones of :func:`lines_with_orders`.

    The summary of sales follows in the same commit. Returns the lines with an id that are
    still to be loaded, since their product, customer or order is unknown.
    """
    changes = {}
    for name, rows in delivered.items():
        current = wh.dimension(name)
        # Stored, so that Spark knows how few rows these are and leaves the dimension where it is.
        updated = upsert_scd1(current, stored_table(cleaned(name, rows, feeds), "delivered-rows"), *DELIVERED[name])
        changes[name] = [wh.write_snapshot(name, updated.select(*current.columns))]
    dims = {name: wh.read_snapshot(changes[name][0]) if name in changes else wh.dimension(name)
            for name in ("dim_customer", "dim_product", "dim_sales_person", "dim_territory")}
    judged = judged_lines(lines, Dimensions(*dims.values()), _loaded_ids(lines, wh.fact())).checkpoint()
    load, counts = store_load(wh, measured_lines(judged))
    summary = summarise_sales(wh.read_fact(load["fact_sales"]), Dimensions(*dims.values()))
    changes[SUMMARY] = [wh.write_snapshot(SUMMARY, mark_changes(summary, wh.dimension(SUMMARY), wh.log.last().load_no + 1))]
    wh.log.commit(changes | load, run, 1, counts)
    return judged.where("reason is not null and sales_order_detail_id is not null").dropDuplicates(["_row"]).select(*lines.columns)


def _loaded_ids(lines: DataFrame, fact: DataFrame | None) -> DataFrame | None:
    """The line ids of a load that the fact has already. They are few, so that the lines need not move to them."""
    if fact is None:
        return None
    ids = lines.select("sales_order_detail_id")
    bounds = ids.agg(F.min("sales_order_detail_id"), F.max("sales_order_detail_id")).first()
    known = fact.select("sales_order_detail_id").where(F.col("sales_order_detail_id").between(*map(F.lit, bounds)))
    return stored_table(known.join(ids, "sales_order_detail_id", "left_semi"), "loaded-line-ids")


def summarise_sales(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Sales by order month, product category and territory, as the dimensions are now."""
    # A key stands for its customer; only keys that share a customer need to be made one.
    customers = dims.customer.select("customer_key", "customer_id")
    shared = customers.groupBy("customer_id").agg(F.min("customer_key").alias("_least"), F.count("*").alias("_keys")).where("_keys > 1")
    # Tables of their own show Spark how small these keys and the categories are, so that the fact need not move to them.
    same = stored_table(customers.join(shared, "customer_id").select("customer_key", "_least"), "shared-customer-keys")
    categories = stored_table(dims.product.select("product_key", "category_name"), "product-categories")
    place = [F.trunc(order_day(), "month").alias("order_month"), "territory_id"]
    rows = fact.join(categories, "product_key").join(dims.territory.select("territory_key", "territory_id"), "territory_key", "left") \
        .select(*place, "category_name", "line_total", "order_qty", "sales_order_id", "customer_key")
    buyers = rows.join(same, "customer_key", "left").withColumn("_customer", F.coalesce("_least", "customer_key"))
    figures = rows.groupBy(*SUMMARY_KEY).agg(F.sum("line_total").alias("revenue"), F.sum("order_qty").alias("units"), F.count("*").alias("fact_rows")) \
        .unionByName(_distinct(rows, "sales_order_id", "orders"), True).unionByName(_distinct(buyers, "_customer", "customers"), True)
    kinds = {"revenue": "decimal(28,2)", "units": "long", "fact_rows": "long", "orders": "long", "customers": "long"}
    return figures.groupBy(*SUMMARY_KEY).agg(*(F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in kinds.items()))


def _distinct(rows: DataFrame, column: str, name: str) -> DataFrame:
    """The number of different values of a column in each row of the summary; a value moves once with all its categories."""
    place = [c for c in SUMMARY_KEY if c != "category_name"]
    return rows.groupBy(*place, column).agg(F.collect_set("category_name").alias("_categories")) \
        .select(*place, F.explode("_categories").alias("category_name"), column).groupBy(*SUMMARY_KEY).agg(F.count(column).alias(name))


def mark_changes(summary: DataFrame, before: DataFrame | None, load_no: int) -> DataFrame:
    """The summary with ``last_load_no``: this load for rows that are new or differ, else that of the row before."""
    if before is None:
        return summary.withColumn("last_load_no", F.lit(load_no))
    same = [F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")) for c in summary.columns]
    return summary.alias("now").join(before.alias("before"), reduce(and_, same), "left").select(
        "now.*", F.coalesce("before.last_load_no", F.lit(load_no)).alias("last_load_no"))


def refresh_by_delivery(wh: Warehouse, feeds: Mapping[str, DataFrame], customers: DataFrame, products: DataFrame,
                        until: dt.date | None = None) -> None:
    """A run for each delivery day with the lines modified before it, then one with all lines.

    With ``until``, only the days up to it. Called again, also by another application or with
    later deliveries, it goes on after the last run that has ended.
    """
    load_first_dimensions(wh, feeds)
    deliveries = {"dim_customer": customers, "dim_product": products}
    days = delivery_days(customers, products)
    runs = [(f"delivery {day}", day) for day in days if not until or day <= until]
    if len(runs) == len(days):
        runs.append((LAST_RUN, None))
    runs = [(run, day) for run, day in runs if wh.log.counts_of(run) is None]
    if not runs:
        return
    of_delivered = feeds["customer_address"].join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    feeds = {**feeds, "customer_address": stored_table(of_delivered, "delivered-addresses")}
    lines = lines_with_orders(feeds["order_detail"], feeds["order_header"], wh.dimensions(), ("modified_date",)).checkpoint()
    seen, waiting = None, None
    for run, day in runs:
        on_day = {name: rows.where(F.col("delivered_on") == F.lit(day)) for name, rows in deliveries.items()} if day else {}
        waiting = refresh(wh, run, feeds, on_day, open_lines(lines, day, seen, waiting))
        seen = day


def open_lines(lines: DataFrame, day: dt.date | None, seen: dt.date | None, waiting: DataFrame | None) -> DataFrame:
    """The lines modified before ``day`` (all if None) that a load may add after one of the lines before ``seen``.

    These are the later ones, those without an id, and those that were ``waiting`` after that load.
    Without a load before, all lines are open.
    """
    if day:
        lines = lines.where(F.col("modified_date") < F.lit(day).cast("timestamp_ntz"))
    if waiting is None:
        return lines
    later = F.coalesce(F.col("modified_date") >= F.lit(seen).cast("timestamp_ntz"), F.lit(True))
    return lines.where(later | F.col("sales_order_detail_id").isNull()).unionByName(waiting)


def withdraw_delivery(wh: Warehouse, feeds: Mapping[str, DataFrame], customers: DataFrame, products: DataFrame, day: dt.date) -> None:
    """Repairs the warehouse as if nothing had been delivered on ``day``, in one commit.

    Dimension rows get back what the delivery overwrote and keep their keys; those that only it
    brought go. Fact rows belong to the load that would then have added them; lines that lose
    their product or customer join the rejected lines. Withdrawing a day again changes nothing.

    Only lines of customers and products that the delivery may have brought are judged anew,
    with those that share a line id with them; all other fact rows stay as they are.
    """
    run = f"{WITHDRAWN}{day}"
    if wh.log.counts_of(run) is not None:
        return
    days = delivery_days(customers, products)
    earlier = wh.log.history().where(F.col("run").startswith(WITHDRAWN)).select("run").collect()
    gone = {day, *(dt.date.fromisoformat(r.run.removeprefix(WITHDRAWN)) for r in earlier)}
    first_load = wh.log.tables_of(FIRST_LOAD)
    changes, since, brought = {}, {}, {}
    for name, rows in (("dim_customer", customers), ("dim_product", products)):
        natural, surrogate = DELIVERED[name]
        left, first = rows.where(~F.col("delivered_on").isin(*gone)), wh.read_snapshot(first_load[name][0])
        changes[name] = [wh.write_snapshot(name, _restored(wh.dimension(name), first, left, name, feeds))]
        run_no = F.array_position(F.array(*map(F.lit, days)), F.col("delivered_on")).cast("int")
        # Only what the first load did not know may have come with this delivery. Stored, so that Spark knows how little it is.
        new = rows.where(F.col("delivered_on") == F.lit(day)).select(natural).distinct().join(first, natural, "left_anti")
        brought[natural] = stored_table(new, "brought-ids")
        since[natural] = first.select(natural, F.lit(0).alias("_since")).unionByName(left.select(natural, run_no.alias("_since"))) \
            .groupBy(natural).agg(F.min("_since").alias(f"_{natural}_since"))
    dims = Dimensions(*(wh.read_snapshot(changes[name][0]) if name in changes else wh.dimension(name)
                        for name in ("dim_customer", "dim_product", "dim_sales_person", "dim_territory")))
    orders = stored_table(feeds["order_header"].join(brought["customer_id"], "customer_id", "left_semi").select("sales_order_id").distinct(),
                          "touched-orders")
    named = {"product_id": brought["product_id"], "sales_order_id": orders}
    shared = stored_table(_shared_line_ids(feeds["order_detail"], named), "shared-line-ids")
    details = stored_table(_with_any(feeds["order_detail"], named | {"sales_order_detail_id": shared}), "touched-lines")
    headers = stored_table(feeds["order_header"].join(details.select("sales_order_id").distinct(), "sales_order_id", "left_semi"), "touched-headers")
    judged = judged_fact_rows(details, headers, dims, carry=("modified_date",)).checkpoint()
    rows = _loads_of_rows(judged, since, days)
    stored, folders = wh.fact(), wh.log.last().tables["fact_sales"]
    keys = {surrogate: stored_table(wh.dimension(name).join(brought[natural], natural, "left_semi").select(surrogate), "brought-keys")
            for name, (natural, surrogate) in DELIVERED.items()} | {"sales_order_detail_id": shared}
    before = stored_table(_with_any(stored, keys), "touched-fact-rows")
    # Folders without such rows stay in force as they are.
    changed = [f"fact_sales/load={r.load}" for r in before.select("load").distinct().collect()]
    fact = _keep_fact_keys(rows, before, max_key(stored, FACT_COLUMNS[0]))
    if changed:
        fact = _with_any(wh.read_fact(changed), keys, negate=True).drop("load", "order_year").unionByName(fact, allowMissingColumns=True)
    folders = [*(f for f in folders if f not in changed), wh.write_fact(fact, 0)]
    lost = judged.where("reason is not null") \
        .join(_lost_ids(wh, dims, "dim_product"), "product_id", "left").join(_lost_ids(wh, dims, "dim_customer"), "customer_id", "left") \
        .where("lost_dim_product or lost_dim_customer")
    lost = stored_table(lost, "lost-lines")
    loaded = stored.select("sales_order_id").join(lost.select("sales_order_id").distinct(), "sales_order_id", "left_semi").distinct()
    rejected = store_rejected(wh, lost.join(loaded, "sales_order_id", "left_semi"), wh.log.last().load_no)
    changes[SUMMARY] = [wh.write_snapshot(SUMMARY, mark_changes(
        summarise_sales(wh.read_fact(folders), dims), wh.dimension(SUMMARY), wh.log.last().load_no))]
    wh.log.commit(changes | {"fact_sales": folders, "rejected_lines": [*wh.log.last().tables["rejected_lines"], rejected]}, run)


def _with_any(rows: DataFrame, values: Mapping[str, DataFrame], negate: bool = False) -> DataFrame:
    """The rows that have one of the distinct ``values`` in the column of that name; with ``negate``, the others."""
    columns, found = rows.columns, F.lit(False)
    for column, wanted in values.items():
        rows = rows.join(wanted.select(column, F.lit(True).alias(f"_has_{column}")), column, "left")
        found = found | F.col(f"_has_{column}").isNotNull()
    return rows.where(~found if negate else found).select(*columns)


def _shared_line_ids(details: DataFrame, named: Mapping[str, DataFrame]) -> DataFrame:
    """The ids that a line with one of the ``named`` values shares with another line, of which a load takes only the first."""
    repeated = details.where("sales_order_detail_id is not null").groupBy("sales_order_detail_id").count().where("count > 1")
    return _with_any(details, named).select("sales_order_detail_id").distinct().join(repeated, "sales_order_detail_id", "left_semi")


def _restored(current: DataFrame, first: DataFrame, left: DataFrame, name: str, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """The dimension after its first load and the deliveries that are left, with the keys that it has now."""
    natural, surrogate = DELIVERED[name]
    attributes = [c for c in current.columns if c not in (natural, surrogate)]
    newest = Window.partitionBy(natural).orderBy(F.desc("delivered_on"))
    last = cleaned(name, left.withColumn("_nth", F.row_number().over(newest)).where("_nth = 1"), feeds)
    last = last.select(natural, F.struct(*attributes).alias("_last"))
    first = first.select(surrogate, F.struct(*attributes).alias("_first"))
    return current.select(surrogate, natural).join(last, natural, "left").join(first, surrogate, "left") \
        .withColumn("_now", F.coalesce("_last", "_first")).where("_now is not null").select(surrogate, natural, "_now.*") \
        .select(*current.columns)


def _lost_ids(wh: Warehouse, dims: Dimensions, name: str) -> DataFrame:
    """Ids that the stored dimension has and the repaired one has not."""
    natural, _ = DELIVERED[name]
    repaired = dims.customer if name == "dim_customer" else dims.product
    return wh.dimension(name).select(natural).distinct().join(repaired, natural, "left_anti").withColumn(f"lost_{name}", F.lit(True))


def _loads_of_rows(judged: DataFrame, since: Mapping[str, DataFrame], days: list[dt.date]) -> DataFrame:
    """The fact rows with the load that adds each, had all runs taken place with what the dimensions now hold.

    A line can load once a run sees it and knows its product and customer. Of a line id, the first
    run that can load any of its lines counts; a line without an id loads in that run and all later ones.
    """
    seen = F.size(F.filter(F.array(*map(F.lit, days)), lambda day: day <= F.to_date("modified_date"))) + 1
    rows = judged.where("reason is null")
    for natural, runs in since.items():
        rows = rows.join(runs, natural)
    rows = rows.withColumn("load_no", F.greatest(seen, *(f"_{natural}_since" for natural in since)))
    first = rows.where("sales_order_detail_id is not null").groupBy("sales_order_detail_id").agg(F.min("load_no").alias("_first"))
    with_id = rows.join(first, "sales_order_detail_id").where("load_no = _first")
    without_id = rows.where("sales_order_detail_id is null").withColumn(
        "load_no", F.explode(F.sequence("load_no", F.lit(len(days) + 1))))
    return with_id.unionByName(without_id, allowMissingColumns=True).select(*FACT_COLUMNS[1:], "load_no")


def _keep_fact_keys(rows: DataFrame, stored: DataFrame, highest: int) -> DataFrame:
    """Fact rows with the keys that equal rows have in the stored ones; other rows follow the ``highest`` key."""
    key, columns = FACT_COLUMNS[0], FACT_COLUMNS[1:]
    nth = F.row_number().over(Window.partitionBy("_row").orderBy("load_no"))
    known = stored.select("load_no", key, F.xxhash64(*columns).alias("_row")).withColumn("_nth", nth).drop("load_no")
    matched = rows.withColumn("_row", F.xxhash64(*columns)).withColumn("_nth", nth).join(known, ["_row", "_nth"], "left") \
        .drop("_row", "_nth").checkpoint()
    new = add_row_number(matched.where(F.col(key).isNull()).drop(key), list(columns), key, start=highest)
    return matched.where(F.col(key).isNotNull()).unionByName(new).select(*FACT_COLUMNS, "load_no")


def with_natural_keys(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Fact rows with the ``product_id`` and ``customer_id`` that their keys have in the dimensions."""
    for name, (natural, surrogate) in DELIVERED.items():
        fact = fact.join(wh.dimension(name).select(surrogate, natural), surrogate)
    return fact


# DuckDB statement of the fact after all deliveries, without surrogate keys, over the tables registered as views:
# a line loads in the first run that sees it and knows its product and customer, one without an id in each such run.
REFRESHED_FACT_SQL = """
WITH days AS (SELECT delivered_on FROM customer_delivery UNION SELECT delivered_on FROM product_delivery),
runs AS (
  SELECT CAST(row_number() OVER (ORDER BY delivered_on) AS INTEGER) AS load_no, delivered_on AS until FROM days
  UNION ALL SELECT CAST(count(*) + 1 AS INTEGER), DATE '9999-12-31' FROM days
),
customers AS (
  SELECT customer_id, DATE '0001-01-01' AS since FROM individual_customer
  UNION ALL SELECT customer_id, min(delivered_on) FROM customer_delivery
  WHERE customer_id NOT IN (SELECT customer_id FROM individual_customer) GROUP BY customer_id
),
products AS (
  SELECT product_id, DATE '0001-01-01' AS since FROM product
  UNION ALL SELECT product_id, min(delivered_on) FROM product_delivery
  WHERE product_id NOT IN (SELECT product_id FROM product) GROUP BY product_id
),
loadable AS (
  SELECT r.load_no, d.sales_order_detail_id, d.sales_order_id, d.product_id, h.customer_id,
         CASE WHEN h.order_date >= '1990-01-01' AND h.order_date < '2099-01-01'
              THEN CAST(strftime(h.order_date, '%Y%m%d') AS INTEGER) END AS order_date_key, d.order_qty,
         CAST((d.unit_price - d.unit_price_discount) * d.order_qty AS DECIMAL(18,2)) AS line_total,
         CAST(h.sub_total + h.tax_amt + h.freight AS DECIMAL(19,4)) AS total_due
  FROM order_detail d
  JOIN runs r ON d.modified_date < r.until
  JOIN order_header h ON h.sales_order_id = d.sales_order_id
  JOIN products p ON p.product_id = d.product_id AND p.since <= r.until
  JOIN customers c ON c.customer_id = h.customer_id AND c.since <= r.until
)
SELECT l.* FROM loadable l
LEFT JOIN (SELECT sales_order_detail_id, min(load_no) AS load_no FROM loadable GROUP BY 1) f
  ON f.sales_order_detail_id = l.sales_order_detail_id
WHERE l.sales_order_detail_id IS NULL OR l.load_no = f.load_no
"""

# DuckDB statement of the summary of sales after all deliveries: that of every run, with the last run that changed a row.
SALES_SUMMARY_SQL = f"""
WITH fact AS ({REFRESHED_FACT_SQL}),
runs AS (
  SELECT CAST(row_number() OVER (ORDER BY delivered_on) AS INTEGER) AS run_no, delivered_on AS until
  FROM (SELECT delivered_on FROM customer_delivery UNION SELECT delivered_on FROM product_delivery)
  UNION ALL SELECT CAST(count(DISTINCT delivered_on) + 1 AS INTEGER), DATE '9999-12-31'
  FROM (SELECT delivered_on FROM customer_delivery UNION SELECT delivered_on FROM product_delivery)
),
states AS (
  SELECT product_id, DATE '0001-01-01' AS since, product_subcategory_id FROM product
  UNION ALL SELECT product_id, delivered_on, product_subcategory_id FROM product_delivery
),
categories AS (
  SELECT r.run_no, s.product_id, coalesce(trim(c.name, ' '), 'Uncategorized') AS category_name
  FROM (SELECT r.run_no, s.product_id, arg_max(struct_pack(id := s.product_subcategory_id), s.since).id AS product_subcategory_id
        FROM runs r JOIN states s ON s.since <= r.until GROUP BY ALL) s
  JOIN runs r USING (run_no) LEFT JOIN product_subcategory USING (product_subcategory_id)
  LEFT JOIN product_category c USING (product_category_id)
),
summaries AS (
  SELECT r.run_no, date_trunc('month', strptime(CAST(f.order_date_key AS VARCHAR), '%Y%m%d'))::DATE AS order_month, c.category_name,
         t.territory_id, CAST(coalesce(sum(line_total), 0) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS units,
         count(*) AS fact_rows, count(DISTINCT f.sales_order_id) AS orders, count(DISTINCT f.customer_id) AS customers
  FROM fact f JOIN runs r ON f.load_no <= r.run_no JOIN categories c ON c.run_no = r.run_no AND c.product_id = f.product_id
  LEFT JOIN (SELECT DISTINCT sales_order_id, territory_id FROM order_header) h USING (sales_order_id)
  LEFT JOIN sales_territory t ON t.territory_id = h.territory_id GROUP BY ALL
),
compared AS (
  SELECT *, struct_pack(revenue, units, fact_rows, orders, customers) IS DISTINCT FROM lag(struct_pack(revenue, units, fact_rows, orders, customers)) OVER w
            OR lag(run_no) OVER w IS DISTINCT FROM run_no - 1 AS changed
  FROM summaries WINDOW w AS (PARTITION BY order_month, category_name, territory_id ORDER BY run_no)
)
SELECT s.order_month, s.category_name, s.territory_id, s.revenue, s.units, s.fact_rows, s.orders, s.customers, max(c.run_no) AS last_load_no
FROM summaries s JOIN compared c ON c.changed AND c.category_name = s.category_name AND c.order_month IS NOT DISTINCT FROM s.order_month
  AND c.territory_id IS NOT DISTINCT FROM s.territory_id
WHERE s.run_no = (SELECT max(run_no) FROM runs) GROUP BY ALL
"""
