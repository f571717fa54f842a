"""The sales fact: order lines with seven dimension keys and recomputed measures.

Plan shape, chosen for large inputs:
    1. drop lines whose line id is already in the fact (reads one fact column);
    2. resolve the customer, salesperson, territory and date keys on the order
       headers, which are far fewer than the lines;
    3. join lines to the resolved headers on the order id (one shuffle);
    4. look up the product key (broadcast when the lookup is small enough);
    5. compute the measures and number the new rows above the current maximum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import measures as M
from starmart.functions.calendar import calendar_date_key
from starmart.functions.cleansing import clean_tracking_number
from starmart.operators.lookups import lookup_key, new_rows_only
from starmart.operators.ordering import add_row_number
from starmart.operators.upsert import max_key
from starmart.schemas import FACT_COLUMNS, LINE_SOURCE


@dataclass
class Dimensions:
    """The four keyed dimensions a fact load looks keys up in."""

    customer: DataFrame
    product: DataFrame
    sales_person: DataFrame
    territory: DataFrame


REJECT_REASONS = ("no_header", "no_product", "no_customer")


def resolve_order_keys(headers: DataFrame, dims: Dimensions, customer_required: bool = True) -> DataFrame:
    """Order headers with customer, salesperson, territory and date keys.

    An unknown customer drops the order, unless ``customer_required`` is false: then its
    key is NULL and ``customer_id`` stays. The salesperson and territory keys are NULL on a miss.
    """
    h = lookup_key(_order_keys(headers, dims), dims.customer, "customer_id", "customer_id", "customer_key", customer_required)
    return h.drop(*(["customer_id"] if customer_required else []))


def _order_keys(headers: DataFrame, dims: Dimensions) -> DataFrame:
    """Order headers with salesperson, territory and date keys, and the id of the customer."""
    h = headers.select(
        "sales_order_id", "customer_id", "sales_person_id", "territory_id",
        calendar_date_key("order_date").alias("order_date_key"),
        calendar_date_key("due_date").alias("due_date_key"),
        calendar_date_key("ship_date").alias("ship_date_key"),
        "freight", "tax_amt",
        M.total_due("sub_total", "tax_amt", "freight").alias("total_due"),
    )
    h = lookup_key(h, dims.sales_person, "sales_person_id", "sales_person_id",
                   "sales_person_key", False)
    h = lookup_key(h, dims.territory, "territory_id", "territory_id", "territory_key", False)
    return h.drop("sales_person_id", "territory_id")


def fact_rows(
    details: DataFrame,
    headers: DataFrame,
    dims: Dimensions,
    existing: DataFrame | None = None,
    discount_kind: str = "amount",
    carry: tuple[str, ...] = (),
    resolved_orders: DataFrame | None = None,
) -> DataFrame:
    """New fact rows for ``details`` without their surrogate key.

    Lines whose id is already in ``existing`` are skipped; a NULL id is never
    found there. Lines without a header, product or customer are dropped;
    several matches multiply a line. ``carry`` names extra line columns to pass
    through after the fact columns; ``resolved_orders`` may supply the output of
    :func:`resolve_order_keys` when several loads share it.
    """
    lines = new_rows_only(details, existing, "sales_order_detail_id").select(
        "sales_order_id", "sales_order_detail_id", "product_id",
        clean_tracking_number("carrier_tracking_number").alias("carrier_tracking_number"),
        "order_qty", "unit_price", "unit_price_discount", *carry,
    )
    orders = resolved_orders if resolved_orders is not None else resolve_order_keys(headers, dims)
    joined = lines.join(orders, "sales_order_id", "inner")
    joined = lookup_key(joined, dims.product, "product_id", "product_id", "product_key", True)
    return _with_measures(joined, discount_kind, carry)


def _with_measures(joined: DataFrame, discount_kind: str, carry: tuple[str, ...]) -> DataFrame:
    return joined.select(
        "sales_order_detail_id", "sales_order_id", "product_key", "customer_key",
        "sales_person_key", "territory_key", "order_date_key", "due_date_key",
        "ship_date_key", "carrier_tracking_number", "order_qty",
        F.col("unit_price").cast("decimal(19,4)").alias("unit_price"),
        F.col("unit_price_discount").cast("decimal(19,4)").alias("unit_price_discount"),
        M.line_total("unit_price", "unit_price_discount", "order_qty", discount_kind).alias(
            "line_total"
        ),
        F.col("freight").cast("decimal(19,4)").alias("freight"),
        F.col("tax_amt").cast("decimal(19,4)").alias("tax_amt"),
        "total_due",
        *carry,
    )


LINE = "_line"


def judged_fact_rows(
    details: DataFrame, headers: DataFrame, dims: Dimensions, existing: DataFrame | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The rows of :func:`fact_rows` and, with a ``reason``, those of new lines that cannot load.

    Both come from the same joins. ``_line`` numbers the lines, of which several rows may
    come; ``product_id`` and ``customer_id`` are those of the line and its order. Store the
    result before using it twice, since the numbers may differ between evaluations.
    """
    lines = _numbered_lines(new_rows_only(details, existing, "sales_order_detail_id"), carry)
    orders = resolve_order_keys(headers, dims, customer_required=False).withColumn("_has_header", F.lit(True))
    return measured_lines(_judged(lines.join(orders, "sales_order_id", "left"), dims), carry)


def _numbered_lines(details: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    return details.select(
        "sales_order_id", "sales_order_detail_id", "product_id",
        clean_tracking_number("carrier_tracking_number").alias("carrier_tracking_number"),
        "order_qty", "unit_price", "unit_price_discount", *carry,
    ).withColumn(LINE, F.monotonically_increasing_id())


def lines_with_orders(details: DataFrame, headers: DataFrame, dims: Dimensions, carry: tuple[str, ...] = ()) -> DataFrame:
    """The lines with what their orders say, for loads that share it while customers and products change.

    ``_line`` numbers the lines and ``_row`` the rows, of which an order with several headers has more.
    Store the result before using it twice, since the numbers may differ between evaluations.
    """
    orders = _order_keys(headers, dims).withColumn("_has_header", F.lit(True))
    return _numbered_lines(details, carry).join(orders, "sales_order_id", "left").withColumn("_row", F.monotonically_increasing_id())


def judged_lines(lines: DataFrame, dims: Dimensions, existing: DataFrame | None) -> DataFrame:
    """Those rows of :func:`lines_with_orders` that are not in the fact, with product and customer keys and ``reason``."""
    new = new_rows_only(lines, existing, "sales_order_detail_id")
    return _judged(lookup_key(new, dims.customer, "customer_id", "customer_id", "customer_key", False), dims)


def _judged(joined: DataFrame, dims: Dimensions) -> DataFrame:
    joined = lookup_key(joined, dims.product, "product_id", "product_id", "product_key", False)
    reason = F.when(F.col("_has_header").isNull(), "no_header").when(F.col("product_key").isNull(), "no_product") \
        .when(F.col("customer_key").isNull(), "no_customer")
    return joined.withColumn("reason", reason)


def measured_lines(judged: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Judged lines with the columns of the fact."""
    return _with_measures(judged, "amount", (*carry, "reason", "product_id", "customer_id", LINE))


def load_counts(judged: DataFrame) -> dict[str, int]:
    """Of a load: fact rows, rejected lines, lines without a line id, and line ids that several lines have."""
    no_id = F.col("sales_order_detail_id").isNull()
    # Few lines are rejected or lack an id, so only these are told apart one by one.
    of_line = judged.where(F.col("reason").isNotNull() | no_id).groupBy(LINE).agg(
        F.max(F.col("reason").isNotNull()).alias("rejected"), F.max(no_id).alias("no_id"))
    of_id = judged.groupBy("sales_order_detail_id").agg(
        F.count_if(F.col("reason").isNull()).alias("written"), (F.min(LINE) < F.max(LINE)).alias("repeated"))
    counts = of_id.agg(F.sum("written").alias("rows_written"), F.count_if(~no_id & F.col("repeated")).alias("repeated_line_ids")) \
        .crossJoin(of_line.agg(F.count_if("rejected").alias("rows_rejected"), F.count_if("no_id").alias("null_line_ids"))).first()
    return {name: int(n or 0) for name, n in counts.asDict().items()}


def rejected_lines(judged: DataFrame) -> DataFrame:
    """The lines that cannot load, once each, with the first reason."""
    return judged.where(F.col("reason").isNotNull()).dropDuplicates([LINE]).select(
        "sales_order_detail_id", "sales_order_id", "product_id", "customer_id", "reason",
        *(c for c in LINE_SOURCE.names if c in judged.columns))


def key_fact_rows(rows: DataFrame, start: int) -> DataFrame:
    """Number new fact rows above ``start`` by line id, then the other columns. A line's file and number stay."""
    keyed = add_row_number(rows, list(FACT_COLUMNS[1:]), "fact_sales_order_detail_key", start=start)
    return keyed.select(*FACT_COLUMNS, *(c for c in LINE_SOURCE.names if c in rows.columns))


def load_fact_sales(
    details: DataFrame,
    headers: DataFrame,
    dims: Dimensions,
    existing: DataFrame | None = None,
    discount_kind: str = "amount",
) -> DataFrame:
    """The rows one incremental load appends to the fact, with their keys.

    Keys continue above the largest key in ``existing``. The result depends on
    ``existing``; evaluate it before appending to that same table.
    """
    rows = fact_rows(details, headers, dims, existing, discount_kind)
    start = max_key(existing, "fact_sales_order_detail_key") if existing is not None else 0
    return key_fact_rows(rows, start)


def with_order_year(fact: DataFrame) -> DataFrame:
    """The fact with its storage partition column, the year of the order date key."""
    return fact.withColumn("order_year", (F.col("order_date_key") / 10000).cast("int"))


def judged_order_lines(
    details: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Order lines with the first reason to drop them, NULL for lines that load.

    Reasons in order: ``no_header`` (no header with the line's order id),
    ``no_product`` (product id NULL or unknown), ``no_customer`` (the header's
    customer NULL or unknown). A missing salesperson or territory never rejects.
    One row per order line; repeated lines repeat.
    """
    order_customers = (
        headers.select("sales_order_id", "customer_id")
        .filter(F.col("sales_order_id").isNotNull())
        .dropDuplicates(["sales_order_id", "customer_id"])
    )
    known_customers = (
        customers.select(F.col("customer_id").alias("_cust"))
        .filter(F.col("_cust").isNotNull())
        .distinct()
        .withColumn("_cust_known", F.lit(True))
    )
    order_status = order_customers.join(
        known_customers, order_customers["customer_id"] == known_customers["_cust"], "left"
    ).groupBy("sales_order_id").agg(
        F.max(F.col("_cust_known").isNotNull()).alias("_customer_known"),
        F.max("customer_id").alias("customer_id"),
    ).withColumn("_has_header", F.lit(True))
    known_products = (
        products.select(F.col("product_id").alias("_prod"))
        .filter(F.col("_prod").isNotNull())
        .distinct()
        .withColumn("_product_known", F.lit(True))
    )
    lines = details.select("sales_order_detail_id", "sales_order_id", "product_id", *carry)
    judged = lines.join(order_status, "sales_order_id", "left").join(
        known_products,
        lines["product_id"] == known_products["_prod"],
        "left",
    )
    reason = (
        F.when(F.col("_has_header").isNull(), "no_header")
        .when(F.col("_product_known").isNull(), "no_product")
        .when(~F.col("_customer_known"), "no_customer")
    )
    return judged.select(
        "sales_order_detail_id",
        "sales_order_id",
        "product_id",
        F.when(F.col("_has_header").isNotNull(), F.col("customer_id")).alias("customer_id"),
        reason.alias("reason"),
        *carry,
    )


def rejected_order_lines(
    details: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Order lines a fact load drops, with the first reason that applies."""
    return judged_order_lines(details, headers, products, customers, carry).filter("reason is not null")


def _date_key_sql(ts: str) -> str:
    d = f"CAST({ts} AS DATE)"
    return (
        f"CASE WHEN {d} >= DATE '1990-01-01' AND {d} < DATE '2099-01-01' "
        f"THEN CAST(strftime({d}, '%Y%m%d') AS INTEGER) END"
    )


# DuckDB statement of a first fact load (without the fact's surrogate key) over
# the feeds registered as views. Dimension rows are feed rows, so natural keys
# stand in for surrogate keys; repeated customer rows multiply lines as the
# customer dimension does.
FIRST_LOAD_FACT_SQL = f"""
WITH fact AS (
  SELECT d.sales_order_detail_id, d.sales_order_id, d.product_id, c.customer_id,
         sp.business_entity_id AS sales_person_id, st.territory_id AS territory_id,
         {_date_key_sql('h.order_date')} AS order_date_key,
         {_date_key_sql('h.due_date')} AS due_date_key,
         {_date_key_sql('h.ship_date')} AS ship_date_key,
         coalesce(trim(d.carrier_tracking_number, ' '), 'N/A') AS carrier_tracking_number,
         d.order_qty, d.unit_price, d.unit_price_discount,
         CAST((d.unit_price - d.unit_price_discount) * d.order_qty AS DECIMAL(18,2)) AS line_total,
         h.freight, h.tax_amt,
         CAST(h.sub_total + h.tax_amt + h.freight AS DECIMAL(19,4)) AS total_due
  FROM order_detail d
  JOIN order_header h ON d.sales_order_id = h.sales_order_id
  JOIN product p ON p.product_id = d.product_id
  JOIN individual_customer c ON c.customer_id = h.customer_id
  LEFT JOIN sales_person sp ON sp.business_entity_id = h.sales_person_id
  LEFT JOIN sales_territory st ON st.territory_id = h.territory_id
),
product_names AS (
  SELECT p.product_id, p.name AS product_name, p.standard_cost,
         coalesce(trim(cat.name, ' '), 'Uncategorized') AS category_name,
         coalesce(sub.name, 'Uncategorized') AS sub_category_name
  FROM product p
  LEFT JOIN product_subcategory sub ON p.product_subcategory_id = sub.product_subcategory_id
  LEFT JOIN product_category cat ON sub.product_category_id = cat.product_category_id
)
"""

FACT_SUMMARY_SQL = FIRST_LOAD_FACT_SQL + """
SELECT sales_order_detail_id, sales_order_id, product_id, customer_id, sales_person_id,
       territory_id, order_date_key, due_date_key, ship_date_key, carrier_tracking_number,
       order_qty, unit_price, unit_price_discount, line_total, freight, tax_amt, total_due
FROM fact
"""

REJECTED_ORDER_LINES_SQL = """
WITH headers AS (SELECT DISTINCT sales_order_id, customer_id FROM order_header)
SELECT d.sales_order_detail_id, d.sales_order_id, d.product_id,
       h.customer_id,
       CASE WHEN h.sales_order_id IS NULL THEN 'no_header'
            WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = d.product_id)
                 THEN 'no_product'
            ELSE 'no_customer' END AS reason
FROM order_detail d
LEFT JOIN headers h ON h.sales_order_id = d.sales_order_id
WHERE h.sales_order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = d.product_id)
   OR NOT EXISTS (SELECT 1 FROM individual_customer c WHERE c.customer_id = h.customer_id)
"""
