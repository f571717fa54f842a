"""Multi-run fact loads: monthly replay, late-arriving products and the
accounting of every staged line after a load.

Order lines are tagged once with a stable line tag (checkpointed, so the tag
does not change between evaluations); fact rows carry the tag, which lets each
outcome be counted per source line without comparing row contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ordering import add_row_number
from starmart.plans import dimensions as D
from starmart.plans.facts import (
    Dimensions,
    fact_rows,
    key_fact_rows,
    rejected_order_lines,
)
from starmart.plans.star import Star
from starmart.plans.warehouse import Warehouse
from starmart.schemas import FACT_COLUMNS

LINE_TAG = "_line_tag"
MONTH = "_month"


def tag_lines(details: DataFrame) -> DataFrame:
    """Order lines with a stable per-row tag, stored in the checkpoint folder."""
    return details.withColumn(LINE_TAG, F.monotonically_increasing_id()).checkpoint()


def _append_keyed(wh: Warehouse, rows: DataFrame, start: int) -> int:
    keyed = key_fact_rows(rows, start).checkpoint()
    n = keyed.count()
    if n:
        wh.append_fact(keyed)
    return n


def replay_monthly(wh: Warehouse, details: DataFrame, headers: DataFrame, dims: Dimensions) -> int:
    """Load the lines month by month of modified date, into an empty fact. Returns the number of loads.

    Headers and dimensions are complete in every month, so a line id is loaded in its
    first month with a loadable line, and its lines of later months are skipped. So all
    months are computed and written in one pass; then each is committed as a load of its own.
    """
    months = details.withColumn(MONTH, F.date_format("modified_date", "yyyy-MM"))
    rows = fact_rows(months, headers, dims, carry=(MONTH,))
    first = rows.where("sales_order_detail_id is not null").groupBy("sales_order_detail_id").agg(F.min(MONTH).alias("_first"))
    loaded = rows.join(first, "sales_order_detail_id", "left").where(F.col("_first").isNull() | (F.col("_first") == F.col(MONTH)))
    in_month = [F.col(c).asc_nulls_last() for c in (MONTH, *FACT_COLUMNS[1:])]
    month_no = F.regexp_replace(MONTH, "-", "").cast("int")
    # Each month's keys follow those of the month before.
    keyed = add_row_number(loaded.checkpoint(), in_month, FACT_COLUMNS[0], bucket_on=month_no)
    return wh.append_loads(keyed.select(*FACT_COLUMNS, MONTH), MONTH)


def late_product_outcomes(wh: Warehouse, feeds: dict[str, DataFrame]) -> DataFrame:
    """Run 1 without the products whose id is divisible by 10, run 2 with all.

    Counts, per outcome, the order lines and the fact rows they produced:
    ``loaded_run1``; and, over lines of those products that have a header and a
    customer, ``rejected_run1`` and ``loaded_run2``.
    """
    details = tag_lines(feeds["order_detail"])
    headers = feeds["order_header"]
    products = feeds["product"]
    customers, addresses = feeds["individual_customer"], feeds["customer_address"]
    dim_customer = D.load_dim_customer(customers, addresses)
    dim_sp = D.load_dim_sales_person(feeds["sales_person"])
    dim_t = D.load_dim_territory(feeds["sales_territory"])
    sub, cat = feeds["product_subcategory"], feeds["product_category"]

    wh.publish_dimension("dim_product",
                         D.load_dim_product(products.filter(F.col("product_id") % 10 != 0), sub, cat))
    dims1 = Dimensions(dim_customer, wh.dimension("dim_product"), dim_sp, dim_t)
    run1 = fact_rows(details, headers, dims1, None, carry=(LINE_TAG,)).checkpoint()
    n1 = _append_keyed(wh, run1.drop(LINE_TAG), 0)

    wh.publish_dimension("dim_product",
                         D.load_dim_product(products, sub, cat, wh.dimension("dim_product")))
    dims2 = Dimensions(dim_customer, wh.dimension("dim_product"), dim_sp, dim_t)
    run2 = fact_rows(details, headers, dims2, wh.fact(), carry=(LINE_TAG,)).checkpoint()
    _append_keyed(wh, run2.drop(LINE_TAG), n1)

    known_orders = headers.select("sales_order_id", "customer_id").join(
        customers.select("customer_id").distinct(), "customer_id", "left_semi"
    ).select("sales_order_id").distinct()
    late = details.filter(F.col("product_id") % 10 == 0).join(
        known_orders, "sales_order_id", "left_semi"
    ).select(LINE_TAG)
    run2_late = run2.join(late, LINE_TAG, "left_semi")
    spark = wh.spark
    out = [
        ("loaded_run1", run1.select(F.count_distinct(LINE_TAG), F.count("*"))),
        ("rejected_run1", late.select(F.count("*"), F.lit(0).cast("long"))),
        ("loaded_run2", run2_late.select(F.count_distinct(LINE_TAG), F.count("*"))),
    ]
    rows = []
    for name, df in out:
        lines, facts = df.first()
        rows.append((name, int(lines), int(facts)))
    return spark.createDataFrame(rows, "outcome string, lines bigint, fact_rows bigint")


OUTCOMES = ("loaded", "already_present", "no_header", "no_product", "no_customer")


def reconcile_first_load(star: Star) -> DataFrame:
    """Every order line of a first load as loaded or rejected by reason.

    ``already_present`` is always 0 on a first load. Counts per outcome: order
    lines, fact rows they produced, lines with a NULL id and lines whose id
    occurs more than once.
    """
    feeds = star.feeds
    details = tag_lines(feeds["order_detail"])
    produced = fact_rows(details, feeds["order_header"], star.dimensions(), None,
                         carry=(LINE_TAG,)).groupBy(LINE_TAG).agg(F.count("*").alias("_facts"))
    rejected = rejected_order_lines(details, feeds["order_header"], feeds["product"],
                                    feeds["individual_customer"], carry=(LINE_TAG,)).select(
        LINE_TAG, "reason"
    )
    repeats = details.filter(F.col("sales_order_detail_id").isNotNull()).groupBy(
        "sales_order_detail_id"
    ).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select(
        "sales_order_detail_id", F.lit(True).alias("_repeated")
    )
    lines = (
        details.select(LINE_TAG, "sales_order_detail_id")
        .join(produced, LINE_TAG, "left")
        .join(rejected, LINE_TAG, "left")
        .join(repeats, "sales_order_detail_id", "left")
        .withColumn("outcome", F.coalesce(
            F.col("reason"), F.when(F.col("_facts").isNotNull(), F.lit("loaded"))
        ))
    )
    per = lines.groupBy("outcome").agg(
        F.count("*").alias("detail_rows"),
        F.coalesce(F.sum("_facts"), F.lit(0)).cast("long").alias("fact_rows"),
        F.count_if(F.col("sales_order_detail_id").isNull()).alias("null_line_ids"),
        F.count_if(F.col("_repeated").isNotNull()).alias("repeated_line_ids"),
    )
    names = star.spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return names.join(per, "outcome", "left").select(
        "outcome",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("detail_rows", "fact_rows", "null_line_ids", "repeated_line_ids")],
    )
