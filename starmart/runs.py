"""Published jobs, each a function of ``(spark, source_dir)`` returning a DataFrame.

``source_dir`` holds the operational feeds as Parquet tables named after the
feed (``order_detail.parquet`` and so on). Jobs that store data write under a
fresh folder below the session's shared checkpoint folder and return what they
stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import cleansing as C
from starmart.functions.calendar import build_calendar
from starmart.operators import checks as K
from starmart.operators.components import connected_components
from starmart.operators.ordering import assign_surrogate_keys as _assign_keys
from starmart.operators.upsert import upsert_changes, upsert_scd1 as _upsert
from starmart.plans import approximate as AP
from starmart.plans import baskets as BA
from starmart.plans import calendar_marks as CM
from starmart.plans import customers as CU
from starmart.plans import dimensions as D
from starmart.plans import feed_reports as FR
from starmart.plans import load_history as LH
from starmart.plans import models as MO
from starmart.plans import order_charges as OC
from starmart.plans import partner_extract as PX
from starmart.plans import product_history as PH
from starmart.plans import publish as PB
from starmart.plans import refreshes as RF
from starmart.plans import reports as R
from starmart.plans import warehouse as W
from starmart.plans.facts import Dimensions
from starmart.plans.facts import rejected_order_lines as _rejected
from starmart.plans.replay import late_product_outcomes, reconcile_first_load, replay_monthly
from starmart.plans.star import Star, read_holidays
from starmart.schemas import FACT_COLUMNS, STAGING_ORDER
from starmart.session import new_run_folder
from starmart.sources import extract as X
from starmart.sources.feeds import feed_path, read_feeds, scan_source, scan_table
from starmart.streaming import feeds as ST


def _star(spark: SparkSession, source_dir: str) -> Star:
    return Star.from_source(spark, source_dir)


def _warehouse(spark: SparkSession, label: str) -> W.Warehouse:
    return W.Warehouse.create(spark, new_run_folder(spark, label))


def _publish_dimensions(wh: W.Warehouse, f: dict[str, DataFrame]) -> Dimensions:
    """Store the four dimensions as a first load would build them (no width gate)."""
    wh.publish_dimension("dim_customer", D.load_dim_customer(f["individual_customer"], f["customer_address"]))
    wh.publish_dimension("dim_product", D.load_dim_product(f["product"], f["product_subcategory"], f["product_category"]))
    wh.publish_dimension("dim_sales_person", D.load_dim_sales_person(f["sales_person"]))
    wh.publish_dimension("dim_territory", D.load_dim_territory(f["sales_territory"]))
    return wh.dimensions()


# ------------------------------------------------------------------ checks

def rejected_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    f = read_feeds(spark, source_dir, ["order_detail", "order_header", "product",
                                        "individual_customer"])
    return _rejected(f["order_detail"], f["order_header"], f["product"],
                     f["individual_customer"])


PRIMARY_KEYS = (
    ("individual_customer", "customer_id"),
    ("product", "product_id"),
    ("product_category", "product_category_id"),
    ("product_subcategory", "product_subcategory_id"),
    ("order_header", "sales_order_id"),
    ("order_detail", "sales_order_detail_id"),
    ("sales_person", "business_entity_id"),
    ("sales_territory", "territory_id"),
)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.check_primary_keys(
        [(t, scan_source(spark, source_dir, t), k) for t, k in PRIMARY_KEYS]
    )


FOREIGN_KEYS = (
    ("order_detail", "sales_order_id", "order_header", "sales_order_id"),
    ("order_detail", "product_id", "product", "product_id"),
    ("order_header", "customer_id", "individual_customer", "customer_id"),
    ("order_header", "sales_person_id", "sales_person", "business_entity_id"),
    ("order_header", "territory_id", "sales_territory", "territory_id"),
    ("sales_person", "territory_id", "sales_territory", "territory_id"),
    ("customer_address", "customer_id", "individual_customer", "customer_id"),
    ("product", "product_subcategory_id", "product_subcategory", "product_subcategory_id"),
    ("product_subcategory", "product_category_id", "product_category", "product_category_id"),
)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = read_feeds(spark, source_dir)
    return K.check_foreign_keys(
        [(c, feeds[c], col, p, feeds[p], pc) for c, col, p, pc in FOREIGN_KEYS]
    )


def check_column_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    f = read_feeds(spark, source_dir)
    L = K.Limit
    parts = [
        K.check_column_limits(f["individual_customer"], "individual_customer", [
            L("full_name", C.full_name("first_name", "last_name"), 100),
            L("title", C.default_title("title"), 10),
            L("phone_number", F.col("phone_number"), 20),
            L("email_address", F.col("email_address"), 50),
        ]),
        K.check_column_limits(f["customer_address"], "customer_address", [
            L("address_type", F.col("address_type"), 50),
            L("address_line", F.col("address_line1"), 50),
            L("city", F.col("city"), 50),
            L("state_province_name", F.col("state_province_name"), 50),
            L("postal_code", F.col("postal_code"), 20),
            L("country_region_name", F.col("country_region_name"), 50),
        ]),
        K.check_column_limits(f["product"], "product", [
            L("product_name", F.col("name"), 50),
            L("product_number", F.col("product_number"), 25),
            L("color", C.normalize_color("color"), 20),
            L("size", F.col("size"), 10),
            L("size_label", C.size_label("size", "size_unit_measure_code"), 10),
            L("size_unit_measure_code", F.col("size_unit_measure_code"), 10),
            L("weight_unit_measure_code", F.col("weight_unit_measure_code"), 10),
            *W.product_limits(),
        ]),
        K.check_column_limits(f["product_category"], "product_category", [
            L("category_name", F.trim(F.col("name")), 50),
        ]),
        K.check_column_limits(f["product_subcategory"], "product_subcategory", [
            L("sub_category_name", F.col("name"), 50),
        ]),
        K.check_column_limits(f["sales_territory"], "sales_territory", [
            L("territory_name", F.trim(F.col("name")), 50),
            L("country_region_code", F.trim(F.col("country_region_code")), 10),
            L("region_group", F.trim(F.col("region_group")), 50),
        ]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.duplicate_versions(scan_source(spark, source_dir, "individual_customer"),
                                "customer_id")


FEED_PROFILE_TABLES = (
    "order_detail", "order_header", "product", "product_subcategory", "product_category",
    "individual_customer", "customer_address", "sales_person", "sales_territory",
    "holiday_list", "detail_extract",
)


def feed_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [K.profile_columns(scan_source(spark, source_dir, t), t) for t in FEED_PROFILE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _identity_clusters(customers: DataFrame) -> DataFrame:
    """(customer_id, cluster_id, cluster_size) of the ids that share an email address or phone number with another."""
    email = F.lower(F.regexp_replace(F.col("email_address"), r"(?U)^\s+|\s+$", ""))
    digits = F.regexp_replace(F.col("phone_number"), "[^0-9]", "")
    edges = customers.select(
        "customer_id", F.when(email != "", F.concat(F.lit("e:"), email)).alias("value")
    ).unionByName(customers.select(
        "customer_id",
        F.when(F.length(digits) >= 7, F.concat(F.lit("p:"), digits)).alias("value"),
    ))
    comps = connected_components(edges, "customer_id", "value")
    sizes = comps.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comps.join(sizes, "component").filter(F.col("cluster_size") >= 2).select(
        F.col("id").alias("customer_id"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return _identity_clusters(scan_source(spark, source_dir, "individual_customer"))


def customer_golden_records(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = scan_source(spark, source_dir, "individual_customer")
    return CU.golden_records(customers, _identity_clusters(customers), scan_source(spark, source_dir, "order_header"))


# ------------------------------------------------------------------ extract

def _extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_source(spark, source_dir, "detail_extract")


def parse_detail_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The valid records, also staged as order lines; invalid lines go to a quarantine table."""
    folder = new_run_folder(spark, "extract")
    return X.load_extract(_extract_lines(spark, source_dir), f"{folder}/order_detail", f"{folder}/quarantine")


def extract_line_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.extract_line_errors(_extract_lines(spark, source_dir))


# ------------------------------------------------------------------ keys and upserts

def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = scan_source(spark, source_dir, "individual_customer")
    return _assign_keys(customers, "customer_key", "customer_id")


def upsert_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territories with even ids loaded first and renamed 'old', then every
    territory upserted; returns the stored dimension after the switch."""
    territories = scan_source(spark, source_dir, "sales_territory")
    wh = _warehouse(spark, "upsert_scd1")
    first = D.load_dim_territory(territories.filter(F.col("territory_id") % 2 == 0))
    wh.publish_dimension("dim_territory", first.withColumn("territory_name", F.lit("old")))
    updated = _upsert(wh.dimension("dim_territory"), D.clean_territories(territories),
                      "territory_id", "territory_key")
    wh.publish_dimension("dim_territory", updated)
    return wh.dimension("dim_territory")


def dimension_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    territories = scan_source(spark, source_dir, "sales_territory")
    people = scan_source(spark, source_dir, "sales_person")
    t_src = D.clean_territories(territories)
    p_src = D.clean_sales_people(people)
    t_target = D.load_dim_territory(territories.filter(F.col("territory_id") % 2 == 1))
    p_target = D.load_dim_sales_person(people.filter(F.col("business_entity_id") % 2 == 1))
    t = upsert_changes(t_target, t_src, "territory_id",
                       ["territory_name", "country_region_code", "region_group"])
    p = upsert_changes(p_target, p_src, "sales_person_id",
                       ["territory_id", "sales_quota", "bonus", "commission_pct", "sales_ytd",
                        "sales_last_year"])
    return t.select(F.lit("dim_territory").alias("dimension"), "*").unionByName(
        p.select(F.lit("dim_sales_person").alias("dimension"), "*")
    )


# ------------------------------------------------------------------ dimensions

def load_dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, "dim_territory")
    W.load_territory_step(wh, read_feeds(spark, source_dir, ["sales_territory"]))
    return wh.dimension("dim_territory")


def load_dim_sales_person(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, "dim_sales_person")
    W.load_sales_person_step(wh, read_feeds(spark, source_dir, ["sales_person"]))
    return wh.dimension("dim_sales_person")


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension a first load builds. The stored load
    (:func:`starmart.plans.warehouse.load_customer_step`) refuses to write it
    while any value exceeds its column width."""
    return _star(spark, source_dir).dim_customer


def load_dim_customer_all_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    f = read_feeds(spark, source_dir, ["individual_customer", "customer_address"])
    cleaned = D.clean_customers(f["individual_customer"], f["customer_address"], "all").select(
        "customer_id", "full_name", "address_type", "address_line", "city", "postal_code"
    )
    return _assign_keys(cleaned, "customer_key", "customer_id")


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension a first load builds. The stored load
    (:func:`starmart.plans.warehouse.load_product_step`) refuses to write it
    while any weight in grams overflows its column."""
    return _star(spark, source_dir).dim_product


def load_dim_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versions of each product over its deliveries, stored as a table of the warehouse."""
    wh = _warehouse(spark, "product_history")
    wh.publish_dimension("dim_product_history", _product_versions(spark, source_dir))
    return wh.dimension("dim_product_history")


def _product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ("product", "product_delivery", "product_subcategory", "product_category")
    return PH.product_versions(*(scan_source(spark, source_dir, name) for name in names))


# ------------------------------------------------------------------ calendar

def mark_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    cal = CM.mark_holidays(build_calendar(spark), read_holidays(spark, source_dir))
    return cal.select("date_key", "is_holiday_sl", "holiday_sl")


def mark_data_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    cal = CM.mark_data_availability(star.calendar, star.fact)
    return cal.select("date_key", "is_data_available", "is_latest_data_available")


def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the calendar, with holidays and the days that have orders marked, as a dimension."""
    star = _star(spark, source_dir)
    calendar = CM.mark_holidays(build_calendar(spark), read_holidays(spark, source_dir))
    wh = _warehouse(spark, "calendar")
    wh.publish_dimension("dim_date", CM.mark_data_availability(calendar, star.fact))
    return wh.dimension("dim_date")


# ------------------------------------------------------------------ load history

def fact_load_rejections_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that monthly fact loads reject, stored for each load and counted by reason and order month."""
    rejected = LH.store_monthly_rejections(_warehouse(spark, "rejections"), read_feeds(spark, source_dir))
    return LH.rejections_report(rejected)


def dimension_snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshots that the first load and later deliveries write of each dimension, with what changed."""
    feeds = read_feeds(spark, source_dir)
    addresses, levels = feeds["customer_address"], (feeds["product_subcategory"], feeds["product_category"])
    wh = _warehouse(spark, "snapshots")
    LH.publish_first(wh, "dim_customer", D.load_dim_customer(feeds["individual_customer"], addresses))
    LH.publish_first(wh, "dim_product", D.load_dim_product(feeds["product"], *levels))
    LH.publish_first(wh, "dim_sales_person", D.load_dim_sales_person(feeds["sales_person"]))
    LH.publish_first(wh, "dim_territory", D.load_dim_territory(feeds["sales_territory"]))
    LH.upsert_deliveries(wh, "dim_customer", scan_source(spark, source_dir, "customer_delivery"), "customer_id",
                         "customer_key", lambda rows: D.clean_customers(rows, addresses))
    LH.upsert_deliveries(wh, "dim_product", scan_source(spark, source_dir, "product_delivery"), "product_id",
                         "product_key", lambda rows: D.clean_products(rows, *levels))
    return LH.snapshot_history(wh)


# ------------------------------------------------------------------ fact loads

def _stored_fact(wh: W.Warehouse) -> DataFrame:
    return wh.fact().select(*FACT_COLUMNS)


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of every order line into an empty, stored fact."""
    wh, f = _warehouse(spark, "fact_sales"), read_feeds(spark, source_dir)
    W.load_fact_step(wh, f["order_detail"], f["order_header"], _publish_dimensions(wh, f))
    return _stored_fact(wh)


def load_fact_sales_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """A load of the lines modified before 2013, then a load of all lines."""
    wh, f = _warehouse(spark, "fact_incremental"), read_feeds(spark, source_dir)
    dims, details = _publish_dimensions(wh, f), f["order_detail"]
    first = details.filter(F.col("modified_date") < F.lit("2013-01-01").cast("timestamp_ntz"))
    for batch in (first, details):
        W.load_fact_step(wh, batch, f["order_header"], dims)
    return _stored_fact(wh)


def resume_fact_load_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """A load that committed only the lower half of orders, then a full rerun."""
    wh, f = _warehouse(spark, "fact_resume"), read_feeds(spark, source_dir)
    dims, details = _publish_dimensions(wh, f), f["order_detail"]
    bounds = details.agg(F.min("sales_order_id"), F.max("sales_order_id")).first()
    partial = details.filter(F.col("sales_order_id") <= (bounds[0] + bounds[1]) // 2)
    for batch in (partial, details):
        W.load_fact_step(wh, batch, f["order_header"], dims)
    return wh.fact().select("sales_order_detail_id", "sales_order_id", "product_key",
                            "customer_key", "line_total", "total_due")


def monthly_incremental_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replays the line history as one incremental load per month of modified date."""
    wh, f = _warehouse(spark, "fact_replay"), read_feeds(spark, source_dir)
    replay_monthly(wh, f["order_detail"], f["order_header"], _publish_dimensions(wh, f))
    return wh.fact().select(
        "fact_sales_order_detail_key", "sales_order_detail_id", "sales_order_id", "product_key",
        "customer_key", "order_date_key", "line_total", "total_due",
    )


def allocate_order_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax and freight of each order, spread over its rows in the stored fact; refuses to store shares that don't add up."""
    wh, f = _warehouse(spark, "order_charges"), read_feeds(spark, source_dir)
    W.load_fact_step(wh, f["order_detail"], f["order_header"], _publish_dimensions(wh, f))
    shares = wh.read_snapshot(wh.write_snapshot("order_charges", OC.allocate_order_charges(wh.fact())))
    if not OC.wrong_sums(shares, wh.fact()).isEmpty():
        raise W.CheckFailed("the shares of an order do not add up to its charges")
    return shares


def load_partner_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact rows that came from the reseller's files, loaded after the regular order lines."""
    wh, f = _warehouse(spark, "partner_extract"), read_feeds(spark, source_dir)
    W.load_fact_step(wh, f["order_detail"], f["order_header"], _publish_dimensions(wh, f))
    PX.load_extract_lines(wh, f["order_detail"], f["order_header"], _extract_lines(spark, source_dir))
    return wh.fact().where("file_name is not null").select(
        "file_name", "line_number", *(c for c in FACT_COLUMNS[1:] if c not in ("freight", "tax_amt")))


def _refreshed(spark: SparkSession, source_dir: str, label: str) -> W.Warehouse:
    """A warehouse after a run for each delivery day and a last one."""
    wh = _warehouse(spark, label)
    RF.refresh_by_delivery(wh, read_feeds(spark, source_dir), *(
        scan_source(spark, source_dir, f"{name}_delivery") for name in ("customer", "product")))
    return wh


def refresh_warehouse_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after all deliveries, with the run that added each row."""
    wh = _refreshed(spark, source_dir, "deliveries")
    return RF.with_natural_keys(wh, wh.fact()).select(
        "load_no", "sales_order_detail_id", "sales_order_id", "product_key", "product_id", "customer_key", "customer_id",
        "sales_person_key", "territory_key", "order_date_key", "order_qty", "line_total", "total_due")


def refresh_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The summary of sales by month, category and territory after all deliveries."""
    return _refreshed(spark, source_dir, "sales_summary").dimension(RF.SUMMARY)


def withdraw_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after all deliveries and the withdrawal of the third day's, if there is one."""
    wh = _refreshed(spark, source_dir, "withdrawal")
    deliveries = [scan_source(spark, source_dir, f"{name}_delivery") for name in ("customer", "product")]
    for day in RF.delivery_days(*deliveries)[2:3]:
        RF.withdraw_delivery(wh, read_feeds(spark, source_dir), *deliveries, day)
    return wh.fact().join(wh.dimension("dim_product").select("product_key", "product_id", "list_price"), "product_key") \
        .join(wh.dimension("dim_customer").select("customer_key", "customer_id", "full_name", "phone_number"), "customer_key") \
        .select("load_no", "sales_order_detail_id", "sales_order_id", "product_key", "product_id", "list_price",
                "customer_key", "customer_id", "full_name", "phone_number", "line_total")


def sales_by_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _refreshed(spark, source_dir, "version_sales")
    return PH.sales_by_version(_product_versions(spark, source_dir), RF.with_natural_keys(wh, wh.fact()))


def publish_sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages the feeds from a source database, loads the star without rows that are too wide, and returns the flat table."""
    wh = _warehouse(spark, "sales_star")
    source = f"{wh.database}_source"
    spark.sql(f"CREATE DATABASE {source}")
    for feed in STAGING_ORDER:
        spark.sql(f"CREATE TABLE {source}.{feed} USING parquet LOCATION '{feed_path(source_dir, feed)}'")
    W.stage_sources(spark, source, wh, scan=scan_table)
    return PB.publish_star(wh, wh.staged_feeds())


def late_arriving_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of late products: rejected in the first run, loaded in the second."""
    return late_product_outcomes(_warehouse(spark, "late_product"),
                                 read_feeds(spark, source_dir))


def staged_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile_first_load(_star(spark, source_dir))


def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, "staging")
    return W.stage_sources(spark, source_dir, wh)


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the gated warehouse load on the feeds and returns its step report.

    The load raises when a step fails; the report it wrote first is returned.
    """
    wh = _warehouse(spark, "warehouse")
    try:
        return W.load_warehouse(wh, read_feeds(spark, source_dir))
    except W.StepFailed as failure:
        return wh.read_report(failure.report_path)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages the feeds and loads the warehouse; returns the combined step report."""
    wh = _warehouse(spark, "refresh")
    try:
        return W.refresh_warehouse(spark, source_dir, wh)
    except W.StepFailed as failure:
        return wh.read_report(failure.report_path)


# ------------------------------------------------------------------ star reports

def monthly_revenue_by_category(spark, source_dir):
    return R.monthly_revenue_by_category(_star(spark, source_dir))


def sales_trend_monthly(spark, source_dir):
    return R.sales_trend(_star(spark, source_dir), "month")


def sales_trend_quarterly(spark, source_dir):
    return R.sales_trend(_star(spark, source_dir), "quarter")


def sales_trend_weekly(spark, source_dir):
    return R.sales_trend(_star(spark, source_dir), "week")


def top_products(spark, source_dir):
    return R.top_products(_star(spark, source_dir), 10)


def top_products_per_category(spark, source_dir):
    return R.top_products_per_category(_star(spark, source_dir), 3)


def year_over_year_by_category(spark, source_dir):
    return R.year_over_year_by_category(_star(spark, source_dir))


def revenue_rollup_region_territory_year(spark, source_dir):
    return R.revenue_rollup_region_territory_year(_star(spark, source_dir))


def order_amounts_per_month(spark, source_dir):
    return R.order_amounts_per_month(_star(spark, source_dir))


def product_abc_classes(spark, source_dir):
    return R.product_abc_classes(_star(spark, source_dir))


def daily_revenue_moving_average(spark, source_dir):
    return R.daily_revenue_moving_average(_star(spark, source_dir))


def weekday_weekend_revenue(spark, source_dir):
    return R.weekday_weekend_revenue(_star(spark, source_dir))


def holiday_revenue_lift(spark, source_dir):
    return R.holiday_revenue_lift(_star(spark, source_dir), read_holidays(spark, source_dir))


def discount_impact_by_category(spark, source_dir):
    return R.discount_impact_by_category(_star(spark, source_dir))


def product_margin_by_subcategory(spark, source_dir):
    return R.product_margin_by_subcategory(_star(spark, source_dir))


def salesperson_commission(spark, source_dir):
    return R.salesperson_commission(_star(spark, source_dir))


def shipping_lead_time_by_territory(spark, source_dir):
    return R.shipping_lead_time_by_territory(_star(spark, source_dir))


def sales_performance_by_person(spark, source_dir):
    return R.sales_performance_by_person(_star(spark, source_dir))


def sales_performance_by_territory(spark, source_dir):
    return R.sales_performance_by_territory(_star(spark, source_dir))


def sales_person_ytd_reconciliation(spark, source_dir):
    return R.sales_person_ytd_reconciliation(_star(spark, source_dir))


def revenue_by_customer_geography(spark, source_dir):
    return R.revenue_by_customer_geography(_star(spark, source_dir))


def revenue_by_gender_and_promotion(spark, source_dir):
    return R.revenue_by_gender_and_promotion(_star(spark, source_dir))


def customer_lifetime_value(spark, source_dir):
    return CU.customer_lifetime_value(_star(spark, source_dir))


def rfm_segments(spark, source_dir):
    return CU.rfm_segments(_star(spark, source_dir))


def customer_cohort_retention(spark, source_dir):
    return CU.customer_cohort_retention(_star(spark, source_dir))


def new_vs_returning_customers(spark, source_dir):
    return CU.new_vs_returning_customers(_star(spark, source_dir))


def product_pair_affinity(spark, source_dir):
    return BA.product_pair_affinity(_star(spark, source_dir))


# ------------------------------------------------------------------ feed reports

def open_order_backlog(spark, source_dir):
    return FR.open_order_backlog(scan_source(spark, source_dir, "order_header"))


def late_arriving_lines(spark, source_dir):
    return FR.late_arriving_lines(scan_source(spark, source_dir, "order_detail"),
                                  scan_source(spark, source_dir, "order_header"))


def salesperson_territory_mismatch(spark, source_dir):
    return FR.salesperson_territory_mismatch(scan_source(spark, source_dir, "order_header"),
                                             scan_source(spark, source_dir, "sales_person"))


def order_subtotal_mismatch(spark, source_dir):
    return FR.order_subtotal_mismatch(scan_source(spark, source_dir, "order_header"),
                                      scan_source(spark, source_dir, "order_detail"))


def price_anomaly_lines(spark, source_dir):
    return FR.price_anomaly_lines(scan_source(spark, source_dir, "order_detail"),
                                  scan_source(spark, source_dir, "product"))


# ------------------------------------------------------------------ streams

def _stream_folders(spark: SparkSession, label: str) -> ST.StreamFolders:
    return ST.StreamFolders(new_run_folder(spark, label))


def _feed_file(source_dir: str, feed: str) -> ST.FeedFiles:
    # As a pattern, the name stands for one file and for a folder of part files alike.
    return ST.FeedFiles(f"{source_dir.rstrip('/')}/{{{feed}.parquet}}")


def stream_dedup_order_lines(spark, source_dir):
    return ST.dedup_order_lines(spark, _feed_file(source_dir, "order_detail"),
                                _stream_folders(spark, "stream_dedup"))


def stream_late_line_alerts(spark, source_dir):
    return ST.late_line_alerts(spark, _feed_file(source_dir, "order_detail"),
                               scan_source(spark, source_dir, "order_header"),
                               _stream_folders(spark, "stream_late_alerts"))


def stream_daily_line_revenue(spark, source_dir):
    return ST.daily_line_revenue(spark, _feed_file(source_dir, "order_detail"),
                                 scan_source(spark, source_dir, "order_header"),
                                 _stream_folders(spark, "stream_daily_revenue"))


def stream_customer_order_totals(spark, source_dir):
    return ST.customer_order_totals(spark, _feed_file(source_dir, "order_header"),
                                    _stream_folders(spark, "stream_customer_totals"))


def stream_extract_ingest(spark, source_dir):
    return ST.ingest_extract(spark, _feed_file(source_dir, "detail_extract"),
                             _stream_folders(spark, "stream_extract"))


def stream_fact_load(spark, source_dir):
    star = _star(spark, source_dir)
    dims = Dimensions(star.dim_customer.checkpoint(), star.dim_product.checkpoint(),
                      star.dim_sales_person.checkpoint(), star.dim_territory.checkpoint())
    f = star.feeds
    return ST.continuous_fact_load(
        spark, _feed_file(source_dir, "order_detail"), f["order_header"], dims, f["product"],
        f["individual_customer"], _stream_folders(spark, "stream_fact"),
    )


# ------------------------------------------------------------------ approximate figures

def approx_distinct_customers_monthly(spark, source_dir):
    return AP.approx_distinct_customers_monthly(scan_source(spark, source_dir, "order_header"))


def approx_order_value_quantiles(spark, source_dir):
    return AP.approx_order_value_quantiles(scan_source(spark, source_dir, "order_header"))


def heavy_hitter_products(spark, source_dir):
    return AP.heavy_hitter_products(scan_source(spark, source_dir, "order_detail"))


def approx_revenue_by_territory_sample(spark, source_dir):
    return AP.approx_revenue_by_territory_sample(scan_source(spark, source_dir, "order_detail"),
                                                 scan_source(spark, source_dir, "order_header"))


# ------------------------------------------------------------------ models

def customer_segments_kmeans(spark, source_dir):
    return MO.customer_segments_kmeans(_star(spark, source_dir))


def product_demand_forecast(spark, source_dir):
    f = read_feeds(spark, source_dir, ["order_detail", "order_header", "product"])
    return MO.product_demand_forecast(f["order_detail"], f["order_header"], f["product"])


def product_recommendations(spark, source_dir):
    f = read_feeds(spark, source_dir,
                   ["order_detail", "order_header", "individual_customer", "product"])
    return MO.product_recommendations(f["order_detail"], f["order_header"],
                                      f["individual_customer"], f["product"])


def customer_churn_prediction(spark, source_dir):
    f = read_feeds(spark, source_dir,
                   ["order_detail", "order_header", "individual_customer", "customer_address"])
    return MO.customer_churn_prediction(f["order_detail"], f["order_header"],
                                        f["individual_customer"], f["customer_address"])


def product_category_inference(spark, source_dir):
    """Subcategories for products that lack one, learned from the names that all products have after their deliveries."""
    f = read_feeds(spark, source_dir, ["product", "product_delivery", "product_subcategory"])
    return MO.product_category_inference(PH.latest_products(f["product"], f["product_delivery"]), f["product_subcategory"])


def _foreign_key_sql() -> str:
    parts = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        parts.append(f"""
SELECT '{child}.{column}' AS child, '{parent}.{parent_column}' AS parent,
       count(*) AS child_rows, count(*) FILTER (WHERE c.{column} IS NULL) AS null_refs,
       count(*) FILTER (WHERE c.{column} IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.{column}) FILTER (WHERE c.{column} IS NOT NULL AND p.k IS NULL)
         AS orphan_values
FROM {child} c LEFT JOIN (SELECT DISTINCT {parent_column} AS k FROM {parent}) p
  ON c.{column} = p.k""")
    return "\nUNION ALL\n".join(parts)


# DuckDB statement of check_foreign_keys over the feeds registered as views.
CHECK_FOREIGN_KEYS_SQL = _foreign_key_sql()
