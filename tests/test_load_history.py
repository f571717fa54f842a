"""The stored calendar, rejected lines by load, and the snapshots of dimensions."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, data_dir, duck
from test_loads import feeds

from starmart import runs
from starmart.functions.calendar import build_calendar
from starmart.plans import load_history as LH
from starmart.plans.warehouse import Warehouse, load_warehouse


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_monthly_rejections_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(runs.fact_load_rejections_report(spark, folder), duck(folder), LH.MONTHLY_REJECTIONS_SQL)


def test_loaded_lines_are_not_rejected_later(spark, tmp_path):
    """Line 1 loads in January and comes again for an unknown product; line 2 is rejected first and loads later."""
    jan, feb = dt.datetime(2013, 1, 5), dt.datetime(2013, 2, 5)
    feeds = {
        "order_detail": spark.createDataFrame(
            [(1, 7, 10, jan), (1, 7, 99, feb), (2, 7, 99, jan), (2, 7, 10, feb), (None, 7, 99, feb), (None, 7, 99, feb), (3, 8, 10, feb)],
            "sales_order_detail_id long, sales_order_id long, product_id long, modified_date timestamp_ntz"),
        "order_header": spark.createDataFrame([(7, 1, jan), (7, 1, jan)], "sales_order_id long, customer_id long, order_date timestamp_ntz"),
        "product": spark.createDataFrame([(10,)], "product_id long"),
        "individual_customer": spark.createDataFrame([(1,)], "customer_id long"),
    }
    rejected = LH.store_monthly_rejections(Warehouse.create(spark, str(tmp_path)), feeds)
    january, february = dt.date(2013, 1, 1), dt.date(2013, 2, 1)
    assert {tuple(r) for r in LH.rejections_report(rejected).collect()} == {
        (january, "no_product", january, 1, 1), (february, "no_product", january, 2, 1), (february, "no_header", None, 1, 1)}


def test_snapshots_count_every_row(spark, sf_dir):
    rows = runs.dimension_snapshot_history(spark, sf_dir).collect()
    assert all(r.inserted + r.updated + r.unchanged + r.untouched == r.row_count for r in rows)
    days = spark.read.parquet(f"{sf_dir}/customer_delivery.parquet").select("delivered_on").distinct().count()
    customers = sorted((r for r in rows if r.dimension == "dim_customer"), key=lambda r: r.snapshot_no)
    assert [r.snapshot_no for r in customers] == list(range(1, days + 2))
    assert all(b.row_count == a.row_count + b.inserted for a, b in zip(customers, customers[1:]))
    assert {r.snapshot_no for r in rows if r.dimension in ("dim_territory", "dim_sales_person")} == {1}


def test_stored_calendar_has_all_marks(spark, sf_dir):
    days = runs.load_dim_date(spark, sf_dir)
    assert len(days.columns) == 37 and days.count() == 39812 == days.select("date_key").distinct().count()
    marked = {r.date_key for r in days.where("is_data_available = 1").collect()}
    assert marked == {r.order_date_key for r in runs._star(spark, sf_dir).fact.select("order_date_key").distinct().collect()
                      if r.order_date_key}
    assert [r.date_key for r in days.where("is_latest_data_available = 1").collect()] == [max(marked)]
    assert days.where("is_holiday_sl and holiday_sl is null").isEmpty() and not days.where("is_holiday_sl").isEmpty()


def test_stored_star_joins_in_sql(spark, tmp_path):
    wh = Warehouse.create(spark, str(tmp_path))
    load_warehouse(wh, feeds(spark))
    wh.publish_dimension("dim_date", build_calendar(spark))
    spark.sql(f"USE {wh.database}")
    joined = spark.sql("""
        SELECT d.year, p.product_name, c.customer_id, f.line_total FROM fact_sales f
        JOIN dim_date d ON d.date_key = f.order_date_key JOIN dim_product p USING (product_key)
        JOIN dim_customer c USING (customer_key) LEFT JOIN dim_sales_person s USING (sales_person_key)
        LEFT JOIN dim_territory t ON t.territory_key = f.territory_key""")
    found = joined.count()
    spark.sql("USE default")
    assert found == wh.fact().count() > 0
