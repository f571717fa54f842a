"""Stored load sequences on small feeds built in the test, with odd rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans.warehouse import Warehouse
from starmart.plans import warehouse as W
from starmart.plans.replay import replay_monthly
from starmart.schemas import STAGING_SCHEMAS

TS = dt.datetime(2013, 1, 22, 9, 30)


def feeds(spark, long_phone=False, heavy_product=False):
    """Made-up operational feeds: three customers (one with two addresses), two
    products, one order with a repeated line id, one line without a header."""
    schema = STAGING_SCHEMAS

    def df(name, rows):
        return spark.createDataFrame(rows, schema[name])

    phone = "555-0100-0000-0000-0000-1" if long_phone else "555-0100"
    weight = Decimal("22949.91") if heavy_product else Decimal("2.50")
    return {
        "individual_customer": df("individual_customer", [
            (1, None, "Ada", None, "Li", "f", phone, "Cell", "ada@example.com", 1),
            (2, "Dr.", None, None, "Bo", " M", "555-0200", None, None, None),
            (3, "", "Cy", None, None, "M", None, None, "cy@example.com", 7),
        ]),
        "customer_address": df("customer_address", [
            (1, "Home", "1 Main", None, "Town", "State", "0001", "Land"),
            (1, "Billing", "9 Side", None, "Town", "State", "0001", "Land"),
            (99, "Home", "x", None, "x", "x", "x", "x"),
        ]),
        "product": df("product", [
            (10, "Bike", "PN-10", True, True, "Multi", 1, 1, Decimal("5"), Decimal("10"), "42",
             "CM ", weight, "LB ", 100),
            (20, "Helmet", "PN-20", False, True, None, 1, 1, None, Decimal("20"), None, None,
             None, None, None),
        ]),
        "product_category": df("product_category", [(1, " Bikes ", TS)]),
        "product_subcategory": df("product_subcategory", [(100, 1, " Road", TS)]),
        "order_detail": df("order_detail", [
            (500, 5001, " T1 ", 2, 10, Decimal("10.00"), Decimal("1.00"), Decimal("0"), TS),
            (500, 5001, None, 1, 20, Decimal("20.00"), Decimal("0"), None, TS),
            (500, None, "  ", 1, 20, Decimal("20.00"), Decimal("0"), None, TS),
            (501, 5011, None, 1, 10, Decimal("10.00"), Decimal("0"), None, TS),
            (777, 7771, None, 1, 10, Decimal("10.00"), Decimal("0"), None, TS),
            (502, 5021, None, 1, 30, Decimal("10.00"), Decimal("0"), None, TS),
        ]),
        "order_header": df("order_header", [
            (500, TS, TS + dt.timedelta(days=12), None, "SO500", None, "AC1", 1, 4, 3,
             Decimal("100"), Decimal("8"), Decimal("2"), Decimal("0"), TS),
            (501, TS, None, TS, "SO501", None, "AC9", 9, None, None,
             Decimal("10"), None, Decimal("1"), Decimal("0"), TS),
            (502, TS, None, None, "SO502", None, "AC2", 2, None, None,
             Decimal("10"), Decimal("1"), Decimal("1"), Decimal("0"), TS),
        ]),
        "sales_person": df("sales_person", [(4, None, None, Decimal("1"), Decimal("0.01"),
                                             Decimal("5"), None)]),
        "sales_territory": df("sales_territory", [(3, " North ", " US", "America ")]),
    }


@pytest.fixture()
def wh(spark):
    return W.Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-"))


def test_first_load_and_rerun(spark, wh):
    f = feeds(spark)
    report = {r.step_name: r for r in W.load_warehouse(wh, f).collect()}
    assert [report[s].status for s in W.WAREHOUSE_STEPS] == ["ok"] * 5
    fact = wh.fact()
    # Lines 5001 (twice, repeated id), the NULL-id line; 501 has an unknown
    # customer, 777 no header, 502 an unknown product.
    assert fact.count() == 3
    assert report["fact_sales"].rows_rejected == 3
    row = fact.filter("sales_order_detail_id = 5001 and order_qty = 2").first()
    assert row.line_total == Decimal("18.00")
    assert row.total_due == Decimal("110.0000")
    assert row.carrier_tracking_number == "T1"
    assert row.order_date_key == 20130122 and row.ship_date_key is None
    assert row.due_date_key == 20130203
    customer = wh.dimension("dim_customer").filter("customer_id = 1").collect()
    assert len(customer) == 1 and customer[0].address_type == "Billing"
    assert customer[0].gender == "Female"
    keys_before = sorted(tuple(r) for r in wh.dimension("dim_customer").collect())
    # Rerun on identical feeds: dimensions unchanged, only the NULL-id line loads again.
    W.load_warehouse(wh, f)
    assert sorted(tuple(r) for r in wh.dimension("dim_customer").collect()) == keys_before
    assert wh.fact().count() == 4
    assert wh.fact().filter("sales_order_detail_id is null").count() == 2
    assert sorted(r[0] for r in wh.fact().select("fact_sales_order_detail_key").collect()) == [
        1, 2, 3, 4]


def test_width_violation_stops_the_load(spark, wh):
    with pytest.raises(W.StepFailed) as failure:
        W.load_warehouse(wh, feeds(spark, long_phone=True))
    report = {r.step_name: r.status for r in wh.read_report(failure.value.report_path).collect()}
    assert report == {"dim_customer": "failed", "dim_product": "skipped",
                      "dim_sales_person": "skipped", "dim_territory": "skipped",
                      "fact_sales": "skipped"}
    assert wh.dimension("dim_customer") is None and wh.fact() is None


def test_product_failure_keeps_customers(spark, wh):
    with pytest.raises(W.StepFailed) as failure:
        W.load_warehouse(wh, feeds(spark, heavy_product=True))
    report = {r.step_name: r.status for r in wh.read_report(failure.value.report_path).collect()}
    assert report["dim_customer"] == "ok" and report["dim_product"] == "failed"
    assert wh.dimension("dim_customer").count() == 3


def test_late_product_loads_next_run(spark, wh):
    f = feeds(spark)
    f["product"] = f["product"].unionByName(spark.createDataFrame(
        [(30, "Late", "PN-30", True, True, None, 1, 1, None, Decimal("9"), None, None, None,
          None, None)], STAGING_SCHEMAS["product"]).filter("false"))
    W.load_warehouse(wh, f)
    assert wh.fact().filter("sales_order_id = 502").count() == 0
    f["product"] = f["product"].unionByName(spark.createDataFrame(
        [(30, "Late", "PN-30", True, True, None, 1, 1, None, Decimal("9"), None, None, None,
          None, None)], STAGING_SCHEMAS["product"]))
    W.load_warehouse(wh, f)
    assert wh.fact().filter("sales_order_id = 502").count() == 1
    assert wh.dimension("dim_product").filter("product_id = 30").first().product_key == 3


def test_loaded_line_is_never_changed(spark, wh):
    f = feeds(spark)
    W.load_warehouse(wh, f)
    f["order_detail"] = f["order_detail"].withColumn("unit_price", F.col("unit_price") * 2)
    W.load_warehouse(wh, f)
    prices = {r.unit_price for r in wh.fact().filter("sales_order_detail_id = 5001").collect()}
    assert prices == {Decimal("10.0000"), Decimal("20.0000")}


def test_staging_overwrite_and_append(spark, tmp_path):
    import os

    src = tmp_path / "feeds"
    os.makedirs(src)
    for name, df in feeds(spark).items():
        df.coalesce(1).write.parquet(str(src / f"{name}.parquet"))
    wh = W.Warehouse.create(spark, str(tmp_path / "wh"))
    first = {r.feed: r.rows_staged for r in W.stage_sources(spark, str(src), wh).collect()}
    assert first["order_detail"] == 6 and first["individual_customer"] == 3
    W.stage_sources(spark, str(src), wh)
    assert wh.staged("order_detail").count() == 6
    W.stage_sources(spark, str(src), wh, mode="append")
    assert wh.staged("order_detail").count() == 12


def test_another_catalog_finds_the_published_dimension(spark, tmp_path):
    """A later application, which starts with an empty catalog, must go on with the stored keys."""
    first = Warehouse.create(spark, str(tmp_path / "wh"))
    assert first.dimension("dim_territory") is None
    first.publish_dimension("dim_territory", spark.createDataFrame([(1, 7)], "territory_key long, territory_id long"))
    later = Warehouse.create(spark, str(tmp_path / "wh"))
    assert [tuple(r) for r in later.dimension("dim_territory").collect()] == [(1, 7)]
    later.publish_dimension("dim_territory", spark.createDataFrame([(1, 7), (2, 3)], "territory_key long, territory_id long"))
    assert first.dimension("dim_territory").count() == 2


def test_counts_and_retry_of_a_named_run(spark, wh):
    f = feeds(spark)
    W.load_warehouse(wh, f)
    lines = f["order_detail"].withColumn("sales_order_detail_id", F.col("sales_order_detail_id") + 9000)
    counts = W.load_fact_step(wh, lines, f["order_header"], run="monday")
    assert counts == {"rows_written": 3, "rows_rejected": 3, "null_line_ids": 1, "repeated_line_ids": 1}
    # A retry of the run finds that it has ended, and loads the line without an id no second time.
    assert W.load_fact_step(wh, lines, f["order_header"], run="monday") == counts
    assert {(r.load_no, r.n) for r in wh.fact().groupBy("load_no").agg(F.count("*").alias("n")).collect()} == {(1, 3), (2, 3)}


def test_unreadable_commits_are_an_error(spark, tmp_path):
    """Damaged files must not pass for an empty warehouse, whose keys would start at 1 again."""
    wh = W.Warehouse.create(spark, str(tmp_path))
    W.load_warehouse(wh, feeds(spark))
    for part in (tmp_path / "commits").glob("*.parquet"):
        part.write_text("damaged for the test")
    with pytest.raises(Exception, match="(?i)parquet"):
        W.load_fact_step(wh, feeds(spark)["order_detail"], feeds(spark)["order_header"])


def test_reset_starts_anew(spark, wh):
    W.load_warehouse(wh, feeds(spark))
    wh.reset()
    assert wh.fact() is None and wh.dimension("dim_customer") is None
    W.load_warehouse(wh, feeds(spark))
    assert {r.load_no for r in wh.fact().collect()} == {1} and spark.table(f"{wh.database}.fact_sales").count() == 3


def test_monthly_replay_equals_single_loads(spark, wh):
    """Made-up lines in three months, with ids that return and one order that is never known."""
    f = feeds(spark)
    months = f["order_detail"].crossJoin(spark.createDataFrame([(0,), (1,), (2,)], "later int")).withColumn(
        "modified_date", F.expr("timestamp_ntz'2013-01-22 00:00:00' + make_ym_interval(0, later)")).withColumn(
        "sales_order_detail_id", F.expr("if(later = 2, sales_order_detail_id + 50, sales_order_detail_id)")).drop("later")
    W.load_warehouse(wh, f | {"order_detail": months.limit(0)})
    single = W.Warehouse.create(spark, tempfile.mkdtemp(prefix="wh-"))
    assert replay_monthly(wh, months, f["order_header"], wh.dimensions()) == 3
    for month in (1, 2, 3):
        W.load_fact_step(single, months.where(F.month("modified_date") == month), f["order_header"], wh.dimensions())
    found, expected = ([tuple(r) for r in w.fact().where("load_no > 0").drop("load", "load_no").orderBy("fact_sales_order_detail_key")
                        .collect()] for w in (wh, single))
    assert found == expected and len(found) == 3 + 1 + 3
