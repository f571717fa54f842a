"""Refreshes by delivery, product versions, the flat star, partner files, order charges and golden records."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F
from test_loads import TS, feeds

from starmart import runs
from starmart.plans import customers, models, order_charges, partner_extract, product_history, publish, refreshes
from starmart.plans.facts import Dimensions
from starmart.plans.warehouse import StepFailed, Warehouse, load_fact_step, stage_sources
from starmart.sources.feeds import read_feeds, scan_source, scan_table

NATURAL = ["load_no", "sales_order_detail_id", "sales_order_id", "product_id", "customer_id", "order_date_key", "order_qty",
           "line_total", "total_due"]


def test_refreshes_go_on_in_another_application(spark, sf_dir, tmp_path):
    """The catalog starts empty in a second application; the stored commits must carry all keys and runs on."""
    inputs = (read_feeds(spark, sf_dir), *(scan_source(spark, sf_dir, f"{n}_delivery") for n in ("customer", "product")))
    days = refreshes.delivery_days(*inputs[1:])
    first = Warehouse.create(spark, str(tmp_path))
    refreshes.refresh_by_delivery(first, *inputs, until=days[1])
    keys = {r.customer_id: r.customer_key for r in first.dimension("dim_customer").collect()}
    assert {r[0] for r in first.fact().select("load_no").distinct().collect()} == {1, 2}
    later = Warehouse.create(spark, str(tmp_path))
    refreshes.refresh_by_delivery(later, *inputs)
    refreshes.refresh_by_delivery(later, *inputs)
    assert keys.items() <= {r.customer_id: r.customer_key for r in later.dimension("dim_customer").collect()}.items()
    con = duck(sf_dir)
    assert_same_rows(refreshes.with_natural_keys(later, later.fact()), con, refreshes.REFRESHED_FACT_SQL, NATURAL)
    assert_same_rows(later.dimension(refreshes.SUMMARY), con, refreshes.SALES_SUMMARY_SQL)
    # A withdrawn delivery leaves the fact as if it had only named customers and products that nobody orders.
    stored = {r.fact_sales_order_detail_key: tuple(r)[1:15] for r in later.fact().collect()}
    later_keys = {r.customer_key: r.customer_id for r in later.dimension("dim_customer").collect()}
    for _ in range(2):
        refreshes.withdraw_delivery(later, *inputs, days[1])
    for name, key in (("customer", "customer_id"), ("product", "product_id")):
        path = f"{sf_dir}/{name}_delivery.parquet"
        con.execute(f"CREATE OR REPLACE VIEW {name}_delivery AS SELECT * REPLACE (CASE WHEN delivered_on = '{days[1]}' "
                    f"THEN -{key} ELSE {key} END AS {key}) FROM read_parquet('{path}')")
    assert_same_rows(refreshes.with_natural_keys(later, later.fact()), con, refreshes.REFRESHED_FACT_SQL, NATURAL)
    assert {r.customer_key: r.customer_id for r in later.dimension("dim_customer").collect()}.items() <= later_keys.items()
    kept = {r.fact_sales_order_detail_key: tuple(r)[1:15] for r in later.fact().collect()}
    assert len(kept.items() & stored.items()) >= 0.99 * len(stored) and len(kept) == later.fact().count()


def test_product_versions(spark, sf01_dir):
    found = runs.load_dim_product_history(spark, sf01_dir)
    assert_same_rows(found, duck(sf01_dir), product_history.PRODUCT_VERSIONS_SQL)


def test_a_returning_value_opens_a_version(spark):
    """Made-up deliveries: a price that changes and returns, a repeat, a change of colour only, and a new product."""
    f = feeds(spark)
    bike = f["product"].where("product_id = 10")
    def delivered(day, **changes):
        return bike.withColumns({c: F.lit(v).cast(bike.schema[c].dataType) for c, v in changes.items()}).withColumn(
            "delivered_on", F.lit(dt.date(2013, day, 1)))
    deliveries = delivered(1, list_price=12).unionByName(delivered(2, list_price=12)).unionByName(delivered(3)) \
        .unionByName(delivered(4, color="Red")).unionByName(delivered(5, product_subcategory_id=None)) \
        .unionByName(delivered(2, product_id=77, list_price=None))
    versions = product_history.product_versions(f["product"], deliveries, f["product_subcategory"], f["product_category"])
    found = sorted((r.product_id, r.version_no, r.valid_from and r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current,
                    r.list_price, r.category_name) for r in versions.collect())
    assert found == [
        (10, 1, None, 1, False, 10, "Bikes"), (10, 2, 1, 3, False, 12, "Bikes"), (10, 3, 3, 5, False, 10, "Bikes"),
        (10, 4, 5, None, True, 10, "Uncategorized"), (20, 1, None, None, True, 20, "Uncategorized"),
        (77, 1, 2, None, True, None, "Bikes")]
    # Sales before, in and after versions, without a day, and without a quantity.
    fact = spark.createDataFrame([(1, 10, 20120105, 2, Decimal("18")), (1, 10, 20120105, None, None), (2, 10, 20130301, 1, Decimal("9")),
                                  (3, 10, None, 5, Decimal("50")), (4, 77, 20110101, 1, Decimal("3"))],
                                 "sales_order_id long, product_id long, order_date_key int, order_qty int, line_total decimal(18,2)")
    sold = {(r.product_id, r.version_no): (r.orders, r.units, r.revenue, r.list_value, r.price_realisation)
            for r in product_history.sales_by_version(versions, fact).collect()}
    assert sold == {(10, 1): (1, 2, 18, 20, 0.9), (10, 2): (0, 0, 0, 0, None), (10, 3): (1, 1, 9, 10, 0.9), (10, 4): (0, 0, 0, 0, None),
                    (20, 1): (0, 0, 0, 0, None), (77, 1): (1, 1, 3, 0, None)}


def test_delivered_names_tell_the_subcategory(spark, sf01_dir):
    f = read_feeds(spark, sf01_dir, ["product", "product_delivery", "product_subcategory"])
    latest = product_history.latest_products(f["product"], f["product_delivery"])
    assert latest.count() == latest.select("product_id").distinct().count() > f["product"].count()
    assert models.category_inference_holdout_accuracy(latest, f["product_subcategory"]) > 0.6


def test_flat_star(spark, sf01_dir):
    assert_same_rows(runs.publish_sales_star(spark, sf01_dir), duck(sf01_dir), publish.FLAT_SALES_SQL)


def test_wide_rows_are_set_aside(spark, tmp_path):
    wh = Warehouse.create(spark, str(tmp_path))
    flat = publish.publish_star(wh, feeds(spark, long_phone=True, heavy_product=True))
    assert flat.count() == 0
    aside = {name: [(r[0], r.too_wide) for r in spark.table(f"{wh.database}.{name}_set_aside").collect()]
             for name in ("dim_customer", "dim_product", "dim_territory")}
    assert aside == {"dim_customer": [(1, ["phone_number"])], "dim_product": [(10, ["weight_in_grams"])], "dim_territory": []}
    with pytest.raises(ValueError, match="recreate"):
        publish.publish_star(wh, feeds(spark))
    assert publish.publish_star(wh, feeds(spark), recreate=True).count() == 3
    assert spark.table(f"{wh.database}.sales").count() == spark.table(f"{wh.database}.fact_sales").count() == 3


def test_staging_from_tables(spark, tmp_path):
    wh = Warehouse.create(spark, str(tmp_path))
    source = f"{wh.database}_source"
    spark.sql(f"CREATE DATABASE {source}")
    tables = feeds(spark)
    for name in [n for n in tables if n != "customer_address"]:
        tables[name].write.saveAsTable(f"{source}.{name}", path=str(tmp_path / name))
    with pytest.raises(StepFailed):
        stage_sources(spark, source, wh, scan=scan_table)
    assert spark.table(f"{wh.database}.staging_order_detail").exceptAll(tables["order_detail"]).count() == 0


def test_partner_lines_reach_the_fact_once(spark, tmp_path):
    """Made-up file lines: valid, without an id, of an unknown order, already in the fact, and broken."""
    f, wh = feeds(spark), Warehouse.create(spark, str(tmp_path))
    runs._publish_dimensions(wh, f)
    load_fact_step(wh, f["order_detail"], f["order_header"])
    row = "{}|{}|T9|3|{}|10.00|1.00|0|2013-05-01 00:00:00"
    texts = ["header", row.format(500, 8001, 10), row.format(500, "", 20), row.format(999, 8002, 10), row.format(500, 5001, 10), "a|b", ""]
    lines = spark.createDataFrame([("f.txt", i, text) for i, text in enumerate(texts, start=1)], "file_name string, line_number long, line string")
    for _ in range(2):
        partner_extract.load_extract_lines(wh, f["order_detail"], f["order_header"], lines, run="f.txt")
    found = wh.fact().where("file_name is not null").orderBy("line_number").collect()
    assert [(r.line_number, r.sales_order_detail_id, r.line_total, r.load_no) for r in found] == [(2, 8001, 27, 2), (3, None, 27, 2)]
    assert spark.read.parquet(wh.staging_path("order_detail_extract")).count() == 4
    assert [(r.line_number, r.reason) for r in spark.read.parquet(wh.staging_path("extract_quarantine")).collect()] == [(6, "field_count")]


def test_order_charges(spark):
    """Made-up orders: thirds, negative and missing totals, missing charges, and large amounts."""
    rows = [(1, 1, "10.00"), (2, 1, "10.00"), (3, 1, "10.00"), (4, 2, "-5.00"), (5, 2, None), (6, 3, "7.00"), (7, 3, "-1.00"), (8, 3, "0.01"),
            (9, 4, "1.00"), (10, 5, "99999999999.99"), (11, 5, "0.01")]
    charges = {1: ("1.0000", "0.0001"), 2: ("0.0003", "5.0000"), 3: ("-2.3333", "9.9999"), 4: (None, "1.0000"), 5: ("99999999999.9999", "3.0000")}
    fact = spark.createDataFrame([(k, o, k, 1, t and Decimal(t), *(c and Decimal(c) for c in charges[o])) for k, o, t in rows],
                                 "fact_sales_order_detail_key long, sales_order_id long, sales_order_detail_id long, product_key long, "
                                 "line_total decimal(18,2), tax_amt decimal(19,4), freight decimal(19,4)")
    expected = []
    for order, pair in charges.items():
        lines = [(k, t) for k, o, t in rows if o == order]
        weights = [max(Fraction(t or 0), Fraction(0)) for _, t in lines]
        weights = weights if sum(weights) else [Fraction(1)] * len(lines)
        for i, (key, total) in enumerate(lines):
            shares = [charge and Decimal(int(Fraction(charge) * 10000 * sum(weights[:i + 1]) / sum(weights))
                                         - int(Fraction(charge) * 10000 * sum(weights[:i]) / sum(weights))) / 10000 for charge in pair]
            expected.append((key, *shares, None if None in (total, *shares) else Decimal(total) + sum(shares)))
    shares = order_charges.allocate_order_charges(fact)
    assert [(r[0], r.tax_share, r.freight_share, r.line_due) for r in shares.orderBy("fact_sales_order_detail_key").collect()] == expected
    assert order_charges.wrong_sums(shares, fact).isEmpty()
    assert order_charges.wrong_sums(shares.withColumn("tax_share", F.lit(1)), fact).count() == 5


def test_golden_records(spark):
    """Made-up people: one with three ids and gaps in each, one whose id has two rows, one without orders."""
    people = spark.createDataFrame([(3, None, None, " ", "555"), (5, "Ann", "Li", "a@x.org", None), (9, "Anna", None, "b@x.org", "777"),
                                    (4, "Bo", None, "z@x.org", ""), (4, "Al", None, "c@x.org", None), (6, None, None, None, None)],
                                   "customer_id long, first_name string, last_name string, email_address string, phone_number string")
    clusters = spark.createDataFrame([(3, 3), (5, 3), (9, 3)], "customer_id long, cluster_id long")
    orders = spark.createDataFrame([(1, 3, Decimal(5), TS), (1, 3, Decimal(5), TS), (2, 9, Decimal(7), TS + dt.timedelta(days=3)),
                                    (3, 4, Decimal(1), TS), (4, None, Decimal(1), TS), (5, 99, Decimal(1), TS)],
                                   "sales_order_id long, customer_id long, sub_total decimal(19,4), order_date timestamp_ntz")
    found = sorted(tuple(r) for r in customers.golden_records(people, clusters, orders).collect())
    assert found == [(3, [3, 5, 9], "Ann Li", "a@x.org", "555", 2, 12, dt.date(2013, 1, 25)),
                     (4, [4], "Al ", "c@x.org", None, 1, 1, dt.date(2013, 1, 22)), (6, [6], None, None, None, 0, 0, None)]


def test_a_refresh_looks_only_at_open_lines(spark):
    """Lines that an earlier load has added are not joined again; late ones, waiting ones and those without an id are."""
    may, june, july = (dt.datetime(2024, month, 2) for month in (5, 6, 7))
    lines = spark.createDataFrame([(1, may), (2, may), (None, may), (4, june), (5, july), (6, None)],
                                  "sales_order_detail_id long, modified_date timestamp_ntz")
    waiting = lines.where("sales_order_detail_id = 2")

    def ids(*args):
        return sorted((r[0] or 0) for r in refreshes.open_lines(lines, *args).collect())
    assert ids(dt.date(2024, 6, 1), None, None) == [0, 1, 2]
    assert ids(dt.date(2024, 7, 1), dt.date(2024, 6, 1), waiting) == [0, 2, 4]
    assert ids(None, dt.date(2024, 7, 1), waiting) == [0, 2, 5, 6]


def test_the_summary_copies_no_row_for_its_distinct_counts(spark):
    """Made-up sales: an order in two categories and of two customers, a customer with two keys, and rows without day or territory."""
    dims = Dimensions(spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "customer_key int, customer_id long"),
                      spark.createDataFrame([(1, "Bikes"), (2, "Bikes"), (3, "Caps")], "product_key int, category_name string"), None,
                      spark.createDataFrame([(1, 5)], "territory_key int, territory_id long"))
    fact = spark.createDataFrame(
        [(1, 1, 1, 1, 20130105, 2, Decimal("3.00")), (1, 2, 2, 1, 20130105, None, Decimal("1.00")), (1, 3, 3, 1, 20130105, 1, None),
         (1, 1, 3, 1, 20130105, 1, Decimal("1.00")), (2, 1, 1, 1, 20130131, 1, Decimal("1.00")), (3, 3, 3, None, None, None, None)],
        "sales_order_id long, product_key int, customer_key int, territory_key int, order_date_key int, order_qty int, line_total decimal(18,2)")
    summary = refreshes.summarise_sales(fact, dims)
    assert {tuple(r) for r in summary.collect()} == {
        (dt.date(2013, 1, 1), "Bikes", 5, Decimal("6.00"), 4, 4, 2, 2), (dt.date(2013, 1, 1), "Caps", 5, Decimal("0.00"), 1, 1, 1, 1),
        (None, "Caps", None, Decimal("0.00"), 0, 1, 1, 1)}
    assert "Expand" not in summary._jdf.queryExecution().optimizedPlan().toString()


def test_a_withdrawal_judges_only_what_the_delivery_brought(spark, tmp_path):
    """Made-up deliveries: a product, withdrawn later, whose line shares its id with a line of a customer who comes the next day."""
    f, wh = feeds(spark), Warehouse.create(spark, str(tmp_path))
    f["order_detail"] = f["order_detail"].union(spark.createDataFrame(
        [(501, 5021, None, 1, 10, Decimal("10.00"), Decimal("0"), None, TS)], f["order_detail"].schema))
    days = [dt.date(2013, month, 1) for month in (2, 3)]
    product, customer = (f[name].limit(1).withColumns({key: F.lit(new).cast("long"), "delivered_on": F.lit(day)}) for name, key, new, day in (
        ("product", "product_id", 30, days[0]), ("individual_customer", "customer_id", 9, days[1])))
    refreshes.refresh_by_delivery(wh, f, customer, product)

    def rows():
        return {r.fact_sales_order_detail_key: (r.load_no, r.sales_order_detail_id, r.sales_order_id) for r in wh.fact().collect()}
    before, folders = rows(), wh.log.last().tables["fact_sales"]
    loaded = [(1, 5001, 500), (1, 5001, 500), (2, 5011, 501), *((n, None, 500) for n in (1, 2, 3))]
    assert sorted(before.values(), key=str) == sorted([*loaded, (1, 5021, 502)], key=str)
    refreshes.withdraw_delivery(wh, f, customer, product, days[0])
    after = rows()
    assert sorted(after.values(), key=str) == sorted([*loaded, (2, 5021, 501)], key=str)
    assert set(before.items()) - set(after.items()) == {(k, v) for k, v in before.items() if v[1] == 5021}
    rejected = spark.read.parquet(f"{tmp_path}/{wh.log.last().tables['rejected_lines'][-1]}")
    assert [(r.sales_order_detail_id, r.sales_order_id, r.reason) for r in rejected.collect()] == [(5021, 502, "no_product")]
    # Loads without any of these lines are not written anew.
    assert set(folders[1:]) < set(wh.log.last().tables["fact_sales"])
