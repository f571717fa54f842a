"""Reports compared with their DuckDB statements over the same feeds."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from conftest import assert_same_rows, duck
from starmart import runs
from starmart.plans import baskets as BA
from starmart.plans import customers as CU
from starmart.plans import facts as FA
from starmart.plans import feed_reports as FR
from starmart.plans import report_statements as RS
from starmart.plans import reports as R
from starmart.plans.star import Star


@pytest.fixture(scope="module")
def star(spark, sf01_dir):
    return Star.from_source(spark, sf01_dir)


@pytest.fixture(scope="module")
def con(sf01_dir):
    return duck(sf01_dir)


def test_monthly_revenue_by_category(star, con):
    assert_same_rows(R.monthly_revenue_by_category(star), con, R.MONTHLY_REVENUE_BY_CATEGORY_SQL)


def test_fact_rows_match_first_load_statement(star, con):
    fact = star.fact.join(
        star.dim_product.select("product_key", "product_id"), "product_key"
    ).join(star.dim_customer.select("customer_key", "customer_id"), "customer_key")
    cols = ["sales_order_detail_id", "sales_order_id", "product_id", "customer_id",
            "order_date_key", "due_date_key", "ship_date_key", "carrier_tracking_number",
            "order_qty", "line_total", "total_due"]
    assert_same_rows(fact.select(*cols), con, FA.FACT_SUMMARY_SQL, cols)


def test_rejected_order_lines(star, con):
    feeds = star.feeds
    df = FA.rejected_order_lines(
        feeds["order_detail"], feeds["order_header"], feeds["product"],
        feeds["individual_customer"],
    )
    assert_same_rows(df, con, FA.REJECTED_ORDER_LINES_SQL)


def test_top_products(star, con):
    assert_same_rows(R.top_products(star), con, R.TOP_PRODUCTS_SQL)


def test_sales_trend_monthly(star, con):
    assert_same_rows(R.sales_trend(star, "month"), con, R.SALES_TREND_MONTHLY_SQL)


def test_discount_impact(star, con):
    cols = ["category_name", "gross", "discount", "net", "discounted_lines"]
    assert_same_rows(R.discount_impact_by_category(star).select(*cols), con,
                     R.DISCOUNT_IMPACT_BY_CATEGORY_SQL, cols)


def test_customer_lifetime_value(star, con):
    assert_same_rows(CU.customer_lifetime_value(star), con, CU.CUSTOMER_LIFETIME_VALUE_SQL)


@pytest.mark.parametrize("report, sql", [
    (lambda star: R.sales_trend(star, "quarter"), RS.SALES_TREND_QUARTERLY_SQL),
    (R.sales_performance_by_person, RS.SALES_PERFORMANCE_BY_PERSON_SQL),
    (R.sales_performance_by_territory, RS.SALES_PERFORMANCE_BY_TERRITORY_SQL),
    (R.top_products_per_category, RS.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (R.year_over_year_by_category, RS.YEAR_OVER_YEAR_BY_CATEGORY_SQL),
    (R.order_amounts_per_month, RS.ORDER_AMOUNTS_PER_MONTH_SQL),
    (R.salesperson_commission, RS.SALESPERSON_COMMISSION_SQL),
    (R.weekday_weekend_revenue, RS.WEEKDAY_WEEKEND_REVENUE_SQL),
    (R.product_margin_by_subcategory, RS.PRODUCT_MARGIN_BY_SUBCATEGORY_SQL),
    (CU.customer_cohort_retention, RS.CUSTOMER_COHORT_RETENTION_SQL),
    (CU.new_vs_returning_customers, RS.NEW_VS_RETURNING_CUSTOMERS_SQL),
    (CU.rfm_segments, RS.RFM_SEGMENTS_SQL),
])
def test_star_reports(star, con, report, sql):
    assert_same_rows(report(star), con, sql)


@pytest.mark.parametrize("name, sql", [
    ("open_order_backlog", FR.OPEN_ORDER_BACKLOG_SQL),
    ("late_arriving_lines", FR.LATE_ARRIVING_LINES_SQL),
    ("salesperson_territory_mismatch", FR.SALESPERSON_TERRITORY_MISMATCH_SQL),
    ("order_subtotal_mismatch", FR.ORDER_SUBTOTAL_MISMATCH_SQL),
    ("price_anomaly_lines", FR.PRICE_ANOMALY_LINES_SQL),
    ("check_foreign_keys", runs.CHECK_FOREIGN_KEYS_SQL),
])
def test_feed_reports(spark, sf01_dir, con, name, sql):
    assert_same_rows(getattr(runs, name)(spark, sf01_dir), con, sql)


@pytest.mark.parametrize("name, sql", [
    ("late_arriving_lines", FR.LATE_ARRIVING_LINES_SQL),
    ("order_subtotal_mismatch", FR.ORDER_SUBTOTAL_MISMATCH_SQL),
    ("check_foreign_keys", runs.CHECK_FOREIGN_KEYS_SQL),
])
def test_feed_reports_on_odd_rows(spark, name, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(getattr(runs, name)(spark, odd), duck(odd), sql)


def test_product_pairs_in_equal_large_baskets(spark):
    """Only pairs are counted: 30 products bought together five times form a billion larger sets."""
    ids = "sales_order_id long, product_key long"
    orders = [(order, product) for order in range(5) for product in range(30)] + [(5, 0), (5, 0), (6, 99), (7, 99)]
    star = SimpleNamespace(spark=spark, fact=spark.createDataFrame(orders, ids),
                           dim_product=spark.createDataFrame([(k, 100 + k) for k in range(100)], "product_key long, product_id long"))
    rows = {(r.product_a, r.product_b): r for r in BA.product_pair_affinity(star).collect()}
    assert set(rows) == {(100 + a, 100 + b) for a in range(30) for b in range(a + 1, 30)}
    pair = rows[100, 101]
    assert (pair.together, pair.support, pair.confidence_a_b, pair.lift) == (5, 5 / 8, 5 / 6, 5 * 8 / (6 * 5))
