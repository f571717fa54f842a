"""The whole star although some values are too wide, and one flat table of it for dashboards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import build_calendar
from starmart.functions.cleansing import weight_in_grams_exact
from starmart.operators.checks import Limit
from starmart.operators.ordering import assign_surrogate_keys
from starmart.plans import dimensions as D
from starmart.plans.star import order_day
from starmart.plans.warehouse import Warehouse, load_fact_step

#: Characters that the warehouse's text columns hold.
WIDTHS = {
    "dim_customer": {"full_name": 100, "title": 10, "phone_number": 20, "email_address": 50, "address_type": 50, "address_line": 50,
                     "city": 50, "state_province_name": 50, "postal_code": 20, "country_region_name": 50},
    "dim_product": {"product_name": 50, "product_number": 25, "color": 20, "size": 10, "size_label": 10,
                    "size_unit_measure_code": 10, "weight_unit_measure_code": 10, "category_name": 50, "sub_category_name": 50},
    "dim_sales_person": {},
    "dim_territory": {"territory_name": 50, "country_region_code": 10, "region_group": 50},
}
#: Grams that the weight column cannot hold.
TOO_HEAVY = 10_000_000


def limits(dimension: str) -> list[Limit]:
    """What the columns of a dimension hold."""
    found = [Limit(column, F.col(column), width) for column, width in WIDTHS[dimension].items()]
    if dimension == "dim_product":
        grams = weight_in_grams_exact(F.col("weight").cast("decimal(8,2)"), "weight_unit_measure_code")
        found.append(Limit("weight_in_grams", F.round(grams, 3), below=TOO_HEAVY))
    return found


def judge_widths(rows: DataFrame, rules: Sequence[Limit]) -> DataFrame:
    """The rows with ``too_wide``: the columns at fault, none for rows that fit."""
    faults = F.array(*(F.when(rule.exceeded(), F.lit(rule.column)) for rule in rules)).cast("array<string>")
    return rows.withColumn("too_wide", F.filter(faults, lambda column: column.isNotNull()))


def load_fitting_dimensions(wh: Warehouse, feeds: Mapping[str, DataFrame]) -> None:
    """Loads new dimensions and the calendar; rows with a value that does not fit are set aside.

    These rows are stored in tables of their own (``dim_customer_set_aside`` and so on) with the columns at fault.
    """
    sources = {
        "dim_customer": (D.clean_customers(feeds["individual_customer"], feeds["customer_address"]), "customer"),
        "dim_product": (D.clean_products(feeds["product"], feeds["product_subcategory"], feeds["product_category"]), "product"),
        "dim_sales_person": (D.clean_sales_people(feeds["sales_person"]), "sales_person"),
        "dim_territory": (D.clean_territories(feeds["sales_territory"]), "territory"),
    }
    written = {"dim_date": [wh.write_snapshot("dim_date", build_calendar(wh.spark))]}
    for name, (rows, entity) in sources.items():
        judged = judge_widths(rows, limits(name))
        fitting = assign_surrogate_keys(judged.where(F.size("too_wide") == 0).drop("too_wide"), f"{entity}_key", f"{entity}_id")
        written[name] = [wh.write_snapshot(name, fitting)]
        if WIDTHS[name]:
            written[f"{name}_set_aside"] = [wh.write_snapshot(f"{name}_set_aside", judged.where(F.size("too_wide") > 0))]
    wh.log.commit(written)


def flat_sales(wh: Warehouse) -> DataFrame:
    """One row per fact row with the attributes of the dimension rows that its keys name.

    Amounts of whole orders are left out, since their lines repeat them.
    """
    customer = wh.dimension("dim_customer").select("customer_key", "customer_id", "full_name", "gender", "email_promotion",
                                                   "city", "state_province_name", "country_region_name")
    product = wh.dimension("dim_product").select("product_key", "product_id", "product_name", "color", "category_name", "sub_category_name")
    people = wh.dimension("dim_sales_person").select("sales_person_key", "sales_person_id")
    territory = wh.dimension("dim_territory").select("territory_key", "territory_name", "region_group")
    joined = wh.fact().join(customer, "customer_key").join(product, "product_key") \
        .join(people, "sales_person_key", "left").join(territory, "territory_key", "left")
    return joined.select(
        "sales_order_id", "sales_order_detail_id", *(order_day(f"{day}_key").alias(day) for day in ("order_date", "due_date", "ship_date")),
        *customer.columns[1:], *product.columns[1:], "sales_person_id", "territory_name", "region_group",
        "order_qty", "unit_price", "unit_price_discount", "line_total")


def publish_star(wh: Warehouse, feeds: Mapping[str, DataFrame], recreate: bool = False) -> DataFrame:
    """Loads the star and stores the flat table `sales`, all listed in the catalog. Returns the flat table.

    A warehouse that already has dimensions is left alone, unless it is to be recreated.
    """
    if wh.dimension("dim_customer") is not None:
        if not recreate:
            raise ValueError("the warehouse has been created before; pass recreate=True to start it anew")
        wh.reset()
    load_fitting_dimensions(wh, feeds)
    load_fact_step(wh, feeds["order_detail"], feeds["order_header"])
    wh.log.commit({"sales": [wh.write_snapshot("sales", flat_sales(wh))]})
    wh.register_all()
    return wh.dimension("sales")


def _fits(widths: Mapping[str, int]) -> str:
    return " AND ".join(f"coalesce(length(rtrim({column}, ' ')), 0) <= {width}" for column, width in widths.items())


# DuckDB statement of the flat table over the feeds registered as views.
FLAT_SALES_SQL = f"""
WITH addresses AS (
  SELECT *, address_line1 AS address_line, row_number() OVER (PARTITION BY customer_id ORDER BY address_type, address_line1,
    address_line2, city, state_province_name, postal_code, country_region_name) AS nth FROM customer_address
),
customers AS (
  SELECT * FROM (
    SELECT c.customer_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name, coalesce(title, 'N/A') AS title,
           CASE upper(rtrim(gender, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS gender,
           CASE email_promotion WHEN 0 THEN '(0) No Promotions' WHEN 1 THEN '(1) Promotions' WHEN 2 THEN '(2) Priority Promotions'
                ELSE 'Unknown' END AS email_promotion, phone_number, email_address, address_type, address_line, city,
           state_province_name, postal_code, country_region_name
    FROM individual_customer c LEFT JOIN addresses a ON a.customer_id = c.customer_id AND a.nth = 1)
  WHERE {_fits(WIDTHS["dim_customer"])}
),
products AS (
  SELECT * FROM (
    SELECT p.product_id, p.name AS product_name, p.product_number, p.size, p.size_unit_measure_code, p.weight_unit_measure_code,
           CASE WHEN upper(rtrim(color, ' ')) = 'MULTI' THEN 'Multicolor' ELSE coalesce(color, 'N/A') END AS color,
           CASE WHEN upper(rtrim(size_unit_measure_code, ' ')) = 'CM' THEN NULL ELSE size END AS size_label,
           CASE upper(rtrim(weight_unit_measure_code, ' ')) WHEN 'LB' THEN weight * 453.592 WHEN 'G' THEN weight END AS grams,
           coalesce(trim(c.name, ' '), 'Uncategorized') AS category_name, coalesce(s.name, 'Uncategorized') AS sub_category_name
    FROM product p LEFT JOIN product_subcategory s USING (product_subcategory_id) LEFT JOIN product_category c USING (product_category_id))
  WHERE coalesce(round(grams, 3), 0) < {TOO_HEAVY} AND {_fits(WIDTHS["dim_product"])}
),
territories AS (
  SELECT * FROM (SELECT territory_id, trim(name, ' ') AS territory_name, trim(country_region_code, ' ') AS country_region_code,
                        trim(region_group, ' ') AS region_group FROM sales_territory)
  WHERE {_fits(WIDTHS["dim_territory"])}
)
SELECT d.sales_order_id, d.sales_order_detail_id,
       {", ".join(f"CASE WHEN h.{day} >= '1990-01-01' AND h.{day} < '2099-01-01' THEN CAST(h.{day} AS DATE) END AS {day}"
                  for day in ("order_date", "due_date", "ship_date"))},
       c.customer_id, c.full_name, c.gender, c.email_promotion, c.city, c.state_province_name, c.country_region_name,
       p.product_id, p.product_name, p.color, p.category_name, p.sub_category_name, s.business_entity_id AS sales_person_id,
       t.territory_name, t.region_group, d.order_qty, d.unit_price, d.unit_price_discount,
       CAST((d.unit_price - d.unit_price_discount) * d.order_qty AS DECIMAL(18,2)) AS line_total
FROM order_detail d JOIN order_header h USING (sales_order_id) JOIN products p USING (product_id)
JOIN customers c ON c.customer_id = h.customer_id LEFT JOIN sales_person s ON s.business_entity_id = h.sales_person_id
LEFT JOIN territories t ON t.territory_id = h.territory_id
"""
