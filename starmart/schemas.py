"""Fixed schemas of the staging feeds and the warehouse tables.

Staging binds source columns by position, so column order matters. Every
staging column is nullable. Ids are ``bigint``, money is ``decimal(19,4)``,
commission ``decimal(10,4)``, timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
SMALL_MONEY = T.DecimalType(10, 4)
LINE_TOTAL_STAGED = T.DecimalType(38, 6)
WEIGHT = T.DecimalType(8, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAGING_SCHEMAS: dict[str, T.StructType] = {
    "individual_customer": _schema(
        ("customer_id", T.LongType()),
        ("title", T.StringType()),
        ("first_name", T.StringType()),
        ("middle_name", T.StringType()),
        ("last_name", T.StringType()),
        ("gender", T.StringType()),
        ("phone_number", T.StringType()),
        ("phone_number_type", T.StringType()),
        ("email_address", T.StringType()),
        ("email_promotion", T.IntegerType()),
    ),
    "product": _schema(
        ("product_id", T.LongType()),
        ("name", T.StringType()),
        ("product_number", T.StringType()),
        ("make_flag", T.BooleanType()),
        ("finished_goods_flag", T.BooleanType()),
        ("color", T.StringType()),
        ("safety_stock_level", T.ShortType()),
        ("reorder_point", T.ShortType()),
        ("standard_cost", MONEY),
        ("list_price", MONEY),
        ("size", T.StringType()),
        ("size_unit_measure_code", T.StringType()),
        ("weight", WEIGHT),
        ("weight_unit_measure_code", T.StringType()),
        ("product_subcategory_id", T.LongType()),
    ),
    "product_category": _schema(
        ("product_category_id", T.LongType()),
        ("name", T.StringType()),
        ("modified_date", TS),
    ),
    "product_subcategory": _schema(
        ("product_subcategory_id", T.LongType()),
        ("product_category_id", T.LongType()),
        ("name", T.StringType()),
        ("modified_date", TS),
    ),
    "order_detail": _schema(
        ("sales_order_id", T.LongType()),
        ("sales_order_detail_id", T.LongType()),
        ("carrier_tracking_number", T.StringType()),
        ("order_qty", T.IntegerType()),
        ("product_id", T.LongType()),
        ("unit_price", MONEY),
        ("unit_price_discount", MONEY),
        ("line_total", LINE_TOTAL_STAGED),
        ("modified_date", TS),
    ),
    "order_header": _schema(
        ("sales_order_id", T.LongType()),
        ("order_date", TS),
        ("due_date", TS),
        ("ship_date", TS),
        ("sales_order_number", T.StringType()),
        ("purchase_order_number", T.StringType()),
        ("account_number", T.StringType()),
        ("customer_id", T.LongType()),
        ("sales_person_id", T.LongType()),
        ("territory_id", T.LongType()),
        ("sub_total", MONEY),
        ("tax_amt", MONEY),
        ("freight", MONEY),
        ("total_due", MONEY),
        ("modified_date", TS),
    ),
    "sales_person": _schema(
        ("business_entity_id", T.LongType()),
        ("territory_id", T.LongType()),
        ("sales_quota", MONEY),
        ("bonus", MONEY),
        ("commission_pct", SMALL_MONEY),
        ("sales_ytd", MONEY),
        ("sales_last_year", MONEY),
    ),
    "sales_territory": _schema(
        ("territory_id", T.LongType()),
        ("name", T.StringType()),
        ("country_region_code", T.StringType()),
        ("region_group", T.StringType()),
    ),
    "customer_address": _schema(
        ("customer_id", T.LongType()),
        ("address_type", T.StringType()),
        ("address_line1", T.StringType()),
        ("address_line2", T.StringType()),
        ("city", T.StringType()),
        ("state_province_name", T.StringType()),
        ("postal_code", T.StringType()),
        ("country_region_name", T.StringType()),
    ),
}

# The order in which the nine feeds are staged.
STAGING_ORDER: tuple[str, ...] = (
    "individual_customer",
    "product",
    "product_category",
    "product_subcategory",
    "order_detail",
    "order_header",
    "sales_person",
    "sales_territory",
    "customer_address",
)

HOLIDAY_SCHEMA = _schema(("holiday_date", T.DateType()), ("holiday_name", T.StringType()))
EXTRACT_SCHEMA = _schema(
    ("file_name", T.StringType()), ("line_number", T.LongType()), ("line", T.StringType())
)

DIM_CUSTOMER_COLUMNS = (
    "customer_key", "customer_id", "full_name", "title", "gender", "phone_number",
    "email_address", "address_type", "address_line", "city", "state_province_name",
    "postal_code", "country_region_name", "email_promotion",
)
DIM_PRODUCT_COLUMNS = (
    "product_key", "product_id", "product_name", "product_number", "color", "size_value",
    "size_label", "size", "size_unit_measure_code", "standard_cost", "list_price", "weight",
    "weight_unit_measure_code", "weight_in_grams", "category_name", "sub_category_name",
)
DIM_SALES_PERSON_COLUMNS = (
    "sales_person_key", "sales_person_id", "territory_id", "sales_quota", "bonus",
    "commission_pct", "sales_ytd", "sales_last_year",
)
DIM_TERRITORY_COLUMNS = (
    "territory_key", "territory_id", "territory_name", "country_region_code", "region_group",
)
FACT_COLUMNS = (
    "fact_sales_order_detail_key", "sales_order_detail_id", "sales_order_id", "product_key",
    "customer_key", "sales_person_key", "territory_key", "order_date_key", "due_date_key",
    "ship_date_key", "carrier_tracking_number", "order_qty", "unit_price",
    "unit_price_discount", "line_total", "freight", "tax_amt", "total_due",
)

FACT_SCHEMA = _schema(
    ("fact_sales_order_detail_key", T.LongType()),
    ("sales_order_detail_id", T.LongType()),
    ("sales_order_id", T.LongType()),
    ("product_key", T.LongType()),
    ("customer_key", T.LongType()),
    ("sales_person_key", T.LongType()),
    ("territory_key", T.LongType()),
    ("order_date_key", T.IntegerType()),
    ("due_date_key", T.IntegerType()),
    ("ship_date_key", T.IntegerType()),
    ("carrier_tracking_number", T.StringType()),
    ("order_qty", T.IntegerType()),
    ("unit_price", MONEY),
    ("unit_price_discount", MONEY),
    ("line_total", T.DecimalType(18, 2)),
    ("freight", MONEY),
    ("tax_amt", MONEY),
    ("total_due", MONEY),
)
# Where an order line comes from that was read from a text file; NULL for other lines.
LINE_SOURCE = _schema(("file_name", T.StringType()), ("line_number", T.LongType()))
# The stored fact also says which load added a row, and is partitioned by load and order year.
FACT_STORAGE_SCHEMA = T.StructType(FACT_SCHEMA.fields + LINE_SOURCE.fields + [
    T.StructField("load_no", T.IntegerType(), True), T.StructField("load", T.StringType(), True),
    T.StructField("order_year", T.IntegerType(), True)])
