"""The four Type 1 dimensions: cleansing plus upsert on the natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import cleansing as C
from starmart.operators.upsert import upsert_scd1
from starmart.schemas import (
    DIM_CUSTOMER_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    DIM_SALES_PERSON_COLUMNS,
    DIM_TERRITORY_COLUMNS,
)

ADDRESS_ORDER = (
    "address_type", "address_line1", "address_line2", "city", "state_province_name",
    "postal_code", "country_region_name",
)
ADDRESS_OUT = ("address_type", "address_line", "city", "state_province_name", "postal_code",
               "country_region_name")


# ---------------------------------------------------------------- addresses

def first_address(addresses: DataFrame) -> DataFrame:
    """One address per customer: the least by the address columns, NULLs last.

    Computed as a grouped minimum over a struct that places NULLs last in every
    field, so Spark aggregates partially before the shuffle.
    """
    ordered = F.struct(
        *[
            part
            for c in ADDRESS_ORDER
            for part in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c))
        ]
    )
    best = addresses.groupBy("customer_id").agg(F.min(ordered).alias("_a"))
    return best.select("customer_id", *[F.col(f"_a.{c}").alias(c) for c in ADDRESS_ORDER])


def attach_address(
    customers: DataFrame, addresses: DataFrame, policy: str = "first"
) -> DataFrame:
    """Left join each customer row to its address.

    ``policy='first'`` keeps one address per customer; ``'all'`` keeps every
    address, multiplying customers with several. No address gives NULLs;
    addresses of unknown customers are dropped.
    """
    if policy == "first":
        chosen = first_address(addresses)
    elif policy == "all":
        chosen = addresses.select("customer_id", *ADDRESS_ORDER)
    else:
        raise ValueError("policy must be 'first' or 'all'")
    return customers.join(chosen, "customer_id", "left")


# ---------------------------------------------------------------- customer

def clean_customers(
    customers: DataFrame, addresses: DataFrame, address_policy: str = "first"
) -> DataFrame:
    """Customer dimension attributes keyed by customer_id (no surrogate key)."""
    joined = attach_address(customers, addresses, address_policy)
    return joined.select(
        "customer_id",
        C.full_name("first_name", "last_name").alias("full_name"),
        C.default_title("title").alias("title"),
        C.decode_gender("gender").alias("gender"),
        "phone_number",
        "email_address",
        "address_type",
        F.col("address_line1").alias("address_line"),
        "city",
        "state_province_name",
        "postal_code",
        "country_region_name",
        C.decode_promotion("email_promotion").alias("email_promotion"),
    )


def load_dim_customer(
    customers: DataFrame,
    addresses: DataFrame,
    current: DataFrame | None = None,
    address_policy: str = "first",
) -> DataFrame:
    """Customer dimension after upserting the cleansed feed on customer_id."""
    source = clean_customers(customers, addresses, address_policy)
    dim = upsert_scd1(current, source, "customer_id", "customer_key")
    return dim.select(*DIM_CUSTOMER_COLUMNS)


# ---------------------------------------------------------------- product

def flatten_product_hierarchy(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Products left-joined to their subcategory and that to its category.

    A missing link at either level keeps the product.
    """
    sub = subcategories.select(
        F.col("product_subcategory_id").alias("_sub_id"),
        F.col("product_category_id").alias("_cat_ref"),
        F.col("name").alias("_sub_name"),
    )
    cat = categories.select(
        F.col("product_category_id").alias("_cat_id"), F.col("name").alias("_cat_name")
    )
    return (
        products.join(sub, products["product_subcategory_id"] == sub["_sub_id"], "left")
        .join(cat, F.col("_cat_ref") == cat["_cat_id"], "left")
        .drop("_sub_id", "_cat_ref", "_cat_id")
    )


def clean_products(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Product dimension attributes keyed by product_id (no surrogate key), then the columns ``carry`` as they are."""
    flat = flatten_product_hierarchy(products, subcategories, categories)
    return flat.select(
        "product_id",
        F.col("name").alias("product_name"),
        "product_number",
        C.normalize_color("color").alias("color"),
        C.size_value("size", "size_unit_measure_code").alias("size_value"),
        C.size_label("size", "size_unit_measure_code").alias("size_label"),
        F.coalesce(F.col("size"), F.lit("UNK")).alias("size"),
        C.rtrim_code(F.coalesce(F.col("size_unit_measure_code"), F.lit("N/A"))).alias(
            "size_unit_measure_code"
        ),
        F.col("standard_cost").cast("decimal(19,4)").alias("standard_cost"),
        F.col("list_price").cast("decimal(19,4)").alias("list_price"),
        F.col("weight").cast("decimal(8,2)").cast("string").alias("weight"),
        C.rtrim_code(F.coalesce(F.col("weight_unit_measure_code"), F.lit("UNK"))).alias(
            "weight_unit_measure_code"
        ),
        C.weight_in_grams("weight", "weight_unit_measure_code").alias("weight_in_grams"),
        F.coalesce(F.trim(F.col("_cat_name")), F.lit("Uncategorized")).alias("category_name"),
        F.coalesce(F.col("_sub_name"), F.lit("Uncategorized")).alias("sub_category_name"),
        *carry,
    )


def load_dim_product(
    products: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame,
    current: DataFrame | None = None,
) -> DataFrame:
    """Product dimension after upserting the cleansed, flattened feed on product_id."""
    source = clean_products(products, subcategories, categories)
    dim = upsert_scd1(current, source, "product_id", "product_key")
    return dim.select(*DIM_PRODUCT_COLUMNS)


# ---------------------------------------------------------------- salesperson

def clean_sales_people(people: DataFrame) -> DataFrame:
    """Salesperson attributes keyed by sales_person_id.

    The territory becomes text ('-1' when unknown); a NULL quota becomes 0.
    Sales figures are copied, not aggregated.
    """
    return people.select(
        F.col("business_entity_id").alias("sales_person_id"),
        F.coalesce(F.col("territory_id").cast("string"), F.lit("-1")).alias("territory_id"),
        F.coalesce(F.col("sales_quota"), F.lit(0)).cast("decimal(19,4)").alias("sales_quota"),
        F.col("bonus").cast("decimal(19,4)").alias("bonus"),
        F.col("commission_pct").cast("decimal(19,4)").alias("commission_pct"),
        F.col("sales_ytd").cast("decimal(19,4)").alias("sales_ytd"),
        F.col("sales_last_year").cast("decimal(19,4)").alias("sales_last_year"),
    )


def load_dim_sales_person(people: DataFrame, current: DataFrame | None = None) -> DataFrame:
    dim = upsert_scd1(current, clean_sales_people(people), "sales_person_id", "sales_person_key")
    return dim.select(*DIM_SALES_PERSON_COLUMNS)


# ---------------------------------------------------------------- territory

def clean_territories(territories: DataFrame) -> DataFrame:
    """Territory attributes keyed by territory_id, outer spaces removed."""
    return territories.select(
        "territory_id",
        C.trim_spaces("name").alias("territory_name"),
        C.trim_spaces("country_region_code").alias("country_region_code"),
        C.trim_spaces("region_group").alias("region_group"),
    )


def load_dim_territory(territories: DataFrame, current: DataFrame | None = None) -> DataFrame:
    dim = upsert_scd1(current, clean_territories(territories), "territory_id", "territory_key")
    return dim.select(*DIM_TERRITORY_COLUMNS)
