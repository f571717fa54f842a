"""The loaded star as DataFrames, built from the nine feeds without storing it.

Reports read the star through :class:`Star`. ``fact`` is what a first
fact load into an empty fact would append; the surrogate key is added only when
asked for, since reports join on the dimension keys, not on the fact's own key.
Each dimension is materialized once (a reliable checkpoint) because the fact
load reads it several times: for its size check and for the lookup itself.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import build_calendar
from starmart.plans import dimensions as D
from starmart.plans.facts import Dimensions, fact_rows, key_fact_rows
from starmart.sources.feeds import read_feeds, scan_source

# The feeds that build the star.
STAR_FEEDS = (
    "individual_customer", "customer_address", "product", "product_subcategory",
    "product_category", "sales_person", "sales_territory", "order_header", "order_detail",
)


@dataclass
class Star:
    """Dimensions, calendar and fact derived from a set of source feeds."""

    spark: SparkSession
    feeds: dict[str, DataFrame]
    as_of: dt.date | None = None
    _cache: dict = field(default_factory=dict)

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str) -> "Star":
        return cls(spark, read_feeds(spark, source_dir, STAR_FEEDS))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return D.load_dim_customer(
            self.feeds["individual_customer"], self.feeds["customer_address"]
        ).checkpoint()

    @cached_property
    def dim_product(self) -> DataFrame:
        return D.load_dim_product(
            self.feeds["product"], self.feeds["product_subcategory"],
            self.feeds["product_category"],
        ).checkpoint()

    @cached_property
    def dim_sales_person(self) -> DataFrame:
        return D.load_dim_sales_person(self.feeds["sales_person"]).checkpoint()

    @cached_property
    def dim_territory(self) -> DataFrame:
        return D.load_dim_territory(self.feeds["sales_territory"]).checkpoint()

    @cached_property
    def calendar(self) -> DataFrame:
        return build_calendar(self.spark, as_of=self.as_of)

    def dimensions(self) -> Dimensions:
        return Dimensions(
            self.dim_customer, self.dim_product, self.dim_sales_person, self.dim_territory
        )

    @cached_property
    def fact(self) -> DataFrame:
        """Fact rows of a first load, without the fact's own surrogate key."""
        return fact_rows(
            self.feeds["order_detail"], self.feeds["order_header"], self.dimensions()
        )

    @cached_property
    def keyed_fact(self) -> DataFrame:
        return key_fact_rows(self.fact, 0)


def read_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_source(spark, source_dir, "holiday_list")


def order_day(date_key_col: str = "order_date_key") -> F.Column:
    """The calendar date of a yyyyMMdd date key."""
    return F.to_date(F.col(date_key_col).cast("string"), "yyyyMMdd")
