"""Filling the calendar's holiday and data-availability flags.

Both inputs are reduced to at most one row per calendar day before they meet
the calendar, so the side that is broadcast is bounded by the calendar's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_holidays(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Set ``is_holiday_sl`` and ``holiday_sl`` from a (holiday_date, holiday_name) table.

    A day is a holiday when at least one of its rows has a name; the name kept
    is the smallest by code points, as stored. Other days get false and NULL.
    Holiday dates outside the calendar are ignored.
    """
    bounds = calendar.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    named = holidays.filter(
        F.col("holiday_name").isNotNull()
        & F.col("holiday_date").between(bounds.select("lo").scalar(), bounds.select("hi").scalar())
    )
    per_day = named.groupBy(F.col("holiday_date").alias("_hday")).agg(
        F.min("holiday_name").alias("_hname")
    )
    marked = calendar.join(F.broadcast(per_day), calendar["date"] == per_day["_hday"], "left")
    return marked.withColumn("is_holiday_sl", F.col("_hname").isNotNull()).withColumn(
        "holiday_sl", F.col("_hname")
    ).drop("_hday", "_hname").select(*calendar.columns)


def mark_data_availability(calendar: DataFrame, fact: DataFrame) -> DataFrame:
    """Flag days that have fact rows (by order date key) and the latest such day."""
    days = fact.select(F.col("order_date_key").alias("_dk")).filter(
        F.col("_dk").isNotNull()
    ).distinct()
    days = days.join(calendar.select(F.col("date_key").alias("_dk")), "_dk", "left_semi")
    latest = days.agg(F.max("_dk")).scalar()
    marked = calendar.join(
        F.broadcast(days.withColumn("_has", F.lit(1))), calendar["date_key"] == F.col("_dk"), "left"
    )
    return marked.withColumn(
        "is_data_available", F.coalesce(F.col("_has"), F.lit(0))
    ).withColumn(
        "is_latest_data_available",
        F.when(F.col("date_key") == latest, 1).otherwise(0),
    ).drop("_dk", "_has").select(*calendar.columns)
