"""Calendar dimension: one row per day, every column a closed-form expression.

The calendar is generated with ``spark.range`` and one projection, so it needs
no shuffle and no per-row Python. Week and weekday numbering follows US
conventions: Sunday is day 1 of the week, 1 January is always in week 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cleansing import col_of

CALENDAR_START = dt.date(1990, 1, 1)
# Exclusive end: the calendar's last day is 2098-12-31.
CALENDAR_END = dt.date(2099, 1, 1)

# Names of quarters 1 to 4.
QUARTER_NAMES = ("First", "Second", "Third", "Fourth")

CALENDAR_COLUMNS = (
    "date_key", "date", "full_date_uk", "full_date_usa", "day_of_month", "day_suffix",
    "day_name", "day_of_week_usa", "day_of_week_uk", "day_of_week_in_month",
    "day_of_week_in_year", "day_of_quarter", "day_of_year", "week_of_month",
    "week_of_quarter", "week_of_year", "month", "month_name", "month_of_quarter", "quarter",
    "quarter_name", "year", "year_name", "month_year", "mmyyyy", "first_day_of_month",
    "last_day_of_month", "first_day_of_quarter", "last_day_of_quarter", "first_day_of_year",
    "last_day_of_year", "is_holiday_sl", "is_weekday", "holiday_sl", "is_current_day",
    "is_data_available", "is_latest_data_available",
)


def date_key(d: Column | str) -> Column:
    """The integer yyyyMMdd of a date."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_date_key(
    ts: Column | str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> Column:
    """Date key of a timestamp's calendar date, NULL when NULL or outside the calendar.

    Equal to looking the date up in the calendar, without a join.
    """
    d = F.to_date(col_of(ts))
    inside = (d >= F.lit(start)) & (d < F.lit(end))
    return F.when(inside, date_key(d)).cast("int")


def day_suffix(d: Column | str) -> Column:
    """Day of month with its English ordinal suffix: 1st, 2nd, 3rd, 11th, 22nd."""
    day = F.dayofmonth(col_of(d))
    suffix = (
        F.when(day.between(11, 13), "th")
        .when(day % 10 == 1, "st")
        .when(day % 10 == 2, "nd")
        .when(day % 10 == 3, "rd")
        .otherwise("th")
    )
    return F.concat(day.cast("string"), suffix)


def week_of_month(d: Column | str) -> Column:
    """Week of the month, 1 to 6, weeks starting on Sunday."""
    d = col_of(d)
    return (
        F.floor((F.dayofmonth(d) + F.dayofweek(F.trunc(d, "month")) - 2) / 7) + 1
    ).cast("int")


def week_of_quarter(d: Column | str) -> Column:
    """Seven-day blocks from the quarter's first day, 1 to 14."""
    d = col_of(d)
    return (F.floor(F.datediff(d, F.trunc(d, "quarter")) / 7) + 1).cast("int")


def week_of_year(d: Column | str) -> Column:
    """Week of the year, 1 to 54; 1 January is in week 1 and weeks start on Sunday."""
    d = col_of(d)
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast(
        "int"
    )


def calendar_columns(d: Column, as_of: dt.date | None) -> list[Column]:
    """All calendar columns of date column ``d`` in their stored order."""
    quarter_start = F.trunc(d, "quarter")
    as_of_col = F.lit(as_of) if as_of is not None else F.current_date()
    return [
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.date_format(d, "dd/MM/yyyy").alias("full_date_uk"),
        F.date_format(d, "MM/dd/yyyy").alias("full_date_usa"),
        F.dayofmonth(d).alias("day_of_month"),
        day_suffix(d).alias("day_suffix"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).alias("day_of_week_usa"),
        (F.weekday(d) + 1).alias("day_of_week_uk"),
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int").alias("day_of_week_in_month"),
        (F.floor((F.dayofyear(d) - 1) / 7) + 1).cast("int").alias("day_of_week_in_year"),
        # Counts occurrences of the weekday in the quarter, so it equals week_of_quarter.
        week_of_quarter(d).alias("day_of_quarter"),
        F.dayofyear(d).alias("day_of_year"),
        week_of_month(d).alias("week_of_month"),
        week_of_quarter(d).alias("week_of_quarter"),
        week_of_year(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        ((F.month(d) - 1) % 3 + 1).alias("month_of_quarter"),
        F.quarter(d).alias("quarter"),
        F.element_at(F.array(*[F.lit(q) for q in QUARTER_NAMES]), F.quarter(d)).alias(
            "quarter_name"
        ),
        F.year(d).alias("year"),
        F.concat(F.lit("CY "), F.year(d).cast("string")).alias("year_name"),
        F.date_format(d, "MMM-yyyy").alias("month_year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        quarter_start.alias("first_day_of_quarter"),
        F.last_day(F.add_months(quarter_start, 2)).alias("last_day_of_quarter"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.lit(None).cast("boolean").alias("is_holiday_sl"),
        (F.weekday(d) < 5).alias("is_weekday"),
        F.lit(None).cast("string").alias("holiday_sl"),
        (d == as_of_col).cast("int").alias("is_current_day"),
        F.lit(0).alias("is_data_available"),
        F.lit(0).alias("is_latest_data_available"),
    ]


def build_calendar(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    as_of: dt.date | None = None,
) -> DataFrame:
    """One row per day from ``start`` up to ``end`` (exclusive).

    ``as_of`` fixes the day flagged by ``is_current_day`` (default: today).
    The holiday and data-availability flags start empty; see
    :mod:`starmart.plans.calendar_marks` to fill them.
    """
    days = (end - start).days
    if days <= 0:
        raise ValueError("calendar end must be after its start")
    partitions = max(1, min(8, days // 10000 + 1))
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, days, 1, partitions).select(*calendar_columns(d, as_of))
