"""The calendar against Python's own date arithmetic, and published cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.calendar import build_calendar, calendar_date_key
from starmart.plans.calendar_marks import mark_data_availability, mark_holidays


@pytest.fixture(scope="module")
def calendar(spark):
    return build_calendar(spark, as_of=dt.date(2013, 1, 22)).cache()


def test_size_and_weekdays(calendar):
    assert calendar.count() == 39_812
    assert calendar.filter("is_weekday").count() == 28_438
    weeks_54 = calendar.filter("week_of_year = 54").select("date_key").orderBy("date_key")
    assert [r[0] for r in weeks_54.collect()] == [20001231, 20281231, 20561231, 20841231]


CASES = [
    # date_key, suffix, name, usa, uk, in_month, in_year, of_quarter, week_month, week_year
    (19900101, "1st", "Monday", 2, 1, 1, 1, 1, 1, 1),
    (20000229, "29th", "Tuesday", 3, 2, 5, 9, 9, 5, 10),
    (20001231, "31st", "Sunday", 1, 7, 5, 53, 14, 6, 54),
    (20130111, "11th", "Friday", 6, 5, 2, 2, 2, 2, 2),
    (20130122, "22nd", "Tuesday", 3, 2, 4, 4, 4, 4, 4),
    (20210101, "1st", "Friday", 6, 5, 1, 1, 1, 1, 1),
    (20210103, "3rd", "Sunday", 1, 7, 1, 1, 1, 2, 2),
    (20240930, "30th", "Monday", 2, 1, 5, 40, 14, 5, 40),
    (20981231, "31st", "Wednesday", 4, 3, 5, 53, 14, 5, 53),
]


@pytest.mark.parametrize("case", CASES)
def test_published_cases(calendar, case):
    row = calendar.filter(F.col("date_key") == case[0]).first()
    got = (row.date_key, row.day_suffix, row.day_name, row.day_of_week_usa, row.day_of_week_uk,
           row.day_of_week_in_month, row.day_of_week_in_year, row.day_of_quarter,
           row.week_of_month, row.week_of_year)
    assert got == case


def test_every_day_against_python(calendar):
    rows = calendar.select(
        "date", "date_key", "full_date_uk", "full_date_usa", "day_of_year", "month_name",
        "month_year", "mmyyyy", "quarter", "quarter_name", "year_name", "month_of_quarter",
        "first_day_of_quarter", "last_day_of_quarter", "last_day_of_month", "is_weekday",
        "is_current_day", "week_of_quarter",
    ).collect()
    quarter_names = ["First", "Second", "Third", "Fourth"]
    for r in rows:
        d = r.date
        q = (d.month - 1) // 3 + 1
        q_start = dt.date(d.year, 3 * q - 2, 1)
        q_end = (dt.date(d.year + (q == 4), (3 * q) % 12 + 1, 1) - dt.timedelta(days=1))
        m_end = (dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1) - dt.timedelta(days=1))
        assert r.date_key == int(d.strftime("%Y%m%d"))
        assert r.full_date_uk == d.strftime("%d/%m/%Y")
        assert r.full_date_usa == d.strftime("%m/%d/%Y")
        assert r.day_of_year == d.timetuple().tm_yday
        assert r.month_name == d.strftime("%B")
        assert r.month_year == d.strftime("%b-%Y")
        assert r.mmyyyy == d.strftime("%m%Y")
        assert (r.quarter, r.quarter_name) == (q, quarter_names[q - 1])
        assert r.year_name == f"CY {d.year}"
        assert r.month_of_quarter == (d.month - 1) % 3 + 1
        assert (r.first_day_of_quarter, r.last_day_of_quarter) == (q_start, q_end)
        assert r.last_day_of_month == m_end
        assert r.is_weekday == (d.weekday() < 5)
        assert r.is_current_day == (1 if d == dt.date(2013, 1, 22) else 0)
        assert r.week_of_quarter == (d - q_start).days // 7 + 1


def test_date_key_outside_calendar(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2013, 1, 22, 23, 59),), (dt.datetime(2099, 1, 1),), (None,),
         (dt.datetime(1989, 12, 31, 12),)],
        "ts timestamp_ntz",
    )
    assert [r[0] for r in df.select(calendar_date_key("ts")).collect()] == [
        20130122, None, None, None
    ]


def test_mark_holidays_picks_smallest_name(spark, calendar):
    # Made-up holiday rows: two names on one day, a NULL name, a date before the calendar.
    holidays = spark.createDataFrame(
        [(dt.date(2013, 1, 1), "New Year"), (dt.date(2013, 1, 1), " new year"),
         (dt.date(2013, 5, 1), None), (dt.date(1980, 1, 1), "Old")],
        "holiday_date date, holiday_name string",
    )
    marked = mark_holidays(calendar, holidays)
    assert marked.count() == 39_812
    got = {r.date_key: (r.is_holiday_sl, r.holiday_sl)
           for r in marked.filter("date_key in (20130101, 20130501, 20130102)").collect()}
    assert got == {20130101: (True, " new year"), 20130501: (False, None),
                   20130102: (False, None)}
    assert marked.filter("is_holiday_sl").count() == 1


def test_mark_data_availability(spark, calendar):
    fact = spark.createDataFrame([(20130105,), (20130105,), (20140101,), (None,)],
                                 "order_date_key int")
    marked = mark_data_availability(calendar, fact)
    assert marked.filter("is_data_available = 1").count() == 2
    latest = marked.filter("is_latest_data_available = 1").select("date_key").collect()
    assert [r[0] for r in latest] == [20140101]
