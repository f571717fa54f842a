"""Column rules on hand-written cases, including odd values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import cleansing as C
from starmart.functions import measures as M


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_full_name(spark):
    df = spark.createDataFrame(
        [("Ada", "Li"), (None, "Li"), (None, None), (" Ada", "Li ")], "f string, l string"
    )
    got = [r[0] for r in df.select(C.full_name("f", "l")).collect()]
    assert got == ["Ada Li", " Li", " ", " Ada Li "]


def test_default_title(spark):
    assert one_col(spark, [None, "", "Dr."], "string", C.default_title) == ["N/A", "", "Dr."]


def test_decode_gender(spark):
    got = one_col(spark, ["F", "M", "f", "X", None, " F", "m  ", ""], "string", C.decode_gender)
    assert got == ["Female", "Male", "Female", "N/A", "N/A", "N/A", "Male", "N/A"]


def test_decode_promotion(spark):
    got = one_col(spark, [0, 1, 2, 3, None], "int", C.decode_promotion)
    assert got == ["(0) No Promotions", "(1) Promotions", "(2) Priority Promotions",
                   "Unknown", "Unknown"]


def test_normalize_color(spark):
    got = one_col(spark, ["Multi", None, "Red", "multi ", ""], "string", C.normalize_color)
    assert got == ["Multicolor", "N/A", "Red", "Multicolor", ""]


def test_size_value_and_label(spark):
    df = spark.createDataFrame(
        [("42", "CM "), ("XL", "CM"), ("42", None), ("9", "IN"), ("1e2", "cm"), (".", "CM"),
         ("$", "CM"), (" 44", "CM"), (None, "CM")],
        "size string, unit string",
    )
    got = df.select(C.size_value("size", "unit"), C.size_label("size", "unit")).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("42.00"), None), (None, None), (None, "42"), (None, "9"),
        (Decimal("100.00"), None), (None, None), (None, None), (Decimal("44.00"), None),
        (None, None),
    ]


def test_weight_in_grams(spark):
    df = spark.createDataFrame(
        [(Decimal("2.25"), "LB"), (Decimal("0.37"), "LB"), (Decimal("435"), "G  "),
         (Decimal("1"), "KG"), (None, "LB"), (Decimal("22046.24"), "LB"),
         (Decimal("22046.25"), "LB"), (Decimal("5"), None)],
        "w decimal(8,2), u string",
    )
    got = [r[0] for r in df.select(C.weight_in_grams("w", "u")).collect()]
    assert got == [Decimal("1020.582"), Decimal("167.829"), Decimal("435.000"), None, None,
                   Decimal("9999998.094"), None, None]


def test_clean_tracking_number(spark):
    got = one_col(spark, [" A1 ", "  ", None], "string", C.clean_tracking_number)
    assert got == ["A1", "", "N/A"]


def test_line_total_and_total_due(spark):
    df = spark.createDataFrame(
        [(Decimal("100"), Decimal("0.10"), 3), (Decimal("1.005"), Decimal("0"), 1),
         (Decimal("1.005"), Decimal("0"), -1), (Decimal("100"), None, 3)],
        "p decimal(19,4), d decimal(19,4), q int",
    )
    amount = [r[0] for r in df.select(M.line_total("p", "d", "q")).collect()]
    assert amount == [Decimal("299.70"), Decimal("1.01"), Decimal("-1.01"), None]
    rate = df.select(M.line_total("p", "d", "q", "rate")).first()[0]
    assert rate == Decimal("270.00")
    due = spark.createDataFrame(
        [(Decimal("100"), Decimal("8"), Decimal("2.5")), (Decimal("100"), None, Decimal("2.5"))],
        "s decimal(19,4), t decimal(19,4), f decimal(19,4)",
    ).select(M.total_due("s", "t", "f")).collect()
    assert [r[0] for r in due] == [Decimal("110.5000"), None]
