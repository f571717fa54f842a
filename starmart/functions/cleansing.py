"""Column rules that cleanse source attributes into dimension attributes.

Every rule is a built-in column expression, so it runs inside the JVM and
whole-stage code generation. Codes are compared through ``code(c)`` =
``upper(rtrim(c))``, because the source pads fixed-width codes and mixes case.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pounds to grams.
GRAMS_PER_POUND = Decimal("453.592")

# Labels of the email promotion preference codes 0, 1 and 2.
PROMOTION_LABELS = {
    0: "(0) No Promotions",
    1: "(1) Promotions",
    2: "(2) Priority Promotions",
}
UNKNOWN_PROMOTION = "Unknown"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: Column | str) -> Column:
    """Upper-cased value without trailing spaces, for comparing padded codes."""
    return F.upper(F.rtrim(col_of(c)))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL reads as empty, nothing is trimmed."""
    return F.concat(
        F.coalesce(col_of(first), F.lit("")), F.lit(" "), F.coalesce(col_of(last), F.lit(""))
    )


def default_title(c: Column | str) -> Column:
    """NULL becomes 'N/A'; an empty title stays empty."""
    return F.coalesce(col_of(c), F.lit("N/A"))


def decode_gender(c: Column | str) -> Column:
    """'F' is Female, 'M' is Male (any case, trailing spaces ignored); else 'N/A'."""
    g = code(c)
    return F.when(g == "F", "Female").when(g == "M", "Male").otherwise("N/A")


def decode_promotion(c: Column | str) -> Column:
    """Email promotion code to its label; unknown codes and NULL give 'Unknown'."""
    value = col_of(c)
    expr = None
    for number, label in PROMOTION_LABELS.items():
        expr = (F.when if expr is None else expr.when)(value == number, label)
    return expr.otherwise(UNKNOWN_PROMOTION)


def normalize_color(c: Column | str) -> Column:
    """'Multi' (any case or padding) becomes 'Multicolor'; NULL becomes 'N/A'."""
    value = col_of(c)
    return F.when(code(value) == "MULTI", "Multicolor").otherwise(F.coalesce(value, F.lit("N/A")))


def size_value(size: Column | str, unit: Column | str) -> Column:
    """Size as decimal(10,2) when the unit is CM and the size is a decimal number.

    Outer spaces are ignored and an exponent is allowed ('1e2' is 100.00); text
    such as '.', '$' or 'XL' gives NULL.
    """
    return F.when(
        code(unit) == "CM", F.trim(col_of(size)).try_cast("decimal(10,2)")
    ).cast("decimal(10,2)")


def size_label(size: Column | str, unit: Column | str) -> Column:
    """The raw size when the unit is NULL or not CM; NULL for CM sizes."""
    u = col_of(unit)
    return F.when(u.isNull() | (code(u) != "CM"), col_of(size))


def weight_in_grams_exact(weight: Column | str, unit: Column | str) -> Column:
    """Weight in grams before rounding: LB times 453.592, G unchanged, else NULL."""
    w = col_of(weight)
    u = code(unit)
    return F.when(u == "LB", w * F.lit(GRAMS_PER_POUND)).when(
        u == "G", w.cast("decimal(15,5)")
    )


def weight_in_grams(weight: Column | str, unit: Column | str) -> Column:
    """Weight in grams as decimal(10,3), halves rounded away from zero.

    Values of 10,000,000 g or more do not fit; use the width check before
    storing (the ANSI cast would fail the job).
    """
    return F.round(weight_in_grams_exact(weight, unit), 3).try_cast("decimal(10,3)")


def clean_tracking_number(c: Column | str) -> Column:
    """Trimmed tracking number; NULL becomes 'N/A', all spaces becomes ''."""
    return F.coalesce(F.trim(col_of(c)), F.lit("N/A"))


def rtrim_code(c: Column | str) -> Column:
    """A code stored without its trailing padding."""
    return F.rtrim(col_of(c))


def trim_spaces(c: Column | str) -> Column:
    """Strips leading and trailing space characters only; tabs stay."""
    return F.trim(col_of(c))
