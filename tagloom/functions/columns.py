"""Derived columns shared by the jobs: time buckets, dates, ages, amounts and codes.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values that count as missing in registry indicators.
MISSING_VALUES = ("", "无")


def time_slot(event_time: Column) -> Column:
    """Receive-time bucket from the ``HH:mm:ss`` text after the date.

    Upper edges are inclusive (06:00:00 is still t1), so the comparison is on text rather
    than ``hour / 6``. A date-only or empty value gives t1; NULL stays NULL.
    """
    clock = F.substring(event_time, 12, 1 << 30)
    return (
        F.when(event_time.isNull(), F.lit(None).cast("string"))
        .when(clock >= F.lit("18:00:01"), F.lit("t4"))
        .when(clock >= F.lit("12:00:01"), F.lit("t3"))
        .when(clock >= F.lit("06:00:01"), F.lit("t2"))
        .otherwise(F.lit("t1"))
    )


def strict_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` string as a DATE, or NULL when it is not a valid date."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def weekend_flag(date_text: Column) -> Column:
    """``'1'`` when the date is a Saturday or Sunday, else ``'0'``; NULL for an invalid date."""
    day = strict_date(date_text)
    return F.when(day.isNull(), F.lit(None).cast("string")).when(
        F.weekday(day) >= 5, F.lit("1")
    ).otherwise(F.lit("0"))


def age_years(date_text: Column, as_of: str) -> Column:
    """Whole 365-day years from a valid date to ``as_of``; future dates are negative."""
    days = F.datediff(F.lit(as_of).cast("date"), strict_date(date_text))
    return F.floor(days / F.lit(365)).cast("long")


def as_decimal(text: Column) -> Column:
    """Text parsed as a decimal number, NULL when it does not parse."""
    return text.try_cast("decimal(38,6)")


def amount_bucket(amount_text: Column, width: int = 10000) -> Column:
    """``floor(amount / width)`` for numeric text; NULL otherwise.

    The amount is floored before the division, which would round its last digits.
    """
    return F.floor(F.floor(as_decimal(amount_text)) / F.lit(width)).cast("long")


def amount_bucket_truncated(amount_text: Column, width: int = 10000) -> Column:
    """``amount / width`` truncated toward zero, as the profiling checks do."""
    amount = as_decimal(amount_text)
    below, above = F.floor(F.floor(amount) / F.lit(width)), F.ceil(F.ceil(amount) / F.lit(width))
    return F.when(amount >= 0, below).otherwise(above).cast("long")


def strip_codes(text: Column, empty_parens: bool = False) -> Column:
    """Remove every ``(digits)`` code, and also ``()`` when ``empty_parens``."""
    pattern = r"\([0-9]*\)" if empty_parens else r"\([0-9]+\)"
    return F.regexp_replace(text, pattern, "")


def recode_values(text: Column, mapping: dict[str, str]) -> Column:
    """Replace the whole value by ``mapping[p]`` when it contains pattern ``p``."""
    out = None
    for pattern, value in mapping.items():
        cond = F.coalesce(text.rlike(pattern), F.lit(False))
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return text if out is None else out.otherwise(text)


def is_blank(text: Column, placeholders: tuple[str, ...] = MISSING_VALUES) -> Column:
    """NULL, or one of the placeholder values."""
    return text.isNull() | text.isin(*placeholders)
