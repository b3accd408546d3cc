"""Row filters and unions shared by the reports.

Each is a plain DataFrame transformation, so filters reach the scan and unions keep one
plan with one stage per input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.columns import MISSING_VALUES, strict_date
from tagloom.operators.patterns import sender_gate
from tagloom.sources.rules import sender_mode


def sender_filter(
    df: DataFrame, sender: str, mode: str = "auto", app: str = "app_name", raw: str = "suspected_app_name"
) -> DataFrame:
    """Rows whose cleaned or raw sender passes a sender condition.

    ``mode`` is ``exact`` (equality), ``pattern`` (case-blind search), ``any`` (either
    sender non-empty) or ``auto``: equality for an all-Chinese name, else a pattern.
    """
    if mode == "auto":
        mode = sender_mode(sender, exact_han=True)
    return df.filter(sender_gate(mode, sender, F.col(app), F.col(raw)))


def drop_blank(df: DataFrame, column: str, placeholders: tuple[str, ...] = MISSING_VALUES) -> DataFrame:
    """Drops rows whose value is NULL or a placeholder (``''``, ``无`` by default)."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(*placeholders))


def drop_future(df: DataFrame, date: str, as_of: str) -> DataFrame:
    """Keeps rows with a valid date not after ``as_of``; NULL or invalid dates go too."""
    day = strict_date(F.col(date))
    return df.filter(day.isNotNull() & (day <= F.lit(as_of).cast("date")))


def recent_rows(df: DataFrame, date: str, as_of: str, days: int = 7) -> DataFrame:
    """Keeps rows dated after ``as_of - days``, with no upper bound (future dates count)."""
    day = strict_date(F.col(date))
    return df.filter(day > F.date_sub(F.lit(as_of).cast("date"), days))


def range_check(df: DataFrame, value: Column, low, high, keep: bool = True) -> DataFrame:
    """Keeps plausible rows (``low <= value <= high``), or with ``keep=False`` the outliers."""
    inside = value.between(low, high)
    return df.filter(inside if keep else ~inside)


def union_tagged(sources: list[tuple[str, DataFrame]], columns: list[str], tag: str = "tag") -> DataFrame:
    """Stacks tables with a source tag. ``sources`` is a list of (tag, DataFrame) pairs, so two
    inputs may share a tag; a column missing from an input is filled with NULL."""
    parts = []
    for name, df in sources:
        cols = [F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns]
        parts.append(df.select(F.lit(name).alias(tag), *cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def union_padded(sources: list[DataFrame]) -> DataFrame:
    """Stacks tables by column name, filling a column missing from an input with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
