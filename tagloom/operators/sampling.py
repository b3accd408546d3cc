"""Seeded samples, top-k and ordered reports.

A row's draw is ``xxhash64(seed, key)``, so the same seed picks the same rows however the
data is partitioned. A sample reads its input once: each task keeps only the smallest draws
before the shuffle. For groups, Spark does so up to the sample size set by
``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000); raise it for larger samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_63 = 9.223372036854775807e18
_TWO_64 = 1.8446744073709552e19


def draw(seed: int, key: Column) -> Column:
    """A uniform value in [0, 1) fixed by the seed and the key."""
    return (F.xxhash64(F.lit(seed), key).cast("double") + F.lit(_TWO_63)) / F.lit(_TWO_64)


def sample_per_group(df: DataFrame, group: str, key: str, n: int, seed: int) -> DataFrame:
    """Up to ``n`` rows per group with the smallest draws (ties broken by key)."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(draw(seed, F.col(key)), key))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def random_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """The ``n`` rows with the smallest draws (ties broken by key)."""
    return df.orderBy(draw(seed, F.col(key)), key).limit(n)


def order_report(df: DataFrame, dims: list[str], counts: list[str], limit: int | None = None) -> DataFrame:
    """Dimensions ascending, then counts descending; optional preview limit."""
    ordered = df.orderBy(*[F.col(d).asc_nulls_last() for d in dims], *[F.col(c).desc() for c in counts])
    return ordered.limit(limit) if limit else ordered


def seeded_days(spark, start: str, end: str, n: int, seed: int) -> list[str]:
    """``n`` distinct days with ``start < day <= end``, chosen by the seed alone."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.date_add(F.lit(start).cast("date"), 1), F.lit(end).cast("date"))).alias("d")
    ).filter((F.col("d") > F.lit(start).cast("date")) & (F.col("d") <= F.lit(end).cast("date")))
    days = days.select(F.date_format("d", "yyyy-MM-dd").alias("day"))
    picked = days.orderBy(draw(seed, F.col("day")), "day").limit(n)
    return sorted(r["day"] for r in picked.collect())
