"""Geographic attribution of messages from sender and fund-centre text.

The area hierarchy is a small, fixed dimension (provinces, cities, counties by name). It is
flattened with a self-join, keyed by two-character prefixes, and joined to the facts with a
broadcast hash join after a size check, so the fact side is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.patterns import java_quote

# Largest dimension broadcast to every task; beyond it the join falls back to a shuffle.
MAX_BROADCAST_ROWS = 200_000
# The prefix of province-direct units, which names no real city.
PROVINCE_DIRECT_KEY = "省直"


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A dimension proven small, as broadcast local rows; otherwise the plan unchanged.

    The dimension is computed once (at most ``max_rows + 1`` rows are fetched). Under the
    bound its rows replace its whole sub-plan, so the fact query broadcasts them without
    re-running the dimension's joins and aggregations; over it, the join stays a shuffle.
    """
    rows = dim.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return dim
    return F.broadcast(dim.sparkSession.createDataFrame(rows, dim.schema))


def flatten_hierarchy(areas: DataFrame) -> DataFrame:
    """(province, city, county): level-2 areas joined by name to their level-3 children.

    Cities with no county drop out; repeated area rows collapse.
    """
    a = areas.select("area_name", "parent_area_name", "level").distinct()
    cities = a.filter(F.col("level") == "2").select(
        F.col("parent_area_name").alias("province"), F.col("area_name").alias("city")
    )
    counties = a.filter(F.col("level") == "3").select(
        F.col("parent_area_name").alias("city"), F.col("area_name").alias("county")
    )
    return cities.join(counties, "city", "inner").select("province", "city", "county").distinct()


def city_keys(hierarchy: DataFrame) -> DataFrame:
    """City prefix -> (province, city) for prefixes that name one province.

    ``city`` is NULL when the prefix covers several cities of that province (it still
    resolves the province). The province-direct prefix is excluded.
    """
    keyed = hierarchy.select(F.substring("city", 1, 2).alias("key"), "province", "city").distinct()
    per_key = keyed.groupBy("key").agg(
        F.count_distinct("province").alias("n_prov"),
        F.count_distinct("city").alias("n_city"),
        F.max("province").alias("province"),
        F.max("city").alias("city"),
    )
    kept = per_key.filter((F.col("n_prov") == 1) & (F.col("key") != PROVINCE_DIRECT_KEY))
    return kept.select(
        "key", "province", F.when(F.col("n_city") == 1, F.col("city")).alias("city")
    )


def province_keys(areas: DataFrame) -> DataFrame:
    """Province prefix -> full province name, for prefixes naming exactly one province."""
    provinces = areas.filter(F.col("level") == "1").select("area_name").distinct()
    keyed = provinces.select(F.substring("area_name", 1, 2).alias("key"), "area_name")
    per_key = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.first("area_name").alias("province")
    )
    return per_key.filter((F.col("n") == 1) & (F.length("key") > 0)).select("key", "province")


def province_prefixes(areas: DataFrame) -> list[str]:
    """The first two characters of every province name (collected: a fixed dimension)."""
    rows = (
        areas.filter(F.col("level") == "1")
        .select(F.substring("area_name", 1, 2).alias("k"))
        .filter(F.length("k") > 0)
        .distinct()
        .collect()
    )
    return sorted(r["k"] for r in rows)


def contains_any(text: Column, keys: list[str]) -> Column:
    if not keys:
        return F.lit(False)
    pattern = "(?:" + "|".join(java_quote(k) for k in keys) + ")"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def resolve_region(
    df: DataFrame,
    areas: DataFrame,
    raw_sender: str = "suspected_app_name",
    fallbacks: tuple[str, ...] = ("app_name", "suspected_app_name", "funds_center"),
    matched_name: bool = False,
) -> DataFrame:
    """Adds ``city_name`` and ``province_name``.

    ``city_name`` is the raw sender's first two characters. When it is a city key, the
    province is the first two characters of that city's province. Otherwise the first
    fallback column containing a province prefix gives the province: by default that
    column's own first two characters, or the matched prefix with ``matched_name``.
    Failing both, ``''``.
    """
    keys = bounded_broadcast(
        city_keys(flatten_hierarchy(areas)).select(
            F.col("key").alias("_city_key"), F.substring("province", 1, 2).alias("_city_prov")
        )
    )
    prefixes = province_prefixes(areas)
    with_city = df.withColumn("city_name", F.substring(F.col(raw_sender), 1, 2))
    joined = with_city.join(keys, F.col("city_name") == F.col("_city_key"), "left")
    fallback = None
    for c in fallbacks:
        hit = contains_any(F.col(c), prefixes)
        value = F.substring(F.col(c), 1, 2)
        if matched_name:
            value = F.regexp_extract(F.col(c), "(" + "|".join(java_quote(k) for k in prefixes) + ")", 1)
        fallback = F.when(hit, value) if fallback is None else fallback.when(hit, value)
    fallback = (fallback if fallback is not None else F.lit(None)).otherwise(F.lit(""))
    province = F.when(F.col("_city_key").isNotNull(), F.col("_city_prov")).otherwise(fallback)
    return joined.withColumn("province_name", province).drop("_city_key", "_city_prov")


def join_on_prefix(df: DataFrame, dim: DataFrame, key: str, name: str, out: str) -> DataFrame:
    """Inner join of a two-character key column to a resolved dimension (broadcast)."""
    d = bounded_broadcast(dim.select(F.col("key").alias("_k"), F.col(name).alias(out)))
    return df.join(d, F.col(key) == F.col("_k"), "inner").drop("_k")


def unmatched_rows(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows whose key has no dimension match (NULL keys never match)."""
    d = bounded_broadcast(dim.select(F.col("key").alias("_k")).distinct())
    return df.join(d, F.col(key) == F.col("_k"), "left_anti")
