"""Business-registry dashboard: indicator snapshots, activity feeds and data checks.

The indicator snapshot reads the registry once: each row emits its (block, indicator)
pairs through one generator, and a single aggregation counts distinct entities per pair.
Feeds are top-k queries, planned as a per-partition top-k merged on the Spark driver side of one
stage (``TakeOrderedAndProject``), so no full sort runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.columns import (
    MISSING_VALUES,
    age_years,
    amount_bucket,
    amount_bucket_truncated,
    recode_values,
    strict_date,
    strip_codes,
)
from tagloom.sources import sinks
from tagloom.sources.tables import read_table

DEFAULT_AS_OF = "2021-12-31"
# Province written for the stray numeric code found in the province column.
DEFAULT_CODE_PROVINCE = "澄江省"
PROVINCE_CODE = "100000"
MAX_AGE = 122

TOTAL_BLOCK, TOTAL, RECENT = "总数统计", "总数量", "近七天新增"
TYPE_BLOCK, PROVINCE_BLOCK, AGE_BLOCK = "类型分布", "省份分布", "时间分布"
STATUS_BLOCK, CAPITAL_BLOCK, INDUSTRY_BLOCK = "经营状态分布", "资本分布", "行业分布"

FEED_COLUMNS = ["feed", "entname", "entity_id", "event_date", "entstatus", "dom", "province", "altitem", "altbe", "altaf", "dt"]


def _pair(block: str, indicator: Column) -> Column:
    return F.struct(F.lit(block).alias("block"), indicator.cast("string").alias("indicator"))


def indicator_pairs(df: DataFrame, as_of: str, code_province: str, companies: bool) -> list[Column]:
    esdate = F.col("esdate")
    day = strict_date(esdate)
    recent = day > F.date_sub(F.lit(as_of).cast("date"), 7)
    age = age_years(esdate, as_of)
    pairs = [
        _pair(TOTAL_BLOCK, F.lit(TOTAL)),
        _pair(TOTAL_BLOCK, F.when(recent, F.lit(RECENT))),
        _pair(TYPE_BLOCK, strip_codes(F.col("enttype"), empty_parens=not companies)),
        _pair(PROVINCE_BLOCK, recode_values(F.col("province"), {PROVINCE_CODE: code_province})),
        _pair(AGE_BLOCK, F.when((age >= 0) & (age <= MAX_AGE), age)),
        _pair(STATUS_BLOCK, F.col("entstatus")),
    ]
    if companies:
        pairs.append(_pair(CAPITAL_BLOCK, amount_bucket(F.col("regcap"))))
    pairs.append(_pair(INDUSTRY_BLOCK, F.col("industry")))
    return pairs


def stack_indicators(df: DataFrame, id_col: str, pairs: list[Column]) -> DataFrame:
    """(block, indicator, cnt) of distinct entities, one scan, blank indicators dropped,
    both totals always present."""
    spark = df.sparkSession
    stacked = df.select(F.col(id_col).alias("_id"), F.inline(F.array(*pairs)))
    kept = stacked.filter(F.col("indicator").isNotNull() & ~F.col("indicator").isin(*MISSING_VALUES))
    counted = kept.groupBy("block", "indicator").agg(F.count_distinct("_id").alias("cnt"))
    zeros = spark.createDataFrame(
        [(TOTAL_BLOCK, TOTAL, 0), (TOTAL_BLOCK, RECENT, 0)], "block string, indicator string, cnt long"
    )
    return counted.unionByName(zeros).groupBy("block", "indicator").agg(F.max("cnt").alias("cnt"))


def _dashboard(spark, root, table, id_col, companies, as_of, code_province, target):
    registry = read_table(spark, root, table)
    indicators = stack_indicators(registry, id_col, indicator_pairs(registry, as_of, code_province, companies))
    target = target or f"{sinks.run_database(spark)}.{table}_indicators"
    sinks.write_snapshot(indicators, target, as_of)
    return spark.table(target).filter(F.col("dt") == as_of).select("block", "indicator", "cnt", "dt")


def company_dashboard_job(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, code_province: str = DEFAULT_CODE_PROVINCE, target: str | None = None
) -> DataFrame:
    """Daily company indicator snapshot, written as partition ``dt = as_of``."""
    return _dashboard(spark, root, "companies", "shxydm", True, as_of, code_province, target)


def trader_dashboard_job(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, code_province: str = DEFAULT_CODE_PROVINCE, target: str | None = None
) -> DataFrame:
    """Daily sole-trader indicator snapshot (no capital block)."""
    return _dashboard(spark, root, "traders", "uniscid", False, as_of, code_province, target)


def _feed(df: DataFrame, feed: str, date_col: str, entity: Column, as_of: str, n: int, change: bool) -> DataFrame:
    day = strict_date(F.col(date_col))
    dated = df.filter(day.isNotNull() & (day <= F.lit(as_of).cast("date")))
    null = F.lit(None).cast("string")
    shaped = dated.select(
        F.lit(feed).alias("feed"),
        "entname",
        entity.cast("string").alias("entity_id"),
        F.col(date_col).alias("event_date"),
        (null if change else F.col("entstatus")).alias("entstatus"),
        (null if change else F.col("dom")).alias("dom"),
        (null if change else F.col("province")).alias("province"),
        (F.col("altitem") if change else null).alias("altitem"),
        (F.col("altbe") if change else null).alias("altbe"),
        (F.col("altaf") if change else null).alias("altaf"),
    )
    order = [F.col("event_date").desc()] + [
        F.col(c).asc_nulls_last() for c in ("entity_id", "entname", "altitem", "altbe", "altaf")
    ]
    return shaped.orderBy(*order).limit(n)


def latest_records(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, n: int = 100) -> dict[str, DataFrame]:
    companies = read_table(spark, root, "companies")
    traders = read_table(spark, root, "traders")
    changes = read_table(spark, root, "registry_changes")
    return {
        "new_company": _feed(companies, "new_company", "esdate", F.col("shxydm"), as_of, n, False),
        "new_trader": _feed(traders, "new_trader", "esdate", F.col("uniscid"), as_of, n, False),
        "company_change": _feed(
            changes.filter(F.col("source_log") == "enterprise"), "company_change", "altdate", F.lit(None), as_of, n, True
        ),
        "trader_change": _feed(
            changes.filter(F.col("source_log") == "individual"), "trader_change", "altdate", F.col("uniscid"), as_of, n, True
        ),
    }


def activity_feeds_job(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, n: int = 100, database: str | None = None
) -> DataFrame:
    """The four activity feeds, each written as partition ``dt`` of its own table."""
    db = database or sinks.run_database(spark)
    out = None
    for feed, df in latest_records(spark, root, as_of, n).items():
        table = f"{db}.feed_{feed}"
        sinks.write_snapshot(df, table, as_of)
        written = spark.table(table).filter(F.col("dt") == as_of).select(*FEED_COLUMNS)
        out = written if out is None else out.unionByName(written)
    return out


def distinct_values(spark: SparkSession, root: str, column: str = "enttype", mode: str = "raw", table: str = "companies") -> DataFrame:
    """Value domain of a registry column (raw, or with ``(digits)`` codes removed)."""
    value = F.col(column)
    if mode == "cleaned":
        value = strip_codes(value)
    return read_table(spark, root, table).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))


def value_range(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Minimum and maximum age in 365-day years and capital bucket (truncated)."""
    companies = read_table(spark, root, "companies")
    age = age_years(F.col("esdate"), as_of)
    cap = amount_bucket_truncated(F.col("regcap"))
    row = companies.agg(F.min(age).alias("a0"), F.max(age).alias("a1"), F.min(cap).alias("c0"), F.max(cap).alias("c1"))
    return row.select(
        F.inline(
            F.array(
                F.struct(F.lit("age_years").alias("metric"), F.col("a0").alias("min_value"), F.col("a1").alias("max_value")),
                F.struct(F.lit("capital_bucket").alias("metric"), F.col("c0").alias("min_value"), F.col("c1").alias("max_value")),
            )
        )
    )


def union_domain(spark: SparkSession, root: str, column: str = "province") -> DataFrame:
    """Distinct values across companies and traders, with where each occurs."""
    c = read_table(spark, root, "companies").select(F.col(column).alias("value"), F.lit(True).alias("c"), F.lit(False).alias("t"))
    t = read_table(spark, root, "traders").select(F.col(column).alias("value"), F.lit(False).alias("c"), F.lit(True).alias("t"))
    return c.unionByName(t).groupBy("value").agg(F.bool_or("c").alias("in_companies"), F.bool_or("t").alias("in_traders"))


def age_outliers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, limit: int = 150) -> DataFrame:
    """Registry rows whose founding date makes them older than ``limit`` years."""
    out = None
    for table, id_col in (("companies", "shxydm"), ("traders", "uniscid")):
        df = read_table(spark, root, table)
        rows = df.select(
            F.lit(table).alias("source"), F.col(id_col).alias("entity_id"), "entname", "esdate",
            age_years(F.col("esdate"), as_of).alias("age_years"),
        ).filter(F.col("age_years") > limit)
        out = rows if out is None else out.unionByName(rows)
    return out


def change_activity_monthly(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Changes and distinct entities per log, changed item and month."""
    changes = read_table(spark, root, "registry_changes")
    day = strict_date(F.col("altdate"))
    dated = changes.filter(day.isNotNull() & (day <= F.lit(as_of).cast("date")))
    return dated.groupBy("source_log", "altitem", F.date_format(day, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("entname").alias("entities")
    )


# SQL (DuckDB dialect) stating each result for the default as_of (2021-12-31) and code
# province, compared with the queries in the tests.
def _dashboard_sql(table: str, id_col: str, companies: bool) -> str:
    code = r"\([0-9]+\)" if companies else r"\([0-9]*\)"
    capital = (
        "UNION ALL SELECT id, '资本分布', CAST(floor(try_cast(regcap AS DECIMAL(38,6)) / 10000) AS BIGINT)::VARCHAR FROM r"
        if companies
        else ""
    )
    regcap = "regcap" if companies else "NULL AS regcap"
    return f"""
WITH r AS (
  SELECT {id_col} AS id, enttype, entstatus, province, industry, {regcap},
    CASE WHEN regexp_matches(esdate, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_cast(esdate AS DATE) END AS d
  FROM {table}),
p AS (
  SELECT id, '总数统计' AS block, '总数量' AS indicator FROM r
  UNION ALL SELECT id, '总数统计', '近七天新增' FROM r WHERE d > DATE '2021-12-31' - INTERVAL 7 DAY
  UNION ALL SELECT id, '类型分布', regexp_replace(enttype, '{code}', '', 'g') FROM r
  UNION ALL SELECT id, '省份分布', CASE WHEN contains(province, '100000') THEN '澄江省' ELSE province END FROM r
  UNION ALL SELECT id, '时间分布', CAST(floor(datediff('day', d, DATE '2021-12-31') / 365) AS BIGINT)::VARCHAR FROM r
    WHERE d IS NOT NULL AND floor(datediff('day', d, DATE '2021-12-31') / 365) BETWEEN 0 AND 122
  UNION ALL SELECT id, '经营状态分布', entstatus FROM r
  {capital}
  UNION ALL SELECT id, '行业分布', industry FROM r),
c AS (
  SELECT block, indicator, count(DISTINCT id) AS cnt FROM p
  WHERE indicator IS NOT NULL AND indicator NOT IN ('', '无') GROUP BY 1, 2
  UNION ALL SELECT '总数统计', '总数量', 0
  UNION ALL SELECT '总数统计', '近七天新增', 0)
SELECT block, indicator, max(cnt) AS cnt, '2021-12-31' AS dt FROM c GROUP BY 1, 2
"""


COMPANY_DASHBOARD_SQL = _dashboard_sql("companies", "shxydm", True)
TRADER_DASHBOARD_SQL = _dashboard_sql("traders", "uniscid", False)
DISTINCT_VALUES_SQL = "SELECT enttype AS value, count(*) AS n FROM companies GROUP BY 1"
VALUE_RANGE_SQL = """
WITH r AS (
  SELECT CASE WHEN regexp_matches(esdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(esdate AS DATE) END AS d,
         try_cast(regcap AS DECIMAL(38,6)) AS cap FROM companies)
SELECT 'age_years' AS metric,
       min(CAST(floor(datediff('day', d, DATE '2021-12-31') / 365) AS BIGINT)) AS min_value,
       max(CAST(floor(datediff('day', d, DATE '2021-12-31') / 365) AS BIGINT)) AS max_value FROM r
UNION ALL
SELECT 'capital_bucket', min(CAST(trunc(cap / 10000) AS BIGINT)), max(CAST(trunc(cap / 10000) AS BIGINT)) FROM r
"""
UNION_DOMAIN_SQL = """
SELECT value, bool_or(c) AS in_companies, bool_or(t) AS in_traders FROM (
  SELECT province AS value, true AS c, false AS t FROM companies
  UNION ALL SELECT province, false, true FROM traders) GROUP BY value
"""
AGE_OUTLIERS_SQL = """
WITH r AS (
  SELECT 'companies' AS source, shxydm AS entity_id, entname, esdate FROM companies
  UNION ALL SELECT 'traders', uniscid, entname, esdate FROM traders),
a AS (
  SELECT *, CAST(floor(datediff('day',
      CASE WHEN regexp_matches(esdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(esdate AS DATE) END,
      DATE '2021-12-31') / 365) AS BIGINT) AS age_years FROM r)
SELECT source, entity_id, entname, esdate, age_years FROM a WHERE age_years > 150
"""
CHANGE_ACTIVITY_MONTHLY_SQL = """
WITH r AS (
  SELECT source_log, altitem, entname,
    CASE WHEN regexp_matches(altdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(altdate AS DATE) END AS d
  FROM registry_changes)
SELECT source_log, altitem, strftime(d, '%Y-%m') AS month, count(*) AS changes, count(DISTINCT entname) AS entities
FROM r WHERE d IS NOT NULL AND d <= DATE '2021-12-31' GROUP BY 1, 2, 3
"""
