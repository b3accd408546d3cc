"""Housing-fund coverage report: region, action class and party per event, and reach.

"Reach" is the pair (rows, distinct non-NULL people). Distinct counts do not add across
groups, so every report aggregates the base itself. The base is one narrow projection of
the fund events with a broadcast join to the small area dimension; the coverage job writes
it once and derives every report from that one materialised table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.operators import geo
from tagloom.operators.keywords import strip_ws
from tagloom.operators.patterns import any_column_matches, found
from tagloom.operators.relational import union_padded
from tagloom.operators.sampling import order_report
from tagloom.sources import sinks
from tagloom.sources.tables import read_table

DEFAULT_PERIOD = "2021"
DEFAULT_SEGMENT = "省直"

# Action classes and their patterns (searched anywhere, case-sensitive).
DEPOSIT = "(汇缴|缴存|补缴|存入)[^0-9]{0,8}[0-9]+(\\.[0-9]+)?元"
DEPOSIT_VETO = "贷款|还款|扣款|逾期|未能按时|以免影响"
REMINDER = "未能按时扣划缴存|以免影响"
CORPORATE = "(单位|公司|企业|机构).*(汇缴|办理)"
CORPORATE_VETO = "职工|缴存人|为您存入"
ACT_DEPOSIT, ACT_REMINDER, ACT_LOAN, ACT_OTHER = "缴存", "缴存提醒", "贷款", "其它"
PARTY_CORPORATE, PARTY_PERSONAL = "对公", "个人"

# Each topic's own extracted fields.
TOPIC_FIELDS = {
    "corporate": ["corporate_name", "funds_balance", "transaction_amount", "transaction_type"],
    "base_adjustment": ["name", "adjusted_individual_base", "adjusted_deposit_ratio"],
    "deposit": ["corporate_name", "name", "funds_balance", "deposit_amount", "deposit_type"],
    "withdraw": ["name", "withdraw_amount", "funds_balance", "withdraw_type"],
    "pay_stub": ["corporate_name", "name", "payable_amount", "paid_amount", "tax"],
    "loan_repayment": ["name", "repayment_amount", "loan_balance", "repayment_date", "repayment_status"],
    "loan_release": ["name", "release_date", "loan_amount", "loan_maturity"],
    "loan_overdue": ["name", "overdue_amount", "overdue_time"],
    "repayment_reminder": ["name", "overdue_amount", "overdue_time"],
    "loan_approval": ["name", "loan_amount", "loan_maturity", "approval_status"],
}

BASE_COLUMNS = ["row_key", "mobile_id", "city_name", "province_name", "act_type", "type"]


def reach(df: DataFrame, *dims) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("data_cnt"), F.count_distinct("mobile_id").alias("mobile_id_cnt")]
    return df.groupBy(*dims).agg(*aggs) if dims else df.agg(*aggs)


def events_in_period(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return read_table(spark, root, "fund_events").filter(F.col("the_date").rlike(period))


def located_events(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Events of the period with ``city_name`` and ``province_name`` added."""
    events = events_in_period(spark, root, period).select(
        "row_key", "mobile_id", "topic", "msg", "app_name", "suspected_app_name", "funds_center"
    )
    return geo.resolve_region(events, read_table(spark, root, "areas"))


def region_base(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """One row per event in the period with its city and province keys."""
    located = located_events(spark, root, period)
    return located.select("row_key", "mobile_id", F.col("topic").alias("tag"), "msg", "city_name", "province_name")


def act_type(msg: Column, topic: Column) -> Column:
    deposit = found(msg, DEPOSIT)
    return (
        F.when(deposit & ~found(msg, DEPOSIT_VETO), F.lit(ACT_DEPOSIT))
        .when(found(msg, REMINDER), F.lit(ACT_REMINDER))
        .when(F.coalesce(topic.contains("loan"), F.lit(False)) & ~deposit, F.lit(ACT_LOAN))
        .otherwise(F.lit(ACT_OTHER))
    )


def party(msg: Column) -> Column:
    corporate = found(msg, CORPORATE) & ~found(msg, CORPORATE_VETO)
    return F.when(corporate, F.lit(PARTY_CORPORATE)).otherwise(F.lit(PARTY_PERSONAL))


def report_base(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Region, action class and party per event: the input of every reach report."""
    base = region_base(spark, root, period)
    return base.select(
        "row_key", "mobile_id", "city_name", "province_name",
        act_type(F.col("msg"), F.col("tag")).alias("act_type"), party(F.col("msg")).alias("type"),
    )


def fund_region_base(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, database: str | None = None) -> DataFrame:
    """Writes the province-city-county dimension and the region base; returns the base."""
    db = database or sinks.run_database(spark)
    sinks.overwrite_table(geo.flatten_hierarchy(read_table(spark, root, "areas")), f"{db}.area_dimension")
    return sinks.overwrite_table(region_base(spark, root, period), f"{db}.fund_region_base")


def fund_coverage_job(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, database: str | None = None) -> DataFrame:
    """Writes the dimension, region base and report base, and every reach report from that base.

    Each report is a table of the database under its name in ``coverage_reports``. Returns the
    report base.
    """
    db = database or sinks.run_database(spark)
    fund_region_base(spark, root, period, db)
    region = spark.table(f"{db}.fund_region_base")
    base = region.select(
        "row_key", "mobile_id", "city_name", "province_name",
        act_type(F.col("msg"), F.col("tag")).alias("act_type"), party(F.col("msg")).alias("type"),
    )
    written = sinks.overwrite_table(base, f"{db}.fund_report_base")
    for name, report in coverage_reports(spark, root, written).items():
        sinks.overwrite_table(report, f"{db}.{name}")
    return written.select(*BASE_COLUMNS)


def fund_reports_job(
    spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, database: str | None = None
) -> DataFrame:
    """The whole coverage report: every reach report from one base, stacked in printing order.

    ``position`` numbers each report's rows: regional reports go by province (and city), then
    all by reach, the largest first. Each report is also a table of the database; a rerun
    replaces them.
    """
    db = database or sinks.run_database(spark)
    fund_coverage_job(spark, root, period, db)
    sinks.overwrite_table(reach_of_segment(spark, root, period), f"{db}.reach_of_segment")
    names = [*coverage_reports(spark, root, spark.table(f"{db}.fund_report_base")), "reach_of_segment"]
    report = F.col("report")
    stacked = union_padded([spark.table(f"{db}.{name}").withColumn("report", F.lit(name)) for name in names])
    by_region = report.isin("reach_by_province_city", "reach_by_province_action", "reach_by_city_action")
    printed = Window.partitionBy("report").orderBy(
        F.when(by_region, F.col("province")), F.when(report == "reach_by_city_action", F.col("city")),
        F.desc("data_cnt"), F.desc("mobile_id_cnt"), "city", "act_type", "type", "tier", "province",
    )
    numbered = stacked.withColumn("position", F.row_number().over(printed))
    dims = ["province", "city", "act_type", "type", "tier"]
    return order_report(numbered.select("report", "position", *dims, "data_cnt", "mobile_id_cnt"), ["report", "position"], [])


def coverage_reports(spark: SparkSession, root: str, base: DataFrame) -> dict[str, DataFrame]:
    """Every reach report of the coverage run, computed from one materialised base."""
    areas = read_table(spark, root, "areas")
    return {
        "reach_total": reach_total_of(base),
        "reach_by_action": reach(base, "act_type"),
        "reach_by_party": reach(base, "type"),
        "reach_by_province": by_province(base, areas),
        "reach_by_province_city": by_province_city(base, areas),
        "reach_by_province_action": by_province(base, areas, "act_type"),
        "reach_by_city_action": by_province_city(base, areas, "act_type"),
        "reach_unknown_region": unknown_region(base, areas),
        "reach_by_resolution": by_resolution(base, areas),
    }


def reach_total_of(base: DataFrame) -> DataFrame:
    return reach(base)


def by_province(base: DataFrame, areas: DataFrame, *extra: str) -> DataFrame:
    resolved = geo.join_on_prefix(base, geo.province_keys(areas), "province_name", "province", "province")
    return reach(resolved, "province", *extra)


def _resolved_cities(areas: DataFrame) -> DataFrame:
    return geo.city_keys(geo.flatten_hierarchy(areas)).filter(F.col("city").isNotNull())


def by_province_city(base: DataFrame, areas: DataFrame, *extra: str) -> DataFrame:
    cities = geo.bounded_broadcast(
        _resolved_cities(areas).select(F.col("key").alias("_k"), F.col("province").alias("province"), F.col("city").alias("city"))
    )
    resolved = base.join(cities, F.col("city_name") == F.col("_k"), "inner").drop("_k")
    return reach(resolved, "province", "city", *extra)


def unknown_region(base: DataFrame, areas: DataFrame) -> DataFrame:
    """Reach of rows whose province does not resolve, per action and in total."""
    rows = geo.unmatched_rows(base, geo.province_keys(areas), "province_name")
    per_action = reach(rows, "act_type")
    total = reach(rows).select(F.lit(None).cast("string").alias("act_type"), "data_cnt", "mobile_id_cnt")
    return per_action.unionByName(total)


def by_resolution(base: DataFrame, areas: DataFrame) -> DataFrame:
    """Among rows whose city is not a dimension key: province known against neither."""
    no_city = geo.unmatched_rows(base, geo.city_keys(geo.flatten_hierarchy(areas)), "city_name")
    prov = geo.bounded_broadcast(geo.province_keys(areas).select(F.col("key").alias("_pk")))
    tiered = no_city.join(prov, F.col("province_name") == F.col("_pk"), "left").withColumn(
        "tier", F.when(F.col("_pk").isNotNull(), F.lit("province_only")).otherwise(F.lit("none"))
    )
    rolled = tiered.rollup("tier", "act_type").agg(
        F.count(F.lit(1)).alias("data_cnt"),
        F.count_distinct("mobile_id").alias("mobile_id_cnt"),
        F.grouping_id().alias("_g"),
    )
    return rolled.filter(F.col("_g") < 3).select("tier", "act_type", "data_cnt", "mobile_id_cnt")


def reach_total(spark: SparkSession, root: str) -> DataFrame:
    """Event rows and distinct people over the whole report base (one row, even if empty)."""
    return reach_total_of(report_base(spark, root))


def reach_by_action(spark: SparkSession, root: str) -> DataFrame:
    return reach(report_base(spark, root), "act_type")


def reach_by_party(spark: SparkSession, root: str) -> DataFrame:
    return reach(report_base(spark, root), "type")


def reach_by_province(spark: SparkSession, root: str) -> DataFrame:
    return by_province(report_base(spark, root), read_table(spark, root, "areas"))


def reach_by_province_city(spark: SparkSession, root: str) -> DataFrame:
    return by_province_city(report_base(spark, root), read_table(spark, root, "areas"))


def reach_by_province_action(spark: SparkSession, root: str) -> DataFrame:
    return by_province(report_base(spark, root), read_table(spark, root, "areas"), "act_type")


def reach_by_city_action(spark: SparkSession, root: str) -> DataFrame:
    return by_province_city(report_base(spark, root), read_table(spark, root, "areas"), "act_type")


def reach_unknown_region(spark: SparkSession, root: str) -> DataFrame:
    return unknown_region(report_base(spark, root), read_table(spark, root, "areas"))


def reach_by_resolution(spark: SparkSession, root: str) -> DataFrame:
    return by_resolution(report_base(spark, root), read_table(spark, root, "areas"))


def reach_of_segment(
    spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, pattern: str = DEFAULT_SEGMENT
) -> DataFrame:
    """Reach of events naming ``pattern`` in a sender or fund-centre column."""
    events = events_in_period(spark, root, period)
    cols = [F.col("app_name"), F.col("suspected_app_name"), F.col("funds_center")]
    return reach(events.filter(any_column_matches(cols, pattern)))


def fund_fill_rates(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per topic and own field: rows, non-NULL values, non-blank values and fill rate.

    One aggregation per topic over all fields at once, then an unpivot to long form.
    """
    events = events_in_period(spark, root, period)
    fields = sorted({f for fs in TOPIC_FIELDS.values() for f in fs})
    aggs = [F.count(F.lit(1)).alias("row_cnt")]
    for f in fields:
        aggs.append(F.count(F.col(f)).alias(f"f_{f}"))
        aggs.append(F.count_if(F.length(strip_ws(F.col(f))) > 0).alias(f"n_{f}"))
    per_topic = events.groupBy("topic").agg(*aggs)
    known = F.col("topic")
    entries = []
    for f in fields:
        topics = [t for t, fs in TOPIC_FIELDS.items() if f in fs]
        entries.append(
            F.when(known.isin(*topics), F.struct(F.lit(f).alias("field"), F.col(f"f_{f}").alias("filled"), F.col(f"n_{f}").alias("nonblank")))
        )
    long = per_topic.select("topic", "row_cnt", F.explode(F.array_compact(F.array(*entries))).alias("e"))
    return long.select(
        "topic", F.col("e.field").alias("field"), "row_cnt", F.col("e.filled").alias("filled"),
        F.col("e.nonblank").alias("nonblank"), (F.col("e.filled") / F.col("row_cnt")).cast("double").alias("fill_rate"),
    )


def fund_unresolved_senders(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """Raw senders leaving most events without any region (top ``top`` by rows)."""
    base = located_events(spark, root).filter(F.col("province_name") == "")
    rows = base.withColumn("sender", strip_ws(F.col("suspected_app_name")))
    grouped = rows.groupBy("sender").agg(
        F.count(F.lit(1)).alias("row_cnt"), F.count_distinct("mobile_id").alias("mobile_id_cnt")
    )
    return grouped.orderBy(F.col("row_cnt").desc(), F.col("sender").asc_nulls_last()).limit(top)


def approx_region_reach(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Exact rows and HLL-estimated distinct people per resolved province."""
    base = report_base(spark, root)
    resolved = geo.join_on_prefix(base, geo.province_keys(read_table(spark, root, "areas")), "province_name", "province", "province")
    return resolved.groupBy("province").agg(
        F.count(F.lit(1)).alias("data_cnt"),
        F.hll_sketch_estimate(F.hll_sketch_agg("mobile_id", lg_k)).cast("double").alias("people_est"),
    )



# SQL (DuckDB dialect) stating each result for the default period, compared with the
# queries in the tests; views carry the table names.
_FUND_BASE_SQL = """
WITH a AS (SELECT DISTINCT area_name, parent_area_name, level FROM areas),
h AS (
  SELECT DISTINCT c.parent_area_name AS province, c.area_name AS city
  FROM a c JOIN a t ON t.parent_area_name = c.area_name AND t.level = '3'
  WHERE c.level = '2'),
ck AS (
  SELECT substr(city, 1, 2) AS key, min(province) AS province FROM h
  GROUP BY 1 HAVING count(DISTINCT province) = 1 AND substr(city, 1, 2) <> '省直'),
pk AS (SELECT DISTINCT substr(area_name, 1, 2) AS k FROM a WHERE level = '1' AND length(area_name) > 0),
e AS (
  SELECT f.*, substr(f.suspected_app_name, 1, 2) AS city_name
  FROM fund_events f WHERE regexp_matches(f.the_date, '2021')),
r AS (
  SELECT e.row_key, e.mobile_id, e.topic, e.msg, e.city_name,
    CASE WHEN ck.key IS NOT NULL THEN substr(ck.province, 1, 2)
         WHEN EXISTS (SELECT 1 FROM pk WHERE contains(e.app_name, pk.k)) THEN substr(e.app_name, 1, 2)
         WHEN EXISTS (SELECT 1 FROM pk WHERE contains(e.suspected_app_name, pk.k)) THEN substr(e.suspected_app_name, 1, 2)
         WHEN EXISTS (SELECT 1 FROM pk WHERE contains(e.funds_center, pk.k)) THEN substr(e.funds_center, 1, 2)
         ELSE '' END AS province_name
  FROM e LEFT JOIN ck ON e.city_name = ck.key),
b AS (
  SELECT r.*,
    CASE WHEN coalesce(regexp_matches(msg, '(汇缴|缴存|补缴|存入)[^0-9]{0,8}[0-9]+(\\.[0-9]+)?元'), false)
              AND NOT coalesce(regexp_matches(msg, '贷款|还款|扣款|逾期|未能按时|以免影响'), false) THEN '缴存'
         WHEN coalesce(regexp_matches(msg, '未能按时扣划缴存|以免影响'), false) THEN '缴存提醒'
         WHEN coalesce(contains(topic, 'loan'), false)
              AND NOT coalesce(regexp_matches(msg, '(汇缴|缴存|补缴|存入)[^0-9]{0,8}[0-9]+(\\.[0-9]+)?元'), false) THEN '贷款'
         ELSE '其它' END AS act_type,
    CASE WHEN coalesce(regexp_matches(msg, '(单位|公司|企业|机构).*(汇缴|办理)'), false)
              AND NOT coalesce(regexp_matches(msg, '职工|缴存人|为您存入'), false) THEN '对公'
         ELSE '个人' END AS type
  FROM r),
pf AS (
  SELECT substr(area_name, 1, 2) AS key, min(area_name) AS province
  FROM (SELECT DISTINCT area_name FROM a WHERE level = '1') GROUP BY 1 HAVING count(*) = 1)
"""

FUND_REGION_BASE_SQL = _FUND_BASE_SQL + """
SELECT row_key, mobile_id, topic AS tag, msg, city_name, province_name FROM b
"""
REACH_TOTAL_SQL = _FUND_BASE_SQL + """
SELECT count(*) AS data_cnt, count(DISTINCT mobile_id) AS mobile_id_cnt FROM b
"""
REACH_BY_ACTION_SQL = _FUND_BASE_SQL + """
SELECT act_type, count(*) AS data_cnt, count(DISTINCT mobile_id) AS mobile_id_cnt FROM b GROUP BY 1
"""
REACH_BY_PARTY_SQL = _FUND_BASE_SQL + """
SELECT type, count(*) AS data_cnt, count(DISTINCT mobile_id) AS mobile_id_cnt FROM b GROUP BY 1
"""
REACH_BY_PROVINCE_SQL = _FUND_BASE_SQL + """
SELECT pf.province, count(*) AS data_cnt, count(DISTINCT b.mobile_id) AS mobile_id_cnt
FROM b JOIN pf ON b.province_name = pf.key GROUP BY 1
"""
REACH_UNKNOWN_REGION_SQL = _FUND_BASE_SQL + """
, u AS (SELECT * FROM b WHERE province_name IS NULL OR province_name NOT IN (SELECT key FROM pf))
SELECT act_type, count(*) AS data_cnt, count(DISTINCT mobile_id) AS mobile_id_cnt FROM u GROUP BY 1
UNION ALL
SELECT NULL, count(*), count(DISTINCT mobile_id) FROM u
"""
REACH_OF_SEGMENT_SQL = """
SELECT count(*) AS data_cnt, count(DISTINCT mobile_id) AS mobile_id_cnt
FROM fund_events
WHERE regexp_matches(the_date, '2021')
  AND (coalesce(regexp_matches(app_name, '省直'), false)
       OR coalesce(regexp_matches(suspected_app_name, '省直'), false)
       OR coalesce(regexp_matches(funds_center, '省直'), false))
"""
FUND_FILL_RATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT topic, '{field}' AS field, count(*) AS row_cnt, count({field}) AS filled,
       count_if(length(regexp_replace({field}, '^\\s+|\\s+$', '', 'g')) > 0) AS nonblank,
       count({field}) / count(*) AS fill_rate
FROM fund_events WHERE regexp_matches(the_date, '2021') AND topic = '{topic}' GROUP BY topic"""
    for topic, fields in TOPIC_FIELDS.items()
    for field in fields
)
_CITY_SQL = """
, cc AS (
  SELECT substr(city, 1, 2) AS key, min(province) AS province, min(city) AS city FROM h
  GROUP BY 1
  HAVING count(DISTINCT province) = 1 AND count(DISTINCT city) = 1 AND substr(city, 1, 2) <> '省直')
"""
REACH_BY_PROVINCE_CITY_SQL = _FUND_BASE_SQL + _CITY_SQL + """
SELECT cc.province, cc.city, count(*) AS data_cnt, count(DISTINCT b.mobile_id) AS mobile_id_cnt
FROM b JOIN cc ON b.city_name = cc.key GROUP BY 1, 2
"""
REACH_BY_RESOLUTION_SQL = _FUND_BASE_SQL + """
, u AS (
  SELECT b.*, CASE WHEN province_name IN (SELECT key FROM pf) THEN 'province_only' ELSE 'none' END AS tier
  FROM b WHERE city_name IS NULL OR city_name NOT IN (SELECT key FROM ck))
SELECT tier, act_type, count(*) AS data_cnt, count(DISTINCT mobile_id) AS mobile_id_cnt FROM u GROUP BY 1, 2
UNION ALL
SELECT tier, NULL, count(*), count(DISTINCT mobile_id) FROM u GROUP BY 1
"""
