"""One settled row per registered entity, from registries that list some entities several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.columns import is_blank, recode_values, strict_date, strip_codes
from tagloom.plans.registry import DEFAULT_CODE_PROVINCE, PROVINCE_CODE
from tagloom.sources import sinks
from tagloom.sources.tables import read_table

SETTLED = ["entname", "esdate", "enttype", "entstatus", "province", "industry", "dom", "regcap"]
AMOUNT = r"\A[0-9]+(\.[0-9]+)?\z"


def settle(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key: each column's most frequent value that isn't NULL (ties: the smallest).

    ``row_cnt`` counts the key's rows, ``conflicts`` the columns that had several values. Equal
    values are counted before rows of a key meet, so a key with very many rows is no burden.
    """
    each = F.posexplode(F.array(*[F.col(c).cast("string") for c in columns])).alias("_column", "_value")
    counts = rows.select(*keys, each).groupBy(*keys, "_column", "_value").agg(F.count("*").alias("_n"))
    value, picked, conflicts = F.col("_value"), [], F.lit(0)
    for i, name in enumerate(columns):
        there = (F.col("_column") == i) & value.isNotNull()
        picked.append(F.min(F.when(there, F.struct(-F.col("_n"), value.alias("value"))))["value"].alias(name))
        conflicts += (F.count_if(there) > 1).cast("int")
    total = F.sum(F.when(F.col("_column") == 0, F.col("_n"))).alias("row_cnt")
    return counts.groupBy(*keys).agg(*picked, total, conflicts.alias("conflicts"))


def _cleaned(rows: DataFrame, registry: str, entity: str, code_province: str) -> DataFrame:
    def known(column: Column) -> Column:
        return F.when(~is_blank(column), column)

    cleaned = {name: F.col(name) for name in SETTLED[:-1]} | {
        "esdate": F.when(strict_date(F.col("esdate")).isNotNull(), F.col("esdate")),
        "enttype": strip_codes(F.col("enttype"), empty_parens=registry == "trader"),
        "province": recode_values(F.col("province"), {PROVINCE_CODE: code_province}),
        "regcap": F.when(F.col("regcap").rlike(AMOUNT), F.col("regcap")) if "regcap" in rows.columns and registry == "company" else F.lit(None).cast("string"),
    }
    return rows.filter(F.col(entity) != "").select(
        F.lit(registry).alias("registry"), F.col(entity).alias("entity_id"), *[known(column).alias(name) for name, column in cleaned.items()]
    )


def registry_master_job(spark: SparkSession, root: str, code_province: str = DEFAULT_CODE_PROVINCE, target: str | None = None) -> DataFrame:
    """The master table of companies and sole traders: one row per registry and entity.

    Values are cleaned as for the dashboards. Rows without an id are left out.
    """
    rows = _cleaned(read_table(spark, root, "companies"), "company", "shxydm", code_province).unionByName(
        _cleaned(read_table(spark, root, "traders"), "trader", "uniscid", code_province)
    )
    return sinks.overwrite_table(settle(rows, ["registry", "entity_id"], SETTLED), target or f"{sinks.run_database(spark)}.registry_master")


# DuckDB SQL for the default province.
REGISTRY_MASTER_SQL = r"""
WITH rows AS (
  SELECT 'company' AS registry, shxydm AS entity_id, entname, esdate, regexp_replace(enttype, '\([0-9]+\)', '', 'g') AS enttype,
         entstatus, province, industry, dom, regcap FROM companies
  UNION ALL
  SELECT 'trader', uniscid, entname, esdate, regexp_replace(enttype, '\([0-9]*\)', '', 'g'), entstatus, province, industry, dom, NULL
  FROM traders),
cleaned AS (
  SELECT row_number() OVER () AS row_no, registry, entity_id, entname,
         CASE WHEN regexp_full_match(esdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(esdate AS DATE) IS NOT NULL THEN esdate END AS esdate,
         enttype, entstatus, CASE WHEN contains(province, '100000') THEN '澄江省' ELSE province END AS province, industry, dom,
         CASE WHEN regexp_full_match(regcap, '[0-9]+(\.[0-9]+)?') THEN regcap END AS regcap
  FROM rows WHERE entity_id <> ''),
each AS (
  UNPIVOT cleaned ON entname, esdate, enttype, entstatus, province, industry, dom, regcap INTO NAME field VALUE v),
counts AS (
  SELECT registry, entity_id, field, v, row_number() OVER (PARTITION BY registry, entity_id, field ORDER BY count(*) DESC, v) AS place
  FROM each WHERE v NOT IN ('', '无') GROUP BY registry, entity_id, field, v),
fields AS (
  SELECT registry, entity_id, field, max(v) FILTER (place = 1) AS v, count(*) AS kinds FROM counts GROUP BY ALL),
settled AS (
  SELECT registry, entity_id,
         max(v) FILTER (field = 'entname') AS entname, max(v) FILTER (field = 'esdate') AS esdate, max(v) FILTER (field = 'enttype') AS enttype,
         max(v) FILTER (field = 'entstatus') AS entstatus, max(v) FILTER (field = 'province') AS province,
         max(v) FILTER (field = 'industry') AS industry, max(v) FILTER (field = 'dom') AS dom, max(v) FILTER (field = 'regcap') AS regcap,
         count(*) FILTER (kinds > 1) AS conflicts
  FROM fields GROUP BY ALL)
SELECT r.registry, r.entity_id, entname, esdate, enttype, entstatus, province, industry, dom, regcap, row_cnt, coalesce(conflicts, 0) AS conflicts
FROM (SELECT registry, entity_id, count(*) AS row_cnt FROM cleaned GROUP BY ALL) r LEFT JOIN settled USING (registry, entity_id)
"""
