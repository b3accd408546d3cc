"""The registry's night: load what has landed, then publish the dashboards from what was loaded.

Loading ends before anything is published, and a load that fails raises, so dashboards never
mix new and missing data. A ledger names the files already handled; a rerun loads nothing twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.plans import feeds
from tagloom.plans.registry import DEFAULT_AS_OF, DEFAULT_CODE_PROVINCE, indicator_pairs, stack_indicators
from tagloom.sources import sinks
from tagloom.sources.tables import read_table

# Feed, id column and whether it lists companies, for each registry.
REGISTRIES = {"company": ("ent_register_info", "shxydm", True), "trader": ("individual_info", "uniscid", False)}


def _append(rows: DataFrame, table: str) -> None:
    if not sinks.table_exists(rows.sparkSession, table):
        sinks.create_like(rows, table, None)
    sinks.append_rows(rows, table)


def load_landed_feeds(spark: SparkSession, lines: DataFrame, day: str, database: str) -> DataFrame:
    """Load all complete feed files dated up to ``day`` that the ledger doesn't hold yet; returns their list.

    Each feed has a table partitioned by ``dt``, the date of the files. A date with new files is rebuilt
    from all its accepted files, so a run that failed can be repeated. Files with a wrong header
    are listed in ``quarantine``. ``load_audit`` counts the rows of each new file and of each feed.
    """
    lines = lines.filter(F.col("line_no").isNull() | F.col("line").isNotNull()).dropDuplicates(["path", "line_no"])
    files = feeds.checked_files(lines, feeds.landed_files(lines).filter(F.col("dt") <= day))
    ledger = f"{database}.load_ledger"
    new = files.join(spark.table(ledger).select("path"), "path", "left_anti") if sinks.table_exists(spark, ledger) else files
    new = sinks.overwrite_table(new.select("path", "feed", "dt", "file", "accepted", "data_lines"), f"{database}.new_files_{sinks.run_id()}")

    dates = new.filter("accepted").select("feed", "dt").distinct()
    audit = [new.select(F.col("file").alias("name"), F.when(F.col("accepted"), "file").otherwise("rejected").alias("stage"), F.col("data_lines").alias("result"))]
    for feed in feeds.FEED_HEADERS:
        days = [r["dt"] for r in dates.filter(F.col("feed") == feed).select("dt").collect()]
        scope, table = F.col("dt").isin(days), f"{database}.{feed}"
        accepted = files.filter(F.col("accepted") & (F.col("feed") == feed) & scope).select("path", "dt")
        rows = feeds.parse_lines(lines.filter(F.col("line_no") > 1).join(accepted.select("path"), "path", "left_semi"), feed)
        rows = rows.join(accepted, "path").drop("path", "line_no")
        if days:
            sinks.replace_partitions(rows, table, scope, ["dt"])
            audit.append(spark.table(table).filter(scope).agg(F.lit(feed).alias("name"), F.lit("table").alias("stage"), F.count(F.lit(1)).alias("result")))
        elif not sinks.table_exists(spark, table):
            sinks.create_like(rows, table, ["dt"])

    _append(new.filter("not accepted").select("path", "feed", "dt", "file"), f"{database}.quarantine")
    _append(reduce(DataFrame.unionByName, audit).withColumn("day", F.lit(day)), f"{database}.load_audit")
    _append(new.select("path", F.lit(day).alias("day")), ledger)
    return new


def registry_nightly_job(
    spark: SparkSession, root: str, day: str = DEFAULT_AS_OF, database: str | None = None, code_province: str = DEFAULT_CODE_PROVINCE
) -> DataFrame:
    """Load the landed feed files up to ``day``, then compute the company and sole-trader dashboards from them.

    The indicators are written to ``registry_indicators`` as partition ``dt = day``; earlier
    snapshots stay. Rows without an id count nowhere.
    """
    database = database or sinks.run_database(spark)
    load_landed_feeds(spark, read_table(spark, root, "feed_lines"), day, database)
    parts = []
    for name, (feed, id_column, companies) in REGISTRIES.items():
        entities = spark.table(f"{database}.{feed}").filter((F.col("dt") <= day) & (F.length(id_column) > 0))
        counts = stack_indicators(entities, id_column, indicator_pairs(entities, day, code_province, companies))
        parts.append(counts.select(F.lit(name).alias("registry"), "block", "indicator", "cnt"))
    target = f"{database}.registry_indicators"
    sinks.write_snapshot(reduce(DataFrame.unionByName, parts), target, day)
    return spark.table(target).filter(F.col("dt") == day).select("registry", "block", "indicator", "cnt", "dt")
