"""Writing result tables.

Results go to catalog tables partitioned by the batch address (``the_date``, ``file_no``)
or by a snapshot date ``dt``. Writes align columns by name (never by position), rebalance
rows across partitions so a hot partition is split over several tasks, and cap rows per
file so file sizes follow row counts.

Replacing a scope clears exactly the partitions the caller asked for, including those
where the new run has no rows, and leaves every other partition alone.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_FILE = 16_000_000
DEFAULT_FORMAT = "parquet"
OUTSIDE = "a new row lies outside the partitions to replace: "


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_name(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, comment: str | None = None) -> None:
    sql = f"CREATE DATABASE IF NOT EXISTS {quote_name(name)}"
    if comment:
        sql += f" COMMENT {sql_literal(comment)}"
    spark.sql(sql)


def run_database(spark: SparkSession, prefix: str = "tagloom") -> str:
    """A fresh database for one run's tables."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    ensure_database(spark, name)
    return name


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def sized(df: DataFrame, by: list[str] | None) -> DataFrame:
    """Spread rows of each output partition over tasks (AQE splits hot partitions)."""
    return df.hint("rebalance", *by) if by else df.hint("rebalance")


def create_like(df: DataFrame, table: str, by: list[str] | None, fmt: str = DEFAULT_FORMAT) -> None:
    """Create an empty table with the layout of ``df``."""
    writer = df.limit(0).write.format(fmt).mode("errorifexists")
    if by:
        writer = writer.partitionBy(*by)
    writer.saveAsTable(table)


def overwrite_table(
    df: DataFrame,
    table: str,
    by: list[str] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Replace a whole table with a query result; returns the table."""
    writer = sized(df, by).write.format(fmt).mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    if by:
        writer = writer.partitionBy(*by)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def partitions(spark: SparkSession, table: str, by: list[str]) -> DataFrame:
    """The table's partitions as a small DataFrame of partition values."""
    rows = spark.sql(f"SHOW PARTITIONS {quote_name(table)}").collect()
    specs = []
    for row in rows:
        values = dict(part.split("=", 1) for part in row[0].split("/"))
        specs.append(tuple(_unescape(values[c]) for c in by))
    schema = ", ".join(f"`{c}` string" for c in by)
    return spark.createDataFrame(specs, schema)


def _unescape(value: str) -> str | None:
    return None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)


def drop_partitions(spark: SparkSession, table: str, specs: list[tuple], by: list[str]) -> None:
    if not specs:
        return
    clauses = ", ".join(
        "PARTITION (" + ", ".join(f"`{c}` = {sql_literal(v)}" for c, v in zip(by, spec)) + ")"
        for spec in specs
    )
    spark.sql(f"ALTER TABLE {quote_name(table)} DROP IF EXISTS {clauses}")


def append_rows(
    df: DataFrame, table: str, rows_per_file: int = ROWS_PER_FILE, by: list[str] | None = None
) -> None:
    spark = df.sparkSession
    columns = spark.table(table).columns
    aligned = sized(df.select(*columns), by)
    aligned.write.option("maxRecordsPerFile", rows_per_file).insertInto(table, overwrite=False)


def replace_partitions(
    df: DataFrame,
    table: str,
    scope: Column,
    by: list[str],
    rows_per_file: int = ROWS_PER_FILE,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Replace the partitions of ``table`` selected by ``scope`` with the rows of ``df``.

    ``scope`` is a predicate over the partition columns. Partitions in scope that get no new
    row end up empty; partitions out of scope are untouched. Rows of ``df`` outside the
    scope fail the write, since they would land in partitions nobody asked to replace.

    Rows are written once: Spark puts the new files in place of the old ones when all tasks are
    done, so a run that fails leaves the old partitions as they were, and ``df`` may read
    ``table`` itself. Partitions in scope that hold only files from before are then dropped.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        create_like(df, table, by, fmt)
    before = set(spark.table(table).filter(scope).inputFiles())
    place = F.to_json(F.struct(*by))
    outside = F.raise_error(F.concat(F.lit(OUTSIDE), place))
    checked = F.when(F.coalesce(scope, F.lit(False)), F.col(by[0])).otherwise(outside)
    rows = df.select(*(checked.alias(c) if c == by[0] else F.col(c) for c in spark.table(table).columns))
    with session_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        try:
            sized(rows, by).write.option("maxRecordsPerFile", rows_per_file).insertInto(table, overwrite=True)
        except PySparkException as error:
            if OUTSIDE in str(error):
                raise ValueError(str(error)) from error
            raise
    left = before and before & set(spark.table(table).filter(scope).inputFiles())
    drop_partitions(spark, table, sorted({_partition_of(path, by) for path in left}, key=str), by)
    return spark.table(table)


def _partition_of(path: str, by: list[str]) -> tuple:
    """The partition values in the folders of a file's address."""
    values = dict(part.split("=", 1) for part in unquote(path).split("/") if "=" in part)
    return tuple(_unescape(values[c]) for c in by)


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]):
    """The session with other settings for a while."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield spark
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_snapshot(
    df: DataFrame, table: str, as_of: str, by: str = "dt", fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Stamp the run date as ``dt`` and replace that snapshot, keeping earlier ones."""
    stamped = df.withColumn(by, F.lit(as_of))
    return replace_partitions(stamped, table, F.col(by) == F.lit(as_of), [by], fmt=fmt)


def export_tsv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Headerless tab-separated text; tabs and line breaks inside fields become spaces."""
    cleaned = [F.coalesce(F.regexp_replace(F.col(c).cast("string"), "[\t\r\n]", " "), F.lit("")) for c in columns]
    df.select(F.concat_ws("\t", *cleaned).alias("value")).write.mode("errorifexists").text(path)


def shared_dir(spark: SparkSession) -> str:
    """A cluster-wide folder for files a job writes besides tables.

    The folder named by ``spark.checkpoint.dir`` when set, else the session's warehouse
    (where its tables live, so it is shared by every executor).
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def run_id() -> str:
    return uuid.uuid4().hex[:12]
