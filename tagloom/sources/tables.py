"""Reading the input tables.

A *table root* is a folder holding one Parquet data set per table, ``<root>/<name>.parquet``
(a file or a folder of files). Every reader selects its columns by name, so Catalyst prunes
the scan to them and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = [
    "row_key",
    "mobile_id",
    "event_time",
    "app_name",
    "suspected_app_name",
    "msg",
    "main_call_no",
    "abnormal_label",
    "hashcode",
    "the_date",
    "file_no",
]
PARTITION_COLUMNS = ["the_date", "file_no"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of a table root."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cores when the input has fewer splits than cores.

    Rule evaluation is CPU-bound per row; a table stored in a few large row groups would
    otherwise run on a few cores. A large input already has more splits than cores and is
    left as it is (no shuffle).
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) leave the layout to Spark.
        return df
    if splits < cores:
        return df.repartition(cores * 2)
    return df


def scan_all(spark: SparkSession, root: str, name: str = "messages") -> DataFrame:
    """The message columns of every partition, spread over the cores."""
    return spread(read_table(spark, root, name).select(*MESSAGE_COLUMNS))


def batch_scope(date: str, batch_pattern: str) -> Column:
    """Date by equality and batch number by unanchored pattern search."""
    return (F.col("the_date") == F.lit(date)) & F.col("file_no").rlike(batch_pattern)


def date_scope(date_pattern: str) -> Column:
    """Every batch of the dates matching a pattern: a day, a month or several years."""
    return F.col("the_date").rlike(date_pattern)


def delivery_scope(batch: str) -> Column:
    """One batch number across all dates."""
    return F.col("file_no") == F.lit(batch)


def date_range_scope(start: str, end: str) -> Column:
    """Dates from ``start`` inclusive to ``end`` exclusive (``yyyy-MM-dd`` text)."""
    return (F.col("the_date") >= F.lit(start)) & (F.col("the_date") < F.lit(end))


def scan_batch(spark: SparkSession, root: str, date: str, batch_pattern: str) -> DataFrame:
    return scan_all(spark, root).filter(batch_scope(date, batch_pattern))


def scan_dates(spark: SparkSession, root: str, date_pattern: str) -> DataFrame:
    return scan_all(spark, root).filter(date_scope(date_pattern))


def scan_delivery(spark: SparkSession, root: str, batch: str) -> DataFrame:
    return scan_all(spark, root).filter(delivery_scope(batch))
