"""Label jobs: tag messages with every matching label rule, write and report on them.

The label pack is compiled into one projection of native regex predicates, so tagging is a
single narrow stage over the messages: no Python runs per row and no shuffle happens until
a report groups the labels or a write rebalances them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.columns import time_slot, weekend_flag
from tagloom.operators.labels import labelled
from tagloom.sources import sinks
from tagloom.sources.rules import LabelPack, load_label_rules
from tagloom.sources.tables import PARTITION_COLUMNS, batch_scope, date_range_scope, read_table, scan_all

DEFAULT_DATE = "2021-06-01"
DEFAULT_BATCH = "."
LABEL_COLUMNS = ["mobile_id", "time_slot", "date_slot", "rule_hit", "the_date", "file_no"]
REVIEW_COLUMNS = ["mobile_id", "event_time", "msg", "time_slot", "date_slot", "rule_hit", "the_date", "file_no"]

# Column comments of the published label table.
LABEL_COMMENTS = {
    "mobile_id": "手机号映射id",
    "time_slot": "收信时间段",
    "date_slot": "收信是否为周末",
    "rule_hit": "命中规则分类类目情况，多个用逗号分隔",
    "the_date": "分区1",
    "file_no": "分区2",
}


def label_pack(spark: SparkSession, root: str) -> LabelPack:
    return load_label_rules(spark, read_table(spark, root, "label_rules"))


def tag_messages(messages: DataFrame, pack: LabelPack) -> DataFrame:
    """Labelled message rows with time buckets; keeps ``labels`` (array) for reports."""
    tagged = labelled(messages, pack, "msg")
    return tagged.withColumn("time_slot", time_slot(F.col("event_time"))).withColumn(
        "date_slot", weekend_flag(F.col("the_date"))
    )


def label_rows(spark: SparkSession, root: str, scope=None) -> DataFrame:
    """Labelled rows of every (or the scoped) message partition, before any write."""
    messages = scan_all(spark, root)
    if scope is not None:
        messages = messages.filter(scope)
    return tag_messages(messages, label_pack(spark, root))


def labeling_job(
    spark: SparkSession,
    root: str,
    date: str = DEFAULT_DATE,
    batch: str = DEFAULT_BATCH,
    target: str | None = None,
    rows_per_file: int = sinks.ROWS_PER_FILE,
) -> DataFrame:
    """Tag one date-and-batch scope and replace exactly those partitions of ``target``.

    Returns the target's rows in the scope, read back after the write.
    """
    scope = batch_scope(date, batch)
    rows = label_rows(spark, root, scope).select(*LABEL_COLUMNS)
    target = target or f"{sinks.run_database(spark)}.labels"
    sinks.replace_partitions(rows, target, scope, PARTITION_COLUMNS, rows_per_file)
    return spark.table(target).filter(scope).select(*LABEL_COLUMNS)


def backfill_labels(
    spark: SparkSession,
    root: str,
    start: str = "2021-03-01",
    end: str = "2021-03-08",
    target: str | None = None,
) -> DataFrame:
    """The labeling job over every day in ``[start, end)`` and all its batches, as one job."""
    scope = date_range_scope(start, end)
    rows = label_rows(spark, root, scope).select(*LABEL_COLUMNS)
    target = target or f"{sinks.run_database(spark)}.labels"
    sinks.replace_partitions(rows, target, scope, PARTITION_COLUMNS)
    return spark.table(target).filter(scope).select(*LABEL_COLUMNS)


def label_review_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Review run over every partition, keeping receive time and text; replaces the table."""
    rows = label_rows(spark, root).select(*REVIEW_COLUMNS)
    target = target or f"{sinks.run_database(spark)}.label_review"
    return sinks.overwrite_table(rows, target, PARTITION_COLUMNS).select(*REVIEW_COLUMNS)


def publish_table(spark: SparkSession, root: str, target: str | None = None, date: str = DEFAULT_DATE, batch: str = DEFAULT_BATCH) -> DataFrame:
    """Create the database and the commented label table once, then write label results.

    Returns the table's catalog description, one row per column in table order.
    """
    target = target or f"{sinks.run_database(spark)}.rule_labels"
    database = target.rsplit(".", 1)[0] if "." in target else None
    if database:
        sinks.ensure_database(spark, database)
    if not sinks.table_exists(spark, target):
        cols = ", ".join(
            f"`{c}` {'BIGINT' if c == 'mobile_id' else 'STRING'} COMMENT {sinks.sql_literal(LABEL_COMMENTS[c])}"
            for c in LABEL_COLUMNS
        )
        spark.sql(
            f"CREATE TABLE {sinks.quote_name(target)} ({cols}) USING {sinks.DEFAULT_FORMAT} "
            f"PARTITIONED BY (the_date, file_no)"
        )
    labeling_job(spark, root, date, batch, target)
    described = [
        (c.name, c.dataType, c.description, bool(c.isPartition))
        for c in spark.catalog.listColumns(target)
    ]
    return spark.createDataFrame(
        described, "col_name string, data_type string, comment string, is_partition boolean"
    )


def _explode_labels(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.explode("labels").alias("label"))


def label_reach_by_time_slot(spark: SparkSession, root: str) -> DataFrame:
    """Messages and distinct people per label and receive time slot."""
    rows = _explode_labels(label_rows(spark, root))
    return rows.groupBy("label", "time_slot").agg(
        F.count(F.lit(1)).alias("data_cnt"), F.count_distinct("mobile_id").alias("mobile_id_cnt")
    )


def label_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows, distinct messages and distinct people per label."""
    rows = _explode_labels(label_rows(spark, root))
    return rows.groupBy("the_date", "label").agg(
        F.count(F.lit(1)).alias("data_cnt"),
        F.count_distinct("row_key").alias("messages"),
        F.count_distinct("mobile_id").alias("mobile_id_cnt"),
    )


def label_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Label pairs given to the same message, with distinct messages and people.

    Pairs come from one message's label set, so their number is bounded by the rule pack,
    not by the data.
    """
    rows = label_rows(spark, root).select("row_key", "mobile_id", "labels")
    a = F.col("pair.a")
    # labels are sorted and distinct, so pairing each label with the larger ones gives
    # every unordered pair once.
    pairs = rows.select(
        "row_key",
        "mobile_id",
        F.explode(
            F.flatten(
                F.transform(
                    F.col("labels"),
                    lambda x: F.transform(
                        F.filter(F.col("labels"), lambda y: y > x),
                        lambda y: F.struct(x.alias("a"), y.alias("b")),
                    ),
                )
            )
        ).alias("pair"),
    )
    return pairs.groupBy(a.alias("label_a"), F.col("pair.b").alias("label_b")).agg(
        F.count_distinct("row_key").alias("messages"), F.count_distinct("mobile_id").alias("mobile_id_cnt")
    )


def approx_label_reach(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Exact rows and estimated distinct people per label.

    People are counted with mergeable HLL sketches (``lg_k`` 14: relative standard error
    about 0.8%). Sketches are built per day and label, then unioned, the way daily sketches
    of disjoint partitions are merged into a total.
    """
    rows = _explode_labels(label_rows(spark, root))
    daily = rows.groupBy("label", "the_date").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("mobile_id", lg_k).alias("sketch")
    )
    return daily.groupBy("label").agg(
        F.sum("n").alias("data_cnt"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("people_est"),
    )


def label_top_senders(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Per label, the cleaned senders with most labelled rows (ties: sender ascending).

    Shows which senders a rule actually catches. Counts are aggregated before ranking, so
    the ranking window sees one row per (label, sender).
    """
    from pyspark.sql import Window

    rows = _explode_labels(label_rows(spark, root))
    counts = rows.groupBy("label", "app_name").agg(
        F.count(F.lit(1)).alias("data_cnt"), F.count_distinct("mobile_id").alias("mobile_id_cnt")
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.col("data_cnt").desc(), F.col("app_name").asc_nulls_last()))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        "label", "rank", "app_name", "data_cnt", "mobile_id_cnt"
    )
