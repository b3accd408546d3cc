"""Message-table jobs and profiles: dedup, slices, lateness, repeats, sizes, senders,
partition reconciliation and cohort deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.columns import strict_date, time_slot
from tagloom.operators.entities import with_entity_flag
from tagloom.operators.labels import label_set
from tagloom.operators.patterns import once
from tagloom.plans.entities import entity_pack
from tagloom.plans.labeling import LABEL_COLUMNS, label_pack, tag_messages
from tagloom.sources import sinks
from tagloom.sources.tables import MESSAGE_COLUMNS, PARTITION_COLUMNS, read_table, scan_all

DEFAULT_COHORT_BATCH = "20211015"
LOOKBACK_DAYS = 220


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per row_key (redelivered copies are equal in every column)."""
    return messages.dropDuplicates(["row_key"])


def message_dedup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Messages without redelivered copies, written partitioned by batch address."""
    rows = distinct_messages(scan_all(spark, root))
    target = target or f"{sinks.run_database(spark)}.messages_dedup"
    return sinks.overwrite_table(rows, target, PARTITION_COLUMNS).select(*MESSAGE_COLUMNS)


def clone_slice(
    spark: SparkSession, root: str, date: str = "2021-06-01", batch: str = "01", target: str | None = None
) -> DataFrame:
    """Copy one (the_date, file_no) partition into a new table of the same layout."""
    messages = scan_all(spark, root)
    target = target or f"{sinks.run_database(spark)}.messages_slice"
    sinks.create_like(messages, target, PARTITION_COLUMNS)
    piece = messages.filter((F.col("the_date") == date) & (F.col("file_no") == batch))
    sinks.append_rows(piece, target, by=PARTITION_COLUMNS)
    return spark.table(target).select(*MESSAGE_COLUMNS)


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages and people per day lag between receive date and batch date."""
    msgs = scan_all(spark, root).select("row_key", "mobile_id", "event_time", "the_date")
    lag = F.datediff(strict_date(F.col("the_date")), strict_date(F.substring("event_time", 1, 10)))
    return msgs.groupBy(lag.cast("int").alias("lag_days")).agg(
        F.count_distinct("row_key").alias("messages"), F.count_distinct("mobile_id").alias("mobile_id_cnt")
    )


def repeated_text_groups(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Text fingerprints sent as at least ``k`` distinct messages."""
    msgs = scan_all(spark, root).filter(F.col("msg").isNotNull())
    grouped = msgs.groupBy("hashcode").agg(
        F.count_distinct("row_key").alias("messages"),
        F.count_distinct("mobile_id").alias("mobile_id_cnt"),
        F.count_distinct("app_name").alias("senders"),
        F.min("the_date").alias("first_date"),
        F.max("the_date").alias("last_date"),
    )
    return grouped.filter(F.col("messages") >= k)


def approx_sender_heavy_hitters(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Cleaned senders with at least ``share`` of all message rows.

    Counts are exact (a map-side combined count per sender is as cheap as a sketch and has
    no error); the total includes rows with a blank sender.
    """
    msgs = scan_all(spark, root).select("app_name")
    counts = msgs.groupBy("app_name").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total")).first()["total"] or 0
    return counts.filter((F.length("app_name") > 0) & (F.col("n") >= F.lit(share * total))).select(
        "app_name",
        F.col("n").cast("double").alias("count_est"),
        (F.col("n") / F.lit(max(total, 1))).cast("double").alias("share_est"),
    )


def approx_message_length_quantiles(
    spark: SparkSession, root: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate message length quantiles per receive time slot (rank error 1/accuracy)."""
    msgs = scan_all(spark, root).filter(F.col("msg").isNotNull())
    sized = msgs.select(time_slot(F.col("event_time")).alias("time_slot"), F.char_length("msg").alias("len"))
    per_slot = sized.groupBy("time_slot").agg(
        F.percentile_approx("len", list(quantiles), accuracy).alias("qs"), F.count(F.lit(1)).alias("row_cnt")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return per_slot.select(
        "time_slot", "row_cnt", F.inline(F.arrays_zip(qs.alias("q"), F.col("qs").alias("length_q")))
    ).select("time_slot", F.col("q").cast("double").alias("q"), F.col("length_q").cast("int").alias("length_q"), "row_cnt")


def batch_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per batch partition: input rows, distinct keys, labelled, unlabelled and entity rows.

    Labels and entities are flags of the same row, counted by one aggregation.
    """
    msgs = scan_all(spark, root)
    t, a, r = F.col("msg"), F.col("app_name"), F.col("suspected_app_name")
    flags = with_entity_flag(once(msgs, {"_labelled": F.size(label_set(label_pack(spark, root), t)) > 0}), entity_pack(spark, root))
    counts = flags.groupBy("the_date", "file_no").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_distinct("row_key").alias("distinct_keys"),
        F.count_if("_labelled").alias("labelled_rows"),
        F.count_if("_entity").alias("entity_rows"),
    )
    return counts.select(
        "the_date", "file_no", "input_rows", "distinct_keys", "labelled_rows",
        (F.col("input_rows") - F.col("labelled_rows")).alias("unlabelled_rows"), "entity_rows",
    )


def cohort_months(cohort: DataFrame, batch: str, days: int = LOOKBACK_DAYS) -> DataFrame:
    """(mobile_id, month) of every member window of the batch, distinct.

    A window with anchor ``a`` covers the months after ``month(a - days)`` up to and
    including ``month(a)``. Expanding windows to months turns the range test into an
    equi-join and collapses repeated members and overlapping windows.
    """
    members = cohort.filter(F.col("mobile_id").isNotNull() & F.col("pt").rlike(batch))
    anchor = F.col("back_date").cast("date")
    first = F.add_months(F.trunc(F.date_sub(anchor, days), "month"), 1)
    last = F.trunc(anchor, "month")
    months = members.select(
        "mobile_id",
        F.explode(F.sequence(first, F.greatest(first, last), F.expr("interval 1 month"))).alias("month"),
        last.alias("_last"),
    ).filter(F.col("month") <= F.col("_last"))
    return months.select("mobile_id", "month").distinct()


def cohort_bounds(cohort: DataFrame, batch: str, days: int = LOOKBACK_DAYS):
    """Earliest window start and latest anchor of the batch's non-blank members."""
    members = cohort.filter(F.col("mobile_id").isNotNull() & F.col("pt").rlike(batch))
    anchor = F.col("back_date").cast("date")
    return members.agg(F.min(F.date_sub(anchor, days)).alias("start"), F.max(anchor).alias("end")).first()


def cohort_delivery_job(
    spark: SparkSession, root: str, batch: str = DEFAULT_COHORT_BATCH, target: str | None = None, master: DataFrame | None = None
) -> DataFrame:
    """Cut the batch cohort's label history from the label master into a delivery table.

    The delivery replaces the batch's partitions on all dates; rows keep the master's columns
    with ``file_no`` set to the batch. Without a master, the cohort's messages are labelled here.
    """
    cohort = read_table(spark, root, "cohort")
    bounds = cohort_bounds(cohort, batch)
    target = target or f"{sinks.run_database(spark)}.cohort_delivery"
    scope = F.col("file_no") == F.lit(batch)
    history = scan_all(spark, root) if master is None else master
    if bounds is None or bounds["start"] is None:
        rows = history.limit(0)
    else:
        lo, hi = F.trunc(F.lit(bounds["start"]), "month"), F.last_day(F.lit(bounds["end"]))
        rows = history.filter(F.col("the_date").between(F.date_format(lo, "yyyy-MM-dd"), F.date_format(hi, "yyyy-MM-dd")))
        month = F.trunc(strict_date(F.col("the_date")), "month")
        rows = rows.withColumn("month", month).join(cohort_months(cohort, batch), ["mobile_id", "month"], "left_semi")
    if master is None:
        rows = tag_messages(rows, label_pack(spark, root))
    delivered = rows.withColumn("file_no", F.lit(batch)).select(*LABEL_COLUMNS)
    sinks.replace_partitions(delivered, target, scope, PARTITION_COLUMNS)
    return spark.table(target).filter(scope).select(*LABEL_COLUMNS)


def cohort_label_profile(spark: SparkSession, root: str, batch: str = DEFAULT_COHORT_BATCH) -> DataFrame:
    """Rows and distinct members per label in a cohort delivery."""
    delivered = cohort_delivery_job(spark, root, batch)
    labels = delivered.select("mobile_id", F.explode(F.split("rule_hit", ",")).alias("label"))
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("data_cnt"), F.count_distinct("mobile_id").alias("mobile_id_cnt"))


# SQL (DuckDB dialect) stating each result, compared with the queries in the tests.
LATE_ARRIVAL_PROFILE_SQL = """
WITH x AS (
  SELECT row_key, mobile_id,
    CASE WHEN regexp_matches(substr(event_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN datediff('day', try_cast(substr(event_time, 1, 10) AS DATE), try_cast(the_date AS DATE)) END AS lag_days
  FROM messages)
SELECT CAST(lag_days AS INTEGER) AS lag_days, count(DISTINCT row_key) AS messages,
       count(DISTINCT mobile_id) AS mobile_id_cnt
FROM x GROUP BY 1
"""
REPEATED_TEXT_GROUPS_SQL = """
SELECT hashcode, count(DISTINCT row_key) AS messages, count(DISTINCT mobile_id) AS mobile_id_cnt,
       count(DISTINCT app_name) AS senders, min(the_date) AS first_date, max(the_date) AS last_date
FROM messages WHERE msg IS NOT NULL GROUP BY hashcode HAVING count(DISTINCT row_key) >= 100
"""
MESSAGE_DEDUP_SQL = """
SELECT DISTINCT row_key, mobile_id, event_time, app_name, suspected_app_name, msg, main_call_no,
       abnormal_label, hashcode, the_date, file_no FROM messages
"""
APPROX_SENDER_HEAVY_HITTERS_SQL = """
WITH c AS (SELECT app_name, count(*) AS n FROM messages GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT app_name, CAST(n AS DOUBLE) AS count_est, n / total AS share_est
FROM c, t WHERE length(app_name) > 0 AND n >= 0.01 * total
"""
