"""Behaviour jobs: student-related messages classified by the first passing class rule.

The allow-list of institution names is built once per run from the keyword lines and
compiled into one pattern shared by every ``white_name_list`` rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.classify import class_winner, classify_first
from tagloom.operators.entities import with_entity_flag
from tagloom.operators.keywords import clean_names
from tagloom.operators.labels import label_set
from tagloom.operators.patterns import once
from tagloom.sources import sinks
from tagloom.sources.rules import ClassRule, load_class_rules
from tagloom.sources.tables import PARTITION_COLUMNS, batch_scope, read_table, scan_all

DEFAULT_DATE = "2021-06-01"
DEFAULT_BATCH = "."
META = ["row_key", "mobile_id", "event_time", "app_name", "suspected_app_name", "main_call_no", "abnormal_label", "hashcode"]
BEHAVIOR_COLUMNS = META + ["behavior_type", "owner_identity", "the_date", "file_no"]


def class_pack(spark: SparkSession, root: str) -> list[ClassRule]:
    return load_class_rules(spark, read_table(spark, root, "class_rules"))


def allow_list(spark: SparkSession, root: str) -> list[str]:
    names = clean_names(read_table(spark, root, "keyword_lines")).collect()
    return [r["name"] for r in names]


def behavior_rows(spark: SparkSession, root: str, scope=None) -> DataFrame:
    messages = scan_all(spark, root)
    if scope is not None:
        messages = messages.filter(scope)
    return classify_first(messages, class_pack(spark, root), allow_list(spark, root))


def behavior_job(
    spark: SparkSession, root: str, date: str = DEFAULT_DATE, batch: str = DEFAULT_BATCH, target: str | None = None
) -> DataFrame:
    """One behaviour and owner identity per message in scope; replaces the scope."""
    scope = batch_scope(date, batch)
    rows = behavior_rows(spark, root, scope).select(*BEHAVIOR_COLUMNS)
    target = target or f"{sinks.run_database(spark)}.behaviors"
    sinks.replace_partitions(rows, target, scope, PARTITION_COLUMNS)
    return spark.table(target).filter(scope).select(*BEHAVIOR_COLUMNS)


def behavior_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages, rows and distinct people per behaviour and owner identity."""
    rows = behavior_rows(spark, root)
    return rows.groupBy("behavior_type", "owner_identity").agg(
        F.count_distinct("row_key").alias("messages"),
        F.count(F.lit(1)).alias("data_cnt"),
        F.count_distinct("mobile_id").alias("mobile_id_cnt"),
    )


def sender_rule_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned sender: distinct messages, and how many each rule pack structures.

    All three packs run in one projection in the scan (label set, entity flag, class winner
    are columns of the same row), so there is no join. Redelivered copies are dropped after
    that, without their texts, and one aggregation per sender counts the rest.
    """
    from tagloom.plans.entities import entity_pack
    from tagloom.plans.labeling import label_pack

    base = scan_all(spark, root).select("row_key", "app_name", "suspected_app_name", "msg")
    t, a, r = F.col("msg"), F.col("app_name"), F.col("suspected_app_name")
    flags = once(
        base,
        {
            "_labelled": F.size(label_set(label_pack(spark, root), t)) > 0,
            "_behavior": class_winner(class_pack(spark, root), allow_list(spark, root), t, a, r).isNotNull(),
        },
    )
    flags = with_entity_flag(flags, entity_pack(spark, root))
    flags = flags.select("row_key", "app_name", "_labelled", "_entity", "_behavior").dropDuplicates(["row_key"])
    return flags.groupBy("app_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("_labelled").alias("labelled"),
        F.count_if("_entity").alias("with_entity"),
        F.count_if("_behavior").alias("with_behavior"),
    )
