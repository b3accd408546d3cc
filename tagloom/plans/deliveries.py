"""Jobs that combine the rule packs or a late folder into one delivered table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.columns import time_slot, weekend_flag
from tagloom.operators.classify import classify_first
from tagloom.operators.entities import extract_entity
from tagloom.operators.labels import label_multi
from tagloom.operators.relational import union_padded
from tagloom.plans.behavior import allow_list, class_pack
from tagloom.plans.entities import entity_pack
from tagloom.plans.labeling import label_pack, tag_messages
from tagloom.sources import sinks
from tagloom.sources.rules import LabelPack, load_label_rules
from tagloom.sources.tables import PARTITION_COLUMNS, delivery_scope, read_table, scan_all, scan_delivery

CUSTOMER_COLUMNS = [
    "pack", "row_key", "mobile_id", "rule_hit", "entity", "entity_type", "is_owner", "scene",
    "behavior_type", "owner_identity", "the_date", "file_no",
]


def customer_batch_job(spark: SparkSession, root: str, batch: str = "01", target: str | None = None) -> DataFrame:
    """All that the three rule packs find in one customer's batch, over all its dates.

    A message gives one row for each pack (``label``, ``entity``, ``behavior``) that structures
    it; the columns of the other packs are NULL. Replaces the batch's earlier delivery on every
    date and leaves other batches as they are.
    """
    messages = scan_delivery(spark, root, batch)
    key = ["row_key", "mobile_id", *PARTITION_COLUMNS]
    found = union_padded([
        tag_messages(messages, label_pack(spark, root)).select(F.lit("label").alias("pack"), *key, "rule_hit"),
        extract_entity(messages, entity_pack(spark, root)).select(
            F.lit("entity").alias("pack"), *key, "entity", "entity_type", "is_owner", "scene"
        ),
        classify_first(messages, class_pack(spark, root), allow_list(spark, root)).select(
            F.lit("behavior").alias("pack"), *key, "behavior_type", "owner_identity"
        ),
    ])
    target = target or f"{sinks.run_database(spark)}.customer_batches"
    sinks.replace_partitions(found.select(*CUSTOMER_COLUMNS), target, delivery_scope(batch), PARTITION_COLUMNS)
    return spark.table(target).filter(delivery_scope(batch)).select(*CUSTOMER_COLUMNS)


def label_history(messages: DataFrame, pack: LabelPack) -> DataFrame:
    """Each distinct message with its labels; ``rule_hit`` is NULL where no rule matches."""
    tagged = label_multi(messages, pack)
    hit = F.when(F.size("labels") > 0, F.array_join("labels", ","))
    timed = tagged.select(
        "row_key", "mobile_id", time_slot(F.col("event_time")).alias("time_slot"),
        weekend_flag(F.col("the_date")).alias("date_slot"), hit.alias("rule_hit"), *PARTITION_COLUMNS,
    )
    return timed.dropDuplicates(["row_key"])


def late_merge_job(spark: SparkSession, root: str, target: str | None = None, late: str = "messages_late") -> DataFrame:
    """Merge a late message folder into the labelled history and report each partition it touches.

    ``target`` holds every distinct message with its labels; it is built from the message table
    on first use. Late rows whose ``row_key`` it holds are redeliveries and are dropped. Only
    partitions that gain messages are rewritten; a failed run leaves the earlier ones intact, and
    merging a folder again adds nothing.
    """
    pack = label_pack(spark, root)
    target = target or f"{sinks.run_database(spark)}.message_labels"
    if not sinks.table_exists(spark, target):
        sinks.overwrite_table(label_history(scan_all(spark, root), pack), target, PARTITION_COLUMNS)
    history, arrived = spark.table(target), scan_all(spark, root, late)
    new_t = f"{target}_new_{sinks.run_id()}"
    new = sinks.overwrite_table(label_history(arrived.join(history.select("row_key"), "row_key", "left_anti"), pack), new_t)

    touched = arrived.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("late_rows"))
    before = history.groupBy(*PARTITION_COLUMNS).agg(F.count("rule_hit").alias("labelled_before"))
    gained = new.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("new_messages"), F.count("rule_hit").alias("gained"))
    joined = touched.join(before, PARTITION_COLUMNS, "left").join(gained, PARTITION_COLUMNS, "left").fillna(0)
    report = joined.select(
        *PARTITION_COLUMNS, "late_rows", "new_messages", "labelled_before",
        (F.col("labelled_before") + F.col("gained")).alias("labelled_after"),
    )
    report = sinks.overwrite_table(report, f"{target}_merge_{sinks.run_id()}")

    rewrite_partitions(new, history.unionByName(new), target)
    spark.sql(f"DROP TABLE {sinks.quote_name(new_t)}")
    return report


def rewrite_partitions(changed: DataFrame, rows: DataFrame, target: str) -> None:
    """Replaces the partitions of ``target`` in which ``changed`` has rows with those of ``rows``."""
    address = F.to_json(F.struct(*PARTITION_COLUMNS))
    places = [r[0] for r in changed.select(address).distinct().collect()]
    if places:
        sinks.replace_partitions(rows.filter(address.isin(places)), target, address.isin(places), PARTITION_COLUMNS)


def _own_parents(rules: DataFrame) -> DataFrame:
    """The rules without level-2 rules whose parent is not among them: those never fire."""
    held = {r["rule_id"]: r for r in rules.select("rule_id", "rule_level", "upper_id").collect()}
    while lost := [key for key, r in held.items() if r["rule_level"] == 2 and r["upper_id"] not in held]:
        for key in lost:
            del held[key]
    return rules.filter(F.col("rule_id").isin(list(held))).withColumn("is_active", F.lit(1))


def relabel_job(spark: SparkSession, root: str, changed: str = "2021-07-01", target: str | None = None) -> DataFrame:
    """Bring the labelled history up to the current label rules and list the messages whose labels differ.

    ``target`` holds every distinct message with its labels. On first use it is built with the rules
    created before the date ``changed``, switched off or not. Messages are labelled again
    with the active rules and compared with it; only partitions in which labels differ are
    rewritten, so a second run lists and rewrites nothing.
    """
    rules, messages = read_table(spark, root, "label_rules"), scan_all(spark, root)
    target = target or f"{sinks.run_database(spark)}.message_labels"
    if not sinks.table_exists(spark, target):
        old = rules.filter(F.col("create_time").isNull() | (F.col("create_time").cast("string") < changed))
        sinks.overwrite_table(label_history(messages, load_label_rules(spark, _own_parents(old))), target, PARTITION_COLUMNS)
    history = spark.table(target)
    now = label_history(messages, load_label_rules(spark, _own_parents(rules.filter("is_active = 1"))))
    labels = now.select("row_key", F.col("rule_hit").alias("now"))
    differing = history.join(labels, "row_key").filter(~F.col("rule_hit").eqNullSafe(F.col("now")))
    before, after = F.coalesce("rule_hit", F.lit("")), F.coalesce("now", F.lit(""))
    report = differing.select("row_key", before.alias("labels_before"), after.alias("labels_after"), *PARTITION_COLUMNS)
    report = sinks.overwrite_table(report, f"{target}_changes_{sinks.run_id()}")

    changes = report.select("row_key", F.nullif("labels_after", F.lit("")).alias("now"), F.lit(True).alias("differs"))
    current = history.join(changes, "row_key", "left").withColumn("rule_hit", F.when(F.col("differs"), F.col("now")).otherwise(F.col("rule_hit")))
    rewrite_partitions(report, current.select(*history.columns), target)
    return report
