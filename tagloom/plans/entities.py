"""Entity jobs: account handles and nicknames extracted by first-match rules.

``entity_rows`` is the shared core: scan, compile the entity pack once, keep rows whose
winning rule captures a non-empty entity. Jobs write it partitioned by batch address;
reports group it; samples and annotation corpora draw from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import entities as ops
from tagloom.operators.patterns import any_column_matches
from tagloom.operators.sampling import random_sample, sample_per_group, seeded_days
from tagloom.sources import sinks
from tagloom.sources.rules import EntityRule, load_entity_rules
from tagloom.sources.tables import PARTITION_COLUMNS, batch_scope, read_table, scan_all

DEFAULT_DATE = "2021-06-01"
DEFAULT_BATCH = "."
# Default scope of recruiting senders for residual and prevalence checks.
DEFAULT_SCOPE = "直聘|招聘|人才|(?i)lumo"
OWNED = "是"

META = ["row_key", "mobile_id", "event_time", "app_name", "suspected_app_name", "main_call_no", "abnormal_label", "hashcode"]
WITH_TEXT = META + ["msg", "virtual_id", "virtual_id_type", "is_owner", "scene", "the_date", "file_no"]
DELIVERY = META + ["entity", "entity_type", "is_owner", "scene", "the_date", "file_no"]


def entity_pack(spark: SparkSession, root: str) -> list[EntityRule]:
    return load_entity_rules(spark, read_table(spark, root, "entity_rules"))


def entity_rows(spark: SparkSession, root: str, scope=None) -> DataFrame:
    """Message rows with an extracted entity and the winner's attributes."""
    messages = scan_all(spark, root)
    if scope is not None:
        messages = messages.filter(scope)
    return ops.extract_entity(messages, entity_pack(spark, root))


def with_text_layout(rows: DataFrame) -> DataFrame:
    return rows.select(
        *META, "msg", F.col("entity").alias("virtual_id"), F.col("entity_type").alias("virtual_id_type"),
        "is_owner", "scene", "the_date", "file_no",
    )


def delivery_layout(rows: DataFrame) -> DataFrame:
    return rows.select(*DELIVERY)


def entity_job(
    spark: SparkSession, root: str, date: str = DEFAULT_DATE, batch: str = DEFAULT_BATCH, target: str | None = None
) -> DataFrame:
    """At most one entity per message in a date-and-batch scope, text kept; replaces the scope."""
    scope = batch_scope(date, batch)
    rows = with_text_layout(entity_rows(spark, root, scope))
    target = target or f"{sinks.run_database(spark)}.entities"
    sinks.replace_partitions(rows, target, scope, PARTITION_COLUMNS)
    return spark.table(target).filter(scope).select(*WITH_TEXT)


def entity_delivery_job(
    spark: SparkSession, root: str, date: str = DEFAULT_DATE, batch: str = DEFAULT_BATCH, target: str | None = None
) -> DataFrame:
    """Extracted handles without message text for a date-and-batch scope."""
    scope = batch_scope(date, batch)
    rows = delivery_layout(entity_rows(spark, root, scope))
    target = target or f"{sinks.run_database(spark)}.entity_delivery"
    sinks.replace_partitions(rows, target, scope, PARTITION_COLUMNS)
    return spark.table(target).filter(scope).select(*DELIVERY)


def random_day_entity_run(
    spark: SparkSession,
    root: str,
    n: int = 3,
    start: str = "2021-01-01",
    end: str = "2021-12-31",
    seed: int = 7,
    target: str | None = None,
) -> DataFrame:
    """Entity extraction over ``n`` seeded random distinct days in ``(start, end]``.

    The chosen days are recorded in ``<target>_days``; only their partitions are scanned.
    """
    days = seeded_days(spark, start, end, n, seed)
    target = target or f"{sinks.run_database(spark)}.sampled_day_entities"
    day_df = spark.createDataFrame([(d, seed) for d in days], "the_date string, seed int")
    sinks.overwrite_table(day_df, f"{target}_days")
    scope = F.col("the_date").isin(*days) if days else F.lit(False)
    rows = with_text_layout(entity_rows(spark, root, scope))
    sinks.replace_partitions(rows, target, scope, PARTITION_COLUMNS)
    return spark.table(target).filter(scope).select(*WITH_TEXT)


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per active entity rule: rows gated, triggered, vetoed, won and extracted."""
    return ops.rule_coverage(scan_all(spark, root), entity_pack(spark, root))


def _distinct_messages(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per row_key (redelivered copies are identical), on a narrow projection."""
    return df.select(*columns).dropDuplicates(["row_key"])


def rule_residual(spark: SparkSession, root: str, scope_pattern: str = DEFAULT_SCOPE) -> DataFrame:
    """In-scope messages on which no active entity rule fires."""
    cols = ["row_key", "app_name", "suspected_app_name", "msg"]
    messages = scan_all(spark, root).filter(
        any_column_matches([F.col("app_name"), F.col("suspected_app_name")], scope_pattern)
    )
    return _distinct_messages(ops.rule_residual(messages, entity_pack(spark, root)), cols)


def entity_owner_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per person and owned handle: first and last sighting and distinct messages."""
    rows = entity_rows(spark, root).filter((F.col("is_owner") == OWNED) & F.col("mobile_id").isNotNull())
    return rows.groupBy("mobile_id", "entity_type", "entity").agg(
        F.min("the_date").alias("first_date"),
        F.max("the_date").alias("last_date"),
        F.count_distinct("row_key").alias("messages"),
    )


def annotation_sample(
    spark: SparkSession,
    root: str,
    n: int = 1000,
    seed: int = 11,
    types: list[str] | None = None,
    excluded_text: str | None = None,
) -> DataFrame:
    """Up to ``n`` seeded random extracted messages per entity type."""
    rows = _distinct_messages(
        entity_rows(spark, root).select("row_key", "msg", "entity_type", "entity"),
        ["row_key", "msg", "entity_type", "entity"],
    )
    if types:
        rows = rows.filter(F.col("entity_type").isin(*types))
    if excluded_text is not None:
        rows = rows.filter(~F.coalesce(F.col("msg") == F.lit(excluded_text), F.lit(False)))
    return sample_per_group(rows, "entity_type", "row_key", n, seed)


def export_review_tsv(
    spark: SparkSession, root: str, path: str | None = None, n: int = 1000, seed: int = 11
) -> DataFrame:
    """Sampled extractions as headerless ``msg<TAB>entity_type<TAB>entity`` lines."""
    sample = annotation_sample(spark, root, n, seed)
    path = path or f"{sinks.shared_dir(spark)}/review-{sinks.run_id()}"
    sinks.export_tsv(sample, path, ["msg", "entity_type", "entity"])
    return spark.read.text(path).select(F.col("value").alias("line"))


def prevalence_sample(
    spark: SparkSession,
    root: str,
    scope_pattern: str = DEFAULT_SCOPE,
    n: int = 10000,
    seed: int = 13,
    target: str | None = None,
) -> DataFrame:
    """A seeded random sample of in-scope messages, written to a review table."""
    messages = scan_all(spark, root).filter(
        any_column_matches([F.col("app_name"), F.col("suspected_app_name")], scope_pattern)
    )
    sample = random_sample(_distinct_messages(messages, ["row_key", "msg"]), "row_key", n, seed)
    target = target or f"{sinks.run_database(spark)}.prevalence_sample"
    return sinks.overwrite_table(sample, target).select("row_key", "msg")


def migrate_table(spark: SparkSession, root: str, source: str | None = None, target: str | None = None) -> DataFrame:
    """Move the delivery layout to the with-text layout names: rename table and columns.

    Plain file tables cannot rename columns in place, so the migration writes the renamed,
    reordered columns to the new name with the same partitioning and checks the row count.
    The old name is then retired by renaming that table to ``<source>_retired_<run>``, so
    nothing is deleted.
    """
    db = sinks.run_database(spark)
    if source is None:
        source = f"{db}.entity_delivery"
        entity_delivery_job(spark, root, batch=DEFAULT_BATCH, target=source, date=DEFAULT_DATE)
    target = target or f"{db}.virtual_id_delivery"
    renamed = spark.table(source).select(
        *META, F.col("entity").alias("virtual_id"), F.col("entity_type").alias("virtual_id_type"),
        "is_owner", "scene", "the_date", "file_no",
    )
    before = spark.table(source).count()
    sinks.overwrite_table(renamed, target, PARTITION_COLUMNS)
    after = spark.table(target).count()
    if before != after:
        raise RuntimeError(f"migration of {source} lost rows: {before} -> {after}")
    retired = f"{source}_retired_{sinks.run_id()}"
    spark.sql(f"ALTER TABLE {sinks.quote_name(source)} RENAME TO {sinks.quote_name(retired)}")
    return spark.table(target).select(*(META + ["virtual_id", "virtual_id_type", "is_owner", "scene", "the_date", "file_no"]))


def entity_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per day and entity type: extracted rows, distinct entities and distinct people."""
    rows = entity_rows(spark, root)
    return rows.groupBy("the_date", "entity_type").agg(
        F.count(F.lit(1)).alias("data_cnt"),
        F.count_distinct("entity").alias("entities"),
        F.count_distinct("mobile_id").alias("mobile_id_cnt"),
    )
