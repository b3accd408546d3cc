"""Incremental jobs: the same rule transforms over messages as they arrive.

Each job reads its table folder as a file stream (new files are new batches), applies the
stateless rule projection used by the batch job, and appends to a partitioned table with a
checkpoint, so a restart neither loses nor repeats rows. ``availableNow`` processes what is
there and stops, which suits scheduled runs; the same query runs continuously with a
processing-time trigger.

Stateful pieces: redelivered copies are dropped with keyed state of seen ``row_key``s. There is
no time bound, so the state keeps every key, on the executors' disks (RocksDB) with its changes
in the checkpoint. Daily label reach keeps exact per-(day, label, person) deltas per micro-batch
in a table, rewritten idempotently by batch id, and recomputes only the days a batch touched.
Feed ingestion keeps a table of what has landed of each file, and reads a file's lines once,
when it becomes complete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.classify import classify_first
from tagloom.operators.entities import extract_entity
from tagloom.plans import feeds
from tagloom.plans.behavior import BEHAVIOR_COLUMNS, allow_list, class_pack
from tagloom.plans.entities import DELIVERY, entity_pack
from tagloom.plans.labeling import LABEL_COLUMNS, label_pack, tag_messages
from tagloom.sources import sinks
from tagloom.sources.tables import MESSAGE_COLUMNS, PARTITION_COLUMNS, table_path

FILES_PER_BATCH = 100
#: Keeps state on the executors' disks instead of in their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Each store is closed when its task ends. Spark keeps stores open otherwise, those of an earlier run too,
#: until an executor has no open files left.
STATE_SETTINGS = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE, "spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table's files as a stream: every new file landing in the table is a new batch.

    A table stored as a folder is streamed as that folder. A table stored as one file is
    streamed from its parent folder, restricted to that file name.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def message_stream(spark: SparkSession, root: str, name: str = "messages") -> DataFrame:
    return table_stream(spark, root, name)


def _locations(spark: SparkSession, target: str | None, default: str, checkpoint: str | None) -> tuple[str, str]:
    target = target or f"{sinks.run_database(spark)}.{default}"
    checkpoint = checkpoint or f"{sinks.shared_dir(spark)}/streams/{target.replace('.', '/')}"
    return target, checkpoint


def append_stream(rows: DataFrame, target: str, checkpoint: str, by: list[str]) -> None:
    """Append a stream without state to a partitioned table; process what is available, then stop.

    Each micro-batch is grouped by output partition first; Spark measures the groups and splits
    large ones over several tasks.
    """
    writer = rows.hint("rebalance", *by).writeStream.format(sinks.DEFAULT_FORMAT).outputMode("append").partitionBy(*by)
    with sinks.session_settings(rows.sparkSession, {"spark.sql.adaptive.streaming.stateless.enabled": "true"}):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).toTable(target)
    query.awaitTermination()


def stream_labeling(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Label arriving message batches; the table ends equal to the batch labeling job."""
    target, checkpoint = _locations(spark, target, "stream_labels", checkpoint)
    rows = tag_messages(message_stream(spark, root).select(*MESSAGE_COLUMNS), label_pack(spark, root))
    append_stream(rows.select(*LABEL_COLUMNS), target, checkpoint, PARTITION_COLUMNS)
    return spark.table(target).select(*LABEL_COLUMNS)


def stream_entities(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Extract handles from arriving batches; ends equal to the batch delivery job."""
    target, checkpoint = _locations(spark, target, "stream_entities", checkpoint)
    rows = extract_entity(message_stream(spark, root).select(*MESSAGE_COLUMNS), entity_pack(spark, root))
    append_stream(rows.select(*DELIVERY), target, checkpoint, PARTITION_COLUMNS)
    return spark.table(target).select(*DELIVERY)


def stream_behaviors(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Classify arriving batches; ends equal to the batch behaviour job."""
    target, checkpoint = _locations(spark, target, "stream_behaviors", checkpoint)
    rows = classify_first(message_stream(spark, root).select(*MESSAGE_COLUMNS), class_pack(spark, root), allow_list(spark, root))
    append_stream(rows.select(*BEHAVIOR_COLUMNS), target, checkpoint, PARTITION_COLUMNS)
    return spark.table(target).select(*BEHAVIOR_COLUMNS)


def first_seen(spark: SparkSession, root: str, name: str, target: str, checkpoint: str, columns: dict | None = None) -> None:
    """Append the rows of a message folder whose ``row_key`` no earlier row had, with more ``columns``.

    The checkpoint holds all keys seen, so a later call goes on from them, with the same
    folder or another one. Spark can't plan a stream with state by measured sizes, so each
    micro-batch is written by a plan of its own that can: large partitions are split over
    several tasks, and so are many small ones. Partitions also carry the batch, so a replayed
    batch rewrites its own rows.
    """
    by = [*PARTITION_COLUMNS, "batch_id"]
    settings = {"spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        with sinks.session_settings(batch.sparkSession, settings):
            new = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            sinks.replace_partitions(new, target, F.col("batch_id") == batch_id, by)

    rows = message_stream(spark, root, name).select(*MESSAGE_COLUMNS).dropDuplicates(["row_key"]).withColumns(columns or {})
    writer = rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    with sinks.session_settings(spark, STATE_SETTINGS):
        query = writer.start()
    query.awaitTermination()


def stream_dedup_messages(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Emit each row_key the first time it is seen, however late a copy arrives."""
    target, checkpoint = _locations(spark, target, "stream_messages_dedup", checkpoint)
    first_seen(spark, root, "messages", target, checkpoint)
    return spark.table(target).select(*MESSAGE_COLUMNS)


def stream_dedup_messages_restart(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Dedup over two message folders in two runs of one stream; ``run`` tells which run emitted a row.

    The second run starts from the first one's checkpoint, so late copies of messages seen
    before the restart stay out.
    """
    target, checkpoint = _locations(spark, target, "stream_messages_runs", checkpoint)
    for run, name in enumerate(("messages", "messages_late"), 1):
        first_seen(spark, root, name, target, checkpoint, {"run": F.lit(run)})
    return spark.table(target).select(*MESSAGE_COLUMNS, "run")


def stream_label_reach(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Running exact daily reach per label, late batches included.

    Each micro-batch writes its (day, label, person) row counts to a delta table, partitioned
    by day and batch (a replayed batch rewrites the same partitions). Then it recomputes the days
    it touched, reading the deltas of those days alone, and replaces them in the result table.
    """
    target, checkpoint = _locations(spark, target, "stream_label_reach", checkpoint)
    deltas = f"{target}_deltas"
    pack = label_pack(spark, root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        pairs = (
            tag_messages(batch, pack)
            .select("the_date", F.explode("labels").alias("label"), "mobile_id")
            .groupBy("the_date", "label", "mobile_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        scope = F.col("batch_id") == F.lit(batch_id)
        sinks.replace_partitions(pairs, deltas, scope, ["the_date", "batch_id"])
        days = [r["the_date"] for r in session.table(deltas).filter(scope).select("the_date").distinct().collect()]
        if not days:
            return
        touched = F.col("the_date").isin(*days)
        reach = (
            session.table(deltas)
            .filter(touched)
            .groupBy("the_date", "label")
            .agg(F.sum("n").cast("long").alias("data_cnt"), F.count_distinct("mobile_id").alias("mobile_id_cnt"))
        )
        sinks.replace_partitions(reach, target, touched, ["the_date"])

    query = (
        message_stream(spark, root)
        .select(*MESSAGE_COLUMNS)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not sinks.table_exists(spark, target):
        return spark.createDataFrame([], "the_date string, label string, data_cnt long, mobile_id_cnt long")
    return spark.table(target).select("the_date", "label", "data_cnt", "mobile_id_cnt")


def stream_feed_ingest(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Load feed files as their completion markers appear, each file exactly once.

    A micro-batch keeps its lines in a landing table and notes what it held of each file. Files
    that this completes are loaded from the batches that hold their lines; those with a wrong
    header are listed in a quarantine table. All tables are partitioned by batch, so a replayed
    batch rewrites its own rows.
    """
    target, checkpoint = _locations(spark, target, "feed_rows", checkpoint)
    landing_t, parts_t, quarantine_t = f"{target}_landing", f"{target}_files", f"{target}_quarantine"
    columns = ["feed", "dt", "file", "line_no", "fields"]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session, own = batch.sparkSession, F.col("batch_id") == batch_id
        keep = lambda rows, table, by: sinks.replace_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), table, own, [*by, "batch_id"])
        landing = keep(batch, landing_t, [])
        files = feeds.complete_files(keep(feeds.landed_parts(landing.filter(own)), parts_t, []), batch_id)
        keep(files.filter("not accepted and not loaded").select("path", "feed", "dt", "file", "header"), quarantine_t, [])
        rows = feeds.due_lines(landing, files, batch_id)
        fields = feeds.fields_by_feed(F.col("feed"), F.col("line")).alias("fields")
        keep(rows.select("feed", "dt", "file", F.col("line_no").cast("int").alias("line_no"), fields), target, ["feed", "dt"])

    query = table_stream(spark, root, "feed_lines").writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if not sinks.table_exists(spark, target):
        return spark.createDataFrame([], "feed string, dt string, file string, line_no int, fields array<string>")
    return spark.table(target).select(*columns)
