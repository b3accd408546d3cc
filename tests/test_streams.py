"""Streams over several batches and runs: what they remember, read and write."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagloom.plans import messages
from tagloom.sources import sinks
from tagloom.sources.tables import MESSAGE_COLUMNS
from tagloom.streaming import jobs


@pytest.fixture
def places(spark):
    """A new target table and checkpoint folder."""
    return f"{sinks.run_database(spark)}.rows", f"{sinks.shared_dir(spark)}/streams-{sinks.run_id()}"


def test_dedup_remembers_keys_across_a_restart_and_another_folder(spark, small_root, places):
    rows = jobs.stream_dedup_messages_restart(spark, small_root, *places)
    first = Counter(tuple(r) for r in rows.filter("run = 1").drop("run").collect())
    assert first == Counter(tuple(r) for r in messages.message_dedup(spark, small_root).select(*MESSAGE_COLUMNS).collect())
    late = {r["row_key"] for r in spark.read.parquet(f"{small_root}/messages_late.parquet").collect()}
    new = [r["row_key"] for r in rows.filter("run = 2").collect()]
    assert len(new) == len(set(new)) and set(new) == late - {row[0] for row in first}
    assert jobs.stream_dedup_messages_restart(spark, small_root, *places).count() == rows.count() == len(first) + len(new)


def test_dedup_leaves_no_state_files_open(spark, small_root, places):
    process = f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/fd"
    linked = lambda fd: os.readlink(f"{process}/{fd}") if os.path.islink(f"{process}/{fd}") else ""
    state_files = lambda: {path for path in map(linked, os.listdir(process)) if "StateStoreId" in path}
    before = state_files()
    jobs.first_seen(spark, small_root, "messages_late", *places)
    assert spark.table(places[0]).count() > 0 and not state_files() - before


def test_several_tasks_write_one_large_arriving_partition(spark, scratch, places):
    folder = f"{scratch}/{sinks.run_id()}"
    schema = ", ".join(f"{c} {'long' if c == 'mobile_id' else 'string'}" for c in MESSAGE_COLUMNS)
    one = spark.createDataFrame([(f"k{i}", i, *[None] * 7, "2021-01-01", "01") for i in range(2000)], schema)
    one.write.parquet(f"{folder}/messages.parquet")
    with sinks.session_settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}):
        rows = jobs.stream_dedup_messages(spark, folder, *places)
    assert rows.count() == 2000 and len(rows.inputFiles()) > 1
    whole = jobs.stream_dedup_messages(spark, folder, f"{places[0]}_whole", f"{places[1]}_whole")
    assert whole.count() == 2000 and len(whole.inputFiles()) == 1


def feed_batches(spark, folder, batches):
    """A landing folder whose batches arrive one by one; made-up registry lines."""
    for batch in batches:
        rows = spark.createDataFrame(batch, "path string, line_no int, line string")
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/feed_lines.parquet")
