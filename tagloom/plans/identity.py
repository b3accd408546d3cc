"""Identity groups: phone owners linked through the account handles they own.

Connected components by label propagation on the owner-handle graph: every owner starts
with its own id; each round, a handle takes the least label of its owners and an owner the
least label of its handles, then each owner also takes its label's own label (pointer
jumping, so long chains settle in logarithmically many rounds). Rounds repeat until no
label changes. Each round's labels are
written to a table (cutting lineage), and only distinct owner-handle edges are shuffled,
so a hot owner costs one edge per handle, not one per message.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.plans.entities import OWNED, entity_rows
from tagloom.sources import sinks


def owned_edges(spark: SparkSession, root: str) -> DataFrame:
    rows = entity_rows(spark, root).filter((F.col("is_owner") == OWNED) & F.col("mobile_id").isNotNull())
    return rows.select("mobile_id", "entity_type", "entity").distinct()


def components(edges: DataFrame, database: str) -> DataFrame:
    """(mobile_id, component_id) with component_id the least mobile_id of the component."""
    spark = edges.sparkSession
    edges_t = f"{database}.identity_edges"
    sinks.overwrite_table(edges, edges_t)
    e = spark.table(edges_t)
    labels = e.select("mobile_id").distinct().withColumn("label", F.col("mobile_id"))
    current = f"{database}.identity_labels_0"
    sinks.overwrite_table(labels, current)
    for i in count(1):
        old = spark.table(current)
        handle_label = e.join(old, "mobile_id").groupBy("entity_type", "entity").agg(F.min("label").alias("hl"))
        new = e.join(handle_label, ["entity_type", "entity"]).groupBy("mobile_id").agg(F.min("hl").alias("label"))
        # Pointer jumping: a label is itself an owner; take that owner's label too, which
        # halves chain lengths each round.
        jumped = new.alias("a").join(new.alias("b"), F.col("a.label") == F.col("b.mobile_id"), "left").select(
            F.col("a.mobile_id").alias("mobile_id"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
        )
        nxt = f"{database}.identity_labels_{i}"
        sinks.overwrite_table(jumped, nxt)
        changed = (
            spark.table(nxt).alias("n").join(old.alias("o"), "mobile_id")
            .filter(F.col("n.label") != F.col("o.label")).limit(1).count()
        )
        current = nxt
        if changed == 0:
            break
    return spark.table(current).select("mobile_id", F.col("label").alias("component_id"))


def handle_identity_components(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Per owner: its component, the component's owner count and distinct handle count."""
    db = database or sinks.run_database(spark)
    edges = owned_edges(spark, root)
    comp = components(edges, db)
    e = spark.table(f"{db}.identity_edges")
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    handles = e.join(comp, "mobile_id").groupBy("component_id").agg(
        F.count_distinct("entity_type", "entity").alias("handles")
    )
    return comp.join(sizes, "component_id").join(handles, "component_id").select(
        "mobile_id", "component_id", F.col("size").cast("long").alias("size"), F.col("handles").cast("long").alias("handles")
    )
