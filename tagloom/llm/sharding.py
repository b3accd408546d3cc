"""Shards of bounded size by extendible hashing.

A directory is indexed by the first bits of a document's hash. It starts as one bucket, and a
bucket over the byte limit is split on its next bit, again and again, until it fits; all others
stay whole. Bucket sizes come from one aggregation over hash prefixes about as long as the data
need, from which the sizes of all shorter ones are summed up. Only the documents of buckets that
are still too large at that length are summed again, by more bits.

A bucket whose documents all have one hash can't be split further. That is a single document
over the limit, or rows that repeat a ``doc_id``; its ``shard_bytes`` shows the excess.

Only DataFrame functions run here. Null texts count as empty, and null ids form one bucket.
Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.store import sized, written

SHARD_BYTES = 8 << 20
#: Bits by which the directory can grow in one pass.
GROWTH, HASH_BITS = 8, 62


def shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, n_bytes, shard, depth, shard_bytes): each document's shard, named by its hash prefix of ``depth`` bits."""
    code = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS)
    rows = written(documents.select("doc_id", code.alias("code"), F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")), "sizes")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    first, last, left, placed = 0, ceil(log2(max(1, total / limit))) + 2, rows, []
    while True:
        buckets = written(leaves(left, first, last, limit), "buckets")
        cell = F.shiftright("code", HASH_BITS - last)
        full = buckets.filter(f"shard_bytes > {limit} and low < high and {last} < {HASH_BITS}")
        done = full.isEmpty()
        fitting = buckets if done else buckets.join(full.select("cell"), "cell", "left_anti")
        placed.append(rows.withColumn("cell", cell).join(fitting, "cell"))
        if done:
            break
        left = left.withColumn("cell", cell).join(sized(full.select("cell")), "cell", "left_semi").drop("cell")
        first, last = last, min(last + GROWTH, HASH_BITS)
    shard = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.conv(F.col("prefix").cast("string"), 10, 2), F.col("depth"), F.lit("0")))
    return reduce(DataFrame.union, placed).select("doc_id", "n_bytes", shard.alias("shard"), "depth", "shard_bytes")


def leaves(rows: DataFrame, first: int, last: int, limit: int) -> DataFrame:
    """For each hash cell of ``last`` bits, the shortest prefix (of ``first`` bits at least) whose bucket fits the limit."""
    cells = rows.groupBy(F.shiftright("code", HASH_BITS - last).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.min("code").alias("low"), F.max("code").alias("high"))
    depths = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("depth")
    ancestors = cells.select("*", depths).withColumn("prefix", F.expr(f"shiftright(cell, {last} - depth)"))
    sizes = ancestors.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
    fitting = sizes.filter(f"shard_bytes <= {limit} or low = high or depth = {last}")
    held = ancestors.select("cell", "depth", "prefix").join(fitting, ["depth", "prefix"])
    return held.groupBy("cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes", "low", "high")).alias("leaf")).select("cell", "leaf.*")


def write_shards(documents: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """The documents as Parquet, one folder for each shard under ``path``."""
    place = shards(documents, limit).select(F.col("doc_id").alias("_placed"), "shard").distinct()
    documents.join(place, F.col("doc_id").eqNullSafe(F.col("_placed"))).drop("_placed").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return shards(spark.read.parquet(f"{root}/documents.parquet"))
