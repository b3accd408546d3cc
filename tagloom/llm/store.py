"""Intermediate results on shared storage, and joins that broadcast only what is small.

Results used more than once are written as Parquet under the folder that
``spark.checkpoint.dir`` names, so a lost executor costs no recomputation. The folders stay
until that folder's own clean-up, since returned DataFrames read them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Most rows of ids or hashes that are sent to every executor (about 16 bytes each).
BROADCAST_ROWS = 1_000_000
#: The column that numbers the rows of a table.
ROW = "_row_number"
#: The session setting for the bytes of rows that go to a Python process at once, and its value for whole texts.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def shared_folder(spark: SparkSession) -> str:
    """The configured checkpoint folder; a temporary one only for a local session without it."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.conf.get("spark.master", "").startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tagloom-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to the shared folder and read back."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_batch(df: DataFrame, function: Callable[[Iterator], Iterator], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` in small batches, since whole texts are long; a limit that the session already has stays."""
    if df.sparkSession.conf.get(BATCH_LIMIT, None) is None:
        df.sparkSession.conf.set(BATCH_LIMIT, BATCH_BYTES)
    return df.mapInArrow(function, schema)


def sized(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``BROADCAST_ROWS`` rows; unmarked otherwise."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def only(df: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``doc_id`` is in ``ids``."""
    return df.join(sized(ids.select("doc_id")), "doc_id", "left_semi")


def without(documents: DataFrame, rejected: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` is not in what ``rejected`` finds among them.

    ``rejected`` sees the number of each row as its ``doc_id``, since the documents' own ids can
    be null or repeated.
    """
    rows = written(documents.withColumn(ROW, F.monotonically_increasing_id()), "rows")
    found = written(rejected(rows.withColumn("doc_id", F.col(ROW)).drop(ROW)).select(F.col("doc_id").alias(ROW)), name)
    return rows.join(sized(found), ROW, "left_anti").select(documents.columns)
