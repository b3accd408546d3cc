"""The training-corpus pipeline: from raw documents to packed windows.

Each stage works on all that the one before kept: documents that fail the quality rules go, one
document of each near-duplicate group stays, documents that hold benchmark passages go, secrets
are replaced in the texts, and what is left is packed. All stages but the last return the
columns of ``documents``. ``sf_dir`` is the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.contamination import contaminated
from tagloom.llm.near_duplicates import near_duplicates
from tagloom.llm.outliers import quality_verdicts
from tagloom.llm.packing import pack
from tagloom.llm.secrets import redact_secrets
from tagloom.llm.store import without, written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return without(docs, lambda rows: quality_verdicts(rows).filter("not kept"), "rejected")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles are at least 80 per cent alike."""
    return without(docs, lambda rows: near_duplicates(rows).filter("not kept"), "copies")


def untested_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without(docs, lambda rows: contaminated(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), "leaks")


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and their lengths counted again."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, with their ids, in training windows."""
    return pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", untested_documents),
    ("secret scans", documents_without_secrets),
    ("packing", packed_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
