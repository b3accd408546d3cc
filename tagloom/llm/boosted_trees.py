"""A quality classifier: gradient-boosted trees over document statistics.

Training bins each statistic at quantiles, and every node picks its split from the histogram of
gradients over the bins. A bounded sample of labelled documents is enough for a few statistics,
so training runs in numpy on one machine. The finished trees are flattened into arrays, and a
batch of documents walks all trees at once, level by level. Scoring runs over all documents in
the tasks that read them.

Language, source and ids are never inputs. Null and empty texts are scored like any other. Every
row gets a score, repeated rows and ids included. Labels that are null are ignored, and a
document labelled more than once takes its highest label. Without any label all scores are 0.5.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.store import by_batch, only
from tagloom.llm.text import column_values, words

#: Most labelled documents that training reads.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, LEAST_ROWS, RIDGE = 60, 3, 64, 0.2, 10, 1.0
MARKS = "#*$%&|<>!?@=_/\\{}[]"


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a text's form: lengths, kinds of characters, repetition."""
    text = text or ""
    found = words(text)
    n, chars = len(found), len(text) or 1
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    counts = Counter(found)
    pairs = len(set(zip(found, found[1:])))
    lengths = np.fromiter(map(len, found), np.float64, n) if n else np.zeros(1)
    return [
        log1p(n), log1p(len(lines)), n / (len(lines) or 1), lengths.mean(), lengths.std(), lengths.max(),
        sum(map(str.isupper, text)) / chars, sum(map(str.isalpha, text)) / chars, sum(map(str.isdigit, text)) / chars,
        sum(map(text.count, MARKS)) / (n + 1), (text.count(".") + text.count(",")) / (n + 1),
        len(counts) / (n or 1), pairs / (n - 1 if n > 1 else 1), max(counts.values(), default=0) / (n or 1), 1 - len(set(lines)) / (len(lines) or 1),
    ]


@dataclass
class Forest:
    """Complete trees of one depth as arrays: a row for each tree, children of node i at 2i+1 and 2i+2."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    start: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        trees = np.arange(len(self.features))
        rows = np.arange(len(values))[:, None]
        node = np.zeros((len(values), len(trees)), np.int64)
        for _ in range(int(np.log2(self.leaves.shape[1])) if len(trees) else 0):
            node = 2 * node + 1 + (values[rows, self.features[trees, node]] > self.limits[trees, node])
        total = self.leaves[trees, node - self.features.shape[1]].sum(axis=1) if len(trees) else 0.0
        return 1 / (1 + np.exp(-(self.start + total * np.ones(len(values)))))


def best_split(binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, int]:
    """The feature and bin whose split lowers the loss most, from gradient histograms; bin ``BINS`` means no split."""
    best, choice = 1e-6, (0, BINS)
    for feature in range(binned.shape[1]):
        column = binned[:, feature]
        g, h, n = (np.bincount(column, w, BINS).cumsum()[:-1] for w in (gradient, weight, None))
        g_all, h_all = gradient.sum(), weight.sum()
        gain = g**2 / (h + RIDGE) + (g_all - g) ** 2 / (h_all - h + RIDGE) - g_all**2 / (h_all + RIDGE)
        gain[(n < LEAST_ROWS) | (len(column) - n < LEAST_ROWS)] = 0
        if gain.max(initial=0) > best:
            best, choice = gain.max(), (feature, int(gain.argmax()))
    return choice


def train(values: np.ndarray, labels: np.ndarray) -> Forest:
    """Trees that predict 0/1 ``labels`` from statistics; none when there is only one label."""
    inner, outer = 2**DEPTH - 1, 2**DEPTH
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    start = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        return Forest(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, outer)), start)
    edges = np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, i], values[:, i]) for i in range(values.shape[1])], axis=1)
    features, limits, leaves = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, outer))
    total = np.full(len(labels), start)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for i in range(inner):
            here = node == i
            feature, cut = best_split(binned[here], gradient[here], weight[here]) if here.any() else (0, BINS)
            if cut < BINS:
                features[tree, i], limits[tree, i] = feature, edges[cut, feature]
            node[here] = 2 * i + 1 + (binned[here, feature] > cut)
        leaf = node - inner
        leaves[tree] = RATE * np.bincount(leaf, gradient, outer) / (np.bincount(leaf, weight, outer) + RIDGE)
        total += leaves[tree][leaf]
    return Forest(features, limits, leaves, start)


def _measured(batches):
    for batch in batches:
        rows = [statistics(text) for text in column_values(batch, "text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "statistics"])


def _scored(batches, forest: Forest):
    for batch in batches:
        values = np.array([statistics(text) for text in column_values(batch, "text")]).reshape(batch.num_rows, -1)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(forest.score(values))], ["doc_id", "score"])


def trained_on(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Forest:
    """Trees trained on up to ``rows`` labelled documents, chosen by a hash of their id; ``labels`` has doc_id and label."""
    known = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = {r["doc_id"]: r["label"] for r in known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).toLocalIterator()}
    ids = documents.sparkSession.createDataFrame([(i,) for i in chosen], "doc_id long")
    texts = only(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ids)
    measured = sorted(by_batch(texts, _measured, "doc_id long, statistics array<double>").dropDuplicates(["doc_id"]).collect())
    return train(np.array([r["statistics"] for r in measured]), np.array([chosen[r["doc_id"]] for r in measured], float))


def scored(documents: DataFrame, forest: Forest) -> DataFrame:
    """(doc_id, score) for every document."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return by_batch(texts, partial(_scored, forest=forest), "doc_id long, score double")


def fold(parts: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good, learnt from three of four folds of the quality labels."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(fold(4) != 2)
    result = scored(documents, trained_on(documents, labels.select("doc_id", F.col("quality").alias("label"))))
    return result.select("doc_id", (fold(4) == 2).alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
