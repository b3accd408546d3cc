"""Near-duplicate groups by min-max hashing, confirmed on full shingle sets.

Each text's distinct word shingles are hashed by a set of permutations; both the least and
the greatest value under each are kept, so a signature needs half the hash evaluations and
estimates similarity with less variance. Texts that agree on a whole band of values are
compared on their full sets.

Texts with equal sets form a class first, and only one text of each class is banded. Each
band's bucket then compares its members with one pivot, not with each other. Where members of
a bucket are still in different groups after that, these are compared if they share a rare
shingle, as all pairs at the threshold do, so no link between texts that share a band is lost.
At the default sizes, a pair at the similarity threshold shares no band with a probability of
about 2 in a million.

A text without words, or a null text, is linked with nothing. Rows repeated under one
``doc_id`` share its result. Other columns are ignored.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.store import by_batch, only, written
from tagloom.llm.text import column_values, word_hashes, words

BANDS, PERMUTATIONS_PER_BAND = 28, 3
#: Shingles hashed at once, to bound the memory for a very long text.
CHUNK = 1 << 16
#: Shingle sets a task keeps while it compares pairs.
KEPT_SETS = 256
#: 64-bit words of a parity sketch.
SKETCH = 16


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``size``-word shingles; fewer words count as one shingle."""
    hashed = word_hashes(words(text, lower=True))
    if not len(hashed):
        return hashed
    size = min(size, len(hashed))
    mixed = np.full(len(hashed) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashed[i : len(hashed) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


class MinMaxBands:
    """Band keys of a shingle set: each band holds the minimum and maximum under a few permutations."""

    def __init__(self, bands: int = BANDS, each: int = PERMUTATIONS_PER_BAND, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.bands = bands
        self.factors = rng.integers(0, 1 << 32, (bands * each, 1), dtype=np.uint32) | np.uint32(1)
        self.offsets = rng.integers(0, 1 << 32, (bands * each, 1), dtype=np.uint32)
        self.weights = rng.integers(0, 1 << 63, (bands, 2 * each), dtype=np.uint64) | np.uint64(1)

    def signature(self, found: np.ndarray) -> np.ndarray:
        """A column of minima and one of maxima, a row for each permutation."""
        values = (found >> np.uint64(32)).astype(np.uint32)
        parts = []
        for start in range(0, len(values), CHUNK):
            permuted = self.factors * values[start : start + CHUNK] + self.offsets
            parts.append((permuted.min(axis=1), permuted.max(axis=1)))
        return np.stack([np.min([p[0] for p in parts], axis=0), np.max([p[1] for p in parts], axis=0)], axis=1)

    def keys(self, found: np.ndarray) -> np.ndarray:
        rows = self.signature(found).reshape(self.bands, -1).astype(np.uint64)
        return (rows * self.weights).sum(axis=1, dtype=np.uint64).view(np.int64)


def _signed(batches, size: int):
    bands = MinMaxBands()
    for batch in batches:
        counts, prints, keys = [], [], []
        for text in column_values(batch, "text"):
            found = shingles(text, size)
            counts.append(len(found))
            prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            keys.append(bands.keys(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "print", "keys"],
        )


def parity_sketch(found: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of the set's hashes fall on them.

    Between two sets' sketches, at most as many bits differ as there are shingles in only one set.
    """
    odd = np.bincount((found % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _listed(batches, size: int):
    for batch in batches:
        found = [shingles(text, size) for text in column_values(batch, "text")]
        hashes, sketches = [f.view(np.int64) for f in found], [parity_sketch(f) for f in found]
        columns = [batch.column("doc_id"), pa.array(hashes, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shingles", "sketch"])


def _linked(batches, size: int, percent: int):
    sets: dict[int, np.ndarray] = {}

    def set_of(doc_id: int, text: str) -> np.ndarray:
        if doc_id not in sets:
            if len(sets) >= KEPT_SETS:
                sets.clear()
            sets[doc_id] = shingles(text, size)
        return sets[doc_id]

    for batch in batches:
        left, right = [], []
        for a, b, text_a, text_b in zip(*(column_values(batch, c) for c in ("a", "b", "text_a", "text_b"))):
            one, two = set_of(a, text_a), set_of(b, text_b)
            common = len(np.intersect1d(one, two, assume_unique=True))
            if 100 * common >= percent * (len(one) + len(two) - common):
                left.append(a)
                right.append(b)
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = written(pairs, "pairs")
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = only(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    both = pairs.repartition(tasks, "a", "b").join(needed.toDF("b", "text_b"), "b").join(needed.toDF("a", "text_a"), "a")
    return by_batch(both.select("a", "b", "text_a", "text_b"), partial(_linked, size=size, percent=percent), "a long, b long")


def sharing_rare_shingles(apart: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Every pair (a, b) of the given texts that may be similar enough and has different labels.

    With one order over all shingles, two sets that reach the threshold always share one of
    their first ``n - ceil(n * percent / 100) + 1``; the rarest shingles come first. Two sets
    whose parity sketches differ in more bits than the threshold allows shingles are passed over
    in the join, so the many variants of one text don't all meet in pairs.
    """
    listed = written(by_batch(only(texts, apart), partial(_listed, size=size), "doc_id long, shingles array<long>, sketch array<long>"), "shingles")
    each = listed.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    ranked = each.join(each.groupBy("shingle").agg(F.count("*").alias("texts")), "shingle").groupBy("doc_id", "n")
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("texts", "shingle"))), F.lit(1), F.expr(f"int(n - ceil(n * {percent} / 100) + 1)"))
    first = ranked.agg(rarest.alias("first")).select("doc_id", "n", F.explode("first").alias("first")).filter("first.texts > 1")
    sketches = listed.select("doc_id", *(F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH)))
    first = written(first.join(apart, "doc_id").join(sketches, "doc_id").select("n", "label", "first.shingle", *sketches.columns), "rare")
    one, two = first.alias("one"), first.alias("two")
    differ = " + ".join(f"bit_count(one.s{i} ^ two.s{i})" for i in range(SKETCH))
    allowed = f"one.n + two.n - 2 * ceil({percent} * (one.n + two.n) / {100 + percent})"
    near = one.join(two, F.expr(f"one.shingle = two.shingle and one.doc_id < two.doc_id and one.label <> two.label and {differ} <= {allowed}"))
    return near.select(F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, label) for every linked id, with the least id reachable over the links (a, b).

    Each round every id takes the least label among its neighbours, then that label's own
    label, which halves long chains. Rounds end when no label changes.
    """
    links = written(links.union(links.select("b", "a")).distinct(), "links")
    labels = written(links.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        near = links.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, F.col("id") == F.col("a")).select("id", F.least("label", "near").alias("lower"), "label")
        jump = labels.select(F.col("id").alias("lower"), F.col("label").alias("jump"))
        moved = written(lower.join(jump, "lower").select("id", F.least("lower", "jump").alias("label"), (F.least("lower", "jump") < F.col("label")).alias("moved")), "labels")
        labels = moved.select("id", "label")
        if moved.filter("moved").isEmpty():
            return labels


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (the least doc_id of its group) and ``kept`` (it is that document).

    Two documents are linked when their sets of ``size``-word shingles share at least
    ``percent`` per cent of their union.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(by_batch(texts, partial(_signed, size=size), "doc_id long, n_shingles long, print binary, keys array<long>"), "signed")
    classes = written(signed.filter("print is not null and doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("class")), "classes")
    heads = signed.join(classes, (signed["print"] == classes["print"]) & (signed["doc_id"] == classes["class"]), "left_semi")
    banded = written(heads.dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", F.explode("keys").alias("key")), "banded")

    pivots = banded.groupBy("key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("pivot"), F.count("*").alias("n")).filter("n > 1")
    alike = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    with_pivot = banded.join(pivots, "key").filter(alike(F.col("n_shingles"), F.col("pivot.n_shingles")) & (F.col("doc_id") > F.col("pivot.doc_id")))
    links = written(confirmed(with_pivot.select(F.col("pivot.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct(), texts, size, percent), "confirmed")
    labels = components(links)

    known = banded.join(labels, F.col("doc_id") == F.col("id"), "left").select("key", "doc_id", F.coalesce("label", "doc_id").alias("label"))
    split = known.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    apart = written(known.join(split, "key", "left_semi").select("doc_id", "label").distinct(), "apart")
    more = written(confirmed(sharing_rare_shingles(apart, texts, size, percent), texts, size, percent), "confirmed")
    if not more.isEmpty():
        labels = components(links.union(more))

    named = signed.select("doc_id", "n_shingles", "print").join(classes, "print", "left")
    grouped = named.join(labels, F.col("class") == F.col("id"), "left").withColumn("component_id", F.coalesce("label", "class", "doc_id"))
    return grouped.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are at least 85 per cent alike."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=85)
