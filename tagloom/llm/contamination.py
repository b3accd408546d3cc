"""Benchmark passages inside training documents, found by spaced-seed hashing.

Fixed masks pick some words of each window and ignore the others, so a window still matches
when an ignored word was changed. Test and training windows that agree under a mask are
joined on the hash. Around each such hit the passage is laid against the document word by
word, and a passage counts as present when enough of its words stand at their places. Hits at
several offsets add up, so an added or dropped word doesn't hide the rest.

Only DataFrame functions run here. Words are split at ASCII white space and lower-cased.
Passages of up to 24 words are found wherever the changed words stand, as long as four in five
are left. Null or empty texts match nothing, and neither do passages of one or two words, which
stand in any text. Each row is checked alone, also where ids are null or shared; an id and a
passage that meet in several rows give one result, with the greatest overlap. Other columns are
ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.store import only, sized, written

#: Positions that each mask compares within a window, by the least number of words of the passages it is for.
MASKS = {
    3: ((0, 1, 2),),
    4: ((0, 1, 2, 3), (0, 1, 3, 4), (0, 1, 2, 4), (0, 2, 3, 4)),
    10: ((0, 1, 2, 4, 5), (0, 1, 4, 6, 7), (0, 1, 2, 3, 4)),
}
#: From this length on, a passage's parts count wherever they stand in a document; those of shorter ones only near each other.
LONG = 10


def word_codes(text: str) -> Column:
    """A text's words in order, each as a 64-bit hash."""
    spaced = F.translate(F.lower(F.coalesce(F.col(text), F.lit(""))), "\t\n\x0b\x0c\r", "     ")
    return F.transform(F.array_remove(F.split(spaced, " "), ""), lambda word: F.xxhash64(word))


def spaced_windows(coded: DataFrame, key: str, place: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """(key, place, seed): the hash of each window under each mask, and where the window starts."""
    shifted = [F.slice("codes", i + 1, F.size("codes")).alias(f"w{i}") for i in range(1 + max(mask[-1] for mask in masks))]
    windows = coded.select(key, F.posexplode(F.arrays_zip(*shifted)).alias(place, "window"))
    word = lambda i: F.col(f"window.w{i}")
    seeds = [F.when(word(mask[-1]).isNotNull(), F.xxhash64(F.lit(str(mask)), *map(word, mask))) for mask in masks]
    return windows.select(key, place, F.explode(F.array(*seeds)).alias("seed")).filter("seed is not null")


def contaminated(documents: DataFrame, benchmark: DataFrame, overlap: float = 0.8) -> DataFrame:
    """(doc_id, item_id, item_words, overlap) for each passage of which a document holds at least ``overlap``."""
    own = lambda key: (F.col(key).alias("name"), "text", F.xxhash64(key, "text").alias(key))
    documents = documents.select(*own("doc_id"))
    items = written(benchmark.select(*own("item_id")).select("item_id", F.col("name").alias("item_name"), word_codes("text").alias("item")).dropDuplicates(["item_id"]), "items")
    least = reduce(lambda low, n: F.when(F.size("item") >= n, n).otherwise(low), sorted(MASKS), F.lit(0))
    coded = items.select("item_id", F.col("item").alias("codes"), least.alias("least"))
    used = [row["least"] for row in coded.select("least").distinct().collect() if row["least"]] or [LONG]
    tests = reduce(DataFrame.union, (spaced_windows(coded.filter(F.col("least") == n), "item_id", "item_at", MASKS[n]) for n in used)).distinct()
    found = spaced_windows(documents.select("doc_id", word_codes("text").alias("codes")), "doc_id", "doc_at", [mask for n in used for mask in MASKS[n]])
    hits = found.join(sized(written(tests, "tests")), "seed").select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
    hits = written(hits.distinct(), "hits")

    hit_documents = only(documents, hits.select("doc_id").distinct()).dropDuplicates(["doc_id"])
    laid = hits.join(hit_documents.select("doc_id", "name", word_codes("text").alias("codes")), "doc_id").join(items, "item_id")
    same = F.expr("filter(sequence(0, size(item) - 1), i -> get(codes, i + shift) = item[i])")
    near = F.expr(f"if(size(item) < {LONG}, array(2 * floor(shift / (2 * size(item))), 2 * floor(shift / (2 * size(item)) + 0.5) + 1), array(0L))")
    pair = ["doc_id", "name", "item_id", "item_name", "item_words"]
    places = laid.withColumn("item_words", F.size("item")).select(*pair, same.alias("same"), F.explode(near).alias("near"))
    covered = places.groupBy(*pair, "near").agg((F.size(F.array_distinct(F.flatten(F.collect_set("same")))) / F.col("item_words")).alias("overlap"))
    best = covered.filter(F.col("overlap") >= overlap).groupBy(F.col("name").alias("doc_id"), F.col("item_name").alias("item_id"))
    return best.agg(F.max(F.struct("overlap", "item_words")).alias("best")).select("doc_id", "item_id", "best.item_words", "best.overlap")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and how much of it."""
    return contaminated(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
