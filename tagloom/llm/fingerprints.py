"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has a bit set where more than half of a text's shingle hashes, repeats included,
have it set, so texts that share most shingles get fingerprints that differ in a few bits.
Fingerprints that differ in at most ``DISTANCE`` bits are linked.

The 64 bits are cut into six blocks. Two linked fingerprints differ in three blocks at most, so
they agree on three others: each distinct fingerprint is filed under every choice of three
blocks, and only those in one bucket are compared. A bucket with more members than
``COMPARED`` isn't compared pair by pair. There, two fingerprints are linked exactly when some
value lies within one bit of one and two bits of the other. Every member is listed under the
values near it, and all that meet at a value are linked with one of those within one bit of it,
which gives the same groups from a number of rows in proportion to the members.

A text without words, or a null text, has the fingerprint 0 and is linked like any other. Rows
repeated under one ``doc_id`` are linked by their own texts. A null ``doc_id`` never names a
group unless all its documents have none. Other columns are ignored.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagloom.llm.near_duplicates import components
from tagloom.llm.store import by_batch, sized, written
from tagloom.llm.text import column_values, words

#: Most bits in which linked fingerprints differ, and the seed of the shingle hashes.
DISTANCE, SEED = 3, 42
BLOCK_BITS = (11, 11, 11, 11, 10, 10)
#: About as many members as a fingerprint has values within two bits in the blocks that a bucket leaves free.
COMPARED = 500
#: Hashes whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: str | None, size: int = 3) -> int:
    """The fingerprint of a text's ``size``-word shingles as a signed 64-bit number; fewer words count as one shingle."""
    found = words(text, lower=True)
    if not found:
        return 0
    size = min(size, len(found))
    hashes = np.array([xxh64_intdigest(b" ".join(shingle), SEED) for shingle in zip(*(found[i:] for i in range(size)))], ">u8")
    ones = sum(np.unpackbits(hashes[at : at + CHUNK].view(np.uint8)).reshape(-1, 64).sum(axis=0) for at in range(0, len(hashes), CHUNK))
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def _printed(batches, size: int):
    for batch in batches:
        prints = [fingerprint(text, size) for text in column_values(batch, "text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])


def block_masks() -> list[int]:
    """Every choice of all but ``DISTANCE`` blocks, as a signed 64-bit mask."""
    blocks, at = [], 0
    for bits in BLOCK_BITS:
        blocks.append(((1 << bits) - 1) << at)
        at += bits
    masks = [sum(chosen) for chosen in combinations(blocks, len(blocks) - DISTANCE)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def flips(masks: list[int]) -> list[tuple[int, int, int]]:
    """(mask, flip, bits) for each way to change up to two bits outside a mask."""
    found = []
    for mask in masks:
        free = [1 << i for i in range(64) if not mask >> i & 1]
        for bits in range(DISTANCE):
            found += [(mask, flip - (1 << 64) if flip >> 63 else flip, bits) for flip in map(sum, combinations(free, bits))]
    return found


def close_pairs(prints: DataFrame, compared: int = COMPARED) -> DataFrame:
    """Links (a, b) between distinct values of ``print`` that connect all within ``DISTANCE`` bits of each other."""
    masks = block_masks()
    filed = F.explode(F.array(*(F.struct(F.lit(mask).alias("mask"), F.col("print").bitwiseAND(F.lit(mask)).alias("key")) for mask in masks)))
    members = prints.select("print", filed.alias("at")).select("print", "at.*").repartition("mask", "key")
    large = written(members.groupBy("mask", "key").count().filter(F.col("count") > compared).select("mask", "key"), "large-buckets")
    few = members if large.isEmpty() else members.join(sized(large), ["mask", "key"], "left_anti")
    one, two = few.alias("one"), few.alias("two")
    near = f"one.mask = two.mask and one.key = two.key and one.print < two.print and bit_count(one.print ^ two.print) <= {DISTANCE}"
    pairs = one.join(two, F.expr(near)).select(F.col("one.print").alias("a"), F.col("two.print").alias("b"))
    if large.isEmpty():
        return pairs.distinct()

    changes = prints.sparkSession.createDataFrame(flips(masks), "mask long, flip long, bits int")
    many = members.join(sized(large), ["mask", "key"], "left_semi").join(F.broadcast(changes), "mask")
    around = many.select("mask", F.col("print").bitwiseXOR(F.col("flip")).alias("value"), "print", "bits")
    centres = around.filter(f"bits < {DISTANCE - 1}").groupBy("mask", "value").agg(F.min("print").alias("a"))
    met = around.join(centres, ["mask", "value"]).filter("a <> print").select("a", F.col("print").alias("b"))
    return pairs.union(met).distinct()


def fingerprint_groups(documents: DataFrame, size: int = 3, compared: int = COMPARED) -> DataFrame:
    """Per document: ``print`` (its fingerprint) and ``component_id`` (the least ``doc_id`` reachable over links)."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    printed = written(by_batch(texts, partial(_printed, size=size), "doc_id long, print long"), "fingerprints")
    prints = written(printed.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "distinct-fingerprints")
    labels = components(written(close_pairs(prints.select("print"), compared), "links"))

    known = prints.join(labels, F.col("print") == F.col("id"), "left").filter("copies > 1 or label is not null")
    known = known.select("print", "first", F.coalesce("label", "print").alias("label"))
    least = known.groupBy("label").agg(F.min("first").alias("least"))
    groups = written(known.join(least, "label").select("print", "least"), "groups")
    return printed.join(sized(groups), "print", "left").select("doc_id", "print", F.coalesce("least", "doc_id").alias("component_id"))


def fingerprint_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document's three-word shingles, in hexadecimal, and its group."""
    groups = fingerprint_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
