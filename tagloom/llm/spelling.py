"""Spelling variants: words of the corpus that differ by one code point, and the form each may stand for.

Two words are near when one inserted, deleted or replaced code point turns one into the other.
That holds exactly when their common beginning and common end together reach the longer
length less one. Both lengths come from dense comparisons of padded code-point matrices, one
aligned left and one aligned right.

Only words that can be near meet: of the three parts of the shorter word, one edit leaves two as
they are, so words are filed under what remains without each part. A bucket with more than
``TILE`` words is cut into tiles, and every pair of tiles is compared on its own, so no task ever
holds a whole bucket. A pair that shares several buckets counts in the first.

A word's form is its near word with the most occurrences, if these are ``TIMES`` as many as the
word's own; its root is where following forms ends. Null and empty texts have no words. Repeated
rows count again, and a null ``doc_id`` counts as an empty one. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.store import by_batch, sized, written
from tagloom.llm.text import column_values

#: Latin-1 letters (and the two signs among them) stay, A to Z in lower case; all other bytes become spaces.
LETTERS = bytes(b if b >= 0xC0 or chr(b).isascii() and chr(b).isalpha() else 32 for b in range(256)).lower()
#: Least code points and occurrences of a word, and how many times as frequent its form is.
LENGTH, OCCURRENCES, TIMES = 6, 5, 5
#: One in so many words of a document loses a code point, so that the corpus holds known misspellings.
DAMAGED = 199
#: Distinct words a task counts before it passes them on, and bytes of text it reads before that.
KEPT_WORDS, KEPT_BYTES = 500_000, 64 << 20
#: Words of a bucket compared with each other at once, and bytes of one comparison.
TILE, COMPARED_BYTES = 1000, 16 << 20


def damaged(counts: Counter, doc_id: int | None, one_in: int) -> Counter:
    """The words of a document (Latin-1 bytes), some of them without one code point."""
    start, changed = crc32(f"{'' if doc_id is None else doc_id}:".encode()), Counter()
    for word, n in counts.items():
        value = crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if value % one_in == 0:
            at = value % len(word)
            word = word[:at] + word[at + 1 :]
        changed[word] += n
    return changed


def _counted(batches, length: int, one_in: int | None):
    total, read = Counter(), 0

    def rows():
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in total], pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for doc_id, text in zip(column_values(batch, "doc_id"), column_values(batch, "text")):
            data = (text or "").encode("latin-1", "replace").translate(LETTERS)
            own = Counter(word for word in data.split() if len(word) >= length)
            for word, n in (damaged(own, doc_id, one_in) if one_in else own).items():
                if len(word) >= length:
                    total[word] += n
            read += len(data)
            if len(total) >= KEPT_WORDS or read >= KEPT_BYTES:
                yield rows()
                total, read = Counter(), 0
    yield rows()


def word_counts(documents: DataFrame, length: int = LENGTH, least: int = OCCURRENCES, one_in: int | None = None) -> DataFrame:
    """(word, n) for each word of ``length`` code points or more with ``least`` occurrences or more.

    With ``one_in``, a hash picks one in so many of each document's words and drops one code point.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = by_batch(texts, partial(_counted, length=length, one_in=one_in), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def buckets(words: DataFrame) -> DataFrame:
    """(word, n, shorter, part, bucket): each word without one part, as the shorter or the longer word of a pair."""
    size = F.length("word")

    def without(shorter: Column, part: int) -> Column:
        first, second = F.floor(shorter * part / 3).cast("int"), F.floor(shorter * (part + 1) / 3).cast("int")
        return F.struct(shorter.alias("shorter"), F.lit(part).alias("part"), F.xxhash64(shorter, F.lit(part), F.left("word", first), F.right("word", shorter - second)).alias("bucket"))

    places = F.explode(F.array(*(without(shorter, part) for shorter in (size, size - 1) for part in range(3))))
    return words.select("word", "n", places.alias("place")).select("word", "n", "place.*")


def tiles(filed: DataFrame, tile: int) -> DataFrame:
    """(shorter, part, ones, others): the word lists of each pair of tiles; ``others`` is empty for a tile with itself."""
    bucket = ["shorter", "part", "bucket"]
    large = written(filed.groupBy(*bucket).count().filter(F.col("count") > tile).select(*bucket, F.ceil(F.col("count") / tile).alias("tiles")), "large-buckets")
    placed = filed.join(sized(large), bucket, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    placed = placed.withColumn("tile", F.pmod(F.xxhash64("word"), "tiles")).withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    one, two, word = F.least("tile", "other"), F.greatest("tile", "other"), F.struct("word", "n")
    pairs = placed.groupBy(*bucket, one.alias("one"), two.alias("two")).agg(
        F.collect_list(F.when(F.col("tile") == one, word)).alias("ones"), F.collect_list(F.when(F.col("tile") != one, word)).alias("others")
    )
    return pairs.filter("size(ones) > if(one = two, 1, 0) and (one = two or size(others) > 0)").select("shorter", "part", "ones", "others")


def common_starts(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many leading columns are equal in each row."""
    differ = one != two
    return np.where(differ.any(axis=1), differ.argmax(axis=1), one.shape[1])


def near_pairs(words: list[bytes], left: np.ndarray, right: np.ndarray, shorter: int, parts: np.ndarray) -> np.ndarray:
    """Which pairs (places in ``words``) are one edit apart, have a shorter word of this length, and first meet without this part."""
    forward, backward = (np.array(some, f"S{shorter + 1}").view(np.uint8).reshape(len(words), -1) for some in (words, [word[::-1] for word in words]))
    lengths, near = np.fromiter(map(len, words), np.int64, len(words)), np.zeros(len(left), bool)
    cuts = [shorter * i // 3 for i in range(4)]
    step = max(1, COMPARED_BYTES // (shorter + 1))
    for at in range(0, len(left), step):
        a, b = left[at : at + step], right[at : at + step]
        longer = np.maximum(lengths[a], lengths[b])
        start, end = (np.minimum(common_starts(matrix[a], matrix[b]), shorter) for matrix in (forward, backward))
        first = np.select([(start >= cuts[i]) & (end >= shorter - cuts[i + 1]) for i in range(3)], [0, 1, 2], -1)
        near[at : at + step] = (np.minimum(lengths[a], lengths[b]) == shorter) & (start + end >= longer - 1) & (first == parts[at : at + step])
    return near


def _compared(batches):
    """(word, near, best_n, best): how many near words each word meets here, and the most frequent of them."""
    for batch in batches:
        sizes = batch.column("shorter").to_numpy()
        for shorter in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == shorter))
            ones, others = rows.column("ones"), rows.column("others")
            own, more = ones.value_lengths().to_numpy(), others.value_lengths().to_numpy()
            listed = pa.chunked_array([ones.flatten(), others.flatten()])
            text = [word.encode("latin-1") for part in listed.chunks for word in part.field("word").to_pylist()]
            n = np.concatenate([part.field("n").to_numpy() for part in listed.chunks])
            starts, ends = own.cumsum() - own, own.sum() + more.cumsum() - more
            with_itself = more == 0
            width, first = np.where(with_itself, own, more), np.where(with_itself, starts, ends)
            parts = rows.column("part").to_numpy()
            for row in _row_groups(own * width):
                lines = np.repeat(row, own[row])
                left = np.repeat(np.arange(len(lines)) - np.repeat(own[row].cumsum() - own[row], own[row]) + starts[lines], width[lines])
                lines = np.repeat(lines, width[lines])
                change = np.flatnonzero(np.append(True, np.diff(left) != 0)[: len(left)])
                right = np.arange(len(left)) - np.repeat(change, np.diff(np.append(change, len(left)))) + first[lines]
                once = ~with_itself[lines] | (left < right)
                left, right, lines = left[once], right[once], lines[once]
                near = near_pairs(text, left, right, int(shorter), parts[lines])
                yield _best(text, n, left[near], right[near])


def _row_groups(pairs: np.ndarray, most: int = 1_000_000):
    """Row numbers in groups of about ``most`` pairs."""
    group = (pairs.cumsum() - pairs) // most
    return np.split(np.arange(len(pairs)), np.flatnonzero(np.diff(group)) + 1)


def _best(words: list[bytes], n: np.ndarray, left: np.ndarray, right: np.ndarray):
    one, two = np.concatenate([left, right]), np.concatenate([right, left])
    used, place = np.unique(two, return_inverse=True)
    rank = np.empty(len(used), np.int64)
    rank[sorted(range(len(used)), key=lambda i: words[used[i]])] = np.arange(len(used))
    order = np.lexsort((rank[place], -n[two], one))
    one, two = one[order], two[order]
    start = np.flatnonzero(np.append(True, np.diff(one) != 0)[: len(one)])
    name = lambda places: pa.array([words[i].decode("latin-1") for i in places], pa.string())
    columns = [name(one[start]), pa.array(np.diff(np.append(start, len(one)))), pa.array(n[two[start]]), name(two[start])]
    return pa.RecordBatch.from_arrays(columns, ["word", "near", "best_n", "best"])


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): where following forms ends. Each round doubles the steps taken."""
    found = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        found = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return found


def spelling_variants(counts: DataFrame, times: int = TIMES, tile: int = TILE) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each (word, n); words are made of Latin-1 letters."""
    counts = written(counts.select("word", "n"), "words")
    met = by_batch(tiles(buckets(counts), tile), _compared, "word string, near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word"))).alias("best")
    near = met.groupBy("word").agg(F.sum("near").alias("n_near"), best)
    known = counts.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    often = F.col("form_n") >= times * F.col("n")
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, F.col("best.word")).alias("form"), F.when(often, F.col("form_n")).alias("form_n"))
    known = written(known, "forms")
    return known.join(roots(known.filter("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The spelling variants among the frequent words of all documents, some of them misspelt on purpose."""
    return spelling_variants(word_counts(spark.read.parquet(f"{root}/documents.parquet"), one_in=DAMAGED))
