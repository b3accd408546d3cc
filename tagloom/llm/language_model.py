"""Language-model scores: how likely each whole text is, by a unigram model and by attention.

Every text is written once as subword ids. One pass over the training texts then counts words and
pairs of ids, and the attention model in ``attention_model`` learns from all of them: in each round
every task trains on its own texts, and the weights are averaged. A last pass scores every
document. A word's probability is a weighted mean of what attention gives it and of its share among all
training words, as few subword steps can't hold a whole vocabulary. Both are distributions over
whole words, so the probabilities of all texts add up to one.

A document's tokens are its lower-cased words and one end. The counts of the most common words
(``COMMON_WORDS`` at most) go to every task; the other words are looked up by a join for both
scores, so the vocabulary can be of any size. Words are known by 64-bit hashes of their ids.

A null or empty text has only its end. Every row gets scores, repeated rows and ids included.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.attention_model import BEFORE, WIDTH, AttentionModel, groups_before, id_classes, id_slots
from tagloom.llm.store import by_batch, written
from tagloom.llm.text import END_ID, column_values, shared_subwords, words

COMMON_WORDS = 1_000_000
#: The weight of attention beside the share among all training words.
ATTENTION = 0.7
#: Sixteenths of the training texts at which each round of attention training ends, and its rate.
ROUNDS = ((1, 0.1), (2, 0.08), (4, 0.06), (8, 0.04), (16, 0.02))
#: Subword ids, that of a text's end included.
IDS = END_ID + 1
#: Distinct words a task keeps encoded, words it counts at once, and texts it scores at once.
KEPT_WORDS, COUNTED, TEXTS = 1_000_000, 4_000_000, 200


class EncodedWords(dict):
    """The subword ids of words that follow a space, as little-endian unsigned 16-bit values."""

    def __init__(self, vocabulary: str | None):
        self.encode = shared_subwords(vocabulary).encoding.encode_ordinary

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self[word] = np.array(self.encode(" " + word.decode()), "<u2").tobytes()
        return ids


def word_starts(vocabulary: str | None) -> np.ndarray:
    """Which ids start a word: those that begin with a space, and the end of a text."""
    token = shared_subwords(vocabulary).encoding.decode_single_token_bytes
    return np.array([token(i).startswith(b" ") for i in range(END_ID)] + [True])


def _encoded(batches, vocabulary: str | None):
    table, row, end = EncodedWords(vocabulary), TaskContext.get().partitionId() << 40, np.array(END_ID, "<u2").tobytes()
    for batch in batches:
        ids = [b"".join(map(table.__getitem__, words(text, lower=True))) + end for text in column_values(batch, "text")]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + len(ids))), batch.column("doc_id"), batch.column("learnt"), pa.array(ids, pa.binary())], ["row", "doc_id", "learnt", "ids"])
        row += len(ids)


def _id_lists(batches) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """A few rows at a time, and the ids of their texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            part = batch.slice(start, TEXTS)
            yield part, [np.frombuffer(ids, "<u2").astype(np.int64) for ids in column_values(part, "ids")]


def word_keys(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word, given where the words' first ids are."""
    place = np.arange(len(ids)) - np.repeat(first, np.diff(np.append(first, len(ids))))
    mixed = (ids + (place << 16) + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return np.add.reduceat(mixed, first).view(np.int64)


def _counted(batches, starts: np.ndarray):
    pairs, keys = np.zeros(IDS * BEFORE, np.int32), []

    def rows(is_pair: bool, found: np.ndarray, n: np.ndarray):
        for at in range(0, len(found), 1 << 17):
            part = found[at : at + (1 << 17)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), is_pair)), pa.array(part), pa.array(n[at : at + (1 << 17)].astype(np.int64))], ["is_pair", "key", "n"])

    for _, texts in _id_lists(batches):
        ids = np.concatenate(texts)
        # Sorted first, since the table of pairs is too large for random access.
        used, n = np.unique(ids * BEFORE + groups_before(texts), return_counts=True)
        pairs[used] += n.astype(np.int32)
        keys.append(word_keys(ids, np.flatnonzero(starts[ids])))
        if sum(map(len, keys)) > COUNTED:
            yield from rows(False, *np.unique(np.concatenate(keys), return_counts=True))
            keys = []
    if keys:
        yield from rows(False, *np.unique(np.concatenate(keys), return_counts=True))
    used = np.flatnonzero(pairs)
    yield from rows(True, used, pairs[used])


def _trained(batches, model: AttentionModel, rate: float):
    """The changes that a task's own texts make to rows of the weights, times the windows it saw."""
    before = model.rows()
    windows = model.train((texts for _, texts in _id_lists(batches)), rate)
    change = model.rows() - before
    places = np.flatnonzero(change.any(axis=1))
    columns = [pa.array(places), pa.array(np.full(len(places), windows)), *(pa.array(column) for column in (change[places] * np.float32(windows)).T.copy())]
    yield pa.RecordBatch.from_arrays(columns, ["place", "windows", *(f"w{i}" for i in range(WIDTH))])


def encoded_texts(documents: DataFrame, training: Column, vocabulary: str | None = None) -> DataFrame:
    """(row, doc_id, learnt, ids): every text as subword ids, written once; ``learnt`` where ``training`` holds."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("learnt"))
    return written(by_batch(texts, partial(_encoded, vocabulary=vocabulary), "row long, doc_id long, learnt boolean, ids binary"), "ids")


def train_attention(learnt: DataFrame, model: AttentionModel) -> None:
    """Trains on every text of ``learnt`` once; a row of weights becomes the mean over the tasks that changed it."""
    names, start = [f"w{i}" for i in range(WIDTH)], 0
    sixteenth = F.pmod(F.xxhash64("row"), F.lit(16))
    for end, rate in ROUNDS:
        part = learnt.filter((sixteenth >= start) & (sixteenth < end))
        sent = replace(model, log_share=model.log_share[:0])
        changes = by_batch(part, partial(_trained, model=sent, rate=rate), ", ".join(["place long, windows long", *(f"{name} float" for name in names)]))
        means = changes.groupBy("place").agg(*((F.sum(name) / F.sum("windows")).alias(name) for name in names)).toArrow()
        rows = model.rows()
        rows[means.column("place").to_numpy()] += np.stack([means.column(name).to_numpy() for name in names], axis=1)
        model.set_rows(rows)
        start = end


def _scored(batches, starts: np.ndarray, total: float, learnt: Broadcast):
    keys, logs, model = learnt.value
    projections = model.projections()
    for part, texts in _id_lists(batches):
        ids = np.concatenate(texts)
        first = np.flatnonzero(starts[ids])
        found = word_keys(ids, first)
        order, place = np.argsort(found), np.empty(len(found), np.int64)
        place[order] = np.minimum(np.searchsorted(keys, found[order]), max(len(keys) - 1, 0))
        rare = keys[place] != found if len(keys) else np.ones(len(found), bool)
        known = np.where(rare, 0.0, logs[place] if len(logs) else 0.0)

        ends = np.searchsorted(first, np.cumsum([len(text) for text in texts]))
        sizes = np.diff(ends, prepend=0)
        words_before = ends - sizes
        rare_sizes = np.add.reduceat(rare, words_before, dtype=np.int64)
        offsets = pa.array(np.concatenate([[0], rare_sizes.cumsum()]), pa.int32())
        by_word = model.word_logs(texts, projections) + log(ATTENTION)
        share = np.where(rare, -np.inf, (known - total) * log(10) + log(1 - ATTENTION))
        scores = np.add.reduceat(np.logaddexp(by_word, share), words_before) / log(10)
        columns = [
            part.column("row"), part.column("doc_id"), pa.array(sizes), pa.array(sizes - rare_sizes), pa.array(np.add.reduceat(known, words_before)), pa.array(scores),
            pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(found[rare]), pa.array(by_word[rare])], ["key", "attention"])),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "n_common", "common_log", "score", "rare"])


def common_words(counts: DataFrame, most: int) -> tuple[int, DataFrame]:
    """The lowest count at which at most ``most`` words are as frequent, and these words."""
    sizes = counts.groupBy(F.floor(4 * F.log2("n")).alias("bin")).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("bin")).collect()
    total, least = 0, 1 << 62
    for size in sizes:
        total += size["words"]
        if total > most:
            break
        least = size["least"]
    return least, counts.filter(F.col("n") >= least)


def language_scores(documents: DataFrame, training: Column, vocabulary: str | None = None) -> DataFrame:
    """Per document: ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (unigram) and ``score`` (attention).

    Scores are log10 probabilities of the whole text. The models learn from the rows for which
    ``training`` holds; the unigram model adds one to each count.
    """
    texts, starts = encoded_texts(documents, training, vocabulary), word_starts(vocabulary)
    learnt = texts.filter("learnt")
    counted = by_batch(learnt, partial(_counted, starts=starts), "is_pair boolean, key long, n long")
    counts = written(counted.groupBy("is_pair", "key").agg(F.sum("n").alias("n")), "counts")
    pairs = np.zeros(IDS * BEFORE, np.float32)
    for part in counts.filter("is_pair").select("key", "n").toArrow().to_batches():
        pairs[part.column("key").to_numpy()] = part.column("n").to_numpy()
    pairs = pairs.reshape(IDS, BEFORE)
    counts = counts.filter("not is_pair").select("key", "n")
    tokens, kinds = (value or 0 for value in counts.agg(F.sum("n"), F.count("*")).first())

    least, common = common_words(counts, COMMON_WORDS)
    table = common.toArrow()
    keys, n = table.column("key").to_numpy(), table.column("n").to_numpy()
    order = np.argsort(keys)

    model = AttentionModel.untrained(id_slots(pairs.sum(axis=1, dtype=float)), id_classes(pairs, starts), pairs)
    del pairs
    train_attention(learnt, model)

    # A broadcast value is held once by each Python process; inside the function it would be held twice, packed and unpacked.
    sent = documents.sparkSession.sparkContext.broadcast((keys[order], np.log10(n[order] + 1.0), model))
    score = partial(_scored, starts=starts, total=log10(tokens + kinds or 1), learnt=sent)
    scored = written(by_batch(texts, score, "row long, doc_id long, n_tokens long, n_common long, common_log double, score double, rare array<struct<key long, attention double>>"), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).select("row", "word.*").join(counts.filter(F.col("n") < least), "key")
    count_log = F.log10(F.col("n") + 1)
    ahead = (count_log - log10(tokens + kinds or 1)) * log(10) + log(1 - ATTENTION) - F.col("attention")
    gain = (F.greatest(ahead, F.lit(0.0)) + F.log1p(F.exp(-F.abs(ahead)))) / log(10)
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(count_log).alias("rare_log"), F.sum(gain).alias("gain"))
    nothing = log10(tokens + kinds + 1)
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * nothing).alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The scores of every document, with one fold in seven held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    scores = language_scores(spark.read.parquet(f"{root}/documents.parquet"), fold != 2)
    return scores.select("doc_id", (fold == 2).alias("held_out"), *scores.columns[1:])
