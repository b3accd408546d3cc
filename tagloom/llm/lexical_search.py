"""Ranked lexical search over documents, by an index in strata of equal length.

A document's score for a query sums, over the query's terms, the term's weight times an impact
that depends only on how often the document holds the term (``tf``) and on its length
normaliser ``m``. Documents with one ``m`` form a stratum. Within it, a term's postings are kept
by ``tf``, so each impact is computed once, and the greatest ``tf`` bounds what the term can add
to any score there. A query visits the strata with the greatest bounds first and stops when no
other can reach its best results. A document lies in one stratum, so its score is complete
after one visit.

One pass over the documents counts them, their terms, and how many hold each query term. In a
second pass every task indexes its own documents, a segment at a time, for the terms of the
queries, answers all queries, and passes on only the best. Queries go to the tasks in blocks of
about ``BLOCK_BYTES``, each with its own passes.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are
lower-cased. Null and empty texts have no terms: such documents are never found, and such queries
find nothing. Repeated rows count as documents of their own. Different texts of one ``item_id``
form one query; a null ``doc_id`` comes first among equal scores. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from functools import partial, reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.store import by_batch
from tagloom.llm.text import column_values

#: Bytes that are part of a term stay, in lower case; all others become spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Query texts sent to the tasks at once, in bytes.
BLOCK_BYTES = 4 << 20
#: Postings in one segment of a task's index.
SEGMENT = 2_000_000
#: Documents that a query visits in its first round; each later round visits twice as many.
FIRST_VISIT = 256
#: Places of the number of documents and of all their terms among the counts.
DOCUMENTS, TERMS = -1, -2


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def _surveyed(batches, places: dict[bytes, int]):
    """How many documents hold each query term, how many have any term, and how many terms these have."""
    counts = Counter()
    for batch in batches:
        for text in column_values(batch, "text"):
            if found := terms(text):
                counts[DOCUMENTS] += 1
                counts[TERMS] += len(found)
                counts.update(places[term] for term in places.keys() & set(found))
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["place", "n"])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges with these starts and lengths, one range after the other."""
    before = lengths.cumsum() - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class Segment:
    """An index of some documents: postings by term, stratum and ``tf``; a cell is one term's postings in one stratum."""

    def __init__(self, normalisers: np.ndarray, documents: np.ndarray, places: np.ndarray, tf: np.ndarray, vocabulary: int):
        strata, self.stratum = np.unique(normalisers, return_inverse=True)
        self.sizes = np.bincount(self.stratum, minlength=len(strata))
        stratum = self.stratum[documents]
        order = np.lexsort((tf, stratum, places))
        self.documents, stratum, places, tf = documents[order], stratum[order], places[order], tf[order]
        new_cell = np.flatnonzero(np.append(True, (np.diff(places) != 0) | (np.diff(stratum) != 0))[: len(places)])
        self.starts, self.lengths = new_cell, np.diff(np.append(new_cell, len(places)))
        new_tf = np.flatnonzero(np.append(True, (np.diff(places) != 0) | (np.diff(stratum) != 0) | (np.diff(tf) != 0))[: len(places)])
        impacts = 1_000_000_000 * tf[new_tf] // (1000 * tf[new_tf] + 12 * strata[stratum[new_tf]])
        self.impacts = np.repeat(impacts, np.diff(np.append(new_tf, len(places))))
        self.cell_stratum, self.highest = stratum[new_cell], self.impacts[new_cell + self.lengths - 1]
        self.cells = np.searchsorted(places[new_cell], np.arange(vocabulary + 1))

    def scores(self, places: np.ndarray, weights: np.ndarray, most: int, least: int) -> np.ndarray:
        """The score of every document visited, 0 for all others.

        At least the ``most`` best are visited, equal ones included, if they reach ``least``.
        """
        counts = self.cells[places + 1] - self.cells[places]
        cells, weights = spans(self.cells[places], counts), np.repeat(weights, counts)
        stratum, bounds, found = self.cell_stratum[cells], np.zeros(len(self.sizes), np.int64), np.zeros(len(self.stratum), np.int64)
        np.add.at(bounds, stratum, self.highest[cells] * weights)
        order = np.argsort(-bounds, kind="stable")
        reached, at, visit = self.sizes[order].cumsum(), 0, FIRST_VISIT
        while at < len(order) and bounds[order[at]] >= max(least, 1):
            end = max(at + 1, int(np.searchsorted(reached, visit)))
            end = min(end, int(np.searchsorted(-bounds[order], -max(least, 1), side="right")))
            visited = np.zeros(len(bounds), bool)
            visited[order[at:end]] = True
            now = visited[stratum]
            postings = spans(self.starts[cells[now]], self.lengths[cells[now]])
            np.add.at(found, self.documents[postings], self.impacts[postings] * np.repeat(weights[now], self.lengths[cells[now]]))
            if len(found) >= most:
                least = max(least, int(np.partition(found, -most)[-most]))
            at, visit = end, 2 * visit
        return found


def _ranked(batches, places: dict[bytes, int], queries: list[tuple[np.ndarray, np.ndarray]], documents: int, all_terms: int, most: int):
    """(query, doc_id, score) of the best documents of each segment."""
    least = np.zeros(len(queries), np.int64)
    ids, normalisers, held = [], [], []

    def answers():
        sizes = np.fromiter(map(len, held), np.int64, len(held))
        postings = np.fromiter((pair for one in held for pair in one.items()), np.dtype((np.int64, 2)), int(sizes.sum()))
        segment = Segment(np.array(normalisers), np.repeat(np.arange(len(held)), sizes), postings[:, 0], postings[:, 1], len(places))
        doc_ids = pa.array(ids, pa.int64())
        by_id = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        best, which = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        score = [np.empty(0, np.int64)]
        for i, (own, weights) in enumerate(queries):
            found = segment.scores(own, weights, most, int(least[i]))
            above = np.flatnonzero(found >= max(least[i], 1))
            above = above[np.lexsort((by_id[above], -found[above]))[:most]]
            if len(above) == most:
                least[i] = max(least[i], found[above[-1]])
            best.append(above)
            score.append(found[above])
            which.append(np.full(len(above), i))
        ids.clear(), normalisers.clear(), held.clear()
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(which)), doc_ids.take(pa.array(np.concatenate(best))), pa.array(np.concatenate(score))], ["query", "doc_id", "score"])

    waiting = 0
    for batch in batches:
        for doc_id, text in zip(column_values(batch, "doc_id"), column_values(batch, "text")):
            found = terms(text)
            own = Counter(filter(lambda place: place is not None, map(places.get, found)))
            if own:
                ids.append(doc_id)
                normalisers.append(75 + 25 * len(found) * documents // all_terms)
                held.append(own)
                waiting += len(own)
            if waiting >= SEGMENT:
                yield answers()
                waiting = 0
    if held:
        yield answers()


def query_blocks(items: DataFrame) -> list[DataFrame]:
    """The queries in parts of about ``BLOCK_BYTES``; rows of one ``item_id`` stay together."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES) or 1
    return [items.filter(F.pmod(F.xxhash64("item_id"), F.lit(count)) == i) for i in range(count)]


def best_documents(texts: DataFrame, items: DataFrame, most: int) -> DataFrame:
    """The best documents of one block of queries: (item_id, doc_id, score), ``most`` or more for each."""
    wanted: dict = {}
    for row in items.distinct().collect():
        wanted.setdefault(row["item_id"], Counter()).update(terms(row["text"]))
    places = {term: i for i, term in enumerate(sorted({term for own in wanted.values() for term in own}))}
    counted = by_batch(texts.select("text"), partial(_surveyed, places=places), "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    counts = {row["place"]: row["n"] for row in counted.collect()}
    documents, all_terms = counts.get(DOCUMENTS, 0), counts.get(TERMS, 0)

    weight = {term: floor(1000 * log((2 * documents + 2) / (2 * counts.get(place, 0) + 1))) for term, place in places.items()}
    queries = [(np.array([places[t] for t in own], np.int64), np.array([n * weight[t] for t, n in own.items()], np.int64)) for own in wanted.values()]
    rank = partial(_ranked, places=places, queries=queries, documents=documents, all_terms=all_terms, most=most)
    names = texts.sparkSession.createDataFrame(list(enumerate(wanted)), f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return by_batch(texts, rank, "query long, doc_id long, score long").join(F.broadcast(names), "query").select("item_id", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best documents for each item's text, equal scores by ``doc_id``."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = reduce(DataFrame.union, (best_documents(texts, block, most) for block in query_blocks(items.select("item_id", "text"))))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
