"""Packing documents into training windows of several lengths.

Each document is encoded and ended with an end id. Whole windows of the greatest length are cut
from its start, and the rest goes to the shortest window that holds it. Windows are filled
longest first, each from a document of its own tier, and the gap it leaves from documents of
shorter tiers; the last piece is cut to fit. What remains at the end of a task is laid out in
windows of powers of two, so no window needs padding.

Full windows are dealt to step groups so that each group costs about as much attention as the
next: a window's cost is the sum of the squared lengths of its pieces.

A null or empty text has only its end id. Each row is packed once, repeated rows and ids
included. Other columns are ignored. A task holds a bounded number of documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.store import by_batch
from tagloom.llm.text import column_values, shared_subwords

TIERS = (1024, 512, 256, 128)
END_ID = b"\0\0\0\0"
#: Documents' rests a task holds before it packs them, and windows in a step group.
POOL, GROUP, GROUPS = 4096, 64, 8
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window long, step_group long"

#: doc_id, the start of the piece, its ids (4 bytes each), the document's length.
Piece = tuple[int | None, int, bytes, int]


def _cut(piece: Piece, length: int) -> tuple[Piece, Piece | None]:
    doc_id, start, ids, total = piece
    rest = (doc_id, start + length, ids[4 * length :], total) if len(ids) > 4 * length else None
    return (doc_id, start, ids[: 4 * length], total), rest


class Pool:
    """Pieces by tier, longest tier first."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tiers
        self.pieces: list[deque[Piece]] = [deque() for _ in tiers]

    def __len__(self) -> int:
        return sum(map(len, self.pieces))

    def add(self, piece: Piece) -> None:
        length = len(piece[2]) // 4
        self.pieces[max(i for i, tier in enumerate(self.tiers) if length <= tier)].append(piece)

    def filler(self, gap: int) -> Piece | None:
        """A piece from the longest tier that fits the gap, else from the shortest tier that has one."""
        has = [i for i, pieces in enumerate(self.pieces) if pieces]
        fits = [i for i in has if self.tiers[i] <= gap]
        return self.pieces[fits[0] if fits else has[-1]].popleft() if has else None

    def windows(self) -> Iterator[list[Piece]]:
        for tier, pieces in zip(self.tiers, self.pieces):
            while pieces:
                window, gap = [], tier
                piece: Piece | None = pieces.popleft()
                while piece:
                    part, rest = _cut(piece, gap)
                    window.append(part)
                    gap -= len(part[2]) // 4
                    if rest:
                        self.add(rest)
                    piece = self.filler(gap) if gap else None
                yield from [window] if not gap else powers_of_two(window)


def powers_of_two(window: list[Piece]) -> Iterator[list[Piece]]:
    """An unfilled window as full windows whose lengths are powers of two."""
    left = deque(window)
    total = sum(len(piece[2]) for piece in window) // 4
    while total:
        gap = size = 1 << (total.bit_length() - 1)
        part = []
        while gap:
            piece, rest = _cut(left.popleft(), gap)
            part.append(piece)
            gap -= len(piece[2]) // 4
            if rest:
                left.appendleft(rest)
        total -= size
        yield part


def balanced(windows: Iterator[list[Piece]]) -> Iterator[tuple[int, list[Piece]]]:
    """(group, window), with groups of equal size and about equal attention cost."""
    first, held = 0, []
    cost = lambda window: sum(len(piece[2]) ** 2 for piece in window)

    def dealt():
        for i, window in enumerate(sorted(held, key=cost, reverse=True)):
            turn, place = divmod(i, GROUPS)
            yield first + (GROUPS - 1 - place if turn % 2 else place), window

    for window in windows:
        held.append(window)
        if len(held) == GROUP * GROUPS:
            yield from dealt()
            first, held = first + GROUPS, []
    yield from dealt()


def _packed(batches, tiers: tuple[int, ...], vocabulary: str | None):
    subwords, pool, longest = shared_subwords(vocabulary), Pool(tiers), tiers[0]
    task = TaskContext.get().partitionId() << 40

    def windows():
        for batch in batches:
            for doc_id, text in zip(column_values(batch, "doc_id"), column_values(batch, "text")):
                ids = subwords.ids(text) + END_ID
                total = len(ids) // 4
                whole = total - total % longest
                for start in range(0, whole, longest):
                    yield [(doc_id, start, ids[4 * start : 4 * (start + longest)], total)]
                if whole < total:
                    pool.add((doc_id, whole, ids[4 * whole :], total))
                if len(pool) >= POOL:
                    yield from pool.windows()
        yield from pool.windows()

    rows: list[tuple] = []
    for number, (group, window) in enumerate(balanced(windows())):
        at, size = 0, sum(len(piece[2]) for piece in window) // 4
        for doc_id, start, ids, total in window:
            rows.append((doc_id, start, len(ids) // 4, ids, total, task + number, at, size, task + group))
            at += len(ids) // 4
        if len(rows) >= 4096:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows))], names)


def pack(documents: DataFrame, tiers: tuple[int, ...] = TIERS, vocabulary: str | None = None) -> DataFrame:
    """One row for each piece: its document, place there, ids, and its window and place in it.

    ``tiers`` are window lengths, powers of two, longest first. ``ids`` holds little-endian
    unsigned 32-bit values; ``vocabulary`` is the rank file to encode with.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return by_batch(texts, partial(_packed, tiers=tiers, vocabulary=vocabulary), SCHEMA)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed windows, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{root}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_group")
