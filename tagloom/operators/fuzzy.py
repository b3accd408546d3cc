"""Fuzzy keyword search: dictionary keywords within an edit budget of a span of text.

A keyword may be misspelt by up to ``max_cost`` edits, but keeps at least one of its characters.
With ``per_edit``, each edit also needs that many characters of the keyword, so that short names
aren't found in unlike words; by default there is no such limit.
Spans follow the whole-word rules of the exact search, and neither begin nor end with white space.

A keyword with ``b`` allowed edits is cut into ``b + 1`` pieces. Each edit touches at most one
of them, so every hit holds one piece unchanged. The scan picks the characters of a text with which a
piece can begin, and compares only the spans around a whole piece with the keyword. All of that happens in the
message's own row, so texts are neither joined nor regrouped. A dictionary too large to travel in the plan is
joined with these places instead, with the same hits.

Where spans overlap, the one with the fewest edits wins, then the leftmost, the longest keyword,
the alphabetically first and the shortest span. Without edits, these are the exact hits.
"""

from __future__ import annotations

import re
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.keywords import is_small, other_cases
from tagloom.operators.patterns import WORD_CHARS

HITS = "array<struct<start_pos:int,end_pos:int,matched:string,keyword:string,canonical:string,distance:int>>"
HIT = {"start_pos": pa.int32(), "end_pos": pa.int32(), "matched": pa.string(), "keyword": pa.string(), "canonical": pa.string(), "distance": pa.int32()}
# Stands for every character that may begin a piece; one that a text has itself is only looked at in vain.
MARK = "\ue000"
WORD = frozenset(string.ascii_letters + string.digits + "_")


def keyword_pieces(dictionary: DataFrame, max_cost: int, per_edit: int | None = None) -> DataFrame:
    """Each keyword's pieces: ``piece``, its 0-based ``piece_at``, and the edits ``allowed``."""
    most = [F.lit(max_cost), F.length("keyword") - 1] + ([F.floor(F.length("keyword") / per_edit).cast("int")] if per_edit else [])
    words = dictionary.filter(F.length("keyword") > 0).select("keyword", "canonical", F.least(*most).alias("allowed"))
    numbered = words.select("*", F.explode(F.sequence(F.lit(0), F.col("allowed"))).alias("i"))
    start = "int({} * length(keyword) div (allowed + 1))"
    cut = numbered.select("keyword", "canonical", "allowed", F.expr(start.format("i")).alias("piece_at"), F.expr(start.format("(i + 1)")).alias("_end"))
    return cut.select("*", F.expr("substring(keyword, piece_at + 1, _end - piece_at)").alias("piece")).drop("_end")


def first_cases(piece: str) -> str:
    """The characters with which a piece can begin in a text, whatever their case."""
    first = piece[0].replace("ς", "σ")
    return first + other_cases(first)


def piece_starts(text: Column, known: list[str]) -> Column:
    """1-based places, in text order, of the characters with which any ``known`` piece can begin.

    These characters become one mark, at which the text is split; the parts' lengths give the places.
    One more place, right after the text, comes last.
    """
    firsts = "".join(sorted(set(map(first_cases, known))))
    parts = F.split(F.translate(text, firsts, MARK * len(firsts)), MARK, -1)
    return F.aggregate(
        parts,
        F.array().cast("array<int>"),
        lambda starts, part: F.array_append(starts, F.coalesce(F.try_element_at(starts, F.lit(-1)), F.lit(0)) + F.length(part) + 1),
    )


def edits(one: str, other: str, most: int) -> int | None:
    """The edit distance of two texts; None if it is above ``most``."""
    if one == other:
        return 0
    if abs(len(one) - len(other)) > most or not most:
        return None
    start, short = 0, min(len(one), len(other))
    while start < short and one[start] == other[start]:
        start += 1
    end = 0
    while end < short - start and one[-1 - end] == other[-1 - end]:
        end += 1
    one, other = one[start : len(one) - end], other[start : len(other) - end]
    if most == 1 or not one or not other:
        longer = max(len(one), len(other))
        return longer if longer <= most else None
    row = list(range(len(other) + 1))
    for i, ch in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, wanted in enumerate(other, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (ch != wanted))
    return row[-1] if row[-1] <= most else None


def is_space(ch: str) -> bool:
    """Unicode white space; the four separators among the control characters are none."""
    return ch.isspace() and not "\x1c" <= ch <= "\x1f"


def hits_in_row(text: Column, dictionary: DataFrame, max_cost: int, per_edit: int | None) -> Column:
    """The non-overlapping hits of a text in order, for a small dictionary; null without any."""
    pieces: dict[str, list[tuple[str, str, int, int]]] = {}
    for r in keyword_pieces(dictionary, max_cost, per_edit).collect():
        pieces.setdefault(r["piece"], []).append((r["keyword"], r["canonical"], r["piece_at"], r["allowed"]))
    if not pieces:
        return F.lit(None).cast(HITS)
    sizes: dict[str, set[int]] = {}
    for piece in pieces:
        for first in first_cases(piece):
            sizes.setdefault(first, set()).add(len(piece))
    begins = re.compile(f"[{re.escape(''.join(sizes))}]")

    def hits(text: str | None) -> list[tuple] | None:
        # Only a capital dotted I has a lower case of another length.
        spans, aligned = set(), "İ" not in (text or "")
        for first in begins.finditer(text or ""):
            at = first.start()
            for size in sizes[first[0]]:
                for keyword, canonical, piece_at, allowed in pieces.get(text[at : at + size].lower(), ()):
                    begin, end = at - piece_at, at - piece_at + len(keyword)
                    # Each edit can spoil the text on one side of the piece only.
                    unspoilt = (text[max(begin, 0) : at].lower() == keyword[:piece_at]) + (text[at + size : end].lower() == keyword[piece_at + size :])
                    if aligned and unspoilt + allowed < 2:
                        continue
                    for s in range(max(begin - allowed, 0), begin + allowed + 1):
                        if s and text[s - 1 : s] in WORD:
                            continue
                        for e in range(max(end - allowed, s + 1), min(end + allowed, len(text)) + 1):
                            if text[e : e + 1] in WORD or is_space(text[s]) or is_space(text[e - 1]):
                                continue
                            distance = edits(text[s:e].lower(), keyword, allowed)
                            if distance is not None:
                                spans.add((distance, s, -len(keyword), keyword, e, canonical))
        kept = []
        for distance, s, _, keyword, e, canonical in sorted(spans):
            if all(e <= hit[0] or hit[1] <= s for hit in kept):
                kept.append((s, e, text[s:e], keyword, canonical, distance))
        return sorted(kept) or None

    def batch_hits(texts: pa.Array) -> pa.Array:
        return pa.array(map(hits, texts.to_pylist()), pa.list_(pa.struct(HIT)))

    return F.arrow_udf(batch_hits, HITS)(text)


def candidate_spans(messages: DataFrame, text: str, dictionary: DataFrame, max_cost: int, per_edit: int | None = None) -> DataFrame:
    """Every span within a keyword's edits, by joins: ``row_key`` and the fields of a hit.

    Rows carry the surroundings of a place, as long as the longest keyword needs, not the text.
    """
    pieces = keyword_pieces(dictionary, max_cost, per_edit)
    sizes = pieces.agg(F.collect_set(F.length("piece")).alias("sizes"), F.max(F.length("keyword")).alias("longest")).first()
    reach = (sizes["longest"] or 0) + max_cost + 1
    t = F.col(text)
    texts = messages.filter(F.length(t) > 0).select("row_key", text)
    firsts = [r["first"] for r in pieces.select(F.left("piece", F.lit(1)).alias("first")).distinct().collect()]
    lengths = F.array(*map(F.lit, sizes["sizes"])).cast("array<int>")
    places = texts.select("row_key", text, F.explode(piece_starts(t, firsts)).alias("at")).select("*", F.explode(lengths).alias("size"))
    near = places.select(
        "row_key", "at", "size", F.length(t).alias("total"), F.greatest(F.col("at") - reach, F.lit(1)).alias("first"),
        F.substring(t, F.greatest(F.col("at") - reach, F.lit(1)), F.lit(2 * reach + 1)).alias("near"),
    )
    found = near.withColumn("piece", F.expr("lower(substring(near, at - first + 1, size))")).join(pieces, "piece")

    begin = F.col("at") - F.col("piece_at")
    end = begin + F.length("keyword")
    spans = found.select("*", F.explode(F.sequence(begin - F.col("allowed"), begin + F.col("allowed"))).alias("s"), end.alias("_end"))
    spans = spans.select("*", F.explode(F.sequence(F.col("_end") - F.col("allowed"), F.col("_end") + F.col("allowed"))).alias("e"))
    spans = spans.filter("s >= 1 and e > s and e <= total + 1")
    word = f"[{WORD_CHARS}]"
    before, after = F.expr("substring(near, s - first, 1)"), F.expr("substring(near, e - first + 1, 1)")
    whole = spans.filter(((F.col("s") == 1) | ~before.rlike(word)) & ~after.rlike(word))
    matched = whole.withColumn("matched", F.expr("substring(near, s - first + 1, e - s)"))
    matched = matched.withColumn("distance", F.levenshtein(F.lower("matched"), F.col("keyword"), max_cost))
    close = matched.filter(F.col("distance").between(0, F.col("allowed")) & ~F.col("matched").rlike(r"(?U)^\s|\s$"))
    return close.select(
        "row_key", (F.col("s") - 1).alias("start_pos"), (F.col("e") - 1).alias("end_pos"), "matched", "keyword", "canonical", "distance"
    ).distinct()


def message_fuzzy_hits(messages: DataFrame, text: str, dictionary: DataFrame, max_cost: int = 1, per_edit: int | None = None) -> DataFrame:
    """``row_key`` and its non-overlapping ``hits`` in text order; messages without hits are left out."""
    if is_small(dictionary):
        found = messages.select("row_key", hits_in_row(F.col(text), dictionary, max_cost, per_edit).alias("hits"))
        return found.filter("hits is not null").dropDuplicates(["row_key"])
    ranked = F.struct(
        F.col("distance").alias("d"), F.col("start_pos").alias("s"), (-F.length("keyword")).alias("n"), F.col("keyword").alias("k"),
        F.col("end_pos").alias("e"), F.struct("start_pos", "end_pos", "matched", "keyword", "canonical", "distance").alias("hit"),
    )
    best_first = candidate_spans(messages, text, dictionary, max_cost, per_edit).groupBy("row_key").agg(F.array_sort(F.collect_list(ranked)).alias("spans"))

    def add(kept: Column, span: Column) -> Column:
        overlaps = F.exists(kept, lambda h: (h["start_pos"] < span["e"]) & (span["s"] < h["end_pos"]))
        return F.when(overlaps, kept).otherwise(F.array_append(kept, span["hit"]))

    return best_first.select("row_key", F.array_sort(F.aggregate("spans", F.array().cast(HITS), add)).alias("hits"))


def fuzzy_hits(messages: DataFrame, text: str, dictionary: DataFrame, max_cost: int = 1, per_edit: int | None = None) -> DataFrame:
    """One row per hit: row_key, offsets, matched, keyword, canonical, distance."""
    return message_fuzzy_hits(messages, text, dictionary, max_cost, per_edit).select("row_key", F.inline("hits"))
