"""Keyword dictionaries: build, maintain, and find keywords in text.

A dictionary is a DataFrame ``(keyword, canonical)`` with lower-cased keywords. Matching
follows whole-word rules: a hit may not touch a character of ``[A-Za-z0-9_]`` on either
side, so each Chinese character is a boundary. Scanning goes left to right, takes the
longest keyword at each position and resumes right after a hit, so hits never overlap.

The dictionary is compiled into one trie-shaped regular expression (shared prefixes are
written once and a longer continuation is tried before a shorter one), then evaluated by
Spark's regex functions: ``regexp_extract_all`` yields the hits in order, and with the same
pattern the text between them, from which character offsets follow.
Matching ignores case on the original text, so offsets and matched text refer to it.

Case is folded one character at a time (``folded``), so folding never moves an offset. Larger
dictionaries are matched by joins instead of a pattern (``joined_hits``), with the same hits.
"""

from __future__ import annotations

import sys
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.patterns import WORD_CHARS

# The compiled pattern and canonical map travel inside the plan; past this many keywords jobs
# match by a join instead, with the same hits.
MAX_KEYWORDS = 20_000
# Characters of a keyword that the index of beginnings holds, if all keywords are as long.
BEGINNING = 3

# The only letter whose lower case is longer; it is held by a private-use character meanwhile.
_DOTTED, _HELD = "\u0130", "\ue000"

_WS = r"(?U)^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(c, _WS, "")


def folded(text: Column) -> Column:
    """Lower case with as many characters as before.

    The capital dotted I stays as it is, and each sigma becomes the same one wherever it stands.
    """
    return F.translate(F.lower(F.translate(text, f"{_DOTTED}Σ", f"{_HELD}σ")), f"{_HELD}ς", f"{_DOTTED}σ")


def parse_lines(lines: DataFrame, line: str = "line", order: str = "line_no") -> DataFrame:
    """``keyword`` / ``keyword=>canonical`` lines as ``(line_no, keyword, canonical)``.

    Lines are trimmed and blank ones dropped; ``k=>c`` splits at the first ``=>`` with both
    sides trimmed, any other line maps to itself; an empty side drops the line. Keywords are
    lower-cased.
    """
    text = strip_ws(F.col(line))
    staged = lines.select(F.col(order).alias("line_no"), text.alias("_t")).withColumn(
        "_p", F.locate("=>", F.col("_t"))
    )
    t, p = F.col("_t"), F.col("_p")
    left = F.when(p > 0, strip_ws(F.substring(t, F.lit(1), p - 1))).otherwise(t)
    right = F.when(p > 0, strip_ws(F.substr(t, p + 2))).otherwise(t)
    parsed = staged.select(
        "line_no", F.lower(left).alias("keyword"), right.alias("canonical")
    )
    return parsed.filter((F.length("keyword") > 0) & (F.length("canonical") > 0))


def build_dictionary(lines: DataFrame, line: str = "line", order: str = "line_no") -> DataFrame:
    """One row per lower-cased keyword; the highest line number wins."""
    parsed = parse_lines(lines, line, order)
    return parsed.groupBy("keyword").agg(F.max_by("canonical", "line_no").alias("canonical"))


def dictionary_from_synonyms(
    entries: DataFrame, canonical: str = "canonical", synonyms: str = "synonyms", order: str | None = None
) -> DataFrame:
    """Dictionary from ``canonical -> [synonym, ...]`` rows (for example read from JSON).

    Each synonym (lower-cased, trimmed) maps to its canonical name; the canonical name maps
    to itself. When a keyword appears twice, the row with the highest ``order`` wins (by
    default the canonical name breaks the tie).
    """
    rank = F.col(order) if order else F.lit(0)
    words = entries.select(
        rank.alias("_o"),
        F.col(canonical).alias("canonical"),
        F.explode(F.array_union(F.array(F.col(canonical)), F.coalesce(F.col(synonyms), F.array().cast("array<string>")))).alias("k"),
    )
    keyed = words.select("_o", F.lower(strip_ws(F.col("k"))).alias("keyword"), "canonical").filter(F.length("keyword") > 0)
    best = keyed.groupBy("keyword").agg(F.max(F.struct("_o", "canonical")).alias("b"))
    return best.select("keyword", F.col("b.canonical").alias("canonical"))


def update_dictionary(base: DataFrame, additions: DataFrame, removals: DataFrame) -> DataFrame:
    """Additions replace base entries of the same keyword; removed keywords go (case-blind)."""
    kept = base.join(additions.select("keyword"), "keyword", "left_anti")
    merged = kept.unionByName(additions.select("keyword", "canonical"))
    gone = removals.select(F.lower("keyword").alias("keyword")).distinct()
    return merged.join(gone, "keyword", "left_anti")


def clean_names(lines: DataFrame, line: str = "line") -> DataFrame:
    """Allow-list names: text before ``=>``, trimmed, without a trailing ``（...）``/``(...)``."""
    text = strip_ws(F.col(line))
    head = F.when(F.locate("=>", text) > 0, F.substring_index(text, "=>", 1)).otherwise(text)
    name = strip_ws(F.regexp_replace(strip_ws(head), r"[（(][^（）()]*[）)]$", ""))
    return lines.select(name.alias("name")).filter(F.length("name") > 0).distinct()


@cache
def _upper_forms() -> dict[str, str]:
    """For each folded character, the other characters that fold to it."""
    forms: dict[str, str] = {"σ": "ς"}
    for ch in map(chr, range(sys.maxunicode + 1)):
        if ch.lower() != ch and len(ch.lower()) == 1:
            forms[ch.lower()] = forms.get(ch.lower(), "") + ch
    return forms


def other_cases(ch: str) -> str:
    """The other characters that match a lower-case one when case is ignored."""
    return _upper_forms().get(ch, "")


def _quote_char(ch: str) -> str:
    if ch.isascii() and not ch.isalnum():
        return "\\" + ch
    others = other_cases(ch)
    return f"[{ch}{others}]" if others else ch


def trie_pattern(keywords: list[str]) -> str:
    """Alternation of the keywords as a trie; longer continuations are tried first."""
    trie: dict = {}
    for word in keywords:
        node = trie
        for ch in word:
            node = node.setdefault(ch, {})
        node[""] = {}

    def render(node: dict) -> str:
        alts = [_quote_char(ch) + render(child) for ch, child in sorted(node.items()) if ch]
        if not alts:
            return ""
        body = alts[0] if len(alts) == 1 else "(?:" + "|".join(alts) + ")"
        return f"(?:{body})?" if "" in node else body

    return render(trie)


def dictionary_pattern(keywords: list[str]) -> str | None:
    """Case-blind whole-word pattern over the original text."""
    words = sorted(set(k for k in keywords if k))
    if not words:
        return None
    return f"(?<![{WORD_CHARS}])(?:{trie_pattern(words)})(?![{WORD_CHARS}])"


class CompiledDictionary:
    """A dictionary collected once to the Spark driver and compiled to columns."""

    def __init__(self, dictionary: DataFrame):
        rows = dictionary.select(folded(F.col("keyword")).alias("keyword"), "canonical").collect()
        self.entries = {r["keyword"]: r["canonical"] for r in rows}
        self.pattern = dictionary_pattern(list(self.entries))

    def canonical_of(self, matched: Column) -> Column:
        if not self.entries:
            return F.lit(None).cast("string")
        lookup = F.create_map(*[F.lit(x) for kv in self.entries.items() for x in kv])
        return F.try_element_at(lookup, folded(matched))

    def matches(self, text: Column) -> Column:
        """The matched texts in order, for ``hits``; NULL for a NULL text."""
        if self.pattern is None:
            return F.array().cast("array<string>")
        return F.regexp_extract_all(text, F.lit(self.pattern), F.lit(0))

    def hits(self, text: Column, matches: Column | None = None) -> Column:
        """Array of ``struct(start_pos, end_pos, matched, canonical)`` in text order.

        Spark runs the pattern again wherever ``matches`` is used below, unless the caller
        passes a column that holds them already.
        """
        empty = F.array().cast(
            "array<struct<start_pos:int,end_pos:int,matched:string,canonical:string>>"
        )
        if self.pattern is None:
            return empty
        matches = self.matches(text) if matches is None else matches
        # Text between each hit and the one before it; F.split would compile the pattern again for every row.
        pieces = F.regexp_extract_all(text, F.lit(rf"\G(?s:(.*?)){self.pattern}"), F.lit(1))
        # start of hit j = text before it (pieces 0..j) + earlier hits (0..j-1)
        steps = F.arrays_zip(pieces.alias("p"), matches.alias("m"))
        init = F.struct(F.lit(0).alias("pos"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(
            steps,
            init,
            lambda acc, x: F.struct(
                (acc["pos"] + F.length(x["p"]) + F.length(x["m"])).alias("pos"),
                F.array_append(acc["starts"], acc["pos"] + F.length(x["p"])).alias("starts"),
            ),
        )["starts"]
        spans = F.zip_with(
            starts,
            matches,
            lambda s, m: F.struct(
                s.cast("int").alias("start_pos"),
                (s + F.length(m)).cast("int").alias("end_pos"),
                m.alias("matched"),
                self.canonical_of(m).alias("canonical"),
            ),
        )
        return F.when(text.isNull() | (F.length(text) == 0), empty).otherwise(spans)

    def replaced(self, text: Column) -> Column:
        """Text with each hit replaced by its canonical name; other characters unchanged."""
        if self.pattern is None:
            return text
        matches = F.regexp_extract_all(text, F.lit(self.pattern), F.lit(0))
        pieces = F.split(text, self.pattern, -1)
        canon = F.transform(matches, lambda m: F.coalesce(self.canonical_of(m), m))
        woven = F.zip_with(
            pieces, F.concat(canon, F.array(F.lit(""))), lambda p, c: F.concat(p, F.coalesce(c, F.lit("")))
        )
        return F.when(text.isNull(), text).otherwise(F.array_join(woven, ""))

    def contains_any(self, text: Column) -> Column:
        if self.pattern is None:
            return F.lit(False)
        return F.coalesce(text.rlike(self.pattern), F.lit(False))


def is_small(dictionary: DataFrame) -> bool:
    """Whether a dictionary can be compiled into one pattern."""
    return dictionary.limit(MAX_KEYWORDS + 1).count() <= MAX_KEYWORDS


def contains_keyword(df: DataFrame, text: str, dictionary: DataFrame, out: str = "has_keyword", key: str = "row_key") -> DataFrame:
    """Flags rows whose text contains any dictionary keyword as a whole word.

    NULL and empty texts contain nothing. A dictionary too large for one pattern is joined by
    ``key``; rows that share it are copies.
    """
    if is_small(dictionary):
        return df.withColumn(out, CompiledDictionary(dictionary).contains_any(F.col(text)))
    found = joined_hits(df.select(key, text).dropDuplicates([key]), text, dictionary, key).select(key, F.lit(True).alias(out))
    return df.join(found, key, "left").withColumn(out, F.coalesce(out, F.lit(False)))


def lookup_keyword(df: DataFrame, column: str, dictionary: DataFrame) -> DataFrame:
    """Whole-value membership: canonical name of ``lower(column)``, NULL when absent.

    A left join on the lower-cased value; Spark broadcasts the dictionary when its measured
    size is under the broadcast threshold and shuffles both sides otherwise.
    """
    key = F.when(F.length(F.col(column)) > 0, F.lower(F.col(column)))
    probe = df.withColumn("_lookup_key", key)
    dict_side = dictionary.select(F.col("keyword").alias("_lookup_key"), F.col("canonical"))
    joined = probe.join(dict_side, "_lookup_key", "left").drop("_lookup_key")
    return joined.withColumn("found", F.col("canonical").isNotNull())


def replaced_from_hits(text: Column, hits: Column) -> Column:
    """Text with each hit of ``hits`` (sorted, non-overlapping) replaced by its canonical name."""
    folded = F.aggregate(
        hits,
        F.struct(F.lit(0).alias("pos"), F.lit("").alias("out")),
        lambda acc, h: F.struct(
            h["end_pos"].alias("pos"),
            F.concat(acc["out"], F.substring(text, acc["pos"] + 1, h["start_pos"] - acc["pos"]), h["canonical"]).alias("out"),
        ),
    )
    return F.concat(folded["out"], F.substr(text, folded["pos"] + 1))


def joined_hits(messages: DataFrame, text: str, dictionary: DataFrame, key: str = "row_key") -> DataFrame:
    """The same hits as ``CompiledDictionary.hits``, for dictionaries of any size.

    An index holds, for each beginning of a keyword, the lengths of the keywords that begin so.
    The places of a text where a word can start are joined with it on their first characters,
    and only substrings of those lengths that end at a word boundary are looked up in the dictionary.
    Spark picks a broadcast or a shuffle join by size. Each message's hits are then folded left to right:
    at each start the longest hit wins and the scan resumes after it. Returns ``key`` and
    ``hits``, an array of ``struct(start_pos, end_pos, matched, canonical)`` (messages
    without hits are left out).
    """
    entries = dictionary.select(folded(F.col("keyword")).alias("keyword"), "canonical").filter(F.length("keyword") > 0)
    sizes = entries.agg(F.min(F.length("keyword")).alias("shortest"), F.max(F.length("keyword")).alias("longest")).first()
    if sizes["shortest"] is None:
        return messages.limit(0).select(key, F.array().cast(
            "array<struct<start_pos:int,end_pos:int,matched:string,canonical:string>>").alias("hits"))
    size = min(sizes["shortest"], BEGINNING)
    index = entries.groupBy(F.left("keyword", F.lit(size)).alias("_begin")).agg(F.collect_set(F.length("keyword")).alias("_lengths"))
    t, at, near = F.col(text), F.col("_at"), F.col("_near")
    word = f"[{WORD_CHARS}]"
    starts = F.filter(F.sequence(F.lit(1), F.length(t)), lambda i: (i == 1) | ~F.substring(t, i - 1, 1).rlike(word))
    # Only as much text as a keyword and the character after it can take goes into the joins.
    ahead = F.transform(starts, lambda i: F.struct(i.alias("_at"), F.substring(t, i, F.lit(sizes["longest"] + 1)).alias("_near")))
    begun = messages.filter(F.length(t) > 0).select(key, F.inline(ahead)).withColumn("_begin", folded(F.left(near, F.lit(size))))
    cands = begun.join(index, "_begin").select(key, "_at", "_near", F.explode("_lengths").alias("_n"))
    cands = cands.filter((F.length(near) >= F.col("_n")) & ~F.substring(near, F.col("_n") + 1, F.lit(1)).rlike(word))
    matched = F.left(near, F.col("_n"))
    cands = cands.select(
        key,
        (at - 1).cast("int").alias("start_pos"),
        (at - 1 + F.col("_n")).cast("int").alias("end_pos"),
        matched.alias("matched"),
        folded(matched).alias("keyword"),
    )
    found = cands.join(entries, "keyword")
    grouped = found.groupBy(key).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("start_pos").alias("s"),
                    (-F.col("end_pos")).alias("neg_end"),
                    F.col("end_pos").alias("e"),
                    F.col("matched").alias("m"),
                    F.col("canonical").alias("c"),
                )
            )
        ).alias("_c")
    )
    picked = F.aggregate(
        "_c",
        F.struct(F.lit(0).alias("end"), F.slice("_c", 1, 0).alias("keep")),
        lambda acc, x: F.when(
            x["s"] >= acc["end"], F.struct(x["e"].alias("end"), F.array_append(acc["keep"], x).alias("keep"))
        ).otherwise(acc),
    )["keep"]
    return grouped.select(
        key,
        F.transform(
            picked,
            lambda x: F.struct(
                x["s"].alias("start_pos"), x["e"].alias("end_pos"), x["m"].alias("matched"), x["c"].alias("canonical")
            ),
        ).alias("hits"),
    )
