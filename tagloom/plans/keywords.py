"""Keyword jobs over the message text: dictionaries, hits, offsets, rewrites, lookups.

Hits are computed in the scan by native regex functions against one compiled dictionary
pattern. Redelivered copies share ``row_key`` and are identical, so they are collapsed after
that, when only the messages with hits are left and their texts are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import keywords as kw
from tagloom.operators.fuzzy import fuzzy_hits, hits_in_row, message_fuzzy_hits
from tagloom.operators.patterns import once
from tagloom.sources.tables import read_table, scan_all

# Characters of a keyword that each edit needs, so that a two-character name isn't found in one of its characters.
PER_EDIT = 3


def dictionary(spark: SparkSession, root: str) -> DataFrame:
    return kw.build_dictionary(read_table(spark, root, "keyword_lines"))


def build_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Keyword to canonical name, lower-cased keywords, the last line winning."""
    return dictionary(spark, root)


def update_dictionary(spark: SparkSession, root: str, base_until: int = 20, removal_every: int = 7) -> DataFrame:
    """A maintained dictionary: base lines, then added lines, then removed keywords.

    The base is the lines up to ``base_until``, the additions the later lines, and the
    removals the keywords of every ``removal_every``-th line.
    """
    lines = read_table(spark, root, "keyword_lines")
    base = kw.build_dictionary(lines.filter(F.col("line_no") <= base_until))
    additions = kw.build_dictionary(lines.filter(F.col("line_no") > base_until))
    removals = kw.parse_lines(lines.filter(F.col("line_no") % removal_every == 0)).select("keyword")
    return kw.update_dictionary(base, additions, removals)


def _messages(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return scan_all(spark, root).select(*columns).dropDuplicates(["row_key"])


def message_hits(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    """Distinct messages that have hits, with their array ``hits`` and the ``extra`` columns.

    A dictionary up to ``MAX_KEYWORDS`` is compiled into one pattern evaluated in the scan;
    a larger one is matched by the candidate join (``joined_hits``).
    """
    d = dictionary(spark, root)
    extra = extra or []
    msgs = scan_all(spark, root).select("row_key", "msg", *extra)
    if kw.is_small(d):
        compiled = kw.CompiledDictionary(d)
        # Most messages have no keyword: they are dropped after one search, before offsets are worked out.
        matched = once(msgs, {"matches": compiled.matches(F.col("msg"))}).filter(F.size("matches") > 0)
        found = once(matched, {"hits": compiled.hits(F.col("msg"), F.col("matches"))})
        return found.select("row_key", "hits", *extra).dropDuplicates(["row_key"])
    msgs = msgs.dropDuplicates(["row_key"])
    return kw.joined_hits(msgs, "msg", d).join(msgs.select("row_key", *extra), "row_key")


def extract_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Canonical names of the hits in each message, in text order, repeats kept."""
    rows = message_hits(spark, root)
    return rows.select("row_key", F.transform("hits", lambda h: h["canonical"]).alias("keywords"))


def keyword_spans(spark: SparkSession, root: str) -> DataFrame:
    """One row per hit with 0-based start, exclusive end, matched text and canonical name."""
    rows = message_hits(spark, root)
    return rows.select("row_key", F.inline("hits")).select("row_key", "start_pos", "end_pos", "matched", "canonical")


def replace_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Each message with every hit replaced by its canonical name."""
    d = dictionary(spark, root)
    if kw.is_small(d):
        compiled = kw.CompiledDictionary(d)
        msgs = _messages(spark, root, ["row_key", "msg"]).filter(F.col("msg").isNotNull())
        return msgs.select("row_key", compiled.replaced(F.col("msg")).alias("replaced"))
    return _rewritten(spark, root, message_hits(spark, root))


def _rewritten(spark: SparkSession, root: str, hits: DataFrame) -> DataFrame:
    """Every message that has a text, with its ``hits`` replaced by their canonical names."""
    return _replaced(_messages(spark, root, ["row_key", "msg"]).filter(F.col("msg").isNotNull()).join(hits, "row_key", "left"))


def _replaced(msgs: DataFrame) -> DataFrame:
    """Messages with their ``hits``, if any, replaced by canonical names."""
    rewritten = kw.replaced_from_hits(F.col("msg"), F.col("hits"))
    return msgs.select("row_key", F.when(F.col("hits").isNull(), F.col("msg")).otherwise(rewritten).alias("replaced"))


def keyword_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Hits, distinct messages and distinct people per canonical name."""
    rows = message_hits(spark, root, ["mobile_id"]).select("row_key", "mobile_id", F.explode("hits").alias("h"))
    return rows.groupBy(F.col("h.canonical").alias("canonical")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("row_key").alias("messages"),
        F.count_distinct("mobile_id").alias("mobile_id_cnt"),
    )


def lookup_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Each message's cleaned sender looked up as a whole value in the dictionary."""
    msgs = _messages(spark, root, ["row_key", "app_name"])
    return kw.lookup_keyword(msgs, "app_name", dictionary(spark, root)).select("row_key", "app_name", "canonical", "found")


def contains_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Whether the text or the raw sender of each received or typed message holds a dictionary keyword.

    These are the messages worth structuring. Typed messages have no sender; a key in both
    tables counts as received.
    """
    received = scan_all(spark, root).select("row_key", "msg", "suspected_app_name", F.lit(0).alias("typed"))
    typed = read_table(spark, root, "typed_messages").select("row_key", "msg", F.lit(None).cast("string"), F.lit(1))
    d = dictionary(spark, root)
    flagged = kw.contains_keyword(received.union(typed), "msg", d, "in_msg")
    flagged = kw.contains_keyword(flagged, "suspected_app_name", d, "in_sender")
    first = flagged.groupBy("row_key").agg(F.min(F.struct("typed", "in_msg", "in_sender")).alias("first"))
    return first.select("row_key", "first.in_msg", "first.in_sender")


def fuzzy_keywords(spark: SparkSession, root: str, max_cost: int = 1, per_edit: int | None = PER_EDIT) -> DataFrame:
    """Dictionary keywords found within ``max_cost`` edits of a word span of the text.

    Each edit needs ``per_edit`` characters of the keyword; ``None`` lifts that limit.
    """
    return fuzzy_hits(scan_all(spark, root), "msg", dictionary(spark, root), max_cost, per_edit)


def fuzzy_replace_keywords(spark: SparkSession, root: str, max_cost: int = 1, per_edit: int | None = PER_EDIT) -> DataFrame:
    """Each message with keywords, misspelt ones included, replaced by their canonical names."""
    d = dictionary(spark, root)
    if kw.is_small(d):
        msgs = _messages(spark, root, ["row_key", "msg"]).filter(F.col("msg").isNotNull())
        return _replaced(msgs.withColumn("hits", hits_in_row(F.col("msg"), d, max_cost, per_edit)))
    hits = message_fuzzy_hits(scan_all(spark, root), "msg", d, max_cost, per_edit)
    return _rewritten(spark, root, hits.select("row_key", "hits"))


# SQL (DuckDB dialect) stating each result, compared with the queries in the tests.
BUILD_DICTIONARY_SQL = """
WITH t AS (SELECT line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s FROM keyword_lines),
p AS (
  SELECT line_no,
    CASE WHEN strpos(s, '=>') > 0 THEN regexp_replace(substr(s, 1, strpos(s, '=>') - 1), '^\\s+|\\s+$', '', 'g') ELSE s END AS k,
    CASE WHEN strpos(s, '=>') > 0 THEN regexp_replace(substr(s, strpos(s, '=>') + 2), '^\\s+|\\s+$', '', 'g') ELSE s END AS c
  FROM t)
SELECT lower(k) AS keyword, arg_max(c, line_no) AS canonical FROM p
WHERE length(k) > 0 AND length(c) > 0 GROUP BY 1
"""
LOOKUP_KEYWORD_SQL = """
WITH d AS (""" + BUILD_DICTIONARY_SQL + """),
m AS (SELECT DISTINCT row_key, app_name FROM messages)
SELECT m.row_key, m.app_name, d.canonical, d.canonical IS NOT NULL AS found
FROM m LEFT JOIN d ON length(m.app_name) > 0 AND lower(m.app_name) = d.keyword
"""
