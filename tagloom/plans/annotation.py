"""Annotation corpora: character-level B/I/O tags for training an entity tagger.

Per message, the entity list is sorted longest first (stable). An entity found exactly once
in the working text (overlapping occurrences count) where all its characters are still O
is tagged there and masked with spaces; any other entity is tagged in the header instead.
The header is the entities joined by ``$$``. The whole procedure is a fold over the entity
list (``aggregate``), so it runs per row inside the scan; characters are code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.annotation import SEPARATOR, block_lines, chars, header_tags, tag_typed_entities, typed
from tagloom.plans.entities import entity_rows
from tagloom.sources import sinks
from tagloom.sources.tables import read_table

MESSAGE_MARK = "#NER MSG#"
# Fields extracted from housing-fund messages, in table order.
FUND_FIELDS = (
    "name corporate_name funds_balance transaction_amount transaction_type adjusted_individual_base adjusted_deposit_ratio "
    "deposit_amount deposit_type withdraw_amount withdraw_type payable_amount paid_amount tax repayment_amount loan_balance "
    "repayment_date repayment_status release_date loan_amount loan_maturity overdue_amount overdue_time approval_status"
).split()


def tagged(rows: DataFrame) -> DataFrame:
    """Adds header and text characters and their tags to rows with ``text`` and ``entities``.

    ``entities`` is an array of ``struct(e, type)``; it is sorted longest first, equal lengths in
    their order.
    """
    numbered = F.transform("entities", lambda x, i: F.struct((-F.length(x["e"])).alias("k"), i.alias("i"), x.alias("x")))
    ordered = rows.withColumn("entities", F.transform(F.array_sort(numbered), lambda y: y["x"]))
    folded = ordered.withColumn("_t", tag_typed_entities(F.col("text"), F.col("entities")))
    return folded.select(
        *rows.columns,
        F.col("_t.hdr").alias("in_header"),
        chars(F.array_join(F.transform("entities", lambda x: x["e"]), SEPARATOR)).alias("header_chars"),
        header_tags(F.col("entities"), F.col("_t.hdr")).alias("header_tags"),
        chars(F.col("text")).alias("text_chars"),
        F.col("_t.tags").alias("text_tags"),
    )


def tagged_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per extracted message with header and text characters and their tags."""
    rows = entity_rows(spark, root).select(
        "row_key", F.col("msg").alias("text"), typed(F.array("entity"), F.col("entity_type")).alias("entities")
    )
    return tagged(rows.dropDuplicates(["row_key"]))


def bio_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per character: row_key, part (header or text), pos, ch, tag."""
    pair = lambda part: F.struct(
        F.lit(part).alias("part"), F.arrays_zip(F.col(f"{part}_chars").alias("ch"), F.col(f"{part}_tags").alias("tag")).alias("tags")
    )
    parts = tagged_messages(spark, root).select("row_key", F.inline(F.array(pair("header"), pair("text"))))
    each = parts.select("row_key", "part", F.posexplode("tags").alias("pos", "x"))
    return each.select("row_key", "part", F.col("pos").cast("int").alias("pos"), "x.ch", "x.tag")


def blocks(rows: DataFrame) -> Column:
    """``char<TAB>tag`` lines of the header, the message mark and the text."""
    mark, outside = (F.array(*map(F.lit, letters)) for letters in (MESSAGE_MARK, "O" * len(MESSAGE_MARK)))
    return F.concat(
        block_lines(rows["header_chars"], rows["header_tags"]), block_lines(mark, outside), block_lines(rows["text_chars"], rows["text_tags"])
    )


def written_corpus(corpus: DataFrame, path: str | None, name: str) -> DataFrame:
    """The corpus computed once, as a table, and its column ``block`` as a text file set with a blank line after each."""
    spark = corpus.sparkSession
    table = sinks.overwrite_table(corpus, f"{sinks.run_database(spark)}.corpus")
    path = path or f"{sinks.shared_dir(spark)}/{name}-{sinks.run_id()}"
    table.select(F.col("block").alias("value")).write.mode("errorifexists").text(path)
    return table


def bio_corpus(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """One block of ``char<TAB>tag`` lines per message: header, the message mark, text.

    Messages whose text holds a newline or tab are left out. The blocks are also written as one
    text file set, a blank line between blocks.
    """
    t = tagged_messages(spark, root).filter(~F.col("text").rlike("[\n\t]"))
    return written_corpus(t.select("row_key", blocks(t).alias("block")), path, "bio-corpus")


def fund_annotation_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The tagging corpus of housing-fund fields: each extracted field of an event is tagged in its message.

    A field's type is its column name. ``entities`` counts an event's fields and ``tagged``
    those found in its text; the others are tagged in the header. Events without a text or a field are left
    out, as are those where one of them holds a newline or tab.
    """
    fields = [F.when(F.col(c).rlike(r"(?U)\S"), F.struct(F.col(c).alias("e"), F.lit(c).alias("type"))) for c in FUND_FIELDS]
    events = read_table(spark, root, "fund_events").select("row_key", F.col("msg").alias("text"), F.array_compact(F.array(*fields)).alias("entities"))
    broken = F.col("text").rlike("[\n\t]") | F.exists("entities", lambda x: x["e"].rlike("[\n\t]"))
    t = tagged(events.filter(F.col("text").isNotNull() & (F.size("entities") > 0)).filter(~broken))
    tagged_count = F.size(F.filter("in_header", lambda h: ~h))
    corpus = t.select("row_key", F.size("entities").alias("entities"), tagged_count.alias("tagged"), blocks(t).alias("block"))
    return written_corpus(corpus, path, "fund-corpus")
