"""Character-level B/I/O tagging of entities in text, as a fold over the entity list.

An entity found exactly once in the working text (overlapping occurrences count) where all
its characters are still O is tagged there and masked with spaces; any other entity is
tagged in the header instead. Characters are code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "$$"


def chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def typed(entities: Column, entity_type: Column) -> Column:
    """Entities that share one type as ``struct(e, type)``."""
    return F.transform(entities, lambda e: F.struct(e.alias("e"), entity_type.alias("type")))


def tag_typed_entities(text: Column, entities: Column) -> Column:
    """struct(text_tags array<string>, in_header array<boolean>) for sorted ``struct(e, type)`` entities.

    The fold keeps the masked text and the tagged spans; characters get their tags once, at the end.
    """
    spans = F.array().cast("array<struct<at:int,size:int,type:string>>")
    init = F.struct(text.alias("w"), spans.alias("spans"), F.array().cast("array<boolean>").alias("hdr"))

    def step(acc, x):
        e, size = x["e"], F.length(x["e"])
        at = F.position(e, acc["w"])
        once = (size > 0) & (at > 0) & (F.position(e, acc["w"], at + 1) == 0)
        free = ~F.exists(acc["spans"], lambda s: (s["at"] < at + size) & (at < s["at"] + s["size"]))
        ok = F.coalesce(once & free, F.lit(False))
        span = F.struct(at.cast("int").alias("at"), size.cast("int").alias("size"), x["type"].alias("type"))
        return F.struct(
            F.when(ok, F.overlay(acc["w"], F.repeat(F.lit(" "), size), F.greatest(at, F.lit(1)))).otherwise(acc["w"]).alias("w"),
            F.when(ok, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"),
            F.array_append(acc["hdr"], ~ok).alias("hdr"),
        )

    def tag(i: Column, spans: Column) -> Column:
        own = F.get(F.filter(spans, lambda s: (s["at"] <= i + 1) & (i + 1 < s["at"] + s["size"])), F.lit(0))
        return F.when(own.isNull(), "O").when(own["at"] == i + 1, F.concat(F.lit("B-"), own["type"])).otherwise(F.concat(F.lit("I-"), own["type"]))

    return F.aggregate(
        entities, init, step,
        lambda acc: F.struct(F.transform(chars(text), lambda c, i: tag(i, acc["spans"])).alias("tags"), acc["hdr"].alias("hdr")),
    )


def tag_entities(text: Column, entities: Column, entity_type: Column) -> Column:
    """``tag_typed_entities`` for entities of one type."""
    return tag_typed_entities(text, typed(entities, entity_type))


def header_tags(entities: Column, in_header: Column) -> Column:
    """Tags of the header characters: B/I for header-tagged ``struct(e, type)`` entities, O elsewhere."""
    per_entity = F.zip_with(
        entities,
        in_header,
        lambda x, h: F.transform(
            chars(x["e"]),
            lambda c, i: F.when(~h, F.lit("O"))
            .when(i == 0, F.concat(F.lit("B-"), x["type"]))
            .otherwise(F.concat(F.lit("I-"), x["type"])),
        ),
    )
    sep = F.array(*[F.lit("O") for _ in SEPARATOR])
    return F.aggregate(
        per_entity,
        F.array().cast("array<string>"),
        lambda acc, tags: F.when(F.size(acc) == 0, tags).otherwise(F.concat(acc, sep, tags)),
    )


def block_lines(ch: Column, tag: Column) -> Column:
    """``char<TAB>tag`` lines, each ended by a newline."""
    return F.array_join(F.zip_with(ch, tag, lambda c, t: F.concat(c, F.lit("\t"), t, F.lit("\n"))), "")
