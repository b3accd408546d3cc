"""Chat conversations as training text that can be read back exactly.

A turn is rendered as ``### role: text</turn>`` and a line feed. After rendering, a deterministic
parser reads the turns back and they are compared with the source. If a text holds something
that the parser takes for markup, the texts it misread are escaped and the conversation is
rendered again; if that still differs, all texts are escaped, which always reads back.

Escapes are ``\\b`` for a backslash, ``\\l`` for ``<``, ``\\h`` for ``#`` and ``\\c`` for ``:``.
The loss mask lists the places of the assistant's texts in the formatted string.

Only DataFrame functions run here. Turns are ordered by number, then role and text; rows that
repeat a turn are all kept. A null turn number comes first, and a null role or text counts as
empty. Other columns are ignored. One conversation becomes one string, so it has to fit in a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "</turn>\n"
#: Backslash first when escaping, last when reading back.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("#", "\\h"), (":", "\\c"))
ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), ESCAPES, text)


def unescaped(text: Column) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[1]), F.lit(pair[0])), reversed(ESCAPES), text)


def rendered(turns: Column) -> Column:
    """The formatted string of turns (role, text) that are already escaped where needed."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit(AFTER_ROLE), t["text"], F.lit(CLOSE))), "")


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of a formatted string, as they stand there.

    Every end mark ends a turn, and a turn begins at the last opening mark before its end.
    """
    pieces = F.filter(F.split(formatted, "</turn>\n?"), lambda piece: piece != "")
    turns = F.transform(pieces, lambda piece: F.substring_index(piece, OPEN, -1))
    role = lambda turn: F.substring_index(turn, AFTER_ROLE, 1)
    text = lambda turn: F.substring(turn, F.length(role(turn)) + len(AFTER_ROLE) + 1, F.lit(2**31 - 1))
    return F.transform(turns, lambda turn: F.struct(role(turn).alias("role"), text(turn).alias("text")))


def source_turns(turns: Column) -> Column:
    """Turns as they were before escaping."""
    return F.transform(turns, lambda t: F.struct(unescaped(t["role"]).alias("role"), unescaped(t["text"]).alias("text")))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Per conversation: ``formatted`` and ``loss_mask``, the start and length of each assistant text in it."""
    plain = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = conversations.select("conv_id", "turn", plain("role"), plain("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    turns = turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))

    both = lambda t: F.struct(escaped(t["role"]).alias("role"), escaped(t["text"]).alias("text"))
    alone = lambda t: source_turns(parsed(rendered(F.array(t))))
    some = F.transform("turns", lambda t: F.when(alone(t) == F.array(t), t).otherwise(both(t)))
    tries = [F.col("turns"), some, F.transform("turns", both)]
    same = lambda column: source_turns(parsed(rendered(column))) == F.col("turns")
    chosen = F.when(same(tries[0]), tries[0]).when(same(tries[1]), tries[1]).otherwise(tries[2])
    formatted = turns.select("conv_id", rendered(chosen).alias("formatted"))
    return formatted.select("conv_id", "formatted", loss_mask(F.col("formatted")).alias("loss_mask"))


def loss_mask(formatted: Column) -> Column:
    """(start, length) of each assistant text, in code points from 0."""
    nothing = F.expr("struct(0 as at, cast(array() as array<struct<start: int, length: int>>) as spans)")

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + len(OPEN) + F.length(turn["role"]) + len(AFTER_ROLE)
        span = F.array(F.struct(start.alias("start"), F.length(turn["text"]).alias("length")))
        spans = F.when(turn["role"] == ASSISTANT, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + F.length(turn["text"]) + len(CLOSE)).alias("at"), spans.alias("spans"))

    return F.aggregate(parsed(formatted), nothing, step, lambda state: state["spans"])


def read_back(chats: DataFrame) -> DataFrame:
    """What formatted conversations say: turns with their digest, and the text under the loss mask with its own."""
    turns = source_turns(parsed(F.col("formatted")))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.transform("loss_mask", lambda s: unescaped(F.substring("formatted", s["start"] + 1, s["length"])))
    loss = F.array_join(masked, "")
    return chats.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
