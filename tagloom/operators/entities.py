"""First-match entity extraction.

The first active rule (in id order) whose sender gate, trigger and veto pass is the winner.
Its capture pattern's group ``entity_index`` is the entity; an empty or missing capture
drops the row without trying later rules. The winner is found with one ordered CASE chain
of native predicates (cheap sender test first, so AND short-circuits), and the entity and
its attributes are read from that one winner, so each rule is evaluated at most once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.regex import to_java
from tagloom.operators.patterns import found, once, sender_gate
from tagloom.sources.rules import EntityRule


def gate(rule: EntityRule, app: Column, raw: Column) -> Column:
    return sender_gate(rule.sender_mode, rule.sender, app, raw)


def fires(rule: EntityRule, text: Column, app: Column, raw: Column) -> Column:
    """Sender gate passes, trigger matches and veto does not."""
    cond = gate(rule, app, raw) & found(text, rule.trigger)
    if rule.veto is not None:
        cond = cond & ~found(text, rule.veto)
    return cond


def winner_index(rules: list[EntityRule], text: Column, app: Column, raw: Column) -> Column:
    """1-based position of the first firing rule, NULL when none fires."""
    chain = None
    for i, rule in enumerate(rules, 1):
        cond = fires(rule, text, app, raw)
        chain = F.when(cond, F.lit(i)) if chain is None else chain.when(cond, F.lit(i))
    return chain if chain is not None else F.lit(None).cast("int")


def captured(rules: list[EntityRule], winner: Column, text: Column) -> Column:
    """Group ``entity_index`` of the winner's capture pattern ('' when it does not match)."""
    chain = None
    for i, rule in enumerate(rules, 1):
        value = F.regexp_extract(text, to_java(rule.capture), rule.group)
        chain = F.when(winner == i, value) if chain is None else chain.when(winner == i, value)
    return chain if chain is not None else F.lit(None).cast("string")


def with_entity_flag(
    df: DataFrame,
    rules: list[EntityRule],
    out: str = "_entity",
    text: str = "msg",
    app: str = "app_name",
    raw: str = "suspected_app_name",
) -> DataFrame:
    """Adds ``out``: the winning rule captures a non-empty entity (the row would be kept).

    The winner is computed once per row before the capture reads it.
    """
    if not rules:
        return df.withColumn(out, F.lit(False))
    t, a, r = F.col(text), F.col(app), F.col(raw)
    staged = once(df, {"_winner": winner_index(rules, t, a, r)})
    flag = F.coalesce(F.length(captured(rules, F.col("_winner"), t)) > 0, F.lit(False))
    return staged.withColumn(out, flag).drop("_winner")


def _attribute(rules: list[EntityRule], winner: Column, name: str) -> Column:
    return F.element_at(F.array(*[F.lit(getattr(r, name)) for r in rules]), winner)


def extract_entity(
    df: DataFrame,
    rules: list[EntityRule],
    text: str = "msg",
    app: str = "app_name",
    raw: str = "suspected_app_name",
) -> DataFrame:
    """Rows with an extracted entity, plus ``entity``, ``entity_type``, ``is_owner``, ``scene``
    and the winning rule's ``rule_pos`` (1-based)."""
    if not rules:
        empty = df.limit(0)
        return empty.select(
            "*",
            *[F.lit(None).cast("string").alias(c) for c in ("entity", "entity_type", "is_owner", "scene")],
            F.lit(None).cast("int").alias("rule_pos"),
        )
    t, a, r = F.col(text), F.col(app), F.col(raw)
    with_winner = once(df, {"rule_pos": winner_index(rules, t, a, r)})
    hit = with_winner.filter(F.col("rule_pos").isNotNull())
    w = F.col("rule_pos")
    out = once(hit, {"entity": captured(rules, w, t)}).filter(F.length("entity") > 0)
    return (
        out.withColumn("entity_type", _attribute(rules, w, "entity_type"))
        .withColumn("is_owner", _attribute(rules, w, "is_owner"))
        .withColumn("scene", _attribute(rules, w, "scene"))
    )


def rule_coverage(
    df: DataFrame,
    rules: list[EntityRule],
    text: str = "msg",
    app: str = "app_name",
    raw: str = "suspected_app_name",
) -> DataFrame:
    """Per rule: rows gated, triggered, vetoed, won and extracted, in one scan.

    Each row gets a string with one digit per rule: 0 not gated, 1 gated, 2 triggered but vetoed, 3
    passing. So every pattern runs once a row at most. Rows are counted by that string first, since
    few differ, and only the distinct ones are taken apart by rule.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], "id int, rule_id string, gated long, triggered long, vetoed long, won long, extracted long")
    t, a, r = F.col(text), F.col(app), F.col(raw)

    def outcome(rule: EntityRule) -> Column:
        vetoed = found(t, rule.veto) if rule.veto is not None else F.lit(False)
        return F.when(~gate(rule, a, r), "0").when(~found(t, rule.trigger), "1").when(vetoed, "2").otherwise("3")

    seen = once(df, {"_outcomes": F.concat(*map(outcome, rules))})
    seen = seen.withColumn("_won", F.nullif(F.instr("_outcomes", "3"), F.lit(0)))
    extracted = F.coalesce(F.length(captured(rules, F.col("_won"), t)) > 0, F.lit(False))
    kinds = seen.groupBy("_outcomes", "_won", extracted.alias("_extracted")).agg(F.count(F.lit(1)).alias("n"))
    each = kinds.select("_won", "_extracted", "n", F.posexplode(F.split("_outcomes", "")).alias("pos", "digit"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    won = F.col("_won") == F.col("pos") + 1
    counts = each.groupBy("pos").agg(
        total(F.col("digit") >= "1").alias("gated"), total(F.col("digit") >= "2").alias("triggered"), total(F.col("digit") == "2").alias("vetoed"),
        total(won).alias("won"), total(won & F.col("_extracted")).alias("extracted"),
    )
    names = df.sparkSession.createDataFrame([(i, rule.id, rule.rule_id) for i, rule in enumerate(rules)], "pos int, id int, rule_id string")
    return names.join(counts, "pos", "left").drop("pos").fillna(0)


def rule_residual(
    df: DataFrame,
    rules: list[EntityRule],
    text: str = "msg",
    app: str = "app_name",
    raw: str = "suspected_app_name",
) -> DataFrame:
    """Rows on which no rule fires (the input for writing the next rules)."""
    if not rules:
        return df
    t, a, r = F.col(text), F.col(app), F.col(raw)
    return df.filter(winner_index(rules, t, a, r).isNull())
