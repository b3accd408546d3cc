"""First-match classification with a sender gate and an allow-list.

The first active class rule (id order) whose sender test passes, whose four required
patterns match and whose veto does not, gives the behaviour and owner identity. A rule
whose sender is ``white_name_list`` needs an allow-list name inside the raw sender; that
flag is computed once per row and shared by every such rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.patterns import WORD_CHARS, all_found, java_quote, once, sender_gate
from tagloom.sources.rules import ClassRule, sender_mode


def allow_list_pattern(names: list[str]) -> str | None:
    """Java pattern: any name, ASCII case ignored, with no word character touching it."""
    names = sorted(set(n for n in names if n), key=lambda s: (-len(s), s))
    if not names:
        return None
    body = "|".join(java_quote(n) for n in names)
    return f"(?i)(?<![{WORD_CHARS}])(?:{body})(?![{WORD_CHARS}])"


def allow_list_hit(raw: Column, names: list[str]) -> Column:
    pattern = allow_list_pattern(names)
    if pattern is None:
        return F.lit(False)
    return F.coalesce(raw.rlike(pattern), F.lit(False))


def rule_passes(rule: ClassRule, text: Column, app: Column, raw: Column, listed: Column) -> Column:
    mode = sender_mode(rule.sender, exact_han=False)
    gate = listed if mode == "allow_list" else sender_gate(mode, rule.sender, app, raw)
    return gate & all_found(text, rule.required, rule.veto)


def class_winner(rules: list[ClassRule], allow_list: list[str], text: Column, app: Column, raw: Column) -> Column:
    """1-based position of the first passing class rule, NULL when none passes."""
    listed = allow_list_hit(raw, allow_list)
    chain = None
    for i, rule in enumerate(rules, 1):
        cond = rule_passes(rule, text, app, raw, listed)
        chain = F.when(cond, F.lit(i)) if chain is None else chain.when(cond, F.lit(i))
    return chain if chain is not None else F.lit(None).cast("int")


def classify_first(
    df: DataFrame,
    rules: list[ClassRule],
    allow_list: list[str],
    text: str = "msg",
    app: str = "app_name",
    raw: str = "suspected_app_name",
) -> DataFrame:
    """Rows with a winning rule, plus ``behavior_type``, ``owner_identity`` and ``rule_pos``."""
    t, a, r = F.col(text), F.col(app), F.col(raw)
    needs_list = any(sender_mode(x.sender, exact_han=False) == "allow_list" for x in rules)
    base = once(df, {"_listed": allow_list_hit(r, allow_list)}) if needs_list else df.withColumn(
        "_listed", F.lit(False)
    )
    listed = F.col("_listed")
    chain = None
    for i, rule in enumerate(rules, 1):
        cond = rule_passes(rule, t, a, r, listed)
        chain = F.when(cond, F.lit(i)) if chain is None else chain.when(cond, F.lit(i))
    if chain is None:
        chain = F.lit(None).cast("int")
    won = once(base, {"rule_pos": chain}).filter(F.col("rule_pos").isNotNull()).drop("_listed")
    w = F.col("rule_pos")
    return won.withColumn(
        "behavior_type", F.element_at(F.array(*[F.lit(x.behavior_type) for x in rules]), w)
    ).withColumn("owner_identity", F.element_at(F.array(*[F.lit(x.owner_identity) for x in rules]), w))
