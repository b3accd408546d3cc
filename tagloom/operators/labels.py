"""Multi-label tagging: every matching rule contributes its labels.

Level-1 rules fire on their own patterns. Level-2 rules are then taken in id order; one
fires when its patterns pass and its parent's whole label cell has already been collected,
by any rule carrying that cell. Cells split on commas; the result is the sorted set of
distinct labels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.patterns import all_found, once
from tagloom.sources.rules import LabelPack


def _empty() -> Column:
    return F.array().cast("array<string>")


def _label_array(cell: str) -> Column:
    return F.array(*[F.lit(x) for x in cell.split(",")])


def rule_flags(pack: LabelPack, text: Column) -> list[tuple[object, Column]]:
    """(rule, fired) for every rule of the pack, level-2 gates resolved in id order."""
    by_id = {r.rule_id: r for r in pack.rules}
    fired: list[tuple[object, Column]] = []
    for rule in pack.level1:
        fired.append((rule, all_found(text, rule.required, rule.veto)))
    for rule in pack.level2:
        parent_cell = by_id[rule.parent].cell
        holders = [f for r, f in fired if r.cell == parent_cell]
        gate = reduce(lambda a, b: a | b, holders) if holders else F.lit(False)
        fired.append((rule, all_found(text, rule.required, rule.veto) & gate))
    return fired


def label_set(pack: LabelPack, text: Column) -> Column:
    """Sorted distinct labels of all firing rules (an empty array when none fires)."""
    parts = [F.when(f, _label_array(r.cell)).otherwise(_empty()) for r, f in rule_flags(pack, text)]
    if not parts:
        return _empty()
    return F.array_sort(F.array_distinct(F.flatten(F.array(*parts))))


def label_multi(df: DataFrame, pack: LabelPack, text: str = "msg", out: str = "labels") -> DataFrame:
    """Adds the label array of each row, computed once per row."""
    return once(df, {out: label_set(pack, F.col(text))})


def with_rule_hit(df: DataFrame, labels: str = "labels", out: str = "rule_hit") -> DataFrame:
    return df.withColumn(out, F.array_join(F.col(labels), ","))


def labelled(df: DataFrame, pack: LabelPack, text: str = "msg") -> DataFrame:
    """Rows with at least one label, with ``labels`` (array) and ``rule_hit`` (text)."""
    tagged = label_multi(df, pack, text)
    return with_rule_hit(tagged.filter(F.size("labels") > 0))
