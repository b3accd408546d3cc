"""What rules add and cost, against the row-by-row models with one rule taken out at a time."""

import re

import pytest

import models
from pyspark.sql import functions as F
from tagloom.operators.patterns import found, may_match, needed_text
from tagloom.plans import masters


def results(row, label_rules, entity_rules, class_rules, names):
    """What each pack gives for a message."""
    msg, app, raw = (models.none_if_nan(row[c]) for c in ("msg", "app_name", "suspected_app_name"))
    names = [name for name in names if name.lower() in (raw or "").lower()]
    entity = models.entity_of(msg, app, raw, entity_rules)
    behavior = models.behavior_of(msg, app, raw, class_rules, names)
    return {
        "label": ",".join(models.label_set(msg, label_rules)) or None,
        "entity": entity and (entity[0], *(entity[1][c] for c in ("entity_type", "is_owner", "scene_classification"))),
        "behavior": behavior and (behavior["behavior_type"], behavior["owner_identity"]),
    }


def without(rules, rule):
    """The pack without a rule and the level-2 rules below it."""
    return [r for r in rules if r["id"] != rule["id"] and (r.get("rule_level") != 2 or r["upper_id"] != rule["rule_id"])]


def test_needed_text_stands_in_every_match():
    needed = {
        "ab*cd": "cd", "a+b": "a", "a{2}b": "b", "x(a|b)yz?": "x", "(?<!no )fee": "fee", "(?P<n>a)bcd": "bcd", r"fine\d+ due now": " due now", "[ab]{0,3}cde": "cde",
        "(?i)ab": "", "(?i:ab)": "", "ab|c": "", r"\x41b": "", "[a[b]]": "", ".": "", "": "",
    }
    assert {pattern: needed_text(pattern) for pattern in needed} == needed


def test_quick_search_never_rules_out_a_match(spark, odd_root):
    rules = [*models.table(odd_root, "entity_rules"), *models.table(odd_root, "label_rules")]
    patterns = sorted({r["level_1_forward_rule_content"] for r in rules} | {"|x", "a?", "ID:\\s?"})
    texts = spark.read.parquet(f"{odd_root}/messages.parquet").select("msg").union(spark.createDataFrame([(None,), ("",), ("\n",)], "msg string"))
    msg = F.col("msg")
    wrong, passed = texts.agg(*[F.count_if(test) for test in (
        F.array_contains(F.array(*[found(msg, p) & ~may_match(msg, [p]) for p in patterns]), True),
        F.array_contains(F.array(*[may_match(msg, [p]) for p in patterns if needed_text(p)]), False),
    )]).first()
    assert wrong == 0 and passed > 0


def test_settled_values_are_the_most_frequent_ones(spark):
    rows = spark.createDataFrame([("a", "x", None), ("a", "y", None), ("a", "y", "p"), ("b", "x", "q"), ("b", "w", "q"), ("c", None, None)], "id string, u string, v string")
    got = {r["id"]: tuple(r)[1:] for r in masters.settle(rows, ["id"], ["u", "v"]).collect()}
    assert got == {"a": ("y", "p", 3, 1), "b": ("w", "q", 2, 1), "c": (None, None, 1, 0)}
