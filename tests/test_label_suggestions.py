"""Suggested labels: with a rule hidden, the other rules' models find that rule's messages."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tagloom.operators.labels import label_multi
from tagloom.plans import models as learned
from tagloom.plans.labeling import label_pack
from tagloom.sources import sinks
from tagloom.sources.tables import scan_all


@pytest.mark.parametrize(("hidden", "label"), [("L0101", "home_isolation"), ("L0201", "traffic_violation")])
def test_hidden_rule_is_found(spark, root, hidden, label):
    messages, whole = scan_all(spark, root), label_pack(spark, root)
    pack = replace(whole, level1=[rule for rule in whole.level1 if rule.rule_id != hidden])
    tagged = label_multi(label_multi(messages, whole, out="all"), pack, out="left")
    lost = {r["row_key"] for r in tagged.filter(F.array_contains("all", label) & (F.size("left") == 0)).collect()}
    database = sinks.run_database(spark)
    rows = learned.suggest_labels(messages, pack, database=database).collect()
    suggested = {(r["row_key"], r["suggested_label"]) for r in rows}
    assert len(suggested) == len(rows)
    assert len(lost) > 50 and sum((key, label) in suggested for key in lost) > 0.9 * len(lost)
    assert len({key for key, _ in suggested} - lost) < 0.25 * messages.count()
    quality = {r["label"]: r for r in spark.table(f"{database}.message_label_quality").collect()}
    assert quality[label]["held_out"] > 10 and quality[label]["recall"] > 0.95


def test_only_unlabelled_messages_get_suggestions(spark, odd_root):
    labelled = label_multi(scan_all(spark, odd_root), label_pack(spark, odd_root)).filter(F.size("labels") > 0)
    suggested = learned.message_label_model(spark, odd_root)
    assert suggested.columns == ["row_key", "suggested_label", "evidence"]
    assert suggested.join(labelled, "row_key", "left_semi").count() == 0


def test_weights_of_pieces(spark):
    """Made-up counts: 10 messages, 4 of them with label a."""
    counts = [("", None, 10), ("", "a", 4), ("xy", None, 4), ("xy", "a", 4), ("zz", None, 9), ("zz", "a", 4)]
    rows = learned.telling_pieces(spark.createDataFrame(counts, "piece string, label string, n long"), 5.0).collect()
    assert [(r["label"], r["piece"]) for r in rows] == [("a", "xy")]
    assert rows[0]["weight"] == pytest.approx(2.5336968)


def test_pieces_are_added_up_without_sorting_them(spark, capsys):
    """Made-up messages and weights."""
    rows = [("k1", ["a"], False, list("xyxyz")), ("k2", [], True, list("yz"))]
    messages = spark.createDataFrame(rows, "row_key string, labels array<string>, held_out boolean, chars array<string>")
    model = spark.createDataFrame([("a", "xy", 1.0), ("a", "yz", 2.0), ("b", "yz", 4.0)], "label string, piece string, weight double")
    weights = learned.label_weights(messages, model)
    assert {(r["row_key"], r["label"], r["weight"]) for r in weights.collect()} == {("k1", "a", 3.0), ("k1", "b", 4.0), ("k2", "a", 2.0), ("k2", "b", 4.0)}
    weights.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
