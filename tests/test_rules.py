"""Rule jobs against the independent Python models, over every message of a table set."""

from collections import Counter

import pytest

import models as M
from tagloom.plans import behavior, entities, keywords, labeling


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def messages(root):
    return M.table(root, "messages")


def test_labels_match_model(spark, root, messages):
    rules = M.table(root, "label_rules")
    expected = Counter()
    for m in messages:
        labels = M.label_set(M.none_if_nan(m["msg"]), rules)
        if labels:
            expected[(m["row_key"], ",".join(labels), M.time_slot(M.none_if_nan(m["event_time"])))] += 1
    got = Counter(
        (r["row_key"], r["rule_hit"], r["time_slot"])
        for r in labeling.label_rows(spark, root).select("row_key", "rule_hit", "time_slot").collect()
    )
    assert got == expected


def test_entities_match_model(spark, root, messages):
    rules = M.table(root, "entity_rules")
    expected = Counter()
    for m in messages:
        hit = M.entity_of(M.none_if_nan(m["msg"]), M.none_if_nan(m["app_name"]), M.none_if_nan(m["suspected_app_name"]), rules)
        if hit:
            value, rule = hit
            expected[(m["row_key"], value, rule["entity_type"], rule["is_owner"], rule["scene_classification"])] += 1
    got = Counter(
        (r["row_key"], r["entity"], r["entity_type"], r["is_owner"], r["scene"])
        for r in entities.entity_rows(spark, root).collect()
    )
    assert got == expected


def test_behaviors_match_model(spark, root, messages):
    rules = M.table(root, "class_rules")
    names = M.allow_list(M.table(root, "keyword_lines"))
    expected = Counter()
    for m in messages:
        rule = M.behavior_of(M.none_if_nan(m["msg"]), M.none_if_nan(m["app_name"]), M.none_if_nan(m["suspected_app_name"]), rules, names)
        if rule:
            expected[(m["row_key"], rule["behavior_type"], rule["owner_identity"])] += 1
    got = Counter(
        (r["row_key"], r["behavior_type"], r["owner_identity"]) for r in behavior.behavior_rows(spark, root).collect()
    )
    assert got == expected


def test_keyword_spans_match_model(spark, root, messages):
    entries = M.dictionary(M.table(root, "keyword_lines"))
    expected = set()
    seen = set()
    for m in messages:
        if m["row_key"] in seen:
            continue
        seen.add(m["row_key"])
        for s, e, matched, canon in M.keyword_hits(M.none_if_nan(m["msg"]), entries):
            expected.add((m["row_key"], s, e, matched, canon))
    got = {(r["row_key"], r["start_pos"], r["end_pos"], r["matched"], r["canonical"]) for r in keywords.keyword_spans(spark, root).collect()}
    assert got == expected


def test_replace_keywords_matches_model(spark, root, messages):
    entries = M.dictionary(M.table(root, "keyword_lines"))
    expected = {}
    for m in messages:
        msg = M.none_if_nan(m["msg"])
        if msg is None:
            continue
        out, last = [], 0
        for s, e, _, canon in M.keyword_hits(msg, entries):
            out.append(msg[last:s] + canon)
            last = e
        expected[m["row_key"]] = "".join(out) + msg[last:]
    got = {r["row_key"]: r["replaced"] for r in keywords.replace_keywords(spark, root).collect()}
    assert got == expected


def test_rule_coverage_laws(spark, root):
    for r in entities.rule_coverage(spark, root).collect():
        assert r["extracted"] <= r["won"] <= r["triggered"] - r["vetoed"] <= r["gated"]


def test_batch_reconciliation_agrees_with_jobs(spark, root):
    from tagloom.plans import messages

    rec = messages.batch_reconciliation(spark, root).collect()
    assert sum(r["labelled_rows"] for r in rec) == labeling.label_rows(spark, root).count()
    assert sum(r["entity_rows"] for r in rec) == entities.entity_rows(spark, root).count()
    for r in rec:
        assert r["labelled_rows"] + r["unlabelled_rows"] == r["input_rows"]
        assert r["distinct_keys"] <= r["input_rows"]


def test_sender_rule_profile_agrees_with_jobs(spark, root, messages):


    prof = {r["app_name"]: r for r in behavior.sender_rule_profile(spark, root).collect()}
    ent = entities.entity_rows(spark, root).select("app_name", "row_key").distinct().groupBy("app_name").count().collect()
    for r in ent:
        assert prof[r["app_name"]]["with_entity"] == r["count"]
    beh = behavior.behavior_rows(spark, root).select("app_name", "row_key").distinct().groupBy("app_name").count().collect()
    for r in beh:
        assert prof[r["app_name"]]["with_behavior"] == r["count"]
    lab = labeling.label_rows(spark, root).select("row_key").distinct().count()
    assert sum(r["labelled"] for r in prof.values()) == lab
    assert sum(r["messages"] for r in prof.values()) == len({m["row_key"] for m in messages})
    assert all(max(r["labelled"], r["with_entity"], r["with_behavior"]) <= r["messages"] for r in prof.values())



def test_joined_hits_equal_compiled_hits(spark, root):
    from pyspark.sql import functions as F

    from tagloom.operators import keywords as K

    d = keywords.dictionary(spark, root)
    msgs = keywords._messages(spark, root, ["row_key", "msg"])
    compiled = K.CompiledDictionary(d)
    regex_path = {
        r["row_key"]: [tuple(h) for h in r["hits"]]
        for r in msgs.select("row_key", compiled.hits(F.col("msg")).alias("hits")).filter(F.size("hits") > 0).collect()
    }
    join_path = {r["row_key"]: [tuple(h) for h in r["hits"]] for r in K.joined_hits(msgs, "msg", d).collect()}
    assert join_path == regex_path
