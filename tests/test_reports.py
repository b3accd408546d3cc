"""Reach reports and slices against plain Python counts over the same messages."""

import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

import models
from tagloom.plans import behavior, entities, keywords, labeling, messages, registry

COLUMNS = ("row_key", "mobile_id", "msg", "app_name", "suspected_app_name", "event_time", "the_date", "file_no")


def message_rows(root):
    rows = [{c: models.none_if_nan(r[c]) for c in COLUMNS} for r in models.table(root, "messages")]
    return [r | {"mobile_id": None if r["mobile_id"] is None else int(r["mobile_id"])} for r in rows]


def counted(groups):
    """For (key, row) pairs: rows, distinct row keys and distinct people of each key."""
    found = defaultdict(lambda: (list(), set(), set()))
    for key, row in groups:
        rows, keys, people = found[key]
        rows.append(row)
        keys.add(row["row_key"])
        people.update({row["mobile_id"]} - {None})
    return {key: tuple(map(len, parts)) for key, parts in found.items()}


@pytest.fixture(params=["sf0.001", "odd"])
def any_root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_label_reach(spark, any_root):
    rules = models.table(any_root, "label_rules")
    labelled = [(label, row) for row in message_rows(any_root) for label in models.label_set(row["msg"], rules)]
    by_slot = counted(((label, models.time_slot(row["event_time"])), row) for label, row in labelled)
    got = labeling.label_reach_by_time_slot(spark, any_root).collect()
    assert {(r["label"], r["time_slot"]): (r["data_cnt"], r["mobile_id_cnt"]) for r in got} == {k: (n, people) for k, (n, _, people) in by_slot.items()}
    whole, estimates = counted(labelled), {r["label"]: r for r in labeling.approx_label_reach(spark, any_root).collect()}
    assert set(estimates) == set(whole)
    for label, (rows, _, people) in whole.items():
        assert estimates[label]["data_cnt"] == rows and abs(estimates[label]["people_est"] - people) <= max(5, 0.05 * people)


def test_label_cooccurrence(spark, small_root):
    rules = models.table(small_root, "label_rules")
    pairs = counted((pair, row) for row in message_rows(small_root) for pair in combinations(models.label_set(row["msg"], rules), 2))
    got = labeling.label_cooccurrence(spark, small_root).collect()
    assert {(r["label_a"], r["label_b"]): (r["messages"], r["mobile_id_cnt"]) for r in got} == {k: v[1:] for k, v in pairs.items()}


def test_behavior_reach(spark, small_root):
    rules, names = models.table(small_root, "class_rules"), models.allow_list(models.table(small_root, "keyword_lines"))
    found = ((models.behavior_of(r["msg"], r["app_name"], r["suspected_app_name"], rules, names), r) for r in message_rows(small_root))
    expected = counted(((rule["behavior_type"], rule["owner_identity"]), row) for rule, row in found if rule)
    got = behavior.behavior_reach(spark, small_root).collect()
    assert {(r["behavior_type"], r["owner_identity"]): (r["data_cnt"], r["messages"], r["mobile_id_cnt"]) for r in got} == expected


def test_entity_owner_profile(spark, small_root):
    rules, expected = models.table(small_root, "entity_rules"), defaultdict(lambda: (set(), set()))
    for row in message_rows(small_root):
        hit = models.entity_of(row["msg"], row["app_name"], row["suspected_app_name"], rules)
        if hit and hit[1]["is_owner"] == "是" and row["mobile_id"] is not None:
            days, keys = expected[row["mobile_id"], hit[1]["entity_type"], hit[0]]
            days.add(row["the_date"])
            keys.add(row["row_key"])
    got = entities.entity_owner_profile(spark, small_root).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (min(days), max(days), len(keys)) for k, (days, keys) in expected.items()}


def test_keyword_frequency(spark, small_root):
    entries = models.dictionary(models.table(small_root, "keyword_lines"))
    rows = {r["row_key"]: r for r in message_rows(small_root)}.values()
    expected = counted((canonical, row) for row in rows for *_, canonical in models.keyword_hits(row["msg"], entries))
    got = keywords.keyword_frequency(spark, small_root).collect()
    assert {r["canonical"]: (r["hits"], r["messages"], r["mobile_id_cnt"]) for r in got} == expected


def test_updated_dictionary(spark, small_root):
    lines = models.table(small_root, "keyword_lines")
    kept = models.dictionary([r for r in lines if r["line_no"] <= 20]) | models.dictionary([r for r in lines if r["line_no"] > 20])
    removed = models.dictionary([r for r in lines if r["line_no"] % 7 == 0])
    got = keywords.update_dictionary(spark, small_root).collect()
    assert {r["keyword"].lower(): r["canonical"] for r in got} == {k: v for k, v in kept.items() if k not in removed}


def test_cloned_slice_holds_the_partition(spark, any_root):
    rows = message_rows(any_root)
    day, batch = max((r["the_date"], r["file_no"]) for r in rows if r["the_date"] and r["file_no"])
    got = messages.clone_slice(spark, any_root, day, batch)
    expected = [r["row_key"] for r in rows if (r["the_date"], r["file_no"]) == (day, batch)]
    assert sorted((r["row_key"] for r in got.collect()), key=str) == sorted(expected, key=str)
    assert messages.clone_slice(spark, any_root, "1999-01-01", "01").count() == 0


def test_rule_residual(spark, small_root):
    scope, rules = "直聘|招聘|人才|(?i:lumo)", models.active(models.table(small_root, "entity_rules"))

    def fires(rule, row):
        """The rule's sender, trigger and veto, without its capture."""
        always = rule | {"extract_rule_content": r"(?s)^.", "entity_index": 0}
        return models.entity_of(row["msg"], row["app_name"], row["suspected_app_name"], [always]) is not None

    rows = [r for r in message_rows(small_root) if any(re.search(scope, r[c] or "") for c in ("app_name", "suspected_app_name"))]
    expected = {r["row_key"] for r in rows if not any(fires(rule, r) for rule in rules)}
    got = [r["row_key"] for r in entities.rule_residual(spark, small_root).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_activity_feeds(spark, any_root):
    as_of = "2021-12-31"

    def valid(day):
        try:
            return re.fullmatch(r"\d{4}-\d\d-\d\d", day or "") and date.fromisoformat(day) and day <= as_of
        except ValueError:
            return False

    def newest(rows, day, columns):
        rows = [{c: models.none_if_nan(v) for c, v in r.items()} for r in rows]
        rows = [tuple(r.get(c) for c in columns) + (r[day],) for r in rows if valid(r[day])]
        rows.sort(key=lambda r: [(v is None, v or "") for v in r[:-1]])
        return Counter(sorted(rows, key=lambda r: r[-1], reverse=True)[:100])

    changes = models.table(any_root, "registry_changes")
    change = ("entname", "altitem", "altbe", "altaf")
    expected = {
        "new_company": newest(models.table(any_root, "companies"), "esdate", ("shxydm", "entname")),
        "new_trader": newest(models.table(any_root, "traders"), "esdate", ("uniscid", "entname")),
        "company_change": newest([r | {"uniscid": None} for r in changes if r["source_log"] == "enterprise"], "altdate", ("uniscid", *change)),
        "trader_change": newest([r for r in changes if r["source_log"] == "individual"], "altdate", ("uniscid", *change)),
    }
    got = defaultdict(Counter)
    for r in registry.activity_feeds_job(spark, any_root).collect():
        assert r["dt"] == as_of
        got[r["feed"]][(r["entity_id"], r["entname"], *((r["altitem"], r["altbe"], r["altaf"]) if "change" in r["feed"] else ()), r["event_date"])] += 1
    assert got == {feed: rows for feed, rows in expected.items() if rows}
