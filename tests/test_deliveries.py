"""Jobs that combine rule packs, reports or folders, compared with row-by-row models."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import models
from tagloom.plans import deliveries, funds, keywords


def records(root, name):
    return [{k: models.none_if_nan(v) for k, v in row.items()} for row in models.table(root, name)]


@pytest.fixture(params=["small_root", "odd_root"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_customer_batch_holds_every_pack_and_replaces_only_its_batch(spark, tables):
    target = f"{deliveries.sinks.run_database(spark)}.customers"
    deliveries.customer_batch_job(spark, tables, "02", target)
    other = spark.table(target).count()
    deliveries.customer_batch_job(spark, tables, "01", target)
    got = deliveries.customer_batch_job(spark, tables, "01", target).collect()
    assert spark.table(target).count() == other + len(got)

    rules, names = records(tables, "label_rules"), models.allow_list(records(tables, "keyword_lines"))
    classes, entities = records(tables, "class_rules"), records(tables, "entity_rules")
    expected = Counter()
    for m in records(tables, "messages"):
        if m["file_no"] != "01":
            continue
        text = m["msg"], m["app_name"], m["suspected_app_name"]
        expected["label", m["row_key"]] += bool(models.label_set(m["msg"], rules))
        expected["entity", m["row_key"]] += bool(models.entity_of(*text, entities))
        expected["behavior", m["row_key"]] += bool(models.behavior_of(*text, classes, names))
    assert Counter((r["pack"], r["row_key"]) for r in got) == +expected


def test_late_merge_counts_new_messages_once(spark, tables):
    target = f"{deliveries.sinks.run_database(spark)}.history"
    got = {(r["the_date"], r["file_no"]): tuple(r)[2:] for r in deliveries.late_merge_job(spark, tables, target).collect()}

    rules = records(tables, "label_rules")
    known, before = set(), defaultdict(set)
    for m in records(tables, "messages"):
        known.add(m["row_key"])
        if models.label_set(m["msg"], rules):
            before[m["the_date"], m["file_no"]].add(m["row_key"])
    late, new, gained = Counter(), defaultdict(set), defaultdict(set)
    for m in records(tables, "messages_late"):
        place = m["the_date"], m["file_no"]
        late[place] += 1
        if m["row_key"] not in known:
            new[place].add(m["row_key"])
            if models.label_set(m["msg"], rules):
                gained[place].add(m["row_key"])
    assert got == {p: (n, len(new[p]), len(before[p]), len(before[p]) + len(gained[p])) for p, n in late.items()}

    merged = spark.table(target).count()
    assert merged == len(known) + sum(map(len, new.values()))
    again = deliveries.late_merge_job(spark, tables, target).agg(F.sum("new_messages")).first()[0]
    assert again == 0 and spark.table(target).count() == merged


def test_fund_reports_hold_each_report_in_printing_order(spark, small_root):
    rows = funds.fund_reports_job(spark, small_root).collect()
    for name in ("reach_total", "reach_by_party", "reach_by_city_action", "reach_unknown_region", "reach_by_resolution", "reach_of_segment"):
        single = getattr(funds, name)(spark, small_root)
        mine = [r for r in rows if r["report"] == name]
        assert [r["position"] for r in mine] == list(range(1, len(mine) + 1))
        assert Counter(tuple(r[c] for c in single.columns) for r in mine) == Counter(map(tuple, single.collect())), name
    party = [r["data_cnt"] for r in rows if r["report"] == "reach_by_party"]
    assert party == sorted(party, reverse=True)
    places = [(r["province"], r["city"], -r["data_cnt"]) for r in rows if r["report"] == "reach_by_city_action"]
    assert places == sorted(places)


def test_fuzzy_rewrite_without_edits_is_the_exact_rewrite(spark, tables):
    exact = {tuple(r) for r in keywords.replace_keywords(spark, tables).collect()}
    assert {tuple(r) for r in keywords.fuzzy_replace_keywords(spark, tables, max_cost=0).collect()} == exact
