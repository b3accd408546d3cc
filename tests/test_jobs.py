"""Jobs end to end on the smallest table set: writes, reruns, streams against batch, laws."""

from collections import Counter
import datetime as dt

import pytest
from pyspark.sql import functions as F

import models as M
from tagloom.plans import annotation, entities, identity, labeling, messages
from tagloom.sources import sinks
from tagloom.streaming import jobs as streams


def multiset(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_labeling_job_replaces_only_its_scope(spark, small_root):
    target = f"{sinks.run_database(spark)}.labels"
    day = "2021-06-01"
    full = labeling.labeling_job(spark, small_root, day, ".", target)
    before = multiset(spark.table(target), labeling.LABEL_COLUMNS)
    labeling.labeling_job(spark, small_root, day, "0[12]", target)
    assert multiset(spark.table(target), labeling.LABEL_COLUMNS) == before
    other = labeling.labeling_job(spark, small_root, "2021-06-02", ".", target)
    table = spark.table(target)
    assert table.filter(F.col("the_date") == day).count() == full.count()
    assert table.filter(F.col("the_date") == "2021-06-02").count() == other.count()


def test_labeling_job_matches_model(spark, small_root):
    rules = M.table(small_root, "label_rules")
    day = "2021-06-01"
    expected = Counter()
    for m in M.table(small_root, "messages"):
        if m["the_date"] == day:
            labels = M.label_set(M.none_if_nan(m["msg"]), rules)
            if labels:
                expected[(",".join(labels), m["file_no"])] += 1
    got = multiset(labeling.labeling_job(spark, small_root, day, "."), ["rule_hit", "file_no"])
    assert got == expected


def test_backfill_equals_daily_runs(spark, small_root):
    back = multiset(labeling.backfill_labels(spark, small_root, "2021-03-01", "2021-03-04"), labeling.LABEL_COLUMNS)
    daily = Counter()
    for d in ("2021-03-01", "2021-03-02", "2021-03-03"):
        daily += multiset(labeling.labeling_job(spark, small_root, d, "."), labeling.LABEL_COLUMNS)
    assert back == daily


def test_stream_labeling_equals_batch_and_restart_adds_nothing(spark, small_root):
    db = sinks.run_database(spark)
    target = f"{db}.stream_labels"
    checkpoint = f"{sinks.shared_dir(spark)}/test-stream-{sinks.run_id()}"
    first = multiset(streams.stream_labeling(spark, small_root, target, checkpoint), labeling.LABEL_COLUMNS)
    batch = multiset(labeling.label_rows(spark, small_root), labeling.LABEL_COLUMNS)
    assert first == batch
    again = multiset(streams.stream_labeling(spark, small_root, target, checkpoint), labeling.LABEL_COLUMNS)
    assert again == first


def test_stream_label_reach_equals_daily_trend(spark, small_root):
    got = multiset(streams.stream_label_reach(spark, small_root), ["the_date", "label", "data_cnt", "mobile_id_cnt"])
    want = multiset(labeling.label_daily_trend(spark, small_root), ["the_date", "label", "data_cnt", "mobile_id_cnt"])
    assert got == want


def test_identity_components_match_union_find(spark, small_root):
    got = {r["mobile_id"]: (r["component_id"], r["size"], r["handles"]) for r in identity.handle_identity_components(spark, small_root).collect()}
    edges = [(r["mobile_id"], (r["entity_type"], r["entity"])) for r in identity.owned_edges(spark, small_root).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for m, h in edges:
        a, b = find(("m", m)), find(("h", h))
        if a != b:
            parent[a] = b
    members, handles = {}, {}
    for m, h in edges:
        root_ = find(("m", m))
        members.setdefault(root_, set()).add(m)
        handles.setdefault(root_, set()).add(h)
    want = {}
    for root_, ms in members.items():
        for m in ms:
            want[m] = (min(ms), len(ms), len(handles[root_]))
    assert got == want


def test_publish_table_keeps_definition(spark, small_root):
    target = f"{sinks.run_database(spark)}.published"
    first = labeling.publish_table(spark, small_root, target).collect()
    second = labeling.publish_table(spark, small_root, target).collect()
    assert first == second
    comments = {r["col_name"]: r["comment"] for r in first}
    assert comments == labeling.LABEL_COMMENTS
    assert {r["col_name"] for r in first if r["is_partition"]} == {"the_date", "file_no"}


def test_cohort_delivery_matches_model(spark, root):
    batch = messages.DEFAULT_COHORT_BATCH
    got = multiset(messages.cohort_delivery_job(spark, root, batch), ["mobile_id", "rule_hit", "the_date"])
    rules = M.table(root, "label_rules")
    windows = {}
    for c in M.table(root, "cohort"):
        if c["mobile_id"] is None or batch not in c["pt"]:
            continue
        anchor = dt.date.fromisoformat(c["back_date"])
        start = anchor - dt.timedelta(days=messages.LOOKBACK_DAYS)
        windows.setdefault(c["mobile_id"], []).append(((start.year, start.month), (anchor.year, anchor.month)))
    want = Counter()
    for m in M.table(root, "messages"):
        ws = windows.get(M.none_if_nan(m["mobile_id"]))
        if not ws:
            continue
        month = tuple(int(x) for x in m["the_date"][:7].split("-"))
        if any(lo < month <= hi for lo, hi in ws):
            labels = M.label_set(M.none_if_nan(m["msg"]), rules)
            if labels:
                want[(m["mobile_id"], ",".join(labels), m["the_date"])] += 1
    assert got == want


def test_annotation_sample_sizes(spark, small_root):
    n = 3
    sample = entities.annotation_sample(spark, small_root, n=n, seed=5).collect()
    available = Counter(r["entity_type"] for r in entities.entity_rows(spark, small_root).dropDuplicates(["row_key"]).collect())
    got = Counter(r["entity_type"] for r in sample)
    assert got == Counter({t: min(n, c) for t, c in available.items()})
    again = {r["row_key"] for r in entities.annotation_sample(spark, small_root, n=n, seed=5).collect()}
    assert again == {r["row_key"] for r in sample}


def test_bio_tags_one_tag_per_character(spark, small_root):
    tags = annotation.bio_tags(spark, small_root)
    texts = {r["row_key"]: r["msg"] for r in entities.entity_rows(spark, small_root).collect()}
    per = tags.filter(F.col("part") == "text").groupBy("row_key").agg(F.count(F.lit(1)).alias("n"), F.max("pos").alias("p")).collect()
    assert len(per) == len(texts)
    for r in per:
        assert r["n"] == len(texts[r["row_key"]]) == r["p"] + 1


@pytest.mark.parametrize("name", ["message_dedup"])
def test_stream_dedup_equals_batch(spark, small_root, name):
    cols = ["row_key", "msg", "the_date", "file_no"]
    assert multiset(streams.stream_dedup_messages(spark, small_root), cols) == multiset(messages.message_dedup(spark, small_root), cols)


def test_label_top_senders_matches_model(spark, small_root):
    rules = M.table(small_root, "label_rules")
    counts = Counter()
    for m in M.table(small_root, "messages"):
        for label in M.label_set(M.none_if_nan(m["msg"]), rules):
            counts[(label, M.none_if_nan(m["app_name"]))] += 1
    rows = labeling.label_top_senders(spark, small_root, top=3).collect()
    by_label = {}
    for r in rows:
        assert counts[(r["label"], r["app_name"])] == r["data_cnt"]
        by_label.setdefault(r["label"], []).append(r)
    for label, rs in by_label.items():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1))
        best = sorted((-c, "" if s is None else s) for (lab, s), c in counts.items() if lab == label)[: len(rs)]
        assert [r["data_cnt"] for r in rs] == [-c for c, _ in best]


def test_entity_daily_trend_totals(spark, small_root):
    trend = entities.entity_daily_trend(spark, small_root).agg(F.sum("data_cnt")).first()[0]
    assert trend == entities.entity_rows(spark, small_root).count()


def test_stream_entities_and_behaviors_equal_batch(spark, small_root):
    from tagloom.plans import behavior

    ent_cols = ["row_key", "entity", "entity_type", "is_owner", "scene", "the_date", "file_no"]
    assert multiset(streams.stream_entities(spark, small_root), ent_cols) == multiset(entities.entity_rows(spark, small_root), ent_cols)
    beh_cols = ["row_key", "behavior_type", "owner_identity", "the_date", "file_no"]
    assert multiset(streams.stream_behaviors(spark, small_root), beh_cols) == multiset(behavior.behavior_rows(spark, small_root), beh_cols)
