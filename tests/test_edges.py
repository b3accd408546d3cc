"""Edge cases of the semantics, on small rows built here (all names and texts made up)."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tagloom.functions import columns as C
from tagloom.operators import annotation as A
from tagloom.operators import entities as E
from tagloom.operators import keywords as K
from tagloom.operators.fuzzy import fuzzy_hits
from tagloom.operators.labels import label_set
from tagloom.operators.sampling import sample_per_group, seeded_days
from tagloom.plans.messages import cohort_months
from tagloom.functions.regex import RulePatternError
from tagloom.sources import rules as R
from tagloom.sources import sinks

LABEL_COLS = (
    "id int, rule_id string, level_1_forward_rule_content string, level_2_forward_rule_content string, "
    "level_3_forward_rule_content string, level_1_backward_rule_content string, class_label_ch string, "
    "class_label_en string, domain_label_ch string, domain_label_en string, rule_level int, upper_id string, "
    "is_active int, ext_info string, create_time string, update_time string"
)
ENTITY_COLS = (
    "id int, rule_id string, level_1_forward_rule_app string, level_1_forward_rule_content string, "
    "level_1_backward_rule_content string, extract_rule_content string, entity_index int, entity_type string, "
    "is_owner string, scene_classification string, is_active int"
)


def label_rule(i, pats, veto, cell, level=1, parent="-1", active=1):
    p = list(pats) + ["."] * (3 - len(pats))
    return (i, f"R{i}", p[0], p[1], p[2], veto, "", cell, "", "", level, parent, active, None, None, None)


def labels_of(spark, rules, texts):
    pack = R.load_label_rules(spark, spark.createDataFrame(rules, LABEL_COLS))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, msg string")
    out = df.select("i", F.array_join(label_set(pack, F.col("msg")), ",").alias("hit")).orderBy("i").collect()
    return [r["hit"] for r in out]


def test_time_slot_edges(spark):
    times = ["2024-01-05 06:00:00", "2024-01-05 06:00:00.9", "2024-01-05 06:00:01", "2024-01-05 12:00:00",
             "2024-01-05 18:00:00", "2024-01-05 18:00:01", "2024-01-05", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(C.time_slot(F.col("t"))).collect()]
    assert got == ["t1", "t1", "t2", "t2", "t3", "t4", "t1", "t1", None]


def test_weekend_age_amount_codes(spark):
    df = spark.createDataFrame([("2024-01-05",), ("2024-01-06",), ("2024-01-07",), ("2024-01-08",)], "d string")
    assert [r[0] for r in df.orderBy("d").select(C.weekend_flag(F.col("d"))).collect()] == ["0", "1", "1", "0"]
    ages = spark.createDataFrame([("2020-12-31",), ("2020-12-30",), ("2022-01-01",), ("0000-00-00",)], "d string")
    got = {r[0]: r[1] for r in ages.select("d", C.age_years(F.col("d"), "2021-12-30")).collect()}
    assert got == {"2020-12-31": 0, "2020-12-30": 1, "2022-01-01": -1, "0000-00-00": None}
    amounts = spark.createDataFrame([("9999",), ("10000",), ("-1",), (None,), ("abc",)], "a string")
    got = [r[0] for r in amounts.select(C.amount_bucket(F.col("a"))).collect()]
    assert got == [0, 1, -1, None, None]
    codes = spark.createDataFrame([("Ltd(state)(1234)",), ("Shop()",)], "v string")
    assert [r[0] for r in codes.select(C.strip_codes(F.col("v"))).collect()] == ["Ltd(state)", "Shop()"]
    assert [r[0] for r in codes.select(C.strip_codes(F.col("v"), True)).collect()] == ["Ltd(state)", "Shop"]


def test_required_dot_and_null_text(spark):
    assert labels_of(spark, [label_rule(1, ["."], ".", "x")], ["a", "", None]) == ["x", "", ""]


def test_veto_empty_string_always_matches(spark):
    assert labels_of(spark, [label_rule(1, ["a"], "", "x")], ["a"]) == [""]


def test_labels_sorted_and_split(spark):
    rules = [label_rule(1, ["a"], ".", "b,a"), label_rule(2, ["a"], ".", "a")]
    assert labels_of(spark, rules, ["a"]) == ["a,b"]


def test_child_opens_on_any_rule_with_parent_cell(spark):
    rules = [
        label_rule(1, ["zzz"], ".", "p"),
        label_rule(2, ["a"], ".", "p"),
        label_rule(3, ["b"], ".", "c", level=2, parent="R1"),
    ]
    assert labels_of(spark, rules, ["ab", "b"]) == ["c,p", ""]


def test_child_with_missing_parent_is_rejected(spark):
    rules = [label_rule(1, ["a"], ".", "p", active=0), label_rule(2, ["b"], ".", "c", level=2, parent="R1")]
    with pytest.raises(R.RuleError):
        R.load_label_rules(spark, spark.createDataFrame(rules, LABEL_COLS))


def test_bad_pattern_names_the_rule(spark):
    with pytest.raises(RulePatternError, match="R1"):
        R.load_label_rules(spark, spark.createDataFrame([label_rule(1, ["(unclosed"], ".", "x")], LABEL_COLS))


def entity_rows(spark, rules, rows):
    pack = R.load_entity_rules(spark, spark.createDataFrame(rules, ENTITY_COLS))
    df = spark.createDataFrame(rows, "row_key string, msg string, app_name string, suspected_app_name string")
    return pack, df


def test_sender_equality_and_pattern(spark):
    rules = [
        (1, "E1", "星河", "x", ".", "x(y)", 1, "t1", "是", "s", 1),
        (2, "E2", "shop", "x", ".", "x(y)", 1, "t2", "是", "s", 1),
    ]
    pack, df = entity_rows(spark, rules, [("a", "xy", "星河商城", None), ("b", "xy", None, "MyShop")])
    got = {r["row_key"]: r["entity_type"] for r in E.extract_entity(df, pack).collect()}
    assert got == {"b": "t2"}


def test_empty_capture_drops_row_without_fall_through(spark):
    rules = [
        (1, "E1", ".", "id=", ".", r"id=(\d*)", 1, "t1", "是", "s", 1),
        (2, "E2", ".", "user", ".", r"user (\w+)", 1, "t2", "是", "s", 1),
    ]
    pack, df = entity_rows(spark, rules, [("a", "id= user kim", "app", None)])
    assert E.extract_entity(df, pack).count() == 0


def test_repeated_rule_never_wins(spark):
    rules = [
        (1, "E1", ".", "k", ".", "k(.)", 1, "t", "是", "s", 1),
        (2, "E2", ".", "k", ".", "k(.)", 1, "t", "是", "s", 1),
    ]
    pack, df = entity_rows(spark, rules, [("a", "kx", "app", None)])
    cov = {r["rule_id"]: (r["triggered"], r["won"]) for r in E.rule_coverage(df, pack).collect()}
    assert cov == {"E1": (1, 1), "E2": (1, 0)}


def compiled(spark, entries):
    return K.CompiledDictionary(spark.createDataFrame(list(entries.items()), "keyword string, canonical string"))


def hits_of(spark, d, text):
    df = spark.createDataFrame([(text,)], "msg string")
    return [tuple(h) for h in df.select(d.hits(F.col("msg"))).first()[0]]


def test_keywords_longest_whole_word(spark):
    d = compiled(spark, {"red": "R", "red widget": "RW"})
    assert hits_of(spark, d, "Red widget, bred") == [(0, 10, "Red widget", "RW")]


def test_adjacent_chinese_keywords_both_found(spark):
    d = compiled(spark, {"星河": "A", "月湖": "B"})
    assert hits_of(spark, d, "星河月湖") == [(0, 2, "星河", "A"), (2, 4, "月湖", "B")]


def test_keyword_offsets_after_emoji(spark):
    d = compiled(spark, {"ab": "X"})
    assert hits_of(spark, d, "😀 ab") == [(2, 4, "ab", "X")]


def test_replace_keeps_other_case(spark):
    d = compiled(spark, {"red": "Crimson"})
    df = spark.createDataFrame([("A RED car, Bred",)], "msg string")
    assert df.select(d.replaced(F.col("msg"))).first()[0] == "A Crimson car, Bred"


def test_fuzzy_prefers_lowest_distance_then_alphabetical(spark):
    dictionary = spark.createDataFrame([("cart", "cart"), ("card", "card")], "keyword string, canonical string")
    msgs = spark.createDataFrame([("m", "carx")], "row_key string, msg string")
    got = [(r["keyword"], r["distance"]) for r in fuzzy_hits(msgs, "msg", dictionary, 1).collect()]
    assert got == [("card", 1)]


def test_bio_tags_unique_and_repeated(spark):
    df = spark.createDataFrame([("xab", ["ab"], "T"), ("aaa", ["aa"], "T")], "text string, entities array<string>, type string")
    out = df.select("text", A.tag_entities(F.col("text"), F.col("entities"), F.col("type")).alias("t"))
    got = {r["text"]: (r["t"]["tags"], r["t"]["hdr"]) for r in out.collect()}
    assert got["xab"] == (["O", "B-T", "I-T"], [False])
    assert got["aaa"] == (["O", "O", "O"], [True])


def test_cohort_month_window(spark):
    cohort = spark.createDataFrame([(1, "2021-09-10", "b1"), (2, "2021-09-05", "b1")], "mobile_id long, back_date string, pt string")
    months = {(r["mobile_id"], str(r["month"])[:7]) for r in cohort_months(cohort, "b1").collect()}
    assert (1, "2021-02") not in months and (1, "2021-03") in months and (1, "2021-09") in months
    assert (1, "2021-10") not in months and (2, "2021-09") in months


def test_replace_partitions_empties_scope_and_keeps_others(spark):
    db = sinks.run_database(spark)
    t = f"{db}.parts"
    rows = spark.createDataFrame([(i, "d1" if i < 5 else "d2", "01") for i in range(10)], "v int, the_date string, file_no string")
    sinks.replace_partitions(rows, t, F.lit(True), ["the_date", "file_no"])
    empty = rows.limit(0)
    scope = F.col("the_date") == "d1"
    sinks.replace_partitions(empty, t, scope, ["the_date", "file_no"])
    sinks.replace_partitions(empty, t, scope, ["the_date", "file_no"])
    left = spark.table(t).groupBy("the_date").count().collect()
    assert {r["the_date"]: r["count"] for r in left} == {"d2": 5}


def test_sample_independent_of_partitioning(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3).alias("g"))
    a = {r["k"] for r in sample_per_group(df.repartition(3), "g", "k", 50, 7).collect()}
    b = {r["k"] for r in sample_per_group(df.repartition(11), "g", "k", 50, 7).collect()}
    assert a == b and len(a) == 150


def test_seeded_days_bounds(spark):
    days = seeded_days(spark, "2021-01-01", "2021-01-03", 5, 1)
    assert days == ["2021-01-02", "2021-01-03"]


def test_relational_filters_and_unions(spark):
    from tagloom.operators import relational as Rel

    df = spark.createDataFrame(
        [("星河", None, "a", "2021-12-30"), (None, "MyShop", "", "2022-01-05"), ("x", "y", "无", None), ("z", "", None, "bad")],
        "app_name string, suspected_app_name string, v string, d string",
    )
    assert Rel.sender_filter(df, "星河").count() == 1
    assert Rel.sender_filter(df, "shop").count() == 1
    assert [r["v"] for r in Rel.drop_blank(df, "v").collect()] == ["a"]
    assert [r["d"] for r in Rel.drop_future(df, "d", "2021-12-31").collect()] == ["2021-12-30"]
    assert sorted(r["d"] for r in Rel.recent_rows(df, "d", "2021-12-31", 7).collect()) == ["2021-12-30", "2022-01-05"]
    ages = spark.createDataFrame([(1,), (150,), (200,)], "age int")
    assert Rel.range_check(ages, F.col("age"), 0, 122, keep=False).count() == 2
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2,)], "id int")
    tagged = Rel.union_tagged([("t1", a), ("t1", b)], ["id", "name"]).collect()
    assert [(r["tag"], r["id"], r["name"]) for r in tagged] == [("t1", 1, "x"), ("t1", 2, None)]
    assert Rel.union_padded([a, b]).count() == 2


def test_dictionary_from_synonyms_and_contains(spark):
    entries = spark.createDataFrame(
        [(1, "北溟大学", ["北溟", " Data Lab "]), (2, "数据实验室", ["data lab"])],
        "o int, canonical string, synonyms array<string>",
    )
    d = K.dictionary_from_synonyms(entries, order="o")
    got = {r["keyword"]: r["canonical"] for r in d.collect()}
    assert got == {"北溟大学": "北溟大学", "北溟": "北溟大学", "data lab": "数据实验室", "数据实验室": "数据实验室"}
    msgs = spark.createDataFrame([("来自北溟的通知",), ("datalab",)], "msg string")
    flags = [r["has_keyword"] for r in K.contains_keyword(msgs, "msg", d).collect()]
    assert flags == [True, False]


def test_read_rules_from_tab_separated_file(spark, scratch):
    import os

    path = os.path.join(scratch, "entity_rules.tsv")
    header = "id\trule_id\tlevel_1_forward_rule_app\tlevel_1_forward_rule_content\tlevel_1_backward_rule_content\textract_rule_content\tentity_index\tentity_type\tis_owner\tscene_classification\tis_active"
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        f.write("1\tE1\t.\tID:\t.\tID:(\\w+)\t1\tt\t是\ts\t1\n")
        f.write("2\tE2\t.\tID:\t.\tID:(\\w+)\t1\tt\t是\ts\t0\n\n\n")
    rules = R.read_rules(spark, path, "entity")
    pack = R.load_entity_rules(spark, rules)
    assert [r.rule_id for r in pack] == ["E1"] and pack[0].capture == "ID:(\\w+)"


def test_replaced_from_hits_matches_regex_rewrite(spark):
    d = compiled(spark, {"red": "Crimson", "星河": "X"})
    df = spark.createDataFrame([("A RED car, Bred 星河!",), ("none",), ("",)], "msg string")
    out = df.select(d.replaced(F.col("msg")).alias("a"), K.replaced_from_hits(F.col("msg"), d.hits(F.col("msg"))).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in out) and out[0]["a"] == "A Crimson car, Bred X!"


def test_literal_patterns_match_like_regex(spark):
    from tagloom.operators.patterns import found, literal_alternatives

    assert literal_alternatives("公积金|贷款") == ["公积金", "贷款"]
    assert literal_alternatives("罚款\\d+元") is None
    assert literal_alternatives("lumo", caseless=True) is None
    assert literal_alternatives("星河", caseless=True) == ["星河"]
    texts = [("公积金",), ("x",), ("",), (None,), ("\n",), ("\nA",), ("转发",)]
    df = spark.createDataFrame(texts, "t string")
    for pattern in ["公积金|贷款", ".", "|转发", "转发"]:
        fast = [r[0] for r in df.select(found(F.col("t"), pattern)).collect()]
        slow = [r[0] for r in df.select(F.coalesce(F.col("t").rlike("(?dU)" + pattern), F.lit(False))).collect()]
        assert fast == slow, pattern


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_spans_fuzzy(text: str, keywords: list[str], max_cost: int) -> list[tuple]:
    """Fuzzy hits by comparing every span of the text with every keyword."""
    word = re.compile("[A-Za-z0-9_]")
    found = []
    for s in range(len(text)):
        for e in range(s + 1, len(text) + 1):
            span = text[s:e]
            if span != span.strip() or (s and word.match(text[s - 1])) or (e < len(text) and word.match(text[e])):
                continue
            for k in keywords:
                d = edits(span.lower(), k)
                if d <= min(max_cost, len(k) - 1):
                    found.append((d, s, -len(k), k, e))
    kept = []
    for d, s, _, k, e in sorted(found):
        if all(e <= a or b <= s for a, b, _, _ in kept):
            kept.append((s, e, k, d))
    return sorted(kept)


@pytest.mark.parametrize("max_cost", [0, 1, 2])
def test_fuzzy_hits_equal_a_search_of_all_spans(spark, max_cost):
    rng = random.Random(max_cost)
    keywords = ["widget", "wid", "ab", "北京", "北京银行", "a b", "c+"]
    texts = ["", " ", "wid北et", "在北京", "WIDGET widgets", None] + ["".join(rng.choices("abwidgetc+ 北京银行", k=rng.randint(1, 14))) for _ in range(150)]
    dictionary = spark.createDataFrame([(k, k.upper()) for k in keywords], "keyword string, canonical string")
    msgs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "row_key string, msg string")
    got = {}
    for r in fuzzy_hits(msgs, "msg", dictionary, max_cost).collect():
        assert r["matched"] == texts[int(r["row_key"])][r["start_pos"] : r["end_pos"]]
        got.setdefault(int(r["row_key"]), []).append((r["start_pos"], r["end_pos"], r["keyword"], r["distance"]))
    for i, text in enumerate(texts):
        assert sorted(got.get(i, [])) == all_spans_fuzzy(text or "", keywords, max_cost), text
