"""Rule coverage, relabelling, the nightly registry run and annotation corpora against row-by-row models."""

import re

import pytest

import models
from tagloom.plans import annotation, deliveries, entities, nightly, registry
from tagloom.sources import sinks


def records(root, name):
    return [{k: models.none_if_nan(v) for k, v in row.items()} for row in models.table(root, name)]


@pytest.fixture(params=["small_root", "odd_root"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_rule_coverage_counts_each_rule_alone(spark, tables):
    want = {}
    rules, messages = models.active(records(tables, "entity_rules")), records(tables, "messages")
    winners = [models.entity_of(m["msg"], m["app_name"], m["suspected_app_name"], rules) for m in messages]
    for rule in rules:
        gate_alone = {**rule, "level_1_forward_rule_content": "x", "level_1_backward_rule_content": ".", "extract_rule_content": "x", "entity_index": 0}
        gated = [m for m in messages if models.entity_of("x", m["app_name"], m["suspected_app_name"], [gate_alone])]
        triggered = [m for m in gated if m["msg"] is not None and re.search(rule["level_1_forward_rule_content"], m["msg"])]
        veto = models.veto_of(rule["level_1_backward_rule_content"])
        vetoed = [m for m in triggered if veto is not None and re.search(veto, m["msg"])]
        want[rule["id"]] = (len(gated), len(triggered), len(vetoed), sum(w is not None and w[1]["id"] == rule["id"] for w in winners))
    got = entities.rule_coverage(spark, tables).collect()
    assert {r["id"]: (r["gated"], r["triggered"], r["vetoed"], r["extracted"]) for r in got} == want
    assert all(r["extracted"] <= r["won"] <= r["triggered"] - r["vetoed"] for r in got)


def test_relabelling_lists_and_rewrites_only_what_differs(spark, tables):
    target = f"{sinks.run_database(spark)}.history"
    got = deliveries.relabel_job(spark, tables, target=target)
    rules = records(tables, "label_rules")

    def pack(chosen):
        ids = {r["rule_id"] for r in chosen}
        return [{**r, "is_active": 1} for r in chosen if r["rule_level"] == 1 or r["upper_id"] in ids]

    old = pack([r for r in rules if r["create_time"] is None or str(r["create_time"]) < "2021-07-01"])
    new = pack([r for r in rules if r["is_active"] == 1])
    want, now = {}, {}
    for m in records(tables, "messages"):
        labels = tuple(",".join(models.label_set(m["msg"], p)) for p in (old, new))
        now[m["row_key"]] = labels[1] or None
        if labels[0] != labels[1]:
            want[m["row_key"]] = (*labels, m["the_date"], m["file_no"])
    assert {r["row_key"]: tuple(r)[1:] for r in got.collect()} == want and got.count() == len(want) > 0
    assert {r["row_key"]: r["rule_hit"] for r in spark.table(target).collect()} == now
    files = set(spark.table(target).inputFiles())
    assert deliveries.relabel_job(spark, tables, target=target).count() == 0
    assert set(spark.table(target).inputFiles()) == files


def tagged_block(text, fields):
    """The block of a message and how many fields are tagged in it."""
    work, tags, header = text, ["O"] * len(text), []
    for kind, entity in sorted(fields, key=lambda f: -len(f[1])):
        at = [i for i in range(len(work)) if work.startswith(entity, i)]
        marks = [f"{'I' if i else 'B'}-{kind}" for i in range(len(entity))]
        if len(at) == 1 and set(tags[at[0] : at[0] + len(entity)]) == {"O"}:
            tags[at[0] : at[0] + len(entity)] = marks
            work = work[: at[0]] + " " * len(entity) + work[at[0] + len(entity) :]
            marks = ["O"] * len(entity)
        header.append((entity, marks))
    head = [("$", "O"), ("$", "O")]
    pairs = [pair for i, (entity, marks) in enumerate(header) for pair in [*(head if i else []), *zip(entity, marks)]]
    pairs += [(c, "O") for c in annotation.MESSAGE_MARK] + list(zip(text, tags))
    return "".join(f"{c}\t{t}\n" for c, t in pairs), sum(set(marks) == {"O"} for _, marks in header)


def test_fund_corpus_tags_every_field(spark, tables, scratch):
    path = f"{scratch}/fund-corpus-{sinks.run_id()}"
    got = {r["row_key"]: (r["entities"], r["tagged"], r["block"]) for r in annotation.fund_annotation_job(spark, tables, path).collect()}
    want = {}
    for event in records(tables, "fund_events"):
        fields = [(c, event[c]) for c in annotation.FUND_FIELDS if event[c] is not None and event[c].strip()]
        if event["msg"] is None or not fields or re.search("[\n\t]", event["msg"] + "".join(e for _, e in fields)):
            continue
        block, tagged = tagged_block(event["msg"], fields)
        want[event["row_key"]] = (len(fields), tagged, block)
    assert got == want and any(tagged > 1 for _, tagged, _ in want.values())
    assert spark.read.text(path).filter("value = ''").count() == len(want)


def test_entities_that_overlap_or_repeat(spark):
    cases = [
        ("ab abc", [("x", "abc"), ("y", "ab"), ("z", "bc")]), ("a  b", [("x", "a  b"), ("y", "  ")]),
        ("aaa", [("x", "aa")]), ("😀b😀", [("x", "b😀"), ("y", "😀")]), ("", [("x", "q")]),
    ]
    rows = spark.createDataFrame([(str(i), text, [(e, kind) for kind, e in fields]) for i, (text, fields) in enumerate(cases)], "row_key string, text string, entities array<struct<e:string,type:string>>")
    table = annotation.tagged(rows)
    got = {r["row_key"]: r["block"] for r in table.select("row_key", annotation.blocks(table).alias("block")).collect()}
    assert got == {str(i): tagged_block(text, fields)[0] for i, (text, fields) in enumerate(cases)}
