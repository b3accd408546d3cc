"""Misspelt keywords: how many edits short names allow, and small against large dictionaries."""

import pytest

from tagloom.operators import fuzzy, keywords as K
from tagloom.plans import keywords


def test_short_names_need_all_their_characters(spark):
    dictionary = spark.createDataFrame([("北溟", "N"), ("harbour", "H")], "keyword string, canonical string")
    texts = spark.createDataFrame([("a", "北 harbor 北溟 harbr")], "row_key string, msg string")
    hits = lambda **options: [(r["matched"], r["distance"]) for r in fuzzy.fuzzy_hits(texts, "msg", dictionary, **options).collect()]
    assert hits(per_edit=3) == [("harbor", 1), ("北溟", 0)]
    assert hits(per_edit=3, max_cost=2) == [("harbor", 1), ("北溟", 0), ("harbr", 2)]
    assert ("北", 1) in hits()


def test_large_dictionaries_give_the_same_hits(spark, small_root, monkeypatch):
    typed, dictionary = spark.read.parquet(f"{small_root}/typed_messages.parquet"), keywords.dictionary(spark, small_root)
    found = lambda: {tuple(r) for r in fuzzy.fuzzy_hits(typed, "msg", dictionary, 1, keywords.PER_EDIT).collect()}
    small = found()
    monkeypatch.setattr(K, "MAX_KEYWORDS", 0)
    assert found() == small and all(len(r[3]) > 1 for r in small) and any(r[-1] == 1 for r in small)


def test_rewriting_joins_no_texts(spark, small_root):
    """Each message is searched in its own row: one read of the messages, and one shuffle to drop copies."""
    plan = keywords.fuzzy_replace_keywords(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Relation") == 1


@pytest.mark.parametrize("max_cost", [0, 1, 2])
def test_both_searches_find_the_same_in_odd_texts(spark, monkeypatch, max_cost):
    """Sigmas, a dotted capital I, control characters and white space around names; the texts are made up."""
    names = ["σας", "i̇zmir", "data lab", "北溟大学", "red"]
    texts = ["ΣΑΣ σασ", "İzmir İzmr İİzmir", "data  lab\x1cdata\u3000lab", "北溟 大学北大学x", "red\x1c red\nre dred", "", None]
    dictionary = spark.createDataFrame([(name, name.upper()) for name in names], "keyword string, canonical string")
    rows = spark.createDataFrame(list(enumerate(texts)), "row_key long, msg string")
    found = lambda: {tuple(r) for r in fuzzy.fuzzy_hits(rows, "msg", dictionary, max_cost).collect()}
    small = found()
    monkeypatch.setattr(K, "MAX_KEYWORDS", 0)
    assert small and found() == small
