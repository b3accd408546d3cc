"""Single values and failures that are easy to get wrong, with their right results."""

import pytest
from pyspark.sql import functions as F

from tagloom.functions import columns
from tagloom.operators import keywords
from tagloom.plans import funds
from tagloom.sources import rules, sinks


def test_amounts_are_floored_before_the_division(spark):
    rows = spark.createDataFrame([("19999.996",), ("20000",), ("-19999.996",), ("x",), (None,)], "a string")
    got = rows.select(columns.amount_bucket(F.col("a")), columns.amount_bucket_truncated(F.col("a"))).collect()
    assert [tuple(r) for r in got] == [(1, 1), (2, 2), (-2, -1), (None, None), (None, None)]


@pytest.mark.parametrize("others", [0, 30_000])
def test_keywords_ignore_case_by_lower_casing(spark, others):
    entries = [("glass", "Glass"), ("straße", "Road")] + [(f"filler{i}", "x") for i in range(others)]
    pattern = keywords.dictionary_pattern([k for k, _ in entries])
    texts = spark.createDataFrame([("GLASS glaſs Straße STRASSE",)], "t string")
    assert texts.select(F.regexp_extract_all("t", F.lit(pattern), F.lit(0))).first()[0] == ["GLASS", "Straße"]


def test_a_failed_replacement_keeps_the_old_partitions(spark):
    table = f"{sinks.run_database(spark)}.parts"
    scope = F.col("dt").isin("1", "2")
    rows = lambda *values: spark.createDataFrame(list(values), "v int, dt string")
    sinks.replace_partitions(rows((1, "1"), (2, "2")), table, scope, ["dt"])
    bad = rows((0, "1")).withColumn("v", F.expr("if(v = 0, cast(raise_error('broken') as int), v)"))
    with pytest.raises(Exception, match="broken"):
        sinks.replace_partitions(bad, table, scope, ["dt"])
    assert {tuple(r) for r in spark.table(table).collect()} == {(1, "1"), (2, "2")}
    with pytest.raises(ValueError, match="outside"):
        sinks.replace_partitions(rows((3, "3")), table, scope, ["dt"])
    sinks.replace_partitions(rows((5, "2")), table, scope, ["dt"])
    assert {tuple(r) for r in spark.table(table).collect()} == {(5, "2")}


def test_a_parent_that_is_never_evaluated_is_rejected(spark):
    schema = (
        "id int, rule_id string, level_1_forward_rule_content string, level_2_forward_rule_content string, level_3_forward_rule_content string, "
        "level_1_backward_rule_content string, class_label_en string, rule_level int, upper_id string, is_active int"
    )
    pack = [(1, "a", "x", ".", ".", ".", "A", 3, "-1", 1), (2, "b", "x", ".", ".", ".", "B", 2, "a", 1)]
    with pytest.raises(rules.RuleError, match="level 3"):
        rules.load_label_rules(spark, spark.createDataFrame(pack, schema))


def test_the_coverage_run_writes_every_report(spark, small_root):
    database = sinks.run_database(spark)
    base = funds.fund_coverage_job(spark, small_root, database=database)
    total = spark.table(f"{database}.reach_total").first()
    assert total["data_cnt"] == base.count()
    for name in ("reach_by_action", "reach_by_party"):
        assert spark.table(f"{database}.{name}").agg(F.sum("data_cnt")).first()[0] == total["data_cnt"]
    assert spark.table(f"{database}.reach_by_province_city").count() > 0
