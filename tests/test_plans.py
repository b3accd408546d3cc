"""Physical plans: rule jobs stay in the JVM, scopes reach the scan, the dashboard scans once."""

import contextlib
import io

from tagloom.plans import keywords, labeling, registry
from tagloom.sources.tables import batch_scope


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_rule_job_has_no_python_and_pushes_scope(spark, root):
    rows = labeling.label_rows(spark, root, batch_scope("2021-06-01", "0[12]")).select(*labeling.LABEL_COLUMNS)
    plan = plan_of(rows)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "PushedFilters: [IsNotNull(the_date), IsNotNull(file_no), EqualTo(the_date,2021-06-01)]" in plan
    assert "ReadSchema: struct<mobile_id:bigint,event_time:string,msg:string,the_date:string,file_no:string>" in plan


def test_dashboard_reads_registry_once(spark, root):
    indicators = registry.stack_indicators(
        spark.read.parquet(f"{root}/companies.parquet"),
        "shxydm",
        registry.indicator_pairs(None, registry.DEFAULT_AS_OF, registry.DEFAULT_CODE_PROVINCE, True),
    )
    plan = plan_of(indicators)
    assert plan.count("FileScan parquet") == 1


def test_messages_without_keywords_are_searched_once(spark, small_root):
    plan = plan_of(keywords.extract_keywords(spark, small_root))
    offsets, search = plan.split("Filter (size(matches")
    assert "canonical" in offsets and search.count("regexp_extract_all(") == 1 and "canonical" not in search


def test_offsets_do_not_compile_the_pattern_for_each_message(spark, small_root):
    plan = plan_of(keywords.keyword_spans(spark, small_root))
    assert "start_pos" in plan and "split(" not in plan
