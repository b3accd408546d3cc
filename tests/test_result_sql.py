"""Each query with result SQL gives the same rows as DuckDB running that SQL over the same tables."""

import pytest

from tagloom.plans import funds, keywords, masters, messages, registry

from oracle import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    (funds.fund_region_base, funds.FUND_REGION_BASE_SQL),
    (funds.reach_total, funds.REACH_TOTAL_SQL),
    (funds.reach_by_action, funds.REACH_BY_ACTION_SQL),
    (funds.reach_by_party, funds.REACH_BY_PARTY_SQL),
    (funds.reach_by_province, funds.REACH_BY_PROVINCE_SQL),
    (funds.reach_unknown_region, funds.REACH_UNKNOWN_REGION_SQL),
    (funds.reach_of_segment, funds.REACH_OF_SEGMENT_SQL),
    (funds.fund_fill_rates, funds.FUND_FILL_RATES_SQL),
    (funds.reach_by_province_city, funds.REACH_BY_PROVINCE_CITY_SQL),
    (funds.reach_by_resolution, funds.REACH_BY_RESOLUTION_SQL),
    (registry.company_dashboard_job, registry.COMPANY_DASHBOARD_SQL),
    (registry.trader_dashboard_job, registry.TRADER_DASHBOARD_SQL),
    (registry.distinct_values, registry.DISTINCT_VALUES_SQL),
    (registry.value_range, registry.VALUE_RANGE_SQL),
    (registry.union_domain, registry.UNION_DOMAIN_SQL),
    (registry.age_outliers, registry.AGE_OUTLIERS_SQL),
    (registry.change_activity_monthly, registry.CHANGE_ACTIVITY_MONTHLY_SQL),
    (masters.registry_master_job, masters.REGISTRY_MASTER_SQL),
    (messages.late_arrival_profile, messages.LATE_ARRIVAL_PROFILE_SQL),
    (messages.repeated_text_groups, messages.REPEATED_TEXT_GROUPS_SQL),
    (messages.message_dedup, messages.MESSAGE_DEDUP_SQL),
    (messages.approx_sender_heavy_hitters, messages.APPROX_SENDER_HEAVY_HITTERS_SQL),
    (keywords.build_dictionary, keywords.BUILD_DICTIONARY_SQL),
    (keywords.lookup_keyword, keywords.LOOKUP_KEYWORD_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_result_sql(spark, data_dir, which, query, sql):
    root = f"{data_dir}/{which}"
    df = query(spark, root)
    cols = df.columns
    assert_same(rows_of_spark(df, cols), rows_of_sql(duck(root), sql, cols))
