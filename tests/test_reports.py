"""The reports agree with their DuckDB statements on the small and the odd table folders."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tidewater.plans import mart, reports

CASES = [
    (reports.leads_by_call_time, reports.LEADS_BY_CALL_TIME_SQL),
    (reports.campaign_source_mix, reports.CAMPAIGN_SOURCE_MIX_SQL),
    (reports.agent_lead_funnel, reports.AGENT_LEAD_FUNNEL_SQL),
    (reports.lead_conversion_by_compound, reports.LEAD_CONVERSION_BY_COMPOUND_SQL),
    (reports.sales_by_developer_month, reports.SALES_BY_DEVELOPER_MONTH_SQL),
    (reports.sales_value_rollup, reports.SALES_VALUE_ROLLUP_SQL),
    (reports.top_compounds_by_sales, reports.TOP_COMPOUNDS_BY_SALES_SQL),
    (reports.reservation_to_contract_lag, reports.RESERVATION_TO_CONTRACT_LAG_SQL),
    (reports.lead_cohort_conversion, reports.LEAD_COHORT_CONVERSION_SQL),
    (mart.sales_mart, mart.SALES_MART_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, query, sql):
    source = f"{data_dir}/{folder}"
    assert_same(query(spark, source), duck(source), sql)
