"""Query plans stay on the JVM and never pair every row with every row."""

from __future__ import annotations

import pytest

from tidewater.plans import calendar, dims, estimates, integrity, loads, phrases, reports, steps

QUERIES = [
    reports.leads_by_call_time,
    reports.sales_by_developer_month,
    reports.lead_conversion_by_compound,
    reports.agent_lead_funnel,
    reports.sales_value_rollup,
    reports.top_compounds_by_sales,
    reports.reservation_to_contract_lag,
    reports.campaign_source_mix,
    steps.transform_leads,
    steps.transform_sales,
    steps.leads_dedup,
    steps.batch_profile,
    phrases.call_time_classify,
    calendar.date_series,
    dims.lead_type_upsert,
    integrity.foreign_key_check,
    integrity.warehouse_integrity_report,
    estimates.approx_call_time_phrases,
    loads.leads_upsert,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_cartesian(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, f"{query.__name__} plans {node}"


def test_dedup_reduces_before_the_shuffle(spark, data_dir):
    plan = _plan(steps.leads_dedup(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(reports.reservation_to_contract_lag(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(date_of_reservation), IsNotNull(date_of_contraction)]" in plan
    assert "ReadSchema: struct<date_of_reservation:timestamp_ntz,date_of_contraction:timestamp_ntz,property_type_id:bigint>" in plan


def test_foreign_key_counts_scan_each_fact_once(spark, data_dir):
    plan = _plan(integrity.warehouse_integrity_report(spark, f"{data_dir}/sf0.001"))
    # One scan each for the primary key, the required lead and all foreign keys; leads are a parent too.
    assert plan.count("/dwh_sales.parquet") == 3 and plan.count("/dwh_leads.parquet") == 3
