"""Results do not depend on the session time zone: timestamps are wall-clock values."""

from __future__ import annotations

import pytest

from tidewater.plans import calendar, reports, steps

QUERIES = [steps.extract_leads_batch, steps.transform_sales, calendar.date_key, calendar.calendar_parts, reports.reservation_to_contract_lag, reports.sales_by_developer_month]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_in_any_session_zone(spark, data_dir, query):
    source = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted((tuple(r) for r in query(spark, source).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
