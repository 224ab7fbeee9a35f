"""Phrase, calendar, dimension and audit views agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tidewater.plans import calendar, dims, integrity, phrases

CASES = [
    (phrases.call_time_classify, phrases.CALL_TIME_CLASSIFY_SQL),
    (phrases.text_normalize, phrases.TEXT_NORMALIZE_SQL),
    (phrases.keyword_match, phrases.KEYWORD_MATCH_SQL),
    (phrases.working_hours_match, phrases.WORKING_HOURS_MATCH_SQL),
    (phrases.junk_match, phrases.JUNK_MATCH_SQL),
    (phrases.junk_label, phrases.JUNK_LABEL_SQL),
    (calendar.date_key, calendar.DATE_KEY_SQL),
    (calendar.date_from_key, calendar.DATE_FROM_KEY_SQL),
    (calendar.calendar_parts, calendar.CALENDAR_PARTS_SQL),
    (calendar.date_series, calendar.DATE_SERIES_SQL),
    (dims.load_user_dim, dims.LOAD_USER_DIM_SQL),
    (dims.load_customer_dim, dims.LOAD_CUSTOMER_DIM_SQL),
    (dims.load_compound_dim, dims.LOAD_COMPOUND_DIM_SQL),
    (dims.load_area_dim, dims.LOAD_AREA_DIM_SQL),
    (dims.seed_developers, dims.SEED_DEVELOPERS_SQL),
    (dims.lead_type_upsert, dims.LEAD_TYPE_UPSERT_SQL),
    (integrity.primary_key_check, integrity.PRIMARY_KEY_CHECK_SQL),
    (integrity.not_null_check, integrity.NOT_NULL_CHECK_SQL),
    (integrity.foreign_key_check, integrity.FOREIGN_KEY_CHECK_SQL),
    (integrity.warehouse_integrity_report, integrity.WAREHOUSE_INTEGRITY_REPORT_SQL),
    (integrity.missed_leads, integrity.MISSED_LEADS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_view_matches_sql(spark, data_dir, folder, query, sql):
    source = f"{data_dir}/{folder}"
    assert_same(query(spark, source), duck(source), sql)
