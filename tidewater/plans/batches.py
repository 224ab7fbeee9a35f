"""The change batches of a run, and the fully cleaned source tables for reporting.

``extract_*`` apply the warehouse's high-water marks; ``cleaned_*`` clean
every source row with no mark, which is what the reports read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.text import CALL_TIME_LABEL_SQL
from tidewater.operators import clean, incremental, merge
from tidewater.sources import tables


def extract_leads(leads: DataFrame, fct_leads: DataFrame) -> DataFrame:
    """Source leads changed since the lead fact's marks, renamed to load names."""
    marks = incremental.freeze_lead_marks(fct_leads)
    return clean.project_leads(incremental.leads_changed_since(leads, marks))


def extract_sales(sales: DataFrame, fct_sales: DataFrame) -> DataFrame:
    """Source sales reserved after the sales mark day, minus sale ids already stored."""
    mark = incremental.freeze_sales_mark(fct_sales)
    newer = clean.project_sales(incremental.sales_reserved_after(sales, mark))
    return merge.skip_stored(newer, fct_sales, "sale_id")


def cleaned_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source lead cleaned (fill, one row per lead, classify, cast) with no mark applied."""
    return clean.transform_leads(clean.project_leads(tables.read_leads(spark, source_dir)))


def cleaned_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source sale filled and cast, with no mark applied."""
    return clean.transform_sales(clean.project_sales(tables.read_sales(spark, source_dir)))


# ---------------------------------------------------------------------------
# The same batches in DuckDB SQL over views named like the source tables,
# used to check the Spark plans against an independent engine.
# ---------------------------------------------------------------------------


def _zero_if_missing(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END"


PROJECTED_LEADS_SQL = (
    "SELECT id AS lead_id, user_id, customer_id, compound_id, developer_id, area_id, lead_type_id, lead_type, "
    "budget, buyer AS is_buyer, seller AS is_seller, commercial AS is_commercial, merged AS is_merged, "
    "do_not_call, meeting_flag, lead_source, campaign, method_of_contact, status_name, "
    "best_time_to_call AS time_to_call, location, created_at, updated_at, date_of_last_request, "
    "date_of_last_contact FROM leads"
)

LEAD_MARKS_SQL = (
    "SELECT coalesce(max(updated_at), TIMESTAMP '1900-01-01 00:00:00') AS updated_mark, "
    "coalesce(max(created_at), TIMESTAMP '1900-01-01 00:00:00') AS created_mark FROM dwh_leads"
)

CHANGED_LEADS_SQL = (
    "SELECT * FROM leads WHERE updated_at > (SELECT updated_mark FROM (" + LEAD_MARKS_SQL + ")) "
    "OR created_at > (SELECT created_mark FROM (" + LEAD_MARKS_SQL + "))"
)

FILLED_LEADS_SQL = (
    "SELECT lead_id, coalesce(user_id, 0) AS user_id, customer_id, coalesce(compound_id, 0) AS compound_id, "
    "coalesce(developer_id, 0) AS developer_id, coalesce(area_id, 0) AS area_id, "
    "coalesce(lead_type_id, 1) AS lead_type_id, lead_type, " + _zero_if_missing("budget") + " AS budget, "
    "coalesce(is_buyer, false) AS is_buyer, coalesce(is_seller, false) AS is_seller, "
    "coalesce(is_commercial, false) AS is_commercial, coalesce(is_merged, false) AS is_merged, "
    "coalesce(do_not_call, false) AS do_not_call, coalesce(meeting_flag, 0) AS meeting_flag, lead_source, "
    "campaign, method_of_contact, status_name, time_to_call, location, created_at, updated_at, "
    "date_of_last_request, date_of_last_contact FROM projected"
)

LEAD_SURVIVOR_ORDER_SQL = (
    "updated_at DESC NULLS LAST, user_id ASC NULLS LAST, customer_id ASC NULLS LAST, compound_id ASC NULLS LAST, "
    "developer_id ASC NULLS LAST, area_id ASC NULLS LAST, lead_type_id ASC NULLS LAST, lead_type ASC NULLS LAST, "
    "budget ASC NULLS LAST, is_buyer ASC NULLS LAST, is_seller ASC NULLS LAST, is_commercial ASC NULLS LAST, "
    "is_merged ASC NULLS LAST, do_not_call ASC NULLS LAST, meeting_flag ASC NULLS LAST, lead_source ASC NULLS LAST, "
    "campaign ASC NULLS LAST, method_of_contact ASC NULLS LAST, status_name ASC NULLS LAST, "
    "time_to_call ASC NULLS LAST, location ASC NULLS LAST, created_at ASC NULLS LAST, "
    "date_of_last_request ASC NULLS LAST, date_of_last_contact ASC NULLS LAST"
)

DEDUPED_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY "
    + LEAD_SURVIVOR_ORDER_SQL
    + ") AS rn FROM {frame}) WHERE rn = 1"
)

CAST_LEADS_SQL = (
    "SELECT lead_id, CAST(trunc(user_id) AS BIGINT) AS user_id, customer_id, "
    "CAST(trunc(compound_id) AS BIGINT) AS compound_id, CAST(trunc(developer_id) AS BIGINT) AS developer_id, "
    "CAST(trunc(area_id) AS BIGINT) AS area_id, CAST(trunc(lead_type_id) AS BIGINT) AS lead_type_id, "
    "coalesce(lead_type, 'None') AS lead_type, CAST(trunc(budget) AS BIGINT) AS budget, is_buyer, is_seller, "
    "is_commercial, is_merged, do_not_call, CAST(trunc(meeting_flag) AS BIGINT) AS meeting_flag, "
    "coalesce(lead_source, 'None') AS lead_source, coalesce(campaign, 'None') AS campaign, "
    "coalesce(method_of_contact, 'None') AS method_of_contact, coalesce(status_name, 'None') AS status_name, "
    "coalesce(time_to_call, 'None') AS time_to_call, coalesce(location, 'None') AS location, created_at, "
    "updated_at, date_of_last_request, date_of_last_contact FROM {frame}"
)


def _cleaned_leads_sql(source: str) -> str:
    classify = CALL_TIME_LABEL_SQL.replace("phrase", "time_to_call")
    classified = f"SELECT * REPLACE ({classify} AS time_to_call) FROM deduped"
    return (
        f"WITH src AS ({source}), projected AS ("
        + PROJECTED_LEADS_SQL.replace("FROM leads", "FROM src")
        + f"), filled AS ({FILLED_LEADS_SQL}), deduped AS ({DEDUPED_SQL.format(frame='filled')}), "
        f"classified AS ({classified}) "
        + CAST_LEADS_SQL.format(frame="classified")
    )


# Every source lead cleaned, with no mark.
CLEANED_LEADS_SQL = _cleaned_leads_sql("SELECT * FROM leads")
# The leads batch of a run over the exported lead fact.
TRANSFORMED_LEADS_SQL = _cleaned_leads_sql(CHANGED_LEADS_SQL)

SALES_MARK_SQL = (
    "SELECT coalesce(make_date(CAST(max(date_of_reservation_id) // 10000 AS BIGINT), "
    "CAST(max(date_of_reservation_id) // 100 % 100 AS BIGINT), CAST(max(date_of_reservation_id) % 100 AS BIGINT)), "
    "DATE '1900-01-01') AS reservation_mark FROM dwh_sales"
)

NEWER_SALES_SQL = (
    "SELECT * FROM property_sales WHERE date_of_reservation > "
    "(SELECT CAST(reservation_mark AS TIMESTAMP) FROM (" + SALES_MARK_SQL + "))"
)

UNSTORED_NEWER_SALES_SQL = (
    NEWER_SALES_SQL + " AND NOT EXISTS (SELECT 1 FROM dwh_sales d WHERE d.sale_id = property_sales.id)"
)

PROJECTED_SALES_SQL = (
    "SELECT id AS sale_id, lead_id, date_of_reservation, date_of_contraction, property_type_id, unit_location, "
    "unit_value, expected_value, actual_value, years_of_payment, sale_category, property_type, area_id, "
    "compound_id FROM {frame}"
)


def _cleaned_sales_sql(source: str) -> str:
    return (
        f"SELECT id AS sale_id, lead_id, date_of_reservation, date_of_contraction, property_type_id, "
        f"coalesce(unit_location, 'None') AS unit_location, "
        f"CAST(trunc({_zero_if_missing('unit_value')}) AS BIGINT) AS unit_value, "
        f"CAST(trunc({_zero_if_missing('expected_value')}) AS BIGINT) AS expected_value, "
        f"CAST(trunc({_zero_if_missing('actual_value')}) AS BIGINT) AS actual_value, "
        f"{_zero_if_missing('years_of_payment')} AS years_of_payment, "
        f"coalesce(sale_category, 'None') AS sale_category, coalesce(property_type, 'None') AS property_type, "
        f"coalesce(area_id, 0) AS area_id, coalesce(compound_id, 0) AS compound_id FROM ({source})"
    )


# Every source sale cleaned, with no mark.
CLEANED_SALES_SQL = _cleaned_sales_sql("SELECT * FROM property_sales")
# The sales batch of a run over the exported sale fact.
TRANSFORMED_SALES_SQL = _cleaned_sales_sql(UNSTORED_NEWER_SALES_SQL)
