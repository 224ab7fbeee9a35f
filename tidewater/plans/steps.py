"""Each step of the load on its own, over the source folder.

These expose the intermediate tables of a run (projection, fills, casts,
dedup, marks, batches) so that each can be inspected, tested and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import model
from tidewater.operators import clean, incremental, merge, quality
from tidewater.plans.batches import (
    CAST_LEADS_SQL,
    CHANGED_LEADS_SQL,
    DEDUPED_SQL,
    FILLED_LEADS_SQL,
    LEAD_MARKS_SQL,
    NEWER_SALES_SQL,
    PROJECTED_LEADS_SQL,
    PROJECTED_SALES_SQL,
    SALES_MARK_SQL,
    TRANSFORMED_LEADS_SQL,
    TRANSFORMED_SALES_SQL,
    UNSTORED_NEWER_SALES_SQL,
    extract_leads,
    extract_sales,
)
from tidewater.sources import tables


def _leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.project_leads(tables.read_leads(spark, source_dir))


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.project_sales(tables.read_sales(spark, source_dir))


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source leads with their declared schema, bound by name."""
    return tables.read_leads(spark, source_dir)


def source_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: the number of source sales rows."""
    return tables.read_sales(spark, source_dir).agg(F.count(F.lit(1)).alias("rows"))


def leads_project(spark: SparkSession, source_dir: str) -> DataFrame:
    return _leads(spark, source_dir)


def sales_project(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sales(spark, source_dir)


def leads_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.fill_lead_defaults(_leads(spark, source_dir))


def sales_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.fill_sale_defaults(_sales(spark, source_dir))


def leads_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.cast_leads(_leads(spark, source_dir))


def sales_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.cast_sales(_sales(spark, source_dir))


def leads_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole row per lead id over the unfilled projection."""
    return clean.dedupe_leads(_leads(spark, source_dir))


def dimension_dropna(spark: SparkSession, source_dir: str) -> DataFrame:
    """(property_type_id, property_type) of every sale with neither null; repeats kept."""
    return merge.label_pairs(_sales(spark, source_dir), "property_type_id", "property_type")


def property_type_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """One label per property type id from all source sales: the smallest by code point."""
    return merge.pick_label(merge.label_pairs(_sales(spark, source_dir), "property_type_id", "property_type"), "property_type_id", "property_type", avoid=None)


def lead_type_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """One label per lead type id from the deduplicated leads: the smallest by code point."""
    unique = clean.dedupe_leads(_leads(spark, source_dir))
    return merge.pick_label(merge.label_pairs(unique, "lead_type_id", "lead_type"), "lead_type_id", "lead_type", avoid=None)


def fct_leads_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.shape_lead_fact(_leads(spark, source_dir))


def fct_sales_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.shape_sale_fact(_sales(spark, source_dir))


def leads_high_water(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two lead marks of the exported lead fact."""
    return incremental.lead_marks(tables.read_exported_fact(spark, source_dir, "dwh_leads"))


def sales_high_water(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales mark day of the exported sale fact."""
    return incremental.sales_mark(tables.read_exported_fact(spark, source_dir, "dwh_sales"))


def leads_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source leads (source names) changed since the exported lead fact's marks."""
    marks = incremental.freeze_lead_marks(tables.read_exported_fact(spark, source_dir, "dwh_leads"))
    return incremental.leads_changed_since(tables.read_leads(spark, source_dir), marks)


def sales_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source sales (source names) reserved after the exported sale fact's mark day."""
    mark = incremental.freeze_sales_mark(tables.read_exported_fact(spark, source_dir, "dwh_sales"))
    return incremental.sales_reserved_after(tables.read_sales(spark, source_dir), mark)


def extract_leads_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_leads(tables.read_leads(spark, source_dir), tables.read_exported_fact(spark, source_dir, "dwh_leads"))


def extract_sales_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_sales(tables.read_sales(spark, source_dir), tables.read_exported_fact(spark, source_dir, "dwh_sales"))


def transform_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.transform_leads(extract_leads_batch(spark, source_dir))


def transform_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.transform_sales(extract_sales_batch(spark, source_dir))


def batch_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and each column's type and non-null count of the extracted leads batch."""
    return quality.profile(extract_leads_batch(spark, source_dir))


# ---------------------------------------------------------------------------
# The steps in DuckDB SQL over views named like the source tables.
# ---------------------------------------------------------------------------

SOURCE_SCAN_SQL = "SELECT * FROM leads"
SOURCE_COUNT_SQL = "SELECT count(*) AS rows FROM property_sales"
LEADS_PROJECT_SQL = PROJECTED_LEADS_SQL
SALES_PROJECT_SQL = PROJECTED_SALES_SQL.format(frame="property_sales")
LEADS_FILL_SQL = f"WITH projected AS ({PROJECTED_LEADS_SQL}) {FILLED_LEADS_SQL}"
SALES_FILL_SQL = (
    "SELECT sale_id, lead_id, date_of_reservation, date_of_contraction, property_type_id, unit_location, "
    "CASE WHEN unit_value IS NULL OR isnan(unit_value) THEN 0 ELSE unit_value END AS unit_value, "
    "CASE WHEN expected_value IS NULL OR isnan(expected_value) THEN 0 ELSE expected_value END AS expected_value, "
    "CASE WHEN actual_value IS NULL OR isnan(actual_value) THEN 0 ELSE actual_value END AS actual_value, "
    "CASE WHEN years_of_payment IS NULL OR isnan(years_of_payment) THEN 0 ELSE years_of_payment END AS years_of_payment, "
    "sale_category, property_type, coalesce(area_id, 0) AS area_id, coalesce(compound_id, 0) AS compound_id "
    f"FROM ({SALES_PROJECT_SQL})"
)
LEADS_CAST_SQL = f"WITH projected AS ({PROJECTED_LEADS_SQL}) " + CAST_LEADS_SQL.format(frame="projected")
SALES_CAST_SQL = (
    "SELECT sale_id, lead_id, date_of_reservation, date_of_contraction, property_type_id, "
    "coalesce(unit_location, 'None') AS unit_location, CAST(trunc(unit_value) AS BIGINT) AS unit_value, "
    "CAST(trunc(expected_value) AS BIGINT) AS expected_value, CAST(trunc(actual_value) AS BIGINT) AS actual_value, "
    "years_of_payment, coalesce(sale_category, 'None') AS sale_category, "
    "coalesce(property_type, 'None') AS property_type, area_id, compound_id "
    f"FROM ({SALES_PROJECT_SQL})"
)
LEADS_DEDUP_SQL = f"WITH projected AS ({PROJECTED_LEADS_SQL}) " + DEDUPED_SQL.format(frame="projected")
DIMENSION_DROPNA_SQL = (
    "SELECT property_type_id, property_type FROM property_sales "
    "WHERE property_type_id IS NOT NULL AND property_type IS NOT NULL"
)
PROPERTY_TYPE_DISTINCT_SQL = f"SELECT property_type_id, min(property_type) AS property_type FROM ({DIMENSION_DROPNA_SQL}) GROUP BY 1"
LEAD_TYPE_DISTINCT_SQL = (
    f"SELECT lead_type_id, min(lead_type) AS lead_type FROM ({LEADS_DEDUP_SQL}) "
    "WHERE lead_type_id IS NOT NULL AND lead_type IS NOT NULL GROUP BY 1"
)
FCT_LEADS_SHAPE_SQL = (
    "SELECT lead_id, customer_id, user_id, compound_id, lead_type_id, budget, is_buyer, is_seller, is_commercial, "
    "is_merged, do_not_call, meeting_flag, lead_source, campaign, method_of_contact, status_name, time_to_call, "
    f"created_at, updated_at, date_of_last_request, date_of_last_contact FROM ({PROJECTED_LEADS_SQL})"
)
FCT_SALES_SHAPE_SQL = (
    "SELECT sale_id, lead_id, "
    "CAST(year(date_of_reservation) * 10000 + month(date_of_reservation) * 100 + day(date_of_reservation) AS INTEGER) AS date_of_reservation_id, "
    "CAST(year(date_of_contraction) * 10000 + month(date_of_contraction) * 100 + day(date_of_contraction) AS INTEGER) AS date_of_contraction_id, "
    "property_type_id, compound_id, unit_value, expected_value, actual_value, years_of_payment, sale_category "
    f"FROM ({SALES_PROJECT_SQL})"
)
LEADS_HIGH_WATER_SQL = LEAD_MARKS_SQL
SALES_HIGH_WATER_SQL = SALES_MARK_SQL
LEADS_INCREMENTAL_SQL = CHANGED_LEADS_SQL
SALES_INCREMENTAL_SQL = NEWER_SALES_SQL
EXTRACT_LEADS_BATCH_SQL = PROJECTED_LEADS_SQL.replace("FROM leads", f"FROM ({CHANGED_LEADS_SQL})")
EXTRACT_SALES_BATCH_SQL = PROJECTED_SALES_SQL.format(frame=f"({UNSTORED_NEWER_SALES_SQL})")
TRANSFORM_LEADS_SQL = TRANSFORMED_LEADS_SQL
TRANSFORM_SALES_SQL = TRANSFORMED_SALES_SQL

BATCH_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{kind}' AS data_type, count({name}) AS non_null, count(*) AS rows "
    f"FROM ({EXTRACT_LEADS_BATCH_SQL})"
    for name, kind in zip(model.renamed_lead_columns(), [i.split(" ")[1] for i in model.SOURCE_LEADS_DDL.split(", ")])
)
