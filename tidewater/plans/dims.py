"""Dimension builds and upserts over the source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import dimensions, merge
from tidewater.plans import steps
from tidewater.sources import tables


def load_user_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.user_dimension(tables.read_reference(spark, source_dir, "agents"))


def load_customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.customer_dimension(tables.read_reference(spark, source_dir, "customer_profiles"))


def load_compound_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.compound_dimension(tables.read_reference(spark, source_dir, "compounds"))


def load_area_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.area_dimension(tables.read_reference(spark, source_dir, "areas"))


def seed_developers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.seed_developers(tables.read_reference(spark, source_dir, "developers"))


def lead_type_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """lead_types upserted with the smallest label per id of the deduplicated leads, descriptions kept."""
    target = tables.read_reference(spark, source_dir, "lead_types")
    batch = steps.lead_type_distinct(spark, source_dir)
    return merge.upsert_keeping(target, batch, "lead_type_id", ["description"])


# ---------------------------------------------------------------------------
# The same dimensions in DuckDB SQL over views named like the source tables.
# ---------------------------------------------------------------------------

LOAD_USER_DIM_SQL = (
    "SELECT CAST(user_id AS INTEGER) AS user_id, name, department FROM agents UNION ALL "
    "SELECT 0, 'Unknown', NULL WHERE NOT EXISTS (SELECT 1 FROM agents WHERE user_id = 0)"
)
LOAD_CUSTOMER_DIM_SQL = (
    "SELECT CAST(customer_id AS INTEGER) AS customer_id, name, address, phone_number, customer_type FROM customer_profiles"
)
LOAD_COMPOUND_DIM_SQL = (
    "SELECT CAST(compound_id AS INTEGER) AS compound_id, name, CAST(area_id AS INTEGER) AS area_id, "
    "CAST(developer_id AS INTEGER) AS developer_id FROM compounds UNION ALL "
    "SELECT 0, 'Unknown', NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM compounds WHERE compound_id = 0)"
)
LOAD_AREA_DIM_SQL = "SELECT CAST(area_id AS INTEGER) AS area_id, location, region FROM areas"
SEED_DEVELOPERS_SQL = (
    "SELECT CAST(developer_id AS INTEGER) AS developer_id, name FROM developers UNION ALL "
    "SELECT * FROM (VALUES (8, 'TMG'), (33, 'El Morshedy'), (87, 'IGI'), (65, 'SODIC'), (64, 'Palm Hills'), "
    "(16, 'Marakez')) s(developer_id, name) WHERE developer_id NOT IN (SELECT developer_id FROM developers)"
)
LEAD_TYPE_UPSERT_SQL = (
    f"WITH batch AS ({steps.LEAD_TYPE_DISTINCT_SQL}) "
    "SELECT coalesce(b.lead_type_id, t.lead_type_id) AS lead_type_id, "
    "CASE WHEN b.lead_type_id IS NOT NULL THEN b.lead_type ELSE t.lead_type END AS lead_type, t.description "
    "FROM lead_types t FULL OUTER JOIN batch b ON b.lead_type_id = t.lead_type_id"
)
