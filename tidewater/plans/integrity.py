"""Audits of the source tables and of an exported warehouse.

The warehouse constraints (primary keys, the sale's required lead, eleven
foreign keys) are checked as queries that return the offending rows or
their counts. Parents are the dimensions as the load builds them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import model
from tidewater.operators import dimensions, incremental, quality
from tidewater.plans import steps
from tidewater.plans.load import count_all
from tidewater.sources import tables

# The ten given tables and their identifying first column.
SOURCE_KEYS = [
    ("leads", "id"),
    ("property_sales", "id"),
    ("customer_profiles", "customer_id"),
    ("agents", "user_id"),
    ("compounds", "compound_id"),
    ("areas", "area_id"),
    ("developers", "developer_id"),
    ("lead_types", "lead_type_id"),
    ("dwh_leads", "lead_id"),
    ("dwh_sales", "sale_id"),
]


def read_any(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    if name == "leads":
        return tables.read_leads(spark, source_dir)
    if name == "property_sales":
        return tables.read_sales(spark, source_dir)
    if name in model.EXPORTED_FACT_DDL:
        return tables.read_exported_fact(spark, source_dir, name)
    return tables.read_reference(spark, source_dir, name)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """table_name, key_value, copies for every repeated first-column value of the ten tables."""
    return _union([quality.duplicate_key_report(read_any(spark, source_dir, t), t, k) for t, k in SOURCE_KEYS])


NOT_NULL_PAIRS = [
    ("leads", "id"),
    ("property_sales", "id"),
    ("property_sales", "lead_id"),
    ("dwh_leads", "lead_id"),
    ("dwh_sales", "sale_id"),
    ("dwh_sales", "lead_id"),
]


def not_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """table_name, column_name, null_rows for the six columns that must never be null."""
    return _union([quality.null_count_report(read_any(spark, source_dir, t), t, c) for t, c in NOT_NULL_PAIRS])


def foreign_key_rules(spark: SparkSession, source_dir: str) -> list[tuple[str, DataFrame, str, dict[str, DataFrame]]]:
    """The eleven keys: child table, its frame and key, and per child column the keys of its parent."""
    leads = tables.read_exported_fact(spark, source_dir, "dwh_leads")
    compounds = tables.read_reference(spark, source_dir, "compounds")
    calendar = dimensions.build_calendar(spark).select("date_id")
    compound_keys = dimensions.compound_dimension(compounds).select("compound_id")
    sale_parents = {
        "lead_id": leads.select("lead_id"),
        "date_of_reservation_id": calendar,
        "date_of_contraction_id": calendar,
        "property_type_id": steps.property_type_distinct(spark, source_dir).select("property_type_id"),
        "compound_id": compound_keys,
    }
    lead_parents = {
        "customer_id": tables.read_reference(spark, source_dir, "customer_profiles").select("customer_id"),
        "user_id": dimensions.user_dimension(tables.read_reference(spark, source_dir, "agents")).select("user_id"),
        "compound_id": compound_keys,
        "lead_type_id": tables.read_reference(spark, source_dir, "lead_types").select("lead_type_id"),
    }
    compound_parents = {
        "area_id": tables.read_reference(spark, source_dir, "areas").select("area_id"),
        "developer_id": dimensions.seed_developers(tables.read_reference(spark, source_dir, "developers")).select("developer_id"),
    }
    return [
        ("dwh_sales", tables.read_exported_fact(spark, source_dir, "dwh_sales"), "sale_id", sale_parents),
        ("dwh_leads", leads, "lead_id", lead_parents),
        ("compounds", compounds, "compound_id", compound_parents),
    ]


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """child_table, child_column, child_key, value for every non-null child key with no parent."""
    rules = foreign_key_rules(spark, source_dir)
    sizes = count_all({f"{table}.{column}": parent for table, _, _, parents in rules for column, parent in parents.items()})
    return _union(
        [quality.orphan_report(child, table, key, parents, {c: sizes[f"{table}.{c}"] for c in parents}) for table, child, key, parents in rules]
    )


INTEGRITY_PRIMARY_KEYS = [
    ("dwh_leads", "lead_id"),
    ("dwh_sales", "sale_id"),
    ("agents", "user_id"),
    ("customer_profiles", "customer_id"),
    ("compounds", "compound_id"),
    ("areas", "area_id"),
    ("developers", "developer_id"),
    ("lead_types", "lead_type_id"),
]


def _primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is null or repeated, counted (one row)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = per_key.where(F.col(key).isNull() | (F.col("n") > 1))
    return bad.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit("primary_key").alias("check_name"), F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "violations"
    )


def warehouse_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """check_name, table_name, column_name, violations: one row per rule, always present (20 rules)."""
    frames = [
        _primary_key_violations(read_any(spark, source_dir, t), t, k) for t, k in INTEGRITY_PRIMARY_KEYS
    ]
    sales = tables.read_exported_fact(spark, source_dir, "dwh_sales")
    frames.append(
        sales.agg(F.count(F.when(F.col("lead_id").isNull(), F.lit(1))).cast("long").alias("violations")).select(
            F.lit("not_null").alias("check_name"), F.lit("dwh_sales").alias("table_name"), F.lit("lead_id").alias("column_name"), "violations"
        )
    )
    for table, child, _key, parents in foreign_key_rules(spark, source_dir):
        counts = quality.orphan_counts(child, parents)
        frames.append(counts.select(F.lit("foreign_key").alias("check_name"), F.lit(table).alias("table_name"), "column_name", "violations"))
    return _union(frames)


# ---------------------------------------------------------------------------
# The same audits in DuckDB SQL over views named like the source tables.
# ---------------------------------------------------------------------------

PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS copies FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in SOURCE_KEYS
)

NOT_NULL_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, c in NOT_NULL_PAIRS
)

# Parent key sets of the eleven foreign keys, as the load builds them.
_PARENTS_SQL = {
    "leads": "SELECT lead_id AS k FROM dwh_leads",
    "calendar": (
        "SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS k FROM "
        "(SELECT unnest(generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS d)"
    ),
    "property_types": "SELECT DISTINCT property_type_id AS k FROM property_sales WHERE property_type_id IS NOT NULL AND property_type IS NOT NULL",
    "compounds": "SELECT compound_id AS k FROM compounds UNION SELECT 0",
    "customers": "SELECT customer_id AS k FROM customer_profiles",
    "users": "SELECT user_id AS k FROM agents UNION SELECT 0",
    "lead_types": "SELECT lead_type_id AS k FROM lead_types",
    "areas": "SELECT area_id AS k FROM areas",
    "developers": "SELECT developer_id AS k FROM developers UNION SELECT unnest([8, 33, 87, 65, 64, 16])",
}

_FOREIGN_KEYS_SQL = [
    ("dwh_sales", "lead_id", "sale_id", "leads"),
    ("dwh_sales", "date_of_reservation_id", "sale_id", "calendar"),
    ("dwh_sales", "date_of_contraction_id", "sale_id", "calendar"),
    ("dwh_sales", "property_type_id", "sale_id", "property_types"),
    ("dwh_sales", "compound_id", "sale_id", "compounds"),
    ("dwh_leads", "customer_id", "lead_id", "customers"),
    ("dwh_leads", "user_id", "lead_id", "users"),
    ("dwh_leads", "compound_id", "lead_id", "compounds"),
    ("dwh_leads", "lead_type_id", "lead_id", "lead_types"),
    ("compounds", "area_id", "compound_id", "areas"),
    ("compounds", "developer_id", "compound_id", "developers"),
]


def _orphans_sql(table: str, column: str, key: str, parent: str) -> str:
    return (
        f"SELECT '{table}' AS child_table, '{column}' AS child_column, CAST({key} AS BIGINT) AS child_key, "
        f"CAST({column} AS BIGINT) AS value FROM {table} WHERE {column} IS NOT NULL "
        f"AND CAST({column} AS BIGINT) NOT IN (SELECT k FROM ({_PARENTS_SQL[parent]}) WHERE k IS NOT NULL)"
    )


FOREIGN_KEY_CHECK_SQL = " UNION ALL ".join(_orphans_sql(*fk) for fk in _FOREIGN_KEYS_SQL)

WAREHOUSE_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    [
        f"SELECT 'primary_key' AS check_name, '{t}' AS table_name, '{k}' AS column_name, "
        f"(SELECT count(*) FROM {t} x WHERE x.{k} IS NULL OR x.{k} IN "
        f"(SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) AS violations"
        for t, k in INTEGRITY_PRIMARY_KEYS
    ]
    + ["SELECT 'not_null', 'dwh_sales', 'lead_id', (SELECT count(*) FROM dwh_sales WHERE lead_id IS NULL)"]
    + [
        f"SELECT 'foreign_key', '{t}', '{c}', (SELECT count(*) FROM ({_orphans_sql(t, c, k, p)}))"
        for t, c, k, p in _FOREIGN_KEYS_SQL
    ]
)


def missed_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source leads that incremental runs can never load, per lead id and reason.

    A run extracts a row only when its updated_at or created_at is after that
    column's mark, so a lead whose every row is at or below both marks (or has
    no timestamp at all) and that the lead fact does not hold is lost for
    good. reason is 'no_timestamps' when none of its rows has a timestamp,
    otherwise 'late'; rows counts its source rows.
    """
    fact = tables.read_exported_fact(spark, source_dir, "dwh_leads")
    marks = incremental.freeze_lead_marks(fact)
    leads = tables.read_leads(spark, source_dir)
    per_lead = leads.groupBy(F.col("id").alias("lead_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.coalesce("created_at", "updated_at")).alias("_stamped"),
        F.max(F.coalesce(incremental.changed_since(marks), F.lit(False))).alias("_loadable"),
    )
    per_lead = per_lead.where(~F.col("_loadable")).join(fact.select("lead_id"), "lead_id", "left_anti")
    reason = F.when(F.col("_stamped") == 0, F.lit("no_timestamps")).otherwise(F.lit("late"))
    return per_lead.select("lead_id", reason.alias("reason"), "rows")


MISSED_LEADS_SQL = (
    "WITH marks AS (SELECT coalesce(max(updated_at), TIMESTAMP '1900-01-01') AS mu, "
    "coalesce(max(created_at), TIMESTAMP '1900-01-01') AS mc FROM dwh_leads), "
    "loadable AS (SELECT DISTINCT id FROM leads, marks WHERE updated_at > mu OR created_at > mc) "
    "SELECT id AS lead_id, CASE WHEN count(coalesce(created_at, updated_at)) = 0 THEN 'no_timestamps' ELSE 'late' END AS reason, "
    "count(*) AS rows FROM leads WHERE id NOT IN (SELECT id FROM loadable) "
    "AND id NOT IN (SELECT lead_id FROM dwh_leads WHERE lead_id IS NOT NULL) GROUP BY id"
)
