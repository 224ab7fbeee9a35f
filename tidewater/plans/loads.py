"""Single-table loads: staging, dimension upserts, the lead-fact upsert and the sale-fact append.

Each load writes a complete new version of its table (or, for the sale
fact, one appended folder) and publishes it atomically in a warehouse. The
functions taking a source folder start a warehouse of their own from the
exported tables, under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import model
from tidewater.operators import clean, dimensions, merge, quality
from tidewater.operators.clean import to_table_types
from tidewater.plans import checks, ranges, steps
from tidewater.plans.batches import CLEANED_LEADS_SQL, CLEANED_SALES_SQL, cleaned_leads, cleaned_sales
from tidewater.session import new_work_dir
from tidewater.sources import tables
from tidewater.sources.warehouse import Version, Warehouse


class RepeatedKey(ValueError):
    """A key occurs more than once among rows to append."""


def stage_replace(wh: Warehouse, table: str, batch: DataFrame) -> Version | None:
    """Replace a staging table with ``batch`` as one version; an empty batch leaves it as it was."""
    folder, rows = wh.write_data(table, to_table_types(batch, wh.ddl[table]))
    if rows == 0:
        return wh.current(table)
    return wh.publish(table, [folder], rows)


def load_lead_type_dimension(wh: Warehouse, cleaned_leads: DataFrame) -> DataFrame:
    """Stage the derived (id, label) pairs and publish the upserted lead-type dimension."""
    stage_replace(wh, "stg_lead_type", dimensions.lead_type_pairs(cleaned_leads))
    pairs = wh.read("stg_lead_type")
    if wh.rows("stg_lead_type"):
        wh.replace("dim_lead_type", dimensions.upsert_lead_types(wh.read("dim_lead_type"), pairs))
    return wh.read("dim_lead_type")


def load_property_type_dimension(wh: Warehouse, cleaned: DataFrame) -> DataFrame:
    """Stage the derived (id, label) pairs and publish the upserted property-type dimension."""
    stage_replace(wh, "stg_property_type", dimensions.property_type_pairs(cleaned))
    pairs = wh.read("stg_property_type")
    if wh.rows("stg_property_type"):
        wh.replace("dim_property_type", dimensions.upsert_property_types(wh.read("dim_property_type"), pairs))
    return wh.read("dim_property_type")


def load_lead_fact(wh: Warehouse, cleaned_leads: DataFrame) -> DataFrame:
    """Stage the shaped batch, then publish the lead fact with new leads inserted and known ones replaced.

    Only the lead-id ranges that the batch touches are written anew.
    """
    stage_replace(wh, "stg_leads", clean.shape_lead_fact(cleaned_leads))
    n = wh.rows("stg_leads")
    if n:
        batch = to_table_types(wh.read("stg_leads"), model.WAREHOUSE_DDL["fct_leads"])
        before = wh.current("fct_leads")
        checks.record_change(wh, before, ranges.upsert_leads(wh, batch, n), batch, n)
    return wh.read("fct_leads")


def shaped_sales(cleaned: DataFrame) -> DataFrame:
    """Cleaned sales in sale-fact shape and types (date keys, payment years half up)."""
    return to_table_types(clean.shape_sale_fact(cleaned), model.WAREHOUSE_DDL["fct_sales"])


def append_sales(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Append fact-shaped sales as one new folder; a sale_id repeated in the batch fails with nothing published.

    Returns the appended rows.
    """
    folder, rows = wh.write_data("fct_sales", batch)
    if quality.repeated_keys(wh.read_paths("fct_sales", [folder]), "sale_id").limit(1).count():
        raise RepeatedKey("a sale_id occurs more than once among the sales to append")
    if rows:
        previous = wh.current("fct_sales")
        paths = [*(previous.paths if previous else ()), folder]
        wh.publish("fct_sales", paths, (previous.rows if previous else 0) + rows)
    return wh.read_paths("fct_sales", [folder])


def exported_warehouse(spark: SparkSession, source_dir: str, tables_to_adopt: dict[str, str]) -> Warehouse:
    """A new warehouse whose tables start as the given exported files (warehouse table -> source table)."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    for table, source in tables_to_adopt.items():
        wh.adopt(table, [tables.table_path(source_dir, source)])
    return wh


def staging_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned leads batch in fact shape, written as the leads staging table and read back."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    stage_replace(wh, "stg_leads", clean.shape_lead_fact(steps.transform_leads(spark, source_dir)))
    return wh.read("stg_leads")


def sales_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned source sale not yet stored, appended to the exported sale fact; returns the appended rows."""
    wh = exported_warehouse(spark, source_dir, {"fct_sales": "dwh_sales"})
    # The source's row count (from Parquet metadata) bounds the batch's keys.
    bound = tables.read_sales(spark, source_dir).count()
    batch = merge.skip_stored(shaped_sales(cleaned_sales(spark, source_dir)), wh.read("fct_sales"), "sale_id", key_bound=bound)
    return append_sales(wh, batch)


def warehouse_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported sale fact bound to the sale-fact schema (a missing table reads as empty)."""
    wh = exported_warehouse(spark, source_dir, {"fct_sales": "dwh_sales"})
    return wh.read("fct_sales")


def load_lead_type_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = exported_warehouse(spark, source_dir, {"dim_lead_type": "lead_types"})
    return load_lead_type_dimension(wh, steps.transform_leads(spark, source_dir))


def load_property_type_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    return load_property_type_dimension(wh, steps.transform_sales(spark, source_dir))


def load_fct_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = exported_warehouse(spark, source_dir, {"fct_leads": "dwh_leads"})
    return load_lead_fact(wh, steps.transform_leads(spark, source_dir))


def load_fct_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = exported_warehouse(spark, source_dir, {"fct_sales": "dwh_sales"})
    append_sales(wh, shaped_sales(steps.transform_sales(spark, source_dir)))
    return wh.read("fct_sales")


def leads_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned lead (no mark) upserted into the exported lead fact."""
    target = to_table_types(tables.read_exported_fact(spark, source_dir, "dwh_leads"), model.WAREHOUSE_DDL["fct_leads"])
    batch = to_table_types(clean.shape_lead_fact(cleaned_leads(spark, source_dir)), model.WAREHOUSE_DDL["fct_leads"])
    # The source's row count (from Parquet metadata) bounds the batch's distinct keys.
    return merge.upsert(target, batch, "lead_id", tables.read_leads(spark, source_dir).count())


LOAD_COUNTS_DDL = "table_name string, rows_loaded bigint"


def load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each step of a daily run loads: leads (inserts plus updates), new sales and derived labels."""
    leads = steps.transform_leads(spark, source_dir)
    sales = steps.transform_sales(spark, source_dir)
    parts = [
        leads.agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit("fct_leads").alias("table_name"), "rows_loaded"),
        sales.agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit("fct_sales").alias("table_name"), "rows_loaded"),
        dimensions.lead_type_pairs(leads)
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
        .select(F.lit("dim_lead_type").alias("table_name"), "rows_loaded"),
        dimensions.property_type_pairs(sales)
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
        .select(F.lit("dim_property_type").alias("table_name"), "rows_loaded"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("rows_loaded").cast("long"))


# ---------------------------------------------------------------------------
# The single-table loads in DuckDB SQL over views named like the source tables.
# ---------------------------------------------------------------------------

_LEAD_FACT_SQL = (
    "SELECT lead_id, customer_id, user_id, compound_id, lead_type_id, budget, is_buyer, is_seller, is_commercial, "
    "is_merged, do_not_call, meeting_flag, lead_source, campaign, method_of_contact, status_name, time_to_call, "
    "created_at, updated_at, date_of_last_request, date_of_last_contact FROM ({frame})"
)
_LEAD_FACT_TYPED_SQL = (
    "SELECT CAST(lead_id AS INTEGER) AS lead_id, CAST(customer_id AS INTEGER) AS customer_id, "
    "CAST(user_id AS INTEGER) AS user_id, CAST(compound_id AS INTEGER) AS compound_id, "
    "CAST(lead_type_id AS INTEGER) AS lead_type_id, CAST(budget AS INTEGER) AS budget, is_buyer, is_seller, "
    "is_commercial, is_merged, do_not_call, CAST(meeting_flag AS INTEGER) AS meeting_flag, lead_source, campaign, "
    "method_of_contact, status_name, time_to_call, created_at, updated_at, date_of_last_request, "
    "date_of_last_contact FROM ({frame})"
)


def _sale_fact_typed_sql(frame: str) -> str:
    def key(c: str) -> str:
        return f"CAST(year({c}) * 10000 + month({c}) * 100 + day({c}) AS INTEGER)"

    return (
        f"SELECT CAST(sale_id AS INTEGER) AS sale_id, CAST(lead_id AS INTEGER) AS lead_id, "
        f"{key('date_of_reservation')} AS date_of_reservation_id, {key('date_of_contraction')} AS date_of_contraction_id, "
        "CAST(property_type_id AS INTEGER) AS property_type_id, CAST(compound_id AS INTEGER) AS compound_id, "
        "CAST(unit_value AS INTEGER) AS unit_value, CAST(expected_value AS INTEGER) AS expected_value, "
        "CAST(actual_value AS INTEGER) AS actual_value, CAST(round(years_of_payment, 1) AS DECIMAL(4,1)) AS years_of_payment, "
        f"sale_category FROM ({frame})"
    )


def _upsert_sql(target: str, batch: str, key: str) -> str:
    return f"SELECT * FROM ({target}) t WHERE t.{key} NOT IN (SELECT {key} FROM ({batch})) UNION ALL SELECT * FROM ({batch})"


_DWH_SALES_TYPED_SQL = (
    "SELECT CAST(sale_id AS INTEGER) AS sale_id, CAST(lead_id AS INTEGER) AS lead_id, "
    "CAST(date_of_reservation_id AS INTEGER) AS date_of_reservation_id, "
    "CAST(date_of_contraction_id AS INTEGER) AS date_of_contraction_id, "
    "CAST(property_type_id AS INTEGER) AS property_type_id, CAST(compound_id AS INTEGER) AS compound_id, "
    "CAST(unit_value AS INTEGER) AS unit_value, CAST(expected_value AS INTEGER) AS expected_value, "
    "CAST(actual_value AS INTEGER) AS actual_value, CAST(years_of_payment AS DECIMAL(4,1)) AS years_of_payment, "
    "sale_category FROM dwh_sales"
)

STAGING_REPLACE_SQL = _LEAD_FACT_SQL.format(frame=steps.TRANSFORM_LEADS_SQL)
WAREHOUSE_CONFORM_SQL = _DWH_SALES_TYPED_SQL
SALES_APPEND_SQL = (
    f"SELECT * FROM ({_sale_fact_typed_sql(CLEANED_SALES_SQL)}) "
    "WHERE sale_id NOT IN (SELECT sale_id FROM dwh_sales WHERE sale_id IS NOT NULL)"
)
LOAD_FCT_SALES_SQL = f"{_DWH_SALES_TYPED_SQL} UNION ALL {_sale_fact_typed_sql(steps.TRANSFORM_SALES_SQL)}"
LOAD_FCT_LEADS_SQL = _upsert_sql(
    _LEAD_FACT_TYPED_SQL.format(frame="SELECT * FROM dwh_leads"),
    _LEAD_FACT_TYPED_SQL.format(frame=_LEAD_FACT_SQL.format(frame=steps.TRANSFORM_LEADS_SQL)),
    "lead_id",
)
LEADS_UPSERT_SQL = _upsert_sql(
    _LEAD_FACT_TYPED_SQL.format(frame="SELECT * FROM dwh_leads"),
    _LEAD_FACT_TYPED_SQL.format(frame=_LEAD_FACT_SQL.format(frame=CLEANED_LEADS_SQL)),
    "lead_id",
)


def _label_pairs_sql(frame: str, key: str, label: str) -> str:
    return (
        f"SELECT {key}, coalesce(min({label}) FILTER (WHERE {label} <> 'None'), min({label})) AS {label} "
        f"FROM ({frame}) WHERE {key} IS NOT NULL AND {label} IS NOT NULL GROUP BY {key}"
    )


LOAD_LEAD_TYPE_DIM_SQL = (
    f"WITH batch AS ({_label_pairs_sql(steps.TRANSFORM_LEADS_SQL, 'lead_type_id', 'lead_type')}) "
    "SELECT CAST(coalesce(b.lead_type_id, t.lead_type_id) AS INTEGER) AS lead_type_id, "
    "CASE WHEN b.lead_type_id IS NOT NULL THEN b.lead_type ELSE t.lead_type END AS lead_type, t.description "
    "FROM lead_types t FULL OUTER JOIN batch b ON b.lead_type_id = t.lead_type_id"
)
LOAD_PROPERTY_TYPE_DIM_SQL = (
    "SELECT CAST(property_type_id AS INTEGER) AS property_type_id, property_type FROM ("
    + _label_pairs_sql(steps.TRANSFORM_SALES_SQL, "property_type_id", "property_type")
    + ")"
)
LOAD_COUNTS_SQL = (
    f"SELECT 'fct_leads' AS table_name, count(*) AS rows_loaded FROM ({steps.TRANSFORM_LEADS_SQL}) "
    f"UNION ALL SELECT 'fct_sales', count(*) FROM ({steps.TRANSFORM_SALES_SQL}) "
    f"UNION ALL SELECT 'dim_lead_type', count(*) FROM ({_label_pairs_sql(steps.TRANSFORM_LEADS_SQL, 'lead_type_id', 'lead_type')}) "
    f"UNION ALL SELECT 'dim_property_type', count(*) FROM ({_label_pairs_sql(steps.TRANSFORM_SALES_SQL, 'property_type_id', 'property_type')})"
)
