"""A resync of both stored facts with the whole source.

Daily runs only see rows after their marks and never change a stored sale, so
late, missed and later edited rows stay away. The resync compares every source
row with what is stored and repairs the difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import model
from tidewater.operators import clean
from tidewater.operators.clean import to_table_types
from tidewater.plans import checks, load, loads, quarantine, ranges
from tidewater.plans.batches import CLEANED_LEADS_SQL, CLEANED_SALES_SQL
from tidewater.session import new_work_dir
from tidewater.sources import tables
from tidewater.sources.warehouse import Warehouse


def _wanted(cleaned: DataFrame, shaped: DataFrame, key: str, fits: Column, table: str) -> DataFrame:
    """``key`` and ``wanted``, the row as its fact stores it, for each source row; null where a value does not fit."""
    ddl = model.WAREHOUSE_DDL[table]
    rows = to_table_types(shaped.where(fits), ddl).select(F.col(key).cast("long").alias("row_key"), F.struct(*model.columns(ddl)).alias("wanted"))
    nothing = F.lit(None).cast(rows.schema["wanted"].dataType).alias("wanted")
    return rows.unionByName(cleaned.where(~fits).select(F.col(key).alias("row_key"), nothing))


def wanted_leads(leads: DataFrame) -> DataFrame:
    """One row per source lead."""
    cleaned = clean.transform_leads(quarantine._within_long(clean.project_leads(leads), ["budget"]))
    numbers = ["lead_id", "customer_id", *[c for c in model.LEAD_FACT_COLUMNS if c in model.LEAD_INTEGER_COLUMNS]]
    return _wanted(cleaned, clean.shape_lead_fact(cleaned), "lead_id", ~quarantine._overflows(cleaned, numbers), "fct_leads")


def wanted_sales(sales: DataFrame) -> DataFrame:
    """One row per source sale; null where its rows differ once shaped."""
    cleaned = clean.transform_sales(quarantine._within_long(clean.project_sales(sales), ["unit_value", "expected_value", "actual_value"]))
    numbers = ["sale_id", "lead_id", "property_type_id", "compound_id", "unit_value", "expected_value", "actual_value", "years_of_payment"]
    fits = ~quarantine._overflows(cleaned, numbers)
    rows = _wanted(cleaned, clean.shape_sale_fact(cleaned), "sale_id", fits, "fct_sales")
    one = F.min("wanted").eqNullSafe(F.max("wanted")) & (F.count("wanted") == F.count(F.lit(1)))
    return rows.groupBy("row_key").agg(F.when(one, F.min("wanted")).alias("wanted"))


def compare(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """``row_key``, ``action`` (null where nothing changes) and ``row``, the fact's new row (null where it has none)."""
    key = F.col(stored.columns[0]).cast("long").alias("row_key")
    both = wanted.withColumn("in_source", F.lit(True)).join(stored.select(key, F.struct(*stored.columns).alias("stored")), "row_key", "full_outer")
    action = (
        F.when(F.col("in_source").isNull(), "not_in_source")
        .when(F.col("wanted").isNull(), "rejected")
        .when(F.col("stored").isNull(), "inserted")
        .when(~F.col("wanted").eqNullSafe(F.col("stored")), "replaced")
    )
    return both.select("row_key", action.alias("action"), F.coalesce("wanted", "stored").alias("row"))


def with_known_leads(wanted: DataFrame, lead_fact: DataFrame) -> DataFrame:
    """Wanted sales, without the rows of those whose lead is null or not in the lead fact."""
    lead = F.col("wanted.lead_id")
    # Sales without a lead need no partner; a key of their own spreads them over all tasks.
    asked = wanted.withColumn("lead_key", F.coalesce(lead.cast("long"), -1 - F.abs(F.xxhash64("row_key")) % 2**40 - 2**40))
    known = lead_fact.select(F.col("lead_id").cast("long").alias("lead_key"), F.lit(True).alias("known")).distinct()
    return asked.join(known, "lead_key", "left").select("row_key", F.when(F.col("known") & lead.isNotNull(), F.col("wanted")).alias("wanted"))


def resync(wh: Warehouse, leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Brings both facts in line with the source rows and publishes them, leads first.

    Returns ``table_name``, ``row_key`` and ``action`` for each key that is not
    simply unchanged. ``rejected`` keys keep their stored row: a value does not
    fit its column, the source rows of a sale contradict each other, or the
    sale's lead is unknown. Stored rows that the source lacks stay
    (``not_in_source``). Running it again inserts and replaces nothing, and a
    fact without a difference keeps its version.
    """
    compared, changed, counts, written = {}, {}, {}, {}
    known_leads = wh.read("fct_leads")
    for table in ("fct_leads", "fct_sales"):
        wanted = wanted_leads(leads) if table == "fct_leads" else with_known_leads(wanted_sales(sales), known_leads)
        # Compared once: the new version and the report both read the result.
        path = new_work_dir(wh.spark, f"resync-{table}")
        compare(wanted, wh.read(table)).write.parquet(path)
        compared[table] = wh.spark.read.parquet(path)
        changed[table] = to_table_types(compared[table].where(F.col("action").isin("inserted", "replaced")).select("row.*"), wh.ddl[table])
        counts[table] = changed[table].count()
        if table == "fct_leads" and counts[table]:
            # Only the lead-id ranges with a difference are written anew.
            written[table] = ranges.write_upsert(wh, ranges.plan_upsert(wh, wh.read(table), changed[table], counts[table]))
            known_leads = wh.read_paths(table, written[table][0])
        elif counts[table]:
            folder, rows, marks = wh.write_observed(table, compared[table].where(F.col("row").isNotNull()).select("row.*"), load.sales_mark_stats())
            written[table] = [folder], rows, marks
    before = {table: wh.current(table) for table in written}
    after = {table: wh.publish(table, *new) for table, new in written.items()}
    for table, version in after.items():
        checks.record_change(wh, before[table], version, changed[table], counts[table])
    reports = [rows.where(F.col("action").isNotNull()).select(F.lit(table).alias("table_name"), "row_key", "action") for table, rows in compared.items()]
    return reports[0].unionByName(reports[1])


def warehouse_resync(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported warehouse brought in line with the whole source; returns what happened to each key."""
    wh = loads.exported_warehouse(spark, source_dir, {"fct_leads": "dwh_leads", "fct_sales": "dwh_sales"})
    return resync(wh, tables.read_leads(spark, source_dir), tables.read_sales(spark, source_dir))


def _changes_sql(table: str, key: str, wanted: str, stored: str, rejected: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, CAST(coalesce(w.{key}, s.{key}) AS BIGINT) AS row_key, CASE WHEN w.{key} IS NULL THEN 'not_in_source' "
        f"WHEN w.{key} IN (SELECT {key} FROM {rejected}) THEN 'rejected' WHEN s.{key} IS NULL THEN 'inserted' ELSE 'replaced' END AS action "
        f"FROM (SELECT DISTINCT ON ({key}) * FROM {wanted}) w FULL JOIN {stored} s ON w.{key} = s.{key} "
        f"WHERE w IS DISTINCT FROM s OR w.{key} IN (SELECT {key} FROM {rejected})"
    )


# The same report in DuckDB SQL over views named like the source tables, whose values all fit.
WAREHOUSE_RESYNC_SQL = (
    f"WITH wanted_leads AS ({loads._LEAD_FACT_TYPED_SQL.format(frame=loads._LEAD_FACT_SQL.format(frame=CLEANED_LEADS_SQL))}), "
    f"stored_leads AS ({loads._LEAD_FACT_TYPED_SQL.format(frame='SELECT * FROM dwh_leads')}), "
    f"wanted_sales AS (SELECT DISTINCT * FROM ({loads._sale_fact_typed_sql(CLEANED_SALES_SQL)})), "
    f"stored_sales AS ({loads._DWH_SALES_TYPED_SQL}), no_leads AS (SELECT lead_id FROM wanted_leads WHERE false), "
    "known AS (SELECT lead_id FROM wanted_leads UNION SELECT lead_id FROM stored_leads), "
    "bad_sales AS (SELECT sale_id FROM wanted_sales GROUP BY sale_id HAVING count(*) > 1 UNION "
    "SELECT sale_id FROM wanted_sales WHERE lead_id IS NULL OR lead_id NOT IN (SELECT lead_id FROM known)) "
    + _changes_sql("fct_leads", "lead_id", "wanted_leads", "stored_leads", "no_leads")
    + " UNION ALL "
    + _changes_sql("fct_sales", "sale_id", "wanted_sales", "stored_sales", "bad_sales")
)
