"""Sales appended to the sale fact from the source read as a stream, exactly once.

Rows with a reservation date are cleaned and shaped like the batch load.
Each micro-batch keeps one copy of a sale id, skips ids already in the fact
and is appended as one new folder, committed with its batch id so that a
replay after a restart is a no-op. The stream itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import model
from tidewater.operators import clean, merge
from tidewater.operators.clean import to_table_types
from tidewater.plans import checks, load
from tidewater.plans.batches import CLEANED_SALES_SQL
from tidewater.session import new_work_dir
from tidewater.sources import tables
from tidewater.sources.warehouse import Warehouse
from tidewater.streaming.sink import already_committed, commit_meta, run_to_end, stream_source

STREAM = "sales_append"


def shaped(sales: DataFrame) -> DataFrame:
    cleaned = clean.transform_sales(clean.project_sales(sales.where(F.col("date_of_reservation").isNotNull())))
    return to_table_types(clean.shape_sale_fact(cleaned), model.WAREHOUSE_DDL["fct_sales"])


def append_batch(wh: Warehouse, stream: str = STREAM):
    """A foreachBatch function appending each micro-batch's unseen sales to fct_sales, once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if already_committed(wh, "fct_sales", stream, batch_id):
            return
        unique = batch.dropDuplicates(["sale_id"]).persist()
        unseen = merge.skip_stored(unique, wh.read("fct_sales"), "sale_id")
        folder, rows, observed = wh.write_observed("fct_sales", unseen, load.sales_mark_stats())
        unique.unpersist()
        previous = wh.current("fct_sales")
        paths = [*(previous.paths if previous else ()), *([folder] if rows else [])]
        total = (previous.rows if previous else 0) + rows
        meta = load.later_sales_mark(previous, observed) | commit_meta(wh, "fct_sales", stream, batch_id)
        after = wh.publish("fct_sales", paths, total, meta)
        checks.record_change(wh, previous, after, wh.read_paths("fct_sales", [folder]), rows)

    return write


def start_sales_append(spark: SparkSession, source_path: str, wh: Warehouse, files_per_batch: int | None = None):
    source = stream_source(spark, source_path, model.SOURCE_SALES_DDL, files_per_batch)
    return (
        shaped(source).writeStream.outputMode("append")
        .option("checkpointLocation", f"{wh.root}/_streams/{STREAM}")
        .foreachBatch(append_batch(wh))
        .trigger(availableNow=True)
        .start()
    )


def sales_stream_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the source sales onto the exported sale fact and return the fact afterwards."""
    wh = Warehouse(spark, new_work_dir(spark, "stream"))
    wh.adopt("fct_sales", [tables.table_path(source_dir, "dwh_sales")])
    run_to_end(start_sales_append(spark, tables.table_path(source_dir, "property_sales"), wh))
    return wh.read("fct_sales")


# DuckDB statement of the final sale fact when no sale id repeats in the source:
# the stored sales plus every cleaned, dated source sale not stored yet.
SALES_STREAM_APPEND_SQL = (
    "SELECT CAST(sale_id AS INTEGER) AS sale_id, CAST(lead_id AS INTEGER) AS lead_id, "
    "CAST(date_of_reservation_id AS INTEGER) AS date_of_reservation_id, "
    "CAST(date_of_contraction_id AS INTEGER) AS date_of_contraction_id, "
    "CAST(property_type_id AS INTEGER) AS property_type_id, CAST(compound_id AS INTEGER) AS compound_id, "
    "CAST(unit_value AS INTEGER) AS unit_value, CAST(expected_value AS INTEGER) AS expected_value, "
    "CAST(actual_value AS INTEGER) AS actual_value, CAST(years_of_payment AS DECIMAL(4,1)) AS years_of_payment, "
    "sale_category FROM dwh_sales UNION ALL "
    "SELECT CAST(sale_id AS INTEGER), CAST(lead_id AS INTEGER), "
    "CAST(year(date_of_reservation) * 10000 + month(date_of_reservation) * 100 + day(date_of_reservation) AS INTEGER), "
    "CAST(year(date_of_contraction) * 10000 + month(date_of_contraction) * 100 + day(date_of_contraction) AS INTEGER), "
    "CAST(property_type_id AS INTEGER), CAST(compound_id AS INTEGER), CAST(unit_value AS INTEGER), "
    "CAST(expected_value AS INTEGER), CAST(actual_value AS INTEGER), "
    "CAST(round(years_of_payment, 1) AS DECIMAL(4,1)), sale_category "
    f"FROM ({CLEANED_SALES_SQL}) WHERE date_of_reservation IS NOT NULL "
    "AND sale_id NOT IN (SELECT sale_id FROM dwh_sales WHERE sale_id IS NOT NULL)"
)
