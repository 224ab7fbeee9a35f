"""Counts over the source read as a stream: leads per day and hourly reservations per compound.

``daily_lead_counts`` keeps no row out as late: a streaming aggregation by
(day, lead id) counts rows in the state store, and each micro-batch appends
the pairs whose count changed. Counts only grow, so the current count of a
pair is the largest one appended; the per-day result (distinct leads, rows)
is a batch query over the appended pairs, and does not depend on arrival
order or batch boundaries.

``hourly_reservations`` bounds lateness with a watermark on the reservation
time: rows older than the watermark when they arrive are dropped, and each
(compound, hour) count is appended as it changes, read back the same way.

Appending keeps each micro-batch's write proportional to what changed in
it, never to everything counted so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import model
from tidewater.functions.dates import instant_wall_clock, wall_clock_instant
from tidewater.session import new_work_dir
from tidewater.sources import tables
from tidewater.sources.warehouse import Warehouse
from tidewater.streaming.sink import append_batch, run_to_end, start_stateful, stream_source

DAY_LEAD_DDL = "day date, lead_id bigint, rows bigint"
HOURLY_DDL = "compound_id bigint, hour timestamp_ntz, reservations bigint"
DEFAULT_LATENESS = "2 hours"


def latest_counts(appended: DataFrame, keys: list[str], count: str) -> DataFrame:
    """The current count per key: the largest appended, since counts only grow (null keys group together)."""
    return appended.groupBy(*keys).agg(F.max(count).alias(count))


def start_daily_lead_counts(spark: SparkSession, source_path: str, wh: Warehouse, files_per_batch: int | None = None):
    source = stream_source(spark, source_path, model.SOURCE_LEADS_DDL, files_per_batch)
    pairs = (
        source.where(F.col("created_at").isNotNull())
        .groupBy(F.col("created_at").cast("date").alias("day"), F.col("id").alias("lead_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    writer = (
        pairs.writeStream.outputMode("update")
        .option("checkpointLocation", f"{wh.root}/_streams/daily_lead_counts")
        .foreachBatch(append_batch(wh, "day_lead_rows", "daily_lead_counts"))
    )
    return start_stateful(writer, spark)


def daily_counts(wh: Warehouse) -> DataFrame:
    """day, leads (distinct lead ids created that day), rows (rows created that day)."""
    pairs = latest_counts(wh.read("day_lead_rows"), ["day", "lead_id"], "rows")
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("leads"), F.sum("rows").cast("long").alias("rows"))


def daily_lead_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_work_dir(spark, "stream"), {"day_lead_rows": DAY_LEAD_DDL})
    run_to_end(start_daily_lead_counts(spark, tables.table_path(source_dir, "leads"), wh))
    return daily_counts(wh)


def start_hourly_reservations(
    spark: SparkSession, source_path: str, wh: Warehouse, lateness: str = DEFAULT_LATENESS, files_per_batch: int | None = None
):
    source = stream_source(spark, source_path, model.SOURCE_SALES_DDL, files_per_batch)
    timed = source.where(F.col("date_of_reservation").isNotNull()).withColumn("event_time", wall_clock_instant("date_of_reservation"))
    hourly = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "compound_id")
        .agg(F.count(F.lit(1)).alias("reservations"))
        .select("compound_id", instant_wall_clock(F.col("w.start")).alias("hour"), "reservations")
    )
    writer = (
        hourly.writeStream.outputMode("update")
        .option("checkpointLocation", f"{wh.root}/_streams/hourly_reservations")
        .foreachBatch(append_batch(wh, "hourly_reservations", "hourly_reservations"))
    )
    return start_stateful(writer, spark)


def late_reservations_stream(spark: SparkSession, source_dir: str, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """compound_id, hour, reservations from the sales stream, rows later than ``lateness`` dropped."""
    wh = Warehouse(spark, new_work_dir(spark, "stream"), {"hourly_reservations": HOURLY_DDL})
    run_to_end(start_hourly_reservations(spark, tables.table_path(source_dir, "property_sales"), wh, lateness))
    return hourly_counts(wh)


def hourly_counts(wh: Warehouse) -> DataFrame:
    """compound_id, hour, reservations: the current count of each (compound, hour)."""
    return latest_counts(wh.read("hourly_reservations"), ["compound_id", "hour"], "reservations").select(
        "compound_id", "hour", "reservations"
    )



# DuckDB statement of the per-day counts over a view named leads.
DAILY_LEAD_COUNTS_SQL = (
    "SELECT CAST(created_at AS DATE) AS day, count(DISTINCT id) AS leads, count(*) AS rows "
    "FROM leads WHERE created_at IS NOT NULL GROUP BY 1"
)
