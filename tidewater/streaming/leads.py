"""The lead fact maintained from the source leads read as a stream.

Each arriving row is projected and filled, then a streaming aggregation
keeps, per lead id, the single winning version under the load's order
(latest ``updated_at``, nulls last, then the smallest remaining values). The
winner is encoded as one sortable struct so that ``min`` picks it: every
column contributes a null flag (false sorts first) and its value, with
``updated_at`` negated to sort descending. The state store holds one struct
per lead, and the result therefore does not depend on arrival order or
micro-batch boundaries.

Each micro-batch's changed winners are classified, cast and upserted into
the lead fact, with the batch id recorded in the commit (see ``sink``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import model
from tidewater.functions.dates import wall_clock_micros
from tidewater.functions.text import with_call_time_label
from tidewater.operators import clean
from tidewater.operators.clean import to_table_types
from tidewater.plans import checks, ranges
from tidewater.plans.batches import CLEANED_LEADS_SQL
from tidewater.session import new_work_dir
from tidewater.sources import tables
from tidewater.sources.warehouse import Warehouse
from tidewater.streaming.sink import already_committed, commit_meta, run_to_end, start_stateful, stream_source

STREAM = "leads_upsert"


def winner_key(columns: list[str]) -> Column:
    """A struct whose natural ascending order is the survivor order of the lead dedup."""
    parts: list[Column] = []
    newest_first = -wall_clock_micros("updated_at")
    parts += [F.col("updated_at").isNull().alias("k_null_updated_at"), newest_first.alias("k_updated_at")]
    for c in columns:
        if c in ("lead_id", "updated_at"):
            continue
        parts += [F.col(c).isNull().alias(f"k_null_{c}"), F.col(c).alias(f"k_{c}")]
    # Its exact value for the row; all other columns are read from the key parts.
    return F.struct(*parts, F.col("updated_at"))


def winners(filled: DataFrame) -> DataFrame:
    """lead_id and its winning filled row, as a (streaming or batch) aggregation."""
    columns = filled.columns
    best = filled.groupBy("lead_id").agg(F.min(winner_key(columns)).alias("best"))
    kept = {"lead_id": F.col("lead_id"), "updated_at": F.col("best.updated_at")}
    return best.select(*[kept.get(c, F.col(f"best.k_{c}")).alias(c) for c in columns])


def finish(winning: DataFrame) -> DataFrame:
    """Classify and cast winning rows, and bind them to the lead fact's columns and types."""
    classified = with_call_time_label(winning, "time_to_call", "time_to_call")
    return to_table_types(clean.shape_lead_fact(clean.cast_leads(classified)), model.WAREHOUSE_DDL["fct_leads"])


def upsert_batch(wh: Warehouse, stream: str = STREAM):
    """A foreachBatch function upserting each micro-batch's winners into fct_leads, once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if already_committed(wh, "fct_leads", stream, batch_id):
            return
        changed = finish(batch).persist()
        n = changed.count()
        if n:
            # Only the lead-id ranges that the batch touches are rewritten.
            before = wh.current("fct_leads")
            after = ranges.upsert_leads(wh, changed, n, commit_meta(wh, "fct_leads", stream, batch_id))
            checks.record_change(wh, before, after, changed, n)
        changed.unpersist()

    return write


def start_leads_upsert(spark: SparkSession, source_path: str, wh: Warehouse, files_per_batch: int | None = None):
    """Start the stream from ``source_path`` (a Parquet file or folder of lead exports) into ``wh``."""
    source = stream_source(spark, source_path, model.SOURCE_LEADS_DDL, files_per_batch)
    best = winners(clean.fill_lead_defaults(clean.project_leads(source)))
    writer = (
        best.writeStream.outputMode("update")
        .option("checkpointLocation", f"{wh.root}/_streams/{STREAM}")
        .foreachBatch(upsert_batch(wh))
    )
    return start_stateful(writer, spark)


def leads_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream every source lead into an empty lead fact and return the fact once all have arrived."""
    wh = Warehouse(spark, new_work_dir(spark, "stream"))
    run_to_end(start_leads_upsert(spark, tables.table_path(source_dir, "leads"), wh))
    return wh.read("fct_leads")


# DuckDB statement of the final lead fact: every source lead cleaned, in fact shape and types.
LEADS_STREAM_UPSERT_SQL = (
    "SELECT CAST(lead_id AS INTEGER) AS lead_id, CAST(customer_id AS INTEGER) AS customer_id, "
    "CAST(user_id AS INTEGER) AS user_id, CAST(compound_id AS INTEGER) AS compound_id, "
    "CAST(lead_type_id AS INTEGER) AS lead_type_id, CAST(budget AS INTEGER) AS budget, is_buyer, is_seller, "
    "is_commercial, is_merged, do_not_call, CAST(meeting_flag AS INTEGER) AS meeting_flag, lead_source, campaign, "
    "method_of_contact, status_name, time_to_call, created_at, updated_at, date_of_last_request, "
    f"date_of_last_contact FROM ({CLEANED_LEADS_SQL})"
)
