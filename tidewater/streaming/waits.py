"""Streams that wait: sales for their leads, and leads for their first contact.

Both keep what they wait for in state and let the event time end the wait.
Event time only moves with the data, so a stream that is closed for good, as
a finished table is, gets a last tick: a row in a folder of its own that
carries nothing but a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater import model
from tidewater.functions.dates import instant_wall_clock, wall_clock_instant, wall_clock_micros
from tidewater.session import new_work_dir
from tidewater.sources import tables
from tidewater.sources.warehouse import Warehouse
from tidewater.streaming.sink import append_batch, run_to_end, start_stateful, stream_source

MATCHES = {"sale_matches": "sale_id bigint, lead_id bigint, date_of_reservation timestamp_ntz, matched boolean, lead_source string, campaign string"}
REPORTS = {"uncontacted_leads": "lead_id bigint, created_at timestamp_ntz, due_at timestamp_ntz"}
#: A sale and its lead may be so far apart, and rows of either may come so late.
MATCH_HOURS, MATCH_LATENESS = 60 * 24, "7 days"
CONTACT_HOURS, CONTACT_LATENESS = 7 * 24, "1 day"
TICK = "at timestamp"
NO_LEAD = -(2**63)
#: Leads wait for their contact in so many parts, as one call of Python per lead takes far longer than its work.
#: Stored state depends on the number: a stream started with another one cannot go on.
LEAD_PARTS = 1024
#: What a part keeps of each lead, times in microseconds. A reported lead counts as contacted at ``REPORTED``, so it is never due again.
LEAD_TIMES = ["id", "created", "contact"]
NEVER, REPORTED = 2**63 - 1, -(2**63)


def tick(wh: Warehouse, stream: str, at: str) -> None:
    """Moves a stream's event time to ``at`` (a wall-clock time), less its lateness, at its next start."""
    _tick_folder(wh, stream, wall_clock_instant(F.lit(at).cast("timestamp_ntz")))


def _tick_folder(wh: Warehouse, stream: str, at=None) -> str:
    """The folder of a stream's ticks, which exists from the first start on."""
    folder = f"{wh.root}/_ticks/{stream}"
    rows = wh.spark.range(0 if at is None else 1).select((F.lit(None).cast("timestamp") if at is None else at).alias("at"))
    rows.write.mode("append").parquet(folder)
    return folder


def _ticks(wh: Warehouse, stream: str, time: str) -> DataFrame:
    return wh.spark.readStream.schema(TICK).parquet(_tick_folder(wh, stream)).select(F.col("at").alias(time))


def start_reservation_matches(spark: SparkSession, leads_path: str, sales_path: str, wh: Warehouse, files_per_batch: int | None = None):
    """Matches each sale with a lead row of its lead created within 60 days of the reservation, whichever comes first.

    An unmatched sale is reported once no lead row in time can come any more;
    those without a lead or date need not wait (see ``start_unlinked_sales``).
    """
    leads = stream_source(spark, leads_path, model.SOURCE_LEADS_DDL, files_per_batch).where("created_at is not null")
    leads = leads.select(F.col("id").alias("id"), "lead_source", "campaign", wall_clock_instant("created_at").alias("created"))
    # Both sides' ticks need the same lead, which no row has: Spark drops what can't match before it takes its time.
    ticks = _ticks(wh, "sale_matches", "created").withColumn("id", F.lit(NO_LEAD))
    leads = leads.unionByName(ticks, allowMissingColumns=True).withWatermark("created", MATCH_LATENESS)
    sales = stream_source(spark, sales_path, model.SOURCE_SALES_DDL, files_per_batch).where("lead_id is not null and date_of_reservation is not null")
    sales = sales.select(F.col("id").alias("sale_id"), "lead_id", wall_clock_instant("date_of_reservation").alias("reserved"))
    ticks = _ticks(wh, "sale_matches", "reserved").withColumn("lead_id", F.lit(NO_LEAD))
    sales = sales.unionByName(ticks, allowMissingColumns=True).withWatermark("reserved", MATCH_LATENESS)
    near = F.expr(f"id = lead_id AND created >= reserved - INTERVAL {MATCH_HOURS} HOURS AND created <= reserved + INTERVAL {MATCH_HOURS} HOURS")
    met = sales.join(leads, near, "left_outer")
    found = met.select("sale_id", "lead_id", instant_wall_clock(F.col("reserved")).alias("date_of_reservation"), F.col("id").isNotNull().alias("matched"), "lead_source", "campaign")
    writer = found.writeStream.outputMode("append").option("checkpointLocation", f"{wh.root}/_streams/sale_matches")
    return start_stateful(writer.foreachBatch(append_batch(wh, "sale_matches", "sale_matches")), spark)


def start_unlinked_sales(spark: SparkSession, sales_path: str, wh: Warehouse, files_per_batch: int | None = None):
    """Reports sales without a lead or a reservation date as unmatched when they come."""
    sales = stream_source(spark, sales_path, model.SOURCE_SALES_DDL, files_per_batch).where("lead_id is null or date_of_reservation is null")
    none = F.lit(None).cast("string")
    found = sales.select(F.col("id").alias("sale_id"), "lead_id", "date_of_reservation", F.lit(False).alias("matched"), none.alias("lead_source"), none.alias("campaign"))
    writer = found.writeStream.outputMode("append").option("checkpointLocation", f"{wh.root}/_streams/unlinked_sales")
    return writer.foreachBatch(append_batch(wh, "sale_matches", "unlinked_sales")).trigger(availableNow=True).start()


def reservation_matches(wh: Warehouse) -> DataFrame:
    """One row per sale reported so far. Of several lead rows that match a sale, the greatest labels are shown."""
    sale = ["sale_id", "lead_id", "date_of_reservation"]
    best = wh.read("sale_matches").where("sale_id is not null").groupBy(*sale).agg(F.max(F.struct("matched", "lead_source", "campaign")).alias("m"))
    return best.select(*sale, "m.*")


def reservation_match_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source sale with its lead's source and campaign, both tables read as streams to their end."""
    wh = Warehouse(spark, new_work_dir(spark, "stream"), MATCHES)
    leads, sales = (tables.table_path(source_dir, name) for name in ("leads", "property_sales"))
    run_to_end(start_unlinked_sales(spark, sales, wh))
    run_to_end(start_reservation_matches(spark, leads, sales, wh))
    tick(wh, "sale_matches", "9000-01-01")
    run_to_end(start_reservation_matches(spark, leads, sales, wh))
    return reservation_matches(wh)


RESERVATION_MATCH_SQL = (
    "SELECT DISTINCT id AS sale_id, lead_id, date_of_reservation, EXISTS (SELECT 1 FROM leads l WHERE l.id = s.lead_id "
    "AND l.created_at BETWEEN s.date_of_reservation - INTERVAL 60 DAY AND s.date_of_reservation + INTERVAL 60 DAY) AS matched FROM property_sales s"
)


def _earliest(rows: np.ndarray) -> np.ndarray:
    """One row of ``LEAD_TIMES`` per lead, with the earliest of its times."""
    rows = rows[np.argsort(rows[:, 0])]
    first = np.append(True, rows[1:, 0] != rows[:-1, 0])
    return np.minimum.reduceat(rows, np.flatnonzero(first))


def _due_leads(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keeps the creation and first contact of a part of the leads, and reports those whose time has run out without one."""
    known = [np.frombuffer(stored, "int64").reshape(-1, len(LEAD_TIMES)) for stored in state.getOption or ()]
    new = [np.column_stack([frame[name].to_numpy("int64") for name in LEAD_TIMES]) for frame in frames]
    leads = _earliest(np.concatenate([*known, *new]))
    lead_id, created, contact = leads.T
    due = np.where(created == NEVER, NEVER, created + CONTACT_HOURS * 3_600_000_000)
    waits = contact > due
    over = waits & (due // 1000 < state.getCurrentWatermarkMs())
    if over.any():
        yield pd.DataFrame({"lead_id": lead_id[over], "created": created[over], "due": due[over]})
        contact[over] = REPORTED
    state.update((leads.tobytes(),))
    if (waits & ~over).any():
        state.setTimeoutTimestamp(int(due[waits & ~over].min()) // 1000)


def start_uncontacted_leads(spark: SparkSession, source_path: str, wh: Warehouse, files_per_batch: int | None = None):
    """Reports each lead that nobody contacted within seven days of its creation, as soon as it falls due."""
    source = stream_source(spark, source_path, model.SOURCE_LEADS_DDL, files_per_batch)
    event = lambda time, contacted: F.struct(F.col(time).alias("at"), F.lit(contacted).alias("contacted"))
    events = source.select("id", F.explode(F.array(event("created_at", False), event("date_of_last_contact", True))).alias("e")).where("e.at is not null")
    micros = wall_clock_micros("e.at")
    events = events.select("id", F.when(~F.col("e.contacted"), micros).alias("created"), F.when(F.col("e.contacted"), micros).alias("contact"), wall_clock_instant("e.at").alias("at"))
    events = events.unionByName(_ticks(wh, "uncontacted_leads", "at"), allowMissingColumns=True).withWatermark("at", CONTACT_LATENESS)
    # Ticks are events of no lead. They must pass here, as a filter would drop them before their time is taken.
    # No number may be null, as pandas would turn its column into floats, which cannot hold every id.
    whole = [F.coalesce(F.col(name), F.lit(none)).alias(name) for name, none in zip(LEAD_TIMES, (NO_LEAD, NEVER, NEVER))]
    events = events.select(*whole, "at").withColumn("part", F.pmod(F.hash("id"), F.lit(LEAD_PARTS)))
    due = events.groupBy("part").applyInPandasWithState(
        _due_leads, "lead_id long, created long, due long", "leads binary", "append", GroupStateTimeout.EventTimeTimeout
    )
    clock = lambda micros: instant_wall_clock(F.timestamp_micros(micros))
    found = due.select(F.nullif("lead_id", F.lit(NO_LEAD)).alias("lead_id"), clock("created").alias("created_at"), clock("due").alias("due_at"))
    writer = found.writeStream.outputMode("append").option("checkpointLocation", f"{wh.root}/_streams/uncontacted_leads")
    return start_stateful(writer.foreachBatch(append_batch(wh, "uncontacted_leads", "uncontacted_leads")), spark)


def uncontacted_leads_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leads that fell due without a contact up to the latest time in the source."""
    wh = Warehouse(spark, new_work_dir(spark, "stream"), REPORTS)
    path = tables.table_path(source_dir, "leads")
    run_to_end(start_uncontacted_leads(spark, path, wh))
    end = tables.read_leads(spark, source_dir).agg(F.max(F.greatest("created_at", "date_of_last_contact")).alias("end"))
    last = end.select(F.col("end").cast("string"), (F.col("end") + F.expr(f"INTERVAL {CONTACT_LATENESS}") + F.expr("INTERVAL 1 SECOND")).cast("string")).first()
    if last[0] is not None:
        tick(wh, "uncontacted_leads", last[1])
        run_to_end(start_uncontacted_leads(spark, path, wh))
    return wh.read("uncontacted_leads").where(F.col("due_at") <= F.lit(last[0]).cast("timestamp_ntz"))


UNCONTACTED_LEADS_SQL = (
    "WITH l AS (SELECT id AS lead_id, min(created_at) AS created_at, min(date_of_last_contact) AS contact FROM leads GROUP BY 1) "
    "SELECT lead_id, created_at, created_at + INTERVAL 7 DAY FROM l "
    "WHERE created_at + INTERVAL 7 DAY <= (SELECT greatest(max(created_at), max(date_of_last_contact)) FROM leads) "
    "AND (contact IS NULL OR contact > created_at + INTERVAL 7 DAY)"
)
