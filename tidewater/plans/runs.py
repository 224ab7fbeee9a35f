"""Whole runs of the daily load, each into a warehouse of its own.

Each function takes the folder of source tables and writes its warehouse
under the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is shared storage; every call gets a new folder, so calls never
interfere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import load, replay
from tidewater.session import new_work_dir
from tidewater.sources.warehouse import Warehouse

BACKFILL_DDL = "run_date date, leads_batch_rows bigint, sales_batch_rows bigint, violations bigint, published boolean"


def incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One daily run on top of the exported warehouse; returns the per-table report."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    load.bootstrap_from_exports(spark, source_dir, wh)
    prepared = load.run_load(spark, load.read_sources(spark, source_dir), wh)
    return load.report(spark, prepared)


def initial_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """First run into an empty warehouse: reference dimensions, calendar, then every lead and sale."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    prepared = load.run_load(spark, load.read_sources(spark, source_dir, with_reference=True), wh, build_reference=True)
    return load.report(spark, prepared)


def _run_day(spark: SparkSession, sources: load.Sources, wh: Warehouse, day: dt.date) -> tuple:
    prepared = load.run_load(spark, load.known_by(sources, day.isoformat()), wh)
    row = (day, prepared.extracted_rows["leads"], prepared.extracted_rows["sales"], sum(prepared.violations.values()), prepared.published)
    return row


def daily_backfill(spark: SparkSession, source_dir: str, wh: Warehouse, start: str, end: str, keyed: bool = True) -> DataFrame:
    """Run the daily load once per day from ``start`` to ``end`` in order, each seeing the rows known by then.

    With ``keyed``, a streak of days that would not publish (and so leave
    the warehouse as it is) is evaluated in one day-keyed pass
    (``tidewater.plans.replay``); the first day that would publish, and the
    days after a publishing run, run as ordinary loads.
    """
    sources = load.read_sources(spark, source_dir)
    day = dt.date.fromisoformat(start)
    last = dt.date.fromisoformat(end)
    rows = []
    use_pass = keyed
    while day <= last:
        if use_pass:
            results = replay.evaluate_days(spark, sources, wh, day, last)
            publishing = [r for r in results if r.violations == 0]
            stop = publishing[0].run_date if publishing else None
            rows += [(r.run_date, r.leads_batch_rows, r.sales_batch_rows, r.violations, False) for r in results if stop is None or r.run_date < stop]
            if stop is None:
                break
            day = stop
        row = _run_day(spark, sources, wh, day)
        rows.append(row)
        # After a failing run the warehouse is unchanged again: the next days can share one pass.
        use_pass = keyed and not row[4]
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, BACKFILL_DDL)


def daily_backfill_replay(spark: SparkSession, source_dir: str, start: str = "2024-07-01", end: str = "2024-12-31") -> DataFrame:
    """Replay the second half of 2024 day by day on top of the exported warehouse."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    load.bootstrap_from_exports(spark, source_dir, wh)
    return daily_backfill(spark, source_dir, wh, start, end)
