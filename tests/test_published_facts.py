"""Whatever publishes a fact keeps what the next daily load needs: ranges, marks, stream positions and check results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.consistent import write_consistent_copy
from tidewater.plans import checks, load, loads, quarantine, ranges, resync
from tidewater.sources import tables
from tidewater.sources.warehouse import Warehouse
from tidewater.streaming import leads, sales
from tidewater.streaming.sink import run_to_end


@pytest.fixture(scope="module")
def source(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("consistent"))
    write_consistent_copy(spark, f"{data_dir}/odd", folder)
    return folder


def quarantined(spark, source, wh):
    quarantine.run_quarantined_load(spark, load.read_sources(spark, source), wh)


def resynced(spark, source, wh):
    resync.resync(wh, tables.read_leads(spark, source), tables.read_sales(spark, source))


def streamed(spark, source, wh):
    run_to_end(leads.start_leads_upsert(spark, tables.table_path(source, "leads"), wh))
    run_to_end(sales.start_sales_append(spark, tables.table_path(source, "property_sales"), wh))


def upserted(spark, source, wh):
    from tidewater.plans.batches import cleaned_leads

    loads.load_lead_fact(wh, cleaned_leads(spark, source).where("lead_id % 7 = 0"))


@pytest.mark.parametrize("job", [quarantined, resynced, streamed, upserted])
def test_a_daily_load_goes_on_from_any_publish(spark, source, tmp_path, monkeypatch, job):
    monkeypatch.setattr(ranges, "LEAD_RANGE_SIZE", 200)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    sources = load.read_sources(spark, source, True)
    early = load.known_by(sources, "2023-06-30")
    early.sales = early.sales.join(early.leads.select(F.col("id").alias("lead_id")), "lead_id", "left_semi").select(*early.sales.columns)
    assert load.run_load(spark, early, wh, build_reference=True).published
    job(spark, source, wh)
    first = wh.current("fct_leads")
    assert len(first.meta["ranges"]) > 3 and "reservation_key" in wh.current("fct_sales").meta
    assert load.lead_marks_of(wh, None) == load.incremental.freeze_lead_marks(wh.read("fct_leads"))
    assert load.sales_mark_of(wh, None) == load.incremental.freeze_sales_mark(wh.read("fct_sales"))
    for table in checks.FACTS:
        record = wh.check_record(table, wh.current(table).number)
        assert record["violations"] == 0 and record["folder"] is None

    # One known lead changes: its range alone is written, and no fact is checked as a whole.
    unchecked = lambda *a, **b: pytest.fail("a whole fact was scanned")
    monkeypatch.setattr(checks, "unlinked_stored_rows", unchecked)
    known = wh.read("fct_leads").select(F.col("lead_id").cast("long").alias("id"))
    changed = sources.leads.join(known, "id", "left_semi").where("customer_id is not null").orderBy("id").limit(1)
    sources.leads = changed.withColumn("updated_at", F.lit("2035-01-01").cast("timestamp_ntz")).select(*sources.leads.columns)
    sources.sales = sources.sales.limit(0)
    assert load.run_load(spark, sources, wh).published
    after = wh.current("fct_leads")
    assert len(set(first.paths) - set(after.paths)) == 1 and len(after.paths) == len(first.paths)

    if job is streamed:
        # The last micro-batch comes again after the daily load: it must not overwrite newer leads.
        batch = int(first.meta["stream_batch"][leads.STREAM])
        leads.upsert_batch(wh)(spark.createDataFrame([], leads.winners(load.clean.project_leads(tables.read_leads(spark, source))).schema), batch)
        assert wh.current("fct_leads") == after


def test_rows_that_break_a_rule_are_remembered(spark, source, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load.run_load(spark, load.read_sources(spark, source, True), wh, build_reference=True)
    before = wh.current("fct_leads")
    bad = wh.read("fct_leads").orderBy("lead_id").limit(2).withColumn("user_id", F.lit(-9))
    after = ranges.upsert_leads(wh, bad, 2)
    checks.record_change(wh, before, after, bad, 2)
    faults = checks.stored_faults(wh, "fct_leads", checks.published_states(wh))
    assert faults.count == 2 and faults.passed and faults.rows.where("user_id = -9").count() == 2
