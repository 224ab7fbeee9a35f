"""The daily load: publish only when every check passes, restart without cleanup, reruns change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.consistent import write_consistent_copy
from tidewater import model
from tidewater.operators.clean import project_leads, shape_lead_fact, to_table_types, transform_leads
from tidewater.plans import load
from tidewater.sources import tables
from tidewater.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def consistent(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("consistent"))
    write_consistent_copy(spark, f"{data_dir}/odd", folder)
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _report(spark, prepared):
    return {r["table_name"]: r for r in load.report(spark, prepared).collect()}


def test_first_load_publishes_everything(spark, consistent, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    prepared = load.run_load(spark, load.read_sources(spark, consistent, True), wh, build_reference=True)
    report = _report(spark, prepared)
    assert prepared.published and all(r["published"] for r in report.values())
    assert all(r["violations"] == 0 for r in report.values())
    assert report["dim_date"]["rows_after"] == 2557
    assert report["dim_developer"]["rows_after"] == wh.read("dim_developer").count()
    # Leads with neither timestamp never pass the marks, even into an empty warehouse.
    leads = tables.read_leads(spark, consistent).where(F.col("created_at").isNotNull() | F.col("updated_at").isNotNull())
    expected = to_table_types(shape_lead_fact(transform_leads(project_leads(leads))), model.WAREHOUSE_DDL["fct_leads"])
    assert _rows(wh.read("fct_leads")) == _rows(expected)
    sales = spark.read.parquet(f"{consistent}/property_sales.parquet").where(F.col("date_of_reservation").isNotNull())
    assert report["fct_sales"]["rows_after"] == sales.count() == wh.read("fct_sales").count()


def test_failing_checks_publish_nothing(spark, data_dir, tmp_path):
    source = f"{data_dir}/odd"
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load.bootstrap_from_exports(spark, source, wh)
    versions = {t: wh.current(t) for t in model.WAREHOUSE_TABLES}
    prepared = load.run_load(spark, load.read_sources(spark, source), wh)
    assert not prepared.published
    assert sum(prepared.violations.values()) > 0
    assert {t: wh.current(t) for t in model.WAREHOUSE_TABLES} == versions


def test_calendar_grows_with_later_sales(spark, consistent, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    sources = load.read_sources(spark, consistent, True)
    load.run_load(spark, sources, wh, build_reference=True)
    days = _rows(wh.read("dim_date"))
    late = F.lit("2027-02-03 10:00:00").cast("timestamp_ntz")
    first = sources.sales.where("date_of_reservation is not null").limit(1)
    sources.sales = first.withColumns({"id": F.lit(987654321).cast("long"), "date_of_reservation": late})
    refused = load.run_load(spark, sources, wh)
    assert not refused.published and refused.violations["fct_sales"] == 1
    grown = load.run_load(spark, sources, wh, calendar=(model.CALENDAR_START, "2027-12-31"))
    assert grown.published and wh.read("fct_sales").where("date_of_reservation_id = 20270203").count() == 1
    after = _rows(wh.read("dim_date"))
    assert set(days) <= set(after) and len(after) == len(days) + 365


def test_violations_are_counted_as_planted(spark, consistent, tmp_path):
    sources = load.read_sources(spark, consistent, True)
    day = lambda text: F.lit(text).cast("timestamp_ntz")
    known = {c: F.lit(sources.reference[t].where(f"{c} is not null").first()[c]) for t, c in (("customer_profiles", "customer_id"), ("agents", "user_id"), ("compounds", "compound_id"))}
    lead = sources.leads.limit(1).withColumns({**known, "created_at": day("2024-01-01"), "updated_at": day("2024-01-01")})
    leads = [{}, {"customer_id": -5}, {"user_id": -5}, {"compound_id": -5, "customer_id": -5}]
    for i, broken in enumerate(leads):
        sources.leads = sources.leads.unionByName(lead.withColumns({"id": F.lit(800000 + i), **{c: F.lit(v) for c, v in broken.items()}}))
    dates = {"date_of_reservation": day("2024-01-02"), "date_of_contraction": day("2024-01-03")}
    sale = sources.sales.limit(1).withColumns({**dates, "lead_id": F.lit(800000), "compound_id": known["compound_id"]})
    sales = [
        {"id": 1}, {"id": 2, "lead_id": None}, {"id": 3, "lead_id": -5, "compound_id": -5}, {"id": 4}, {"id": 4},
        {"id": 5, "date_of_reservation": day("2027-01-01")}, {"id": 6, "date_of_contraction": day("2019-12-31")},
    ]
    for broken in sales:
        row = {**broken, "id": 900000 + broken["id"]}
        sources.sales = sources.sales.unionByName(sale.withColumns({c: v if c.startswith("date") else F.lit(v) for c, v in row.items()}))
    extra = spark.createDataFrame([(-1, "a", -7, -7), (-2, "b", None, -7), (-3, "c", None, None)], "compound_id long, name string, area_id long, developer_id long")
    sources.reference["compounds"] = sources.reference["compounds"].unionByName(extra)
    agents = spark.createDataFrame([(-1, "a", "x"), (-1, "b", "x"), (-2, "c", "x")], "user_id long, name string, department string")
    sources.reference["agents"] = sources.reference["agents"].unionByName(agents)
    prepared = load.run_load(spark, sources, Warehouse(spark, str(tmp_path / "wh")), build_reference=True)
    # Three leads; a sale without lead, one with two faults, two that share an id, two outside the calendar.
    planted = {"fct_leads": 3, "fct_sales": 6, "dim_compound": 2, "dim_user": 2}
    assert {t: n for t, n in prepared.violations.items() if n} == planted and not prepared.published


def test_rerun_leaves_sales_alone_and_empty_batch_changes_nothing(spark, consistent, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    sources = load.read_sources(spark, consistent, True)
    load.run_load(spark, sources, wh, build_reference=True)
    sales_version = wh.current("fct_sales")
    leads_before = wh.rows("fct_leads")
    again = load.run_load(spark, sources, wh)
    assert again.published
    assert wh.current("fct_sales") == sales_version
    assert wh.rows("fct_leads") == leads_before
    nothing = load.Sources(sources.leads.limit(0), sources.sales.limit(0))
    versions = {t: wh.current(t) for t in model.WAREHOUSE_TABLES}
    load.run_load(spark, nothing, wh)
    assert {t: wh.current(t) for t in model.WAREHOUSE_TABLES} == versions


@pytest.mark.parametrize("stop_after", [[], ["dim_lead_type", "dim_property_type"], ["dim_lead_type", "dim_property_type", "fct_leads"]])
def test_restart_completes_a_stopped_run(spark, consistent, tmp_path, stop_after):
    sources = load.read_sources(spark, consistent, True)
    first = load.known_by(sources, "2023-06-30")
    # Reference run: day one, then the rest, uninterrupted.
    ref = Warehouse(spark, str(tmp_path / "ref"))
    load.run_load(spark, first, ref, build_reference=True)
    load.run_load(spark, sources, ref)
    # Same, but the second run stops after publishing only some tables.
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load.run_load(spark, first, wh, build_reference=True)
    stopped = load.prepare_load(spark, sources, wh)
    load.publish_load(stopped, stop_after)
    load.run_load(spark, sources, wh)
    for table in ["fct_leads", "fct_sales", "dim_lead_type", "dim_property_type"]:
        assert _rows(wh.read(table)) == _rows(ref.read(table)), table


@pytest.mark.parametrize("consistent_data", [False, True])
def test_incremental_checks_equal_full_checks(spark, data_dir, consistent, tmp_path, consistent_data):
    from tidewater.plans import checks

    wh = Warehouse(spark, str(tmp_path / "wh"))
    if consistent_data:
        sources = load.read_sources(spark, consistent, True)
        load.run_load(spark, load.known_by(sources, "2023-06-30"), wh, build_reference=True)
    else:
        source = f"{data_dir}/odd"
        load.bootstrap_from_exports(spark, source, wh)
        sources = load.read_sources(spark, source)
    prepared = load.prepare_load(spark, sources, wh)
    full, _ = checks.check_new_state(wh, prepared.states, prepared.published_states, full=True, remember=False)
    assert prepared.violations == full


def test_lead_ranges_rewrite_only_touched_folders(spark, consistent, tmp_path, monkeypatch):
    from tidewater.plans import ranges

    sources = load.read_sources(spark, consistent, True)
    seen = load.known_by(sources, "2023-06-30")
    # The first run sees only sales of leads it sees, so that it publishes.
    visible = seen.leads.select(F.col("id").alias("lead_id"))
    early = load.Sources(seen.leads, seen.sales.join(visible, "lead_id", "left_semi").select(*seen.sales.columns), sources.reference)
    later = sources
    # Reference: the default range size puts every lead of these tables in one folder.
    ref = Warehouse(spark, str(tmp_path / "ref"))
    load.run_load(spark, early, ref, build_reference=True)
    load.run_load(spark, later, ref)
    # Small ranges: the second run must reuse the folders of ranges it does not touch.
    monkeypatch.setattr(ranges, "LEAD_RANGE_SIZE", 500)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load.run_load(spark, early, wh, build_reference=True)
    first = wh.current("fct_leads")
    assert first is not None and len(first.meta["ranges"]) > 3
    load.run_load(spark, later, wh)
    second = wh.current("fct_leads")
    reused = set(first.paths) & set(second.paths)
    assert reused and len(reused) < len(second.paths)
    assert _rows(wh.read("fct_leads")) == _rows(ref.read("fct_leads"))
    assert second.rows == wh.read("fct_leads").count()
    assert load.lead_marks_of(wh, wh.read("fct_leads")) == load.lead_marks_of(ref, ref.read("fct_leads"))


@pytest.mark.parametrize("folder", ["odd", "consistent"])
def test_keyed_replay_equals_day_by_day(spark, data_dir, consistent, tmp_path, folder):
    from tidewater.plans import runs

    source = consistent if folder == "consistent" else f"{data_dir}/{folder}"
    results = {}
    for keyed in (False, True):
        wh = Warehouse(spark, str(tmp_path / f"wh-{keyed}"))
        if folder == "consistent":
            load.run_load(spark, load.known_by(load.read_sources(spark, source, True), "2024-06-25"), wh, build_reference=True)
        else:
            load.bootstrap_from_exports(spark, source, wh)
        report = runs.daily_backfill(spark, source, wh, "2024-06-28", "2024-07-06", keyed=keyed)
        results[keyed] = sorted(tuple(r) for r in report.collect())
        results[(keyed, "facts")] = (_rows(wh.read("fct_leads")), _rows(wh.read("fct_sales")))
    assert results[True] == results[False]
    assert results[(True, "facts")] == results[(False, "facts")]
