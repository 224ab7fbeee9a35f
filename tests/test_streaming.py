"""Streaming jobs give the batch result whatever the arrival order, batch split or restarts."""

from __future__ import annotations

import tempfile

import pytest

from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidewater import model
from tidewater.operators.clean import shape_lead_fact, to_table_types
from tidewater.plans.batches import cleaned_leads
from tidewater.sources import tables
from tidewater.sources.warehouse import Warehouse
from tidewater.streaming import counts, leads, sales
from tidewater.streaming.sink import run_to_end


def _split(df, folder: str, parts: int, seed: int) -> list[str]:
    """Write ``df`` as ``parts`` files of shuffled rows; return their paths in arrival order."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    paths = []
    for p in range(parts):
        path = f"{folder}/part-{p:03d}"
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage_files(spark, paths: list[str], inbox: str) -> None:
    """Move the given single-file folders' Parquet files into the stream's inbox folder."""
    for i, path in enumerate(paths):
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(inbox)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_leads_stream_matches_batch_across_restarts(spark, data_dir):
    source = f"{data_dir}/odd"
    work = tempfile.mkdtemp(prefix="tidewater-stream-test-")
    paths = _split(tables.read_leads(spark, source), f"{work}/parts", 6, seed=7)
    inbox = f"{work}/inbox"
    wh = Warehouse(spark, f"{work}/wh")
    # Half the files arrive, the query stops, the rest arrive, the query restarts.
    _stage_files(spark, paths[:3], inbox)
    run_to_end(leads.start_leads_upsert(spark, inbox, wh, files_per_batch=1))
    _stage_files(spark, paths[3:], inbox)
    run_to_end(leads.start_leads_upsert(spark, inbox, wh, files_per_batch=2))
    # A restart with nothing new changes nothing.
    run_to_end(leads.start_leads_upsert(spark, inbox, wh))
    expected = to_table_types(shape_lead_fact(cleaned_leads(spark, source)), model.WAREHOUSE_DDL["fct_leads"])
    assert _rows(wh.read("fct_leads")) == _rows(expected)


def test_sales_stream_appends_each_sale_once(spark, data_dir):
    source = f"{data_dir}/odd"
    work = tempfile.mkdtemp(prefix="tidewater-stream-test-")
    paths = _split(tables.read_sales(spark, source), f"{work}/parts", 4, seed=3)
    inbox = f"{work}/inbox"
    wh = Warehouse(spark, f"{work}/wh")
    wh.adopt("fct_sales", [tables.table_path(source, "dwh_sales")])
    _stage_files(spark, paths[:2], inbox)
    run_to_end(sales.start_sales_append(spark, inbox, wh, files_per_batch=1))
    _stage_files(spark, paths[2:], inbox)
    run_to_end(sales.start_sales_append(spark, inbox, wh, files_per_batch=1))
    run_to_end(sales.start_sales_append(spark, inbox, wh))
    fact = wh.read("fct_sales")
    assert fact.groupBy("sale_id").count().where("count > 1").count() == 0
    stored = tables.read_exported_fact(spark, source, "dwh_sales").select("sale_id")
    wanted = (
        tables.read_sales(spark, source)
        .where(F.col("date_of_reservation").isNotNull())
        .select(F.col("id").alias("sale_id"))
        .unionByName(stored)
        .distinct()
    )
    assert fact.count() == wanted.count()
    # Stored rows are untouched.
    old = to_table_types(tables.read_exported_fact(spark, source, "dwh_sales"), model.WAREHOUSE_DDL["fct_sales"])
    assert old.exceptAll(fact).count() == 0


def test_daily_lead_counts_match_sql(spark, data_dir):
    source = f"{data_dir}/odd"
    assert_same(counts.daily_lead_counts_stream(spark, source), duck(source), counts.DAILY_LEAD_COUNTS_SQL)


def test_late_reservations_are_dropped_after_the_watermark(spark):
    work = tempfile.mkdtemp(prefix="tidewater-stream-test-")
    cols = model.columns(model.SOURCE_SALES_DDL)

    def sale(i, ts, compound):
        row = {c: None for c in cols}
        row.update(id=i, date_of_reservation=ts, compound_id=compound)
        return tuple(row[c] for c in cols)

    import datetime as dt

    # Four made-up sales of one compound: two on time, then one too late and one within the bound.
    t = dt.datetime(2024, 1, 1, 10, 15)
    first = [sale(1, t, 7), sale(2, t + dt.timedelta(hours=5), 7)]
    late = [sale(3, t + dt.timedelta(minutes=5), 7), sale(4, t + dt.timedelta(hours=4, minutes=30), 7)]
    schema = model.SOURCE_SALES_DDL
    inbox = f"{work}/inbox"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(inbox)
    wh = Warehouse(spark, f"{work}/wh", {"hourly_reservations": counts.HOURLY_DDL})
    run_to_end(counts.start_hourly_reservations(spark, inbox, wh, "1 hour"))
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(inbox)
    run_to_end(counts.start_hourly_reservations(spark, inbox, wh, "1 hour"))
    got = {(r["hour"].hour, r["reservations"]) for r in counts.hourly_counts(wh).collect()}
    # The watermark reached 14:15 after the first batch: the 10:20 sale is dropped, the 14:45 one counted.
    assert got == {(10, 1), (14, 1), (15, 1)}


@pytest.mark.parametrize("query,sql", [(leads.leads_stream_upsert, leads.LEADS_STREAM_UPSERT_SQL), (sales.sales_stream_append, sales.SALES_STREAM_APPEND_SQL)], ids=["leads", "sales"])
def test_streams_match_sql(spark, data_dir, query, sql):
    source = f"{data_dir}/sf0.001"
    assert_same(query(spark, source), duck(source), sql)


def test_daily_counts_independent_of_batches_and_restarts(spark, data_dir):
    source = f"{data_dir}/odd"
    work = tempfile.mkdtemp(prefix="tidewater-stream-test-")
    paths = _split(tables.read_leads(spark, source), f"{work}/parts", 5, seed=11)
    inbox = f"{work}/inbox"
    wh = Warehouse(spark, f"{work}/wh", {"day_lead_rows": counts.DAY_LEAD_DDL})
    _stage_files(spark, paths[:2], inbox)
    run_to_end(counts.start_daily_lead_counts(spark, inbox, wh, files_per_batch=1))
    _stage_files(spark, paths[2:], inbox)
    run_to_end(counts.start_daily_lead_counts(spark, inbox, wh, files_per_batch=1))
    assert_same(counts.daily_counts(wh), duck(source), counts.DAILY_LEAD_COUNTS_SQL)
