"""Declared-schema reads bind by name and refuse missing or mistyped columns; the location-based entry point runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater import model
from tidewater.plans import load
from tidewater.sources import tables


def test_columns_bind_by_name_in_any_order(spark, data_dir, tmp_path):
    source = tables.read_leads(spark, f"{data_dir}/sf0.001")
    reordered = source.select(*reversed(source.columns))
    folder = tmp_path / "src"
    reordered.write.parquet(str(folder / "leads.parquet"))
    back = tables.read_leads(spark, str(folder))
    assert back.columns == model.columns(model.SOURCE_LEADS_DDL)
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_missing_column_is_named(spark, data_dir, tmp_path):
    source = tables.read_leads(spark, f"{data_dir}/sf0.001").drop("campaign")
    source.write.parquet(str(tmp_path / "leads.parquet"))
    with pytest.raises(tables.SchemaMismatch, match="campaign"):
        tables.read_leads(spark, str(tmp_path))


def test_mistyped_column_is_named(spark, data_dir, tmp_path):
    source = tables.read_leads(spark, f"{data_dir}/sf0.001").withColumn("budget", F.col("budget").cast("string"))
    source.write.parquet(str(tmp_path / "leads.parquet"))
    with pytest.raises(tables.SchemaMismatch, match="budget"):
        tables.read_leads(spark, str(tmp_path))


def test_daily_load_entry_point_takes_locations(spark, data_dir, tmp_path):
    report = load.run_daily_load(spark, f"{data_dir}/sf0.001", str(tmp_path / "warehouse"), build_reference=True)
    rows = {r["table_name"]: r for r in report.collect()}
    assert set(rows) == set(model.WAREHOUSE_TABLES)
    assert len({r["published"] for r in rows.values()}) == 1
    assert rows["fct_leads"]["batch_rows"] > 0 and rows["dim_date"]["batch_rows"] == 2557
