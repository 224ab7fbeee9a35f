"""Sale date keys that are no real date: null in the mart, and without a say in the sales mark."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidewater.operators import incremental
from tidewater.plans import load, mart
from tidewater.sources import tables
from tidewater.sources.warehouse import Warehouse


def test_unreal_dates_are_null_and_do_not_move_the_mark(spark, data_dir, tmp_path):
    source = Path(data_dir) / "sf0.001"
    for file in source.glob("*.parquet"):
        if file.name != "dwh_sales.parquet":
            (tmp_path / file.name).symlink_to(file)
    stored = tables.read_exported_fact(spark, str(source), "dwh_sales")
    first = stored.agg(F.min("sale_id")).first()[0]
    # One stored sale gets the made-up key of the 31st of February, later than all real ones.
    key = F.when(F.col("sale_id") == first, F.lit(20250231)).otherwise(F.col("date_of_reservation_id"))
    stored.withColumn("date_of_reservation_id", key.cast("int")).coalesce(1).write.parquet(str(tmp_path / "written"))
    next((tmp_path / "written").glob("*.parquet")).rename(tmp_path / "dwh_sales.parquet")

    wide = mart.sales_mart(spark, str(tmp_path))
    assert wide.count() == stored.count() and wide.filter(F.col("sale_id") == first).first()["reservation_date"] is None
    assert_same(wide, duck(str(tmp_path)), mart.SALES_MART_SQL)

    changed = tables.read_exported_fact(spark, str(tmp_path), "dwh_sales")
    assert incremental.sales_mark(changed).first()[0] == dt.date(2024, 6, 30)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.adopt("fct_sales", [tables.table_path(str(tmp_path), "dwh_sales")], observe=load.sales_mark_stats())
    assert load.sales_mark_of(wh, wh.read("fct_sales")).day == "2024-06-30"
