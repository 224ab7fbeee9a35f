"""The resync of both facts: the same report as in SQL, repaired facts, and nothing left to do afterwards."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidewater.plans import loads, resync
from tidewater.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    assert_same(resync.warehouse_resync(spark, source), duck(source), resync.WAREHOUSE_RESYNC_SQL)


def test_second_run_changes_nothing_and_bad_keys_keep_their_rows(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    wh = loads.exported_warehouse(spark, source, {"fct_leads": "dwh_leads", "fct_sales": "dwh_sales"})
    before = {r["sale_id"]: r for r in wh.read("fct_sales").collect()}
    leads, sales = tables.read_leads(spark, source), tables.read_sales(spark, source)
    known = sales.where(F.col("id").isin(list(before)) & F.col("lead_id").isNotNull()).dropDuplicates(["id"]).limit(3).collect()
    large, other, repeated = (r["id"] for r in known)
    extra = sales.where(F.col("id") == other).limit(1).withColumn("unit_value", F.lit(77.0))
    again = sales.where(F.col("id") == repeated).limit(1)
    sales = sales.withColumn("unit_value", F.when(F.col("id") == large, 1e300).otherwise(F.col("unit_value"))).unionByName(extra).unionByName(again)
    leads = leads.unionByName(leads.limit(1).withColumns({"id": F.lit(900001).cast("long"), "budget": F.lit(1e12)}))

    first = {(r["table_name"], r["row_key"]): r["action"] for r in resync.resync(wh, leads, sales).collect()}
    assert first["fct_sales", large] == first["fct_sales", other] == first["fct_leads", 900001] == "rejected"
    assert first.get(("fct_sales", repeated)) != "rejected"
    after = {r["sale_id"]: r for r in wh.read("fct_sales").collect()}
    assert after[large] == before[large] and after[other] == before[other] and set(before) <= set(after)
    assert wh.read("fct_leads").where("lead_id = 900001").count() == 0

    second = {(r["table_name"], r["row_key"]): r["action"] for r in resync.resync(wh, leads, sales).collect()}
    assert second == {k: a for k, a in first.items() if a in ("rejected", "not_in_source")}
