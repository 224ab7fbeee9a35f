"""The quarantined load diverts exactly the rows its DuckDB statement names, and publishes the rest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidewater.plans import load, quarantine
from tidewater.sources.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_diverted_keys_match_sql(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    assert_same(quarantine.quarantine_bad_rows(spark, source), duck(source), quarantine.QUARANTINE_BAD_ROWS_SQL)


def test_rest_publishes_and_stored_rows_stay(spark, data_dir, tmp_path):
    source = f"{data_dir}/odd"
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load.bootstrap_from_exports(spark, source, wh)
    stored_sales = wh.read("fct_sales").collect()
    before = wh.rows("fct_leads")
    diverted = quarantine.run_quarantined_load(spark, load.read_sources(spark, source), wh)
    assert diverted.count() > 0
    assert wh.rows("fct_leads") > before
    after = wh.read("fct_sales")
    # Stored sales are untouched and no sale id repeats after the append.
    assert spark.createDataFrame(stored_sales, after.schema).exceptAll(after).count() == 0
    assert after.groupBy("sale_id").count().where("count > 1").count() == 0
    assert wh.read("quarantine_sales").where("reason IS NULL").count() == 0


def test_every_overflow_is_diverted_and_lead_ranges_stay(spark, data_dir, tmp_path):
    source = f"{data_dir}/odd"
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load.bootstrap_from_exports(spark, source, wh)
    sources = load.read_sources(spark, source)
    later = F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")
    lead, sale = sources.leads.limit(1).withColumn("updated_at", later), sources.sales.limit(1).withColumn("date_of_reservation", later)
    leads = {900001: ("lead_type_id", 2**40), 900002: ("budget", 1e19), 900003: ("budget", float("-inf"))}
    sales = {900004: ("property_type_id", 2**40), 900005: ("unit_value", 1e300)}
    for key, (column, value) in leads.items():
        sources.leads = sources.leads.unionByName(lead.withColumns({"id": F.lit(key).cast("long"), column: F.lit(value)}))
    for key, (column, value) in sales.items():
        sources.sales = sources.sales.unionByName(sale.withColumns({"id": F.lit(key).cast("long"), column: F.lit(value)}))
    diverted = {r["row_key"]: r["reason"] for r in quarantine.run_quarantined_load(spark, sources, wh).collect()}
    assert {k: diverted.get(k) for k in [*leads, *sales]} == dict.fromkeys([*leads, *sales], "overflow")
    assert wh.current("fct_leads").meta["ranges"]
