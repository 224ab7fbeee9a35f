"""Distinct-customer estimates stay within 5% in many small groups too."""

from __future__ import annotations

from tidewater import model
from tidewater.plans import estimates


def test_small_groups_are_estimated_within_bounds(spark, tmp_path):
    columns = ", ".join(f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in model.schema(model.SOURCE_LEADS_DDL) if f.name not in ("id", "compound_id", "customer_id"))
    leads = spark.range(60_000).selectExpr("id", "id div 15 as compound_id", "id * 7919 as customer_id", columns.split(", ")[0], *columns.split(", ")[1:])
    leads.write.parquet(f"{tmp_path}/leads.parquet")
    found = estimates.approx_distinct_customers_by_compound(spark, str(tmp_path))
    assert found.count() == 4000 and found.where("abs(distinct_customers - 15) > 0.75").count() == 0
