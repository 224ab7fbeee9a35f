"""Each load step agrees with its DuckDB statement on the small and the odd table folders."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tidewater.plans import steps

CASES = [
    (steps.source_scan, steps.SOURCE_SCAN_SQL),
    (steps.source_count, steps.SOURCE_COUNT_SQL),
    (steps.leads_project, steps.LEADS_PROJECT_SQL),
    (steps.sales_project, steps.SALES_PROJECT_SQL),
    (steps.leads_fill, steps.LEADS_FILL_SQL),
    (steps.sales_fill, steps.SALES_FILL_SQL),
    (steps.leads_cast, steps.LEADS_CAST_SQL),
    (steps.sales_cast, steps.SALES_CAST_SQL),
    (steps.leads_dedup, steps.LEADS_DEDUP_SQL),
    (steps.dimension_dropna, steps.DIMENSION_DROPNA_SQL),
    (steps.property_type_distinct, steps.PROPERTY_TYPE_DISTINCT_SQL),
    (steps.lead_type_distinct, steps.LEAD_TYPE_DISTINCT_SQL),
    (steps.fct_leads_shape, steps.FCT_LEADS_SHAPE_SQL),
    (steps.fct_sales_shape, steps.FCT_SALES_SHAPE_SQL),
    (steps.leads_high_water, steps.LEADS_HIGH_WATER_SQL),
    (steps.sales_high_water, steps.SALES_HIGH_WATER_SQL),
    (steps.leads_incremental, steps.LEADS_INCREMENTAL_SQL),
    (steps.sales_incremental, steps.SALES_INCREMENTAL_SQL),
    (steps.extract_leads_batch, steps.EXTRACT_LEADS_BATCH_SQL),
    (steps.extract_sales_batch, steps.EXTRACT_SALES_BATCH_SQL),
    (steps.transform_leads, steps.TRANSFORM_LEADS_SQL),
    (steps.transform_sales, steps.TRANSFORM_SALES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql(spark, data_dir, folder, query, sql):
    source = f"{data_dir}/{folder}"
    assert_same(query(spark, source), duck(source), sql)
