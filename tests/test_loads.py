"""Single-table loads agree with their DuckDB statements and keep their promises."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from tidewater.plans import loads, steps

CASES = [
    (loads.staging_replace, loads.STAGING_REPLACE_SQL),
    (loads.warehouse_conform, loads.WAREHOUSE_CONFORM_SQL),
    (loads.sales_append, loads.SALES_APPEND_SQL),
    (loads.load_fct_sales, loads.LOAD_FCT_SALES_SQL),
    (loads.load_fct_leads, loads.LOAD_FCT_LEADS_SQL),
    (loads.leads_upsert, loads.LEADS_UPSERT_SQL),
    (loads.load_lead_type_dim, loads.LOAD_LEAD_TYPE_DIM_SQL),
    (loads.load_property_type_dim, loads.LOAD_PROPERTY_TYPE_DIM_SQL),
    (loads.load_counts, loads.LOAD_COUNTS_SQL),
    (steps.batch_profile, steps.BATCH_PROFILE_SQL),
]


# The odd folder repeats sale ids, which an append must refuse.
APPENDS = {loads.sales_append, loads.load_fct_sales}


RUNS = [("sf0.001", q, s) for q, s in CASES] + [("odd", q, s) for q, s in CASES if q not in APPENDS]


@pytest.mark.parametrize("folder,query,sql", RUNS, ids=[f"{f}-{q.__name__}" for f, q, _ in RUNS])
def test_load_matches_sql(spark, data_dir, folder, query, sql):
    source = f"{data_dir}/{folder}"
    assert_same(query(spark, source), duck(source), sql)


@pytest.mark.parametrize("query", sorted(APPENDS, key=lambda f: f.__name__), ids=lambda f: f.__name__)
def test_append_refuses_repeated_sale_ids(spark, data_dir, query):
    with pytest.raises(loads.RepeatedKey):
        query(spark, f"{data_dir}/odd")
