"""The history of leads: the same as in SQL, and without gaps on hand-made versions."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from tidewater import model
from tidewater.operators import clean
from tidewater.plans import history


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_history_matches_sql(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    assert_same(history.lead_history(spark, source), duck(source), history.LEAD_HISTORY_SQL)


def test_unchanged_and_undated_versions_add_no_row(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    names = ["id", "status_name", "updated_at", "created_at"]
    made = [(1, "New", None, day(1)), (1, "New", day(2), day(1)), (1, "new", day(3), day(1)), (1, "Lost", None, None)]
    schema = model.schema(model.SOURCE_LEADS_DDL)
    rows = [tuple(dict(zip(names, r)).get(f.name) for f in schema) for r in made]
    stored = spark.createDataFrame([], model.schema(model.WAREHOUSE_DDL["fct_leads"]))
    found = history.lead_states(clean.project_leads(spark.createDataFrame(rows, schema)), stored)
    assert sorted((r.valid_from, r.valid_to, r.status_name) for r in found.collect()) == [(day(1), day(3), "New"), (day(3), None, "new")]
