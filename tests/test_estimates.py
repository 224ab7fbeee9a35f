"""Estimates stay within their promised error of the exact answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from tests.oracle import duck
from tidewater.plans import estimates

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def _key(v):
    return ("null",) if v is None else ("v", v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_five_percent(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    got = {_key(r["compound_id"]): r["distinct_customers"] for r in estimates.approx_distinct_customers_by_compound(spark, source).collect()}
    exact = {_key(k): n for k, n in duck(source).execute("SELECT compound_id, count(DISTINCT customer_id) FROM leads GROUP BY 1").fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_budget_quartiles_within_five_percent(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    con = duck(source)
    groups = {}
    for area, budget in con.execute("SELECT area_id, budget FROM leads WHERE budget IS NOT NULL AND NOT isnan(budget)").fetchall():
        groups.setdefault(_key(area), []).append(budget)
    got = {_key(r["area_id"]): (r["p25"], r["p50"], r["p75"]) for r in estimates.budget_quantiles_by_area(spark, source).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        for q, estimate in zip((0.25, 0.5, 0.75), got[k]):
            # Smallest value with at least q*n values at or below it.
            exact = values[max(0, math.ceil(q * n) - 1)]
            assert abs(estimate - exact) <= 0.05 * abs(exact) + 1e-9, (k, q, estimate, exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_phrases(spark, data_dir, folder):
    from tidewater.functions.text import NORMALIZED_PHRASE_SQL

    source = f"{data_dir}/{folder}"
    con = duck(source)
    rows = con.execute(
        f"SELECT {NORMALIZED_PHRASE_SQL} AS v, count(*) FROM (SELECT best_time_to_call AS phrase FROM leads "
        "WHERE best_time_to_call IS NOT NULL) GROUP BY 1"
    ).fetchall()
    n = sum(c for _, c in rows)
    exact = dict(rows)
    got = {r["phrase"]: r["rows"] for r in estimates.approx_call_time_phrases(spark, source).collect()}
    for phrase, count in exact.items():
        if count >= 0.01 * n:
            assert phrase in got
    for phrase, estimate in got.items():
        assert exact[phrase] >= 0.005 * n
        assert abs(estimate - exact[phrase]) <= 0.001 * n
