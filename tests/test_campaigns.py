"""Reach and shares of campaigns against exact counts and a chain that is solved anew without each campaign."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tidewater.operators.timelines import steps_in_order
from tidewater.plans import campaigns
from tidewater.plans.batches import CLEANED_LEADS_SQL
from tidewater.sources import tables

OVERLAPS_SQL = (
    "WITH r AS (SELECT DISTINCT campaign, customer_id FROM leads WHERE campaign IS NOT NULL AND customer_id IS NOT NULL "
    "AND created_at::DATE BETWEEN DATE '{first}' AND DATE '{last}'), n AS (SELECT campaign, count(*) AS n FROM r GROUP BY 1) "
    "SELECT a.campaign, b.campaign, a.n + b.n, (SELECT count(*) FROM r x JOIN r y USING (customer_id) "
    "WHERE x.campaign = a.campaign AND y.campaign = b.campaign) FROM n a JOIN n b ON a.campaign < b.campaign"
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_overlaps_of_any_days_from_one_store(spark, data_dir, folder, tmp_path):
    source = f"{data_dir}/{folder}"
    leads = tables.read_leads(spark, source)
    # The days of a store may come in several appends.
    for part in ("created_at < '2022-07-01'", "created_at >= '2022-07-01'"):
        campaigns.write_daily_reach(leads.where(part), str(tmp_path / "reach"))
    for first, last in (("2022-01-01", "2023-12-31"), ("2023-03-05", "2023-03-05"), ("2050-01-01", "2050-01-02")):
        found = campaigns.campaign_overlaps(spark, str(tmp_path / "reach"), first, last).collect()
        exact = {(a, b): (n - both, both) for a, b, n, both in duck(source).execute(OVERLAPS_SQL.format(first=first, last=last)).fetchall()}
        assert {(r["campaign_a"], r["campaign_b"]) for r in found} == set(exact)
        for r in found:
            either, both = exact[r["campaign_a"], r["campaign_b"]]
            assert abs(r["customers_either"] - either) <= 0.05 * either and abs(r["customers_both"] - both) <= 0.05 * either


def chance_of_sale(steps: dict, without: str | None = None) -> float:
    """The chance of a sale from the start, by following the chain until nobody is left in it."""
    leaving = Counter()
    for (origin, _), n in steps.items():
        leaving[origin] += n
    there, sold = {(1, "start"): 1.0}, 0.0
    while sum(there.values()) > 1e-13:
        after = Counter()
        for (origin, target), n in steps.items():
            if origin in there and target != (0, without):
                after[target] += there[origin] * n / leaving[origin]
        sold += after.pop((1, "sale"), 0)
        after.pop((1, "no sale"), 0)
        there = after
    return sold


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shares_equal_chains_without_each_campaign(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    con = duck(source)
    journeys = con.execute(
        f"WITH l AS (SELECT * FROM ({CLEANED_LEADS_SQL}) WHERE customer_id IS NOT NULL AND created_at IS NOT NULL), "
        "b AS (SELECT customer_id, min(date_of_reservation) AS bought FROM l JOIN property_sales USING (lead_id) GROUP BY 1) "
        "SELECT list(campaign ORDER BY created_at, lead_id), any_value(bought) IS NOT NULL FROM l LEFT JOIN b USING (customer_id) "
        "WHERE bought IS NULL OR created_at <= bought GROUP BY customer_id"
    ).fetchall()
    steps = Counter()
    for names, bought in journeys:
        places = [(1, "start"), *[(0, n) for n in names], (1, "sale" if bought else "no sale")]
        steps.update(zip(places, places[1:]))
    base = chance_of_sale(steps)
    effects = {n: 1 - chance_of_sale(steps, n) / base for n in {n for names, _ in journeys for n in names}}
    found = {r["campaign"]: r for r in campaigns.campaign_attribution(spark, source).collect()}
    sold = con.execute("SELECT count(*) FROM property_sales").fetchone()[0]
    assert set(found) == set(effects) and sum(r["sales"] for r in found.values()) == pytest.approx(sold)
    for name, effect in effects.items():
        assert found[name]["removal_effect"] == pytest.approx(effect, abs=1e-9)
        assert found[name]["share"] == pytest.approx(effect / sum(effects.values()), abs=1e-9)


def test_no_shares_without_sales():
    assert campaigns.removal_effects([((1, "start"), (0, "a"), 3), ((0, "a"), (1, "no sale"), 3)]) == {}
    assert campaigns.removal_effects([]) == {}


def test_steps_of_a_key_that_fills_many_ranges(spark):
    chance = random.Random(8)
    rows = [(0 if i % 3 else i % 50, i, chance.choice("abc"), "end") for i in range(4000)]
    chance.shuffle(rows)
    frame = spark.createDataFrame(rows, "k long, at long, place string, end string")
    wanted = Counter()
    for key in {r[0] for r in rows}:
        places = ["start", *[r[2] for r in sorted(rows, key=lambda r: r[1]) if r[0] == key], "end"]
        wanted.update(zip(places, places[1:]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = steps_in_order(frame, "k", ["at"], "place", F.lit("start"), "end", "test-steps").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r["origin"], r["target"]): r["steps"] for r in found} == wanted
