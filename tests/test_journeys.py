"""Leads beside sales and agents over time: the same as in SQL, and right on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.oracle import assert_same, duck
from tidewater.operators.timelines import as_of, count_within
from tidewater.plans import journeys

CASES = [
    (journeys.lead_state_at_sale, journeys.LEAD_STATE_AT_SALE_SQL),
    (journeys.units_within_budget, journeys.UNITS_WITHIN_BUDGET_SQL),
    (journeys.shared_customers, journeys.SHARED_CUSTOMERS_SQL),
    (journeys.time_to_sale, journeys.TIME_TO_SALE_SQL),
    (journeys.lead_status_by_day, journeys.LEAD_STATUS_BY_DAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_dir, folder, query, sql):
    source = f"{data_dir}/{folder}"
    assert_same(query(spark, source), duck(source), sql)


def test_states_are_never_taken_from_later(spark):
    events = spark.createDataFrame([(1, 5), (1, 4), (1, 9), (1, 9), (2, 5), (None, 5), (1, None)], "k long, t long")
    states = spark.createDataFrame([(1, 5, "a"), (1, 9, None), (3, 1, "z"), (None, 1, "no key")], "k long, since long, name string")
    found = [(r["k"], r["t"], r["state"] and r["state"]["since"]) for r in as_of(events, states, "k", "t", "since").collect()]
    assert sorted(found, key=repr) == sorted([(1, 5, 5), (1, 4, None), (1, 9, 9), (1, 9, 9), (2, 5, None), (None, 5, None), (1, None, None)], key=repr)


def test_counts_within_a_crowded_group(spark):
    chance = random.Random(4)
    points = [(chance.choice([1, 1, 1, 2]), chance.randint(0, 60)) for _ in range(3000)]
    asked = [(i, chance.choice([1, 1, 2, 3]), low := chance.randint(-5, 60), low + chance.randint(0, 20)) for i in range(500)]
    found = count_within(spark.createDataFrame(points, "group long, value long"), spark.createDataFrame(asked, "id long, group long, low long, high long"), "test-points")
    assert {r["id"]: r["found"] for r in found.collect()} == {i: sum(g == own and low <= v <= high for g, v in points) for i, own, low, high in asked}


def test_runs_of_shared_days(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    chance = random.Random(5)
    work = [(c, chance.randint(1, 5), day(a := chance.randint(0, 60)), day(a + chance.randint(0, 9))) for c in (1, 2, 3) for _ in range(25)]
    # One agent leaves as two others come; another customer's two agents share a single day.
    work += [(9, 1, day(0), day(4)), (9, 2, day(5), day(8)), (9, 3, day(5), day(6)), (8, 1, day(0), day(4)), (8, 2, day(4), day(7))]
    there = {}
    for customer, agent, first, last in work:
        for n in range((last - first).days + 1):
            there.setdefault((customer, first + dt.timedelta(n)), set()).add(agent)
    wanted = {}
    for customer, at in sorted(k for k, agents in there.items() if len(agents) > 1):
        before = next((k for k, (last, _) in wanted.items() if k[0] == customer and last == at - dt.timedelta(1)), (customer, at))
        wanted[before] = (at, wanted.get(before, (None, set()))[1] | there[customer, at])
    found = journeys.shared_days(spark.createDataFrame(work, "customer_id long, user_id long, first_day date, last_day date"))
    assert {(r["customer_id"], r["first_day"]): (r["last_day"], r["agents"]) for r in found.collect()} == {k: (last, len(agents)) for k, (last, agents) in wanted.items()}
