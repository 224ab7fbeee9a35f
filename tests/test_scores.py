"""Lead scores: as good as the constant share, better where buying depends on a feature, and blind to what comes later."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.oracle import duck
from tidewater.plans import batches, scores
from tidewater.session import new_work_dir
from tidewater.sources import tables

SCORED_SQL = f"SELECT lead_id FROM ({batches.CLEANED_LEADS_SQL}) WHERE created_at >= TIMESTAMP '{scores.AS_OF}'"
BUYERS_SQL = (
    f"SELECT DISTINCT lead_id FROM ({batches.CLEANED_LEADS_SQL}) l JOIN property_sales s USING (lead_id) "
    "WHERE s.date_of_reservation BETWEEN created_at AND created_at + INTERVAL 90 DAY"
)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_every_new_lead_gets_a_fair_score(spark, data_dir, folder):
    source, target = f"{data_dir}/{folder}", new_work_dir(spark, "test-scores")
    leads, sales = batches.cleaned_leads(spark, source), tables.read_sales(spark, source)
    found = scores.score_new_leads(leads, sales, target).collect()
    assert sorted(r["lead_id"] for r in found) == sorted(r[0] for r in duck(source).execute(SCORED_SQL).fetchall())
    assert all(0 < r["probability"] < 1 for r in found)
    outcome = scores.with_outcome(scores.known_at_creation(leads), sales)
    assert {r["lead_id"] for r in outcome.where("bought = 1").collect()} == {r[0] for r in duck(source).execute(BUYERS_SQL).fetchall()}
    quality = spark.read.json(f"{target}/quality").first()
    assert quality["leads"] > 0 and quality["log_loss"] <= 1.05 * quality["constant_log_loss"]

    # Later changes of a lead leave its score alone, and the saved model gives the same scores again.
    changed = leads.withColumns({"status_name": F.lit("made up"), "meeting_flag": F.lit(9), "updated_at": F.col("created_at"), "date_of_last_contact": F.lit(None)})
    again = scores.score(PipelineModel.load(f"{target}/model"), scores.known_at_creation(changed))
    later = {r["lead_id"]: r["probability"] for r in again.collect()}
    assert all(later[r["lead_id"]] == pytest.approx(r["probability"]) for r in found)


@pytest.mark.parametrize("feature", ["lead_source", "budget"])
def test_learns_what_buying_depends_on(spark, feature):
    chance = random.Random(6)
    rows = []
    for i in range(4000):
        source, budget = chance.choice(["Website", "Broker", None]), chance.choice([0.0, chance.uniform(1e5, 9e6)])
        likely = source == "Broker" if feature == "lead_source" else 3e6 < budget < 5e6
        rows.append((i, source, f"campaign {i % 50}", budget, float(chance.random() < (0.6 if likely else 0.1))))
    leads = spark.createDataFrame(rows, "lead_id long, lead_source string, campaign string, budget double, bought double")
    past, new = leads.where("lead_id < 3000"), leads.where("lead_id >= 3000")
    share = past.agg(F.avg("bought")).first()[0]
    quality = scores.log_losses(scores.score(scores.learn(past), new), share).first()
    assert quality["log_loss"] < 0.95 * quality["constant_log_loss"]


@pytest.mark.parametrize("outcome", [None, 0.0, 1.0])
def test_scores_stay_between_zero_and_one_without_both_outcomes(spark, outcome):
    rows = [] if outcome is None else [(i, "Website", None, 1e6 * i, outcome) for i in range(30)]
    leads = spark.createDataFrame(rows, "lead_id long, lead_source string, campaign string, budget double, bought double")
    new = spark.createDataFrame([(1, "Website", "x", None), (2, None, None, -5.0)], "lead_id long, lead_source string, campaign string, budget double")
    assert all(0 < r["probability"] < 1 for r in scores.score(scores.learn(leads), new).collect())
