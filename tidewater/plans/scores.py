"""How likely new leads are to buy within 90 days, learned from past leads.

A logistic regression over what is known when a lead is created. The fitted
pipeline is saved, so later leads are scored without learning again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, QuantileDiscretizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.batches import cleaned_leads
from tidewater.session import new_work_dir
from tidewater.sources import tables
from tidewater.sources.working import saved

AS_OF = "2024-01-01 00:00:00"
DAYS_TO_BUY = 90
#: Budgets are compared by steps that hold equally many leads, so any form of dependence can be learned.
BUDGET_STEPS = 20
#: Values of all features share so many weights, whatever the number of sources and campaigns.
WEIGHTS = 4096
#: A value's weight counts as if so many leads had shown no effect of it.
DOUBT = 20.0


def _days(count: int) -> Column:
    return F.make_dt_interval(F.lit(count))


def _at(time: str) -> Column:
    return F.lit(time).cast("timestamp_ntz")


def known_at_creation(leads: DataFrame) -> DataFrame:
    """Cleaned leads with a creation time, and the features that never change afterwards."""
    source = lambda name: F.lower(F.trim(name)).alias(name)
    return leads.where("created_at is not null").select("lead_id", "created_at", source("lead_source"), source("campaign"), F.col("budget").cast("double").alias("budget"))


def with_outcome(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Adds ``bought``: 1 if the lead has a sale reserved from its creation to 90 days later, else 0."""
    reserved = sales.where("lead_id is not null").select("lead_id", "date_of_reservation")
    in_time = F.col("date_of_reservation").between(F.col("created_at"), F.col("created_at") + _days(DAYS_TO_BUY))
    buyers = leads.select("lead_id", "created_at").join(reserved, "lead_id").where(in_time).select("lead_id", F.lit(1.0).alias("bought")).distinct()
    return leads.join(buyers, "lead_id", "left").withColumn("bought", F.coalesce("bought", F.lit(0.0)))


def learn(leads: DataFrame) -> PipelineModel:
    """The model fitted to leads with ``bought``; without any lead it gives every lead one half."""
    # Half a buyer and half a non-buyer without features keep each probability between 0 and 1.
    nobody = leads.sparkSession.createDataFrame([(0.0, 0.0, 0.5), (0.0, 1.0, 0.5)], "budget double, bought double, weight double")
    rows = leads.select("lead_source", "campaign", "budget", "bought", F.lit(1.0).alias("weight")).unionByName(nobody, allowMissingColumns=True)
    count = rows.count()
    features = ["lead_source", "campaign", "budget_step"]
    fitted = Pipeline(stages=[
        QuantileDiscretizer(inputCol="budget", outputCol="budget_step", numBuckets=BUDGET_STEPS, handleInvalid="keep"),
        FeatureHasher(inputCols=features, outputCol="features", numFeatures=WEIGHTS, categoricalCols=["budget_step"]),
        # The penalty is weighed against the mean loss, so it fades as leads are added.
        LogisticRegression(labelCol="bought", weightCol="weight", regParam=DOUBT / count, standardization=False),
    ]).fit(rows)
    # A fitted model holds on to the session, which cannot always be sent to executors; a loaded one does not.
    folder = new_work_dir(leads.sparkSession, "fitted-model")
    fitted.write().save(folder)
    return PipelineModel.load(folder)


def score(model: PipelineModel, leads: DataFrame) -> DataFrame:
    """``leads`` with the ``probability`` that each buys within 90 days."""
    scored = model.transform(leads).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(*leads.columns, "probability")


def log_losses(scored: DataFrame, share: float) -> DataFrame:
    """One row: the ``leads`` with an outcome, the mean log loss of their scores, and that of giving each ``share``."""
    loss = lambda p: F.avg(-F.log(F.when(F.col("bought") == 1, p).otherwise(1 - p)))
    return scored.agg(F.count("*").alias("leads"), loss(F.col("probability")).alias("log_loss"), loss(F.lit(share)).alias("constant_log_loss"))


def score_new_leads(leads: DataFrame, sales: DataFrame, folder: str, as_of: str = AS_OF) -> DataFrame:
    """``lead_id`` and ``probability`` for each cleaned lead created at or after ``as_of``.

    Learns from the leads whose 90 days were over at ``as_of``. Saves the model
    as ``folder``/model, and as ``folder``/quality its log loss beside that of
    the constant share of buyers, over the scored leads whose 90 days are over.
    """
    known = saved(with_outcome(known_at_creation(leads), sales), "lead-outcomes")
    past = known.where(F.col("created_at") <= _at(as_of) - _days(DAYS_TO_BUY))
    learn(past).write().save(f"{folder}/model")
    scored = saved(score(PipelineModel.load(f"{folder}/model"), known.where(F.col("created_at") >= _at(as_of))), "lead-scores")

    buyers, count = past.agg(F.sum("bought"), F.count("*")).first()
    last = sales.agg(F.max("date_of_reservation").alias("last"))
    over = scored.join(F.broadcast(last), F.col("created_at") <= F.col("last") - _days(DAYS_TO_BUY))
    # With the same half buyer and half non-buyer as the model, so the loss stays finite.
    log_losses(over, ((buyers or 0) + 0.5) / (count + 1)).write.json(f"{folder}/quality")
    return scored.select("lead_id", "probability")


def lead_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the source leads created since 2024, from a model of the earlier ones."""
    return score_new_leads(cleaned_leads(spark, source_dir), tables.read_sales(spark, source_dir), new_work_dir(spark, "lead-scores"))
