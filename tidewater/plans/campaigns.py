"""What campaigns reach and what they bring: overlaps from stored sketches, and each campaign's share of the sales."""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.timelines import steps_in_order
from tidewater.plans.batches import cleaned_leads
from tidewater.session import new_work_dir
from tidewater.sources import tables

#: log2 of the customers that a sketch keeps: a standard error of 0.8% for large numbers, none for smaller ones.
REACH_LOG_ENTRIES = 14
REACH_DDL = "campaign string, day date, customers binary"
#: The chain between campaigns is solved as one dense matrix.
MOST_CAMPAIGNS = 5000
START, SALE, NO_SALE = "start", "sale", "no sale"


def write_daily_reach(leads: DataFrame, path: str) -> None:
    """Writes a sketch of the customers that each campaign reached on each day, sorted by day.

    Days can be appended: sketches of one campaign and day add up, whichever
    files they are in. Leads without campaign, customer or date don't count.
    """
    reached = leads.where("campaign is not null and customer_id is not null and created_at is not null")
    daily = reached.groupBy("campaign", F.col("created_at").cast("date").alias("day")).agg(F.theta_sketch_agg("customer_id", REACH_LOG_ENTRIES).alias("customers"))
    daily.repartitionByRange("day").sortWithinPartitions("day").write.mode("append").parquet(path)


def campaign_overlaps(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """Estimated customers reached by either and by both of any two campaigns from ``first_day`` to ``last_day``.

    Reads only the stored sketches of those days. A customer counts as
    reached by both even if they reached it on different days.
    """
    inside = spark.read.schema(REACH_DDL).parquet(path).where(F.col("day").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
    reach = inside.groupBy("campaign").agg(F.theta_union_agg("customers", REACH_LOG_ENTRIES).alias("customers"))
    a, b = (reach.select(F.col("campaign").alias(f"campaign_{x}"), F.col("customers").alias(x)) for x in "ab")
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return a.join(b, F.col("campaign_a") < F.col("campaign_b")).select(
        "campaign_a", "campaign_b",
        estimate(F.theta_union("a", "b", REACH_LOG_ENTRIES)).alias("customers_either"),
        estimate(F.theta_intersection("a", "b")).alias("customers_both"),
    )


def campaign_reach(spark: SparkSession, source_dir: str, first_day: str = "2022-01-01", last_day: str = "2023-12-31") -> DataFrame:
    """Overlaps of all campaigns of the source leads in a range of days, through stored daily sketches."""
    path = new_work_dir(spark, "campaign-reach")
    write_daily_reach(tables.read_leads(spark, source_dir), path)
    return campaign_overlaps(spark, path, first_day, last_day)


def journey_steps(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """``origin``, ``target`` and ``steps``: how often customers went from one campaign to the next.

    ``leads``: lead_id, customer_id, campaign, created_at; ``sales``: lead_id,
    date_of_reservation. A journey has a customer's leads up to its first
    reservation and ends in a sale, or has all of them and ends in none.
    Places are structs of a ``kind`` (0 a campaign, else start or end) and a
    ``name``, so that a campaign may have any name.
    """
    leads = leads.where("customer_id is not null and created_at is not null")
    reserved = sales.where("lead_id is not null").groupBy("lead_id").agg(F.min("date_of_reservation").alias("reserved"))
    bought = leads.join(reserved.where("reserved is not null"), "lead_id").groupBy("customer_id").agg(F.min("reserved").alias("bought"))
    place = lambda kind, name: F.struct(F.lit(kind).alias("kind"), name.alias("name"))
    end = F.when(F.col("bought").isNull(), F.lit(NO_SALE)).otherwise(F.lit(SALE))
    journeys = leads.join(bought, "customer_id", "left").where("bought is null or created_at <= bought")
    journeys = journeys.select("customer_id", "created_at", "lead_id", place(0, F.col("campaign")).alias("place"), place(1, end).alias("end"))
    return steps_in_order(journeys, "customer_id", ["created_at", "lead_id"], "place", place(1, F.lit(START)), "end", "journeys")


def removal_effects(steps: list[tuple[tuple, tuple, int]]) -> dict[str, float]:
    """For each campaign, the share of the probability of a sale that is lost if every step into it leads to none.

    ``steps``: origin, target and number. A journey through a campaign reaches
    it once or more and then ends in a sale or not, so what is lost is the
    chance of ever getting there times that of a sale from there. No
    campaigns if no journey ends in a sale.
    """
    names = sorted({p for p in chain.from_iterable(s[:2] for s in steps) if p[0] == 0})
    if len(names) > MOST_CAMPAIGNS:
        raise ValueError(f"{len(names)} campaigns; at most {MOST_CAMPAIGNS} can be compared at once")
    at = {p: i for i, p in enumerate([(1, START), *names])}
    inner, sale, leaving = np.zeros((len(at), len(at))), np.zeros(len(at)), np.zeros(len(at))
    for origin, target, count in steps:
        leaving[at[origin]] += count
        if target in at:
            inner[at[origin], at[target]] += count
        elif target == (1, SALE):
            sale[at[origin]] += count
    if not sale.any():
        return {}
    visits = np.linalg.inv(np.eye(len(at)) - inner / leaving[:, None])
    from_here = visits @ (sale / leaving)
    reached = visits[0] / np.diag(visits)
    return {name: float(reached[i] * from_here[i] / from_here[0]) for (_, name), i in at.items() if i}


def campaign_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """All sales shared among the campaigns by how many buyers would be lost without each.

    Spark counts the steps between campaigns; only these counts, at most one
    for each pair of campaigns, come to the driver.
    """
    sales = tables.read_sales(spark, source_dir)
    steps = journey_steps(cleaned_leads(spark, source_dir), sales).collect()
    effects = removal_effects([(tuple(s["origin"]), tuple(s["target"]), s["steps"]) for s in steps])
    total, sold = sum(effects.values()), sales.count()
    rows = [(name, effect, effect / total, effect / total * sold) for name, effect in effects.items()]
    return spark.createDataFrame(rows, "campaign string, removal_effect double, share double, sales double")
