"""The history of each lead, which the daily load overwrites with the latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import clean
from tidewater.plans.batches import FILLED_LEADS_SQL, LEAD_SURVIVOR_ORDER_SQL, PROJECTED_LEADS_SQL
from tidewater.sources import tables

STATE = ["user_id", "compound_id", "lead_type_id", "budget", "status_name"]


def lead_states(leads: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per state of a lead, from ``valid_from`` until the next one's start, ``valid_to``.

    ``leads`` are source rows under their load names, ``stored`` the lead fact.
    A version starts when it was updated, or else created; without either it is
    left out. Of those that start together the load's choice counts, and a
    source row before the stored one. Versions that change nothing add no row.
    """
    start = F.coalesce("updated_at", "created_at").alias("valid_from")
    filled = clean.fill_lead_defaults(leads)
    order = clean.latest_first_order(filled, "lead_id", "updated_at")
    dated = filled.select("*", start).where(F.col("valid_from").isNotNull())
    # Copies and rivals go before the shuffle, so each lead brings one narrow row per instant.
    source = clean.cast_leads(clean.keep_first(dated, ["lead_id", "valid_from"], order)).select("lead_id", "valid_from", *STATE, F.lit(0).alias("rank"))
    fact = stored.select("lead_id", start, *[F.col(c).cast(source.schema[c].dataType).alias(c) for c in STATE], F.lit(1).alias("rank"))
    versions = source.unionByName(fact.where(F.col("valid_from").isNotNull()))

    by_lead = Window.partitionBy("lead_id")
    in_turn = by_lead.orderBy("valid_from", "rank")
    single = versions.withColumn("before", F.lag("valid_from").over(in_turn)).where(~F.col("before").eqNullSafe(F.col("valid_from")))
    state = F.struct(*STATE)
    changed = single.withColumn("before", F.lag(state).over(by_lead.orderBy("valid_from"))).where(~F.col("before").eqNullSafe(state))
    return changed.select("lead_id", "valid_from", F.lead("valid_from").over(by_lead.orderBy("valid_from")).alias("valid_to"), *STATE)


def lead_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The states of every lead in the source and in the exported lead fact."""
    leads = clean.project_leads(tables.read_leads(spark, source_dir))
    return lead_states(leads, tables.read_exported_fact(spark, source_dir, "dwh_leads"))


_STATE = ", ".join(STATE)

# The same history in DuckDB SQL over views named like the source tables.
LEAD_HISTORY_SQL = (
    f"WITH projected AS ({PROJECTED_LEADS_SQL}), filled AS ({FILLED_LEADS_SQL}), "
    "ranked AS (SELECT *, coalesce(updated_at, created_at) AS valid_from, row_number() OVER "
    f"(PARTITION BY lead_id, coalesce(updated_at, created_at) ORDER BY {LEAD_SURVIVOR_ORDER_SQL}) AS n FROM filled), "
    "versions AS (SELECT lead_id, valid_from, user_id, compound_id, lead_type_id, CAST(trunc(budget) AS BIGINT) AS budget, "
    "coalesce(status_name, 'None') AS status_name FROM ranked WHERE n = 1 AND valid_from IS NOT NULL "
    "UNION ALL SELECT lead_id, coalesce(updated_at, created_at), user_id, compound_id, lead_type_id, budget, status_name FROM dwh_leads d "
    "WHERE coalesce(updated_at, created_at) IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ranked r "
    "WHERE r.lead_id = d.lead_id AND r.valid_from = coalesce(d.updated_at, d.created_at))), "
    f"compared AS (SELECT *, lag(ROW({_STATE})) OVER (PARTITION BY lead_id ORDER BY valid_from) AS before FROM versions) "
    f"SELECT lead_id, valid_from, lead(valid_from) OVER (PARTITION BY lead_id ORDER BY valid_from) AS valid_to, {_STATE} "
    f"FROM compared WHERE before IS NULL OR before IS DISTINCT FROM ROW({_STATE})"
)
