"""Reports over the cleaned leads and sales.

Each report is one declarative plan: scans prune to the columns used,
aggregations are partial before their shuffle (so a hot compound or agent is
combined map-side), and the small reference tables join after aggregation,
when both sides are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import wall_clock_micros
from tidewater.functions.text import JUNK_PREFIX
from tidewater.operators import dimensions
from tidewater.plans.batches import CLEANED_LEADS_SQL, CLEANED_SALES_SQL, cleaned_leads, cleaned_sales
from tidewater.sources import tables

NA_TEXT_BUCKET = "NA_TEXT"


def leads_by_call_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads and budget per call-time bucket; every 'NA - <text>' label is one bucket, NA_TEXT."""
    leads = cleaned_leads(spark, source_dir)
    bucket = F.when(F.col("time_to_call").startswith(JUNK_PREFIX), F.lit(NA_TEXT_BUCKET)).otherwise(F.col("time_to_call"))
    return leads.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.sum("budget").cast("long").alias("budget_sum"),
    )


def campaign_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads, buyers and budget per lead source and campaign, labels as stored."""
    leads = cleaned_leads(spark, source_dir)
    return leads.groupBy("lead_source", "campaign").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(F.col("is_buyer"), F.lit(1))).alias("buyers"),
        F.sum("budget").cast("long").alias("budget_sum"),
    )


def agent_lead_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads per agent and status, with the agent's name from the user dimension."""
    leads = cleaned_leads(spark, source_dir)
    counts = leads.groupBy("user_id", "status_name").agg(F.count(F.lit(1)).alias("leads"))
    users = dimensions.user_dimension(tables.read_reference(spark, source_dir, "agents")).select(
        F.col("user_id").cast("long").alias("user_id"), F.col("name").alias("agent_name")
    )
    return counts.join(users, "user_id", "left").select("user_id", "status_name", "agent_name", "leads")


def lead_conversion_by_compound(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each compound's leads that have at least one sale (any date)."""
    leads = cleaned_leads(spark, source_dir).select("lead_id", "compound_id")
    sold = tables.read_sales(spark, source_dir).select(F.col("lead_id")).where(F.col("lead_id").isNotNull()).distinct()
    flagged = leads.join(sold.withColumn("_sold", F.lit(1)), "lead_id", "left")
    return (
        flagged.groupBy("compound_id")
        .agg(F.count(F.lit(1)).alias("leads"), F.count("_sold").alias("converted"))
        .withColumn("conversion_rate", F.col("converted").cast("double") / F.col("leads").cast("double"))
    )


def lead_cohort_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many leads of each creation month had bought a unit after each number of months."""
    leads = cleaned_leads(spark, source_dir).where(F.col("created_at").isNotNull())
    leads = leads.select("lead_id", F.trunc(F.col("created_at").cast("date"), "month").alias("cohort_month"))
    first = tables.read_sales(spark, source_dir).groupBy("lead_id").agg(F.min("date_of_reservation").cast("date").alias("sold"))
    months = lambda day: F.year(day) * 12 + F.month(day)
    after = (months("sold") - months("cohort_month")).cast("int").alias("months_after")
    counts = leads.join(first, "lead_id", "left").groupBy("cohort_month", after).agg(F.count(F.lit(1)).alias("leads"))
    # From here on there is one row per month and distance, however many leads.
    cohort = Window.partitionBy("cohort_month")
    so_far = F.sum(F.when(F.col("months_after").isNotNull(), F.col("leads"))).over(cohort.orderBy("months_after"))
    cohorts = counts.select("cohort_month", "months_after", F.sum("leads").over(cohort).alias("cohort_leads"), F.col("leads").alias("converted"), so_far.alias("converted_so_far"))
    return cohorts.where(F.col("months_after").isNotNull()).withColumn("conversion_rate", F.col("converted_so_far") / F.col("cohort_leads"))


def sales_by_developer_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales and unit value per developer, through compound -> developer."""
    sales = (
        cleaned_sales(spark, source_dir)
        .where(F.col("date_of_reservation").isNotNull())
        .select("compound_id", "unit_value", F.trunc(F.col("date_of_reservation").cast("date"), "month").alias("month"))
    )
    per_compound = sales.groupBy("compound_id", "month").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("unit_value").alias("unit_value_sum")
    )
    compounds = dimensions.compound_dimension(tables.read_reference(spark, source_dir, "compounds")).select(
        F.col("compound_id").cast("long").alias("compound_id"), F.col("developer_id").cast("long").alias("developer_id")
    )
    # compound 0 is the placeholder for an unknown compound and has no developer.
    with_dev = per_compound.join(compounds, "compound_id", "left")
    per_dev = with_dev.groupBy("developer_id", "month").agg(
        F.sum("sales").cast("long").alias("sales"), F.sum("unit_value_sum").cast("long").alias("unit_value_sum")
    )
    developers = dimensions.seed_developers(tables.read_reference(spark, source_dir, "developers")).select(
        F.col("developer_id").cast("long").alias("developer_id"), F.col("name").alias("developer_name")
    )
    return per_dev.join(developers, "developer_id", "left").select(
        "developer_id", "developer_name", "month", "sales", "unit_value_sum"
    )


def sales_value_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and unit value by region and area with region subtotals and a grand total."""
    sales = cleaned_sales(spark, source_dir).select("area_id", "unit_value")
    per_area = sales.groupBy("area_id").agg(F.count(F.lit(1)).alias("sales"), F.sum("unit_value").alias("unit_value_sum"))
    areas = tables.read_reference(spark, source_dir, "areas").select("area_id", "region")
    located = per_area.join(areas, "area_id", "left")
    rolled = located.rollup("region", "area_id").agg(
        F.sum("sales").cast("long").alias("sales"),
        F.sum("unit_value_sum").cast("long").alias("unit_value_sum"),
        F.grouping_id("region", "area_id").alias("_level"),
    )
    level = F.when(F.col("_level") == 0, "area").when(F.col("_level") == 1, "region").otherwise("total")
    return rolled.select(level.alias("level"), "region", "area_id", "sales", "unit_value_sum")


def top_compounds_by_sales(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` compounds by total unit value sold (compound 0 left out), ranked without ties."""
    sales = cleaned_sales(spark, source_dir).where(F.col("compound_id") != 0).select("compound_id", "unit_value")
    per_compound = sales.groupBy("compound_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("unit_value").cast("long").alias("unit_value_sum")
    )
    order = [F.col("unit_value_sum").desc(), F.col("compound_id").asc()]
    # orderBy + limit plans a per-partition top-k (TakeOrderedAndProject); the
    # rank is then numbered over at most ``top`` rows.
    leaders = per_compound.orderBy(*order).limit(top)
    ranked = leaders.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = tables.read_reference(spark, source_dir, "compounds").select("compound_id", "name")
    return ranked.join(names, "compound_id", "left").select("rank", "compound_id", "name", "sales", "unit_value_sum")


def reservation_to_contract_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from reservation to contract per property type (fractional, microsecond precision)."""
    sales = tables.read_sales(spark, source_dir).where(
        F.col("date_of_reservation").isNotNull() & F.col("date_of_contraction").isNotNull()
    )
    # Wall-clock microseconds of each TIMESTAMP_NTZ, untouched by any time zone.
    micros = wall_clock_micros("date_of_contraction") - wall_clock_micros("date_of_reservation")
    lag = sales.select("property_type_id", (micros.cast("double") / F.lit(86_400_000_000.0)).alias("lag"))
    return lag.groupBy("property_type_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("lag").alias("avg_lag_days"),
        F.min("lag").alias("min_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


# ---------------------------------------------------------------------------
# The reports in DuckDB SQL over views named like the source tables.
# ---------------------------------------------------------------------------

LEADS_BY_CALL_TIME_SQL = (
    f"WITH cleaned AS ({CLEANED_LEADS_SQL}) "
    f"SELECT CASE WHEN starts_with(time_to_call, '{JUNK_PREFIX}') THEN '{NA_TEXT_BUCKET}' ELSE time_to_call END AS bucket, "
    "count(*) AS leads, CAST(sum(budget) AS BIGINT) AS budget_sum FROM cleaned GROUP BY 1"
)

CAMPAIGN_SOURCE_MIX_SQL = (
    f"WITH cleaned AS ({CLEANED_LEADS_SQL}) "
    "SELECT lead_source, campaign, count(*) AS leads, count(*) FILTER (WHERE is_buyer) AS buyers, "
    "CAST(sum(budget) AS BIGINT) AS budget_sum FROM cleaned GROUP BY 1, 2"
)

AGENT_LEAD_FUNNEL_SQL = (
    f"WITH cleaned AS ({CLEANED_LEADS_SQL}), "
    "users AS (SELECT user_id, name FROM agents UNION ALL "
    "SELECT 0, 'Unknown' WHERE NOT EXISTS (SELECT 1 FROM agents WHERE user_id = 0)) "
    "SELECT c.user_id, c.status_name, u.name AS agent_name, count(*) AS leads "
    "FROM cleaned c LEFT JOIN users u ON u.user_id = c.user_id GROUP BY 1, 2, 3"
)

LEAD_CONVERSION_BY_COMPOUND_SQL = (
    f"WITH cleaned AS ({CLEANED_LEADS_SQL}), sold AS (SELECT DISTINCT lead_id FROM property_sales WHERE lead_id IS NOT NULL) "
    "SELECT c.compound_id, count(*) AS leads, count(s.lead_id) AS converted, "
    "CAST(count(s.lead_id) AS DOUBLE) / count(*) AS conversion_rate "
    "FROM cleaned c LEFT JOIN sold s ON s.lead_id = c.lead_id GROUP BY 1"
)

SALES_BY_DEVELOPER_MONTH_SQL = (
    f"WITH cleaned AS ({CLEANED_SALES_SQL}), "
    "developers_seeded AS (SELECT developer_id, name FROM developers UNION ALL "
    "SELECT * FROM (VALUES (8, 'TMG'), (33, 'El Morshedy'), (87, 'IGI'), (65, 'SODIC'), (64, 'Palm Hills'), (16, 'Marakez')) s(developer_id, name) "
    "WHERE developer_id NOT IN (SELECT developer_id FROM developers)) "
    "SELECT cp.developer_id, d.name AS developer_name, CAST(date_trunc('month', s.date_of_reservation) AS DATE) AS month, "
    "count(*) AS sales, CAST(sum(s.unit_value) AS BIGINT) AS unit_value_sum "
    "FROM cleaned s LEFT JOIN compounds cp ON cp.compound_id = s.compound_id "
    "LEFT JOIN developers_seeded d ON d.developer_id = cp.developer_id "
    "WHERE s.date_of_reservation IS NOT NULL GROUP BY 1, 2, 3"
)

SALES_VALUE_ROLLUP_SQL = (
    f"WITH cleaned AS ({CLEANED_SALES_SQL}), "
    "located AS (SELECT a.region, s.area_id, s.unit_value FROM cleaned s LEFT JOIN areas a ON a.area_id = s.area_id) "
    "SELECT 'area' AS level, region, area_id, count(*) AS sales, CAST(sum(unit_value) AS BIGINT) AS unit_value_sum "
    "FROM located GROUP BY region, area_id "
    "UNION ALL SELECT 'region', region, NULL, count(*), CAST(sum(unit_value) AS BIGINT) FROM located GROUP BY region "
    "UNION ALL SELECT 'total', NULL, NULL, count(*), CAST(sum(unit_value) AS BIGINT) FROM located"
)

TOP_COMPOUNDS_BY_SALES_SQL = (
    f"WITH cleaned AS ({CLEANED_SALES_SQL}), "
    "per AS (SELECT compound_id, count(*) AS sales, CAST(sum(unit_value) AS BIGINT) AS unit_value_sum "
    "FROM cleaned WHERE compound_id <> 0 GROUP BY 1), "
    "ranked AS (SELECT CAST(row_number() OVER (ORDER BY unit_value_sum DESC, compound_id) AS INTEGER) AS rank, * FROM per) "
    "SELECT r.rank, r.compound_id, c.name, r.sales, r.unit_value_sum FROM ranked r "
    "LEFT JOIN compounds c ON c.compound_id = r.compound_id WHERE r.rank <= 10"
)

RESERVATION_TO_CONTRACT_LAG_SQL = (
    "WITH lag AS (SELECT property_type_id, "
    "CAST(date_diff('microsecond', date_of_reservation, date_of_contraction) AS DOUBLE) / 86400000000.0 AS lag "
    "FROM property_sales WHERE date_of_reservation IS NOT NULL AND date_of_contraction IS NOT NULL) "
    "SELECT property_type_id, count(*) AS sales, avg(lag) AS avg_lag_days, min(lag) AS min_lag_days, "
    "max(lag) AS max_lag_days FROM lag GROUP BY 1"
)
LEAD_COHORT_CONVERSION_SQL = (
    f"WITH l AS (SELECT lead_id, date_trunc('month', created_at)::DATE AS cohort_month FROM ({CLEANED_LEADS_SQL}) WHERE created_at IS NOT NULL), "
    "s AS (SELECT lead_id, min(date_of_reservation) AS sold FROM property_sales GROUP BY 1), "
    "j AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, sold) AS INTEGER) AS months_after FROM l LEFT JOIN s USING (lead_id)), "
    "n AS (SELECT cohort_month, count(*) AS cohort_leads FROM j GROUP BY 1), "
    "c AS (SELECT cohort_month, months_after, count(*) AS converted FROM j WHERE months_after IS NOT NULL GROUP BY 1, 2) "
    "SELECT cohort_month, months_after, cohort_leads, converted, "
    "CAST(sum(converted) OVER (PARTITION BY cohort_month ORDER BY months_after) AS BIGINT) AS converted_so_far, "
    "sum(converted) OVER (PARTITION BY cohort_month ORDER BY months_after) / CAST(cohort_leads AS DOUBLE) AS conversion_rate FROM c JOIN n USING (cohort_month)"
)
