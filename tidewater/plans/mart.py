"""The sales mart: the stored sale fact joined with its lead and every dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import date_from_key
from tidewater.plans import dims, steps
from tidewater.session import new_work_dir
from tidewater.sources import tables


def build_sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per stored sale; columns behind a null or unknown key are null.

    The compound with its area and developer, and the lead with its agent and
    customer, are each joined to one lookup first, so the sale fact meets only
    three of them.
    """
    reference = lambda name: tables.read_reference(spark, source_dir, name)
    areas = reference("areas").select("area_id", "location", "region")
    developers = dims.seed_developers(spark, source_dir).select("developer_id", F.col("name").alias("developer_name"))
    compounds = dims.load_compound_dim(spark, source_dir).withColumnRenamed("name", "compound_name")
    compounds = compounds.join(areas, "area_id", "left").join(developers, "developer_id", "left").drop("area_id", "developer_id")
    agents = dims.load_user_dim(spark, source_dir).select("user_id", F.col("name").alias("agent_name"), "department")
    customers = reference("customer_profiles").select("customer_id", "customer_type")
    leads = spark.read.parquet(tables.table_path(source_dir, "dwh_leads"))
    leads = leads.select("lead_id", "user_id", "customer_id", "lead_source", "campaign", F.col("status_name").alias("lead_status"))
    leads = leads.join(agents, "user_id", "left").join(customers, "customer_id", "left").drop("user_id", "customer_id")
    sales = spark.read.parquet(tables.table_path(source_dir, "dwh_sales"))
    wide = sales.join(steps.property_type_distinct(spark, source_dir), "property_type_id", "left").join(compounds, "compound_id", "left")
    return wide.join(leads, "lead_id", "left").select(
        "sale_id",
        date_from_key("date_of_reservation_id").alias("reservation_date"),
        date_from_key("date_of_contraction_id").alias("contraction_date"),
        *("property_type", "compound_name", "location", "region", "developer_name", "lead_source", "campaign", "lead_status"),
        *("agent_name", "department", "customer_type", "unit_value", "actual_value"),
    )


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart, written as a table for analysis tools and read back."""
    path = new_work_dir(spark, "sales-mart")
    build_sales_mart(spark, source_dir).write.parquet(path)
    return spark.read.parquet(path)


def _day(key: str) -> str:
    return f"try_strptime(CAST({key} AS VARCHAR), '%Y%m%d')::DATE"


SALES_MART_SQL = (
    f"WITH types AS ({steps.PROPERTY_TYPE_DISTINCT_SQL}), compound AS ({dims.LOAD_COMPOUND_DIM_SQL}), "
    f"agent AS ({dims.LOAD_USER_DIM_SQL}), developer AS ({dims.SEED_DEVELOPERS_SQL}) "
    f"SELECT s.sale_id, {_day('s.date_of_reservation_id')}, {_day('s.date_of_contraction_id')}, t.property_type, c.name, a.location, a.region, "
    "d.name, l.lead_source, l.campaign, l.status_name, u.name, u.department, p.customer_type, s.unit_value, s.actual_value "
    "FROM dwh_sales s LEFT JOIN types t USING (property_type_id) LEFT JOIN compound c ON c.compound_id = s.compound_id "
    "LEFT JOIN areas a ON a.area_id = c.area_id LEFT JOIN developer d ON d.developer_id = c.developer_id "
    "LEFT JOIN dwh_leads l ON l.lead_id = s.lead_id LEFT JOIN agent u ON u.user_id = l.user_id "
    "LEFT JOIN customer_profiles p ON p.customer_id = l.customer_id"
)
