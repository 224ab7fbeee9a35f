"""Dimensions built from reference tables, the developer seed list and the calendar.

Reference dimensions are overwritten from their source on each build (no
history). The users and compounds dimensions get a placeholder row for id 0,
which the cleaned leads and sales use for a missing user or compound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import model
from tidewater.functions import dates
from tidewater.operators.clean import exact_int
from tidewater.operators.merge import label_pairs, pick_label, upsert, upsert_keeping


def _as_int(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: exact_int(F.col(c), c) for c in columns})


def with_placeholder(df: DataFrame, key: str, row: dict) -> DataFrame:
    """Add ``row`` unless ``df`` already holds its key."""
    spark = df.sparkSession
    extra = spark.createDataFrame([tuple(row[c] for c in df.columns)], df.schema)
    missing = extra.join(df.select(key), key, "left_anti")
    return df.unionByName(missing)


def user_dimension(agents: DataFrame) -> DataFrame:
    """dim_user: one row per agent, plus (0, 'Unknown', null) for leads with no user."""
    users = _as_int(agents.select("user_id", "name", "department"), ["user_id"])
    return with_placeholder(users, "user_id", {"user_id": 0, "name": model.UNKNOWN_LABEL, "department": None})


def customer_dimension(customers: DataFrame) -> DataFrame:
    """dim_customer: the customer profiles as given; missing customers stay null on leads."""
    return _as_int(customers.select("customer_id", "name", "address", "phone_number", "customer_type"), ["customer_id"])


def compound_dimension(compounds: DataFrame) -> DataFrame:
    """dim_compound: one row per compound, plus (0, 'Unknown', null, null) for unknown compounds."""
    c = _as_int(compounds.select("compound_id", "name", "area_id", "developer_id"), ["compound_id", "area_id", "developer_id"])
    return with_placeholder(c, "compound_id", {"compound_id": 0, "name": model.UNKNOWN_LABEL, "area_id": None, "developer_id": None})


def area_dimension(areas: DataFrame) -> DataFrame:
    """dim_area: the area list as given."""
    return _as_int(areas.select("area_id", "location", "region"), ["area_id"])


def developer_seed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(model.DEVELOPER_SEED, "developer_id int, name string")


def seed_developers(developers: DataFrame) -> DataFrame:
    """Insert each seed developer whose id is not stored yet; stored names (even null) win."""
    stored = _as_int(developers.select("developer_id", "name"), ["developer_id"])
    seed = developer_seed(developers.sparkSession)
    return stored.unionByName(seed.join(stored.select("developer_id"), "developer_id", "left_anti"))


def build_calendar(spark: SparkSession, start: str = model.CALENDAR_START, end: str = model.CALENDAR_END) -> DataFrame:
    """dim_date from ``start`` to ``end`` inclusive."""
    return dates.calendar(dates.date_range(spark, start, end))


def extend_calendar(stored: DataFrame, start: str, end: str) -> DataFrame:
    """Add the days from ``start`` to ``end`` not already in the stored calendar."""
    new_days = build_calendar(stored.sparkSession, start, end)
    return stored.unionByName(new_days.join(stored.select("date_id"), "date_id", "left_anti"))


def extend_calendar_to_sales(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the days from the earliest to the latest reservation or contract that the stored calendar lacks."""
    days = [F.to_date(c) for c in ("date_of_reservation", "date_of_contraction")]
    bounds = sales.agg(F.least(*map(F.min, days)).alias("start"), F.greatest(*map(F.max, days)).alias("end"))
    new_days = dates.calendar(dates.days_between(bounds))
    return stored.unionByName(new_days.join(stored.select("date_id"), "date_id", "left_anti"))


def property_type_pairs(sales: DataFrame) -> DataFrame:
    """One (property_type_id, property_type) per id from cleaned sales; 'None' only when nothing else."""
    pairs = sales.select("property_type_id", "property_type").where(F.col("property_type_id").isNotNull())
    return pick_label(pairs, "property_type_id", "property_type")


def lead_type_pairs(leads: DataFrame) -> DataFrame:
    """One (lead_type_id, lead_type) per id from cleaned leads; 'None' only when nothing else."""
    return pick_label(label_pairs(leads, "lead_type_id", "lead_type"), "lead_type_id", "lead_type")


def upsert_property_types(stored: DataFrame, pairs: DataFrame) -> DataFrame:
    """New ids inserted, known ids relabelled, absent ids kept."""
    batch = pairs.select(exact_int(F.col("property_type_id"), "property_type_id").alias("property_type_id"), "property_type")
    return upsert(stored.select("property_type_id", "property_type"), batch, "property_type_id")


def upsert_lead_types(stored: DataFrame, pairs: DataFrame) -> DataFrame:
    """Known ids take the new label and keep their description; new ids get a null description."""
    batch = pairs.select(exact_int(F.col("lead_type_id"), "lead_type_id").alias("lead_type_id"), "lead_type")
    return upsert_keeping(stored.select("lead_type_id", "lead_type", "description"), batch, "lead_type_id", ["description"])
