"""Date keys, calendar parts and day series over the sales dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import dates
from tidewater.sources import tables


def date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """id, reservation_key, contraction_key for every source sale."""
    sales = tables.read_sales(spark, source_dir)
    return sales.select(
        "id",
        dates.date_key("date_of_reservation").alias("reservation_key"),
        dates.date_key("date_of_contraction").alias("contraction_key"),
    )


def date_from_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """date_id, full_date for each distinct non-null date key stored in the sale fact."""
    fact = tables.read_exported_fact(spark, source_dir, "dwh_sales")
    keys = fact.select(F.col("date_of_reservation_id").alias("date_id")).unionByName(
        fact.select(F.col("date_of_contraction_id").alias("date_id"))
    )
    distinct = keys.where(F.col("date_id").isNotNull()).distinct()
    return distinct.select(F.col("date_id").cast("int"), dates.date_from_key("date_id").alias("full_date"))


def _reservation_days(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = tables.read_sales(spark, source_dir)
    return sales.where(F.col("date_of_reservation").isNotNull()).select(F.col("date_of_reservation").cast("date").alias("full_date"))


def calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct reservation date with day, month, year, quarter and weekday (Sunday = 0)."""
    days = _reservation_days(spark, source_dir).distinct()
    return days.select("full_date", *dates.calendar_columns("full_date"))


def date_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the earliest to the latest reservation date, both included."""
    bounds = _reservation_days(spark, source_dir).agg(F.min("full_date").alias("start"), F.max("full_date").alias("end"))
    return dates.days_between(bounds)


# ---------------------------------------------------------------------------
# The same views in DuckDB SQL over views named like the source tables.
# ---------------------------------------------------------------------------


def _key_sql(c: str) -> str:
    return f"CAST(year({c}) * 10000 + month({c}) * 100 + day({c}) AS INTEGER)"


DATE_KEY_SQL = (
    f"SELECT id, {_key_sql('date_of_reservation')} AS reservation_key, "
    f"{_key_sql('date_of_contraction')} AS contraction_key FROM property_sales"
)
DATE_FROM_KEY_SQL = (
    "SELECT CAST(k AS INTEGER) AS date_id, make_date(CAST(k // 10000 AS BIGINT), CAST(k // 100 % 100 AS BIGINT), "
    "CAST(k % 100 AS BIGINT)) AS full_date FROM (SELECT date_of_reservation_id AS k FROM dwh_sales UNION "
    "SELECT date_of_contraction_id FROM dwh_sales) WHERE k IS NOT NULL"
)
CALENDAR_PARTS_SQL = (
    "SELECT d AS full_date, CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, "
    "CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) AS INTEGER) AS day_of_week "
    "FROM (SELECT DISTINCT CAST(date_of_reservation AS DATE) AS d FROM property_sales WHERE date_of_reservation IS NOT NULL)"
)
DATE_SERIES_SQL = (
    "SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM "
    "(SELECT min(CAST(date_of_reservation AS DATE)) AS lo, max(CAST(date_of_reservation AS DATE)) AS hi "
    "FROM property_sales WHERE date_of_reservation IS NOT NULL) WHERE lo IS NOT NULL"
)
