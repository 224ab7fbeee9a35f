"""High-water marks and change extraction.

The marks are computed from the published facts and frozen as literal
strings on the driver before anything is written. A literal (unlike a scalar
subquery) is pushed into JDBC and Parquet scans, and a string cast to
TIMESTAMP_NTZ carries no time zone, so the Python process's zone cannot
shift it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater import model
from tidewater.functions.dates import date_from_key


def lead_marks(fct_leads: DataFrame) -> DataFrame:
    """One row: the latest non-null updated_at and created_at, each on its own, floored at 1900-01-01."""
    floor = F.lit(model.FLOOR_TIMESTAMP).cast("timestamp_ntz")
    return fct_leads.agg(
        F.coalesce(F.max("updated_at"), floor).alias("updated_mark"),
        F.coalesce(F.max("created_at"), floor).alias("created_mark"),
    )


def latest_reservation_key() -> Column:
    """The largest reservation key that is a real date, as an aggregate; a key like 20240231 must not move the mark."""
    return F.max(F.when(date_from_key("date_of_reservation_id").isNotNull(), F.col("date_of_reservation_id")))


def sales_mark(fct_sales: DataFrame) -> DataFrame:
    """One row: the date of the largest reservation key that is a real date, or 1900-01-01."""
    return fct_sales.agg(
        F.coalesce(date_from_key(latest_reservation_key()), F.to_date(F.lit(model.FLOOR_DATE))).alias("reservation_mark")
    )


@dataclass(frozen=True)
class LeadMarks:
    updated: str
    created: str


@dataclass(frozen=True)
class SalesMark:
    day: str


def day_of_key(key: int) -> str:
    """'yyyy-MM-dd' of a yyyyMMdd key, split the way ``date_from_key`` splits it."""
    return f"{key // 10000:04d}-{key // 100 % 100:02d}-{key % 100:02d}"


def freeze_lead_marks(fct_leads: DataFrame) -> LeadMarks:
    row = lead_marks(fct_leads).select(F.col("updated_mark").cast("string"), F.col("created_mark").cast("string")).first()
    return LeadMarks(updated=row[0], created=row[1])


def freeze_sales_mark(fct_sales: DataFrame) -> SalesMark:
    row = sales_mark(fct_sales).select(F.col("reservation_mark").cast("string")).first()
    return SalesMark(day=row[0])


def changed_since(marks: LeadMarks) -> Column:
    """Whether a lead row's updated_at or created_at is strictly after its own mark (null when neither is known to be)."""
    updated = F.lit(marks.updated).cast("timestamp_ntz")
    created = F.lit(marks.created).cast("timestamp_ntz")
    return (F.col("updated_at") > updated) | (F.col("created_at") > created)


def leads_changed_since(leads: DataFrame, marks: LeadMarks) -> DataFrame:
    """Rows whose updated_at or created_at is strictly after its own mark (null compares false)."""
    return leads.where(changed_since(marks))


def sales_reserved_after(sales: DataFrame, mark: SalesMark) -> DataFrame:
    """Rows reserved strictly after midnight of the mark day (null dates never come)."""
    midnight = F.lit(f"{mark.day} 00:00:00").cast("timestamp_ntz")
    return sales.where(F.col("date_of_reservation") > midnight)
