"""Date keys and calendar parts as Column expressions.

Keys are ``yyyyMMdd`` integers computed by arithmetic on the calendar date
as stored, so they never pass through the session time zone (unlike
``date_format``), and a null date gives a null key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """yyyyMMdd integer of a timestamp's or date's calendar date; null for null."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(c: Column | str) -> Column:
    """The date whose year, month and day are key / 10000, (key / 100) mod 100 and key mod 100; null if there is none."""
    k = _col(c).cast("int")
    parts = [F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int")]
    return F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def day_of_week_sunday_zero(c: Column | str) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def calendar_columns(d: Column | str) -> list[Column]:
    """day, month, year, quarter and day_of_week (Sunday = 0) of a date column."""
    d = _col(d)
    return [
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        day_of_week_sunday_zero(d).alias("day_of_week"),
    ]


def days_between(bounds: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """One row (full_date) per day from ``start`` to ``end`` of each bounds row, both included.

    The bounds are a DataFrame so that a range computed by Spark (for example
    the min and max of a column) never has to pass through the driver.
    """
    return bounds.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        F.explode(F.sequence(F.col(start).cast("date"), F.col(end).cast("date"), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )


def date_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row (full_date) per day from ``start`` to ``end`` ('yyyy-MM-dd'), both included."""
    bounds = spark.range(1).select(F.to_date(F.lit(start)).alias("start"), F.to_date(F.lit(end)).alias("end"))
    return days_between(bounds)


def calendar(days: DataFrame) -> DataFrame:
    """The date dimension over a one-column frame of dates (full_date)."""
    return days.select(date_key("full_date").alias("date_id"), F.col("full_date"), *calendar_columns("full_date"))


EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ's wall clock, with no time zone involved.

    Built from the calendar date and the time-of-day fields, which read a
    TIMESTAMP_NTZ as stored; casting to TIMESTAMP would pass through the
    session zone and shift values that fall in a daylight-saving gap.
    """
    t = _col(c)
    seconds = F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)
    return (
        F.unix_date(t.cast("date")).cast("long") * F.lit(MICROS_PER_DAY)
        + F.hour(t).cast("long") * F.lit(3_600_000_000)
        + F.minute(t).cast("long") * F.lit(60_000_000)
        + seconds.cast("long")
    )


def wall_clock_instant(c: Column | str) -> Column:
    """A TIMESTAMP_NTZ as the TIMESTAMP instant with the same wall clock in UTC.

    Event-time operators (watermarks, windows) need TIMESTAMP. Going through
    epoch microseconds keeps the session time zone out of it, so hour windows
    stay aligned to the stored wall clock in every zone.
    """
    return F.timestamp_micros(wall_clock_micros(c))


def instant_wall_clock(c: Column) -> Column:
    """The inverse of ``wall_clock_instant``: an instant back to its UTC wall clock as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(EPOCH_NTZ))
