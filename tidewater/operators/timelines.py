"""Joins along a time or value axis, by running figures over sorted rows instead of pairs of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import new_work_dir
from tidewater.sources.working import saved


def as_of(events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str) -> DataFrame:
    """Adds ``state`` to each event: the latest row of ``states`` with its key that starts at or before it, else null.

    Events and states are sorted together by key and time, and the latest
    state is carried forward, so a key with many of both costs no pairs.
    Events without a key or time have no state and are not shuffled by it.
    """
    timed = F.col(key).isNotNull() & F.col(event_time).isNotNull()
    state = F.struct(*states.columns)
    none = F.lit(None).cast(states.select(state.alias("state")).schema["state"].dataType)
    rows = states.select(F.col(key).alias("_key"), F.col(state_time).alias("_at"), F.lit(0).alias("_turn"), state.alias("state"))
    rows = rows.unionByName(events.where(timed).select(F.col(key).alias("_key"), F.col(event_time).alias("_at"), F.lit(1).alias("_turn"), F.struct(*events.columns).alias("event")), allowMissingColumns=True)
    so_far = Window.partitionBy("_key").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("_turn = 1")
    return found.select("event.*", "state").unionByName(events.where(~timed).withColumn("state", none))


def count_within(points: DataFrame, asked: DataFrame, purpose: str) -> DataFrame:
    """``id`` and ``found``: how many ``points`` of its group lie from ``low`` to ``high`` of each row asked.

    ``points`` have ``group`` and ``value``, ``asked`` rows ``id``, ``group``,
    ``low`` and ``high``. Both are sorted together and split into ranges, also
    within a group, so that a group with most of the rows keeps all tasks
    busy. The points up to a border are those before its range, from one sum
    for each range and group, and those before it inside.
    """
    spark = points.sparkSession
    border = lambda value, sign: F.struct(value.alias("value"), F.lit(sign).alias("sign"))
    # A border of sign -1 lies before the points of its value, one of sign 1 behind them.
    borders = asked.select("id", "group", F.explode(F.array(border(F.col("low"), -1), border(F.col("high"), 1))).alias("b"))
    marks = points.groupBy("group", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("sign", F.lit(0))
    rows = marks.unionByName(borders.select("id", "group", "b.value", "b.sign"), allowMissingColumns=True)
    path = new_work_dir(spark, purpose)
    rows.repartitionByRange("group", "value", "sign").withColumn("range", F.spark_partition_id()).write.parquet(path)
    placed = spark.read.schema("group long, value long, n long, sign int, id long, range int").parquet(path)

    sums = placed.groupBy("group", "range").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sums.select("group", "range", F.coalesce(earlier, F.lit(0)).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("group", "range").orderBy("value", "sign").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = placed.withColumn("inside", F.coalesce(inside, F.lit(0))).where("sign != 0").join(starts, ["group", "range"])
    return counted.groupBy("id").agg(F.sum(F.col("sign") * (F.col("inside") + F.col("before"))).alias("found"))


def unbroken(first: str, last: str, *keys: str) -> tuple[Column, Column]:
    """For day ranges of the same keys: whether a range starts a new unbroken run, and the run's number."""
    in_turn = Window.partitionBy(*keys).orderBy(first, last)
    reached = F.max(last).over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col(first) > F.date_add(reached, 1), F.lit(True))
    return starts, F.sum(F.col("starts").cast("int")).over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def steps_in_order(rows: DataFrame, key: str, order: list[str], place: str, start: Column, end: str, purpose: str) -> DataFrame:
    """``origin``, ``target`` and ``steps``: how often one ``place`` follows another among rows of a key.

    Each key's rows are taken by ``order``, which no two of them share. A step
    leads from ``start`` to the first one, and from the last one to its
    ``end``. The rows are sorted into ranges that may divide a key, and the
    steps between ranges are added, so a key with most of the rows keeps all
    tasks busy.
    """
    rows = rows.select(F.col(key).alias("key"), F.struct(*order).alias("at"), F.col(place).alias("place"), F.col(end).alias("end"))
    placed = saved(rows.repartitionByRange("key", "at").withColumn("range", F.spark_partition_id()), purpose)

    inside = placed.select(F.lag("place").over(Window.partitionBy("key", "range").orderBy("at")).alias("origin"), F.col("place").alias("target"))
    borders = placed.groupBy("key", "range").agg(F.min_by("place", "at").alias("first"), F.max_by(F.struct("place", "end"), "at").alias("last"))
    by_range = Window.partitionBy("key").orderBy("range")
    borders = borders.select("first", "last", F.lag("last.place").over(by_range).alias("before"), F.lead("range").over(by_range).isNull().alias("ends"))
    between = borders.select(F.coalesce("before", start).alias("origin"), F.col("first").alias("target"))
    ends = borders.where("ends").select(F.col("last.place").alias("origin"), F.col("last.end").alias("target"))
    return inside.where("origin is not null").unionByName(between).unionByName(ends).groupBy("origin", "target").agg(F.count(F.lit(1)).alias("steps"))
