"""The lead fact stored as folders of lead-id ranges, so an upsert rewrites only what it touches.

Lead ids grow with time and a lead changes most in the weeks after it is
created, so a daily batch falls into few ranges: the newest ones, plus
scattered updates. Each range is its own folder; a version of the fact is
the list of range folders, with each range's row count and marks in the
commit metadata. An upsert reads only the touched ranges, replaces their
rows with the batch's, writes them as new folders in one job
(``partitionBy``), and reuses every other folder as it is.

A version without ranges (an adopted export) is rewritten once into ranges
by its first upsert.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import merge
from tidewater.sources.warehouse import Version, Warehouse

# Lead ids per range folder.
LEAD_RANGE_SIZE = 1_000_000
WRITERS_PER_RANGE = 4
RANGE_COLUMN = "lead_range"
TABLE = "fct_leads"


def range_of(key: Column | str, size: int | None = None) -> Column:
    """The range number of a lead id: id divided by the range size, rounded down."""
    k = F.col(key) if isinstance(key, str) else key
    return F.floor(k.cast("long") / F.lit(size or LEAD_RANGE_SIZE)).cast("long")


@dataclass
class RangedUpsert:
    """The lazy new state of the fact and what writing it needs."""

    frame: DataFrame
    kept: dict[str, dict]
    rewritten: DataFrame | None


def plan_upsert(wh: Warehouse, current: DataFrame, batch: DataFrame, batch_rows: int) -> RangedUpsert:
    """New lead fact: untouched range folders kept, touched ranges rebuilt from their rows and the batch."""
    previous: Version | None = wh.current(TABLE)
    ranges: dict[str, dict] = dict(previous.meta.get("ranges", {})) if previous else {}
    # One row per touched range: bounded by the number of ranges, not by the data.
    touched = {str(r[0]) for r in batch.select(range_of("lead_id")).distinct().collect()}
    if previous is not None and previous.rows and not ranges:
        old_paths, kept = list(previous.paths), {}
    else:
        old_paths = [ranges[r]["path"] for r in sorted(touched) if r in ranges]
        kept = {r: v for r, v in ranges.items() if r not in touched}
    old_part = wh.read_paths(TABLE, old_paths)
    rewritten = merge.upsert(old_part, batch, "lead_id", batch_rows)
    untouched = wh.read_paths(TABLE, [v["path"] for v in kept.values()])
    return RangedUpsert(untouched.unionByName(rewritten), kept, rewritten)


def upsert_leads(wh: Warehouse, batch: DataFrame, batch_rows: int, meta: dict | None = None) -> Version:
    """Upserts fact-shaped leads and publishes the new version; ranges without a lead of the batch keep their folders."""
    paths, rows, own = write_upsert(wh, plan_upsert(wh, wh.read(TABLE), batch, batch_rows))
    return wh.publish(TABLE, paths, rows, {**own, **(meta or {})})


def write_upsert(wh: Warehouse, plan: RangedUpsert) -> tuple[list[str], int, dict]:
    """Write the touched ranges in one job; returns the version's paths, rows and metadata."""
    # Each range is written by a few tasks, not by all, so that it has few files.
    writer = F.pmod(F.xxhash64("lead_id"), F.lit(WRITERS_PER_RANGE))
    dealt = plan.rewritten.withColumn(RANGE_COLUMN, range_of("lead_id")).repartition(RANGE_COLUMN, writer)
    folder, _ = wh.write_data(TABLE, dealt, partition_by=RANGE_COLUMN)
    # With its schema given, as there is no file if every row was diverted.
    written = wh.spark.read.schema(dealt.schema).parquet(folder)
    stats = written.groupBy(RANGE_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("updated_at").cast("string").alias("updated_mark"),
        F.max("created_at").cast("string").alias("created_mark"),
    )
    ranges = dict(plan.kept)
    for r in stats.collect():
        ranges[str(r[RANGE_COLUMN])] = {
            "path": f"{folder}/{RANGE_COLUMN}={r[RANGE_COLUMN]}",
            "rows": int(r["rows"]),
            "updated_mark": r["updated_mark"],
            "created_mark": r["created_mark"],
        }

    def latest(name: str) -> str | None:
        marks = [v[name] for v in ranges.values() if v.get(name) is not None]
        return max(marks) if marks else None

    ordered = [ranges[r] for r in sorted(ranges, key=int)]
    meta = {"ranges": ranges, "updated_mark": latest("updated_mark"), "created_mark": latest("created_mark")}
    return [v["path"] for v in ordered], sum(v["rows"] for v in ordered), meta
