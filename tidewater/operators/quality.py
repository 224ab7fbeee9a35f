"""Key checks and profiles: the warehouse constraints as queries that return the bad rows.

Parquet cannot enforce primary or foreign keys, so the load runs these on
every new table version before publishing it. Each check reduces its input
with a partial aggregation before any shuffle (distinct child values, key
counts), so a hot key — one compound holding a large share of all sales —
is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """(key, copies) for every non-null key found in more than one row."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_key_report(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """table_name, key_value, copies for each repeated key of one table."""
    return repeated_keys(df, key).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("long").alias("key_value"), F.col("copies").cast("long")
    )


def null_count_report(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row: table_name, column_name, null_rows (possibly 0)."""
    return df.agg(F.count(F.when(F.col(column).isNull(), F.lit(1))).alias("null_rows")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), F.col("null_rows").cast("long")
    )


def missing_parent_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null child values with no parent row (one column named ``column``)."""
    values = child.select(column).where(F.col(column).isNotNull()).distinct()
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return values.join(parents, values[column].cast("long") == parents[column].cast("long"), "left_anti")


def foreign_keys(child: DataFrame, columns: list[str], *ids: str) -> DataFrame:
    """``ids``, ``child_column`` and ``value`` for every non-null key in ``columns``, from one scan of the child."""
    keys = child.select(*[F.col(c).cast("long").alias(f"_id_{c}") for c in ids], *[F.col(c).cast("long").alias(c) for c in columns])
    rows = keys.unpivot([f"_id_{c}" for c in ids], list(columns), "child_column", "value")
    return rows.where(F.col("value").isNotNull()).withColumnsRenamed({f"_id_{c}": c for c in ids})


def parent_keys(parents: dict[str, DataFrame]) -> DataFrame:
    """``child_column`` and ``value`` for every key that a child column may hold; each parent has one column."""
    keys = [p.select(F.lit(c).alias("child_column"), F.col(p.columns[0]).cast("long").alias("value")) for c, p in parents.items()]
    return reduce(DataFrame.unionByName, keys).where(F.col("value").isNotNull())


def orphan_report(child: DataFrame, child_table: str, child_key: str, parents: dict[str, DataFrame], sizes: dict[str, int]) -> DataFrame:
    """child_table, child_column, child_key, value for each non-null key of the child without a parent row.

    ``parents`` and their counted ``sizes`` are given per child column. The
    keys of all small parents are broadcast together, so one scan without a
    shuffle checks them; each large parent is joined on its own column alone.
    """
    small, size = {}, 0
    for column in sorted(parents, key=sizes.get):
        size += sizes[column]
        if size <= BROADCAST_PARENT_ROWS:
            small[column] = parents[column]
    on = ["child_column", "value"]
    found = [foreign_keys(child, [c], child_key).join(parent_keys({c: p}), on, "left_anti") for c, p in parents.items() if c not in small]
    if small:
        found.append(foreign_keys(child, list(small), child_key).join(F.broadcast(parent_keys(small)), on, "left_anti"))
    return reduce(DataFrame.unionByName, found).select(
        F.lit(child_table).alias("child_table"), "child_column", F.col(child_key).alias("child_key"), "value"
    )


def orphan_counts(child: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """column_name and violations (possibly 0) for each child column in ``parents``.

    Rows are counted per value before the parents are looked up, so a hot key
    is one row by then and the child is scanned once.
    """
    per_value = foreign_keys(child, list(parents)).groupBy("child_column", "value").count()
    missing = per_value.join(parent_keys(parents), ["child_column", "value"], "left_anti")
    sums = [F.coalesce(F.sum(F.when(F.col("child_column") == c, F.col("count"))), F.lit(0)).cast("long").alias(c) for c in parents]
    return missing.agg(*sums).unpivot([], list(parents), "column_name", "violations")


# Parent key sets up to this many rows are broadcast to the check (one
# bigint each), so checking against a dimension needs no shuffle at all.
BROADCAST_PARENT_ROWS = 1_000_000


def _flag_orphans(
    df: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    parent_rows: int | None,
    marker: str,
    child_rows: int | None = None,
) -> DataFrame:
    """Add ``marker``: true when ``column`` is non-null and has no parent."""
    keys = parent.select(F.col(parent_column).cast("long").alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    if parent_rows is not None and parent_rows <= BROADCAST_PARENT_ROWS:
        # Small parent with a counted size: broadcast its keys and look each row up.
        found = df.join(F.broadcast(keys.distinct()), df[column].cast("long") == F.col("_parent_key"), "left")
        return found.withColumn(marker, F.col(column).isNotNull() & F.col("_parent_key").isNull()).drop("_parent_key")
    if child_rows is not None and child_rows <= BROADCAST_PARENT_ROWS:
        # Small child, large parent: keep only the parent keys the child names
        # (a broadcast semi join over one scanned column), then look them up.
        wanted = df.select(F.col(column).cast("long").alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
        hits = keys.join(F.broadcast(wanted), "_parent_key", "left_semi").distinct()
        found = df.join(F.broadcast(hits), df[column].cast("long") == F.col("_parent_key"), "left")
        return found.withColumn(marker, F.col(column).isNotNull() & F.col("_parent_key").isNull()).drop("_parent_key")
    # Large or unknown parent: reduce both sides to distinct values first, then
    # bring the (few) missing values back to the rows.
    bad = missing_parent_values(df, column, parent, parent_column).select(F.col(column), F.lit(True).alias(marker))
    return df.join(bad, column, "left").withColumn(marker, F.col(marker).isNotNull())


def unlinked_rows(df: DataFrame, parents: list[tuple], rows: int | None = None, faults: list[Column] | None = None) -> DataFrame:
    """Rows with a non-null foreign key that has no parent, or with one of the other ``faults``, each row once.

    ``parents`` holds (column, parent frame, parent column) or (column, parent
    frame, parent column, parent row count); a known small count lets the
    parent keys be broadcast.
    """
    flagged, tests = df, list(faults or [])
    for i, (column, parent, parent_column, *size) in enumerate(parents):
        flagged = _flag_orphans(flagged, column, parent, parent_column, size[0] if size else None, f"_orphan_{i}", rows)
        tests.append(F.col(f"_orphan_{i}"))
    return flagged.where(reduce(lambda a, b: a | b, tests, F.lit(False)))


def violating_rows(
    df: DataFrame,
    key: str,
    required: list[str] | None = None,
    parents: list[tuple] | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Rows breaking any rule of one table, each row once.

    Rules: null or repeated ``key``; null in a ``required`` column; a
    non-null foreign key without a parent (``parents`` as in ``unlinked_rows``).
    """
    dup = repeated_keys(df, key).select(F.col(key), F.lit(True).alias("_dup_key"))
    faults = [F.col(key).isNull(), F.col("_dup_key").isNotNull(), *[F.col(c).isNull() for c in required or []]]
    return unlinked_rows(df.join(dup, key, "left"), parents or [], rows, faults).select(*df.columns)


def profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, data_type, non_null, rows — from a single scan."""
    spark: SparkSession = df.sparkSession
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn_{i}") for i, c in enumerate(df.columns)],
    )
    names = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    stacked = counts.select(
        F.col("_rows").alias("rows"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"_nn_{i}").alias("non_null")) for i in range(len(df.columns))])).alias("c"),
    ).select("rows", "c.position", "c.non_null")
    return stacked.join(names, "position").select(
        "column_name", "data_type", F.col("non_null").cast("long"), F.col("rows").cast("long")
    )
