"""Reading source and reference tables with declared schemas.

Types are never inferred: each table has a fixed column list in
``tidewater.model``. Columns are bound by name, so a file whose columns come
in another order still reads correctly, and a declared column that is missing
or has another type fails the read with a message naming it (a plain
``spark.read.schema(...)`` would silently return nulls for a missing column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import model


class SchemaMismatch(ValueError):
    """A stored table does not have a declared column, or has it with another type."""


def check_columns(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise SchemaMismatch naming every declared column that is missing or mistyped."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"column '{field.name}' is missing")
        elif by_name[field.name] != field.dataType:
            problems.append(
                f"column '{field.name}' has type {by_name[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet") -> DataFrame:
    """Read a columnar table, check it against ``ddl`` and return the declared columns in order."""
    declared = model.schema(ddl)
    df = spark.read.format(fmt).load(path)
    check_columns(df.schema, declared, path)
    return df.select(*[F.col(f.name) for f in declared.fields])


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source leads table (25 declared columns)."""
    return read_declared(spark, table_path(source_dir, "leads"), model.SOURCE_LEADS_DDL)


def read_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source unit sales table (14 declared columns)."""
    return read_declared(spark, table_path(source_dir, "property_sales"), model.SOURCE_SALES_DDL)


def read_reference(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the reference tables behind the dimensions (agents, compounds, ...)."""
    return read_declared(spark, table_path(source_dir, name), model.REFERENCE_DDL[name])


def read_exported_fact(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """An exported warehouse fact (dwh_leads or dwh_sales) as it stood before a run."""
    return read_declared(spark, table_path(source_dir, name), model.EXPORTED_FACT_DDL[name])


def read_jdbc_leads(
    spark: SparkSession,
    url: str,
    table: str,
    lower_id: int,
    upper_id: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read the source leads from a database, split into parallel ranges of ``id``.

    Timestamps without zone are read as TIMESTAMP_NTZ so that no session time
    zone shifts them. The result is checked against the declared schema like
    a file read.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "id")
        .option("lowerBound", str(lower_id))
        .option("upperBound", str(upper_id))
        .option("numPartitions", str(partitions))
        .option("preferTimestampNTZ", "true")
        .option("customSchema", model.SOURCE_LEADS_DDL)
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    declared = model.schema(model.SOURCE_LEADS_DDL)
    check_columns(df.schema, declared, f"{url} {table}")
    return df.select(*[F.col(f.name) for f in declared.fields])
