"""Cleaning steps for the source leads and sales: project, fill, deduplicate, cast, shape.

Each function is DataFrame -> DataFrame and made of built-in expressions, so
a chain of them compiles into one whole-stage-codegen stage; only the
deduplication shuffles (on the lead id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import model
from tidewater.functions.dates import date_key
from tidewater.functions.text import with_call_time_label

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
# Largest double below 2**63; anything at or beyond it does not fit a bigint.
LONG_LIMIT = 9.223372036854775807e18


# ---------------------------------------------------------------------------
# Projection to load names.
# ---------------------------------------------------------------------------


def project_leads(leads: DataFrame) -> DataFrame:
    """The 25 load columns of the source leads, renamed to warehouse names, in source order."""
    return leads.select(*[F.col(c).alias(model.LEAD_RENAMES.get(c, c)) for c in model.columns(model.SOURCE_LEADS_DDL)])


def project_sales(sales: DataFrame) -> DataFrame:
    """The 14 load columns of the source sales, with id renamed to sale_id."""
    return sales.select(*[F.col(c).alias(model.SALE_RENAMES.get(c, c)) for c in model.columns(model.SOURCE_SALES_DDL)])


# ---------------------------------------------------------------------------
# Defaults.
# ---------------------------------------------------------------------------


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls (and NaN in floating columns) with per-column defaults; other values never change."""
    return df.fillna(defaults)


def fill_lead_defaults(leads: DataFrame) -> DataFrame:
    return fill_defaults(leads, model.LEAD_DEFAULTS)


def fill_sale_defaults(sales: DataFrame) -> DataFrame:
    return fill_defaults(sales, model.SALE_DEFAULTS)


# ---------------------------------------------------------------------------
# Casting with explicit range checks, independent of the session's ANSI mode.
# ---------------------------------------------------------------------------


def truncate_to_long(c: Column, name: str, data_type: T.DataType) -> Column:
    """Whole number toward zero as bigint; NaN or out-of-range values fail the job."""
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    return (
        F.when(c.isNull(), F.lit(None).cast("long"))
        .when(F.isnan(c) | (F.abs(c) >= F.lit(LONG_LIMIT)), F.raise_error(F.concat(F.lit(f"{name} does not fit bigint: "), c.cast("string"))))
        .otherwise(c.cast("long"))
    )


def exact_int(c: Column, name: str) -> Column:
    """A whole number as a 32-bit int; a value outside the int range fails the job."""
    return (
        F.when(c.isNull() | c.between(INT_MIN, INT_MAX), c.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{name} does not fit a 32-bit int: "), c.cast("string"))))
    )


def payment_years(c: Column, name: str = "years_of_payment") -> Column:
    """Round half up to one decimal as decimal(4,1); a value of 1000 or more fails the job."""
    r = F.round(c.cast("double"), 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("decimal(4,1)"))
        .when(F.abs(r) < F.lit(1000.0), r.cast("decimal(4,1)"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{name} does not fit decimal(4,1): "), c.cast("string"))))
    )


def coerce(df: DataFrame, integer_columns: list[str], text_columns: list[str], null_text: str | None = model.NULL_TEXT) -> DataFrame:
    """Truncate ``integer_columns`` to bigint and write missing text as ``null_text``.

    ``null_text=None`` keeps real nulls in text columns.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    changes: dict[str, Column] = {}
    for c in integer_columns:
        changes[c] = truncate_to_long(F.col(c), c, types[c])
    if null_text is not None:
        for c in text_columns:
            changes[c] = F.coalesce(F.col(c), F.lit(null_text))
    return df.withColumns(changes)


def cast_leads(leads: DataFrame, null_text: str | None = model.NULL_TEXT) -> DataFrame:
    return coerce(leads, model.LEAD_INTEGER_COLUMNS, model.LEAD_TEXT_COLUMNS, null_text)


def cast_sales(sales: DataFrame, null_text: str | None = model.NULL_TEXT) -> DataFrame:
    return coerce(sales, model.SALE_INTEGER_COLUMNS, model.SALE_TEXT_COLUMNS, null_text)


# ---------------------------------------------------------------------------
# Deduplication.
# ---------------------------------------------------------------------------


def latest_first_order(df: DataFrame, key: str, recency: str) -> list[Column]:
    """Greatest ``recency`` first (nulls last), then every other column ascending, nulls last."""
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in (key, recency)]
    return [F.col(recency).desc_nulls_last(), *rest]


def keep_first(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One whole row per ``key`` (a column or a list of columns): the first under ``order``.

    ``row_number() = 1`` lets Spark insert a partial per-partition top-1
    (WindowGroupLimit) before the shuffle, so a key with many copies is
    reduced map-side and never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def dedupe_leads(leads: DataFrame) -> DataFrame:
    """One row per lead_id: the latest updated_at, ties broken by the other columns in order."""
    return keep_first(leads, "lead_id", latest_first_order(leads, "lead_id", "updated_at"))


# ---------------------------------------------------------------------------
# Whole transforms.
# ---------------------------------------------------------------------------


def transform_leads(extracted: DataFrame, null_text: str | None = model.NULL_TEXT) -> DataFrame:
    """Fill, keep one row per lead, classify the call time from its original text, then cast."""
    filled = fill_lead_defaults(extracted)
    unique = dedupe_leads(filled)
    classified = with_call_time_label(unique, "time_to_call", "time_to_call")
    return cast_leads(classified, null_text)


def transform_sales(extracted: DataFrame, null_text: str | None = model.NULL_TEXT) -> DataFrame:
    """Fill money, payment years, compound and area, then cast; every row is kept."""
    return cast_sales(fill_sale_defaults(extracted), null_text)


# ---------------------------------------------------------------------------
# Fact shapes.
# ---------------------------------------------------------------------------

def shape_lead_fact(leads: DataFrame) -> DataFrame:
    """The 21 lead-fact columns in fact order (drops developer_id, area_id, lead_type, location)."""
    return leads.select(*model.LEAD_FACT_COLUMNS)


def shape_sale_fact(sales: DataFrame) -> DataFrame:
    """The 11 sale-fact columns, both dates replaced by yyyyMMdd keys."""
    keyed = sales.withColumns(
        {
            "date_of_reservation_id": date_key("date_of_reservation"),
            "date_of_contraction_id": date_key("date_of_contraction"),
        }
    )
    return keyed.select(*model.SALE_FACT_COLUMNS)


def _conform_expression(name: str, data_type: T.DataType) -> str:
    """SQL for one column bound to a warehouse type, failing on values that do not fit."""
    c = f"`{name}`"
    if isinstance(data_type, T.IntegerType):
        return (
            f"CASE WHEN {c} IS NULL OR {c} BETWEEN {INT_MIN} AND {INT_MAX} THEN CAST({c} AS INT) "
            f"ELSE raise_error(concat('{name} does not fit a 32-bit int: ', CAST({c} AS STRING))) END AS {c}"
        )
    if isinstance(data_type, T.DecimalType):
        r = f"round(CAST({c} AS DOUBLE), {data_type.scale})"
        limit = 10.0 ** (data_type.precision - data_type.scale)
        return (
            f"CASE WHEN {c} IS NULL THEN CAST(NULL AS {data_type.simpleString()}) "
            f"WHEN abs({r}) < {limit} THEN CAST({r} AS {data_type.simpleString()}) "
            f"ELSE raise_error(concat('{name} does not fit {data_type.simpleString()}: ', CAST({c} AS STRING))) END AS {c}"
        )
    return f"CAST({c} AS {data_type.simpleString()}) AS {c}"


def to_table_types(df: DataFrame, ddl: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Bind ``df`` by name to a warehouse column list: exact columns, order and types.

    Integers must fit 32 bits and years_of_payment decimal(4,1) (rounded half
    up); otherwise the job fails rather than storing a wrapped or null value.
    The projection is sent as one list of SQL expressions. Columns in
    ``carry`` are kept after the table's columns, unchanged.
    """
    exprs = [_conform_expression(f.name, f.dataType) for f in model.schema(ddl).fields]
    return df.selectExpr(*exprs, *[f"`{c}`" for c in carry])
