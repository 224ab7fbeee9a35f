"""CSV exports of the source tables, written and read without losing free text.

Spark's CSV defaults are lossy for free text: writing trims padding, empty
text and null both become an empty field, and a line break splits a record.
The options here keep every value:

* null is written as ``\\N`` and empty text as a quoted empty field, so the two
  stay apart; text that is the null mark itself gets one more backslash, which
  reading takes off again;
* leading and trailing white space is kept on write and read;
* every field is quoted and quotes are doubled, so commas, quotes and line
  breaks survive, and records may span lines (``multiLine``);
* timestamps carry all six fractional digits; doubles are written in their
  shortest round-trip form, so they read back bit for bit.

Lines that do not parse are not dropped silently: they come back in a
separate rejects frame with their file and raw text.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import model
from tidewater.session import new_work_dir

NULL_MARK = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CORRUPT = "_corrupt_record"

WRITE_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARK,
    "emptyValue": '""',
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARK,
    "emptyValue": "",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files with a header row."""
    marked = {c: F.when(F.rlike(c, F.lit(r"^\\+N$")), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c, kind in df.dtypes if kind == "string"}
    df.withColumns(marked).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def _header(spark: SparkSession, path: str, declared: T.StructType, options: dict[str, str]) -> list[str]:
    """The columns of the files in their order; without a header row the declared ones."""
    if options["header"] != "true":
        return declared.names
    names = spark.read.options(**options).csv(path).columns
    if missing := set(declared.names) - set(names):
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return names


def read_csv(spark: SparkSession, path: str, ddl: str, decimal: str = ".", **options: str) -> tuple[DataFrame, DataFrame]:
    """Read a CSV folder with a declared schema; returns (rows, rejects).

    Types are never inferred, and columns are found by their name in the
    header, whatever their order. Rejects hold ``file`` and ``raw`` for each
    record that did not fit the schema. ``options`` are Spark's CSV options
    for files in another dialect, such as ``sep``; without line breaks in
    text, ``multiLine="false"`` lets many tasks share a file.
    With ``nullValue=""`` an empty field is null, but a quoted one empty text.
    ``decimal`` is the mark before the fraction of doubles (``","`` or ``"."``).
    The other of the two may only stand before groups of three digits, as in
    ``1.234,5``, so an amount in another dialect is rejected and never misread;
    a record whose only fault is such a number is written anew for ``raw``.
    """
    declared = model.schema(ddl)
    own_marks = "nullValue" not in options
    if options.get("nullValue") == "":
        # Spark reads fields equal to the null value as null, so it must differ from any text.
        options["nullValue"] = f"null-{uuid.uuid4().hex}"
    settings = {**READ_OPTIONS, "enforceSchema": "false", **options}
    types = {f.name: f.dataType for f in declared.fields}
    amounts = [c for c, t in types.items() if isinstance(t, T.DoubleType)] if decimal != "." else []
    names = _header(spark, path, declared, settings)
    fields = [T.StructField(c, T.StringType() if c in amounts else types.get(c, T.StringType())) for c in names]
    raw = spark.read.options(**settings).schema(T.StructType([*fields, T.StructField(CORRUPT, T.StringType())])).csv(path)
    # Parsing happens once; both outputs read what it wrote.
    parsed = new_work_dir(spark, "csv-parsed")
    raw.withColumn("_file", F.input_file_name()).write.parquet(parsed)
    raw = spark.read.parquet(parsed)

    grouping = "." if decimal == "," else ","
    allowed = F.lit(rf"^[^{grouping}]*$|^[-+]?\d{{1,3}}([{grouping}]\d{{3}})+([{decimal}]\d*)?$")
    numbers = {c: F.when(F.rlike(c, allowed), F.translate(c, decimal + grouping, ".").try_cast("double")) for c in amounts}
    unread = reduce(Column.__or__, [F.col(c).isNotNull() & n.isNull() for c, n in numbers.items()], F.lit(False))
    bad = F.col(CORRUPT).isNotNull() | unread
    texts = [c for c, t in types.items() if isinstance(t, T.StringType)] if own_marks else []
    unmarked = {c: F.when(F.rlike(c, F.lit(r"^\\{2,}N$")), F.substr(F.col(c), F.lit(2))).otherwise(F.col(c)) for c in texts}
    good = raw.where(~bad).withColumns(unmarked | numbers).select(*declared.names)
    record = F.to_csv(F.struct(*names), {k: v for k, v in settings.items() if k in ("sep", "quote", "escape", "timestampNTZFormat")})
    return good, raw.where(bad).select(F.col("_file").alias("file"), F.coalesce(CORRUPT, record).alias("raw"))


def read_leads_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return read_csv(spark, path, model.SOURCE_LEADS_DDL)


def read_sales_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return read_csv(spark, path, model.SOURCE_SALES_DDL)
