"""The call-time classifier and its parts, applied to each distinct source phrase.

Each view groups the source leads by their raw ``best_time_to_call`` first
(a partial aggregation, so repeated phrases are combined map-side) and then
evaluates the expressions once per distinct phrase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.sources import tables


def phrase_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """phrase, rows: each distinct best_time_to_call (null included) and its number of lead rows."""
    leads = tables.read_leads(spark, source_dir)
    return leads.groupBy(F.col("best_time_to_call").alias("phrase")).agg(F.count(F.lit(1)).alias("rows"))


def _phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_leads(spark, source_dir).select(F.col("best_time_to_call").alias("phrase")).distinct()


def call_time_classify(spark: SparkSession, source_dir: str) -> DataFrame:
    labelled = text.with_call_time_label(phrase_counts(spark, source_dir), "phrase", "label")
    return labelled.select("phrase", "label", "rows")


def text_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    return _phrases(spark, source_dir).select("phrase", text.normalize("phrase").alias("normalized"))


def keyword_match(spark: SparkSession, source_dir: str) -> DataFrame:
    v = text.normalize("phrase")
    return _phrases(spark, source_dir).select(
        "phrase",
        text.has_anytime(v).alias("has_anytime"),
        text.has_morning(v).alias("has_morning"),
        text.has_evening(v).alias("has_evening"),
    )


def working_hours_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return _phrases(spark, source_dir).select("phrase", text.is_working_hours(text.normalize("phrase")).alias("is_working_hours"))


def junk_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return _phrases(spark, source_dir).select("phrase", text.is_junk(text.normalize("phrase")).alias("is_junk"))


def junk_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phrases whose normalized form is junk or mentions mail, with their 'NA - ' label."""
    v = text.normalize("phrase")
    return (
        _phrases(spark, source_dir)
        .where(F.col("phrase").isNotNull() & (text.is_junk(v) | v.contains(F.lit(text.MAIL_WORD))))
        .select("phrase", text.junk_label("phrase").alias("label"))
    )


# ---------------------------------------------------------------------------
# The same views in DuckDB SQL over a view named leads.
# ---------------------------------------------------------------------------

_PHRASES_SQL = "SELECT DISTINCT best_time_to_call AS phrase FROM leads"
CALL_TIME_CLASSIFY_SQL = (
    f"SELECT phrase, {text.CALL_TIME_LABEL_SQL} AS label, rows FROM "
    "(SELECT best_time_to_call AS phrase, count(*) AS rows FROM leads GROUP BY 1)"
)
TEXT_NORMALIZE_SQL = f"SELECT phrase, {text.NORMALIZED_PHRASE_SQL} AS normalized FROM ({_PHRASES_SQL})"
KEYWORD_MATCH_SQL = (
    f"SELECT phrase, {text.HAS_ANYTIME_SQL} AS has_anytime, {text.HAS_MORNING_SQL} AS has_morning, "
    f"{text.HAS_EVENING_SQL} AS has_evening FROM ({_PHRASES_SQL})"
)
WORKING_HOURS_MATCH_SQL = f"SELECT phrase, {text.IS_WORKING_HOURS_SQL} AS is_working_hours FROM ({_PHRASES_SQL})"
JUNK_MATCH_SQL = f"SELECT phrase, {text.IS_JUNK_SQL} AS is_junk FROM ({_PHRASES_SQL})"
JUNK_LABEL_SQL = (
    f"SELECT phrase, '{text.JUNK_PREFIX}' || phrase AS label FROM ({_PHRASES_SQL}) "
    f"WHERE phrase IS NOT NULL AND ({text.IS_JUNK_SQL} OR contains({text.NORMALIZED_PHRASE_SQL}, '{text.MAIL_WORD}'))"
)
