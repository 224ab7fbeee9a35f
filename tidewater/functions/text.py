"""Classifier for the free-text "best time to call" field, as Column expressions.

Agents type the preferred call time in English or Arabic, with any case,
padding, digits, symbols and e-mail hints. The classifier buckets it into
ANYTIME, WORKING_HOURS, MORNING, EVENING or NA. Keywords match as substrings
of the lower-cased, stripped text, so "company" contains "any" and "Telegram"
contains "am"; those outcomes are part of the stored labels and are kept.

Everything here is a built-in expression, so it runs inside whole-stage
codegen with no Python in the executors.

The character classes are spelled out instead of using ``\\s``, ``\\d`` or
``\\W``: in Java (Spark) and RE2 (DuckDB) those are ASCII-only, while the
labels are defined over Unicode white space, letters and digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space: tab through carriage return, the information
# separators U+001C..U+001F, next-line U+0085 and every separator (Z*).
WHITE_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
STRIP_PATTERN = rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z"
# An 8, 9 or 10, later a 4, 5 or 6 and then "pm", with no line feed between.
WORKING_HOURS_PATTERN = rf"(8|9|10)[^\n]*[456]{WHITE_SPACE}*pm"
# Non-empty text with no letter, letter-number, other-number or underscore.
JUNK_PATTERN = r"\A[^\p{L}\p{Nl}\p{No}_]+\z"

# Keyword sets of the classifier, tested in this order (first match wins).
ANYTIME_WORDS = ["أي وقت", "اي وقت", "anytime", "any time", "any", "all day", "all time"]
MORNING_WORDS = ["morning", "am", "before noon", "صباح"]
EVENING_WORDS = ["evening", "pm", "after noon", "after", "مساء"]
MAIL_WORD = "mail"

JUNK_PREFIX = "NA - "
LABEL_ANYTIME = "ANYTIME"
LABEL_WORKING_HOURS = "WORKING_HOURS"
LABEL_MORNING = "MORNING"
LABEL_EVENING = "EVENING"
LABEL_NA = "NA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c: Column | str) -> Column:
    """Unicode lower case with white space stripped from both ends; null stays null."""
    return F.regexp_replace(F.lower(_col(c)), STRIP_PATTERN, "")


def contains_any(v: Column, words: list[str]) -> Column:
    """True when ``v`` contains any of ``words`` as a substring (null for null)."""
    test = None
    for w in words:
        hit = v.contains(F.lit(w))
        test = hit if test is None else (test | hit)
    return test


def has_anytime(v: Column) -> Column:
    return contains_any(v, ANYTIME_WORDS)


def has_morning(v: Column) -> Column:
    return contains_any(v, MORNING_WORDS)


def has_evening(v: Column) -> Column:
    return contains_any(v, EVENING_WORDS)


def is_working_hours(v: Column) -> Column:
    """A working-hours range such as '9am to 5pm' or '10 - 6 pm' in normalized text."""
    return v.rlike(WORKING_HOURS_PATTERN)


def is_junk(v: Column) -> Column:
    """Normalized text made only of digits, symbols, emoji and inner spaces."""
    return v.rlike(JUNK_PATTERN)


def junk_label(original: Column | str) -> Column:
    """'NA - ' followed by the text exactly as stored (case and padding kept)."""
    return F.concat(F.lit(JUNK_PREFIX), _col(original))


def classify_normalized(original: Column, v: Column) -> Column:
    """The label of ``original`` given its normalized form ``v`` (see ``classify_call_time``)."""
    return (
        F.when(original.isNull(), F.lit(LABEL_NA))
        .when(has_anytime(v), F.lit(LABEL_ANYTIME))
        .when(is_working_hours(v), F.lit(LABEL_WORKING_HOURS))
        .when(has_morning(v), F.lit(LABEL_MORNING))
        .when(has_evening(v), F.lit(LABEL_EVENING))
        .when(is_junk(v) | v.contains(F.lit(MAIL_WORD)), junk_label(original))
        .otherwise(F.lit(LABEL_NA))
    )


def classify_call_time(c: Column | str) -> Column:
    """Bucket free text into ANYTIME, WORKING_HOURS, MORNING, EVENING, 'NA - <text>' or NA."""
    original = _col(c)
    return classify_normalized(original, normalize(original))


def with_call_time_label(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add (or replace) ``target`` with the label of ``source``, normalizing each text once.

    The normalized text is its own projected column, which the optimizer keeps
    rather than inlining it into every keyword test.
    """
    normalized = "_normalized_call_time"
    staged = df.withColumn(normalized, normalize(source))
    return staged.withColumn(target, classify_normalized(F.col(source), F.col(normalized))).drop(normalized)


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL over a column named ``phrase``, used to check
# the Spark expressions against an independent engine.
# ---------------------------------------------------------------------------


def _sql_any(v: str, words: list[str]) -> str:
    return "(" + " OR ".join(f"contains({v}, '{w}')" for w in words) + ")"


NORMALIZED_PHRASE_SQL = f"regexp_replace(lower(phrase), '{STRIP_PATTERN}', '', 'g')"
HAS_ANYTIME_SQL = _sql_any(NORMALIZED_PHRASE_SQL, ANYTIME_WORDS)
HAS_MORNING_SQL = _sql_any(NORMALIZED_PHRASE_SQL, MORNING_WORDS)
HAS_EVENING_SQL = _sql_any(NORMALIZED_PHRASE_SQL, EVENING_WORDS)
IS_WORKING_HOURS_SQL = f"regexp_matches({NORMALIZED_PHRASE_SQL}, '{WORKING_HOURS_PATTERN}')"
IS_JUNK_SQL = f"regexp_matches({NORMALIZED_PHRASE_SQL}, '{JUNK_PATTERN}')"
CALL_TIME_LABEL_SQL = (
    f"CASE WHEN phrase IS NULL THEN '{LABEL_NA}' "
    f"WHEN {HAS_ANYTIME_SQL} THEN '{LABEL_ANYTIME}' "
    f"WHEN {IS_WORKING_HOURS_SQL} THEN '{LABEL_WORKING_HOURS}' "
    f"WHEN {HAS_MORNING_SQL} THEN '{LABEL_MORNING}' "
    f"WHEN {HAS_EVENING_SQL} THEN '{LABEL_EVENING}' "
    f"WHEN {IS_JUNK_SQL} OR contains({NORMALIZED_PHRASE_SQL}, '{MAIL_WORD}') THEN '{JUNK_PREFIX}' || phrase "
    f"ELSE '{LABEL_NA}' END"
)
