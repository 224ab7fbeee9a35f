"""The call-time classifier on hand-derived phrases, in Spark and in its DuckDB form."""

from __future__ import annotations

import duckdb
import pytest

from tidewater.functions import text

# (phrase, label): made-up phrases, each exercising one rule or one pitfall of the rules.
PHRASES = [
    (None, "NA"),
    ("", "NA"),
    ("\t", "NA"),
    ("Anytime", "ANYTIME"),
    ("  ALL DAY ", "ANYTIME"),
    ("أي وقت", "ANYTIME"),
    ("اي وقت", "ANYTIME"),
    ("call my company", "ANYTIME"),
    ("call time 5pm", "ANYTIME"),
    ("9am to 5pm", "WORKING_HOURS"),
    ("10 - 6 PM", "WORKING_HOURS"),
    ("8:45 pm", "WORKING_HOURS"),
    ("9am-7pm", "MORNING"),
    ("Morning", "MORNING"),
    ("before noon", "MORNING"),
    ("صباحا", "MORNING"),
    ("Telegram", "MORNING"),
    ("evening", "EVENING"),
    ("7 pm", "EVENING"),
    ("afternoon", "EVENING"),
    ("مساء", "EVENING"),
    ("5pm", "EVENING"),
    ("9-5", "NA - 9-5"),
    (" 123 ", "NA -  123 "),
    ("١٢٣", "NA - ١٢٣"),
    ("E-Mail", "NA - E-Mail"),
    ("???", "NA - ???"),
    ("غدا", "NA"),
    ("___", "NA"),
    ("noon", "NA"),
    ("9-5 pm", "WORKING_HOURS"),
    (" Evening ", "EVENING"),
    ("9\n5pm", "EVENING"),
    ("9 - 5\npm", "WORKING_HOURS"),
    ("9 to\n5 pm", "EVENING"),
    ("½", "NA"),
    ("٣", "NA - ٣"),
    ("☎️ 📞", "NA - ☎️ 📞"),
    ("user.mail@host.org", "NA - user.mail@host.org"),
    ("mail@example.com", "MORNING"),
]


def test_spark_labels(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PHRASES)], "i int, phrase string")
    got = {r["i"]: r["label"] for r in df.select("i", text.classify_call_time("phrase").alias("label")).collect()}
    for i, (phrase, label) in enumerate(PHRASES):
        assert got[i] == label, f"{phrase!r}: {got[i]!r} != {label!r}"


def test_duckdb_labels_agree():
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, phrase VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [(i, p) for i, (p, _) in enumerate(PHRASES)])
    got = dict(con.execute(f"SELECT i, {text.CALL_TIME_LABEL_SQL} FROM t").fetchall())
    for i, (phrase, label) in enumerate(PHRASES):
        assert got[i] == label, f"{phrase!r}: {got[i]!r} != {label!r}"


@pytest.mark.parametrize(
    "phrase,normalized",
    [(" \tAB c ", "ab c"), ("\u0085x ", "x"), ("أي وقت ", "أي وقت"), (None, None), ("  ", "")],
)
def test_normalize_strips_unicode_white_space(spark, phrase, normalized):
    df = spark.createDataFrame([(phrase,)], "p string")
    assert df.select(text.normalize("p")).first()[0] == normalized


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([(p,) for p, _ in PHRASES], "p string")
    once = df.select(text.normalize("p").alias("v"))
    twice = once.select(text.normalize("v").alias("w"), "v")
    assert twice.where("w <> v").count() == 0
