"""Removal of passages that stand elsewhere in the corpus, found by windows of three lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.store import documents, saved

WINDOW_LINES = 3


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text_key``) the numbers of the lines that a later occurrence of a window covers."""
    lines = F.split("text", "\n", -1)
    at = F.explode(F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES)).alias("at")
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_key"), lines.alias("lines")).filter(F.size("lines") >= WINDOW_LINES)
    window = F.slice("lines", F.col("at") + 1, WINDOW_LINES)
    passages = whole.select("doc_id", "text_key", "lines", at).select(F.array_join(window, "\n").alias("passage"), F.struct("doc_id", "text_key", "at").alias("place"))
    # Two hashes together, as one of 64 bits would collide among trillions of windows.
    hashes = passages.filter(F.rlike("passage", F.lit(r"\S"))).select(F.xxhash64("passage").alias("key"), F.crc32("passage").alias("check"), "place")
    windows = saved(hashes, "line-windows")
    first = windows.groupBy("key", "check").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first != last").drop("last")
    later = windows.join(first, ["key", "check"]).filter("place > first")
    covered = F.flatten(F.collect_set(F.sequence(F.col("place.at"), F.col("place.at") + WINDOW_LINES - 1)))
    return later.groupBy("place.doc_id", "place.text_key").agg(F.array_distinct(covered).alias("covered"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Removes every run of three or more lines that stands earlier in the corpus.

    Earlier means in a smaller doc_id, or above in the same document. Each
    removed line still stands at the place where its window first occurs, or
    where that one's does. Adds ``removed_lines`` (a column of that name is
    replaced) and keeps all rows and other columns. Texts of fewer than three
    lines, null texts among them, and runs of blank lines stay as they are; a text may
    become empty.
    Rows that repeat both doc_id and text count as one document.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "removed_lines"]).alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_key"))
    joined = rows.join(repeated_lines(docs), same, "left")
    kept = F.filter(F.split("doc.text", "\n", -1), lambda line, i: ~F.array_contains("covered", i))
    text = F.when(F.col("covered").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(F.col("doc").withField("text", text).alias("doc"), F.coalesce(F.size("covered"), F.lit(0)).alias("removed_lines")).select("doc.*", "removed_lines")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder without passages that stand in an earlier one."""
    return dedup_lines(documents(spark, folder))
