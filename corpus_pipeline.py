"""From raw documents to packed training sequences, in stages that each write a table.

Up to packing, the stages keep every column of the documents, whatever its
name; only ``text`` and ``n_chars`` change, where passages are removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language, lines, mixing, packing, simhash
from tidewater.llm.store import documents, saved


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, with all others in one column ``doc``, where an operator's own names can't clash with theirs."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(True).alias("set_aside"), *others).alias("doc"))


def _as_before(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return rows.select(*[F.col(c) if c in used else F.col("doc").getField(c).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear, judged by dictionaries learned from the labelled ones."""
    found = language.identify(_set_aside(docs, "text"), language.learn(docs))
    return _as_before(found.filter("accepted"), docs, "text")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without runs of three or more lines that stand in an earlier one."""
    used = [c for c in ("doc_id", "text", "n_chars") if c in docs.columns]
    cleaned = lines.dedup_lines(_set_aside(docs, *used))
    return _as_before(cleaned.withColumn("n_chars", F.char_length("text").cast("long")), docs, *used)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each class of near copies; rows without a doc_id all stay.

    Unlike texts that share a doc_id are documents of their own.
    """
    keyed = _set_aside(docs, "doc_id", "text").filter("doc_id is not null").withColumn("row_key", F.xxhash64("doc_id", "text"))
    classes = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id")
    ids = keyed.select("row_key", "doc_id").distinct()
    first = classes.distinct().join(ids, "row_key").groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    chosen = keyed.join(first.select("first.row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return _as_before(chosen, docs, "doc_id", "text").unionByName(docs.filter("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources count for more than their size."""
    used = ("doc_id", "text", "source")
    return _as_before(mixing.mix(_set_aside(docs, *used), mixing.target_rates(docs)), docs, *used)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of a document in sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", remove_repeated_passages),
    ("near_duplicates", keep_one_of_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to a folder's documents; each stage reads what the one before it wrote."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
