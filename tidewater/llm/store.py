"""The corpus tables of a folder, and working tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.working import discard, saved

__all__ = ["discard", "documents", "saved"]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")
