"""Ingest of raw CSV exports into the source tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_work_dir
from tidewater.sources import csv, tables


@dataclass
class Ingested:
    leads: DataFrame
    sales: DataFrame
    rejects: DataFrame


def ingest_csv(spark: SparkSession, leads_path: str, sales_path: str) -> Ingested:
    """Read CSV exports of leads and sales with their declared schemas; unparsable lines go to rejects."""
    leads, lead_rejects = csv.read_leads_csv(spark, leads_path)
    sales, sale_rejects = csv.read_sales_csv(spark, sales_path)
    return Ingested(leads, sales, lead_rejects.unionByName(sale_rejects))


def csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round trip of the source tables through CSV exports; returns the leads read back."""
    folder = new_work_dir(spark, "csv")
    csv.write_csv(tables.read_leads(spark, source_dir), f"{folder}/leads")
    csv.write_csv(tables.read_sales(spark, source_dir), f"{folder}/property_sales")
    return ingest_csv(spark, f"{folder}/leads", f"{folder}/property_sales").leads


# DuckDB statement of the round trip's result: the source leads, unchanged.
CSV_INGEST_SQL = "SELECT * FROM leads"
