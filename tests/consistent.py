"""A copy of a table folder whose foreign keys all hold, for testing publishes and restarts.

The given tables deliberately break some keys (customers without a profile,
sales of unknown leads, an unknown area), which makes every load refuse to
publish. This helper writes a repaired copy: references without a parent
become null, sales of unknown leads are dropped, repeated sale ids keep one
copy, and contract dates stay inside the calendar.
"""

from __future__ import annotations

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources import tables

REFERENCE = ["customer_profiles", "agents", "compounds", "areas", "developers", "lead_types"]


def write_consistent_copy(spark: SparkSession, source: str, target: str, with_exports: bool = True) -> None:
    ref = {name: tables.read_reference(spark, source, name) for name in REFERENCE}
    for name, df in ref.items():
        if name == "compounds":
            areas = ref["areas"].select(F.col("area_id").alias("_a"))
            df = df.join(areas, df.area_id == areas._a, "left").withColumn(
                "area_id", F.when(F.col("_a").isNotNull(), F.col("area_id"))
            ).drop("_a")
        df.write.parquet(f"{target}/{name}.parquet")

    def keep_known(df, column, parent, parent_column):
        keys = parent.select(F.col(parent_column).alias("_k")).distinct()
        joined = df.join(keys, df[column] == keys._k, "left")
        return joined.withColumn(column, F.when(F.col("_k").isNotNull(), F.col(column))).drop("_k")

    leads = tables.read_leads(spark, source)
    leads = keep_known(leads, "customer_id", ref["customer_profiles"], "customer_id")
    leads = keep_known(leads, "user_id", ref["agents"], "user_id")
    leads = keep_known(leads, "compound_id", ref["compounds"], "compound_id")
    leads = keep_known(leads, "lead_type_id", ref["lead_types"], "lead_type_id")
    leads.write.parquet(f"{target}/leads.parquet")

    sales = tables.read_sales(spark, source)
    # Only leads with a timestamp ever load, so only their sales can keep their lead.
    floor = F.lit("1900-01-01 00:00:00").cast("timestamp_ntz")
    loadable = leads.where((F.col("created_at") > floor) | (F.col("updated_at") > floor))
    lead_ids = loadable.select(F.col("id").alias("lead_id")).distinct()
    sales = sales.join(lead_ids, "lead_id", "left_semi")
    sales = keep_known(sales, "compound_id", ref["compounds"], "compound_id")
    sales = sales.withColumn("_n", F.row_number().over(Window.partitionBy("id").orderBy("date_of_reservation"))).where("_n = 1").drop("_n")
    in_calendar = F.col("date_of_contraction") < F.lit("2027-01-01").cast("timestamp_ntz")
    sales = sales.withColumn("date_of_contraction", F.when(in_calendar, F.col("date_of_contraction")))
    sales = sales.select(*tables.read_sales(spark, source).columns)
    sales.write.parquet(f"{target}/property_sales.parquet")
