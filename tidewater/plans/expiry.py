"""Removal of the personal data of customers who never bought and have long been inactive.

Versions of a table share folders and stay readable, so a new version alone
would remove nothing. The cleaned tables therefore start a new warehouse, which
takes over all other tables as they are. Once its readers and loads use the new
one, the owner deletes the old ``dim_customer``, ``fct_leads`` and staging
folders; nothing in the new warehouse refers to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import model
from tidewater.plans import loads, ranges
from tidewater.session import new_work_dir
from tidewater.sources.warehouse import STREAM_BATCHES, Warehouse
from tidewater.sources.working import saved

KEEP_FROM = "2023-01-01 00:00:00"
PERSONAL = ["name", "address", "phone_number"]
ACTIVITY = ["created_at", "updated_at", "date_of_last_request", "date_of_last_contact"]
#: A call time that could not be classified repeats the customer's words after this label.
REPEATED_TEXT, LABEL = "NA - ", "NA"


def _repeats_text() -> Column:
    return F.coalesce(F.startswith("time_to_call", F.lit(REPEATED_TEXT)), F.lit(False))


def expired_customers(leads: DataFrame, sales: DataFrame, keep_from: str = KEEP_FROM) -> DataFrame:
    """``customer_id`` of customers whose leads were all last active before ``keep_from`` and never bought.

    ``leads_cleared`` counts their leads that repeat what the customer wrote.
    Customers without leads don't expire, and missing dates show no activity.
    """
    active = F.coalesce(F.greatest(*ACTIVITY) >= F.lit(keep_from).cast("timestamp_ntz"), F.lit(False))
    known = leads.where("customer_id is not null").select("lead_id", "customer_id", active.alias("active"), _repeats_text().cast("long").alias("repeats"))
    sold = sales.select("lead_id", F.lit(True).alias("sold")).distinct()
    stays = F.col("active") | F.col("sold").isNotNull()
    customers = known.join(sold, "lead_id", "left").groupBy("customer_id").agg(F.max(stays).alias("stays"), F.sum("repeats").alias("leads_cleared"))
    return customers.where("not stays").drop("stays")


def expire_into(old: Warehouse, new: Warehouse, keep_from: str = KEEP_FROM) -> DataFrame:
    """Fills ``new`` with the tables of ``old``, without the personal data of expired customers.

    Their name, address and phone number become null, and a call time that
    repeats their words becomes ``NA``; every row, key and other value stays.
    Returns the new customer dimension with ``leads_cleared``, the number of
    leads changed for each customer. Staging tables are left behind. ``new``
    must be empty, or its older versions could hold what is to be removed.
    The next load checks the keys of the whole lead fact once.
    """
    if any(new.current(table) for table in [*model.WAREHOUSE_DDL, *model.STAGING_DDL]):
        raise ValueError(f"{new.root} already has tables")
    # Ids and counts only: no working table holds personal data.
    expired = saved(expired_customers(old.read("fct_leads"), old.read("fct_sales"), keep_from), "expired-customers")

    customers = old.read("dim_customer").join(expired, "customer_id", "left")
    new.replace("dim_customer", customers.withColumns({c: F.when(F.col("leads_cleared").isNull(), F.col(c)) for c in PERSONAL}))

    leads = old.read("fct_leads")
    columns = leads.columns
    # Only leads that repeat a text meet the expired customers; the others are copied without a shuffle by customer.
    asked = leads.where(_repeats_text()).join(expired, "customer_id", "left")
    cleared = asked.withColumn("time_to_call", F.when(F.col("leads_cleared").isNull(), F.col("time_to_call")).otherwise(LABEL))
    fact = leads.where(~_repeats_text()).unionByName(cleared.select(*columns))
    paths, rows, meta = ranges.write_upsert(new, ranges.RangedUpsert(fact, {}, fact))
    before = old.current("fct_leads")
    streams = {k: v for k, v in (before.meta if before else {}).items() if k == STREAM_BATCHES}
    new.publish("fct_leads", paths, rows, {**streams, **meta})

    for table in model.WAREHOUSE_DDL:
        version = old.current(table)
        if version and table not in ("dim_customer", "fct_leads"):
            new.publish(table, version.paths, version.rows, version.meta)
    return new.read("dim_customer").join(expired, "customer_id", "left").withColumn("leads_cleared", F.coalesce("leads_cleared", F.lit(0).cast("long")))


def expire_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported warehouse without the personal data of expired customers; returns its customers and their cleared leads."""
    old = loads.exported_warehouse(spark, source_dir, {"dim_customer": "customer_profiles", "fct_leads": "dwh_leads", "fct_sales": "dwh_sales"})
    return expire_into(old, Warehouse(spark, new_work_dir(spark, "warehouse")))


# The same customers in DuckDB SQL over views named like the source tables.
EXPIRE_CUSTOMERS_SQL = (
    "WITH expired AS (SELECT customer_id, count(*) FILTER (starts_with(time_to_call, 'NA - ')) AS cleared FROM dwh_leads "
    "WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING NOT bool_or(lead_id IN (SELECT lead_id FROM dwh_sales WHERE lead_id IS NOT NULL) "
    f"OR coalesce(greatest({', '.join(ACTIVITY)}) >= TIMESTAMP '{KEEP_FROM}', false))) "
    "SELECT CAST(c.customer_id AS INTEGER) AS customer_id, "
    + ", ".join(f"CASE WHEN e.customer_id IS NULL THEN {c} END AS {c}" for c in PERSONAL)
    + ", customer_type, coalesce(cleared, 0) AS leads_cleared FROM customer_profiles c LEFT JOIN expired e ON c.customer_id = e.customer_id"
)
