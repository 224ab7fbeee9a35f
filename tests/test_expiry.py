"""Expired customers: the same as in SQL, nothing else changes, and no removed text stays in the new warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of_spark
from tidewater.plans import expiry, loads
from tidewater.session import new_work_dir
from tidewater.sources.warehouse import Warehouse

EXPORT = {"dim_customer": "customer_profiles", "fct_leads": "dwh_leads", "fct_sales": "dwh_sales"}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_customers_match_sql(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    assert_same(expiry.expire_customers(spark, source), duck(source), expiry.EXPIRE_CUSTOMERS_SQL)


def test_only_texts_of_expired_customers_leave_the_lead_fact(spark, data_dir):
    old = loads.exported_warehouse(spark, f"{data_dir}/sf0.01", EXPORT)
    new = Warehouse(spark, new_work_dir(spark, "warehouse"))
    first = expiry.expire_into(old, new)
    gone = expiry.expired_customers(old.read("fct_leads"), old.read("fct_sales"))
    ids = {r["customer_id"] for r in gone.collect()}
    repeats = F.coalesce(F.col("time_to_call").startswith("NA - "), F.lit(False)) & F.col("customer_id").isin(list(ids))
    assert old.read("fct_leads").where(repeats).count() > 0
    wanted = old.read("fct_leads").withColumn("time_to_call", F.when(repeats, "NA").otherwise(F.col("time_to_call")))
    assert rows_of_spark(new.read("fct_leads")) == rows_of_spark(wanted)
    assert rows_of_spark(new.read("fct_sales")) == rows_of_spark(old.read("fct_sales"))
    assert new.current("fct_leads").rows == old.current("fct_leads").rows

    # Neither table of the new warehouse has an older version, or a folder outside it.
    for table in ("dim_customer", "fct_leads"):
        assert new.current(table).number == 1
        assert all(path.startswith(new.root) for path in new.current(table).paths)

    again = Warehouse(spark, new_work_dir(spark, "warehouse"))
    second = expiry.expire_into(new, again)
    assert rows_of_spark(second.drop("leads_cleared")) == rows_of_spark(first.drop("leads_cleared"))
    assert second.agg(F.sum("leads_cleared")).first()[0] == 0
    assert rows_of_spark(again.read("fct_leads")) == rows_of_spark(new.read("fct_leads"))
    with pytest.raises(ValueError, match="already has tables"):
        expiry.expire_into(old, new)


def test_each_rule_keeps_or_expires(spark):
    day = lambda text: f"timestamp_ntz'{text}'"
    before, on = day("2022-12-31 23:59:59"), day("2023-01-01 00:00:00")
    rows = [
        (1, 1, before, "null", "'NA - 0100 made up'"), (2, 1, before, "null", "'MORNING'"), (3, 2, before, on, "'NA - 1'"),
        (4, 3, before, "null", "'NA - 1'"), (5, 4, "null", "null", "null"), (6, "null", before, "null", "'NA - 1'"),
    ]
    values = ", ".join(f"({lead}, {customer}, {created}, {contact}, {text})" for lead, customer, created, contact, text in rows)
    leads = spark.sql(f"select *, created_at updated_at, created_at date_of_last_request from values {values} t(lead_id, customer_id, created_at, date_of_last_contact, time_to_call)")
    sales = spark.createDataFrame([(4,), (4,), (None,)], "lead_id int")
    found = {r["customer_id"]: r["leads_cleared"] for r in expiry.expired_customers(leads, sales).collect()}
    assert found == {1: 1, 4: 0}
