"""Hand-derived edge cases of the cleaning, keys, dimensions and merges, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater import model
from tidewater.functions import dates
from tidewater.operators import clean, dimensions, merge
from tidewater.operators.clean import to_table_types


def _leads(spark, rows):
    """Project made-up source lead rows given as partial dicts (missing columns are null)."""
    names = model.columns(model.SOURCE_LEADS_DDL)
    full = [tuple(r.get(n) for n in names) for r in rows]
    return clean.project_leads(spark.createDataFrame(full, model.SOURCE_LEADS_DDL))


def _sales(spark, rows):
    names = model.columns(model.SOURCE_SALES_DDL)
    full = [tuple(r.get(n) for n in names) for r in rows]
    return clean.project_sales(spark.createDataFrame(full, model.SOURCE_SALES_DDL))


def test_money_truncates_toward_zero(spark):
    df = clean.cast_leads(_leads(spark, [{"id": 1, "budget": 1.9}, {"id": 2, "budget": -1.9}]))
    assert sorted(r["budget"] for r in df.collect()) == [-1, 1]


def test_missing_values_take_their_defaults(spark):
    row = clean.transform_leads(_leads(spark, [{"id": 1}])).first()
    assert row["campaign"] == "None" and row["lead_type_id"] == 1 and row["customer_id"] is None
    assert row["user_id"] == 0 and row["compound_id"] == 0 and row["is_buyer"] is False
    assert row["time_to_call"] == "NA"


def test_payment_years_round_half_up_and_overflow_fails(spark):
    ok = _sales(spark, [{"id": 1, "lead_id": 1, "years_of_payment": 7.25}, {"id": 2, "lead_id": 1, "years_of_payment": 7.75}])
    shaped = to_table_types(clean.shape_sale_fact(clean.transform_sales(ok)), model.WAREHOUSE_DDL["fct_sales"])
    assert sorted(float(r["years_of_payment"]) for r in shaped.collect()) == [7.3, 7.8]
    for bad in [{"id": 3, "lead_id": 1, "years_of_payment": 999.95}, {"id": 4, "lead_id": 1, "unit_value": 3_000_000_000.0}]:
        df = to_table_types(clean.shape_sale_fact(clean.transform_sales(_sales(spark, [bad]))), model.WAREHOUSE_DDL["fct_sales"])
        with pytest.raises(Exception):
            df.collect()


def test_null_property_type_stays_null_without_dimension_row(spark):
    sales = clean.transform_sales(_sales(spark, [{"id": 1, "lead_id": 1, "property_type": "Villa"}]))
    assert sales.first()["property_type_id"] is None
    assert dimensions.property_type_pairs(sales).count() == 0


def test_date_keys_ignore_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 12, 31, 23, 59, 59),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(dates.date_key("t")).collect()] == [20221231, None]


def test_calendar_sunday_is_zero(spark):
    row = dimensions.build_calendar(spark, "2022-12-04", "2022-12-04").first()
    assert (row["date_id"], row["day_of_week"], row["quarter"]) == (20221204, 0, 4)
    assert dimensions.build_calendar(spark, "2022-12-01", "2022-12-31").count() == 31


def test_latest_copy_survives_whole(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        {"id": 1, "updated_at": t, "status_name": "New", "campaign": "a"},
        {"id": 1, "updated_at": t + dt.timedelta(days=1), "status_name": "Contacted", "campaign": None},
        {"id": 1, "updated_at": None, "status_name": "Lost", "campaign": "z"},
    ]
    row = clean.dedupe_leads(_leads(spark, rows)).collect()
    assert len(row) == 1 and row[0]["status_name"] == "Contacted" and row[0]["campaign"] is None


def test_ties_break_on_the_other_columns(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [{"id": 1, "updated_at": t, "user_id": 5}, {"id": 1, "updated_at": t, "user_id": 3}, {"id": 1, "updated_at": t, "user_id": None}]
    assert clean.dedupe_leads(_leads(spark, rows)).first()["user_id"] == 3


def test_upsert_overwrites_with_nulls(spark):
    target = spark.createDataFrame([(1, 10, "old"), (2, 20, "keep")], "k int, customer int, note string")
    batch = spark.createDataFrame([(1, None, "new"), (3, 30, "insert")], "k int, customer int, note string")
    got = sorted(tuple(r) for r in merge.upsert(target, batch, "k").collect())
    assert got == [(1, None, "new"), (2, 20, "keep"), (3, 30, "insert")]


def test_lead_type_upsert_keeps_descriptions(spark):
    stored = spark.createDataFrame([(1, "Buyer", "wants to buy"), (2, "Seller", None)], "lead_type_id int, lead_type string, description string")
    pairs = spark.createDataFrame([(1, "BUYER"), (12, "Investor")], "lead_type_id bigint, lead_type string")
    got = sorted(tuple(r) for r in dimensions.upsert_lead_types(stored, pairs).collect())
    assert got == [(1, "BUYER", "wants to buy"), (2, "Seller", None), (12, "Investor", None)]


def test_labels_prefer_real_text_then_smallest(spark):
    pairs = spark.createDataFrame([(1, "None"), (1, "Villa"), (1, "VILLA"), (2, "None")], "id bigint, label string")
    got = dict(tuple(r) for r in merge.pick_label(pairs, "id", "label").collect())
    assert got == {1: "VILLA", 2: "None"}


def test_seeding_twice_adds_nothing(spark):
    stored = spark.createDataFrame([(8, "Eight Developments"), (33, None)], "developer_id bigint, name string")
    once = dimensions.seed_developers(stored)
    twice = dimensions.seed_developers(once)
    assert once.count() == twice.count() == 6
    names = dict(tuple(r) for r in twice.collect())
    assert names[8] == "Eight Developments" and names[33] is None and names[16] == "Marakez"


def test_placeholder_rows_only_when_missing(spark):
    agents = spark.createDataFrame([(0, "Zero", "ops"), (5, "Five", "sales ")], "user_id bigint, name string, department string")
    users = dimensions.user_dimension(agents)
    assert users.count() == 2 and users.where(F.col("user_id") == 0).first()["name"] == "Zero"
    compounds = spark.createDataFrame([(7, "Seven", None, 64)], "compound_id bigint, name string, area_id bigint, developer_id bigint")
    assert sorted(r[0] for r in dimensions.compound_dimension(compounds).collect()) == [0, 7]
