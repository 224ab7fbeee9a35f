"""Streams that wait for leads or contacts: as in SQL, whatever the files, their order within the lateness, and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidewater.sources import tables
from tidewater.sources.warehouse import Warehouse
from tidewater.streaming import waits
from tidewater.streaming.sink import run_to_end


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streams_match_sql(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    matches = waits.reservation_match_stream(spark, source)
    assert_same(matches.drop("lead_source", "campaign"), duck(source), waits.RESERVATION_MATCH_SQL)
    assert_same(waits.uncontacted_leads_stream(spark, source), duck(source), waits.UNCONTACTED_LEADS_SQL)


def in_turn(df, time: str, late: str, files: int, inbox: str) -> list:
    """Functions that each put the next file into ``inbox``: rows by time, each up to ``late`` out of order."""
    shaken = F.col(time) - F.expr(f"make_dt_interval(0, 0, 0, 1) * (pmod(hash(id, {time}), 86400) * {late})")
    place = df.where(f"{time} is not null").select(F.expr(f"percentile_approx({time}, {[i / files for i in range(1, files)]})".replace("[", "array(").replace("]", ")"))).first()[0]
    part = sum((shaken > F.lit(str(p)).cast("timestamp_ntz")).cast("int") for p in place)
    numbered = df.withColumn("part", F.coalesce(part, F.lit(0))).cache()
    return [lambda k=k: numbered.where(F.col("part") == k).drop("part").coalesce(1).write.mode("append").parquet(inbox) for k in range(files)]


def test_matches_survive_restarts_and_late_rows(spark, data_dir, tmp_path):
    source, wh = f"{data_dir}/odd", Warehouse(spark, str(tmp_path / "wh"), waits.MATCHES)
    leads = in_turn(tables.read_leads(spark, source), "created_at", "6.5", 3, f"{tmp_path}/leads")
    sales = in_turn(tables.read_sales(spark, source), "date_of_reservation", "6.5", 3, f"{tmp_path}/sales")
    for more_leads, more_sales in zip(leads, sales):
        more_leads(), more_sales()
        run_to_end(waits.start_unlinked_sales(spark, f"{tmp_path}/sales", wh))
        run_to_end(waits.start_reservation_matches(spark, f"{tmp_path}/leads", f"{tmp_path}/sales", wh))
    # Old unmatched sales were reported while the stream was open.
    assert wh.read("sale_matches").where("not matched and lead_id is not null and date_of_reservation is not null").count() > 0
    waits.tick(wh, "sale_matches", "9000-01-01")
    run_to_end(waits.start_reservation_matches(spark, f"{tmp_path}/leads", f"{tmp_path}/sales", wh))
    assert_same(waits.reservation_matches(wh).drop("lead_source", "campaign"), duck(source), waits.RESERVATION_MATCH_SQL)


def test_each_lead_is_reported_once_when_it_falls_due(spark, tmp_path):
    wh, inbox = Warehouse(spark, str(tmp_path / "wh"), waits.REPORTS), f"{tmp_path}/leads"
    columns = waits.model.schema(waits.model.SOURCE_LEADS_DDL)

    def arrive(*rows):
        made = spark.createDataFrame([(i, c, d) for i, c, d in rows], "id long, created_at string, date_of_last_contact string")
        made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in columns]).coalesce(1).write.mode("append").parquet(inbox)
        run_to_end(waits.start_uncontacted_leads(spark, inbox, wh))
        return sorted(r["lead_id"] for r in wh.read("uncontacted_leads").collect())

    # Made-up leads: 1 is never contacted, 2 in time, 3 too late, 4 before its creation.
    assert arrive((1, "2024-01-01", None), (2, "2024-01-01", None), (3, "2024-01-02", None), (4, "2024-01-03", "2024-01-02")) == []
    assert arrive((2, None, "2024-01-08"), (5, "2024-01-09 00:00:01", None)) == [1]
    assert arrive((3, None, "2024-01-12"), (1, "2024-01-01", "2024-01-12")) == [1, 3]
    assert arrive((1, "2024-01-01", None), (6, "2024-03-01", None)) == [1, 3, 5]


def test_many_leads_share_a_state(spark, tmp_path):
    wh, inbox, first = Warehouse(spark, str(tmp_path / "wh"), waits.REPORTS), f"{tmp_path}/leads", 2**53
    # Made-up leads, of which every third is contacted in time. A float could not tell their ids apart.
    contact = F.when(F.col("id") % 3 == 0, F.lit("2024-01-05").cast("timestamp_ntz"))
    made = spark.range(first, first + 5000).select("id", F.lit("2024-01-01").cast("timestamp_ntz").alias("created_at"), contact.alias("date_of_last_contact"))
    made.write.parquet(inbox)
    query = waits.start_uncontacted_leads(spark, inbox, wh)
    run_to_end(query)
    # Each row of state costs a call of Python whenever it changes or falls due.
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] < 2500
    waits.tick(wh, "uncontacted_leads", "2024-02-01")
    run_to_end(waits.start_uncontacted_leads(spark, inbox, wh))
    assert sorted(r["lead_id"] for r in wh.read("uncontacted_leads").collect()) == [i for i in range(first, first + 5000) if i % 3]
