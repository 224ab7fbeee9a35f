"""Many daily runs against an unchanged warehouse, evaluated in one pass.

While daily runs fail their checks, nothing is published, so every run of a
replay starts from the same warehouse state and differs only in the source
rows it can see. Source rows only ever come into sight: each is visible from
one day on, a lead version counts until a better one is seen, and a missing
parent is missing until its first row is seen. So instead of one load per
day, or one copy of each row per day, this module finds the days on which
each row starts and stops to count, adds these changes up per day, and
running sums give what each day's run would report.

The checks follow the incremental rules of ``tidewater.plans.checks``:
stored rows that passed stay valid, so only the batch and the stored faults
are looked at.

The first day whose new state would pass every check publishes and changes
the warehouse; the replay then runs that day as an ordinary load (see
``tidewater.plans.runs.daily_backfill``).
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import model
from tidewater.functions.dates import date_key
from tidewater.operators import clean, incremental, merge, quality
from tidewater.plans import checks
from tidewater.plans.load import Sources, lead_marks_of, sales_mark_of
from tidewater.session import new_work_dir
from tidewater.sources.warehouse import Warehouse

NEVER = "9999-12-31"


@dataclass(frozen=True)
class DayResult:
    run_date: dt.date
    leads_batch_rows: int
    sales_batch_rows: int
    violations: int


def _date(day: dt.date | str) -> Column:
    return F.lit(str(day)).cast("date")


def _changes(df: DataFrame, name: str, *steps: tuple[Column, Column | int]) -> DataFrame:
    """``name``, ``day`` and ``change``: by how much each row alters a daily count from a day on."""
    found = F.array(*[F.struct(day.alias("day"), F.lit(n).cast("long").alias("change")) for day, n in steps])
    return df.select(F.lit(name).alias("name"), F.inline(found)).groupBy("name", "day").agg(F.sum("change").alias("change"))


def _flagged(df: DataFrame, flag: str, links: list[tuple[str, DataFrame, str, int]]) -> DataFrame:
    """Add ``flag``: a non-null key of one of the ``links`` (column, parent, its key, its size) has no parent row."""
    for i, (column, parent, key, size) in enumerate(links):
        df = quality._flag_orphans(df, column, parent, key, size, f"{flag}_{i}")
    flags = [f"{flag}_{i}" for i in range(len(links))]
    return df.withColumn(flag, reduce(lambda a, b: a | b, map(F.col, flags))).drop(*flags)


def _lead_versions(leads: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The version of each lead that a run would load, with the days ``first`` (included) to ``until`` (excluded)."""
    filled = clean.fill_lead_defaults(clean.project_leads(leads))
    order = clean.latest_first_order(filled, "lead_id", "updated_at")
    seen = F.greatest(F.greatest("created_at", "updated_at").cast("date"), _date(start))
    daily = clean.keep_first(filled.withColumn("first", seen).where(F.col("first") <= _date(end)), ["lead_id", "first"], order)
    by_lead = Window.partitionBy("lead_id")
    ranked = daily.withColumn("rank", F.row_number().over(by_lead.orderBy(*order)))
    best = ranked.withColumn("best", F.min("rank").over(by_lead.orderBy("first"))).where("rank = best")
    until = F.coalesce(F.lead("first").over(by_lead.orderBy("first")), _date(NEVER))
    return best.select("lead_id", "customer_id", "user_id", "compound_id", "lead_type_id", "first", until.alias("until"))


def evaluate_days(spark: SparkSession, sources: Sources, wh: Warehouse, start: dt.date, end: dt.date) -> list[DayResult]:
    """Each day's run from ``start`` to ``end`` as if none of them published."""
    current = {t: wh.read(t) for t in model.WAREHOUSE_TABLES}
    rows = {t: wh.rows(t) for t in model.WAREHOUSE_TABLES}
    published = {}
    for t in model.WAREHOUSE_TABLES:
        v = wh.current(t)
        published[t] = checks.TableState(current[t], tuple(v.paths) if v else (), rows[t])

    def links(table: str, *left_out: str) -> list[tuple[str, DataFrame, str, int]]:
        """A fact's keys to dimensions that no run of the replay changes."""
        return [link for link in checks._parents(table, published, facts=False) if link[0] not in left_out]

    def saved(df: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(spark, f"replay-{name}")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def stored_faults(table: str) -> DataFrame:
        """Key columns of the stored rows that may break a rule, with ``faulty`` for a bad key of their own."""
        faults, key = checks.stored_faults(wh, table, published), model.PRIMARY_KEYS[table]
        repeated = quality.repeated_keys(faults.rows, key).select(key, F.lit(True).alias("faulty"))
        nulls = [F.col(c).isNull() for c in (key, *model.REQUIRED_COLUMNS.get(table, []))]
        own = faults.rows.join(repeated, key, "left").withColumn("faulty", reduce(lambda a, b: a | b, nulls, F.col("faulty").isNotNull()))
        if faults.passed:
            return own
        others = checks.unlinked_stored_rows(table, current[table], faults, published)
        return own.unionByName(others.withColumn("faulty", F.lit(False)), allowMissingColumns=True)

    # Lead versions: a batch holds its own lead types, so only the other dimensions can miss a row.
    changed = incremental.leads_changed_since(sources.leads, lead_marks_of(wh, current["fct_leads"])).where(F.coalesce("created_at", "updated_at").isNotNull())
    versions = saved(_lead_versions(changed, start, end), "leads")
    lead_first = versions.groupBy("lead_id").agg(F.min("first").alias("lead_first"))
    bad_versions = _flagged(versions, "bad", links("fct_leads", "lead_type_id")).where(F.col("bad") | F.col("lead_id").isNull())
    first_seen = F.greatest(F.greatest("created_at", "updated_at").cast("date"), _date(start))

    # Stored leads count until a run replaces them. The lead types of a day come and go with its versions.
    type_spans = versions.select("lead_type_id", "first", F.least("until", F.date_add(_date(end), 1)).alias("until")).distinct()
    days_from = lambda first, until: F.explode(F.sequence(first, F.date_sub(until, 1)))
    type_days = saved(type_spans.select("lead_type_id", days_from(F.col("first"), F.col("until")).alias("day")).distinct(), "lead-types")
    old_leads = _flagged(stored_faults("fct_leads"), "bad", links("fct_leads", "lead_type_id"))
    old_leads = _flagged(old_leads, "untyped", [link for link in links("fct_leads") if link[0] == "lead_type_id"])
    old_leads = old_leads.join(lead_first, "lead_id", "left").withColumn("until", F.coalesce("lead_first", _date(NEVER)))
    always = F.col("faulty") | F.col("bad")
    untyped = old_leads.where(~always & F.col("untyped") & (F.col("until") > _date(start))).groupBy("lead_type_id", "until").count()
    untyped_days = untyped.select("lead_type_id", "count", days_from(_date(start), F.least("until", F.date_add(_date(end), 1))).alias("day"))
    untyped_days = untyped_days.join(type_days, ["lead_type_id", "day"], "left_anti")

    # Sales stay in sight. One is in order from the day its lead is seen until its id is seen again.
    newer = incremental.sales_reserved_after(sources.sales, sales_mark_of(wh, current["fct_sales"]))
    reserved = F.greatest(F.col("date_of_reservation").cast("date"), _date(start))
    fresh = clean.fill_sale_defaults(merge.skip_stored(clean.project_sales(newer), current["fct_sales"], "sale_id"))
    fresh = fresh.select(
        "sale_id", "lead_id", "property_type_id", "compound_id", reserved.alias("first"),
        date_key("date_of_reservation").alias("date_of_reservation_id"), date_key("date_of_contraction").alias("date_of_contraction_id"),
    )
    fresh = saved(fresh.where(F.col("first") <= _date(end)), "sales")
    per_day = fresh.groupBy("sale_id", "first").agg(F.least(F.count("*"), F.lit(2)).alias("n"))
    in_order = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("first", "n"))), lambda d: F.array_repeat(d["first"], d["n"].cast("int"))))
    again = per_day.groupBy("sale_id").agg(F.get(in_order, F.lit(1)).alias("again")).where(F.col("again").isNotNull())
    type_first = fresh.groupBy("property_type_id").agg(F.min("first").alias("type_first"))
    fresh = _flagged(fresh.join(again, "sale_id", "left"), "bad", links("fct_sales", "property_type_id"))
    old_sales = _flagged(stored_faults("fct_sales"), "bad", links("fct_sales", "property_type_id"))
    old_sales = _flagged(old_sales, "untyped", [link for link in links("fct_sales") if link[0] == "property_type_id"])
    type_from = F.when(F.col("untyped"), F.coalesce("type_first", _date(NEVER))).otherwise(_date(start))
    old_sales = old_sales.join(type_first, "property_type_id", "left").withColumn("type_from", type_from)

    def with_lead(sales: DataFrame) -> DataFrame:
        """Add ``lead_from``: the day from which the sale's lead, if it names one, is known."""
        wanted = sales.select("lead_id").where(F.col("lead_id").isNotNull()).distinct()
        stored = merge.stored_matches(current["fct_leads"].select(F.col("lead_id").cast("long").alias("lead_id")), wanted, "lead_id")
        known = stored.select("lead_id", _date(start).alias("known")).unionByName(lead_first.select("lead_id", F.col("lead_first").alias("known")))
        known = known.groupBy("lead_id").agg(F.min("known").alias("lead_from"))
        missing = F.when(F.col("lead_id").isNull(), _date(start)).otherwise(_date(NEVER))
        return sales.join(known, "lead_id", "left").withColumn("lead_from", F.coalesce("lead_from", missing))

    # Stored rows with a fault in a dimension alone come without their lead_id.
    old_sales, fresh = with_lead(old_sales), with_lead(fresh)
    fine, broken = F.greatest("first", "lead_from"), F.greatest("first", F.coalesce("again", _date(NEVER)))
    fine_sales = fresh.where(~F.col("bad") & F.col("sale_id").isNotNull() & F.col("lead_id").isNotNull() & (fine < broken))

    # Stored dimension rows with a null or repeated key count unless a run replaces them.
    def repeated_labels(table: str, key: str) -> DataFrame:
        return current[table].groupBy(key).agg(F.count("*").alias("n")).where(F.col(key).isNull() | (F.col("n") > 1))

    lead_types = repeated_labels("dim_lead_type", "lead_type_id")
    property_types = repeated_labels("dim_property_type", "property_type_id")

    changes = [
        _changes(changed, "leads", (first_seen, 1)),
        _changes(newer, "sales", (reserved, 1)),
        _changes(bad_versions, "bad", (F.col("first"), 1), (F.col("until"), -1)),
        _changes(old_leads.where(always), "bad", (_date(start), 1), (F.col("until"), -1)),
        _changes(untyped_days, "bad", (F.col("day"), F.col("count")), (F.date_add("day", 1), -F.col("count"))),
        _changes(fresh, "bad", (F.col("first"), 1)),
        _changes(fine_sales, "bad", (fine, -1), (broken, 1)),
        _changes(old_sales, "bad", (_date(start), 1)),
        _changes(old_sales.where(~F.col("faulty") & ~F.col("bad")), "bad", (F.greatest("lead_from", "type_from"), -1)),
        _changes(lead_types, "bad", (_date(start), F.col("n"))),
        _changes(lead_types.join(type_days, "lead_type_id"), "bad", (F.col("day"), -F.col("n")), (F.date_add("day", 1), F.col("n"))),
        _changes(property_types, "bad", (_date(start), F.col("n"))),
        _changes(property_types.join(type_first, "property_type_id"), "bad", (F.col("type_first"), -F.col("n"))),
    ]
    # At most three rows for each day of the replay.
    by_day = reduce(DataFrame.unionByName, changes).where(F.col("day") <= _date(end)).groupBy("name", "day").agg(F.sum("change").alias("change"))
    change = {(r["name"], r["day"]): r["change"] for r in by_day.collect()}

    # The other dimensions stay as they are, so they count the same every day.
    unchanged = tuple(t for t in model.WAREHOUSE_TABLES if t not in (*checks.FACTS, "dim_lead_type", "dim_property_type"))
    constant, _ = checks.check_new_state(wh, published, published, full=False, tables=unchanged)
    total, results = Counter(bad=sum(constant.values())), []
    for n in range((end - start).days + 1):
        day = start + dt.timedelta(days=n)
        total.update({name: change.get((name, day), 0) for name in ("leads", "sales", "bad")})
        results.append(DayResult(day, total["leads"], total["sales"], total["bad"]))
    return results
