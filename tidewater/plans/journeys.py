"""Leads seen beside sales and agents over time: states at a sale, shared customers, affordable units, time to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.timelines import as_of, count_within, unbroken
from tidewater.plans.batches import CLEANED_LEADS_SQL, CLEANED_SALES_SQL, cleaned_leads, cleaned_sales
from tidewater.plans.history import LEAD_HISTORY_SQL, STATE, lead_history
from tidewater.sources import tables

LARGEST = 2**63 - 1


def lead_state_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with the state that its lead had at the moment of reservation: who held it, and how it stood.

    The state columns are null where the lead had no state yet, or the sale
    lacks its lead or date. Later states never show.
    """
    sales = tables.read_sales(spark, source_dir).select(F.col("id").alias("sale_id"), "lead_id", "date_of_reservation")
    states = lead_history(spark, source_dir).select("lead_id", F.col("valid_from").alias("state_since"), *STATE)
    found = as_of(sales, states, "lead_id", "date_of_reservation", "state_since")
    return found.select(*sales.columns, *[f"state.{c}" for c in ("state_since", *STATE)])


LEAD_STATE_AT_SALE_SQL = (
    f"SELECT s.id, s.lead_id, s.date_of_reservation, h.valid_from, {', '.join(f'h.{c}' for c in STATE)} "
    f"FROM property_sales s LEFT JOIN ({LEAD_HISTORY_SQL}) h ON h.lead_id = s.lead_id AND h.valid_from <= s.date_of_reservation "
    "AND (h.valid_to IS NULL OR h.valid_to > s.date_of_reservation)"
)


def units_within_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lead, how many sold units of its area cost within 10% of its budget.

    Unknown areas and values (0) suit nobody, and a lead without a positive
    budget or known area gets 0.
    """
    leads = cleaned_leads(spark, source_dir).select("lead_id", "area_id", "budget")
    units = cleaned_sales(spark, source_dir).where("area_id != 0 and unit_value != 0")
    tenth = F.floor(F.col("budget") / F.lit(10).cast("decimal(20,0)")).cast("long")
    asked = leads.where("area_id != 0 and budget > 0").select(
        F.col("lead_id").alias("id"), F.col("area_id").alias("group"), (F.col("budget") - tenth).alias("low"),
        F.coalesce(F.try_add("budget", tenth), F.lit(LARGEST)).alias("high"),
    )
    found = count_within(units.select(F.col("area_id").alias("group"), F.col("unit_value").alias("value")), asked, "units-by-value")
    counted = leads.join(found, leads["lead_id"] == found["id"], "left")
    return counted.select("lead_id", "area_id", "budget", F.coalesce("found", F.lit(0)).cast("long").alias("units"))


UNITS_WITHIN_BUDGET_SQL = (
    f"WITH l AS ({CLEANED_LEADS_SQL}), u AS ({CLEANED_SALES_SQL}) SELECT l.lead_id, l.area_id, l.budget, count(u.unit_value) "
    "FROM l LEFT JOIN u ON u.area_id = l.area_id AND u.area_id <> 0 AND u.unit_value <> 0 AND l.budget > 0 "
    "AND 10 * abs(CAST(u.unit_value AS HUGEINT) - l.budget) <= l.budget GROUP BY ALL"
)


def shared_days(work: DataFrame) -> DataFrame:
    """The runs of days on which two or more agents worked for a customer.

    ``work``: customer_id, user_id, first_day, last_day. One row per customer
    and unbroken run, with ``agents``, all that worked on any of its days.
    Each agent's overlapping leads are merged first and changes summed by
    day, so a customer with very many leads brings one row for each day at most.
    """
    starts, run = unbroken("first_day", "last_day", "customer_id", "user_id")
    spells = work.withColumn("starts", starts).withColumn("run", run).groupBy("customer_id", "user_id", "run")
    spells = spells.agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    change = lambda day, sign: F.struct(day.alias("day"), F.lit(sign).alias("sign"))
    changes = spells.select("customer_id", "user_id", F.explode(F.array(change(F.col("first_day"), 1), change(F.date_add("last_day", 1), -1))).alias("c"))
    days = changes.groupBy("customer_id", "c.day").agg(F.sum("c.sign").alias("more"), F.sum(F.col("c.sign") * F.col("user_id")).alias("ids"))

    in_turn = Window.partitionBy("customer_id").orderBy("day")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("active", F.sum("more").over(so_far)).withColumn("active_ids", F.sum("ids").over(so_far))
    days = days.withColumn("before", F.coalesce(F.lag("active").over(in_turn), F.lit(0))).withColumn("before_ids", F.lag("active_ids").over(in_turn))
    opens = (F.col("active") >= 2) & (F.col("before") < 2)
    days = days.withColumn("first_day", F.last(F.when(opens, F.col("day")), ignorenulls=True).over(so_far))
    closes = F.min(F.when((F.col("active") < 2) & (F.col("before") >= 2), F.date_sub("day", 1)))
    runs = days.where("first_day is not null").groupBy("customer_id", "first_day").agg(closes.alias("last_day"))
    # At most one agent was there before a run began, the only one whose id was left in the sum; it may leave as others come.
    there = days.where(opens & (F.col("before") == 1)).select("customer_id", "first_day", F.col("before_ids").alias("user_id"))
    left = changes.where("c.sign = -1").select("customer_id", F.col("c.day").alias("first_day"), "user_id")
    there = there.join(left, ["customer_id", "first_day", "user_id"], "left_anti")
    came = spells.select("customer_id", "user_id", F.col("first_day").alias("day")).join(days.where("active >= 2").select("customer_id", "day", "first_day"), ["customer_id", "day"])
    agents = came.select("customer_id", "first_day", "user_id").unionByName(there).distinct()
    return runs.join(agents.groupBy("customer_id", "first_day").agg(F.count(F.lit(1)).alias("agents")), ["customer_id", "first_day"]).select("customer_id", "first_day", "last_day", "agents")


def shared_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which two or more agents worked on leads of the same customer, from creation to last contact."""
    day = lambda c: F.col(c).cast("date")
    leads = cleaned_leads(spark, source_dir).where("user_id != 0 and customer_id is not null")
    work = leads.select("customer_id", "user_id", day("created_at").alias("first_day"), day("date_of_last_contact").alias("last_day"))
    return shared_days(work.where("first_day <= last_day"))


SHARED_CUSTOMERS_SQL = (
    f"WITH work AS (SELECT customer_id, user_id, created_at::DATE AS a, date_of_last_contact::DATE AS b FROM ({CLEANED_LEADS_SQL}) "
    "WHERE user_id <> 0 AND customer_id IS NOT NULL AND created_at::DATE <= date_of_last_contact::DATE), "
    "days AS (SELECT DISTINCT customer_id, user_id, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day FROM work), "
    "shared AS (SELECT customer_id, day FROM days GROUP BY ALL HAVING count(*) > 1), "
    "runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS run FROM shared) "
    "SELECT customer_id, min(day), max(day), count(DISTINCT user_id) FROM runs JOIN days USING (customer_id, day) GROUP BY customer_id, run"
)


def time_to_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lead source, the estimated share of leads that have not bought after a number of days.

    A Kaplan-Meier estimate: leads that had not bought when the sales end
    count as long as they were watched. Leads are counted by days first, so
    a source brings one row for each day at most.
    """
    sales = tables.read_sales(spark, source_dir)
    leads = cleaned_leads(spark, source_dir).select("lead_id", "lead_source", F.col("created_at").cast("date").alias("created"))
    bought = sales.where("lead_id is not null").groupBy("lead_id").agg(F.min("date_of_reservation").cast("date").alias("bought"))
    end = sales.agg(F.max("date_of_reservation").cast("date").alias("end"))
    watched = leads.join(bought, "lead_id", "left").join(F.broadcast(end), F.col("created") <= F.col("end"))
    days = F.greatest(F.datediff(F.coalesce("bought", "end"), "created"), F.lit(0)).alias("days")
    counts = watched.groupBy("lead_source", days).agg(F.count(F.lit(1)).alias("leads"), F.count("bought").alias("bought"))
    later = Window.partitionBy("lead_source").orderBy(F.desc("days"))
    counts = counts.withColumn("at_risk", F.sum("leads").over(later)).where("bought > 0")
    # The product as a sum of logarithms; it is 0 from the day on which all that are left buy.
    left = F.when(F.col("bought") < F.col("at_risk"), F.log1p(-F.col("bought") / F.col("at_risk")))
    earlier = Window.partitionBy("lead_source").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.when(F.min(F.col("at_risk") - F.col("bought")).over(earlier) > 0, F.exp(F.sum(left).over(earlier))).otherwise(0.0)
    return counts.select("lead_source", "days", "at_risk", "bought", share.alias("not_bought_share"))


TIME_TO_SALE_SQL = (
    "WITH sold AS (SELECT lead_id, min(date_of_reservation)::DATE AS bought FROM property_sales GROUP BY 1), "
    "ended AS (SELECT max(date_of_reservation)::DATE AS e FROM property_sales), "
    f"l AS (SELECT lead_source, bought, greatest(0, coalesce(bought, e) - created_at::DATE) AS days FROM ({CLEANED_LEADS_SQL}) "
    "LEFT JOIN sold USING (lead_id), ended WHERE created_at::DATE <= e), "
    "c AS (SELECT lead_source, days, count(bought) AS bought, sum(count(*)) OVER (PARTITION BY lead_source ORDER BY days DESC) AS at_risk FROM l GROUP BY 1, 2) "
    "SELECT lead_source, CAST(days AS INTEGER), CAST(at_risk AS BIGINT), bought, "
    "product(1 - bought / at_risk) OVER (PARTITION BY lead_source ORDER BY days) FROM c WHERE bought > 0"
)


def lead_status_by_day(spark: SparkSession, source_dir: str, first_day: str = "2021-01-01", last_day: str = "2024-12-31") -> DataFrame:
    """How many leads stood in each status at the end of each day, and the sum of their budgets.

    States that begin and end become changes, summed by status and day before
    the running sums, so no lead is copied for each of its days.
    """
    history = lead_history(spark, source_dir)
    # A state that starts during a day counts at its end, and no more on the day on which the next one starts.
    begins, ends = F.col("valid_from").cast("date"), F.col("valid_to").cast("date")
    change = lambda day, sign: F.struct(F.greatest(day, F.to_date(F.lit(first_day))).alias("day"), F.lit(sign).alias("sign"))
    changes = history.select("status_name", "budget", F.explode(F.array(change(begins, 1), F.when(F.col("valid_to").isNotNull(), change(ends, -1)))).alias("c"))
    changes = changes.where(F.col("c").isNotNull() & (F.col("c.day") <= F.to_date(F.lit(last_day))))
    daily = changes.groupBy("status_name", "c.day").agg(F.sum("c.sign").alias("leads"), F.sum(F.col("c.sign") * F.col("budget")).alias("budget_sum"))
    by_day = Window.partitionBy("status_name").orderBy("day")
    daily = daily.select("status_name", "day", F.sum("leads").over(by_day).alias("leads"), F.sum("budget_sum").over(by_day).alias("budget_sum"), F.lead("day").over(by_day).alias("next"))
    until = F.coalesce(F.date_sub("next", 1), F.to_date(F.lit(last_day)))
    return daily.where("leads > 0").select(F.explode(F.sequence("day", until)).alias("day"), "status_name", "leads", "budget_sum")


LEAD_STATUS_BY_DAY_SQL = (
    "SELECT d::DATE AS day, status_name, count(*), CAST(sum(budget) AS BIGINT) "
    f"FROM generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d) JOIN ({LEAD_HISTORY_SQL}) h "
    "ON h.valid_from < d + INTERVAL 1 DAY AND (h.valid_to IS NULL OR h.valid_to >= d + INTERVAL 1 DAY) GROUP BY 1, 2"
)
