"""The daily load with bad batch rows diverted to a quarantine instead of failing the run.

Each cleaned lead and sale gets the first reason it would break a warehouse
rule, in a fixed order: a repeated sale id, an integer or decimal overflow,
then each foreign-key column in fact column order. Rows with a reason are
written with it to the quarantine tables; the rest load and publish as in
the daily load, and stored rows are never touched.

Parent checks join the small batch against parent key sets; for the lead
fact, the parent set is first reduced to the keys the batch mentions
(broadcast semi join), so the large fact is scanned once and not shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import model
from tidewater.functions.dates import date_key
from tidewater.operators import clean, dimensions, incremental, merge, quality
from tidewater.operators.clean import INT_MAX, INT_MIN, to_table_types
from tidewater.plans import checks, load, ranges
from tidewater.plans.batches import TRANSFORMED_LEADS_SQL, TRANSFORMED_SALES_SQL
from tidewater.session import new_work_dir
from tidewater.sources.warehouse import Warehouse

QUARANTINE_DDL = {
    "quarantine_leads": model.CLEANED_LEADS_DDL + ", reason string",
    "quarantine_sales": model.CLEANED_SALES_DDL + ", reason string",
}
DIVERTED_DDL = "table_name string, row_key bigint, reason string"

LEAD_PARENTS = [
    ("customer_id", "dim_customer", "customer_id"),
    ("user_id", "dim_user", "user_id"),
    ("compound_id", "dim_compound", "compound_id"),
    ("lead_type_id", "dim_lead_type", "lead_type_id"),
]
SALE_DATE_PARENTS = ["date_of_reservation_id", "date_of_contraction_id"]


def _fits_int(c: Column) -> Column:
    return c.isNull() | c.between(INT_MIN, INT_MAX)


def _within_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """Draws amounts beyond 64 bits in to ones that cleaning accepts and that still overflow a warehouse column."""
    most = F.lit(9e18)
    bounded = lambda c: F.when(F.abs(c) > most, F.signum(c) * most).otherwise(c)
    return df.withColumns({c: F.when(F.isnan(c), F.col(c)).otherwise(bounded(F.col(c))) for c in columns})


def _overflows(df: DataFrame, columns: list[str]) -> Column:
    tests = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in columns:
        if isinstance(types[c], T.DoubleType) and c == "years_of_payment":
            tests.append(F.col(c).isNotNull() & ~(F.abs(F.round(F.col(c), 1)) < F.lit(1000.0)))
        else:
            tests.append(~_fits_int(F.col(c)))
    return reduce(lambda a, b: a | b, tests)


def _with_parent_flag(df: DataFrame, column: str, parent_keys: DataFrame, flag: str, parent_rows: int | None = None) -> DataFrame:
    """Add ``flag``: true when ``column`` is non-null and absent from ``parent_keys`` (one column named ``_k``).

    A parent with a counted size up to the broadcast limit is broadcast, so a
    hot key of the batch (one compound with a large share of the rows) never
    meets its parent in a single task.
    """
    return quality._flag_orphans(df, column, parent_keys, "_k", parent_rows, flag)


def _first_reason(pairs: list[tuple[Column, str]]) -> Column:
    out = F.lit(None).cast("string")
    for test, name in reversed(pairs):
        out = F.when(test, F.lit(name)).otherwise(out)
    return out


def lead_reasons(leads: DataFrame, parents: dict[str, DataFrame], sizes: dict[str, int] | None = None) -> DataFrame:
    """Cleaned leads with ``reason``: overflow, then the first foreign-key column lacking a parent."""
    flagged = leads
    tests: list[tuple[Column, str]] = [(_overflows(leads, ["lead_id", "customer_id", "user_id", "compound_id", "lead_type_id", "budget", "meeting_flag"]), "overflow")]
    for column, parent, parent_column in LEAD_PARENTS:
        flag = f"_missing_{column}"
        keys = parents[parent].select(F.col(parent_column).alias("_k"))
        flagged = _with_parent_flag(flagged, column, keys, flag, (sizes or {}).get(parent))
        tests.append((F.col(flag), column))
    return flagged.withColumn("reason", _first_reason(tests)).select(*leads.columns, "reason")


def sale_reasons(sales: DataFrame, lead_fact: DataFrame, parents: dict[str, DataFrame], sizes: dict[str, int] | None = None) -> DataFrame:
    """Shaped-to-be sales with ``reason``: repeated_key, overflow, then the first failing fact column."""
    keyed = sales.withColumns(
        {
            "date_of_reservation_id": date_key("date_of_reservation"),
            "date_of_contraction_id": date_key("date_of_contraction"),
        }
    )
    repeats = keyed.groupBy("sale_id").agg(F.count(F.lit(1)).alias("_copies"))
    flagged = keyed.join(repeats, "sale_id", "left")
    tests: list[tuple[Column, str]] = [
        (F.col("_copies") > 1, "repeated_key"),
        (
            _overflows(keyed, ["sale_id", "lead_id", "property_type_id", "compound_id", "unit_value", "expected_value", "actual_value", "years_of_payment"]),
            "overflow",
        ),
    ]
    # lead_id: null, or absent from the new lead fact (reduced to the batch's lead ids first).
    batch_leads = keyed.select(F.col("lead_id")).where(F.col("lead_id").isNotNull()).distinct()
    known = merge.stored_matches(lead_fact.select(F.col("lead_id").cast("long").alias("lead_id")), batch_leads, "lead_id")
    # At most one matching lead per distinct batch lead id, so no more rows than the batch.
    flagged = _with_parent_flag(flagged, "lead_id", known.select(F.col("lead_id").alias("_k")), "_missing_lead_id", (sizes or {}).get("_batch"))
    tests.append((F.col("lead_id").isNull() | F.col("_missing_lead_id"), "lead_id"))
    calendar = parents["dim_date"].select(F.col("date_id").alias("_k"))
    for column in SALE_DATE_PARENTS:
        flagged = _with_parent_flag(flagged, column, calendar, f"_missing_{column}", (sizes or {}).get("dim_date"))
        tests.append((F.col(f"_missing_{column}"), column))
    for column, parent in [("property_type_id", "dim_property_type"), ("compound_id", "dim_compound")]:
        keys = parents[parent].select(F.col(column).alias("_k"))
        flagged = _with_parent_flag(flagged, column, keys, f"_missing_{column}", (sizes or {}).get(parent))
        tests.append((F.col(f"_missing_{column}"), column))
    return flagged.withColumn("reason", _first_reason(tests)).select(*sales.columns, "reason")


def run_quarantined_load(spark: SparkSession, sources: load.Sources, wh: Warehouse) -> DataFrame:
    """One daily run that diverts bad batch rows; returns table_name, row_key, reason per diverted key."""
    wh.ddl.update(QUARANTINE_DDL)
    current = {t: wh.read(t) for t in model.WAREHOUSE_TABLES}
    lead_marks = incremental.freeze_lead_marks(current["fct_leads"])
    sales_mark = incremental.freeze_sales_mark(current["fct_sales"])

    extracted_leads = clean.project_leads(incremental.leads_changed_since(sources.leads, lead_marks))
    newer_sales = clean.project_sales(incremental.sales_reserved_after(sources.sales, sales_mark))
    extracted_sales = merge.skip_stored(newer_sales, current["fct_sales"], "sale_id")
    leads_batch, n_leads = load._stage(wh, "stg_leads_clean", clean.transform_leads(_within_long(extracted_leads, ["budget"])))
    sales_batch, n_sales = load._stage(wh, "stg_sales", clean.transform_sales(_within_long(extracted_sales, ["unit_value", "expected_value", "actual_value"])))
    lead_types, n_lead_types = load._stage(wh, "stg_lead_type", dimensions.lead_type_pairs(leads_batch.where(_fits_int(F.col("lead_type_id")))))
    property_types, n_property_types = load._stage(wh, "stg_property_type", dimensions.property_type_pairs(sales_batch.where(_fits_int(F.col("property_type_id")))))

    parents = dict(current)
    # Parent sizes: stored rows from the commits, plus at most one row per batch row for upserted dimensions.
    sizes = {t: wh.rows(t) for t in model.WAREHOUSE_TABLES}
    sizes["dim_lead_type"] += n_lead_types
    sizes["dim_property_type"] += n_property_types
    sizes["_batch"] = n_sales
    new_versions: dict[str, tuple] = {}
    # The rows that a fact gains or that replace stored ones, and how many they are at most.
    added: dict[str, tuple[DataFrame, int]] = {}
    if n_lead_types:
        folder, rows = wh.write_data("dim_lead_type", to_table_types(dimensions.upsert_lead_types(current["dim_lead_type"], lead_types), wh.ddl["dim_lead_type"]))
        new_versions["dim_lead_type"] = ([folder], rows)
        parents["dim_lead_type"] = wh.read_paths("dim_lead_type", [folder])
    if n_property_types:
        folder, rows = wh.write_data(
            "dim_property_type", to_table_types(dimensions.upsert_property_types(current["dim_property_type"], property_types), wh.ddl["dim_property_type"])
        )
        new_versions["dim_property_type"] = ([folder], rows)
        parents["dim_property_type"] = wh.read_paths("dim_property_type", [folder])

    # Leads: divert, then upsert the rest.
    # Judged once: the quarantine and the upsert both read the result.
    judged_path = new_work_dir(spark, "judged-leads")
    lead_reasons(leads_batch, parents, sizes).write.parquet(judged_path)
    judged_leads = spark.read.parquet(judged_path)
    folder, rows = wh.write_data("quarantine_leads", judged_leads.where(F.col("reason").isNotNull()))
    new_versions["quarantine_leads"] = ([folder], rows)
    good_leads = judged_leads.where(F.col("reason").isNull()).drop("reason")
    lead_fact = current["fct_leads"]
    if n_leads:
        batch = to_table_types(clean.shape_lead_fact(good_leads), model.WAREHOUSE_DDL["fct_leads"])
        added["fct_leads"] = (batch, n_leads)
        new_versions["fct_leads"] = ranges.write_upsert(wh, ranges.plan_upsert(wh, current["fct_leads"], batch, n_leads))
        lead_fact = wh.read_paths("fct_leads", new_versions["fct_leads"][0])

    # Sales: divert, then append the rest.
    judged_path = new_work_dir(spark, "judged-sales")
    sale_reasons(sales_batch, lead_fact, parents, sizes).write.parquet(judged_path)
    judged_sales = spark.read.parquet(judged_path)
    folder, rows = wh.write_data("quarantine_sales", judged_sales.where(F.col("reason").isNotNull()))
    new_versions["quarantine_sales"] = ([folder], rows)
    if n_sales:
        good_sales = judged_sales.where(F.col("reason").isNull()).drop("reason")
        shaped = to_table_types(clean.shape_sale_fact(good_sales), model.WAREHOUSE_DDL["fct_sales"])
        folder, rows, observed = wh.write_observed("fct_sales", shaped, load.sales_mark_stats())
        added["fct_sales"] = (wh.read_paths("fct_sales", [folder]), rows)
        previous = wh.current("fct_sales")
        paths = [*(previous.paths if previous else ()), folder]
        new_versions["fct_sales"] = (paths, (previous.rows if previous else 0) + rows, load.later_sales_mark(previous, observed))

    before = {table: wh.current(table) for table in added}
    for table in [*load.PUBLISH_ORDER, "quarantine_leads", "quarantine_sales"]:
        if table in new_versions:
            published = wh.publish(table, *new_versions[table])
            if table in added:
                checks.record_change(wh, before[table], published, *added[table])

    diverted_leads = wh.read("quarantine_leads").select(F.lit("fct_leads").alias("table_name"), F.col("lead_id").alias("row_key"), "reason")
    diverted_sales = (
        wh.read("quarantine_sales")
        .groupBy("sale_id")
        .agg(F.min("reason").alias("reason"))
        .select(F.lit("fct_sales").alias("table_name"), F.col("sale_id").alias("row_key"), "reason")
    )
    return diverted_leads.unionByName(diverted_sales)


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily run on top of the exported warehouse, diverting bad rows; returns the diverted keys."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    load.bootstrap_from_exports(spark, source_dir, wh)
    return run_quarantined_load(spark, load.read_sources(spark, source_dir), wh)


# ---------------------------------------------------------------------------
# The diverted keys in DuckDB SQL over views named like the source tables.
# ---------------------------------------------------------------------------


def _fits(c: str) -> str:
    return f"({c} IS NULL OR {c} BETWEEN {INT_MIN} AND {INT_MAX})"


def _absent(c: str, keys: str) -> str:
    return f"({c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {keys} p WHERE p.k = {c}))"


def _key(c: str) -> str:
    return f"CAST(year({c}) * 10000 + month({c}) * 100 + day({c}) AS BIGINT)"


QUARANTINE_BAD_ROWS_SQL = (
    f"WITH leads_b AS ({TRANSFORMED_LEADS_SQL}), sales_b AS ({TRANSFORMED_SALES_SQL}), "
    "customers AS (SELECT customer_id AS k FROM customer_profiles), "
    "users AS (SELECT user_id AS k FROM agents UNION SELECT 0), "
    "comps AS (SELECT compound_id AS k FROM compounds UNION SELECT 0), "
    "lead_types_new AS (SELECT lead_type_id AS k FROM lead_types UNION SELECT lead_type_id FROM leads_b), "
    "property_types_new AS (SELECT DISTINCT property_type_id AS k FROM sales_b WHERE property_type_id IS NOT NULL), "
    "cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS k FROM "
    "(SELECT unnest(generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS d)), "
    "lead_judged AS (SELECT lead_id, CASE "
    f"WHEN NOT ({_fits('lead_id')} AND {_fits('customer_id')} AND {_fits('user_id')} AND {_fits('compound_id')} "
    f"AND {_fits('lead_type_id')} AND {_fits('budget')} AND {_fits('meeting_flag')}) THEN 'overflow' "
    f"WHEN {_absent('customer_id', 'customers')} THEN 'customer_id' "
    f"WHEN {_absent('user_id', 'users')} THEN 'user_id' "
    f"WHEN {_absent('compound_id', 'comps')} THEN 'compound_id' "
    f"WHEN {_absent('lead_type_id', 'lead_types_new')} THEN 'lead_type_id' END AS reason FROM leads_b), "
    "new_leads AS (SELECT lead_id AS k FROM dwh_leads UNION SELECT lead_id FROM lead_judged WHERE reason IS NULL), "
    "sales_k AS (SELECT *, "
    f"{_key('date_of_reservation')} AS res_k, {_key('date_of_contraction')} AS con_k, "
    "count(*) OVER (PARTITION BY sale_id) AS copies FROM sales_b), "
    "sale_judged AS (SELECT sale_id, CASE WHEN copies > 1 THEN 'repeated_key' "
    f"WHEN NOT ({_fits('sale_id')} AND {_fits('lead_id')} AND {_fits('property_type_id')} AND {_fits('compound_id')} "
    f"AND {_fits('unit_value')} AND {_fits('expected_value')} AND {_fits('actual_value')} "
    "AND (years_of_payment IS NULL OR abs(round(years_of_payment, 1)) < 1000)) THEN 'overflow' "
    f"WHEN lead_id IS NULL OR {_absent('lead_id', 'new_leads')} THEN 'lead_id' "
    f"WHEN {_absent('res_k', 'cal')} THEN 'date_of_reservation_id' "
    f"WHEN {_absent('con_k', 'cal')} THEN 'date_of_contraction_id' "
    f"WHEN {_absent('property_type_id', 'property_types_new')} THEN 'property_type_id' "
    f"WHEN {_absent('compound_id', 'comps')} THEN 'compound_id' END AS reason FROM sales_k) "
    "SELECT 'fct_leads' AS table_name, lead_id AS row_key, reason FROM lead_judged WHERE reason IS NOT NULL "
    "UNION ALL SELECT DISTINCT 'fct_sales', sale_id, reason FROM sale_judged WHERE reason IS NOT NULL"
)
