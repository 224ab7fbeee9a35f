"""The daily load: move the warehouse forward by one run.

Order of work, each step reading what the previous one wrote:

1. Read the published facts and freeze both lead marks and the sales mark
   as literals, before anything is written.
2. Extract the changed leads and the new sales, clean them, and stage each
   cleaned batch once (a written table cuts the lineage, so no later action
   recomputes the scan, the dedup shuffle or the classifier).
3. Derive the lead-type and property-type labels from the staged batches.
4. Run every key check on the new state of all ten tables, before any of
   it is written; for the facts only the batch and the rows that already
   broke a rule are read (see ``tidewater.plans.checks``).
5. When every check passes, write the new version of every changed table to
   unpublished folders: dimensions, the lead fact (upsert), and one new
   folder of the sale fact (append).
6. Publish only when no check fails: dimensions first, then leads, then
   sales, each one an atomic commit. Marks move only with their own fact,
   so a run that stops between two publishes is completed by the next run.

Nothing is kept outside the warehouse tables, so a restart needs no cleanup.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import model
from tidewater.operators import clean, dimensions, incremental, merge
from tidewater.plans import checks, ranges
from tidewater.operators.clean import to_table_types
from tidewater.session import run_together
from tidewater.sources import tables
from tidewater.sources.warehouse import Version, Warehouse

log = logging.getLogger("tidewater.load")

REPORT_DDL = "table_name string, rows_before bigint, rows_after bigint, batch_rows bigint, violations bigint, published boolean"

# Reference dimensions: warehouse table -> (builder, source table).
REFERENCE_DIMENSIONS = {
    "dim_user": (dimensions.user_dimension, "agents"),
    "dim_customer": (dimensions.customer_dimension, "customer_profiles"),
    "dim_compound": (dimensions.compound_dimension, "compounds"),
    "dim_area": (dimensions.area_dimension, "areas"),
    "dim_developer": (dimensions.seed_developers, "developers"),
}

# Publish order: dimensions, then the lead fact, then the sale fact.
PUBLISH_ORDER = [
    "dim_user",
    "dim_customer",
    "dim_area",
    "dim_developer",
    "dim_compound",
    "dim_date",
    "dim_lead_type",
    "dim_property_type",
    "fct_leads",
    "fct_sales",
]


@dataclass
class Sources:
    """The source tables of one run."""

    leads: DataFrame
    sales: DataFrame
    reference: dict[str, DataFrame] = field(default_factory=dict)


def read_sources(spark: SparkSession, source_dir: str, with_reference: bool = False) -> Sources:
    reference = {}
    if with_reference:
        reference = {name: tables.read_reference(spark, source_dir, name) for _, name in REFERENCE_DIMENSIONS.values()}
    return Sources(tables.read_leads(spark, source_dir), tables.read_sales(spark, source_dir), reference)


def known_by(sources: Sources, day: str) -> Sources:
    """The source rows known by the end of ``day``: leads whose latest timestamp and sales reserved before the next day."""
    next_day = F.date_add(F.to_date(F.lit(day)), 1).cast("timestamp_ntz")
    leads = sources.leads.where(F.greatest("created_at", "updated_at") < next_day)
    sales = sources.sales.where(F.col("date_of_reservation") < next_day)
    return Sources(leads, sales, sources.reference)


@dataclass
class PreparedLoad:
    """A run whose new state is checked and, when clean, written but not yet published."""

    warehouse: Warehouse
    lead_marks: incremental.LeadMarks
    sales_mark: incremental.SalesMark
    rows_before: dict[str, int]
    batch_rows: dict[str, int]
    extracted_rows: dict[str, int]
    new_paths: dict[str, list[str]]
    new_rows: dict[str, int]
    new_meta: dict[str, dict]
    violations: dict[str, int]
    states: dict = field(default_factory=dict)
    published_states: dict = field(default_factory=dict)
    published: bool = False

    @property
    def clean(self) -> bool:
        return all(v == 0 for v in self.violations.values())


# Marks kept in a fact version's metadata, observed while the version is written.
def lead_mark_stats() -> dict:
    return {"updated_mark": F.max("updated_at").cast("string"), "created_mark": F.max("created_at").cast("string")}


def sales_mark_stats() -> dict:
    return {"reservation_key": incremental.latest_reservation_key()}


def later_sales_mark(previous: Version | None, observed: dict) -> dict:
    """The mark metadata of a sale fact that gained rows with the ``observed`` mark; none if the stored rows' mark is unknown."""
    if previous is not None and previous.rows and "reservation_key" not in previous.meta:
        return {}
    keys = [m["reservation_key"] for m in (observed, previous.meta if previous else {}) if m.get("reservation_key") is not None]
    return {"reservation_key": max(keys) if keys else None}


def lead_marks_of(wh: Warehouse, fct_leads: DataFrame) -> incremental.LeadMarks:
    """The lead marks of the published lead fact: from its metadata, or one aggregate job."""
    v = wh.current("fct_leads")
    if v is None:
        return incremental.LeadMarks(model.FLOOR_TIMESTAMP, model.FLOOR_TIMESTAMP)
    if "updated_mark" in v.meta and "created_mark" in v.meta:
        return incremental.LeadMarks(v.meta["updated_mark"] or model.FLOOR_TIMESTAMP, v.meta["created_mark"] or model.FLOOR_TIMESTAMP)
    return incremental.freeze_lead_marks(fct_leads)


def sales_mark_of(wh: Warehouse, fct_sales: DataFrame) -> incremental.SalesMark:
    """The sales mark day of the published sale fact: from its metadata, or one aggregate job."""
    v = wh.current("fct_sales")
    if v is None:
        return incremental.SalesMark(model.FLOOR_DATE)
    if "reservation_key" in v.meta:
        key = v.meta["reservation_key"]
        return incremental.SalesMark(model.FLOOR_DATE if key is None else incremental.day_of_key(int(key)))
    return incremental.freeze_sales_mark(fct_sales)


def _stage(wh: Warehouse, table: str, df: DataFrame) -> tuple[DataFrame, int]:
    """Write a cleaned batch once to its staging table and read it back from there.

    The staging table is replaced only by a non-empty batch.
    """
    folder, rows = wh.write_data(table, to_table_types(df, wh.ddl[table]))
    if rows:
        wh.publish(table, [folder], rows)
    return wh.read_paths(table, [folder]), rows


def count_all(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several frames in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, df in frames.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["name"]: int(r["n"]) for r in union.collect()}


def prepare_load(
    spark: SparkSession, sources: Sources, wh: Warehouse, build_reference: bool = False, calendar: tuple[str, str] | None = None
) -> PreparedLoad:
    """Steps 1 to 5: stage the batches, check the new state, and write it when clean.

    ``calendar`` is the first and last day that the date dimension must hold;
    days it lacks are inserted. Without it, a run that builds the reference
    dimensions uses the default range and any other leaves the days alone.
    """
    rows_before = {t: wh.rows(t) for t in model.WAREHOUSE_TABLES}
    current = {t: wh.read(t) for t in model.WAREHOUSE_TABLES}

    # 1. Frozen marks from the published facts.
    lead_marks = lead_marks_of(wh, current["fct_leads"])
    sales_mark = sales_mark_of(wh, current["fct_sales"])

    # 2. Extract, clean and stage.
    extracted_leads = clean.project_leads(incremental.leads_changed_since(sources.leads, lead_marks))
    newer_sales = clean.project_sales(incremental.sales_reserved_after(sources.sales, sales_mark))
    extracted_sales = merge.skip_stored(newer_sales, current["fct_sales"], "sale_id")
    (leads_batch, n_leads), (sales_batch, n_sales) = run_together(
        lambda: _stage(wh, "stg_leads_clean", clean.transform_leads(extracted_leads)),
        lambda: _stage(wh, "stg_sales", clean.transform_sales(extracted_sales)),
    )

    # 3. New states, still lazy: dimensions, then the lead upsert and the sale append.
    new_frames: dict[str, DataFrame] = {}
    # Extracted rows before any dedup or skipping; counting them only reads the timestamps.
    counted: dict[str, DataFrame] = {"_extracted_leads": extracted_leads, "_extracted_sales": newer_sales}
    reference_rows: dict[str, int] = {}
    if build_reference:
        for table, (builder, source_name) in REFERENCE_DIMENSIONS.items():
            new_frames[table] = builder(sources.reference[source_name])
        calendar = calendar or (model.CALENDAR_START, model.CALENDAR_END)
    if calendar:
        new_frames["dim_date"] = dimensions.extend_calendar(current["dim_date"], *calendar)
    if new_frames:
        # Their exact sizes (one small job) let the checks broadcast them.
        reference_rows = count_all(new_frames)
    if not build_reference and reference_rows.get("dim_date") == rows_before["dim_date"]:
        # No day is missing: the calendar stays as it is.
        new_frames.pop("dim_date")
        reference_rows.pop("dim_date")
    lead_fact_batch = None
    lead_types = dimensions.lead_type_pairs(leads_batch)
    property_types = dimensions.property_type_pairs(sales_batch)
    if n_leads:
        new_frames["dim_lead_type"] = dimensions.upsert_lead_types(current["dim_lead_type"], lead_types)
        counted["dim_lead_type"] = lead_types
        lead_fact_batch = to_table_types(clean.shape_lead_fact(leads_batch), model.WAREHOUSE_DDL["fct_leads"])
        lead_upsert = ranges.plan_upsert(wh, current["fct_leads"], lead_fact_batch, n_leads)
        new_frames["fct_leads"] = lead_upsert.frame
    sale_fact_batch = None
    if n_sales:
        new_frames["dim_property_type"] = dimensions.upsert_property_types(current["dim_property_type"], property_types)
        counted["dim_property_type"] = property_types
        sale_fact_batch = to_table_types(clean.shape_sale_fact(sales_batch), model.WAREHOUSE_DDL["fct_sales"])
        new_frames["fct_sales"] = current["fct_sales"].unionByName(sale_fact_batch)

    # 4. Every check on the new state, still lazy (incremental for the facts),
    # with the batch sizes, in one job. Row counts of changed tables are
    # upper bounds (stored rows plus batch rows), enough to decide broadcasts.
    typed = {t: to_table_types(new_frames[t], wh.ddl[t]) for t in new_frames}
    bounds = {
        **reference_rows,
        "fct_leads": rows_before["fct_leads"] + n_leads,
        "fct_sales": rows_before["fct_sales"] + n_sales,
        "dim_lead_type": rows_before["dim_lead_type"] + n_leads,
        "dim_property_type": rows_before["dim_property_type"] + n_sales,
    }
    published = checks.published_states(wh)
    states = dict(published)
    for t, frame in typed.items():
        states[t] = checks.TableState(frame, (), bounds.get(t), pending=True)
    if n_leads:
        states["fct_leads"].delta, states["fct_leads"].delta_rows, states["fct_leads"].replaces = lead_fact_batch, n_leads, True
    if n_sales:
        states["fct_sales"].delta, states["fct_sales"].delta_rows = sale_fact_batch, n_sales
    # Rebuilt reference dimensions may drop keys that stored fact rows use, so
    # those rows need a full check; with no stored rows the batch is everything.
    full = build_reference and (rows_before["fct_leads"] > 0 or rows_before["fct_sales"] > 0)
    violations, sizes = checks.check_new_state(wh, states, published, full=full, sizes_of=counted)
    batch_rows = {t: 0 for t in model.WAREHOUSE_TABLES}
    batch_rows.update(reference_rows)
    batch_rows.update({t: n for t, n in sizes.items() if t in batch_rows})
    batch_rows["fct_leads"] = n_leads
    batch_rows["fct_sales"] = n_sales
    if n_sales and not sizes.get("dim_property_type"):
        # No sale names a property type: the dimension stays as it is.
        typed.pop("dim_property_type")

    # 5. A clean new state is written, each table to a new unpublished folder;
    # the sale fact only gains one folder next to its stored ones.
    new_paths: dict[str, list[str]] = {}
    new_rows: dict[str, int] = {}
    new_meta: dict[str, dict] = {}
    if all(v == 0 for v in violations.values()):

        def write_table(table: str) -> tuple[list[str], int, dict]:
            folder, rows = wh.write_data(table, typed[table])
            return [folder], rows, {}

        def write_sales() -> tuple[list[str], int, dict]:
            folder, rows, observed = wh.write_observed("fct_sales", sale_fact_batch, sales_mark_stats())
            previous = wh.current("fct_sales")
            paths = [*(previous.paths if previous else ()), folder]
            return paths, rows_before["fct_sales"] + rows, later_sales_mark(previous, observed)

        writes: dict[str, object] = {t: (lambda t=t: write_table(t)) for t in PUBLISH_ORDER if t in typed and t not in ("fct_leads", "fct_sales")}
        if n_leads:
            # Only the lead-id ranges the batch touches are rewritten.
            writes["fct_leads"] = lambda: ranges.write_upsert(wh, lead_upsert)
        if n_sales:
            writes["fct_sales"] = write_sales
        # Every new version goes to its own unpublished folder, so the writes run side by side.
        for table, (paths, rows, meta) in zip(writes, run_together(*writes.values())):
            new_paths[table], new_rows[table], new_meta[table] = paths, rows, meta

    return PreparedLoad(
        warehouse=wh,
        lead_marks=lead_marks,
        sales_mark=sales_mark,
        rows_before=rows_before,
        batch_rows=batch_rows,
        extracted_rows={"leads": sizes["_extracted_leads"], "sales": sizes["_extracted_sales"]},
        new_paths=new_paths,
        new_rows=new_rows,
        new_meta=new_meta,
        violations=violations,
        states=states,
        published_states=published,
    )


def publish_load(prepared: PreparedLoad, tables_to_publish: list[str] | None = None) -> None:
    """Step 6: publish the new versions in dependency order, only if every check passed."""
    if not prepared.clean:
        log.warning("load not published: violations %s", {t: v for t, v in prepared.violations.items() if v})
        return
    wh = prepared.warehouse
    for table in PUBLISH_ORDER:
        if table not in prepared.new_paths:
            continue
        if tables_to_publish is not None and table not in tables_to_publish:
            continue
        meta = {"batch_rows": prepared.batch_rows[table], **prepared.new_meta.get(table, {})}
        version = wh.publish(table, prepared.new_paths[table], prepared.new_rows[table], meta)
        # A published version passed every check: later runs need not look at its rows again.
        wh.save_check_record(table, version.number, 0, None)
        log.info("published %s: %d rows loaded, %d rows now", table, prepared.batch_rows[table], prepared.new_rows[table])
    prepared.published = tables_to_publish is None


def report(spark: SparkSession, prepared: PreparedLoad) -> DataFrame:
    """One row per warehouse table: rows_before, rows_after, batch_rows, violations, published."""
    rows = []
    for table in model.WAREHOUSE_TABLES:
        after = prepared.warehouse.rows(table)
        rows.append((table, prepared.rows_before[table], after, prepared.batch_rows[table], prepared.violations[table], prepared.published))
    return spark.createDataFrame(rows, REPORT_DDL)


def run_load(
    spark: SparkSession, sources: Sources, wh: Warehouse, build_reference: bool = False, calendar: tuple[str, str] | None = None
) -> PreparedLoad:
    """One complete run: prepare, check, and publish when clean."""
    prepared = prepare_load(spark, sources, wh, build_reference, calendar)
    publish_load(prepared)
    return prepared


def run_daily_load(
    spark: SparkSession, source_dir: str, warehouse_root: str, build_reference: bool = False, calendar: tuple[str, str] | None = None
) -> DataFrame:
    """Entry point taking locations: run one daily load of ``source_dir`` into ``warehouse_root``.

    ``calendar`` names the first and last day the date dimension must hold.
    """
    wh = Warehouse(spark, warehouse_root)
    prepared = run_load(spark, read_sources(spark, source_dir, build_reference), wh, build_reference, calendar)
    return report(spark, prepared)


def bootstrap_from_exports(spark: SparkSession, source_dir: str, wh: Warehouse) -> None:
    """Start a warehouse from an export of a running one.

    The exported facts and lead types are published as they are (no copy),
    the reference dimensions are built from their sources, the developer
    list is seeded and the calendar covers the default range. The
    property-type dimension starts empty.
    """
    tasks = [
        lambda: wh.adopt("fct_leads", [tables.table_path(source_dir, "dwh_leads")], observe=lead_mark_stats()),
        lambda: wh.adopt("fct_sales", [tables.table_path(source_dir, "dwh_sales")], observe=sales_mark_stats()),
        lambda: wh.adopt("dim_lead_type", [tables.table_path(source_dir, "lead_types")]),
        lambda: wh.replace("dim_date", dimensions.build_calendar(spark)),
    ]
    for table, (builder, source_name) in REFERENCE_DIMENSIONS.items():
        tasks.append(lambda t=table, b=builder, n=source_name: wh.replace(t, b(tables.read_reference(spark, source_dir, n))))
    # Each table is its own job and its own commit, so they can run side by side.
    run_together(*tasks)
