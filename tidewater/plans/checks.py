"""Key checks of a run's new warehouse state, incremental for the two facts.

A full check of a fact shuffles the whole fact, which a daily run must not
need. The facts only change by an upsert (stored rows with the batch's keys
are replaced) or an append (the batch's keys are new), and, outside a
rebuild of the reference dimensions, parent tables only gain keys. So a
stored row that passed its checks still passes them, and the rows that can
break a rule in the new state are:

* the batch rows themselves, and
* the stored rows that already broke one, minus those the upsert replaces.

Duplicate keys can only occur among those rows too, because an upsert
removes the stored copies of every batch key and an append skips keys that
are stored. A version that a load published has passed every check, so the
next run reads only its batch, plus one column of a parent fact through a
broadcast semi join; it never shuffles a fact.

An adopted export has not passed them. Its rows with a bad key of their own,
without a lead, or whose lead is not stored are found once and kept. Keys
without a row in a dimension are often a fault of the dimension, not of the
fact, and then concern most rows; they are not kept but counted anew, in one
scan of the key columns, until a load publishes.

Dimensions are small and checked in full; a warehouse object remembers the
results by the folders of a table and its parents, if it wrote them itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import model
from tidewater.operators import merge, quality
from tidewater.session import run_together
from tidewater.sources.warehouse import Version, Warehouse

FACTS = ("fct_leads", "fct_sales")


@dataclass
class TableState:
    """The new state of one table in a run."""

    frame: DataFrame
    paths: tuple[str, ...]
    rows: int
    # Facts only: the rows this run adds, and whether stored rows with the same keys are replaced.
    delta: DataFrame | None = None
    delta_rows: int = 0
    replaces: bool = False
    # Not written yet: ``paths`` is empty and ``rows`` an upper bound.
    pending: bool = False


def _parents(table: str, states: dict[str, TableState], facts: bool = True, dims: bool = True) -> list[tuple]:
    """The parents of a table, those that are facts, dimensions, or both."""
    return [
        (column, states[parent].frame, parent_column, states[parent].rows)
        for child, column, parent, parent_column in model.FOREIGN_KEYS
        if child == table and (facts if parent in FACTS else dims)
    ]


def _memo_key(wh: Warehouse, table: str, states: dict[str, TableState]) -> tuple | None:
    """The folders that decide a table's result; None when any is not written yet, or not by the warehouse and may change."""
    parents = sorted({parent for child, _, parent, _ in model.FOREIGN_KEYS if child == table})
    involved = [states[t] for t in (table, *parents)]
    if any(s.pending or any(not p.startswith(f"{wh.root}/") for p in s.paths) for s in involved):
        return None
    return (table, *[s.paths for s in involved])


def _violating(table: str, frame: DataFrame, states: dict[str, TableState], rows: int | None) -> DataFrame:
    return quality.violating_rows(frame, model.PRIMARY_KEYS[table], model.REQUIRED_COLUMNS.get(table), _parents(table, states), rows)


@dataclass
class StoredFaults:
    """What is known of a published fact version: its rows with a lasting fault, and whether all others passed every check."""

    passed: bool
    rows: DataFrame
    count: int = 0


def stored_faults(wh: Warehouse, table: str, published: dict[str, TableState]) -> StoredFaults:
    """The rows of the published version of a fact with a bad key, a missing required value or an unknown lead.

    They are found at the first call for a version and kept with it.
    """
    version = wh.current(table)
    empty = wh.read_paths(table, [])
    if version is None:
        return StoredFaults(True, empty)
    record = wh.check_record(table, version.number)
    if record is None:
        state = published[table]
        links = _parents(table, published, dims=False)
        bad = quality.violating_rows(state.frame, model.PRIMARY_KEYS[table], model.REQUIRED_COLUMNS.get(table), links, state.rows)
        folder, n = wh.write_data(f"{table}/_violators", bad)
        wh.save_check_record(table, version.number, n, folder)
        record = {"violations": n, "folder": folder}
    if record["folder"] is None:
        return StoredFaults(True, empty)
    return StoredFaults(record.get("rest_passed", False), wh.read_paths(table, [record["folder"]]), int(record["violations"]))


def published_states(wh: Warehouse) -> dict[str, TableState]:
    """The published state of every warehouse table."""
    states = {}
    for table in model.WAREHOUSE_TABLES:
        v = wh.current(table)
        states[table] = TableState(wh.read(table), tuple(v.paths) if v else (), v.rows if v else 0)
    return states


def record_change(wh: Warehouse, before: Version | None, after: Version, delta: DataFrame, delta_rows: int) -> None:
    """Keeps the check result of a fact version that a job published without the checks of a daily load.

    ``delta`` are the rows it inserted or replaced. Only they and the rows
    that broke a rule in the version ``before`` are read, so the next daily
    load need not check the fact as a whole. Where that version was never
    checked, or a parent table is missing, nothing is known and nothing kept.
    """
    table = after.table
    record = {"violations": 0, "folder": None} if before is None else wh.check_record(table, before.number)
    parents = {parent for child, _, parent, _ in model.FOREIGN_KEYS if child == table}
    if record is None or any(wh.current(p) is None for p in parents):
        return
    key = model.PRIMARY_KEYS[table]
    rows = delta
    if record["folder"]:
        old = wh.read_paths(table, [record["folder"]])
        rows = merge.without_keys(old, delta.select(key).distinct(), key, delta_rows).unionByName(delta)
    bad = _violating(table, rows, published_states(wh), int(record["violations"]) + delta_rows)
    folder, n = wh.write_data(f"{table}/_violators", bad)
    passed = record["folder"] is None or record.get("rest_passed", False)
    wh.save_check_record(table, after.number, n, folder if n or not passed else None, passed)


def unlinked_stored_rows(table: str, stored: DataFrame, faults: StoredFaults, states: dict[str, TableState]) -> DataFrame:
    """Key columns of the other stored rows of a fact that name a missing row of a dimension in ``states``."""
    key, links = model.PRIMARY_KEYS[table], _parents(table, states, facts=False)
    found = quality.unlinked_rows(stored.select(key, *[column for column, *_ in links]), links).select(key, *[column for column, *_ in links])
    return merge.without_keys(found.where(F.col(key).isNotNull()), faults.rows.select(key).distinct(), key, faults.count)


def check_new_state(
    wh: Warehouse,
    states: dict[str, TableState],
    published: dict[str, TableState],
    full: bool,
    sizes_of: dict[str, DataFrame] | None = None,
    remember: bool = True,
    tables: tuple[str, ...] = tuple(model.WAREHOUSE_TABLES),
) -> tuple[dict[str, int], dict[str, int]]:
    """Rows of each table's new state breaking a rule (each row once), and the sizes of ``sizes_of``.

    ``full`` forces a full check of the facts (needed when parents may have
    lost keys, as when reference dimensions are rebuilt). Everything not
    remembered is counted in one Spark job; ``remember=False`` counts everything.
    Only ``tables`` are checked.
    """
    parts = []
    violations: dict[str, int] = {}
    keys = {t: _memo_key(wh, t, states) for t in tables}
    if remember:
        violations = {t: wh.checked[k] for t, k in keys.items() if k in wh.checked}
    to_check = [t for t in tables if t not in violations]
    # The faults of both facts are independent jobs, so they run side by side.
    incremental = [t for t in to_check if t in FACTS and not full]
    stored = dict(zip(incremental, run_together(*[lambda t=t: stored_faults(wh, t, published) for t in incremental])))

    def count(table: str, bad: DataFrame) -> None:
        parts.append(bad.agg(F.count(F.lit(1)).alias("n")).select(F.lit("violations").alias("kind"), F.lit(table).alias("name"), "n"))

    for table in to_check:
        state = states[table]
        if table not in stored:
            count(table, _violating(table, state.frame, states, state.rows))
            continue
        key, faults = model.PRIMARY_KEYS[table], stored[table]
        batch = state.delta.select(key).distinct() if state.delta is not None and state.replaces else None
        kept = faults.rows if batch is None else merge.without_keys(faults.rows, batch, key, state.delta_rows)
        candidates = kept if state.delta is None else kept.unionByName(state.delta)
        count(table, _violating(table, candidates, states, faults.count + state.delta_rows))
        if not faults.passed:
            unlinked = unlinked_stored_rows(table, published[table].frame, faults, states)
            count(table, unlinked if batch is None else merge.without_keys(unlinked, batch, key, state.delta_rows))
    for name, df in (sizes_of or {}).items():
        parts.append(df.agg(F.count(F.lit(1)).alias("n")).select(F.lit("size").alias("kind"), F.lit(name).alias("name"), "n"))
    sizes: dict[str, int] = {}
    if parts:
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        for r in union.collect():
            if r["kind"] == "violations":
                violations[r["name"]] = violations.get(r["name"], 0) + int(r["n"])
            else:
                sizes[r["name"]] = int(r["n"])
    wh.checked.update({keys[t]: violations[t] for t in to_check if keys[t] is not None})
    return violations, sizes
