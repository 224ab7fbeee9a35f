"""A warehouse of Parquet tables whose versions are published atomically.

Layout under the warehouse root, per table::

    <table>/data-<id>/          Parquet written by one Spark job (with _SUCCESS)
    <table>/_commits/<n>.json   version n: the data folders that make it up

A writer first writes a new data folder, which no reader looks at, and then
publishes a version by adding the next commit file (written under a hidden
name, then renamed). Readers take the highest commit, so they see the old or
the new version of a table, never a mix, and a job that stops part-way leaves
only unreferenced folders behind. An upsert publishes a folder holding the
whole new table; an append publishes the previous folders plus the new one,
so stored rows are never rewritten. A missing table reads as empty.

All file-system access goes through Hadoop's FileSystem API, so the same
code works on local disk, HDFS or an object store. One writer per warehouse
is assumed, as with the daily schedule.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater import model
from tidewater.operators.clean import to_table_types

COMMITS = "_commits"
CHECKS = "_verified"
#: Metadata that stays with a table whoever publishes it: the last micro-batch that each stream has written.
STREAM_BATCHES = "stream_batch"


@dataclass(frozen=True)
class Version:
    """A table version: its number, data folders and row count."""

    table: str
    number: int
    paths: tuple[str, ...]
    rows: int
    meta: dict = field(default_factory=dict)


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, ddl: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ddl = dict(model.WAREHOUSE_DDL if ddl is None else ddl)
        self.ddl.update(model.STAGING_DDL)
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)
        self._io = jvm.org.apache.commons.io.IOUtils
        self._frames: dict[tuple, DataFrame] = {}
        #: Violations by table and the folders that decide them.
        self.checked: dict[tuple, int] = {}

    # -- file helpers -------------------------------------------------------

    def _path(self, *parts: str):
        return self._Path("/".join([self.root, *parts]))

    def _read_text(self, path) -> str:
        stream = self._fs.open(path)
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_new_file(self, folder, name: str, text: str) -> None:
        """Write ``text`` as ``folder/name``, visible only once complete."""
        self._fs.mkdirs(folder)
        final = self._Path(folder, name)
        if self._fs.exists(final):
            raise RuntimeError(f"{final} already exists; another writer published first")
        hidden = self._Path(folder, f".{name}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(hidden, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(hidden, final):
            raise RuntimeError(f"could not publish {final}")

    # -- reading ------------------------------------------------------------

    def current(self, table: str) -> Version | None:
        """The published version of ``table``, or None when it has none."""
        folder = self._path(table, COMMITS)
        if not self._fs.exists(folder):
            return None
        numbers = []
        for status in self._fs.listStatus(folder):
            name = status.getPath().getName()
            if name.endswith(".json") and not name.startswith("."):
                numbers.append(int(name[: -len(".json")]))
        if not numbers:
            return None
        n = max(numbers)
        body = json.loads(self._read_text(self._Path(folder, f"{n:010d}.json")))
        return Version(table, n, tuple(body["paths"]), int(body["rows"]), body.get("meta", {}))

    def rows(self, table: str) -> int:
        v = self.current(table)
        return 0 if v is None else v.rows

    def read_paths(self, table: str, paths: tuple[str, ...] | list[str]) -> DataFrame:
        """The given data folders conformed to the table's columns and types."""
        ddl = self.ddl[table]
        if not paths:
            return self.spark.createDataFrame([], model.schema(ddl))
        key = (table, tuple(paths))
        if key not in self._frames:
            # Folders never change once written, so the conformed frame over
            # them is built (and its schema read from the footers) only once.
            schema = self.spark.read.parquet(*paths).schema
            self._frames[key] = to_table_types(self.spark.read.schema(schema).parquet(*paths), ddl)
        return self._frames[key]

    def read(self, table: str) -> DataFrame:
        """The published version of ``table``; no rows, with the table's schema, when missing."""
        v = self.current(table)
        return self.read_paths(table, () if v is None else v.paths)

    # -- writing ------------------------------------------------------------

    def write_observed(
        self, table: str, df: DataFrame, observe: dict[str, Column] | None = None, partition_by: str | None = None
    ) -> tuple[str, int, dict]:
        """Write ``df`` (already in table shape) to a new, unpublished data folder.

        Returns the folder, its row count and the ``observe`` aggregates, all
        computed during the write itself rather than by a second job.
        ``partition_by`` splits the folder into one subfolder per value.
        """
        folder = f"{self.root}/{table}/data-{uuid.uuid4().hex}"
        seen = Observation(f"rows_{uuid.uuid4().hex}")
        extra = [c.alias(name) for name, c in (observe or {}).items()]
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows"), *extra).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(folder)
        got = seen.get
        return folder, int(got["rows"]), {name: got[name] for name in (observe or {})}

    def write_data(self, table: str, df: DataFrame, partition_by: str | None = None) -> tuple[str, int]:
        """Write ``df`` to a new, unpublished data folder; returns the folder and its row count."""
        folder, rows, _ = self.write_observed(table, df, partition_by=partition_by)
        return folder, rows

    def publish(self, table: str, paths: list[str] | tuple[str, ...], rows: int, meta: dict | None = None) -> Version:
        """Make ``paths`` the next version of ``table`` in one atomic step.

        The positions of streams are carried over, so that a micro-batch is
        not applied again because another job has published in between.
        """
        previous = self.current(table)
        n = 1 if previous is None else previous.number + 1
        lasting = {k: v for k, v in (previous.meta if previous else {}).items() if k == STREAM_BATCHES}
        meta = {**lasting, **(meta or {})}
        body = {"paths": list(paths), "rows": int(rows), "meta": meta}
        self._write_new_file(self._path(table, COMMITS), f"{n:010d}.json", json.dumps(body))
        return Version(table, n, tuple(paths), int(rows), meta)

    def replace(self, table: str, df: DataFrame, meta: dict | None = None, observe: dict[str, Column] | None = None) -> Version:
        """Write ``df`` as the complete new version of ``table`` and publish it.

        Aggregates in ``observe`` are computed during the write and kept in the
        version's metadata.
        """
        shaped = to_table_types(df, self.ddl[table])
        folder, rows, stats = self.write_observed(table, shaped, observe)
        return self.publish(table, [folder], rows, {**(meta or {}), **stats})

    def check_record(self, table: str, number: int) -> dict | None:
        """The stored key-check result of version ``number`` of ``table``, if any."""
        path = self._path(table, CHECKS, f"{number:010d}.json")
        if not self._fs.exists(path):
            return None
        return json.loads(self._read_text(path))

    def save_check_record(self, table: str, number: int, violations: int, folder: str | None, rest_passed: bool = False) -> None:
        """Keep the key-check result of a version: its violation count and a folder of the violating rows.

        ``rest_passed`` says that all rows outside the folder passed every check, those against dimensions too.
        """
        name = f"{number:010d}.json"
        if not self._fs.exists(self._path(table, CHECKS, name)):
            record = {"violations": violations, "folder": folder, "rest_passed": rest_passed}
            self._write_new_file(self._path(table, CHECKS), name, json.dumps(record))

    def adopt(self, table: str, paths: list[str], meta: dict | None = None, observe: dict[str, Column] | None = None) -> Version:
        """Publish existing Parquet files (for example an export of a running warehouse) as a version.

        One job counts the rows and computes the ``observe`` aggregates, which
        are kept in the version's metadata.
        """
        conformed = self.read_paths(table, list(paths))
        aggs = [F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in (observe or {}).items()]]
        row = conformed.agg(*aggs).first()
        stats = {name: row[name] for name in (observe or {})}
        return self.publish(table, list(paths), int(row["rows"]), {**(meta or {}), **stats})


def create(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)
