"""Sinks: the layered table store the jobs write to.

A warehouse is a folder ``<root>/<layer>/<table>`` of Parquet datasets.

* ``overwrite``: replaces a table's rows and schema (Silver and Gold).  Each
  write goes to a new version folder, which counts once it has committed, so
  readers keep the last whole version while the next is written and when its
  write fails, and past versions stay readable.  The written row count is
  observed during the write, with no second scan.
* landed tables (Bronze) are appended load by load.  Each load is one
  partition folder ``__load=<run_id>`` written with dynamic partition
  overwrite, so rewriting a load replaces exactly that load; a load belongs
  to the table only once it is recorded in the table's load log, so a load
  cut short by a failure is never read and is replaced on the next run.
* the raw page archive is appended by ``run_date`` and ``endpoint`` and skips
  pages already archived.

With ``database`` set, every table can also be read by name: each layer is a
database ``<database>_<layer>`` of the session's catalog, and a table's entry
is switched to its new version in one step at the end of a write.  One job at
a time writes a layer.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from strata.functions.names import quote
from strata.operators.joins import keyed_join
from strata.sources.tables import list_children, path_exists

LOAD_PARTITION = "__load"

LOAD_LOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("run_id", LongType(), False),
        StructField("status", StringType(), True),
        StructField("pages_kept", IntegerType(), True),
        StructField("rows", LongType(), True),
        StructField("data_atualizacao", TimestampType(), True),
        StructField("fingerprint", LongType(), True),
        StructField("written", BooleanType(), True),
        StructField("logged_at", TimestampType(), True),
        # The column that holds each record key of the load.
        StructField("columns", MapType(StringType(), StringType()), True),
    ]
)

#: Log entries read one by one before they are written together.
LOG_ENTRIES = 64


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written, counted
    by an observation on the write itself.  A partitioned write is first
    rebalanced by its partition columns, so each partition folder gets a few
    well-sized files (adaptive execution splits a hot partition value over
    several tasks) instead of one small file per task."""
    obs = Observation()
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return int(obs.get["rows"])


def archive_pages(spark: SparkSession, pages: DataFrame, archive: str) -> None:
    """Append page requests to an archive partitioned by ``run_date`` and
    ``endpoint``, skipping any page its run already holds.

    A run stays in the folder of the date it was first archived under, so a
    late page that was requested earlier moves no rows.  Readers take the
    run's date from its requests, not from the folder."""
    new = pages
    if path_exists(spark, f"{archive}/_SUCCESS"):
        runs = pages.agg(F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run")).first()
        have = spark.read.parquet(archive).where(F.col("run_id").between(runs.first_run, runs.last_run))
        new = keyed_join(pages, have.select("run_id", "page_id"), ["run_id", "page_id"], "left_anti")
        folders = have.groupBy("run_id").agg(F.min("run_date").alias("folder_date"))
        new = (
            keyed_join(new, folders, "run_id", "left")
            .withColumn("run_date", F.coalesce("folder_date", "run_date"))
            .drop("folder_date")
        )
    new.hint("rebalance", "run_date", "endpoint").write.mode("append").partitionBy("run_date", "endpoint").parquet(archive)


@dataclass
class Warehouse:
    """A folder of layered tables.  Whole tables (Silver, Gold) are stored
    in ``fmt`` (Parquet by default; ``delta`` when the Delta Lake package is
    on the classpath, which keeps versions of its own)."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    database: str | None = None

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    # Tables by name ---------------------------------------------------------

    def name(self, layer: str, table: str) -> str:
        return f"{quote(f'{self.database}_{layer}')}.{quote(table)}"

    def listed(self, layer: str) -> list[str]:
        """Tables of a layer that the catalog lists."""
        if not self.spark.catalog.databaseExists(f"{self.database}_{layer}"):
            return []
        return sorted(t.name for t in self.spark.catalog.listTables(f"{self.database}_{layer}") if not t.isTemporary)

    def _enter(self, layer: str, table: str, query: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(f'{self.database}_{layer}')}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, table)} AS {query}")

    def keep_listed(self, layer: str, tables: list[str]) -> None:
        """Take all other tables of a layer out of the catalog; their files stay."""
        for table in set(self.listed(layer)) - set(tables):
            self.spark.sql(f"DROP VIEW {self.name(layer, table)}")

    def enter_landed(self, layer: str = "bronze") -> None:
        """Bring the catalog's landed tables up to their recorded loads."""
        loads = self.landed_runs(layer)
        for table, runs in loads.items():
            names = ", ".join(quote(c) for c in self.read_landed(table, layer, runs).columns if c != LOAD_PARTITION)
            source = f"parquet.{quote(self.path(layer, table))} WITH ('mergeSchema' = 'true')"
            self._enter(layer, table, f"SELECT {names} FROM {source} WHERE {LOAD_PARTITION} IN ({', '.join(map(str, runs))})")
        self.keep_listed(layer, list(loads))

    # Whole-table layers (Silver, Gold) -----------------------------------

    def versions(self, layer: str, table: str) -> list[str]:
        """The whole versions of a table, oldest first."""
        base = self.path(layer, table)
        found = sorted(v for v in list_children(self.spark, base) if v.startswith("version-"))
        return [v for v in found if path_exists(self.spark, f"{base}/{v}/_SUCCESS")]

    def has(self, layer: str, table: str) -> bool:
        if self.fmt == "delta":
            return path_exists(self.spark, f"{self.path(layer, table)}/_delta_log")
        return bool(self.versions(layer, table))

    def read(self, layer: str, table: str, version: str | None = None) -> DataFrame:
        """The table's latest version, or the one named."""
        if self.fmt == "delta":
            return self.spark.read.format(self.fmt).load(self.path(layer, table))
        if self.database and version is None:
            return self.spark.table(self.name(layer, table))
        version = version or (self.versions(layer, table) or [None])[-1]
        if version is None:
            raise FileNotFoundError(f"{layer} table {table} has no whole version")
        return self.spark.read.parquet(f"{self.path(layer, table)}/{version}")

    def tables(self, layer: str) -> list[str]:
        if self.database:
            return self.listed(layer)
        return sorted(t for t in list_children(self.spark, f"{self.root}/{layer}") if self.has(layer, t))

    def overwrite_observed(self, df: DataFrame, layer: str, table: str, metrics: list) -> dict:
        """Replace a table's rows and schema, computing ``metrics`` (named
        aggregate columns) on the rows as they are written; returns them with
        ``__rows``, the rows written, and ``__version``."""
        obs = Observation()
        writer = df.observe(obs, F.count(F.lit(1)).alias("__rows"), *metrics).write.format(self.fmt)
        if self.fmt == "delta":
            writer.mode("overwrite").option("overwriteSchema", "true").save(self.path(layer, table))
            return dict(obs.get)
        begun = [v for v in list_children(self.spark, self.path(layer, table)) if v.startswith("version-")]
        number = max((int(v.split("-")[1]) for v in begun), default=0) + 1
        version = f"version-{number:010d}-{uuid.uuid4().hex[:8]}"
        writer.save(f"{self.path(layer, table)}/{version}")
        if self.database:
            self._enter(layer, table, f"SELECT * FROM parquet.{quote(f'{self.path(layer, table)}/{version}')}")
        return {**obs.get, "__version": version}

    def overwrite(self, df: DataFrame, layer: str, table: str) -> int:
        """Replace a table's rows and schema; returns the rows written."""
        return int(self.overwrite_observed(df, layer, table, [])["__rows"])

    # Landed tables (Bronze) ---------------------------------------------

    def _log_path(self, layer: str) -> str:
        return f"{self.root}/{layer}/_loads"

    def load_log(self, layer: str = "bronze") -> DataFrame:
        """The latest log entry of every load ever recorded: ``(table_name,
        run_id, status, pages_kept, rows, data_atualizacao, fingerprint,
        written, logged_at)``.
        A load belongs to its table when its latest entry says ``written``."""
        entries = self._log_entries(layer)
        w = Window.partitionBy("table_name", "run_id").orderBy(F.col("logged_at").desc())
        return entries.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")

    def written_loads(self, layer: str = "bronze") -> DataFrame:
        """Loads whose latest entry says they are in their table."""
        return self.load_log(layer).where(F.col("written"))

    def _log_part(self, layer: str) -> str:
        """The newest part of the log.  It starts with all that was known
        before, so older parts need not be read."""
        path = self._log_path(layer)
        for part in sorted((p for p in list_children(self.spark, path) if p.startswith("part-")), reverse=True):
            if path_exists(self.spark, f"{path}/{part}/known/_SUCCESS"):
                return f"{path}/{part}"
        return f"{path}/part-{0:010d}"

    def _log_folders(self, layer: str) -> list[str]:
        part = self._log_part(layer)
        return [f"{part}/{e}" for e in list_children(self.spark, part) if path_exists(self.spark, f"{part}/{e}/_SUCCESS")]

    def _log_entries(self, layer: str) -> DataFrame:
        done = self._log_folders(layer)
        if not done:
            return self.spark.createDataFrame([], LOAD_LOG_SCHEMA)
        return self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(*done)

    def record_loads(self, entries: DataFrame | None, layer: str = "bronze") -> None:
        """Record decided loads, if any.  Each call writes its own small entry folder,
        so concurrent writers never share a commit folder; an entry counts
        once its write has committed."""
        if entries is None:
            return
        entry = f"{self._log_part(layer)}/{uuid.uuid4().hex}"
        entries.select(*[f.name for f in LOAD_LOG_SCHEMA.fields]).coalesce(1).write.parquet(entry)

    def compact_log(self, layer: str = "bronze") -> None:
        """Start a new part of the log with the latest entry of every load
        once the present part has many, so that reading it stays quick."""
        if len(self._log_folders(layer)) > LOG_ENTRIES:
            number = int(self._log_part(layer).rsplit("-", 1)[1]) + 1
            known = f"{self._log_path(layer)}/part-{number:010d}/known"
            self.load_log(layer).coalesce(1).write.mode("overwrite").parquet(known)

    def write_loads(self, df: DataFrame, layer: str, table: str, load_column: str = "run_id") -> int:
        """Write the loads in ``df`` (one per value of ``load_column``) into the
        landed table, replacing those loads' partitions only."""
        out = df.withColumnRenamed(load_column, LOAD_PARTITION)
        return write_counted(out, self.path(layer, table), partition_by=[LOAD_PARTITION])

    def landed_runs(self, layer: str = "bronze") -> dict[str, list[int]]:
        """The loads in each landed table, from one read of the log (one row
        per load)."""
        out: dict[str, list[int]] = {}
        for r in self.written_loads(layer).select("table_name", "run_id").collect():
            out.setdefault(r.table_name, []).append(r.run_id)
        return {t: sorted(v) for t, v in out.items()}

    def landed_tables(self, layer: str = "bronze") -> list[str]:
        return sorted(self.landed_runs(layer))

    def read_landed(self, table: str, layer: str = "bronze", runs: list[int] | None = None) -> DataFrame | None:
        """A landed table: the union of its recorded loads, with the union of
        their columns (absent columns read as NULL)."""
        runs = self.landed_runs(layer).get(table, []) if runs is None else runs
        if not runs:
            return None
        base = self.path(layer, table)
        paths = [f"{base}/{LOAD_PARTITION}={r}" for r in sorted(runs)]
        return self.spark.read.option("mergeSchema", "true").parquet(*paths)
