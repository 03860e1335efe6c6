"""A keyed result table maintained from a stream, safe under replays.

``foreachBatch`` hands every micro-batch to :meth:`KeyedTable.merge`, which
writes the merged table as a new version folder named by the batch id.  A
batch replayed after a failure rewrites the same version, so it is neither
lost nor applied twice; readers use the newest complete version.  The
stream's own checkpoint keeps the source offsets and aggregation state in
the shared folder.

Versions this process wrote are deleted once two newer ones exist (a replay
only ever needs the one before it); versions found on disk from an earlier
run are left alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from strata.sources.tables import delete_folder, list_children, path_exists

VERSION_PREFIX = "v="
#: Input taken by one micro-batch.
BATCH_BYTES = 64 << 30


@dataclass
class KeyedTable:
    spark: SparkSession
    root: str
    keys: list[str]
    keep: int = 2
    _written: list[int] = field(default_factory=list)

    def _versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith(VERSION_PREFIX) and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[len(VERSION_PREFIX):]))
        return sorted(out)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version (older than ``before`` when given)."""
        known = [v for v in self._written if before is None or v < before]
        if known:
            return self.spark.read.parquet(f"{self.root}/{VERSION_PREFIX}{known[-1]}")
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.root}/{VERSION_PREFIX}{versions[-1]}")

    def merge(
        self,
        batch: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write version ``batch_id``: the previous version merged with the
        batch.  By default rows of the batch replace the rows with the same
        keys; ``combine(previous, batch)`` can merge differently."""
        previous = self.read(before=batch_id)
        if combine is not None:
            merged = combine(previous, batch)
        elif previous is None:
            merged = batch
        else:
            on = [previous[k].eqNullSafe(batch[k]) for k in self.keys]
            kept = previous.join(batch.select(*self.keys), on, "left_anti")
            merged = kept.unionByName(batch)
        merged.write.mode("overwrite").parquet(f"{self.root}/{VERSION_PREFIX}{batch_id}")
        self._written = sorted(set(self._written) | {batch_id})
        while len(self._written) > self.keep:
            self._delete(self._written.pop(0))

    def _delete(self, version: int) -> None:
        """Remove a version folder this object wrote earlier in this run."""
        delete_folder(self.spark, f"{self.root}/{VERSION_PREFIX}{version}")


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of table ``name`` in ``base_dir``
    (``<name>.parquet``, a file or a folder of files), with the table's own
    schema.  A micro-batch takes ``files_per_batch`` files, or by default as
    many as hold ``BATCH_BYTES``, so a backlog is worked off in few batches."""
    path = f"{base_dir}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    bound = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*bound)
    if path_exists(spark, f"{path}/_SUCCESS") or _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def run_to_end(query) -> None:
    """Process everything available, then stop (batch-style use of a stream)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


__all__ = ["KeyedTable", "table_stream", "run_to_end"]
