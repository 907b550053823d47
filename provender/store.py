"""Keyed warehouse tables: bucketed Parquet folders under one snapshot per run.

Every write goes to a fresh folder, which nobody reads until a snapshot file
names it.  A snapshot lists the folders of all tables and the saved cursors,
and is put in place by one rename.  So readers see whole runs only, and a run
that breaks off leaves everything as it was.

A table that has outgrown one folder is split by the hash of its key into
buckets of about ``BUCKET_BYTES``.  A merge then reads and writes only the
buckets that its batch touches.

The store assumes one writer.  Folder names, sizes and cursors pass through the
driver; rows don't.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark then removes the shuffle files of a write when it ends, not when the driver collects its garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows of documents take over ten times their room on disk once they are sorted in memory.
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT = "16m"
# Files can only be split between row groups.
SMALL_ROW_GROUPS = {"parquet.block.size": str(16 << 20)}
# Without it, a kept batch has as many partitions as a shuffle, however small they are.
FEW_KEPT_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
SNAPSHOTS = "_snapshots"
BUCKET = "_bucket"
BUCKET_BYTES = 256 << 20


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Have these settings inside, and the former ones again after it."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def sized_tasks(spark: SparkSession):
    """Inside, tasks read little enough of a file to sort its rows in memory, and small kept batches have few partitions."""
    return _settings(spark, {SPLIT_BYTES: SMALL_SPLIT, FEW_KEPT_PARTITIONS: "true"})


class TableStore:
    """A folder of tables, logs and small state objects, as of one snapshot."""

    def __init__(self, spark: SparkSession, root: str, bucket_bytes: int = BUCKET_BYTES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_bytes = bucket_bytes
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        self._in_run = False
        self.refresh()

    # -- snapshots -------------------------------------------------------------

    def refresh(self) -> None:
        """Take over the newest snapshot, e.g. in a reader while another process loads."""
        numbers = []
        folder = self._path_cls(f"{self.root}/{SNAPSHOTS}")
        if self._fs.exists(folder):
            names = [status.getPath().getName() for status in self._fs.listStatus(folder)]
            numbers = [int(n[2:-5]) for n in names if n.startswith("v=") and n.endswith(".json")]
        self._number = max(numbers, default=0)
        self._now = {"tables": {}, "logs": {}, "state": {}}
        if self._number:
            stream = self._fs.open(self._path_cls(f"{self.root}/{SNAPSHOTS}/v={self._number:09d}.json"))
            try:
                self._now = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()

    def _commit(self) -> None:
        if self._in_run:
            return
        part = self._path_cls(f"{self.root}/{SNAPSHOTS}/.part-{uuid.uuid4().hex}")
        out = self._fs.create(part, True)
        try:
            out.write(bytearray(json.dumps(self._now, sort_keys=True).encode()))
        finally:
            out.close()
        self._number += 1
        if not self._fs.rename(part, self._path_cls(f"{self.root}/{SNAPSHOTS}/v={self._number:09d}.json")):
            raise RuntimeError(f"could not save snapshot {self._number} of {self.root}")

    @contextmanager
    def run(self) -> Iterator[None]:
        """All writes inside become visible together at the end, or not at all.

        After that, folders that this store has written itself and that neither
        the new snapshot nor the one before the run names are removed, so readers
        may stay one run behind.  Runs inside a run belong to the outer one.
        """
        if self._in_run:
            yield
            return
        before = self._before = copy.deepcopy(self._now)
        self._in_run = True
        try:
            yield
        except BaseException:
            self._now = before
            raise
        finally:
            self._in_run = False
        if self._now != before:
            self._commit()
        self._remove_unnamed(before)

    def sweep(self) -> None:
        """Inside a run, remove what it has written and replaced again, or written as scratch, so far.

        Frames read from these folders can't be read after that.
        """
        if self._in_run:
            self._remove_unnamed(self._before)

    def _remove_unnamed(self, before: dict) -> None:
        """Remove the folders written by this store that neither ``before`` nor the present snapshot names."""
        for folder in self._made - self._folders(before) - self._folders(self._now):
            self._fs.delete(self._path_cls(folder), True)
            self._made.discard(folder)

    @staticmethod
    def _folders(snapshot: dict) -> set[str]:
        """The written folders a snapshot names; a bucket lies one level below its own."""
        tables = {f.split(f"/{BUCKET}=")[0] for t in snapshot["tables"].values() for f in t["folders"] if f}
        return tables | {f for log in snapshot["logs"].values() for _, f in log["folders"]}

    def _new_folder(self, name: str) -> str:
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        self._made.add(folder)
        return folder

    def _save(self, df: DataFrame, folder: str, *partitions: str) -> None:
        """Write ``df``, and leave no shuffle files behind.

        The settings belong to the session of ``df``: a stream's micro-batches have their own.
        """
        with _settings(df.sparkSession, {DROP_SHUFFLES: "true", SPLIT_BYTES: SMALL_SPLIT}):
            df.write.options(**SMALL_ROW_GROUPS).parquet(folder, partitionBy=[*partitions] or None, compression="zstd")

    # -- tables ------------------------------------------------------------------

    def version(self, name: str) -> int | None:
        """How many times the table was written."""
        return self._now["tables"][name]["version"] if self.exists(name) else None

    def exists(self, name: str) -> bool:
        return name in self._now["tables"]

    def folders(self, name: str) -> list[str]:
        """Where the table's rows lie now: one folder for each bucket that has some."""
        return [f for f in self._now["tables"][name]["folders"] if f]

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """The current rows, or an empty frame of ``schema`` (None without one)."""
        if not self.exists(name):
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self._read(self.folders(name), self._schema(name))

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._now["tables"][name]["schema"])

    def _record(self, name: str, schema: StructType, key: list[str] | None, folders: list, sizes: list[int]) -> DataFrame:
        self._now["tables"][name] = {"version": (self.version(name) or 0) + 1, "schema": schema.jsonValue(),
                                     "key": key, "folders": folders, "sizes": sizes}
        self._commit()
        return self.read(name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table by ``df`` and return a frame that reads it back.

        Reading back cuts the lineage, so later steps never recompute the
        inputs of this table.
        """
        folder = self._new_folder(name)
        self._save(df, folder)
        size = self._fs.getContentSummary(self._path_cls(folder)).getLength()
        return self._record(name, df.schema, None, [folder], [size])

    def forget(self, name: str) -> None:
        """Let the table not exist, as before its first write."""
        del self._now["tables"][name]
        self._commit()

    def merge(self, name: str, keys: DataFrame, key: list[str],
              combine: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Replace the rows that share a bucket with one of ``keys``.

        ``combine`` gets the stored rows of those buckets (None without a table)
        and returns all that belong there now.  A table is bucketed once it is
        larger than ``bucket_bytes``, and bucketed anew, in at least twice as
        many, when its buckets have grown to twice that.
        """
        if not self.exists(name):
            return self.write(name, combine(None))
        table, schema = self._now["tables"][name], self._schema(name)
        size, buckets = sum(table["sizes"]), len(table["folders"])
        if buckets == 1 and size <= self.bucket_bytes:
            return self.write(name, combine(self.read(name)))
        bucket = lambda n: F.pmod(F.xxhash64(*[F.col(c).cast(schema[c].dataType) for c in key]), F.lit(n)).cast("int")
        if table["key"] != key or size > 2 * buckets * self.bucket_bytes:
            buckets = 1 << (-(-size // self.bucket_bytes) - 1).bit_length()
            touched, folders, sizes = None, [None] * buckets, [0] * buckets
            rows = combine(self.read(name))
        else:
            touched = {r[0] for r in keys.select(bucket(buckets).alias(BUCKET)).distinct().collect()}
            if not touched:
                return self.read(name)
            folders, sizes = list(table["folders"]), list(table["sizes"])
            rows = combine(self._read([folders[b] for b in sorted(touched) if folders[b]], schema))
            for b in touched:
                folders[b], sizes[b] = None, 0
        folder = self._new_folder(name)
        # Large buckets are shared out among tasks, by size.
        self._save(rows.withColumn(BUCKET, bucket(buckets)).hint("rebalance", BUCKET), folder, BUCKET)
        for status in self._fs.listStatus(self._path_cls(folder)):
            label = status.getPath().getName()
            if label.startswith(f"{BUCKET}="):
                b = int(label.split("=")[1])
                folders[b] = f"{folder}/{label}"
                sizes[b] = self._fs.getContentSummary(status.getPath()).getLength()
        return self._record(name, rows.schema, key, folders, sizes)

    def scratch(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a fresh folder and read it back; it is removed by ``sweep`` or after the run."""
        folder = self._new_folder("_work")
        self._save(df, folder)
        return self._read([folder], df.schema)

    # -- logs ------------------------------------------------------------------------

    def append(self, name: str, df: DataFrame, column: str, value: int) -> None:
        """Add ``df`` to an append-only log, with ``value`` in ``column`` of all its rows."""
        folder = self._new_folder(name)
        rows = df.withColumn(column, F.lit(value).cast("long"))
        self._save(rows, folder)
        log = self._now["logs"].setdefault(name, {"schema": rows.schema.jsonValue(), "folders": []})
        log["folders"].append([value, folder])
        self._commit()

    def last_appended(self, name: str) -> int | None:
        """The value of the newest rows of a log."""
        log = self._now["logs"].get(name)
        return max(value for value, _ in log["folders"]) if log else None

    def read_appended(self, name: str, after: int | None = None) -> DataFrame | None:
        """A log's rows, or only the folders of those with a value over ``after``."""
        log = self._now["logs"].get(name)
        if log is None:
            return None
        folders = [folder for value, folder in log["folders"] if after is None or value > after]
        return self._read(folders, StructType.fromJson(log["schema"]))

    def forget_log(self, name: str) -> None:
        """Let the log not exist, as before its first rows."""
        del self._now["logs"][name]
        self._commit()

    # -- small driver-side state (cursor maps) ------------------------------------------

    def read_state(self, name: str):
        """The saved state object of ``name`` (None before the first save)."""
        return copy.deepcopy(self._now["state"].get(name))

    def write_state(self, name: str, state) -> None:
        """Save a small JSON state object with the tables, in the same snapshot."""
        self._now["state"][name] = state
        self._commit()
