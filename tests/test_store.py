"""Snapshots and buckets of the table store, on rows made up for these tests."""

import os
import time
from glob import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from provender.operators.upsert import upsert
from provender.plans.warehouse import Warehouse
from provender.session import new_run_folder
from provender.store import TableStore


@pytest.fixture
def root(spark):
    return new_run_folder(spark, "store")


def numbers(spark, ids, value):
    return spark.createDataFrame([(i, value) for i in ids], "id long, value string")


def put(store, batch, name="t"):
    return store.merge(name, batch, ["id"], lambda stored: upsert(stored, batch, ["id"]))


def content(store, name="t"):
    return {r.id: r.value for r in store.read(name).collect()}


def test_readers_see_whole_runs_only(spark, root):
    store = TableStore(spark, root)
    with store.run():
        put(store, numbers(spark, range(3), "a"))
        store.write_state("cursors", {"id": 2})
    reader = TableStore(spark, root)
    with pytest.raises(RuntimeError, match="broken off"), store.run():
        put(store, numbers(spark, range(9), "b"))
        store.append("log", numbers(spark, [1], "b"), "load", 1)
        store.write_state("cursors", {"id": 8})
        reader.refresh()
        assert content(reader) == dict.fromkeys(range(3), "a")
        raise RuntimeError("broken off")
    for seen in (store, reader, TableStore(spark, root)):
        assert content(seen) == dict.fromkeys(range(3), "a")
        assert seen.read_state("cursors") == {"id": 2} and seen.read_appended("log") is None
    with store.run():
        put(store, numbers(spark, [2], "c"))
        store.append("log", numbers(spark, [1], "c"), "load", 1)
    assert content(reader) == dict.fromkeys(range(3), "a")  # until it asks for the new one
    reader.refresh()
    assert content(reader) == {0: "a", 1: "a", 2: "c"}
    assert reader.read_appended("log", after=0).count() == 1 and reader.read_appended("log", after=1).count() == 0


def test_a_run_keeps_only_what_is_named_when_swept(spark, root):
    store = TableStore(spark, root)
    put(store, numbers(spark, range(3), "a"))
    first = store.folders("t")
    with store.run():
        store.scratch(numbers(spark, [1], "x"))
        put(store, numbers(spark, [1], "b"))
        put(store, numbers(spark, [2], "c"))
        store.sweep()
        left = [f"{root}/{name}/{f}" for name in ("t", "_work") for f in os.listdir(f"{root.removeprefix('file://')}/{name}")]
        assert sorted(left) == sorted(first + store.folders("t"))  # readers may still need the first one
        assert content(store) == {0: "a", 1: "b", 2: "c"}


def test_old_versions_are_removed(spark, root):
    store = TableStore(spark, root)
    for i in range(6):
        with store.run():
            put(store, numbers(spark, range(3), "x"))
            put(store, numbers(spark, range(3), str(i)))
    assert len(os.listdir(f"{root}/t")) == 2  # this run's and the one before
    other = TableStore(spark, root)
    with other.run():
        put(other, numbers(spark, range(3), "other"))
    assert len(os.listdir(f"{root}/t")) == 3  # only what a store wrote itself is removed


def test_a_merge_writes_only_the_buckets_it_touches(spark, root):
    store = TableStore(spark, root, bucket_bytes=20_000)
    rows = spark.range(40_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("value"))
    store.write("t", rows)
    put(store, numbers(spark, [5], "new"))  # now the table is split
    before = set(store.folders("t"))
    assert len(before) >= 64
    put(store, numbers(spark, [7, 50_000], "new"))
    after = set(store.folders("t"))
    assert 1 <= len(after - before) <= 2 and len(before - after) == len(after - before)
    found = content(store)
    assert len(found) == 40_001 and {i for i, v in found.items() if v == "new"} == {5, 7, 50_000}
    put(store, numbers(spark, [], "none"))
    assert set(store.folders("t")) == after
    small = TableStore(spark, root, bucket_bytes=5_000)
    put(small, numbers(spark, [8], "new"))  # the buckets have outgrown their size
    assert len(small.folders("t")) >= 2 * len(after) and len(content(small)) == 40_001


def test_a_write_leaves_no_shuffle_files(spark, root):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(disk.getAllFiles())
                     if f.getName().startswith("shuffle_")}
    before = files()
    TableStore(spark, root).write("t", spark.range(1000).groupBy((F.col("id") % 100).alias("id")).count())
    end = time.time() + 10
    while files() - before and time.time() < end:
        time.sleep(0.1)
    assert not files() - before


def shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in manager.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}


def test_a_write_from_another_session_leaves_no_shuffle_files(spark, root):
    # The micro-batches of a stream belong to a session of their own.
    rows = spark.newSession().range(1000).selectExpr("id % 7 AS id").groupBy("id").count()
    before = shuffle_files(spark)
    TableStore(spark, root).write("t", rows)
    assert shuffle_files(spark) <= before


def test_small_kept_batches_have_few_partitions(spark, root):
    wh = Warehouse(spark, root)
    with wh.one_run():
        kept = wh._measured(spark.range(1000).selectExpr("id % 7 AS id").groupBy("id").count())
        assert kept.count() == 7 and kept.rdd.getNumPartitions() == 1


def test_a_large_file_can_be_split_among_tasks(spark, root):
    store = TableStore(spark, root)
    store.write("t", spark.range(0, 50_000, 1, 1).select("id", F.expr("randstr(1000, 1)").alias("value")))
    [file] = glob(f"{store.folders('t')[0].removeprefix('file:')}/*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 1
