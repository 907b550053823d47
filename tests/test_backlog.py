"""A backlog is drained in batches whose cost doesn't grow with what is staged already."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from provender import schemas
from provender.jobs import backlog_catchup, fresh_warehouse
from provender.operators.cursors import batch_with_ties
from provender.plans.warehouse import STAGED_TABLES

FIRST = dt.datetime(2022, 7, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Ten versions of five orders, made up for the test; the 3rd to 5th tie on their time."""
    rows = [(f"order-{i % 5}", FIRST, "CLOSED", ("r",), ("u",), [], [], FIRST + dt.timedelta(hours=2 if i in (3, 4) else i))
            for i in range(10)]
    path = tmp_path_factory.mktemp("backlog")
    spark.createDataFrame(rows, schemas.ORDER_DOC).write.parquet(f"{path}/order_docs.parquet")
    return str(path)


def staged(wh):
    return sorted(tuple(r) for r in wh.staged("orders").select("object_id", "object_value", "update_ts").collect())


def test_batches_are_merged_once(spark, folder):
    wh = fresh_warehouse(spark)
    batches = [r["rows"] for r in backlog_catchup(spark, folder, 3, wh).orderBy("batch_no").collect()]
    whole = fresh_warehouse(spark)
    whole.stage_documents("orders", spark.read.parquet(f"{folder}/order_docs.parquet"))
    assert batches == [5, 3, 2]
    assert staged(wh) == staged(whole)
    assert wh.store.version(STAGED_TABLES["orders"]) == 1


def test_a_stopped_backlog_goes_on_from_its_cursor(spark, folder):
    wh = fresh_warehouse(spark)
    docs = spark.read.parquet(f"{folder}/order_docs.parquet")
    first, bound = batch_with_ties(docs, "update_ts", FIRST - dt.timedelta(1), 3)
    wh.stage_documents("orders", first, merge=False)
    assert [r["rows"] for r in backlog_catchup(spark, folder, 3, wh).collect()] == [3, 2]
    assert len(staged(wh)) == 5


def test_the_next_load_merges_stored_batches(spark, folder):
    wh = fresh_warehouse(spark)
    docs = spark.read.parquet(f"{folder}/order_docs.parquet")
    wh.stage_documents("orders", docs.where(F.col("_id") == "order-1"), merge=False)
    wh.stage_documents("orders", docs.limit(0))
    assert [r[0] for r in staged(wh)] == ["order-1"]
