"""Operators on small frames built here, checked against brute force."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from provender.functions.documents import parse_bonus_transactions
from provender.functions.money import tier_number
from provender.operators.cursors import batch_with_ties
from provender.operators.keys import dense_keys
from provender.operators.upsert import changed_rows, conform, replace_rows, upsert
from provender.operators.versions import latest_per_key, latest_with_counts
from provender.plans.checks import malformed_events


def test_upsert_inserts_overwrites_and_keeps(spark):
    target = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "k string, v string, w int")
    batch = spark.createDataFrame([("b", None, 9), ("c", "z", 3)], "k string, v string, w int")
    out = upsert(target, batch, ["k"], ["v"])
    rows = {r.k: (r.v, r.w) for r in out.collect()}
    # An incoming null wins for listed columns; unlisted columns keep stored values.
    assert rows == {"a": ("x", 1), "b": (None, 2), "c": ("z", 3)}
    again = {r.k: (r.v, r.w) for r in upsert(out, batch, ["k"], ["v"]).collect()}
    assert again == rows


def test_upsert_never_replaces_newer_version(spark):
    target = spark.createDataFrame([("a", "new", 5)], "k string, v string, t int")
    batch = spark.createDataFrame([("a", "old", 3)], "k string, v string, t int")
    assert upsert(target, batch, ["k"], version="t").collect()[0].v == "new"


def test_replacing_rows_equals_an_upsert_of_all_columns(spark):
    ddl = "k string, t int, v string"
    target = spark.createDataFrame([("a", 5, "x"), ("b", 2, "x"), ("c", 3, "x"), ("d", 1, "x")], ddl)
    batch = spark.createDataFrame([("a", 4, "y"), ("b", 3, None), ("c", 3, "y"), ("e", 1, "y")], ddl)
    for version in (None, "t"):
        kept = []
        got = replace_rows(target, batch, ["k"], version, lambda df: kept.append(df) or df)
        assert sorted(got.collect(), key=str) == sorted(upsert(target, batch, ["k"], version=version).collect(), key=str)
        # Only keys are kept and matched, not whole rows.
        assert [df.columns for df in kept] == [["k", "_newer"]] and kept[0].count() == 3
    assert sorted(r.k for r in changed_rows(target, batch.unionByName(target.where("k = 'd'")), ["k"], "t").collect()) == [
        "a", "b", "c", "e"]


def test_latest_per_key_and_counts(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "y"), ("b", 2, "z")], "k string, t int, v string")
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert latest == {"a": "y", "b": "z"}
    counts = {r.k: (r.versions, r.copies) for r in latest_with_counts(df, ["k"], "t").collect()}
    assert counts == {"a": (2, 3), "b": (1, 1)}


def test_wide_rows_are_reduced_after_their_shuffle_only(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), (None, 2, "z"), ("b", 2, None)], "k string, t int, v string")
    latest = latest_per_key(df, ["k"], ["t"], wide=True)
    assert {r.k: r.v for r in latest.collect()} == {"a": "y", None: "z", "b": None}
    plan = latest._jdf.queryExecution().sparkPlan().toString() + latest._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.rindex("Exchange"):]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle


def test_batch_with_ties_keeps_boundary_rows(spark):
    t = [dt.datetime(2022, 5, 1, 0, 0, s) for s in (1, 2, 2, 2, 3)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(t)], "id int, ts timestamp_ntz")
    batch, bound = batch_with_ties(df, "ts", dt.datetime(2022, 1, 1), 2)
    assert bound == t[1]
    assert sorted(r.id for r in batch.collect()) == [0, 1, 2, 3]
    rest, bound2 = batch_with_ties(df, "ts", bound, 2)
    assert [r.id for r in rest.collect()] == [4] and bound2 == t[4]
    empty, none = batch_with_ties(df, "ts", bound2, 2)
    assert none is None and empty.count() == 0


def test_dense_keys_survive_a_second_run(spark):
    run1 = dense_keys(None, spark.createDataFrame([("b", 2), ("a", 1), ("a", 5)], "k string, t int"),
                      "k", ["t"]).checkpoint(eager=True)
    assert {r.k: r.id for r in run1.collect()} == {"a": 1, "b": 2}
    run2 = dense_keys(run1, spark.createDataFrame([("c", 9), ("d", 7), ("a", 0)], "k string, t int"),
                      "k", ["t"])
    assert {r.k: r.id for r in run2.collect()} == {"a": 1, "b": 2, "d": 3, "c": 4}


def test_tiers_use_the_exact_mean(spark):
    # Mean ratings 3.99, 4.00, 4.49, 4.50, 4.895 and 4.90 as rating sums over counts.
    cases = [(399, 100, 1), (4, 1, 2), (449, 100, 2), (9, 2, 3), (979, 200, 3), (49, 10, 4)]
    df = spark.createDataFrame([(s, n) for s, n, _ in cases], "s long, n long")
    got = [r.t for r in df.select(tier_number(F.col("s"), F.col("n")).alias("t")).collect()]
    assert got == [t for _, _, t in cases]


def test_bonus_payloads_with_quoted_numbers_and_bad_json(spark):
    # Payloads made up for the test, one of them deliberately truncated.
    events = spark.createDataFrame([
        (1, dt.datetime(2022, 5, 1), "bonus_transaction",
         '{"user_id": 7, "order_id": "o1", "product_payments": ['
         '{"product_id": "p1", "quantity": "2", "bonus_payment": "20.00", "bonus_grant": 1.5},'
         '{"product_id": "p2", "bonus_payment": "n/a"}]}'),
        (2, dt.datetime(2022, 5, 1), "bonus_transaction", '{"order_id": "o2", "product_pay'),
        (3, dt.datetime(2022, 5, 1), "user_rank", '{"user_id": 7}'),
        (4, dt.datetime(2022, 5, 1), "bonus_transaction", '{"product_payments": []}'),
    ], "id long, event_ts timestamp_ntz, event_type string, event_value string")
    rows = parse_bonus_transactions(events).orderBy("position").collect()
    assert [(r.event_id, r.position, r.product_id, r.quantity, r.bonus_payment, r.bonus_grant)
            for r in rows] == [(1, 0, "p1", 2, D("20.00000"), D("1.50000")),
                               (1, 1, "p2", None, None, None)]
    assert rows[0].user_id == 7
    bad = {r.id: r.reason for r in malformed_events(events).collect()}
    assert bad == {2: "malformed_json", 4: "no_order_id"}


def test_conform_casts_fills_and_drops(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    target = StructType([StructField("id", LongType()), StructField("note", StringType()),
                         StructField("source", StringType())])
    df = spark.createDataFrame([(1, "x")], "id int, extra string")
    row = conform(df, target, {"source": "api"}).collect()[0]
    assert (row.id, row.note, row.source) == (1, None, "api")
