"""Global order without a single-task sort: gapless numbers and thresholds.

All rows are made up for these tests.
"""

import glob
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from golden import T0
from provender import schemas
from provender.operators.ordering import greatest_bound, numbered, running_balance
from provender.plans import accounts, behaviour, loyalty, payouts
from provender.session import checkpoint_root


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keep small inputs in several ranges, which would otherwise be merged into one."""
    checkpoint_root(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_numbers_follow_the_order_across_files(spark, tmp_path):
    rows = spark.range(20000).select(F.xxhash64("id").alias("k"), "id")
    numbered(rows, ["k"]).write.parquet(str(tmp_path / "out"))
    files = sorted(glob.glob(f"{tmp_path}/out/part-*.parquet"))
    read = [row for f in files for row in pq.read_table(f).to_pylist()]
    assert len(files) > 1
    assert [r["row_no"] for r in read] == list(range(1, 20001))
    assert [r["k"] for r in read] == sorted(r["k"] for r in read)
    assert numbered(rows.limit(0), ["k"]).count() == 0


def test_greatest_bound_equals_brute_force(spark):
    bounds = [(10, 1), (10, 3), (10, 2), (500, 4), (501, 9), (4000, 5), (None, 7)]
    values = [None, -5, 9, 10, 10, 10, 499, 500, 501, 3999, 4000] + list(range(0, 9000, 7))
    found = greatest_bound(spark.createDataFrame([(v,) for v in values], "v long"), "v",
                           spark.createDataFrame(bounds, "bound long, label int"), "bound", "label")
    best = lambda v: max([b for b in bounds if b[0] is not None and b[0] <= v], default=(None, None))[1]
    assert dict(map(tuple, found.collect())) == {v: best(v) for v in values if v is not None}
    assert found.count() == len(set(values) - {None})
    none = greatest_bound(spark.createDataFrame([(1,)], "v long"), "v",
                          spark.createDataFrame([], "bound long, label int"), "bound", "label")
    assert none.collect()[0]["label"] is None


def test_running_balance_equals_brute_force(spark):
    # One account has two thirds of all rows, so it spans several ranges; a row in 50 sets its balance.
    rows = [(0 if i % 3 else i % 40, (i * 7919) % 3001, D(i % 11 - 4) if i % 50 else None, None if i % 50 else D(i % 90))
            for i in range(3001)]
    df = spark.createDataFrame(rows, "account long, at int, change decimal(38,5), setting decimal(38,5)").repartition(8)
    expected, now = {}, {}
    for account, at, change, setting in sorted(rows, key=lambda r: r[1]):
        before = now.get(account, 0)
        now[account] = setting if setting is not None else before + change
        expected[at] = (before, now[account])
    found = running_balance(df, "account", ["at"], "change", "setting")
    assert {r["at"]: (r.balance_before, r.balance) for r in found.collect()} == expected
    assert running_balance(df.limit(0), "account", ["at"], "change", "setting").count() == 0


def test_account_statement(spark):
    pay = lambda order, user, *amounts: '{"order_id": "%s", "user_id": %s, "product_payments": [%s]}' % (
        order, user, ", ".join('{"bonus_grant": %s, "bonus_payment": %s}' % pair for pair in amounts))
    record = lambda user, before, after: '{"user_id": %s, "balance_before": %s, "balance_after": %s}' % (user, before, after)
    rows = [(1, 0, "bonus_transaction", pay("o1", 7, ("5", '"1.5"'), ('"x"', "null"))),
            (2, 1, "user_balance_change", record(7, 4, '"10"')),
            (9, 1, "bonus_transaction", pay("o2", '"7"', ("0", "2"))),
            (3, 2, "bonus_transaction", pay("o3", 7, ("100", "0"))), (4, 3, "bonus_transaction", pay("o3", 8, ("1", "0"))),
            (5, 4, "user_balance_change", record(7, '"none"', 1)), (6, 4, "user_balance_change", record(7, 1, "null")),
            (7, 4, "bonus_transaction", "no JSON"), (8, 5, "bonus_transaction", '{"order_id": "o4", "user_id": 8}')]
    outbox = spark.createDataFrame([(i, T0.replace(hour=h), kind, text) for i, h, kind, text in rows], schemas.BONUS_OUTBOX)
    found = accounts.account_statement(outbox).collect()
    assert sorted((r.account_id, r.event_ts.hour, r.event_id, r.change, r.balance, r.gap) for r in found) == [
        (7, 0, 1, D("3.5"), D("3.5"), None), (7, 1, 2, None, D(10), D("0.5")), (7, 1, 9, D(-2), D(8), None),
        (7, 4, 5, None, D(1), None), (8, 3, 4, D(1), D(1), None), (8, 5, 8, D(0), D(1), None)]


def test_stages_of_orders(spark):
    def order(key, restaurant, stages, version=0):
        return key, T0, "CLOSED", (restaurant,), ("u",), [], stages, T0.replace(hour=version)
    at = lambda second: T0.replace(second=second)
    docs = spark.createDataFrame([
        order("o1", "r", [("OPEN", at(0)), ("OPEN", at(9))]), order("o1", "r", [("DONE", at(7)), ("OPEN", at(0)), None], 1),
        order("o2", "r", [("OPEN", at(1)), ("DONE", at(5)), (None, at(3)), ("LOST", None)]),
        order("o3", None, [("OPEN", at(1)), ("OPEN", at(1)), ("open", at(2))]), order("o4", "r", None)], schemas.ORDER_DOC)
    assert sorted(map(tuple, behaviour.order_stage_times(docs).collect()), key=repr) == sorted([
        ("r", "OPEN", 2, 0, 5.5), ("r", "DONE", 2, 2, None), (None, "OPEN", 2, 0, 0.5), (None, "open", 1, 1, None)], key=repr)


def test_rank_review(spark):
    def order(key, status, user, lines, version=0):
        return key, T0, status, ("r1",), (user,), lines, [], T0.replace(hour=version)
    line = lambda quantity, price: ("p", "p", quantity, price)
    orders = [order("o1", "CLOSED", "u1", [line(2, D("50")), line(2, D("50")), line(None, D("9")), line(1, None)]),
              order("o2", "CLOSED", "u1", [line(9, D("900"))]), order("o2", "CANCELLED", "u1", [line(9, D("900"))], 1),
              order("o3", "CLOSED", "u2", [line(1, D("99.99999"))]), order("o4", "CLOSED", None, [line(1, D("5"))]),
              order("o5", "closed", "u2", [line(1, D("5"))]), order("o6", "CLOSED", "u2", None)]
    events = [(1, '{"user_id": 1, "rank_id": 5}'), (2, '{"user_id": "1", "rank_id": "6"}'), (3, '{"user_id": 1}'),
              (4, "no JSON"), (5, '{"user_id": 2, "rank_id": 1}')]
    review = loyalty.rank_review(
        spark.createDataFrame([(1, "a", D(0), D("10")), (2, "b", D(0), D("200")), (3, "c", D(0), D("200")),
                               (4, "d", D(0), D("200.00001"))], schemas.BONUS_RANKS),
        spark.createDataFrame([(1, "u1"), (2, "u2"), (3, "u1"), (4, None)], schemas.BONUS_USERS),
        spark.createDataFrame([(i, T0, "user_rank", text) for i, text in events] + [
            (9, T0, "other", '{"user_id": 2, "rank_id": 4}')], schemas.BONUS_OUTBOX),
        spark.createDataFrame(orders, schemas.ORDER_DOC))
    assert sorted(map(tuple, review.collect())) == [
        (1, "u1", D("200"), 3, 6), (2, "u2", D("99.99999"), 1, 1), (3, "u1", D("200"), 3, None), (4, None, D(0), None, None)]


def test_register_keeps_odd_amounts_and_sorts_by_code_point(spark, tmp_path):
    ledger = spark.createDataFrame([("b", "B", 2022, 10, D("-1.00")), ("a", None, 2022, 10, D("0.00")), ("Z", "Z", 2022, 10, D("3.00")),
                                    ("z", "z", 2022, 9, D("4.00"))],
                                   "courier_id string, courier_name string, settlement_year smallint, settlement_month smallint, "
                                   "courier_reward_sum decimal(14,2)")
    settlement = spark.createDataFrame([("r2", "R", T0.date(), D("5.00")), ("r1", "R", T0.date(), D("6.00"))],
                                       "restaurant_id string, restaurant_name string, settlement_date date, restaurant_reward_sum decimal(14,2)")
    rows = payouts.write_register(ledger, settlement, str(tmp_path / "register")).collect()
    assert sorted((r.report, r.row_no, r.payee_id, str(r.period_start), r.amount) for r in rows) == [
        ("courier", 1, "z", "2022-09-01", D("4.00")), ("courier", 2, "Z", "2022-10-01", D("3.00")),
        ("courier", 3, "a", "2022-10-01", D("0.00")), ("courier", 4, "b", "2022-10-01", D("-1.00")),
        ("restaurant", 1, "r1", "2022-11-02", D("6.00")), ("restaurant", 2, "r2", "2022-11-02", D("5.00"))]
