"""Bonus payments of orders, on events made up for the tests."""

import datetime as dt

from provender.operators.upsert import changed_rows
from provender.plans import dds
from provender.plans.checks import malformed_events

DAY = dt.datetime(2022, 7, 1)


def events(spark, *payments):
    text = '{"order_id": "o", "product_payments": [%s]}'
    pay = '{"product_id": "%s", "bonus_payment": "%s", "bonus_grant": 1}'
    rows = [(i, DAY, "bonus_transaction", text % ", ".join(pay % p for p in pays)) for i, pays in enumerate(payments)]
    return spark.createDataFrame(rows, "id long, event_ts timestamp_ntz, event_type string, event_value string")


def test_the_last_payment_of_the_latest_event_counts(spark):
    found = dds.latest_bonus_payments(events(spark, [("a", 9)], [("a", 1), ("b", 2), ("a", 3)]))
    assert sorted((r.product_id, int(r.bonus_payment)) for r in found.collect()) == [("a", 3), ("b", 2)]


def test_each_event_is_parsed_once(spark):
    found = dds.latest_bonus_payments(events(spark, [("a", 1)]))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_the_check_for_malformed_events_parses_once_to_filter_and_once_to_tell(spark):
    found = malformed_events(events(spark, [("a", 1)]))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 2


def test_changed_rows_by_version(spark):
    frame = lambda *rows: spark.createDataFrame(rows, "key string, version int, value string")
    stored = frame(("a", 1, "x"), ("b", 1, "x"), ("c", 1, None))
    batch = frame(("a", 2, "x"), ("b", 1, "x"), ("c", 1, "y"), ("d", 1, "x"))
    assert {r.key for r in changed_rows(stored, batch, ["key"], "version").collect()} == {"a", "c", "d"}
