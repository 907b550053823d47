"""Loads that stop half way, arrive in pieces or out of order end like one full load.

All rows are made up for these tests.
"""

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from golden import T0, sources, ts
from provender import jobs, schemas
from provender.functions.documents import parse_bonus_transactions
from provender.plans import dds, marts
from provender.plans.warehouse import Warehouse
from provender.session import new_run_folder
from provender.sources.documents import read_document_export
from provender.streaming import jobs as streams


def fresh(spark):
    return Warehouse(spark, new_run_folder(spark, "restart"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def full(spark):
    wh = fresh(spark)
    wh.run(sources(spark), T0)
    return wh


@pytest.mark.parametrize("step", ["load_fact", "load_marts"])
def test_a_stopped_run_loses_nothing(spark, full, monkeypatch, step):
    world, wh = sources(spark), fresh(spark)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            wh.run(world, T0)
    wh.run(world, T0)
    for name in ("fct_product_sales", "dm_courier_ledger", "dm_settlement_report"):
        assert rows(wh.table(name)) == rows(full.table(name))


def test_jobs_load_what_changed_in_the_session(spark, tmp_path):
    folder, world = str(tmp_path), sources(spark)
    world.map(lambda name, df: df.write.parquet(f"{folder}/{name}.parquet"))
    assert [r.name for r in jobs.stage_bonus_ranks(spark, folder).collect()] == ["Novice"]
    changed = spark.createDataFrame([(1, "Expert", D("5"), D("100")), (2, "Master", D("9"), D("500"))],
                                    schemas.BONUS_RANKS)
    changed.write.mode("overwrite").parquet(f"{folder}/bonus_ranks.parquet")
    assert sorted(r.name for r in jobs.stage_bonus_ranks(spark, folder).collect()) == ["Expert", "Master"]


def test_jobs_see_late_corrected_and_removed_rows(spark, tmp_path):
    folder, world = str(tmp_path), sources(spark)
    late, corrected, removed = 1, 2, 3
    before = world.bonus_outbox.where(F.col("id") != late)
    replace(world, bonus_outbox=before).map(lambda name, df: df.write.parquet(f"{folder}/{name}.parquet"))
    assert jobs.stage_bonus_outbox(spark, folder).count() == before.count()
    value = F.when(F.col("id") == corrected, F.replace("event_value", F.lit('"5"'), F.lit('"6"')))
    now = (world.bonus_outbox.where(F.col("id") != removed)
           .withColumn("event_value", F.coalesce(value, "event_value")))
    now.write.mode("overwrite").parquet(f"{folder}/bonus_outbox.parquet")
    moved = world.order_docs.where("_id <> 'o7'").withColumn(
        "update_ts", F.lit(T0 - dt.timedelta(days=1)).cast("timestamp_ntz"))
    moved.write.mode("overwrite").parquet(f"{folder}/order_docs.parquet")
    found = jobs.stage_bonus_outbox(spark, folder)
    assert rows(found) == rows(now.select(found.columns)) != rows(world.bonus_outbox.select(found.columns))
    assert {(r.object_id, r.update_ts) for r in jobs.stage_order_documents(spark, folder).collect()} == {
        (r["_id"], r.update_ts) for r in moved.collect()}


def test_streamed_ledger_follows_corrections(spark):
    world, wh = sources(spark), fresh(spark)
    streams.prepare_static(wh, world)
    last = {}

    def micro_batch(orders=None, outbox=None, deliveries=None):
        given = {"orders": (orders, world.order_docs), "outbox": (outbox, world.bonus_outbox),
                 "deliveries": (deliveries, world.delivery_feed)}
        batch = streams._union_streams({k: like.limit(0) if df is None else df for k, (df, like) in given.items()})
        streams._ingest(wh, batch, set(given))
        streams._refresh(wh, world, streamed_deliveries=True)
        wh.refresh_ledger_groups()
        ledger = {r[1]: r for r in rows(wh.table("dm_courier_ledger"))}
        now = {r[1]: r for r in rows(marts.courier_ledger(wh.ledger_input()))}
        kept = {k: r for k, r in last.items() if k not in now}  # a courier-month without orders keeps its row
        assert ledger == now | kept
        wh.release()
        last.update(ledger)
        return ledger

    assert micro_batch(deliveries=world.delivery_feed) == {}
    first = micro_batch(orders=world.order_docs, outbox=world.bonus_outbox)
    assert set(first) == {"c1", "c2", "c3"}
    changed = world.delivery_feed.where("delivery_id = 'd3'")
    later = changed.withColumns({"courier_id": F.lit("c4"), "tip_sum": F.lit(D("7.00")).cast("decimal(14,2)"),
                                 "fetched_at": F.lit(T0 + dt.timedelta(days=1)).cast("timestamp_ntz")})
    found = micro_batch(deliveries=later)
    assert set(found) == {"c1", "c2", "c3", "c4"} and D("7.00") in found["c4"] and found["c2"] == first["c2"]
    older = changed.withColumn("fetched_at", F.lit(T0 + dt.timedelta(hours=1)).cast("timestamp_ntz"))
    assert micro_batch(deliveries=older) == found


def test_rank_pages_advance_after_a_full_copy(spark):
    wh = fresh(spark)
    ranks = spark.createDataFrame([(i, f"r{i}", D("0"), D("0")) for i in (1, 2, 3)], schemas.BONUS_RANKS)
    wh.stage_ranks(ranks)
    assert [r.id for _ in range(4) for r in wh.stage_ranks_by_id(ranks).collect()] == [1, 2, 3]


def test_dates_of_replaced_final_versions_are_kept(spark):
    world, wh = sources(spark), fresh(spark)
    old = world.order_docs.where("_id = 'o1'").withColumns({
        "date": F.lit(ts("2022-09-09 09:09:00")).cast("timestamp_ntz"),
        "update_ts": F.lit(T0 - dt.timedelta(days=1)).cast("timestamp_ntz")})
    wh.stage_all(replace(world, order_docs=world.order_docs.unionByName(old)), T0)
    wh.load_timestamps(world.delivery_feed)
    assert wh.table("dm_timestamps").where("ts = timestamp_ntz'2022-09-09 09:09:00'").count() == 1


def events(spark, *payloads):
    return spark.createDataFrame([(i, T0 + dt.timedelta(hours=i), "bonus_transaction", p)
                                  for i, p in enumerate(payloads)], schemas.BONUS_OUTBOX)


def test_the_latest_event_counts_even_without_payments(spark):
    paid = '{"order_id": "o", "product_payments": [{"product_id": "p", "quantity": "2.0"}]}'
    assert dds.latest_bonus_payments(events(spark, paid)).count() == 1
    for later in ('{"order_id": "o", "product_payments": []}', '{"order_id": "o"}'):
        assert dds.latest_bonus_payments(events(spark, paid, later)).count() == 0
    assert [r.quantity for r in parse_bonus_transactions(events(spark, paid)).collect()] == [2]


def test_payouts_are_rounded_once(spark):
    line = spark.createDataFrame(
        [("c", "n", 2022, 10, 1, 1, D("3000.09999"), 3, D("0"))],
        "courier_id string, courier_name string, settlement_year smallint, settlement_month smallint, "
        "order_sk long, lines long, order_total decimal(29,5), rate int, tip_sum decimal(14,2)")
    for ledger in (marts.courier_ledger, marts.courier_ledger_per_order):
        row = ledger(line).first()
        assert (row.courier_order_sum, row.courier_reward_sum) == (D("150.00"), D("150.00"))


def test_nested_document_values(spark, tmp_path):
    (tmp_path / "orders.json").write_text(
        '{"_id": {"$oid": "o1"}, "date": {"$date": "2022-10-01T12:00:00.25Z"}, "restaurant": {"id": {"$oid": "r1"}},'
        ' "statuses": [{"status": "OPEN", "dttm": {"$date": "2022-10-01T12:00:01Z"}}]}')
    row = read_document_export(spark, str(tmp_path), schemas.ORDER_DOC).first()
    assert (row["_id"], row.restaurant.id, row.date) == ("o1", "r1", ts("2022-10-01 12:00:00.250"))
    assert row.statuses[0].dttm == ts("2022-10-01 12:00:01")
