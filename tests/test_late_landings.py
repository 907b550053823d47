"""Delivery landings that reach the stream in any order.  All rows are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest

from golden import T0, sources
from provender import schemas
from provender.plans.warehouse import Warehouse
from provender.session import new_run_folder
from provender.streaming import jobs as streams


def landing(delivery, hour, rate):
    return "o1", T0, delivery, "c1", "addr", T0, rate, D("1.00"), T0 + dt.timedelta(hours=hour)


ROWS = [landing("d1", 5, None), landing("d1", 3, 4), landing("d2", 1, 1), landing("d1", 1, 5), landing("d2", 9, 2)]
EXPECTED = [("d1", None, 5, 3), ("d2", 2, 9, 2)]


def test_any_order_repeats_and_restarts_give_the_same_rows(spark, tmp_path):
    # The third batch repeats rows of the first, before and after a restart.
    for name, batches in (("late", [ROWS[:2], ROWS[2:], ROWS[:3]]), ("early", [ROWS[::-1], ROWS[:1], ROWS[3:]])):
        feed, checkpoint = str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")
        wh = Warehouse(spark, new_run_folder(spark, "late"))
        for batch in batches:
            spark.createDataFrame(batch + batch[:1], schemas.DELIVERY_FEED).coalesce(1).write.mode("append").parquet(feed)
            stream = spark.readStream.schema(schemas.DELIVERY_FEED).parquet(feed)
            streams.merge_late_landings(stream, wh, checkpoint).awaitTermination()
        found = wh.store.read("delivery_landings").collect()
        assert sorted((r.delivery_id, r.rate, (r.last_fetched_at - T0).seconds // 3600, r.landings) for r in found) == EXPECTED
    with pytest.raises(ValueError, match="checkpoint"):
        streams.merge_late_landings(stream, wh, str(tmp_path / "other"))


def test_a_replayed_batch_is_not_counted_again(spark, tmp_path, monkeypatch):
    feed, checkpoint = str(tmp_path / "feed"), str(tmp_path / "checkpoint")
    wh = Warehouse(spark, new_run_folder(spark, "late"))
    spark.createDataFrame(ROWS, schemas.DELIVERY_FEED).coalesce(1).write.parquet(feed)
    stream = spark.readStream.schema(schemas.DELIVERY_FEED).parquet(feed)
    release = Warehouse.release

    def stop(self):
        release(self)
        raise RuntimeError("stopped after the write")
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "release", stop)
        with pytest.raises(Exception, match="stopped after the write"):
            streams.merge_late_landings(stream, wh, checkpoint).awaitTermination()
    assert wh.store.read("delivery_landings").count() == 2
    streams.merge_late_landings(stream, wh, checkpoint).awaitTermination()
    assert sorted((r.delivery_id, r.landings) for r in wh.store.read("delivery_landings").collect()) == [("d1", 3), ("d2", 2)]


def test_preparing_a_stream_keeps_no_batches(spark):
    wh = Warehouse(spark, new_run_folder(spark, "static"))
    streams.prepare_static(wh, sources(spark))
    streams.prepare_static(wh, sources(spark))
    assert not wh._kept
