"""Rows that break a constraint reach no table; history grows over several loads.

All rows are made up for these tests.
"""

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from golden import T0, sources, ts
from provender import jobs, schemas
from provender.operators.quality import DataQualityError
from provender.plans.warehouse import Warehouse
from provender.session import new_run_folder

BAD = {
    "bonus_ranks": [(2, "Negative", D("-1"), D("-5")), (3, "Fine", D("1"), D("5"))],
    "courier_feed": [("c9", None, T0)],
    "delivery_feed": [("o7", ts("2022-10-04 08:00:00"), "d9", "c1", "street", ts("2022-10-04 09:00:00"), 6, D("-1"), T0)],
    "bonus_outbox": [(90, T0, "bonus_transaction", "{cut"), (91, ts("2021-12-01 00:00:00"), "bonus_transaction", "[]")],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path, world = str(tmp_path_factory.mktemp("bad")), sources(spark)
    like = {"bonus_ranks": schemas.BONUS_RANKS, "courier_feed": schemas.COURIER_FEED,
            "delivery_feed": schemas.DELIVERY_FEED, "bonus_outbox": schemas.BONUS_OUTBOX}
    world = replace(world, **{n: getattr(world, n).unionByName(spark.createDataFrame(r, like[n])) for n, r in BAD.items()})
    world.map(lambda name, df: df.write.parquet(f"{path}/{name}.parquet"))
    return path


def test_rejected_rows_are_listed_and_reach_no_table(spark, folder, monkeypatch):
    made = []
    monkeypatch.setattr(jobs, "Warehouse", lambda *a, **k: made.append(Warehouse(*a, **k)) or made[-1])
    found = {tuple(r) for r in jobs.guarded_full_load(spark, folder).collect()}
    assert found == {
        ("ranks", "2", "bonus_percent"), ("ranks", "2", "min_payment_threshold"), ("dm_couriers", "c9", "name"),
        ("dm_deliveries", "d9", "rate_range"), ("dm_deliveries", "d9", "tip_negative"),
        ("fct_product_sales", "90", "malformed_json"), ("fct_product_sales", "91", "malformed_json")}
    wh = made[0]
    assert {r.id for r in wh.staged("ranks").collect()} == {1, 3}
    assert not wh.table("dm_couriers").where("courier_id = 'c9'").count() + wh.table("dm_deliveries").where("delivery_id = 'd9'").count()
    with pytest.raises(DataQualityError):
        jobs.guarded_full_load(spark, folder, mode="fail")
    assert not Warehouse(spark, made[1].store.root).has("stg_ranks")


def test_a_bad_row_fails_the_write(spark):
    wh = Warehouse(spark, new_run_folder(spark, "guard"))
    users = spark.createDataFrame([(1, "u1", "n", None), (None, "u2", "n", None)], schemas.DM_USERS)
    with pytest.raises(Exception, match="dm_users: rejected row u2, rule id is null"):
        wh._merge("dm_users", users, ["user_id"])
    assert not wh.has("dm_users")
    wh._merge("dm_users", users.where("id = 1"), ["user_id"])
    assert wh.table("dm_users").count() == 1


def test_menu_history_in_one_load_or_several(spark):
    day = dt.timedelta(days=1)
    menus = [("r1", [("p", "Soup", D("1"), None), ("q", "Tea", D("2"), None)]), ("r1", [("p", "Soup", D("1"), None)]),
             ("r1", None), ("r1", [("p", "Soup", D("3"), None), ("p", "Broth", None, None)]), ("r2", []),
             ("r2", [("p", "Broth", None, None)]), ("r1", [("p", "Soup", D("1"), None)])]
    docs = spark.createDataFrame([(r, "R", menu, T0 + i * day) for i, (r, menu) in enumerate(menus)], schemas.RESTAURANT_DOC)
    expected = [("p", 0, 3, "Soup", "r1"), ("p", 3, 5, "Broth", "r1"), ("p", 5, 6, "Broth", "r2"), ("p", 6, None, "Soup", "r1"),
                ("q", 0, None, "Tea", "r1")]
    at = lambda i: dt.datetime(2099, 12, 31) if i is None else T0 + i * day
    until = lambda cut: docs.where(F.col("update_ts") <= F.lit(T0 + cut * day).cast("timestamp_ntz"))
    late = docs.where(F.col("update_ts") > F.lit(T0 + 3 * day).cast("timestamp_ntz"))
    for parts in ([docs], [until(0), until(2), until(3), docs, docs], [late, until(0), until(3)]):
        wh = Warehouse(spark, new_run_folder(spark, "history"))
        for part in parts:
            wh.stage_documents("restaurants", part, use_cursor=False)
            found = wh.load_menu_history()
        assert sorted((r.product_id, r.active_from, r.active_to, r.product_name, r.restaurant_key) for r in found.collect()) \
            == [(p, at(a), at(b), n, r) for p, a, b, n, r in expected]
