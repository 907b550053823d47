"""Rule handling and overwrite semantics through whole warehouse runs,
on the hand-written world with a few changed rows (all made up)."""

import dataclasses
import datetime as dt
from decimal import Decimal as D

import pytest

from golden import T0, sources
from provender import schemas
from provender.operators.quality import FAIL, DataQualityError
from provender.plans.checks import data_quality_summary
from provender.plans.warehouse import Warehouse
from provender.session import new_run_folder

LATER = T0 + dt.timedelta(days=1)


def with_rows(spark, src, name, rows):
    df = getattr(src, name)
    extra = spark.createDataFrame(rows, df.schema)
    return dataclasses.replace(src, **{name: df.unionByName(extra)})


def test_fail_mode_stops_on_a_bad_rating(spark):
    src = sources(spark)
    # A made-up correction of delivery d2 with an impossible rating.
    src = with_rows(spark, src, "delivery_feed", [
        ("o2", dt.datetime(2022, 10, 1, 18), "d2", "c1", "addr d2", dt.datetime(2022, 10, 1, 18, 30),
         6, D("20"), LATER)])
    with pytest.raises(DataQualityError):
        Warehouse(spark, new_run_folder(spark, "fail"), mode=FAIL).run(src, LATER)
    wh = Warehouse(spark, new_run_folder(spark, "quarantine"))
    wh.run(src, LATER)
    bad = {(r.source, r.row_key, r.reason) for r in wh.table("quarantine").collect()}
    assert ("delivery", "d2", "rate_range") in bad
    assert "d2" not in {r.delivery_id for r in wh.table("dm_deliveries").collect()}


def test_menu_history_and_renames(spark):
    src = sources(spark)
    # r1 is renamed, drops p2 and reprices p1.
    src = with_rows(spark, src, "restaurant_docs", [
        ("r1", "Restaurant r1 (new)", [("p1", "Блины", D("120.00"), None)], LATER)])
    wh = Warehouse(spark, new_run_folder(spark, "menu"))
    wh.run(src, LATER)
    rest = {r.restaurant_id: r for r in wh.table("dm_restaurants").collect()}
    assert rest["r1"].restaurant_name == "Restaurant r1 (new)" and rest["r1"].active_from == LATER
    prods = {r.product_id: r for r in wh.table("dm_products").collect()}
    assert prods["p1"].product_price == D("120.00000") and prods["p1"].active_from == LATER
    assert prods["p2"].product_price == D("250.50000") and prods["p2"].active_from == T0


def test_later_null_overwrites_a_value(spark):
    src = sources(spark)
    wh = Warehouse(spark, new_run_folder(spark, "nulls"))
    wh.run(src, T0)
    first = {r.user_id: r for r in wh.table("dm_users").collect()}
    # u1's login is removed in a later version.
    src = with_rows(spark, src, "user_docs", [("u1", "Анна Иванова", None, T0, LATER)])
    wh.run(src, LATER)
    users = {r.user_id: r for r in wh.table("dm_users").collect()}
    assert first["u1"].user_login == "anna" and users["u1"].user_login is None
    assert users["u1"].id == first["u1"].id


def test_quality_summary_counts_are_disjoint(spark, data_root):
    import os
    from provender.sources.tables import Sources
    rows = data_quality_summary(Sources.read(spark, os.path.join(data_root, "odd"))).collect()
    assert {r.table_name for r in rows} == {"bonus_outbox", "user_docs", "restaurant_docs",
                                            "order_docs", "courier_feed", "delivery_feed"}
    for r in rows:
        assert r.repeats + r.superseded + r.before_cursor + r.quarantined <= r.rows_in


def test_empty_batch_changes_nothing(spark):
    src = sources(spark)
    wh = Warehouse(spark, new_run_folder(spark, "empty"))
    wh.run(src, T0)
    versions = {n: wh.store.version(n) for n in ("stg_orders", "dm_orders", "fct_product_sales")}
    assert wh.stage_documents("orders", src.order_docs) == 0
    wh.refresh_dds(src)
    assert {n: wh.store.version(n) for n in versions} == versions
