"""The hand-written world through staging, dimensions, fact and marts."""

from decimal import Decimal as D

import pytest

from golden import T0, sources
from provender.plans import marts
from provender.plans.warehouse import Warehouse
from provender.session import new_run_folder


@pytest.fixture(scope="module")
def warehouse(spark):
    wh = Warehouse(spark, new_run_folder(spark, "golden"))
    wh.run(sources(spark), T0)
    return wh


def counts(wh, names):
    return {r.table_name: r.row_count for r in wh.row_counts(names).collect()}


def test_table_sizes(warehouse):
    got = counts(warehouse, ["dm_users", "dm_restaurants", "dm_timestamps", "dm_couriers",
                             "dm_deliveries", "dm_products", "dm_orders", "fct_product_sales"])
    assert got == {"dm_users": 2, "dm_restaurants": 3, "dm_timestamps": 11, "dm_couriers": 4,
                   "dm_deliveries": 5, "dm_products": 3, "dm_orders": 5, "fct_product_sales": 5}


def test_courier_ledger(warehouse):
    rows = {r.courier_id: r for r in warehouse.table("dm_courier_ledger").collect()}
    assert set(rows) == {"c1", "c2", "c3"}
    c1 = rows["c1"]
    assert (c1.settlement_year, c1.settlement_month, c1.orders_count) == (2022, 10, 3)
    assert (c1.orders_total_sum, c1.rate_avg, c1.order_processing_fee) == (
        D("550.50"), D("4.33"), D("137.63"))
    assert (c1.courier_order_sum, c1.courier_tips_sum, c1.courier_reward_sum) == (
        D("150.00"), D("40.00"), D("188.00"))
    c2 = rows["c2"]
    assert (c2.orders_count, c2.orders_total_sum, c2.rate_avg, c2.order_processing_fee,
            c2.courier_order_sum, c2.courier_tips_sum, c2.courier_reward_sum) == (
        1, D("3000.00"), D("5.00"), D("750.00"), D("300.00"), D("100.00"), D("395.00"))
    c3 = rows["c3"]
    assert (c3.orders_total_sum, c3.rate_avg, c3.courier_order_sum, c3.courier_reward_sum) == (
        D("5000.00"), D("3.00"), D("250.00"), D("250.00"))


def test_ledger_per_order(warehouse):
    rows = {r.courier_id: r for r in marts.courier_ledger_per_order(warehouse.ledger_input()).collect()}
    c1 = rows["c1"]
    assert (c1.orders_count, c1.orders_total_sum, c1.rate_avg, c1.order_processing_fee,
            c1.courier_order_sum, c1.courier_tips_sum, c1.courier_reward_sum) == (
        2, D("550.50"), D("4.00"), D("137.63"), D("300.00"), D("30.00"), D("328.50"))
    assert rows["c2"].courier_reward_sum == D("395.00")
    assert rows["c3"].courier_reward_sum == D("250.00")


def test_settlement_rounds_once(warehouse):
    rows = {(r.restaurant_id, str(r.settlement_date)): r
            for r in warehouse.table("dm_settlement_report").collect()}
    assert set(rows) == {("r1", "2022-10-01"), ("r2", "2022-10-31")}
    r1 = rows[("r1", "2022-10-01")]
    assert (r1.orders_count, r1.orders_total_sum, r1.orders_bonus_payment_sum,
            r1.orders_bonus_granted_sum, r1.order_processing_fee, r1.restaurant_reward_sum) == (
        2, D("550.50"), D("20.00"), D("26.53"), D("137.63"), D("392.88"))
    r2 = rows[("r2", "2022-10-31")]
    assert (r2.orders_total_sum, r2.orders_bonus_payment_sum, r2.restaurant_reward_sum) == (
        D("3000.00"), D("500.00"), D("1750.00"))


def test_pending_rows_are_kept(warehouse):
    pending = {(r.source, r.row_key, r.missing) for r in warehouse.table("pending").collect()}
    assert ("order", "o6", "delivery") in pending
    assert ("order_line", "o5/p1", "bonus") in pending
    assert ("order", "o7", "delivery") in pending


def test_rerun_changes_nothing(spark, warehouse):
    before = sorted(warehouse.table("fct_product_sales").collect())
    ids = sorted(r.id for r in warehouse.table("dm_orders").collect())
    ledger = sorted(warehouse.table("dm_courier_ledger").collect())
    warehouse.run(sources(spark), T0)
    assert sorted(warehouse.table("fct_product_sales").collect()) == before
    assert sorted(r.id for r in warehouse.table("dm_orders").collect()) == ids
    assert sorted(warehouse.table("dm_courier_ledger").collect()) == ledger
