"""Later loads that correct earlier rows end like one full load of all rows.

All rows are made up for these tests.
"""

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

from pyspark.sql import functions as F

from golden import T0, sources, ts
from provender import schemas
from provender.plans import marts
from provender.plans.warehouse import Warehouse
from provender.session import new_run_folder

DAY = dt.timedelta(days=1)
TABLES = ("dm_deliveries", "order_delivery_bridge", "dm_orders", "fct_product_sales")
MARTS = {"dm_courier_ledger": marts.LEDGER_KEY, "dm_settlement_report": marts.SETTLEMENT_KEY}


def landing(order, delivery, courier, rate=5, tip="0", days=1):
    return (order, ts("2022-10-01 12:00:00"), delivery, courier, "street", ts("2022-10-01 13:00:00"), rate, D(tip),
            T0 + days * DAY)


def order(key, items, status="CLOSED", date="2022-10-01 12:00:00", days=1):
    return (key, ts(date), status, ("r1",), ("u1",), items, [], T0 + days * DAY)


# What each later load brings.
LOADS = [
    {"delivery_feed": [landing("o2", "d0", "c3", 4),  # a second delivery for an order
                       landing("o1", "d1", "c1", 6),  # one that now breaks a rule
                       landing("o4", "d4", "c9")]},  # the only one of an order goes to an unknown courier
    {"delivery_feed": [landing("o6", "d2", "c1", 3, "20", days=2)],  # d2 moves to an order that had none
     "courier_feed": [("c1", "Renamed", T0 + DAY)], "restaurant_docs": [("r1", "Renamed", [], T0 + DAY)]},
    {"delivery_feed": [landing("o1", "d1", "c1", 2, days=3)],  # mended
     # An order loses a line and moves to another month.
     "order_docs": [order("o2", [("p2", "p2", 3, D("100"))], date="2022-11-01 12:00:00")]},
    {"courier_feed": [("c3", None, T0 + 2 * DAY)]},  # a courier without a name is taken out, and so are their orders
]
LIKE = {"delivery_feed": schemas.DELIVERY_FEED, "order_docs": schemas.ORDER_DOC, "courier_feed": schemas.COURIER_FEED,
        "restaurant_docs": schemas.RESTAURANT_DOC}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def by_key(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_corrections_end_like_a_full_load(spark):
    world, wh = sources(spark), Warehouse(spark, new_run_folder(spark, "corrected"))
    wh.run(world, T0)
    earlier = {mart: by_key(wh.table(mart), key) for mart, key in MARTS.items()}
    for load in LOADS:
        world = replace(world, **{name: getattr(world, name).unionByName(spark.createDataFrame(new, LIKE[name]))
                                  for name, new in load.items()})
        wh.run(world, T0 + DAY)
        full = Warehouse(spark, new_run_folder(spark, "full"))
        full.run(world, T0 + DAY)
        for name in TABLES:
            assert rows(wh.table(name)) == rows(full.table(name)), name
        for mart, key in MARTS.items():
            found, expected = by_key(wh.table(mart), key), by_key(full.table(mart), key)
            kept = earlier[mart].keys() - expected.keys()  # a mart row is never deleted, only renamed
            assert {k: r for k, r in found.items() if k not in kept} == expected, mart
            assert all(found[k][3:] == earlier[mart][k][3:] for k in kept), mart
            earlier[mart] = found


def test_a_rerun_without_new_rows_writes_nothing(spark):
    world, wh = sources(spark), Warehouse(spark, new_run_folder(spark, "rerun"))
    wh.run(world, T0)
    before = {name: wh.store.version(name) for name in (*TABLES, *MARTS)}
    wh.run(world, T0)
    assert {name: wh.store.version(name) for name in before} == before
    one = world.order_docs.where("_id = 'o2'").withColumns({
        "final_status": F.lit("CANCELLED"), "update_ts": F.lit(T0 + DAY).cast("timestamp_ntz")})
    wh.run(replace(world, order_docs=world.order_docs.unionByName(one)), T0)
    day = by_key(wh.table("dm_settlement_report"), marts.SETTLEMENT_KEY)["r1", dt.date(2022, 10, 1)]
    assert day.orders_count == 1
