"""A small hand-written world: users u1, u2; couriers c1-c4 (c4 delivers
nothing); restaurants r1 (p1 at 100.00, p2 at 250.50), r2 (p3 at 1000.00)
and r3 (empty menu); seven orders o1-o7.  All names and values are made up
for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from provender import schemas
from provender.sources.tables import Sources

T0 = dt.datetime(2022, 11, 2)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


MENU = {"r1": [("p1", "Блины", D("100.00")), ("p2", "O'Brien pie", D("250.50"))],
        "r2": [("p3", "Плов", D("1000.00"))], "r3": []}
PRICES = {p: price for items in MENU.values() for p, _, price in items}

# order, status, restaurant, user, date, items, payments (product, paid, granted),
# delivery, courier, delivered, rate, tip
ORDERS = [
    ("o1", "CLOSED", "r1", "u1", "2022-10-01 12:00:00", [("p1", 2), ("p2", 1)],
     [("p1", "20", "9"), ("p2", "0", "12.53")], "d1", "c1", "2022-10-01 12:40:00", 5, "10"),
    ("o2", "CLOSED", "r1", "u2", "2022-10-01 18:00:00", [("p1", 1)], [("p1", "0", "5")],
     "d2", "c1", "2022-10-01 18:30:00", 3, "20"),
    ("o3", "CLOSED", "r2", "u1", "2022-10-31 23:50:00", [("p3", 3)], [("p3", "500", "125")],
     "d3", "c2", "2022-11-01 00:20:00.500000", 5, "100"),
    ("o4", "CANCELLED", "r2", "u2", "2022-10-02 09:00:00", [("p3", 5)], [("p3", "0", "0")],
     "d4", "c3", "2022-10-02 09:45:00", 3, "0"),
    ("o5", "CLOSED", "r1", "u1", "2022-10-02 10:00:00", [("p1", 1)], None,
     "d5", "c1", "2022-10-02 10:30:00", 1, "50"),
    ("o6", "CLOSED", "r2", "u2", "2022-10-03 11:00:00", [("p3", 1)], [("p3", "0", "50")],
     None, None, None, None, None),
    ("o7", "OPEN", "r1", "u1", "2022-10-04 08:00:00", [("p2", 1)], None,
     None, None, None, None, None),
]


def sources(spark) -> Sources:
    users = [("u1", "Анна Иванова", "anna", T0, T0), ("u2", "Jean d'Arc", "jean", T0, T0)]
    restaurants = [(r, f"Restaurant {r}", [(p, n, price, None) for p, n, price in items], T0)
                   for r, items in MENU.items()]
    orders, events, deliveries = [], [], []
    for i, (o, status, r, u, date, items, pays, d, c, delivered, rate, tip) in enumerate(ORDERS):
        lines = [(p, p, q, PRICES[p]) for p, q in items]
        orders.append((o, ts(date), status, (r,), (u,), lines, [(status, ts(date))], T0))
        if pays is not None:
            payload = ('{"user_id": 1, "order_id": "%s", "product_payments": [%s]}' % (
                o, ", ".join('{"product_id": "%s", "bonus_payment": %s, "bonus_grant": "%s"}'
                             % (p, paid, granted) for p, paid, granted in pays)))
            events.append((i + 1, T0, "bonus_transaction", payload))
        if d is not None:
            deliveries.append((o, ts(date), d, c, f"addr {d}", ts(delivered), rate, D(tip), T0))
    couriers = [(c, f"Courier {c}", T0) for c in ("c1", "c2", "c3", "c4")]
    return Sources(
        bonus_ranks=spark.createDataFrame([(1, "Novice", D("0"), D("0"))], schemas.BONUS_RANKS),
        bonus_users=spark.createDataFrame([(1, "u1")], schemas.BONUS_USERS),
        bonus_outbox=spark.createDataFrame(events, schemas.BONUS_OUTBOX),
        user_docs=spark.createDataFrame(users, schemas.USER_DOC),
        restaurant_docs=spark.createDataFrame(restaurants, schemas.RESTAURANT_DOC),
        order_docs=spark.createDataFrame(orders, schemas.ORDER_DOC),
        courier_feed=spark.createDataFrame(couriers, schemas.COURIER_FEED),
        delivery_feed=spark.createDataFrame(deliveries, schemas.DELIVERY_FEED),
    )
