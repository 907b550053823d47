"""Reports over the sf0.01 tables, checked against brute-force computations."""

import math
import os

import pandas as pd
import pytest

from provender import jobs
from provender.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def newest_orders_pd(spark, folder):
    docs = read_table(spark, folder, "order_docs").select(
        "_id", "date", "final_status", "restaurant.id", "user.id", "order_items", "update_ts").toPandas()
    docs.columns = ["_id", "date", "final_status", "restaurant_id", "user_id", "order_items", "update_ts"]
    return docs.sort_values("update_ts").groupby("_id").tail(1)


def test_distinct_users_within_error(spark, folder):
    got = jobs.approx_distinct_users_per_restaurant_month(spark, folder).toPandas()
    o = newest_orders_pd(spark, folder)
    o = o[(o.final_status == "CLOSED") & o.user_id.notna()]
    o = o.assign(year=o.date.dt.year, month=o.date.dt.month)
    exact = o.groupby(["restaurant_id", "year", "month"]).agg(
        users=("user_id", "nunique"), orders=("_id", "size")).reset_index()
    merged = exact.merge(got, on=["restaurant_id", "year", "month"], how="outer")
    assert len(merged) == len(exact) == len(got)
    assert (merged.orders_x == merged.orders_y).all() if "orders_x" in merged else True
    small = merged[merged.users <= 100]
    assert (small.distinct_users == small.users).all()
    assert ((merged.distinct_users - merged.users).abs() <= 0.15 * merged.users).all()


def test_quantiles_exact_on_small_groups(spark, folder):
    got = jobs.approx_delivery_time_quantiles(spark, folder).toPandas()
    feed = read_table(spark, folder, "delivery_feed").toPandas()
    feed = feed.sort_values("fetched_at").groupby("delivery_id").tail(1)
    o = newest_orders_pd(spark, folder)
    j = feed.merge(o, left_on="order_id", right_on="_id")
    j["minutes"] = (j.delivery_ts - j.date).dt.total_seconds() / 60.0
    j = j.assign(year=j.date.dt.year, month=j.date.dt.month)
    for (r, y, m), g in j.groupby(["restaurant_id", "year", "month"]):
        vals = sorted(g.minutes)
        n = len(vals)
        row = got[(got.restaurant_id == r) & (got.year == y) & (got.month == m)].iloc[0]
        assert row.deliveries == n
        for p, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            rank = max(math.ceil(p * n), 1)
            lo = vals[max(0, int(rank - 1 - 0.01 * n))]
            hi = vals[min(n - 1, int(rank - 1 + 0.01 * n))]
            assert lo - 1e-9 <= row[col] <= hi + 1e-9


def test_top_products_match_exact_counts(spark, folder):
    got = jobs.approx_top_products_per_month(spark, folder).toPandas()
    o = newest_orders_pd(spark, folder)
    o = o[o.final_status == "CLOSED"]
    lines = [(d.year, d.month, it["id"], it["quantity"]) for d, items in zip(o.date, o.order_items)
             for it in items]
    q = pd.DataFrame(lines, columns=["year", "month", "product_id", "q"]).groupby(
        ["year", "month", "product_id"]).q.sum().reset_index()
    for (y, m), g in q.groupby(["year", "month"]):
        top = g.sort_values(["q", "product_id"], ascending=[False, True]).head(20)
        mine = got[(got.year == y) & (got.month == m)].sort_values("rank")
        assert list(mine.product_id) == list(top.product_id)
        assert list(mine.est_quantity) == [float(v) for v in top.q]


def test_late_event_lag_matches_running_max(spark, folder):
    got = {(r.source, r.lag_bucket): r.rows for r in jobs.late_arrival_profile(spark, folder).collect()}
    ev = read_table(spark, folder, "bonus_outbox").select("id", "event_ts").toPandas().sort_values("id")
    prev = ev.event_ts.cummax().shift(1)
    lag = (prev - ev.event_ts).dt.total_seconds().fillna(0).clip(lower=0)
    buckets = pd.cut(lag, [-1, 3600 - 1e-9, 86400 - 1e-9, 7 * 86400 - 1e-9, float("inf")],
                     labels=["<1h", "1-24h", "1-7d", ">7d"]).value_counts()
    for label, n in buckets.items():
        if n:
            assert got[("event", label)] == n
