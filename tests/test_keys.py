"""Surrogate ids stay apart when hashes collide.

All rows are made up for these tests.
"""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from golden import T0, sources
from provender.operators import keys
from provender.plans.warehouse import Warehouse
from provender.session import new_run_folder


def weak_hash(*cols):
    """Only two different hashes."""
    return F.pmod(F.xxhash64(*cols), F.lit(2))


def ids(df):
    return {r.k: r.id for r in df.collect()}


def test_colliding_keys_get_ids_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(keys, "hash_key", weak_hash)
    batch = lambda *names: spark.createDataFrame([(0, n) for n in names], "id long, k string")
    first = keys.apart(batch(*"abcde"), None, ["k"]).checkpoint()
    found = ids(first)
    assert len(set(found.values())) == 5
    later = ids(keys.apart(batch(*"cxyz"), first, ["k"]))
    assert later.pop("c") == found["c"]
    assert len({*found.values(), *later.values()}) == 8
    # An id that became free is not given out while a later one of its hash is in use.
    some = first.where(F.col("id") != min(found.values()))
    assert not {i for k, i in ids(keys.apart(batch("w", "v"), some, ["k"])).items()} & set(ids(some).values())


def test_warehouse_with_colliding_keys(spark, monkeypatch):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    def tables(wh):
        return [rows(wh.table("fct_product_sales").drop("order_sk", "product_sk")),
                *[rows(wh.table(mart)) for mart in ("dm_courier_ledger", "dm_settlement_report")]]

    world = sources(spark)
    moved = world.order_docs.where("_id IN ('o1', 'o3')").withColumns({
        "final_status": F.lit("CANCELLED"),
        "update_ts": F.lit(T0 + dt.timedelta(days=1)).cast("timestamp_ntz")})
    later = replace(world, order_docs=world.order_docs.unionByName(moved))
    plain = Warehouse(spark, new_run_folder(spark, "plain"))
    plain.run(world, T0)
    expected = [tables(plain)]
    plain.run(later, T0)
    expected.append(tables(plain))
    monkeypatch.setattr(keys, "hash_key", weak_hash)
    wh = Warehouse(spark, new_run_folder(spark, "colliding"))
    wh.run(world, T0)
    assert tables(wh) == expected[0]
    before = {r.order_key: r.id for r in wh.table("dm_orders").collect()}
    assert len(set(before.values())) == len(before) > 2
    wh.run(later, T0)
    assert tables(wh) == expected[1]
    assert {r.order_key: r.id for r in wh.table("dm_orders").collect()} == before
