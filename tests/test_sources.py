"""Sources: document exports, keyset pages, the paged API reader and a
user-defined incremental load, on inputs written by the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from provender import schemas
from provender.plans.warehouse import Warehouse
from provender.session import new_run_folder
from provender.sources import rest
from provender.sources.documents import read_document_export
from provender.sources.relational import keyset_page, tail_after


def test_document_export_unwraps_ids_and_dates(spark, tmp_path):
    # Two made-up documents in extended and plain JSON.
    lines = [{"_id": {"$oid": "61d4858821000000000000a1"}, "name": "Анна О'Нил", "login": "anna",
              "update_ts": {"$date": "2022-05-01T10:00:00.123456Z"}},
             {"_id": "u2", "name": None, "login": "x", "update_ts": "2022-05-02 11:00:00"}]
    (tmp_path / "users.json").write_text(
        "\n".join(json.dumps(x, ensure_ascii=False) for x in lines) + "\n", encoding="utf-8")
    rows = {r["_id"]: r for r in read_document_export(spark, str(tmp_path), schemas.USER_DOC).collect()}
    assert rows["61d4858821000000000000a1"]["name"] == "Анна О'Нил"
    assert rows["61d4858821000000000000a1"]["update_ts"] == dt.datetime(2022, 5, 1, 10, 0, 0, 123456)
    assert rows["u2"]["name"] is None


def test_staged_exports_keep_all_but_the_wrappers(spark, tmp_path):
    # Made-up documents: quotes in ids, wrappers at several depths, within text and in fields without a schema.
    quoted = 'a"b\\c'
    date = lambda text: {"$date": text}
    said = 'he wrote {"$oid": "x"}'
    user = {"_id": {"$oid": quoted}, "name": said, "login": None, "extra": [{"deep": [{"$oid": "e1"}, 1.50, date("2022-06-01T10:00:00Z")]}],
            "update_ts": date("2022-06-01T10:00:00.123456Z")}
    older = {"_id": {"$oid": quoted}, "name": "old", "update_ts": date("2022-06-01T10:00:00.123455Z")}
    too_old = {"_id": {"$oid": "u0"}, "name": "early", "update_ts": date("2022-01-01T00:00:00.000000Z")}
    order = {"_id": {"$oid": "o1"}, "date": date("2022-06-02T00:00:00.5Z"), "final_status": "CLOSED", "restaurant": {"id": {"$oid": "r1"}},
             "user": {"id": {"$oid": quoted}}, "order_items": [{"id": {"$oid": "p1"}, "name": "Плов", "quantity": 2, "price": 10.25}],
             "statuses": [{"status": "OPEN", "dttm": date("2022-06-02T00:00:01Z")}], "update_ts": date("2022-06-03T00:00:00Z")}
    for name, docs in (("users", [user, older, too_old]), ("orders", [order])):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.json").write_text("".join(json.dumps(d, ensure_ascii=False) + "\n" for d in docs), encoding="utf-8")
    wh = Warehouse(spark, new_run_folder(spark, "exports"))
    rows = {r.object_id: r for r in wh.stage_exports({k: str(tmp_path / k) for k in ("users", "orders")}).collect()}
    assert set(rows) == {quoted, "o1"}
    assert rows[quoted].update_ts == dt.datetime(2022, 6, 1, 10, 0, 0, 123456)
    assert json.loads(rows[quoted].object_value) == {
        "_id": quoted, "name": said, "login": None, "extra": [{"deep": ["e1", 1.5, "2022-06-01 10:00:00"]}], "update_ts": "2022-06-01 10:00:00"}
    value = json.loads(rows["o1"].object_value)
    assert value == order | {"_id": "o1", "date": "2022-06-02 00:00:00", "restaurant": {"id": "r1"}, "user": {"id": quoted},
                             "order_items": [order["order_items"][0] | {"id": "p1"}],
                             "statuses": [{"status": "OPEN", "dttm": "2022-06-02 00:00:01"}], "update_ts": "2022-06-03 00:00:00"}
    doc = wh.staged("orders").collect()[0].doc
    assert (doc.user.id, doc.order_items[0].id, doc.date) == (quoted, "p1", dt.datetime(2022, 6, 2, 0, 0, 0, 500000))


def test_keyset_pages_cover_every_row_once(spark):
    df = spark.range(1, 12).withColumnRenamed("id", "k")
    seen, cursor = [], -1
    while True:
        page = [r.k for r in keyset_page(df, "k", cursor, 4).collect()]
        if not page:
            break
        seen += page
        cursor = max(page)
    assert seen == list(range(1, 12))
    assert [r.k for r in tail_after(df, "k", 9).collect()] == [10, 11]


class Pages:
    """Serves ``n`` made-up rows in pages; optionally fails one request."""

    def __init__(self, n, fail_offset=None):
        self.n, self.fail_offset = n, fail_offset

    def __call__(self, url, params, headers):
        assert headers == {"X-API-KEY": "made-up-key"}
        assert params["sort_field"] == "delivery_ts"
        if params["offset"] == self.fail_offset:
            raise rest.ApiError("HTTP 500")
        lo = params["offset"]
        return [{"delivery_id": f"d{i:04d}", "rate": i % 5 + 1}
                for i in range(lo, min(lo + params["limit"], self.n))]


def test_paged_api_reads_each_row_once(spark, tmp_path):
    from pyspark import cloudpickle
    import sys
    cloudpickle.register_pickle_by_value(rest)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    for n in (0, 50, 101):
        df = rest.read_paged_api(spark, "delivery_id string, rate int", fetch=Pages(n),
                                 landing=str(tmp_path / f"landed{n}"), limit=50, readers=3,
                                 headers={"X-API-KEY": "made-up-key"})
        ids = [r.delivery_id for r in df.collect()]
        assert len(ids) == len(set(ids)) == n


def test_paged_api_failure_fails_the_scan(spark):
    from pyspark import cloudpickle
    import sys
    import pytest
    cloudpickle.register_pickle_by_value(rest)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    with pytest.raises(Exception, match="HTTP 500"):
        rest.read_paged_api(spark, "delivery_id string, rate int", fetch=Pages(300, 100),
                            limit=50, readers=2, headers={"X-API-KEY": "made-up-key"}).collect()


class WholeList:
    """Answers with made-up couriers and notes each request in a file of its own."""

    def __init__(self, folder, answer):
        self.folder, self.answer = folder, answer

    def __call__(self, url, params, headers):
        import uuid
        assert "limit" not in params and "offset" not in params
        with open(f"{self.folder}/{uuid.uuid4().hex}", "w"):
            pass
        if self.answer is None:
            raise rest.ApiError("HTTP 500")
        return self.answer


def test_unpaged_api_gets_one_request(spark, tmp_path):
    from pyspark import cloudpickle
    import sys
    import pytest
    cloudpickle.register_pickle_by_value(rest)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    couriers = [(f"c{i}", None if i == 7 else f" Ж{i} ") for i in range(120)]
    for name, rows in (("full", couriers), ("empty", [])):
        asked = tmp_path / name
        asked.mkdir()
        api = WholeList(str(asked), [{"_id": k, "name": v} for k, v in rows])
        df = rest.read_unpaged_api(spark, "_id string, name string", str(tmp_path / f"landed-{name}"), api)
        assert sorted(map(tuple, df.collect())) == sorted(rows)
        assert df.count() == len(rows)
        assert len(list(asked.iterdir())) == 1
    with pytest.raises(Exception, match="HTTP 500"):
        rest.read_unpaged_api(spark, "_id string, name string", str(tmp_path / "failed"), WholeList(str(tmp_path), None))


def test_user_defined_incremental_load(spark):
    wh = Warehouse(spark, new_run_folder(spark, "custom"))
    src = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")

    def upper(df):
        return df.select("id", F.upper("v").alias("v"))

    assert wh.incremental_load("custom", src, "id", upper, "custom_table", ["id"]) == 3
    more = src.unionByName(spark.createDataFrame([(4, "d")], "id long, v string"))
    assert wh.incremental_load("custom", more, "id", upper, "custom_table", ["id"]) == 1
    assert wh.incremental_load("custom", more, "id", upper, "custom_table", ["id"]) == 0
    assert sorted((r.id, r.v) for r in wh.store.read("custom_table").collect()) == [
        (1, "A"), (2, "B"), (3, "C"), (4, "D")]
