"""Staging transforms: raw source rows to staged tables.

Each function is pure (DataFrame in, DataFrame out); the warehouse wraps it
with cursor reads, the keyed upsert and the cursor save.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.calendar import literal, ts_literal
from provender.functions.documents import envelope
from provender.operators.cursors import after
from provender.operators.versions import latest_per_key

# Delivery rows re-read on every run of the courier API load.
DELIVERY_LOOKBACK = dt.timedelta(days=7)
DELIVERY_COLUMNS = ["order_id", "order_ts", "delivery_id", "courier_id", "address",
                    "delivery_ts", "rate", "tip_sum"]


def ranks_copy(ranks: DataFrame) -> DataFrame:
    """All loyalty ranks, columns unchanged."""
    return ranks.select("id", "name", "bonus_percent", "min_payment_threshold")


def ranks_after(ranks: DataFrame, cursor: int, limit: int) -> DataFrame:
    """The ``limit`` smallest rank ids above the id cursor (a keyset page)."""
    return ranks_copy(ranks).where(F.col("id") > F.lit(cursor)).orderBy("id").limit(limit)


def bonus_users_copy(users: DataFrame) -> DataFrame:
    return users.select("id", "order_user_id")


def outbox_after(outbox: DataFrame, cursor: int) -> DataFrame:
    """Outbox events past the id cursor, all types, payload kept as raw text.

    ``order_key``, the order a bonus transaction pays for, is read from the
    payload once here, so later steps select events by a column instead of
    parsing every payload on every run.
    """
    rows = after(outbox.select("id", "event_ts", "event_type", "event_value"), "id", cursor)
    return rows.withColumn("order_key", F.when(
        F.col("event_type") == "bonus_transaction",
        F.get_json_object("event_value", "$.order_id")))


def stage_documents(docs: DataFrame, cursor=None, key: str = "_id",
                    version: str = "update_ts", text: str | None = None) -> DataFrame:
    """Changed documents as envelopes: newest version per key after the cursor.

    Rows equal in key and version are copies, so the reduction is exact.
    The envelope's ``object_value`` is the whole version as JSON text; the
    typed row rides along in ``doc``.  Where the documents came as text, ``text``
    names its column, which is taken as it is.
    """
    changed = after(docs, version, cursor)
    newest = latest_per_key(changed, [key], [version], wide=True)
    if text is None:
        return envelope(newest, key, F.col(version))
    return newest.select(F.col(key).alias("object_id"), F.col(text).alias("object_value"), F.col(version).alias("update_ts"),
                         F.struct(*[c for c in newest.columns if c != text]).alias("doc"))


def stage_couriers(feed: DataFrame) -> DataFrame:
    """Couriers keyed by ``_id`` from their newest landed row, stamped with its fetch time."""
    newest = latest_per_key(feed, ["_id"], ["fetched_at"])
    return envelope(newest, "_id", F.col("fetched_at"), columns=["_id", "name"])


def deliveries_in_lookback(feed: DataFrame, as_of: dt.datetime,
                           lookback: dt.timedelta = DELIVERY_LOOKBACK) -> DataFrame:
    """Landed delivery rows one run at ``as_of`` re-reads: fetched by then,
    delivered within the lookback."""
    return feed.where((F.col("fetched_at") <= literal(as_of)) &
                      (F.col("delivery_ts") >= literal(as_of - lookback)))


def stage_deliveries(feed: DataFrame, as_of: dt.datetime,
                     lookback: dt.timedelta | None = DELIVERY_LOOKBACK) -> DataFrame:
    """Deliveries of one API run as envelopes keyed by ``delivery_id``.

    Repeats and corrections collapse to the newest landing; the stamp is the
    run time ``as_of``.  Timestamps in the JSON keep their fraction when they
    have one.
    """
    rows = (deliveries_in_lookback(feed, as_of, lookback) if lookback is not None
            else feed.where(F.col("fetched_at") <= literal(as_of)))
    newest = latest_per_key(rows, ["delivery_id"], ["fetched_at"])
    return envelope(newest, "delivery_id", ts_literal(as_of),
                    keep_fractions=True, columns=DELIVERY_COLUMNS)


def merge_landings(feed: DataFrame) -> DataFrame:
    """One current row per delivery over all landings: the newest landing's
    columns (later corrections and nulls win), its fetch time and the number
    of distinct fetches of the delivery.
    """
    per_fetch = feed.groupBy("delivery_id", "fetched_at").agg(
        F.any_value(F.struct(*[c for c in DELIVERY_COLUMNS if c != "delivery_id"])).alias("_row"))
    return (per_fetch.groupBy("delivery_id")
            .agg(F.max_by("_row", "fetched_at").alias("_row"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.count(F.lit(1)).alias("landings"))
            .select("delivery_id", "_row.order_id", "_row.courier_id", "_row.address",
                    "_row.delivery_ts", "_row.rate", "_row.tip_sum", "last_fetched_at", "landings"))


# Reference SQL (DuckDB, over the raw tables) of the relational staging loads
# from empty cursors, and of the merge of all delivery landings.
STAGE_BONUS_RANKS_SQL = "SELECT id, name, bonus_percent, min_payment_threshold FROM bonus_ranks"
STAGE_BONUS_RANKS_FIRST_PAGE_SQL = STAGE_BONUS_RANKS_SQL + " WHERE id > -1 ORDER BY id LIMIT 1"
STAGE_BONUS_USERS_SQL = "SELECT id, order_user_id FROM bonus_users"
STAGE_BONUS_OUTBOX_SQL = "SELECT id, event_ts, event_type, event_value FROM bonus_outbox WHERE id > -1"

MERGE_LANDINGS_SQL = """
WITH counts AS (
  SELECT delivery_id, CAST(count(DISTINCT fetched_at) AS BIGINT) AS landings
  FROM delivery_feed GROUP BY delivery_id),
newest AS (
  SELECT * FROM delivery_feed
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC) = 1)
SELECT n.delivery_id, n.order_id, n.courier_id, n.address, n.delivery_ts, n.rate, n.tip_sum,
       n.fetched_at AS last_fetched_at, c.landings
FROM newest n JOIN counts c USING (delivery_id)
"""

DOCUMENT_BATCH_WITH_TIES_SQL = """
WITH candidates AS (
  SELECT _id, final_status, update_ts FROM order_docs
  WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'),
bound AS (SELECT max(update_ts) AS u FROM (
  SELECT update_ts FROM candidates ORDER BY update_ts LIMIT 10000))
SELECT c.* FROM candidates c, bound WHERE c.update_ts <= bound.u
"""

STAGE_ALL_SOURCES_SQL = """
WITH run AS (SELECT max(fetched_at) AS as_of FROM delivery_feed)
SELECT staged_table, CAST(rows_loaded AS BIGINT) AS rows_loaded FROM (
  SELECT 'ranks' AS staged_table, (SELECT count(*) FROM bonus_ranks) AS rows_loaded
  UNION ALL SELECT 'bonus_users', (SELECT count(*) FROM bonus_users)
  UNION ALL SELECT 'outbox', (SELECT count(*) FROM bonus_outbox WHERE id > -1)
  UNION ALL SELECT 'users', (SELECT count(DISTINCT _id) FROM user_docs
                             WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00')
  UNION ALL SELECT 'restaurants', (SELECT count(DISTINCT _id) FROM restaurant_docs
                                   WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00')
  UNION ALL SELECT 'orders', (SELECT count(DISTINCT _id) FROM order_docs
                              WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00')
  UNION ALL SELECT 'couriers', (SELECT count(DISTINCT _id) FROM courier_feed)
  UNION ALL SELECT 'deliveries', (SELECT count(DISTINCT delivery_id) FROM delivery_feed, run
                                  WHERE fetched_at <= run.as_of
                                    AND delivery_ts >= run.as_of - INTERVAL 7 DAY))
"""

LOAD_CURSOR_STATE_SQL = """
SELECT 'outbox' AS workflow_key, CAST(coalesce(max(id), -1) AS VARCHAR) AS cursor_value
FROM bonus_outbox
UNION ALL
SELECT 'users', strftime(coalesce(max(update_ts), TIMESTAMP '2022-01-01 00:00:00'),
                         '%Y-%m-%d %H:%M:%S.%f')
FROM user_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
UNION ALL
SELECT 'restaurants', strftime(coalesce(max(update_ts), TIMESTAMP '2022-01-01 00:00:00'),
                               '%Y-%m-%d %H:%M:%S.%f')
FROM restaurant_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
UNION ALL
SELECT 'orders', strftime(coalesce(max(update_ts), TIMESTAMP '2022-01-01 00:00:00'),
                          '%Y-%m-%d %H:%M:%S.%f')
FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
"""
