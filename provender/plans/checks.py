"""Validation jobs over raw sources and warehouse tables.

Each job returns its findings as a DataFrame; in ``fail`` mode a finding
raises, in ``quarantine`` mode the offending rows are written with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.calendar import DEFAULT_START, ts_literal
from provender.functions.documents import malformed_event_reason
from provender.operators.quality import (
    FAIL, DataQualityError, duplicate_keys, missing_parents, null_counts, union_all,
)
from provender.operators.versions import latest_per_key
from provender.plans.dds import FINAL_STATUSES, delivery_is_valid, delivery_rejections
from provender.plans.reports import newest_couriers, newest_landings, newest_orders
from provender.sources.tables import Sources

# Columns each raw input must fill, with nested fields by path.
REQUIRED_COLUMNS = {
    "user_docs": ["_id", "update_ts"],
    "restaurant_docs": ["_id", "name", "update_ts"],
    "order_docs": ["_id", "date", "final_status", "restaurant.id", "user.id", "update_ts"],
    "courier_feed": ["_id", "name"],
    "delivery_feed": ["delivery_id", "order_id", "courier_id", "address", "delivery_ts", "rate",
                      "tip_sum"],
}


def required_column_nulls(sources: Sources) -> DataFrame:
    """(table_name, column_name, null_rows) for every required column; one pass per table."""
    frames = []
    for table, cols in REQUIRED_COLUMNS.items():
        df = getattr(sources, table)
        frames.append(null_counts(df, table, {c: F.col(c) for c in cols}))
    return union_all(frames)


def rows_missing_required(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` with a null required column, one row per column, as quarantine rows."""
    cols = REQUIRED_COLUMNS[table]
    flags = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(f"{c}_missing")) for c in cols]),
                     lambda x: x.isNotNull())
    key = F.col(cols[0]).cast("string")
    return (df.select(key.alias("row_key"), F.explode(flags).alias("reason"),
                      F.to_json(F.struct(*[F.col(c).alias(c) for c in cols])).alias("row"))
            .select(F.lit(table).alias("source"), "row_key", "reason",
                    F.lit(None).cast("timestamp_ntz").alias("arrived_at"), "row"))


def malformed_events(outbox: DataFrame) -> DataFrame:
    """(id, event_ts, reason) for bonus transactions that cannot be loaded."""
    tx = outbox.where(F.col("event_type") == "bonus_transaction")
    return (tx.select("id", "event_ts", malformed_event_reason(tx).alias("reason"))
            .where(F.col("reason").isNotNull()))


def delivery_range_violations(delivery_feed: DataFrame) -> DataFrame:
    """(delivery_id, reason, rate, tip_sum) per broken rule of each newest landing."""
    return delivery_rejections(newest_landings(delivery_feed))


def broken_references(order_docs: DataFrame, delivery_feed: DataFrame,
                      courier_feed: DataFrame) -> DataFrame:
    """(child, child_key, parent) for each reference with no parent row."""
    deliveries = newest_landings(delivery_feed)
    couriers = courier_feed.select("_id")
    orders_all = order_docs.select("_id")
    to_courier = missing_parents(deliveries, "courier_id", couriers, "_id").select(
        F.lit("delivery").alias("child"), F.col("delivery_id").alias("child_key"),
        F.lit("courier").alias("parent"))
    to_order = missing_parents(deliveries, "order_id", orders_all, "_id").select(
        F.lit("delivery").alias("child"), F.col("delivery_id").alias("child_key"),
        F.lit("order").alias("parent"))
    final = (newest_orders(order_docs, DEFAULT_START)
             .where(F.col("final_status").isin(*FINAL_STATUSES)))
    no_delivery = final.join(deliveries.select(F.col("order_id").alias("_id")), "_id",
                             "left_anti").select(
        F.lit("order").alias("child"), F.col("_id").alias("child_key"),
        F.lit("delivery").alias("parent"))
    return to_courier.unionByName(to_order).unionByName(no_delivery).distinct()


def unique_key_violations(tables: dict[str, tuple[DataFrame, list[list[str]]]]) -> DataFrame:
    """(table_name, key_value, copies) for repeated keys; ``tables`` maps a
    name to a frame and the key column lists to check on it."""
    frames = []
    for name, (df, keys) in tables.items():
        for key in keys:
            label = name if key == keys[0] else f"{name}.{'+'.join(key)}"
            frames.append(duplicate_keys(df, label, key))
    return union_all(frames)


def enforce_empty(findings: DataFrame, what: str, mode: str = FAIL) -> DataFrame:
    """Raise in fail mode when ``findings`` has rows; return them otherwise."""
    if mode == FAIL and not findings.isEmpty():
        raise DataQualityError(f"{what}: violations found")
    return findings


def data_quality_summary(sources: Sources) -> DataFrame:
    """Per raw table: rows in, exact repeats, superseded versions, rows at or
    before the initial cursor, and rows rejected by validation — disjoint,
    each row counted in the first that applies."""
    start = ts_literal(DEFAULT_START)

    def summarize(name: str, df: DataFrame, key: str | None, version: str | None,
                  time_col: str | None, rejected) -> DataFrame:
        cols = df.columns
        distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        if key is not None:
            newest = distinct.groupBy(key).agg(F.max(version).alias("_newest"))
            distinct = distinct.join(newest, key).withColumn(
                "_superseded", F.col(version) < F.col("_newest"))
        else:
            distinct = distinct.withColumn("_superseded", F.lit(False))
        before = (F.col(time_col) <= start) if time_col else F.lit(False)
        current = ~F.col("_superseded") & ~before
        bad = rejected(distinct) if rejected else F.lit(False)
        return distinct.agg(
            F.lit(name).alias("table_name"),
            F.sum("_copies").cast("long").alias("rows_in"),
            F.sum(F.col("_copies") - 1).cast("long").alias("repeats"),
            F.count_if(F.col("_superseded")).cast("long").alias("superseded"),
            F.count_if(~F.col("_superseded") & before).cast("long").alias("before_cursor"),
            F.count_if(current & bad).cast("long").alias("quarantined"))

    def outbox_bad(d: DataFrame):
        return (F.col("event_type") == "bonus_transaction") & malformed_event_reason(d).isNotNull()

    return union_all([
        summarize("bonus_outbox", sources.bonus_outbox, None, None, "event_ts", outbox_bad),
        summarize("user_docs", sources.user_docs, "_id", "update_ts", "update_ts", None),
        summarize("restaurant_docs", sources.restaurant_docs, "_id", "update_ts", "update_ts", None),
        summarize("order_docs", sources.order_docs, "_id", "update_ts", "update_ts", None),
        summarize("courier_feed", sources.courier_feed, "_id", "fetched_at", None,
                  lambda d: F.col("name").isNull()),
        summarize("delivery_feed", sources.delivery_feed, "delivery_id", "fetched_at", None,
                  lambda d: ~delivery_is_valid()),
    ])


# Reference SQL (DuckDB, over the raw tables) of the validation jobs.
_LANDINGS = """landings AS (
  SELECT * FROM delivery_feed
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC) = 1)"""

VALIDATE_DELIVERY_RANGES_SQL = f"""
WITH {_LANDINGS}
SELECT delivery_id, 'rate_missing' AS reason, rate, tip_sum FROM landings WHERE rate IS NULL
UNION ALL SELECT delivery_id, 'rate_range', rate, tip_sum FROM landings WHERE rate < 1 OR rate > 5
UNION ALL SELECT delivery_id, 'tip_missing', rate, tip_sum FROM landings WHERE tip_sum IS NULL
UNION ALL SELECT delivery_id, 'tip_negative', rate, tip_sum FROM landings WHERE tip_sum < 0
"""

VALIDATE_REFERENCES_SQL = f"""
WITH {_LANDINGS},
orders AS (
  SELECT * FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)
SELECT 'delivery' AS child, delivery_id AS child_key, 'courier' AS parent FROM landings l
WHERE courier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courier_feed c WHERE c._id = l.courier_id)
UNION
SELECT 'delivery', delivery_id, 'order' FROM landings l
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_docs o WHERE o._id = l.order_id)
UNION
SELECT 'order', _id, 'delivery' FROM orders o
WHERE final_status IN ('CLOSED', 'CANCELLED')
  AND NOT EXISTS (SELECT 1 FROM landings d WHERE d.order_id = o._id)
"""


def _required_sql() -> str:
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            ref = ".".join(f'"{p}"' for p in c.split("."))
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {ref} IS NULL) AS BIGINT) AS null_rows "
                         f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


VALIDATE_REQUIRED_COLUMNS_SQL = _required_sql()

QUARANTINE_MALFORMED_EVENTS_SQL = """
WITH checked AS (
  SELECT id, event_ts, CASE WHEN json_valid(event_value) THEN event_value END AS j
  FROM bonus_outbox WHERE event_type = 'bonus_transaction'),
reasons AS (
  SELECT id, event_ts,
         CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed_json'
              WHEN json_extract_string(j, '$.order_id') IS NULL THEN 'no_order_id'
              WHEN json_type(j, '$.product_payments') IS DISTINCT FROM 'ARRAY' THEN 'no_payments'
         END AS reason
  FROM checked)
SELECT id, event_ts, reason FROM reasons WHERE reason IS NOT NULL
"""

# Reference SQL of the rows that a full load refuses, apart from ledger rows: a
# loaded delivery has a rating and a tip in range, so its ledger row has too.
REJECTED_ROWS_SQL = f"""
WITH ranges AS ({VALIDATE_DELIVERY_RANGES_SQL}),
events AS ({QUARANTINE_MALFORMED_EVENTS_SQL}),
couriers AS (
  SELECT * FROM courier_feed QUALIFY row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC) = 1)
SELECT 'ranks' AS target, CAST(id AS VARCHAR) AS row_key, 'bonus_percent' AS rule FROM bonus_ranks WHERE bonus_percent < 0
UNION SELECT 'ranks', CAST(id AS VARCHAR), 'min_payment_threshold' FROM bonus_ranks WHERE min_payment_threshold < 0
UNION SELECT 'fct_product_sales', CAST(id AS VARCHAR), reason FROM events
UNION SELECT 'dm_couriers', _id, 'name' FROM couriers WHERE name IS NULL
UNION SELECT 'dm_deliveries', delivery_id, reason FROM ranges
"""
