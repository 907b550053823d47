"""Dimension and fact builds: staged rows to the ``dds`` model.

Every function is pure.  Builds that resolve references return the matched
rows and, separately, the rows held back because a referenced dimension row
has not arrived yet (``pending``), so nothing is dropped silently.

A reference is resolved by a join on the parent's natural key, which proves that
the parent exists and brings its surrogate id.  Ids of instants are computed:
their hash is one to one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.calendar import OPEN_END, calendar_parts, ts_literal
from provender.functions.documents import BONUS_DDL, bonus_amounts, parsed_transactions
from provender.operators.keys import hash_key
from provender.operators.versions import latest_per_key

FINAL_STATUSES = ("CLOSED", "CANCELLED")
RATE_MIN, RATE_MAX = 1, 5


# -- users, restaurants, couriers -------------------------------------------

def user_rows(staged_users: DataFrame) -> DataFrame:
    """dm_users rows from staged user envelopes (names and logins unchanged)."""
    return staged_users.select(hash_key(F.col("doc._id")).alias("id"),
                               F.col("doc._id").alias("user_id"),
                               F.col("doc.name").alias("user_name"),
                               F.col("doc.login").alias("user_login"))


def restaurant_rows(staged_restaurants: DataFrame) -> DataFrame:
    """dm_restaurants rows: latest name, valid from the version time, open-ended."""
    return staged_restaurants.select(hash_key(F.col("doc._id")).alias("id"),
                                     F.col("doc._id").alias("restaurant_id"),
                                     F.col("doc.name").alias("restaurant_name"),
                                     F.col("update_ts").alias("active_from"),
                                     ts_literal(OPEN_END).alias("active_to"))


def courier_rows(staged_couriers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dm_couriers rows, couriers quarantined for a missing name)."""
    rows = staged_couriers.select(hash_key(F.col("doc._id")).alias("id"),
                                  F.col("doc._id").alias("courier_id"),
                                  F.col("doc.name").alias("courier_name"),
                                  F.col("update_ts"))
    valid = rows.where(F.col("courier_name").isNotNull()).drop("update_ts")
    rejected = rows.where(F.col("courier_name").isNull()).select(
        F.lit("courier").alias("source"), F.col("courier_id").alias("row_key"),
        F.lit("name_missing").alias("reason"), F.col("update_ts").alias("arrived_at"),
        F.to_json(F.struct("courier_id", "courier_name")).alias("row"))
    return valid, rejected


# -- timestamps --------------------------------------------------------------

def timestamp_values(order_docs: DataFrame, landings: DataFrame) -> DataFrame:
    """Distinct instants to model: dates of final orders and delivery times."""
    orders = (order_docs.where(F.col("doc.final_status").isin(*FINAL_STATUSES))
              .select(F.col("doc.date").alias("ts")))
    deliveries = landings.select(F.col("delivery_ts").alias("ts"))
    return orders.unionByName(deliveries).where(F.col("ts").isNotNull()).distinct()


def timestamp_rows(values: DataFrame) -> DataFrame:
    """dm_timestamps rows: the instant split into calendar parts."""
    return values.select(hash_key("ts").alias("id"), "ts", *calendar_parts(F.col("ts")))


# -- deliveries --------------------------------------------------------------

def delivery_rules() -> dict:
    """Range rules of a delivery; a rule is true on a breaking row."""
    rate, tip = F.col("rate"), F.col("tip_sum")
    return {"rate_missing": rate.isNull(),
            "rate_range": (rate < RATE_MIN) | (rate > RATE_MAX),
            "tip_missing": tip.isNull(),
            "tip_negative": tip < 0}


def delivery_rejections(latest: DataFrame) -> DataFrame:
    """(delivery_id, reason, rate, tip_sum): one row per broken range rule."""
    rules = delivery_rules()
    flags = [F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in rules.items()]
    return (latest.select("delivery_id", "rate", "tip_sum",
                          F.explode(F.filter(F.array(*flags), lambda x: x.isNotNull())).alias("reason"))
            .select("delivery_id", "reason", "rate", "tip_sum"))


def delivery_is_valid() -> "F.Column":
    rules = delivery_rules()
    bad = None
    for c in rules.values():
        c = F.coalesce(c, F.lit(False))
        bad = c if bad is None else bad | c
    return ~bad


def delivery_rows(latest: DataFrame, couriers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Resolve the newest landings of deliveries against the courier dimension.

    Returns (dm_deliveries rows, pending rows with an unknown courier,
    quarantined rows that break a range rule).
    """
    valid = latest.where(delivery_is_valid())
    quarantined = (delivery_rejections(latest)
                   .join(latest.select("delivery_id", "fetched_at"), "delivery_id")
                   .select(F.lit("delivery").alias("source"), F.col("delivery_id").alias("row_key"),
                           "reason", F.col("fetched_at").alias("arrived_at"),
                           F.to_json(F.struct("rate", "tip_sum")).alias("row")))
    known = couriers.select(F.col("courier_id").alias("courier_key"), F.col("id").alias("_known"))
    joined = valid.join(known, valid["courier_id"] == known["courier_key"], "left")
    rows = (joined.where(F.col("_known").isNotNull())
            .select(hash_key("delivery_id").alias("id"), "delivery_id",
                    F.col("courier_key"), F.col("_known").alias("courier_id"),
                    "address", "delivery_ts", "rate", "tip_sum",
                    F.col("order_id").alias("order_key"),
                    hash_key("delivery_ts").alias("timestamp_id"), "fetched_at"))
    pending = (joined.where(F.col("_known").isNull())
               .select(F.lit("delivery").alias("source"), F.col("delivery_id").alias("row_key"),
                       F.lit("courier").alias("missing"), F.col("fetched_at").alias("arrived_at")))
    return rows, pending, quarantined


def bridge_rows(deliveries: DataFrame) -> DataFrame:
    """One delivery per order: the greatest delivery_id, and how many it has."""
    return (deliveries.groupBy(F.col("order_key").alias("order_id"))
            .agg(F.max("delivery_id").alias("delivery_id"),
                 F.count_distinct("delivery_id").alias("delivery_count"),
                 F.max_by("id", "delivery_id").alias("delivery_sk")))


# -- products ----------------------------------------------------------------

def product_rows(restaurant_versions: DataFrame, restaurants: DataFrame) -> DataFrame:
    """dm_products rows from every restaurant version's menu.

    Each product keeps the element of the latest version listing it (ties:
    greater restaurant id, then later menu position).  Empty or null menus
    add nothing; a product dropped from later menus keeps its last row.
    """
    items = restaurant_versions.select(
        F.col("_id").alias("restaurant_key"), F.col("update_ts"),
        F.posexplode("menu").alias("pos", "item"))
    items = items.select("restaurant_key", "update_ts", "pos",
                         F.col("item._id").alias("product_id"),
                         F.col("item.name").alias("product_name"),
                         F.col("item.price").alias("product_price"))
    latest = latest_per_key(items.where(F.col("product_id").isNotNull()), ["product_id"],
                            ["update_ts", "restaurant_key", "pos"])
    parents = restaurants.select(F.col("restaurant_id").alias("restaurant_key"), F.col("id").alias("restaurant_id"))
    return (latest.join(parents, "restaurant_key")
            .select(hash_key("product_id").alias("id"), "product_id", "product_name",
                    "product_price", F.col("update_ts").alias("active_from"),
                    ts_literal(OPEN_END).alias("active_to"), "restaurant_key", "restaurant_id"))


# -- orders ------------------------------------------------------------------

def order_rows(orders: DataFrame, restaurants: DataFrame, users: DataFrame, timestamps: DataFrame, bridge: DataFrame,
               keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """Resolve order versions (staged envelopes) against their dimensions.

    An order is written when its restaurant, user, order time and delivery
    are all known; otherwise one pending row per missing reference is
    returned.  ``keep`` may store the resolved orders, which both results are
    read from.  Returns (dm_orders rows, pending rows).
    """
    o = orders.select(F.col("doc._id").alias("order_key"),
                      F.col("doc.final_status").alias("order_status"),
                      F.col("doc.restaurant.id").alias("restaurant_key"),
                      F.col("doc.user.id").alias("user_key"),
                      F.col("doc.date").alias("order_ts"),
                      F.col("update_ts"))
    r = restaurants.select(F.col("restaurant_id").alias("_r"), F.col("id").alias("_has_r"))
    u = users.select(F.col("user_id").alias("_u"), F.col("id").alias("_has_u"))
    t = timestamps.select(F.col("ts").alias("_t"), F.lit(True).alias("_has_t"))
    b = bridge.select(F.col("order_id").alias("_b"), F.col("delivery_id").alias("delivery_key"),
                      F.col("delivery_sk").alias("_has_b"))
    joined = keep(o.join(r, o["restaurant_key"] == r["_r"], "left")
                  .join(u, o["user_key"] == u["_u"], "left")
                  .join(t, o["order_ts"] == t["_t"], "left")
                  .join(b, o["order_key"] == b["_b"], "left").drop("_r", "_u", "_t", "_b"))
    ok = (F.col("_has_r").isNotNull() & F.col("_has_u").isNotNull() &
          F.col("_has_t").isNotNull() & F.col("_has_b").isNotNull())
    rows = joined.where(ok).select(
        hash_key("order_key").alias("id"), "order_key", "order_status", "restaurant_key",
        "user_key", "order_ts", "delivery_key",
        F.col("_has_r").alias("restaurant_id"), F.col("_has_u").alias("user_id"),
        hash_key("order_ts").alias("timestamp_id"), F.col("_has_b").alias("delivery_id"),
        "update_ts")
    reasons = F.filter(F.array(
        F.when(F.col("_has_r").isNull(), F.lit("restaurant")),
        F.when(F.col("_has_u").isNull(), F.lit("user")),
        F.when(F.col("_has_t").isNull(), F.lit("timestamp")),
        F.when(F.col("_has_b").isNull(), F.lit("delivery"))), lambda x: x.isNotNull())
    pending = joined.where(~ok).select(
        F.lit("order").alias("source"), F.col("order_key").alias("row_key"),
        F.explode(reasons).alias("missing"), F.col("update_ts").alias("arrived_at"))
    return rows, pending


def order_lines(order_docs: DataFrame) -> DataFrame:
    """One row per order line of typed order rows (``_id``, ``order_items``).

    Keeps the 0-based position, the exact line total and ``last_line``, true
    for the last line of each (order, product) — the line a repeated product
    resolves to.
    """
    lines = order_docs.select(F.col("_id").alias("order_id"),
                              F.reverse(F.transform("order_items", lambda x: x["id"])).alias("ids"),
                              F.posexplode("order_items").alias("position", "item"))
    lines = lines.select("order_id", F.col("position").cast("int").alias("position"),
                         F.coalesce(F.size("ids") - F.array_position("ids", F.col("item.id")) == F.col("position"),
                                    F.lit(False)).alias("last_line"),
                         F.col("item.id").alias("product_id"),
                         F.col("item.quantity").alias("quantity"),
                         F.col("item.price").alias("price"))
    lines = lines.withColumn("line_total",
                             (F.col("quantity") * F.col("price")).cast("decimal(19,5)"))
    return lines.select("order_id", "position", "product_id", "quantity", "price", "line_total", "last_line")


def last_lines(order_docs: DataFrame) -> DataFrame:
    """The line each (order, product) resolves to: its last position."""
    return (order_lines(order_docs).where("last_line")
            .select(F.col("order_id").alias("order_key"), "product_id", F.col("quantity").alias("count"), "price"))


def order_payments(events: DataFrame) -> DataFrame:
    """Per order_id, the ``payments`` (an array in their order) of its latest
    valid bonus transaction (greatest event_ts, then greatest id)."""
    valid = parsed_transactions(events, BONUS_DDL).where("p.order_id IS NOT NULL")
    latest = latest_per_key(valid.select(F.col("p.order_id").alias("order_id"), "event_id", "event_ts", "p.product_payments"),
                            ["order_id"], ["event_ts", "event_id"])
    return latest.select("order_id", bonus_amounts(F.col("product_payments")).alias("payments"))


def latest_bonus_payments(events: DataFrame) -> DataFrame:
    """Per (order_id, product_id), the last payment of the order's latest
    valid bonus transaction."""
    pays = order_payments(events).select("order_id", "payments", F.explode("payments").alias("pay"))
    return (pays.where("pay.product_id IS NOT NULL")
            .select("order_id", F.col("pay.product_id").alias("product_id"),
                    last_payment("payments", F.col("pay.product_id")).alias("last"))
            .distinct().select("order_id", "product_id", "last.bonus_payment", "last.bonus_grant"))


def last_payment(payments: str, product: "F.Column") -> "F.Column":
    """The last of ``payments`` for ``product``, or null without one."""
    return F.try_element_at(F.filter(payments, lambda x: x["product_id"] == product), F.lit(-1))


def fact_rows(lines: DataFrame, orders: DataFrame, products: DataFrame, payments: DataFrame,
              keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """fct_product_sales rows for order lines of dimension orders.

    ``payments`` are those of ``order_payments``: one row per order, so lines are
    matched where they lie by order.  ``keep`` may store the resolved lines, which
    both results are read from.

    Returns (fact rows, pending lines) where a pending line lacks its product
    in dm_products ('product') or a matching bonus payment ('bonus').
    """
    o = orders.select("order_key", F.col("id").alias("order_sk"), F.col("update_ts"))
    p = products.select(F.col("product_id").alias("_p"), F.col("id").alias("_has_p"))
    paid = (lines.join(o, "order_key").join(payments.withColumnRenamed("order_id", "order_key"), "order_key", "left")
            .withColumn("_pay", last_payment("payments", F.col("product_id"))).drop("payments"))
    joined = keep(paid.join(p, F.col("product_id") == F.col("_p"), "left").drop("_p"))
    ok = F.col("_has_p").isNotNull() & F.col("_pay").isNotNull()
    rows = joined.where(ok).select(
        "order_key", "product_id", "count", "price",
        (F.col("count") * F.col("price")).cast("decimal(19,5)").alias("total_sum"),
        "_pay.bonus_payment", "_pay.bonus_grant", "order_sk", F.col("_has_p").alias("product_sk"))
    pending = joined.where(~ok).select(
        F.lit("order_line").alias("source"),
        F.concat_ws("/", "order_key", "product_id").alias("row_key"),
        F.when(F.col("_has_p").isNull(), F.lit("product")).otherwise(F.lit("bonus")).alias("missing"),
        F.col("update_ts").alias("arrived_at"))
    return rows, pending


# Reference SQL (DuckDB, over the raw tables as views) stating what the
# dimension and fact builds compute on a full load from default cursors.
# It exposes natural keys only, since hashed surrogate ids are engine-specific.
DDS_FULL_LOAD_SQL = """
WITH
users AS (
  SELECT * FROM user_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
restaurants AS (
  SELECT * FROM restaurant_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
latest_orders AS (
  SELECT * FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
couriers AS (
  SELECT _id AS courier_id, name AS courier_name FROM (
    SELECT * FROM courier_feed
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC) = 1)
  WHERE name IS NOT NULL),
deliveries AS (
  SELECT l.* FROM (
    SELECT * FROM delivery_feed
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC) = 1) l
  JOIN couriers c ON c.courier_id = l.courier_id
  WHERE l.rate BETWEEN 1 AND 5 AND l.tip_sum >= 0),
bridge AS (
  SELECT order_id, max(delivery_id) AS delivery_id, count(DISTINCT delivery_id) AS delivery_count
  FROM deliveries GROUP BY order_id),
stamps AS (
  SELECT date AS ts FROM order_docs
  WHERE final_status IN ('CLOSED', 'CANCELLED') AND update_ts > TIMESTAMP '2022-01-01 00:00:00'
  UNION SELECT delivery_ts FROM delivery_feed),
orders AS (
  SELECT o._id AS order_key, o.final_status AS order_status, o.restaurant.id AS restaurant_key,
         o."user".id AS user_key, o.date AS order_ts, b.delivery_id AS delivery_key
  FROM latest_orders o
  JOIN restaurants r ON r._id = o.restaurant.id
  JOIN users u ON u._id = o."user".id
  JOIN stamps t ON t.ts = o.date
  JOIN bridge b ON b.order_id = o._id),
products AS (
  SELECT DISTINCT m._id AS product_id FROM (
    SELECT unnest(menu) AS m FROM restaurant_docs
    WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00')),
lines AS (
  SELECT order_key, product_id, count, price FROM (
    SELECT d._id AS order_key, unnest(d.order_items) AS item, unnest(range(len(d.order_items))) AS pos
    FROM latest_orders d JOIN orders o ON o.order_key = d._id) x,
    LATERAL (SELECT x.item.id AS product_id, x.item.quantity AS count, x.item.price AS price)
  QUALIFY row_number() OVER (PARTITION BY order_key, product_id ORDER BY pos DESC) = 1),
events AS (
  SELECT id, event_ts, json_extract_string(event_value, '$.order_id') AS order_id, event_value
  FROM bonus_outbox
  WHERE event_type = 'bonus_transaction' AND event_ts > TIMESTAMP '2022-01-01 00:00:00'
    AND json_valid(event_value) AND json_type(event_value) = 'OBJECT'),
latest_events AS (
  SELECT * FROM events WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, id DESC) = 1),
payments AS (
  SELECT order_id, json_extract_string(p, '$.product_id') AS product_id,
         TRY_CAST(trim(json_extract_string(p, '$.bonus_payment')) AS DECIMAL(19,5)) AS bonus_payment,
         TRY_CAST(trim(json_extract_string(p, '$.bonus_grant')) AS DECIMAL(19,5)) AS bonus_grant
  FROM (SELECT order_id, unnest(json_extract(event_value, '$.product_payments[*]')) AS p,
               unnest(range(len(json_extract(event_value, '$.product_payments[*]')))) AS pos
        FROM latest_events)
  QUALIFY row_number() OVER (PARTITION BY order_id, json_extract_string(p, '$.product_id')
                             ORDER BY pos DESC) = 1),
fact AS (
  SELECT l.order_key, l.product_id, l.count, l.price,
         CAST(l.count * l.price AS DECIMAL(19,5)) AS total_sum, p.bonus_payment, p.bonus_grant
  FROM lines l
  JOIN products pr ON pr.product_id = l.product_id
  JOIN payments p ON p.order_id = l.order_key AND p.product_id = l.product_id)
"""

FACT_PRODUCT_SALES_SQL = DDS_FULL_LOAD_SQL + "SELECT * FROM fact"

ORDER_DELIVERY_BRIDGE_SQL = DDS_FULL_LOAD_SQL + "SELECT * FROM bridge"

DDS_REFRESH_SQL = DDS_FULL_LOAD_SQL + """
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'dm_users' AS table_name, (SELECT count(*) FROM users) AS row_count
  UNION ALL SELECT 'dm_restaurants', (SELECT count(*) FROM restaurants)
  UNION ALL SELECT 'dm_timestamps', (SELECT count(*) FROM stamps)
  UNION ALL SELECT 'dm_couriers', (SELECT count(*) FROM couriers)
  UNION ALL SELECT 'dm_deliveries', (SELECT count(*) FROM deliveries)
  UNION ALL SELECT 'dm_products', (SELECT count(*) FROM products)
  UNION ALL SELECT 'dm_orders', (SELECT count(*) FROM orders)
  UNION ALL SELECT 'fct_product_sales', (SELECT count(*) FROM fact))
"""

# Rows held back on a full load, with the time each arrived: an order's (and
# its lines') newest version time, a delivery's newest fetch time.
_PENDING_ROWS_SQL = DDS_FULL_LOAD_SQL + """,
valid_landings AS (
  SELECT * FROM (
    SELECT * FROM delivery_feed
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC) = 1)
  WHERE rate BETWEEN 1 AND 5 AND tip_sum >= 0),
held AS (SELECT * FROM latest_orders h
         WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_key = h._id)),
pending_rows AS (
  SELECT 'order' AS source, _id AS row_key, 'restaurant' AS missing, update_ts AS arrived_at
  FROM held h WHERE NOT EXISTS (SELECT 1 FROM restaurants r WHERE r._id = h.restaurant.id)
  UNION ALL
  SELECT 'order', _id, 'user', update_ts FROM held h
  WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u._id = h."user".id)
  UNION ALL
  SELECT 'order', _id, 'timestamp', update_ts FROM held h
  WHERE NOT EXISTS (SELECT 1 FROM stamps t WHERE t.ts = h.date)
  UNION ALL
  SELECT 'order', _id, 'delivery', update_ts FROM held h
  WHERE NOT EXISTS (SELECT 1 FROM bridge b WHERE b.order_id = h._id)
  UNION ALL
  SELECT 'delivery', delivery_id, 'courier', fetched_at FROM valid_landings v
  WHERE NOT EXISTS (SELECT 1 FROM couriers c WHERE c.courier_id = v.courier_id)
  UNION ALL
  SELECT 'order_line', l.order_key || '/' || l.product_id,
         CASE WHEN pr.product_id IS NULL THEN 'product' ELSE 'bonus' END, lo.update_ts
  FROM lines l
  JOIN latest_orders lo ON lo._id = l.order_key
  LEFT JOIN products pr ON pr.product_id = l.product_id
  LEFT JOIN payments p ON p.order_id = l.order_key AND p.product_id = l.product_id
  WHERE l.product_id IS NOT NULL AND (pr.product_id IS NULL OR p.order_id IS NULL))
"""

PENDING_UNMATCHED_ROWS_SQL = _PENDING_ROWS_SQL + "SELECT source, row_key, missing FROM pending_rows"

PENDING_BACKLOG_REPORT_SQL = _PENDING_ROWS_SQL + """
SELECT source, missing, CAST(count(*) AS BIGINT) AS pending, min(arrived_at) AS oldest,
       CAST(0 AS BIGINT) AS expired
FROM pending_rows GROUP BY ALL
"""
