"""Declared schemas of the raw inputs and of the warehouse tables.

Raw inputs carry only the fields the warehouse uses; Parquet inputs bring
their own schema, while JSON exports and streams are read with these.
Timestamps carry no zone (``timestamp_ntz``) and money is decimal.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType,
    MapType, ShortType, StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(19, 5)
AMOUNT = DecimalType(14, 2)
RATING = DecimalType(4, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


BONUS_RANKS = _struct(("id", IntegerType()), ("name", StringType()),
                      ("bonus_percent", MONEY), ("min_payment_threshold", MONEY))
BONUS_USERS = _struct(("id", LongType()), ("order_user_id", StringType()))
BONUS_OUTBOX = _struct(("id", LongType()), ("event_ts", TimestampNTZType()),
                       ("event_type", StringType()), ("event_value", StringType()))

USER_DOC = _struct(("_id", StringType()), ("name", StringType()), ("login", StringType()),
                   ("registration_ts", TimestampNTZType()), ("update_ts", TimestampNTZType()))
MENU_ITEM = _struct(("_id", StringType()), ("name", StringType()), ("price", MONEY),
                    ("category", StringType()))
RESTAURANT_DOC = _struct(("_id", StringType()), ("name", StringType()),
                         ("menu", ArrayType(MENU_ITEM)), ("update_ts", TimestampNTZType()))
ORDER_ITEM = _struct(("id", StringType()), ("name", StringType()),
                     ("quantity", IntegerType()), ("price", MONEY))
ORDER_DOC = _struct(
    ("_id", StringType()), ("date", TimestampNTZType()), ("final_status", StringType()),
    ("restaurant", _struct(("id", StringType()))), ("user", _struct(("id", StringType()))),
    ("order_items", ArrayType(ORDER_ITEM)),
    ("statuses", ArrayType(_struct(("status", StringType()), ("dttm", TimestampNTZType())))),
    ("update_ts", TimestampNTZType()))
COURIER_FEED = _struct(("_id", StringType()), ("name", StringType()),
                       ("fetched_at", TimestampNTZType()))
DELIVERY = _struct(("order_id", StringType()), ("order_ts", TimestampNTZType()),
                   ("delivery_id", StringType()), ("courier_id", StringType()),
                   ("address", StringType()), ("delivery_ts", TimestampNTZType()),
                   ("rate", IntegerType()), ("tip_sum", AMOUNT))
DELIVERY_FEED = StructType(DELIVERY.fields + [StructField("fetched_at", TimestampNTZType(), True)])

SOURCE_SCHEMAS = {
    "bonus_ranks": BONUS_RANKS, "bonus_users": BONUS_USERS, "bonus_outbox": BONUS_OUTBOX,
    "user_docs": USER_DOC, "restaurant_docs": RESTAURANT_DOC, "order_docs": ORDER_DOC,
    "courier_feed": COURIER_FEED, "delivery_feed": DELIVERY_FEED,
}

# Bonus-transaction payload.  Numeric leaves are read as text so that quoted
# numbers ("20.00") and bare numbers parse to the same value.
PAYMENT_TEXT = _struct(("product_id", StringType()), ("price", StringType()),
                       ("quantity", StringType()), ("product_cost", StringType()),
                       ("bonus_payment", StringType()), ("bonus_grant", StringType()))
BONUS_TRANSACTION_TEXT = _struct(("user_id", StringType()), ("order_id", StringType()),
                                 ("order_date", StringType()),
                                 ("product_payments", ArrayType(PAYMENT_TEXT)))

# Envelope of a staged document: key, JSON text, version time.
ENVELOPE = _struct(("object_id", StringType()), ("object_value", StringType()),
                   ("update_ts", TimestampNTZType()))

CURSORS = _struct(("workflow_key", StringType()),
                  ("workflow_settings", MapType(StringType(), StringType())))

DM_USERS = _struct(("id", LongType()), ("user_id", StringType()), ("user_name", StringType()),
                   ("user_login", StringType()))
DM_RESTAURANTS = _struct(("id", LongType()), ("restaurant_id", StringType()),
                         ("restaurant_name", StringType()), ("active_from", TimestampNTZType()),
                         ("active_to", TimestampNTZType()))
DM_TIMESTAMPS = _struct(("id", LongType()), ("ts", TimestampNTZType()), ("year", ShortType()),
                        ("month", ShortType()), ("day", ShortType()), ("date", DateType()),
                        ("time", StringType()))
DM_COURIERS = _struct(("id", LongType()), ("courier_id", StringType()),
                      ("courier_name", StringType()))
DM_DELIVERIES = _struct(("id", LongType()), ("delivery_id", StringType()),
                        ("courier_key", StringType()), ("courier_id", LongType()),
                        ("address", StringType()), ("delivery_ts", TimestampNTZType()),
                        ("rate", IntegerType()), ("tip_sum", AMOUNT),
                        ("order_key", StringType()), ("timestamp_id", LongType()),
                        ("fetched_at", TimestampNTZType()))
DM_PRODUCTS = _struct(("id", LongType()), ("product_id", StringType()),
                      ("product_name", StringType()), ("product_price", MONEY),
                      ("active_from", TimestampNTZType()), ("active_to", TimestampNTZType()),
                      ("restaurant_key", StringType()), ("restaurant_id", LongType()))
DM_ORDERS = _struct(("id", LongType()), ("order_key", StringType()),
                    ("order_status", StringType()), ("restaurant_key", StringType()),
                    ("user_key", StringType()), ("order_ts", TimestampNTZType()),
                    ("delivery_key", StringType()), ("restaurant_id", LongType()),
                    ("user_id", LongType()), ("timestamp_id", LongType()),
                    ("delivery_id", LongType()), ("update_ts", TimestampNTZType()))
# Natural keys first, as reported; the surrogate ids of the order and product
# rows (order_sk, product_sk) form the upsert key.
FCT_PRODUCT_SALES = _struct(("order_key", StringType()), ("product_id", StringType()),
                            ("count", IntegerType()), ("price", MONEY), ("total_sum", MONEY),
                            ("bonus_payment", MONEY), ("bonus_grant", MONEY),
                            ("order_sk", LongType()), ("product_sk", LongType()))
BRIDGE = _struct(("order_id", StringType()), ("delivery_id", StringType()),
                 ("delivery_count", LongType()), ("delivery_sk", LongType()))

LEDGER = _struct(("id", LongType()), ("courier_id", StringType()), ("courier_name", StringType()),
                 ("settlement_year", ShortType()), ("settlement_month", ShortType()),
                 ("orders_count", LongType()), ("orders_total_sum", AMOUNT),
                 ("rate_avg", RATING), ("order_processing_fee", AMOUNT),
                 ("courier_order_sum", AMOUNT), ("courier_tips_sum", AMOUNT),
                 ("courier_reward_sum", AMOUNT))
SETTLEMENT = _struct(("restaurant_id", StringType()), ("restaurant_name", StringType()),
                     ("settlement_date", DateType()), ("orders_count", LongType()),
                     ("orders_total_sum", AMOUNT), ("orders_bonus_payment_sum", AMOUNT),
                     ("orders_bonus_granted_sum", AMOUNT), ("order_processing_fee", AMOUNT),
                     ("restaurant_reward_sum", AMOUNT))

PENDING = _struct(("source", StringType()), ("row_key", StringType()), ("missing", StringType()),
                  ("arrived_at", TimestampNTZType()))
QUARANTINE = _struct(("source", StringType()), ("row_key", StringType()),
                     ("reason", StringType()), ("arrived_at", TimestampNTZType()),
                     ("row", StringType()))

BOOLEAN = BooleanType()
