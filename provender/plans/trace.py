"""Where the revenue of closed orders ends up between the order system and the settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.calendar import DEFAULT_START
from provender.plans.dds import DDS_FULL_LOAD_SQL, order_lines
from provender.plans.reports import newest_orders

AMOUNT = "decimal(38,5)"


def revenue_trace(order_docs: DataFrame, orders: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and revenue of closed orders per restaurant, day and outcome.

    A line is settled if it reached the sales fact.  Otherwise the outcome is the
    first reason met on the way: its order isn't in the dimension, nor its product,
    a later line of the order has the same product, or no bonus event covers it.
    """
    docs = order_docs.select("_id", "final_status", "restaurant", "date", "order_items", "update_ts")
    closed = newest_orders(docs, DEFAULT_START).where("final_status = 'CLOSED'")
    heads = closed.select(F.col("_id").alias("order_id"), F.col("restaurant.id").alias("restaurant_id"),
                          F.to_date("date").alias("order_date"))
    heads = heads.join(orders.select(F.col("order_key").alias("order_id"), F.lit(True).alias("has_order")), "order_id", "left")
    lines = (order_lines(closed).drop("line_total").join(heads, "order_id")
             .join(products.select("product_id", F.lit(True).alias("has_product")), "product_id", "left")
             .join(fact.select(F.col("order_key").alias("order_id"), "product_id", F.lit(True).alias("has_fact")),
                   ["order_id", "product_id"], "left"))
    outcome = (F.when(F.col("has_order").isNull(), "order_pending").when(F.col("has_product").isNull(), "product_unknown")
               .when(~F.col("last_line"), "repeated_line").when(F.col("has_fact").isNull(), "no_bonus").otherwise("settled"))
    return lines.groupBy("restaurant_id", "order_date", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity") * F.col("price")).cast(AMOUNT).alias("amount"))


# Reference SQL (DuckDB, over the raw tables) of the trace after a full load.
REVENUE_TRACE_SQL = DDS_FULL_LOAD_SQL + """,
all_lines AS (
  SELECT _id, restaurant.id AS restaurant_id, CAST(date AS DATE) AS order_date, unnest(order_items) AS item,
         unnest(range(len(order_items))) AS pos
  FROM latest_orders WHERE final_status = 'CLOSED'),
traced AS (
  SELECT l.restaurant_id, l.order_date, l.item,
         CASE WHEN o.order_key IS NULL THEN 'order_pending' WHEN p.product_id IS NULL THEN 'product_unknown'
              WHEN l.pos < max(l.pos) OVER (PARTITION BY l._id, l.item.id) THEN 'repeated_line'
              WHEN f.order_key IS NULL THEN 'no_bonus' ELSE 'settled' END AS outcome
  FROM all_lines l LEFT JOIN orders o ON o.order_key = l._id LEFT JOIN products p ON p.product_id = l.item.id
       LEFT JOIN fact f ON f.order_key = l._id AND f.product_id = l.item.id)
SELECT restaurant_id, order_date, outcome, count(*) AS lines,
       CAST(sum(item.quantity * item.price) AS DECIMAL(38, 5)) AS amount
FROM traced GROUP BY restaurant_id, order_date, outcome
"""
