"""Former names, prices and restaurants of products, kept as dated ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.calendar import OPEN_END, ts_literal

VALUES = ["product_name", "product_price", "restaurant_key"]
HISTORY_KEY = ["product_id", "active_from"]


def menu_sightings(restaurant_versions: DataFrame) -> DataFrame:
    """What each menu version says of a product: product_id, active_from and VALUES.

    Where several menus of one time list it, the greatest restaurant id counts,
    and the last place in its menu.
    """
    items = restaurant_versions.select(F.col("_id").alias("restaurant_key"), F.col("update_ts").alias("active_from"),
                                       F.posexplode("menu").alias("pos", "item"))
    said = F.struct(F.col("item.name").alias("product_name"), F.col("item.price").alias("product_price"), "restaurant_key")
    return (items.where("item._id IS NOT NULL")
            .groupBy(F.col("item._id").alias("product_id"), "active_from")
            .agg(F.max_by(said, F.struct("restaurant_key", "pos")).alias("said"))
            .select(*HISTORY_KEY, *[f"said.{c}" for c in VALUES]))


def value_ranges(sightings: DataFrame) -> DataFrame:
    """One row for each unbroken run of equal values of a product, until the next run starts."""
    in_time = Window.partitionBy("product_id").orderBy("active_from")
    values = F.struct(*VALUES)
    starts = sightings.withColumn("before", F.lag(values).over(in_time)).where(~values.eqNullSafe(F.col("before")))
    until = F.coalesce(F.lead("active_from").over(in_time), ts_literal(OPEN_END))
    return starts.select(*HISTORY_KEY, until.alias("active_to"), *VALUES)


# Reference SQL (DuckDB, over the raw tables) of the history after a full load.
MENU_HISTORY_SQL = """
WITH items AS (
  SELECT _id AS restaurant_key, update_ts, unnest(menu) AS item, unnest(range(len(menu))) AS pos
  FROM restaurant_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'),
sightings AS (
  SELECT item._id AS product_id, update_ts AS active_from, item.name AS product_name, item.price AS product_price,
         restaurant_key
  FROM items WHERE item._id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item._id, update_ts ORDER BY restaurant_key DESC, pos DESC) = 1),
changes AS (
  SELECT *, lag(product_id) OVER w IS NULL OR lag(product_name) OVER w IS DISTINCT FROM product_name
            OR lag(product_price) OVER w IS DISTINCT FROM product_price
            OR lag(restaurant_key) OVER w <> restaurant_key AS starts
  FROM sightings WINDOW w AS (PARTITION BY product_id ORDER BY active_from))
SELECT product_id, active_from,
       coalesce(lead(active_from) OVER (PARTITION BY product_id ORDER BY active_from), TIMESTAMP '2099-12-31 00:00:00')
         AS active_to, product_name, product_price, restaurant_key
FROM changes WHERE starts
"""
