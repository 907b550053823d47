"""What orders tell about kitchens, users and menus.

Every report takes the newest version of each order and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provender.operators.ordering import numbered
from provender.operators.versions import latest_per_key
from provender.plans.loyalty import SPENT, closed_orders


def order_stages(order_docs: DataFrame) -> DataFrame:
    """(restaurant_id, status, stay): every status an order entered, and the microseconds until the next one.

    The order's last status has no stay.  Entries without a status or time are skipped.
    """
    versions = order_docs.select("_id", "update_ts", F.col("restaurant.id").alias("restaurant_id"), "statuses")
    entry = lambda x, place: F.struct(F.unix_micros(x["dttm"].cast("timestamp")).alias("at"), place.alias("place"), x["status"].alias("status"))
    entries = F.array_sort(F.filter(F.transform("statuses", entry), lambda x: x["at"].isNotNull() & x["status"].isNotNull()))
    stage = lambda x, i: F.struct(x["status"].alias("status"), (F.get("entries", i + 1)["at"] - x["at"]).alias("stay"))
    return (latest_per_key(versions, ["_id"], ["update_ts"]).select("restaurant_id", entries.alias("entries"))
            .select("restaurant_id", F.explode(F.transform("entries", stage)).alias("stage"))
            .select("restaurant_id", "stage.*"))


def order_stage_times(order_docs: DataFrame) -> DataFrame:
    """Per restaurant and status: entries, orders that ended there, and the exact median stay.

    All stays are put in one distributed order, in which the middle rows of each
    group are looked up by number, so no group has to fit into a task.
    """
    group = ["restaurant_id", "status"]
    stays = numbered(order_stages(order_docs), [*group, F.col("stay").asc_nulls_last()])
    middle = lambda offset: F.when(F.col("stays") > 0, F.col("start") + F.floor((F.col("stays") + offset) / 2)).cast("long")
    wanted = (stays.groupBy(*group).agg(F.count(F.lit(1)).alias("entries"), F.count("stay").alias("stays"),
                                        F.min("row_no").alias("start"))
              .select(*group, "entries", (F.col("entries") - F.col("stays")).alias("ended"),
                      F.explode(F.array_distinct(F.array(middle(-1), middle(0)))).alias("row_no")))
    return (wanted.join(stays.select("row_no", "stay"), "row_no", "left").groupBy(*group)
            .agg(F.max("entries").alias("entries"), F.max("ended").alias("ended"),
                 (F.avg("stay") / 1e6).alias("median_seconds")))


def user_retention_cohorts(order_docs: DataFrame) -> DataFrame:
    """Per month of first closed order and later month: users who ordered again, and what they spent.

    Orders are summed by user and month first, so a busy user is a few rows.
    """
    monthly = (closed_orders(order_docs).groupBy("order_user_id", F.trunc("date", "month").alias("month"))
               .agg(F.sum("total").alias("spent"))
               .withColumn("cohort_month", F.min("month").over(Window.partitionBy("order_user_id"))))
    count = lambda month: F.year(month) * 12 + F.month(month)
    cells = monthly.groupBy("cohort_month", (count("month") - count("cohort_month")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("spent"), F.lit(0)).cast(SPENT).alias("amount"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("users"))).over(Window.partitionBy("cohort_month"))
    return cells.select("cohort_month", "months_since", size.alias("cohort_size"), "users", "amount")


def product_pairs(order_docs: DataFrame) -> DataFrame:
    """Per restaurant, the products that shared a closed order, and how much more often than by chance.

    Pairs are formed within one order only and counted before they are shuffled.
    """
    products = F.array_sort(F.array_distinct(F.filter(F.transform("order_items", lambda x: x["id"]), lambda x: x.isNotNull())))
    versions = order_docs.select("_id", "update_ts", "final_status", F.col("restaurant.id").alias("restaurant_id"),
                                 products.alias("products"))
    baskets = (latest_per_key(versions, ["_id"], ["update_ts"]).where("final_status = 'CLOSED' AND size(products) > 0")
               .select("restaurant_id", "products"))
    totals = baskets.groupBy(F.col("restaurant_id").alias("r")).agg(F.count(F.lit(1)).alias("n"))
    single = (baskets.select("restaurant_id", F.explode("products").alias("product"))
              .groupBy("restaurant_id", "product").agg(F.count(F.lit(1)).alias("orders")))
    pairs = (baskets.select("restaurant_id", "products", F.posexplode("products").alias("place", "product_a"))
             .select("restaurant_id", "product_a",
                     F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b"))
             .groupBy("restaurant_id", "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in ("a", "b"):
        counts = single.select(F.col("restaurant_id").alias("r"), F.col("product").alias("p"),
                               F.col("orders").alias(f"orders_{side}"))
        pairs = pairs.join(counts, F.col("restaurant_id").eqNullSafe(F.col("r")) & (F.col(f"product_{side}") == F.col("p"))).drop("r", "p")
    lift = F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(totals, F.col("restaurant_id").eqNullSafe(F.col("r")))
            .select("restaurant_id", "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


# Reference SQL (DuckDB, over the raw tables) of the reports.
_NEWEST_SQL = """
WITH newest AS (
  SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1)"""

ORDER_STAGE_TIMES_SQL = _NEWEST_SQL + """,
entries AS (
  SELECT _id, restaurant.id AS restaurant_id, unnest(statuses) AS s, unnest(range(len(statuses))) AS pos FROM newest),
stays AS (
  SELECT restaurant_id, s.status AS status,
         epoch_us(lead(s.dttm) OVER (PARTITION BY _id ORDER BY s.dttm, pos)) - epoch_us(s.dttm) AS stay
  FROM entries WHERE s.status IS NOT NULL AND s.dttm IS NOT NULL)
SELECT restaurant_id, status, count(*) AS entries, count(*) - count(stay) AS ended, median(stay) / 1e6 AS median_seconds
FROM stays GROUP BY restaurant_id, status
"""

USER_RETENTION_COHORTS_SQL = _NEWEST_SQL + """,
closed AS (
  SELECT _id, "user".id AS user_id, CAST(date_trunc('month', date) AS DATE) AS month, order_items
  FROM newest WHERE final_status = 'CLOSED' AND "user".id IS NOT NULL),
lines AS (SELECT _id, unnest(order_items) AS line FROM closed),
amounts AS (SELECT _id, sum(line.quantity * line.price) AS amount FROM lines GROUP BY _id),
firsts AS (SELECT user_id, min(month) AS cohort_month FROM closed GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size, count(DISTINCT user_id) AS users,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 5)) AS amount
FROM closed JOIN firsts USING (user_id) JOIN sizes USING (cohort_month) LEFT JOIN amounts USING (_id)
GROUP BY cohort_month, month
"""

PRODUCT_PAIRS_SQL = _NEWEST_SQL + """,
items AS (
  SELECT DISTINCT _id, coalesce(restaurant_id, '') AS r, restaurant_id, item.id AS product FROM (
    SELECT _id, restaurant.id AS restaurant_id, unnest(order_items) AS item FROM newest WHERE final_status = 'CLOSED')
  WHERE item.id IS NOT NULL),
totals AS (SELECT r, count(DISTINCT _id) AS n FROM items GROUP BY r),
single AS (SELECT r, product, count(*) AS orders FROM items GROUP BY r, product),
pairs AS (
  SELECT a.r, a.restaurant_id, a.product AS product_a, b.product AS product_b, count(*) AS orders_together
  FROM items a JOIN items b ON a._id = b._id AND a.product < b.product GROUP BY ALL)
SELECT restaurant_id, product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * n / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN totals USING (r) JOIN single a ON a.r = pairs.r AND a.product = product_a
     JOIN single b ON b.r = pairs.r AND b.product = product_b
"""
