"""Payout marts over the dimensions and the sales fact.

* ``courier_ledger``: monthly courier payouts over product lines (each line
  of an order counts, and carries its delivery's rating and tip).
* ``courier_ledger_per_order``: the same ledger with each order counted once
  and the share and minimum applied per order.
* ``restaurant_settlement``: daily revenue, bonuses, fee and payout per
  restaurant over closed orders.

Amounts are exact decimals until the final cast, which rounds once, half
away from zero.  The ledger's tier compares the exact sum of ratings with
``bound * count``, so a mean of 4.895 is stored as 4.90 but paid at 8 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.money import (
    COURIER_TIERS, PRECISE_PAYOUT, PRECISE_TIPS, PRECISE_TOTAL, PROCESSING_FEE, TIP_SHARE, amount, courier_payout, dec, exact_mean,
    tier_number, tier_value,
)
from provender.operators.keys import hash_key

FIRST_SETTLEMENT_YEAR = 2022


def ledger_input(fact: DataFrame, orders: DataFrame, deliveries: DataFrame,
                 couriers: DataFrame) -> DataFrame:
    """Fact lines with their order's month, delivery rating and tip, and courier.

    The fact is reduced per order before the joins (sum of totals and line
    count), so the order-grain tables join an order-grain input.
    """
    per_order = fact.groupBy("order_sk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_sum").alias("order_total"))
    o = orders.select(F.col("id").alias("order_sk"), "order_ts",
                      F.col("delivery_id").alias("delivery_sk"))
    d = deliveries.select(F.col("id").alias("delivery_sk"), F.col("courier_id").alias("courier_sk"),
                          "rate", "tip_sum")
    c = couriers.select(F.col("id").alias("courier_sk"), F.col("courier_id"), "courier_name")
    return (per_order.join(o, "order_sk").join(d, "delivery_sk").join(c, "courier_sk")
            .where(F.year("order_ts") >= FIRST_SETTLEMENT_YEAR)
            .select("courier_id", "courier_name",
                    F.year("order_ts").cast("smallint").alias("settlement_year"),
                    F.month("order_ts").cast("smallint").alias("settlement_month"),
                    "order_sk", "lines", "order_total", "rate", "tip_sum"))


def _ledger_columns(count, total, rate_sum, rate_n, tips, order_sum) -> list:
    return [count.cast("long").alias("orders_count"),
            amount(total).alias("orders_total_sum"),
            exact_mean(rate_sum, rate_n).cast("decimal(4,2)").alias("rate_avg"),
            amount(total.cast(PRECISE_TOTAL) * dec(PROCESSING_FEE)).alias("order_processing_fee"),
            amount(order_sum).alias("courier_order_sum"),
            amount(tips).alias("courier_tips_sum"),
            amount(order_sum.cast(PRECISE_PAYOUT) + tips.cast(PRECISE_TIPS) * dec(TIP_SHARE)).alias("courier_reward_sum")]


LEDGER_KEY = ["courier_id", "settlement_year", "settlement_month"]


def courier_ledger(inputs: DataFrame, tiers=COURIER_TIERS) -> DataFrame:
    """Monthly ledger over product lines: every line counts as an order and
    weighs its delivery's rating and tip once.  The share and minimum apply
    to the month's total."""
    g = inputs.groupBy(*LEDGER_KEY).agg(
        F.first("courier_name").alias("courier_name"),
        F.sum("lines").alias("n"),
        F.sum("order_total").alias("total"),
        F.sum(F.col("rate").cast("long") * F.col("lines")).alias("rate_sum"),
        F.sum(F.col("tip_sum") * F.col("lines")).alias("tips"))
    tier = tier_number(F.col("rate_sum"), F.col("n"), tiers)
    order_sum = courier_payout(F.col("total"), tier, tiers)
    return g.select(hash_key(*LEDGER_KEY).alias("id"), "courier_id", "courier_name",
                    "settlement_year", "settlement_month",
                    *_ledger_columns(F.col("n"), F.col("total"), F.col("rate_sum"), F.col("n"),
                                     F.col("tips"), order_sum))


def courier_ledger_per_order(inputs: DataFrame, tiers=COURIER_TIERS) -> DataFrame:
    """Monthly ledger with each order once: the tier comes from the month's
    mean order rating, and the share and minimum apply to each order."""
    g = inputs.groupBy(*LEDGER_KEY).agg(
        F.first("courier_name").alias("courier_name"),
        F.count(F.lit(1)).alias("n"),
        F.sum("order_total").alias("total"),
        F.sum(F.col("rate").cast("long")).alias("rate_sum"),
        F.sum("tip_sum").alias("tips"),
        *[F.sum(courier_payout(F.col("order_total"), F.lit(i), tiers)).alias(f"_pay{i}")
          for i in range(1, len(tiers) + 1)])
    tier = tier_number(F.col("rate_sum"), F.col("n"), tiers)
    order_sum = None
    for i in range(1, len(tiers) + 1):
        order_sum = (F.when(tier == i, F.col(f"_pay{i}")) if order_sum is None
                     else order_sum.when(tier == i, F.col(f"_pay{i}")))
    return g.select(hash_key(*LEDGER_KEY).alias("id"), "courier_id", "courier_name",
                    "settlement_year", "settlement_month",
                    *_ledger_columns(F.col("n"), F.col("total"), F.col("rate_sum"), F.col("n"),
                                     F.col("tips"), order_sum))


def ledger_tier_audit(inputs: DataFrame, tiers=COURIER_TIERS) -> DataFrame:
    """Per ledger row: the tier from the unrounded mean rating, its share and
    minimum, and whether the minimum decided the payout."""
    g = inputs.groupBy(*LEDGER_KEY).agg(
        F.sum("lines").alias("n"), F.sum("order_total").alias("total"),
        F.sum(F.col("rate").cast("long") * F.col("lines")).alias("rate_sum"))
    tier = tier_number(F.col("rate_sum"), F.col("n"), tiers)
    return g.select(*LEDGER_KEY,
                    exact_mean(F.col("rate_sum"), F.col("n")).cast("decimal(4,2)").alias("rate_avg"),
                    tier.cast("int").alias("tier"),
                    tier_value(tier, 1, tiers).cast("decimal(4,2)").alias("pct"),
                    tier_value(tier, 2, tiers).cast("decimal(14,2)").alias("minimum"),
                    (F.col("total") * tier_value(tier, 1, tiers) < tier_value(tier, 2, tiers))
                    .alias("min_applied"))


SETTLEMENT_KEY = ["restaurant_id", "settlement_date"]


def restaurant_settlement(fact: DataFrame, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Daily settlement per restaurant over CLOSED orders; the reward may be negative."""
    per_order = fact.groupBy("order_sk").agg(
        F.sum("total_sum").alias("t"), F.sum("bonus_payment").alias("b"),
        F.sum("bonus_grant").alias("g"))
    o = (orders.where(F.col("order_status") == "CLOSED")
         .select(F.col("id").alias("order_sk"), F.col("restaurant_id").alias("restaurant_sk"),
                 F.to_date("order_ts").alias("settlement_date")))
    r = restaurants.select(F.col("id").alias("restaurant_sk"), "restaurant_id", "restaurant_name")
    g = (per_order.join(o, "order_sk").join(r, "restaurant_sk")
         .groupBy("restaurant_id", "settlement_date")
         .agg(F.first("restaurant_name").alias("restaurant_name"),
              F.count(F.lit(1)).alias("orders_count"),
              F.sum("t").alias("t"), F.sum("b").alias("b"), F.sum("g").alias("g")))
    fee = F.col("t") * dec(PROCESSING_FEE)
    return g.select("restaurant_id", "restaurant_name", "settlement_date", "orders_count",
                    amount(F.col("t")).alias("orders_total_sum"),
                    amount(F.col("b")).alias("orders_bonus_payment_sum"),
                    amount(F.col("g")).alias("orders_bonus_granted_sum"),
                    amount(fee).alias("order_processing_fee"),
                    amount(F.col("t") - F.coalesce(F.col("b"), dec(0)) - fee)
                    .alias("restaurant_reward_sum"))


def ledger_rules() -> dict:
    """Constraints of a ledger row; each is true on a violating row (null passes)."""
    money = ["orders_total_sum", "order_processing_fee", "courier_order_sum",
             "courier_tips_sum", "courier_reward_sum"]
    cols = ["courier_id", "courier_name", "settlement_year", "settlement_month", "orders_count",
            "rate_avg"] + money
    required = None
    for c in cols:
        required = F.col(c).isNull() if required is None else required | F.col(c).isNull()
    negative = F.col("orders_count") < 0
    for c in money:
        negative = negative | (F.col(c) < 0)
    return {"required": required,
            "year": (F.col("settlement_year") < 2022) | (F.col("settlement_year") > 2499),
            "month": (F.col("settlement_month") < 1) | (F.col("settlement_month") > 12),
            "rate": (F.col("rate_avg") < 1) | (F.col("rate_avg") > 5),
            "non_negative": negative}


# Reference SQL (DuckDB, over the raw tables) of the marts on a full load.
# Means are rounded with integer arithmetic and tiers compare sums with
# bound * count, so both are exact.
_LEDGER_INPUT_SQL = """,
ledger_lines AS (
  SELECT c.courier_id, c.courier_name, year(o.order_ts) AS y, month(o.order_ts) AS m,
         f.order_key, f.total_sum, d.rate, d.tip_sum
  FROM fact f JOIN orders o ON o.order_key = f.order_key
  JOIN deliveries d ON d.delivery_id = o.delivery_key
  JOIN couriers c ON c.courier_id = d.courier_id
  WHERE year(o.order_ts) >= 2022)
"""

_LEDGER_SELECT_SQL = """
SELECT courier_id, courier_name, CAST(y AS SMALLINT) AS settlement_year,
       CAST(m AS SMALLINT) AS settlement_month, CAST(n AS BIGINT) AS orders_count,
       CAST(t AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(CAST((200 * s + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(4,2)) AS rate_avg,
       CAST(t * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(pay AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(tips AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(pay + tips * 0.95 AS DECIMAL(14,2)) AS courier_reward_sum
FROM g
"""

def _ledger_sql() -> str:
    from provender.plans.dds import DDS_FULL_LOAD_SQL
    tier = """CASE WHEN s < 4 * n THEN 1 WHEN 2 * s < 9 * n THEN 2
                   WHEN 10 * s < 49 * n THEN 3 ELSE 4 END"""
    return (DDS_FULL_LOAD_SQL + _LEDGER_INPUT_SQL + f""",
g0 AS (
  SELECT courier_id, courier_name, y, m, count(*) AS n, sum(total_sum) AS t,
         sum(rate) AS s, sum(tip_sum) AS tips
  FROM ledger_lines GROUP BY ALL),
g AS (
  SELECT *, CASE {tier}
              WHEN 1 THEN greatest(t * 0.05, 100) WHEN 2 THEN greatest(t * 0.07, 150)
              WHEN 3 THEN greatest(t * 0.08, 175) ELSE greatest(t * 0.10, 200) END AS pay
  FROM g0)
""" + _LEDGER_SELECT_SQL)


def _ledger_per_order_sql() -> str:
    from provender.plans.dds import DDS_FULL_LOAD_SQL
    tier = """CASE WHEN s < 4 * n THEN 1 WHEN 2 * s < 9 * n THEN 2
                   WHEN 10 * s < 49 * n THEN 3 ELSE 4 END"""
    return (DDS_FULL_LOAD_SQL + _LEDGER_INPUT_SQL + f""",
per_order AS (
  SELECT courier_id, courier_name, y, m, order_key, sum(total_sum) AS ot,
         any_value(rate) AS rate, any_value(tip_sum) AS tip
  FROM ledger_lines GROUP BY ALL),
g0 AS (
  SELECT courier_id, courier_name, y, m, count(*) AS n, sum(ot) AS t, sum(rate) AS s,
         sum(tip) AS tips,
         sum(greatest(ot * 0.05, 100)) AS p1, sum(greatest(ot * 0.07, 150)) AS p2,
         sum(greatest(ot * 0.08, 175)) AS p3, sum(greatest(ot * 0.10, 200)) AS p4
  FROM per_order GROUP BY ALL),
g AS (
  SELECT *, CASE {tier} WHEN 1 THEN p1 WHEN 2 THEN p2 WHEN 3 THEN p3 ELSE p4 END AS pay
  FROM g0)
""" + _LEDGER_SELECT_SQL)


def _tier_audit_sql() -> str:
    from provender.plans.dds import DDS_FULL_LOAD_SQL
    tier = """CASE WHEN s < 4 * n THEN 1 WHEN 2 * s < 9 * n THEN 2
                   WHEN 10 * s < 49 * n THEN 3 ELSE 4 END"""
    return (DDS_FULL_LOAD_SQL + _LEDGER_INPUT_SQL + f""",
g AS (
  SELECT courier_id, y, m, count(*) AS n, sum(total_sum) AS t, sum(rate) AS s,
         {tier} AS tier
  FROM ledger_lines GROUP BY ALL)
SELECT courier_id, CAST(y AS SMALLINT) AS settlement_year, CAST(m AS SMALLINT) AS settlement_month,
       CAST(CAST((200 * s + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(4,2)) AS rate_avg,
       CAST(tier AS INTEGER) AS tier,
       CAST([0.05, 0.07, 0.08, 0.10][tier] AS DECIMAL(4,2)) AS pct,
       CAST([100, 150, 175, 200][tier] AS DECIMAL(14,2)) AS minimum,
       t * [0.05, 0.07, 0.08, 0.10][tier] < [100, 150, 175, 200][tier] AS min_applied
FROM g
""")


def _settlement_sql() -> str:
    from provender.plans.dds import DDS_FULL_LOAD_SQL
    return DDS_FULL_LOAD_SQL + """
SELECT o.restaurant_key AS restaurant_id, r.name AS restaurant_name,
       CAST(o.order_ts AS DATE) AS settlement_date,
       CAST(count(DISTINCT f.order_key) AS BIGINT) AS orders_count,
       CAST(sum(f.total_sum) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(sum(f.bonus_payment) AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(sum(f.bonus_grant) AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(sum(f.total_sum) * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(sum(f.total_sum) - coalesce(sum(f.bonus_payment), 0) - sum(f.total_sum) * 0.25
            AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM fact f JOIN orders o ON o.order_key = f.order_key
JOIN restaurants r ON r._id = o.restaurant_key
WHERE o.order_status = 'CLOSED'
GROUP BY ALL
"""


COURIER_LEDGER_SQL = _ledger_sql()
COURIER_LEDGER_PER_ORDER_SQL = _ledger_per_order_sql()
LEDGER_TIER_AUDIT_SQL = _tier_audit_sql()
RESTAURANT_SETTLEMENT_SQL = _settlement_sql()

MART_REFRESH_SQL = f"""
SELECT 'dm_courier_ledger' AS mart, CAST((SELECT count(*) FROM ({COURIER_LEDGER_SQL})) AS BIGINT)
         AS rows_written,
       (SELECT strftime(max(fetched_at), '%Y-%m-%d %H:%M:%S') FROM delivery_feed) AS cursor_value
UNION ALL
SELECT 'dm_settlement_report', CAST((SELECT count(*) FROM ({RESTAURANT_SETTLEMENT_SQL})) AS BIGINT),
       (SELECT strftime(max(fetched_at), '%Y-%m-%d %H:%M:%S') FROM delivery_feed)
"""

VALIDATE_LEDGER_SQL = f"""
WITH ledger AS (SELECT * FROM ({COURIER_LEDGER_SQL}))
SELECT 'required' AS rule, CAST(count(*) FILTER (WHERE courier_id IS NULL OR courier_name IS NULL
         OR settlement_year IS NULL OR settlement_month IS NULL OR orders_count IS NULL
         OR rate_avg IS NULL OR orders_total_sum IS NULL OR order_processing_fee IS NULL
         OR courier_order_sum IS NULL OR courier_tips_sum IS NULL OR courier_reward_sum IS NULL)
         AS BIGINT) AS violations FROM ledger
UNION ALL SELECT 'year', CAST(count(*) FILTER (WHERE settlement_year < 2022 OR settlement_year > 2499)
         AS BIGINT) FROM ledger
UNION ALL SELECT 'month', CAST(count(*) FILTER (WHERE settlement_month < 1 OR settlement_month > 12)
         AS BIGINT) FROM ledger
UNION ALL SELECT 'rate', CAST(count(*) FILTER (WHERE rate_avg < 1 OR rate_avg > 5) AS BIGINT) FROM ledger
UNION ALL SELECT 'non_negative', CAST(count(*) FILTER (WHERE orders_count < 0 OR orders_total_sum < 0
         OR order_processing_fee < 0 OR courier_order_sum < 0 OR courier_tips_sum < 0
         OR courier_reward_sum < 0) AS BIGINT) FROM ledger
UNION ALL SELECT 'unique', CAST(count(*) - count(DISTINCT (courier_id, settlement_year, settlement_month))
         AS BIGINT) FROM ledger
"""


def ledger_method_gap(inputs: DataFrame, tiers=COURIER_TIERS) -> DataFrame:
    """Per courier-month: the payout of the product-line ledger next to the
    per-order ledger, and the difference (line minus order).

    The line ledger counts a multi-product order once per line, weighting its
    rating and tip by its line count, and applies the minimum to the month;
    this report shows where that changes what a courier is paid.
    """
    lines = courier_ledger(inputs, tiers).select(
        *LEDGER_KEY, F.col("orders_count").alias("line_count"),
        F.col("courier_reward_sum").alias("line_reward_sum"))
    orders = courier_ledger_per_order(inputs, tiers).select(
        *LEDGER_KEY, "orders_count", F.col("courier_reward_sum").alias("order_reward_sum"))
    return (lines.join(orders, LEDGER_KEY)
            .select(*LEDGER_KEY, "line_count", "orders_count", "line_reward_sum",
                    "order_reward_sum",
                    (F.col("line_reward_sum") - F.col("order_reward_sum"))
                    .cast("decimal(14,2)").alias("reward_gap")))


LEDGER_METHOD_GAP_SQL = f"""
SELECT l.courier_id, l.settlement_year, l.settlement_month, l.orders_count AS line_count,
       o.orders_count, l.courier_reward_sum AS line_reward_sum,
       o.courier_reward_sum AS order_reward_sum,
       CAST(l.courier_reward_sum - o.courier_reward_sum AS DECIMAL(14,2)) AS reward_gap
FROM ({COURIER_LEDGER_SQL}) l
JOIN ({COURIER_LEDGER_PER_ORDER_SQL}) o
  USING (courier_id, settlement_year, settlement_month)
"""
