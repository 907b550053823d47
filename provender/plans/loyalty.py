"""Loyalty ranks: the one recorded for an account against the one its spending earns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.operators.ordering import greatest_bound
from provender.operators.versions import latest_per_key

SPENT = "decimal(38,5)"


def closed_orders(order_docs: DataFrame) -> DataFrame:
    """(order_user_id, date, total) of every closed order with a user: the exact sum of its lines.

    Each version is summed before the newest is chosen, so its lines are never shuffled.
    """
    nothing = F.lit(0).cast(SPENT)
    total = F.aggregate("order_items", nothing, lambda so_far, line: (
        so_far + F.coalesce(line["quantity"] * line["price"], nothing)).cast(SPENT))
    versions = order_docs.select("_id", "update_ts", "final_status", "date", F.col("user.id").alias("order_user_id"),
                                 total.alias("total"))
    return (latest_per_key(versions, ["_id"], ["update_ts"])
            .where("final_status = 'CLOSED' AND order_user_id IS NOT NULL")
            .select("order_user_id", "date", "total"))


def user_spending(order_docs: DataFrame) -> DataFrame:
    """(order_user_id, spent) over all closed orders."""
    return closed_orders(order_docs).groupBy("order_user_id").agg(F.sum("total").cast(SPENT).alias("spent"))


def recorded_ranks(outbox: DataFrame) -> DataFrame:
    """(account_id, recorded_rank_id): the newest usable ``user_rank`` event of each account."""
    event = F.try_parse_json("event_value")
    number = lambda path, kind: F.trim(F.try_variant_get(event, path, "string")).try_cast(kind)
    return (outbox.where("event_type = 'user_rank'")
            .select(number("$.user_id", "bigint").alias("account_id"), number("$.rank_id", "int").alias("rank_id"),
                    F.struct("event_ts", "id").alias("at"))
            .where("account_id IS NOT NULL AND rank_id IS NOT NULL")
            .groupBy("account_id").agg(F.max_by("rank_id", "at").alias("recorded_rank_id")))


def rank_review(ranks: DataFrame, accounts: DataFrame, outbox: DataFrame, order_docs: DataFrame) -> DataFrame:
    """One row per account: what its user spent, the rank this earns and the rank on record."""
    spent = (accounts.join(user_spending(order_docs), "order_user_id", "left")
             .select(F.col("id").alias("account_id"), "order_user_id",
                     F.coalesce("spent", F.lit(0).cast(SPENT)).alias("spent")))
    earned = greatest_bound(spent, "spent", ranks, "min_payment_threshold", "id")
    return (spent.join(earned, "spent", "left").join(recorded_ranks(outbox), "account_id", "left")
            .select("account_id", "order_user_id", "spent", F.col("id").cast("int").alias("earned_rank_id"),
                    "recorded_rank_id"))


# Reference SQL (DuckDB, over the raw tables) of the review.
RANK_REVIEW_SQL = """
WITH newest AS (
  SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
lines AS (SELECT "user".id AS user_id, unnest(order_items) AS line FROM newest WHERE final_status = 'CLOSED'),
spending AS (SELECT user_id, sum(line.quantity * line.price) AS spent FROM lines GROUP BY user_id),
accounts AS (
  SELECT id AS account_id, order_user_id, coalesce(spent, 0) AS spent
  FROM bonus_users LEFT JOIN spending ON user_id = order_user_id),
events AS (
  SELECT id, event_ts, CASE WHEN json_valid(event_value) THEN event_value END AS j
  FROM bonus_outbox WHERE event_type = 'user_rank'),
ranked AS (
  SELECT id, event_ts, TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT) AS account_id,
         TRY_CAST(json_extract_string(j, '$.rank_id') AS INTEGER) AS rank_id
  FROM events),
recorded AS (
  SELECT account_id, rank_id FROM ranked WHERE account_id IS NOT NULL AND rank_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY event_ts DESC, id DESC) = 1)
SELECT a.account_id, a.order_user_id, CAST(a.spent AS DECIMAL(38, 5)) AS spent, r.id AS earned_rank_id,
       recorded.rank_id AS recorded_rank_id
FROM accounts a LEFT JOIN bonus_ranks r ON r.min_payment_threshold <= a.spent
     LEFT JOIN recorded ON recorded.account_id = a.account_id
QUALIFY row_number() OVER (PARTITION BY a.account_id ORDER BY r.min_payment_threshold DESC NULLS LAST, r.id DESC) = 1
"""
