"""Bonus accounts: every event with the balance it leaves behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.documents import parsed_transactions
from provender.operators.ordering import running_balance

SUM = "decimal(38,5)"


def account_changes(outbox: DataFrame) -> DataFrame:
    """(event_id, event_ts, account_id, change) of the newest bonus transaction of each order.

    ``change`` is what was granted less what was paid with; amounts that are
    missing or no numbers count as nothing.
    """
    number = lambda text: F.coalesce(F.trim(text).try_cast(SUM), F.lit(0).cast(SUM))
    change = F.aggregate("p.product_payments", F.lit(0).cast(SUM), lambda so_far, pay: (
        so_far + number(pay["bonus_grant"]) - number(pay["bonus_payment"])).cast(SUM))
    newest = (parsed_transactions(outbox).where("p.order_id IS NOT NULL")
              .groupBy("p.order_id")
              .agg(F.max_by(F.struct("event_id", "event_ts", F.trim("p.user_id").try_cast("bigint").alias("account_id"),
                                     F.coalesce(change, F.lit(0).cast(SUM)).alias("change")),
                            F.struct("event_ts", "event_id")).alias("event")))
    return newest.select("event.*").where("account_id IS NOT NULL")


def recorded_balances(outbox: DataFrame) -> DataFrame:
    """(event_id, event_ts, account_id, before, after) of the usable balance records."""
    event = F.try_parse_json("event_value")
    number = lambda path, kind: F.trim(F.try_variant_get(event, path, "string")).try_cast(kind)
    return (outbox.where("event_type = 'user_balance_change'")
            .select(F.col("id").alias("event_id"), "event_ts", number("$.user_id", "bigint").alias("account_id"),
                    number("$.balance_before", SUM).alias("before"), number("$.balance_after", SUM).alias("after"))
            .where("account_id IS NOT NULL AND after IS NOT NULL"))


def account_statement(outbox: DataFrame) -> DataFrame:
    """One row per event of an account, with the balance after it.

    A transaction changes the balance and a balance record sets it.  ``gap`` is how
    far a record's own "before" lies from the balance that the events before it give.
    """
    events = account_changes(outbox).unionByName(recorded_balances(outbox), allowMissingColumns=True)
    return (running_balance(events, "account_id", ["event_ts", "event_id"], change="change", setting="after")
            .select("event_id", "account_id", "event_ts", "change", "balance",
                    (F.col("before") - F.col("balance_before")).cast(SUM).alias("gap")))


# Reference SQL (DuckDB, over the raw tables) of the statement.
ACCOUNT_STATEMENT_SQL = """
WITH parsed AS (
  SELECT id, event_ts, event_type, CASE WHEN json_valid(event_value) THEN event_value END AS j FROM bonus_outbox),
transactions AS (
  SELECT * FROM parsed
  WHERE event_type = 'bonus_transaction' AND json_type(j) = 'OBJECT' AND json_extract_string(j, '$.order_id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(j, '$.order_id') ORDER BY event_ts DESC, id DESC) = 1),
payments AS (SELECT id, unnest(json_extract(j, '$.product_payments[*]')) AS p FROM transactions),
sums AS (
  SELECT id, sum(coalesce(TRY_CAST(json_extract_string(p, '$.bonus_grant') AS DECIMAL(28, 5)), 0)
                 - coalesce(TRY_CAST(json_extract_string(p, '$.bonus_payment') AS DECIMAL(28, 5)), 0)) AS change
  FROM payments GROUP BY id),
events AS (
  SELECT t.id, event_ts, TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT) AS account_id,
         coalesce(change, 0) AS change, NULL AS before, NULL AS after
  FROM transactions t LEFT JOIN sums USING (id)
  UNION ALL
  SELECT id, event_ts, TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT), NULL,
         TRY_CAST(json_extract_string(j, '$.balance_before') AS DECIMAL(28, 5)),
         TRY_CAST(json_extract_string(j, '$.balance_after') AS DECIMAL(28, 5)) AS after
  FROM parsed WHERE event_type = 'user_balance_change' AND json_extract_string(j, '$.balance_after') IS NOT NULL),
summed AS (
  SELECT *, coalesce(sum(change) OVER w, 0) AS total FROM events WHERE account_id IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY event_ts, id)),
balances AS (
  SELECT *, total + coalesce(last_value(after - total IGNORE NULLS) OVER (
    PARTITION BY account_id ORDER BY event_ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS balance
  FROM summed)
SELECT id AS event_id, account_id, event_ts, change, balance,
       before - coalesce(lag(balance) OVER (PARTITION BY account_id ORDER BY event_ts, id), 0) AS gap
FROM balances
"""
