"""The payment run's register: every payout of both marts, numbered in report order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender import schemas
from provender.operators.ordering import numbered
from provender.plans import marts

REGISTER = ["report", "row_no", "payee_id", "payee_name", "period_start", "amount"]


def courier_payouts(ledger: DataFrame) -> DataFrame:
    """The ledger's payouts by month, then courier."""
    rows = ledger.select(
        F.lit("courier").alias("report"), F.col("courier_id").alias("payee_id"), F.col("courier_name").alias("payee_name"),
        F.make_date("settlement_year", "settlement_month", F.lit(1)).alias("period_start"),
        F.col("courier_reward_sum").cast(schemas.AMOUNT).alias("amount"))
    return numbered(rows, ["period_start", "payee_id"]).select(*REGISTER)


def restaurant_payouts(settlement: DataFrame) -> DataFrame:
    """The settlement's payouts by restaurant, then day."""
    rows = settlement.select(
        F.lit("restaurant").alias("report"), F.col("restaurant_id").alias("payee_id"),
        F.col("restaurant_name").alias("payee_name"), F.col("settlement_date").alias("period_start"),
        F.col("restaurant_reward_sum").cast(schemas.AMOUNT).alias("amount"))
    return numbered(rows, ["payee_id", "period_start"]).select(*REGISTER)


def write_register(ledger: DataFrame, settlement: DataFrame, folder: str) -> DataFrame:
    """Write each report to a folder of its own, its files in ``row_no`` order; returns both."""
    reports = {"courier": courier_payouts(ledger), "restaurant": restaurant_payouts(settlement)}
    for name, rows in reports.items():
        rows.write.parquet(f"{folder}/{name}")
    read = ledger.sparkSession.read.schema(reports["courier"].schema)
    return read.parquet(*[f"{folder}/{name}" for name in reports])


# Reference SQL (DuckDB, over the raw tables) of the register.
PAYOUT_REGISTER_SQL = f"""
WITH ledger AS ({marts.COURIER_LEDGER_SQL}), settlement AS ({marts.RESTAURANT_SETTLEMENT_SQL})
SELECT 'courier' AS report, row_number() OVER (ORDER BY settlement_year, settlement_month, courier_id) AS row_no,
       courier_id AS payee_id, courier_name AS payee_name,
       make_date(settlement_year, settlement_month, 1) AS period_start, courier_reward_sum AS amount
FROM ledger
UNION ALL
SELECT 'restaurant', row_number() OVER (ORDER BY restaurant_id, settlement_date), restaurant_id, restaurant_name,
       settlement_date, restaurant_reward_sum
FROM settlement
"""
