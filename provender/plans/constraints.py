"""What every row of a warehouse table must keep, checked on each batch before it is written.

Loads sort out rows that may break a rule and put them in quarantine.  The
check made here is the last one: a row that still breaks a rule fails the write,
and with it the whole run, so that none ever reaches a table.  It is part of the
write's own projection and costs no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.plans import dds, marts

# Columns that must not be null, by table.
REQUIRED = {
    "dm_users": ["id", "user_id"],
    "dm_restaurants": ["id", "restaurant_id", "restaurant_name", "active_from", "active_to"],
    "dm_timestamps": ["id", "ts", "year", "month", "day", "date", "time"],
    "dm_couriers": ["id", "courier_id", "courier_name"],
    "dm_deliveries": ["id", "delivery_id", "courier_id", "address", "delivery_ts", "order_key"],
    "dm_products": ["id", "product_id", "restaurant_id", "active_from", "active_to"],
    "dm_orders": ["id", "order_key", "order_status", "restaurant_id", "user_id", "timestamp_id", "delivery_id"],
    "fct_product_sales": ["order_key", "product_id", "order_sk", "product_sk"],
    "dm_settlement_report": ["restaurant_id", "settlement_date"],
}


def rank_rules() -> dict[str, Column]:
    """Rules of a loyalty rank; as all rules here, each is true on a breaking row."""
    return {name: F.col(name) < 0 for name in ("bonus_percent", "min_payment_threshold")}


def rules_of(table: str) -> dict[str, Column]:
    """All rules of a table by name."""
    rules = {f"{column} is null": F.col(column).isNull() for column in REQUIRED.get(table, [])}
    values = {"stg_ranks": rank_rules, "dm_deliveries": dds.delivery_rules, "dm_courier_ledger": marts.ledger_rules}
    return rules | values[table]() if table in values else rules


def guarded(table: str, batch: DataFrame, key: str) -> DataFrame:
    """``batch``, of which a row that breaks a rule of ``table`` raises an error when it is read."""
    rules = rules_of(table)
    if not rules:
        return batch
    broken = F.coalesce(*[F.when(rule, F.lit(name)) for name, rule in rules.items()])
    error = F.raise_error(F.concat(F.lit(f"{table}: rejected row "), F.coalesce(F.col(key).cast("string"), F.lit("null")),
                                   F.lit(", rule "), broken)).cast(batch.schema[key].dataType)
    return batch.withColumn(key, F.when(broken.isNull(), F.col(key)).otherwise(error))


# Table that each source of quarantined rows was meant for, and rules with another name there.
TARGETS = {"ranks": "ranks", "outbox": "fct_product_sales", "courier": "dm_couriers", "delivery": "dm_deliveries",
           "courier_ledger": "dm_courier_ledger"}
RULE_NAMES = {"name_missing": "name"}


def rejected_rows(quarantine: DataFrame) -> DataFrame:
    """(target, row_key, rule) of the quarantined rows that a table refused."""
    names = lambda column, mapping: F.coalesce(
        *[F.when(column == old, F.lit(new)) for old, new in mapping.items()], F.lit(None).cast("string"))
    return (quarantine.select(names(F.col("source"), TARGETS).alias("target"), "row_key",
                              F.coalesce(names(F.col("reason"), RULE_NAMES), F.col("reason")).alias("rule"))
            .where("target IS NOT NULL").distinct())
