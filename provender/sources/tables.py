"""The raw inputs of the warehouse, read from a folder of Parquet tables.

Each input is one table: ``<folder>/<name>.parquet``.  Reading is lazy; the
jobs' filters and column choices reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

SOURCE_NAMES = ("bonus_ranks", "bonus_users", "bonus_outbox", "user_docs", "restaurant_docs",
                "order_docs", "courier_feed", "delivery_feed")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The eight raw inputs: bonus system (ranks, users, outbox), order system
    documents (users, restaurants, orders) and courier API landings."""
    bonus_ranks: DataFrame
    bonus_users: DataFrame
    bonus_outbox: DataFrame
    user_docs: DataFrame
    restaurant_docs: DataFrame
    order_docs: DataFrame
    courier_feed: DataFrame
    delivery_feed: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Sources":
        return cls(**{n: read_table(spark, folder, n) for n in SOURCE_NAMES})

    def map(self, fn) -> "Sources":
        """Apply ``fn(name, df)`` to every input."""
        return replace(self, **{f.name: fn(f.name, getattr(self, f.name)) for f in fields(self)})
