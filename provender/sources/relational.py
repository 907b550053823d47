"""Relational sources (the bonus system) read over JDBC.

A full copy is a partitioned scan: ``num_partitions`` range stripes of
``partition_column`` are read in parallel by executors.  Incremental reads
are expressed as DataFrame filters on the loaded table (``id > cursor``),
which Spark pushes into the JDBC query, so only new rows cross the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_relational(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A table (or a parenthesised query with an alias) from a JDBC database.

    With ``partition_column`` and its bounds the scan is split into
    ``num_partitions`` parallel stripes; without, one task reads it.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions or 1)))
    return reader.load()


def keyset_page(df: DataFrame, key: str, after, limit: int) -> DataFrame:
    """Rows with ``key`` above ``after``, the ``limit`` smallest keys.

    The filter and (for JDBC) the sort with limit are pushed to the source.
    """
    return df.where(F.col(key) > F.lit(after)).orderBy(key).limit(limit)


def tail_after(df: DataFrame, key: str, after) -> DataFrame:
    """Every row with ``key`` above ``after`` (an outbox tail, no limit)."""
    return df.where(F.col(key) > F.lit(after))
