"""Helpers the corpus operators share: tables, written steps, blocked pairs, components."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.session import new_run_folder

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    The files survive the loss of an executor, and later steps start from
    them instead of repeating the work that made them.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_block_pairs(rows: DataFrame, keys: list[str], spread_by: str, block_rows: int) -> DataFrame:
    """Deal the rows of each group to tasks so that every two of them meet once.

    A group of ``keys`` with at most ``block_rows`` rows stays whole.  A larger
    one is cut into blocks by the hash of ``spread_by``; its rows are copied to
    one cell for each pair of blocks.  Adds ``block_a`` and ``block_b`` (the
    cell) and ``block`` (the row's own); no cell holds much over twice
    ``block_rows`` rows.  Groups of one row are left out, as they have no pair.
    """
    sizes = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_rows"))
             .where(F.col("group_rows") > 1)
             .select(*keys, F.ceil(F.col("group_rows") / block_rows).cast("int").alias("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (rows.join(sizes, keys)
            .withColumn("block", F.pmod(F.xxhash64(spread_by), F.col("blocks")).cast("int"))
            .withColumn("other", other)
            .withColumn("block_a", F.least("block", "other"))
            .withColumn("block_b", F.greatest("block", "other"))
            .drop("other", "blocks")
            .repartition(*keys, "block_a", "block_b")
            .sortWithinPartitions(*keys, "block_a", "block_b"))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of sorted batches, one at a time, joined where a batch cuts them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        cols = batch[keys]
        starts = (cols != cols.shift()).any(axis=1).to_numpy().nonzero()[0].tolist()
        if held and tuple(held[0][keys].iloc[0]) != tuple(cols.iloc[0]):
            yield pd.concat(held) if len(held) > 1 else held[0]
            held = []
        for lo, hi in zip(starts, [*starts[1:], len(batch)]):
            part = batch.iloc[lo:hi]
            if lo and held:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(part)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b): columns id, component.

    ``component`` is the smallest id reachable.  Alternates two steps until
    nothing changes: every node hands its larger neighbours to its smallest
    neighbour, then its smaller ones.  A node with many neighbours costs each
    task one partial minimum, and the join that spreads it can be split.
    Only a count and a checksum of the edges reach the driver.  Ids without an
    edge are not in the result.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = written(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .unionByName(low.select("a", F.col("low").alias("b")))
                        .where("a <> b").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
