"""Surrogate keys that survive upserts.

Default: a 64-bit hash of the natural key.  It needs no lookup of existing
ids and no ordering, so every executor can assign ids independently, and a
key seen again in a later load gets the same id.  Of keys with equal hashes
all but the first get another id (``apart``), so none are merged.

Dense option: ids 1..N without gaps, new keys numbered after the current
maximum in arrival order.  The global numbering is a distributed prefix sum:
range-partition the new keys, count each partition, add the counts of the
partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_key(*cols) -> Column:
    """Surrogate id of a natural key (null-free key columns assumed)."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


SLOT_BITS = 40  # ids of keys with equal hashes differ only above these bits


def apart(batch: DataFrame, stored: DataFrame | None, key: list[str]) -> DataFrame:
    """``batch`` with an ``id`` for each key that no other key has.

    A key with a hash of its own gets that hash.  Keys that share one get ids
    that differ from it in the upper bits, numbered after those in ``stored``,
    which keep theirs.  All have equal lower bits, so ``stored`` may be limited to
    the hash buckets of the batch.  Only two numbers for each key are shuffled;
    the rest is done for the few keys that share a hash.
    """
    keys = batch.select(*key, F.lit(None).cast("long").alias("_id"))
    if stored is not None:
        keys = keys.unionByName(stored.select(*key, F.col("id").alias("_id")))
    keys = keys.withColumn("_hash", hash_key(*key))
    second = F.xxhash64(F.lit(1), *key)
    shared = (keys.groupBy("_hash").agg(F.min(second).alias("_least"), F.max(second).alias("_most"))
              .where("_least <> _most").select("_hash"))
    held = keys.join(F.broadcast(shared), "_hash", "left_semi").groupBy("_hash", *key).agg(F.max("_id").alias("_id"))
    slot = F.shiftrightunsigned(F.col("_id").bitwiseXOR(F.col("_hash")), SLOT_BITS)
    last = F.coalesce(F.max(slot).over(Window.partitionBy("_hash")), F.lit(-1))
    turn = F.row_number().over(Window.partitionBy("_hash", F.col("_id").isNull()).orderBy(*key))
    moved = (held.withColumn("_new", F.col("_hash").bitwiseXOR(F.shiftleft((last + turn).cast("long"), SLOT_BITS)))
             .select(*key, F.coalesce("_id", "_new").alias("_settled")))
    return (batch.withColumn("id", hash_key(*key)).join(F.broadcast(moved), key, "left")
            .withColumn("id", F.coalesce("_settled", "id")).select(*batch.columns))


def dense_keys(existing: DataFrame | None, candidates: DataFrame, key: str,
               order: list[str], num_partitions: int | None = None) -> DataFrame:
    """Assign dense ids to keys of ``candidates`` not yet in ``existing``.

    ``existing`` has columns (key, id); ``candidates`` has the key and the
    ``order`` columns (e.g. first arrival time).  Returns existing ids
    unchanged plus new (key, id) rows numbered max(id) + 1, + 2, ... in
    ``order`` then key.  Candidates may repeat a key; its least order wins.
    """
    spark = candidates.sparkSession
    firsts = candidates.groupBy(key).agg(
        F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
    if existing is not None:
        firsts = firsts.join(existing.select(key), on=key, how="left_anti")
        start = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
    else:
        start = spark.range(1).select(F.lit(0).cast("long").alias("m"))
    sort_cols = [F.col("_first"), F.col(key)]
    parts = num_partitions or spark.sparkContext.defaultParallelism
    # Range partitioning picks its bounds from a sample; materialise once so
    # the counts and the numbering see the same partitions.
    ranged = (firsts.repartitionByRange(parts, *sort_cols)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    numbered = (ranged
                .withColumn("_local", F.row_number().over(
                    Window.partitionBy("_part").orderBy(*sort_cols)))
                .join(F.broadcast(offsets), on="_part")
                .crossJoin(F.broadcast(start))
                .select(F.col(key),
                        (F.col("m") + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local"))
                        .cast("long").alias("id")))
    if existing is None:
        return numbered
    return existing.select(key, "id").unionByName(numbered)
