"""Cut a table into files of bounded size by extendible hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.llm.directory import Bucket, build_directory

MAX_SHARDS = 4_000_000  # 32 MB of bounds in every task
KEY_BITS, ROW_BITS = 44, 19


def row_hash(docs: DataFrame, key: str) -> Column:
    """63 leading bits: first those of the key, then some that tell its rows apart.

    A shard therefore holds whole keys, and only a key too large for one shard
    is cut.  Reading the same files again numbers their rows alike.
    """
    low = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - ROW_BITS)
    high = F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_BITS)
    return F.shiftleft(high, 64 - KEY_BITS).bitwiseOR(F.shiftleft(low, 1))


def shard_of(hashed: Column, buckets: list[Bucket]) -> Column:
    """The position of the bucket that holds a hash."""
    if len(buckets) > MAX_SHARDS:
        raise ValueError(f"{len(buckets)} shards; use a larger byte limit")
    starts = np.array([b.prefix << (64 - b.depth) if b.depth else 0 for b in buckets], dtype="uint64")

    @F.pandas_udf("int")
    def find(hashes: pd.Series) -> pd.Series:
        found = np.searchsorted(starts, hashes.to_numpy().astype("int64").view("uint64"), side="right")
        return pd.Series(found.astype("int32") - 1)

    return find(hashed)


def write_shards(docs: DataFrame, path: str, limit: int, key: str = "doc_id", text: str = "text") -> list[Bucket]:
    """Write ``docs`` to ``path`` as Parquet, one folder ``shard=N`` for each bucket.

    The text bytes of a shard stay within ``limit``, unless one document alone
    exceeds it; that document has a shard of its own.  Null texts count as
    empty, null keys as one key.  A column of ``docs`` named ``shard`` is
    replaced.  An empty table gives an empty folder of the same columns.
    Returns the buckets; some may hold no rows.
    """
    docs = docs.drop("shard")
    hashed = docs.withColumn("_hash", row_hash(docs, key))
    sizes = hashed.select("_hash", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("_size"))
    buckets = build_directory(sizes, "_hash", "_size", limit, max_depth=KEY_BITS + ROW_BITS)
    filled = max(1, sum(b.rows > 0 for b in buckets))
    (hashed.withColumn("shard", shard_of(F.col("_hash"), buckets)).drop("_hash")
     .repartition(min(filled, 20_000), "shard").write.partitionBy("shard").parquet(path))
    return buckets
