"""Exact duplicates, found through an extendible-hash index kept on shared files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.llm.directory import build_directory, leading_bits
from provender.llm.shared import ASCII_LOWER, ASCII_UPPER, written

BUCKET_ENTRIES = 20_000
MAX_DEPTH = 18
COMMON_COPIES = 1000


def normal_text(text: Column) -> Column:
    """The text as compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_UPPER, ASCII_LOWER)


def merged(texts: DataFrame, *keys: str) -> DataFrame:
    """One row for each different ``keys``, with the largest key, its row and the number of copies."""
    return texts.groupBy(*keys).agg(
        F.max("keep_id").alias("keep_id"),
        F.coalesce(F.max_by("keep_row", "keep_id"), F.max("keep_row")).alias("keep_row"),
        F.sum("group_size").alias("group_size"))


def build_index(rows: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One entry for each different text, on files in the cluster's shared folder.

    ``rows`` has id, text, row (a number of its own) and hash (of the normal
    text).  A directory over leading hash bits doubles where a bucket would
    get more than ``bucket_entries`` rows, and deals every row to the one task
    that owns its bucket.  There the texts of equal hashes are compared whole;
    different ones form a chain (``chain`` counts from 0).  A hash with over
    ``COMMON_COPIES`` rows travels as one row for each of its texts, so a text
    that a third of all rows share doesn't fill a bucket.

    Columns: bucket, hash, chain, text_sha256, keep_id (largest key), keep_row
    (the row it stands in) and group_size.
    """
    hashes = written(rows.groupBy("hash").agg(F.count(F.lit(1)).alias("copies")), "dedup-hashes")
    is_common = F.col("copies") > COMMON_COPIES
    common = written(hashes.where(is_common).select("hash"), "common-hashes")
    buckets = build_directory(hashes.withColumn("rows", F.when(is_common, 1).otherwise(F.col("copies"))),
                              "hash", "rows", bucket_entries, MAX_DEPTH)
    depth = max(b.depth for b in buckets)
    slots = [(s, n) for n, b in enumerate(buckets)
             for s in range(b.prefix << (depth - b.depth), (b.prefix + 1) << (depth - b.depth))]
    directory = rows.sparkSession.createDataFrame(slots, "slot long, bucket int")

    def texts(some: DataFrame) -> DataFrame:
        return some.select("hash", normal_text(F.col("text")).alias("body"), F.col("id").alias("keep_id"),
                           F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("group_size"))

    dealt = (texts(rows.join(common, "hash", "left_anti"))
             .unionByName(merged(texts(rows.join(common, "hash", "left_semi")), "hash", "body"))
             .withColumn("slot", leading_bits(F.col("hash"), depth))
             .join(F.broadcast(directory), "slot").drop("slot").repartition("bucket"))
    chain = F.row_number().over(Window.partitionBy("bucket", "hash").orderBy("text_sha256")) - 1
    return written(merged(dealt, "bucket", "hash", "body")
                   .select("bucket", "hash", F.sha2("body", 256).alias("text_sha256"),
                           "keep_id", "keep_row", "group_size")
                   .withColumn("chain", chain)
                   .select("bucket", "hash", "chain", "text_sha256", "keep_id", "keep_row", "group_size"),
                   "dedup-index")


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                hash_text=F.xxhash64) -> DataFrame:
    """``docs`` with keep_id, group_size, kept and text_sha256 for every row.

    Of equal texts the row with the largest key stays; of repeated rows with
    that key, one.  Rows without a key go first, yet one stays if the whole
    group has none.  Columns of ``docs`` with these names are replaced.  The
    rows are numbered once, on files, so that a second reading with more or
    fewer executors finds the same numbers.
    """
    new = ("keep_id", "group_size", "kept", "text_sha256", "_hash", "_row", "_body")
    old = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    docs = written(docs.select(*old, normal_text(F.col(text)).alias("_body"))
                   .select(*old, F.monotonically_increasing_id().alias("_row"), hash_text("_body").alias("_hash")),
                   "numbered")
    index = build_index(docs.select(F.col(key).alias("id"), F.col(text).alias("text"),
                                    F.col("_row").alias("row"), F.col("_hash").alias("hash")))
    rows = docs.select(*old, "_row", "_hash", F.sha2(normal_text(F.col(text)), 256).alias("_sha"))
    found = index.select(F.col("hash").alias("_hash"), F.col("text_sha256").alias("_sha"),
                         "keep_id", "keep_row", "group_size")
    return (rows.join(found, ["_hash", "_sha"])
            .select(*old, "keep_id", "group_size", (F.col("_row") == F.col("keep_row")).alias("kept"),
                    F.col("_sha").alias("text_sha256")))
