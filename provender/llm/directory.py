"""The directory of an extendible hash: buckets of keys that share leading hash bits."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP = 8  # bits counted in one pass over the keys


class Bucket(NamedTuple):
    """Keys whose hash starts with the ``depth`` bits of ``prefix``."""

    depth: int
    prefix: int
    size: int
    rows: int


def leading_bits(hashed, bits: int):
    """The first ``bits`` bits of a 64-bit hash column, as a number."""
    return F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("long")


def build_directory(keys: DataFrame, hashed: str, size: str, limit: int, max_depth: int = 56) -> list[Bucket]:
    """Split only the buckets over ``limit`` on one more bit, until every one fits.

    ``keys`` is read once for every ``STEP`` bits of depth, and only its rows in
    buckets that are still too large are counted.  The driver gets sums per
    bucket: at most ``2 ** STEP`` for each bucket that is too large, so their
    number follows the number of buckets, not of keys.  A bucket with one row,
    or at ``max_depth``, stays as it is.  An empty table has one empty bucket.
    """
    done: list[Bucket] = []
    first = keys.agg(F.coalesce(F.sum(size), F.lit(0)), F.count(F.lit(1))).first()
    large = [Bucket(0, 0, int(first[0]), int(first[1]))]
    depth = 0
    while True:
        for b in [b for b in large if b.size <= limit or b.rows <= 1 or b.depth >= max_depth]:
            done.append(b)
            large.remove(b)
        if not large:
            return sorted(done, key=lambda b: b.prefix << (64 - b.depth))
        fine = min(depth + STEP, max_depth)
        rows = keys.withColumn("_prefix", leading_bits(F.col(hashed), fine))
        if depth:
            over = keys.sparkSession.createDataFrame([(b.prefix,) for b in large], "_over long")
            rows = rows.join(F.broadcast(over), leading_bits(F.col(hashed), depth) == F.col("_over"),
                             "left_semi")
        counted = {r[0]: (int(r[1]), r[2]) for r in rows.groupBy("_prefix").agg(
            F.sum(size), F.count(F.lit(1))).collect()}
        level = {fine: counted}
        for d in range(fine - 1, depth, -1):
            up: dict[int, tuple[int, int]] = {}
            for prefix, (s, n) in level[d + 1].items():
                s0, n0 = up.get(prefix >> 1, (0, 0))
                up[prefix >> 1] = (s0 + s, n0 + n)
            level[d] = up
        for d in range(depth + 1, fine + 1):
            split = []
            for b in large:
                for prefix in (2 * b.prefix, 2 * b.prefix + 1):
                    child = Bucket(d, prefix, *level[d].get(prefix, (0, 0)))
                    fits = child.size <= limit or child.rows <= 1
                    (done if fits else split).append(child)
            large = split
        depth = fine
