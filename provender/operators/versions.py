"""Reduce repeated versions of a record to the newest one per key.

The reduction is an aggregate, not a window: ``max_by`` is combined map-side
before the shuffle, so a key holding a large share of all rows costs each map
task one partial row instead of landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_columns(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, key: list[str], order: list, wide: bool = False) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``order`` lists columns (or expressions) compared left to right; add
    tie-breakers until the order is total where rows can tie with different
    content.  Output columns are those of ``df``, in order.

    Reducing before the shuffle sorts all that a task reads, which for whole
    documents can outgrow its memory.  ``wide`` rows are shuffled as they are
    and sorted once after it, in partitions of limited size.
    """
    if wide:
        df = df.repartition(*key)
    others = [c for c in df.columns if c not in key]
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_as_columns(order))])
    payload = F.struct(*[F.col(c) for c in others])
    reduced = df.groupBy(*key).agg(F.max_by(payload, ordering).alias("_row"))
    return reduced.select(*[F.col(k) for k in key], *[F.col(f"_row.{c}").alias(c) for c in others]) \
        .select(*df.columns)


def version_counts(df: DataFrame, key: list[str], version: str) -> DataFrame:
    """Per key: distinct versions and total copies (exact repeats included)."""
    return df.groupBy(*key).agg(F.count_distinct(version).alias("versions"),
                                F.count(F.lit(1)).alias("copies"))


def latest_with_counts(df: DataFrame, key: list[str], version: str) -> DataFrame:
    """Newest row per key together with its version and copy counts.

    Copies are counted per (key, version) first, so the second aggregate sees
    one row per version and the distinct count needs no extra shuffle.
    """
    others = [c for c in df.columns if c not in key]
    per_version = (df.groupBy(*key, version)
                   .agg(F.count(F.lit(1)).alias("_copies"),
                        F.any_value(F.struct(*[F.col(c) for c in others])).alias("_row")))
    return (per_version.groupBy(*key)
            .agg(F.max_by("_row", version).alias("_row"),
                 F.count(F.lit(1)).alias("versions"),
                 F.sum("_copies").alias("copies"))
            .select(*key, *[F.col(f"_row.{c}").alias(c) for c in others], "versions", "copies"))
