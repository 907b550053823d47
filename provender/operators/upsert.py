"""Keyed upsert and schema conformance.

``upsert`` is a MERGE expressed as one full outer join on the key: new keys
are inserted, the listed columns of existing keys are overwritten (an
incoming null wins), every other column keeps its stored value, and keys
absent from the batch are kept.  Applying the same batch twice gives the same
table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def upsert(target: DataFrame | None, batch: DataFrame, key: list[str],
           update_columns: list[str] | None = None, version: str | None = None) -> DataFrame:
    """Merge ``batch`` (unique on ``key``) into ``target``.

    ``update_columns`` defaults to every non-key column.  With ``version``, a
    batch row only replaces a stored row whose version is not newer, so a
    late, older copy of a record never overwrites the current one.  The
    result has the columns of ``target`` (or of ``batch`` without a target).
    """
    if target is None:
        return batch
    columns = target.columns
    update = set(update_columns if update_columns is not None
                 else [c for c in columns if c not in key])
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    b = batch.select(*[c for c in columns if c in batch.columns]) \
        .withColumn("_in_batch", F.lit(True)).alias("b")
    joined = t.join(b, on=key, how="full")
    if version is not None:
        joined = joined.withColumn(
            "_in_batch",
            F.col("b._in_batch") & (F.col("t._in_target").isNull() |
                                    (F.col(f"b.{version}") >= F.col(f"t.{version}"))))
        b_flag = F.col("_in_batch")
    else:
        b_flag = F.col("b._in_batch")
    out = []
    for c in columns:
        if c in key:
            out.append(F.col(c))
        elif c not in batch.columns:
            out.append(F.col(f"t.{c}"))
        elif c in update:
            out.append(F.when(b_flag, F.col(f"b.{c}"))
                       .otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col("t._in_target"), F.col(f"t.{c}"))
                       .otherwise(F.col(f"b.{c}")).alias(c))
    return joined.select(*out)


def replace_rows(target: DataFrame | None, batch: DataFrame, key: list[str], version: str | None = None,
                 keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """``upsert`` of all columns for tables with wide rows.

    Only keys and versions are matched.  ``keep`` may store the keys found in both
    tables: usually they are few, and Spark then broadcasts them instead of shuffling whole rows.
    """
    if target is None:
        return batch
    old, new = target.select(*key), batch.select(*key)
    newer = F.lit(True)
    if version is not None:
        old, new = target.select(*key, F.col(version).alias("_old")), batch.select(*key, F.col(version).alias("_new"))
        newer = F.coalesce(F.col("_new") >= F.col("_old"), F.lit(False))
    both = keep(old.join(new, key).select(*key, newer.alias("_newer")))
    return (target.join(both.where("_newer"), key, "left_anti").select(*target.columns)
            .unionByName(batch.join(both.where("NOT _newer"), key, "left_anti").select(*target.columns)))


def changed_rows(target: DataFrame | None, batch: DataFrame, key: list[str], version: str | None = None,
                 keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Rows of ``batch`` that are new or differ from the stored row.

    Every shared column is compared null-safely, so a replayed batch yields
    no rows.  With ``version``, a column that both have, only rows whose version
    is stored already are compared whole; the others differ by it.  ``keep`` may
    store the keys of the former.
    """
    if target is None:
        return batch
    if version is not None:
        at = [*key, version]
        known = keep(batch.select(*at).join(target.select(*at), at, "left_semi").distinct())
        again = changed_rows(target.join(known, at, "left_semi").select(*target.columns), batch.join(known, at, "left_semi").select(*batch.columns), key)
        return batch.join(known, at, "left_anti").select(*batch.columns).unionByName(again)
    shared = [c for c in batch.columns if c in target.columns and c not in key]
    # Narrow the stored side to the batch's keys first: a semi join whose
    # small side (the batch keys) Spark can broadcast after measuring it.
    target = target.join(batch.select(*key), on=key, how="left_semi")
    t = target.select(*key, *shared).withColumn("_stored", F.lit(True)).alias("t")
    joined = batch.alias("b").join(t, on=key, how="left")
    keep = F.col("t._stored").isNull()
    for c in shared:
        keep = keep | ~F.col(f"b.{c}").eqNullSafe(F.col(f"t.{c}"))
    return joined.where(keep).select(
        *[F.col(c) if c in key else F.col(f"b.{c}").alias(c) for c in batch.columns])


def conform(df: DataFrame, target: StructType, defaults: dict | None = None) -> DataFrame:
    """Conform ``df`` to ``target``: cast each column to its declared type,
    fill absent columns with their default (or null) and drop extra columns.

    Casts use ANSI semantics, so a value that does not fit fails the job
    instead of silently becoming null.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for f in target.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)
