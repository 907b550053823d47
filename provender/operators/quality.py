"""Data-quality rules: required columns, unique keys, ranges, references.

Parquet tables enforce no constraints, so each rule is a validation job that
runs before a write.  In ``fail`` mode a violation stops the load; in
``quarantine`` mode the offending rows are set aside with a reason and the
rest is written.  All counts for one table are taken in a single pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAIL = "fail"
QUARANTINE = "quarantine"


class DataQualityError(RuntimeError):
    """A validation in fail mode found violating rows."""


def null_counts(df: DataFrame, table_name: str, columns: dict[str, Column]) -> DataFrame:
    """(table_name, column_name, null_rows) for each named column, zero counts kept."""
    if not columns:
        raise ValueError("no columns to check")
    counts = df.agg(*[F.count_if(c.isNull()).alias(f"_c{i}") for i, c in enumerate(columns.values())])
    stacked = ", ".join(f"'{name}', _c{i}" for i, name in enumerate(columns))
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(columns)}, {stacked}) AS (column_name, null_rows)"))


def rule_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """(rule, violations) for each rule, where a rule is true on a violating row.

    A null rule result (e.g. a range test on a null value) passes.
    """
    counts = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"_r{i}")
                      for i, c in enumerate(rules.values())])
    stacked = ", ".join(f"'{name}', _r{i}" for i, name in enumerate(rules))
    return counts.select(F.expr(f"stack({len(rules)}, {stacked}) AS (rule, violations)"))


def rejection_reasons(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules a row breaks (empty when it passes)."""
    flags = [F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in rules.items()]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def split_by_rules(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(passing rows, rejected rows with one row per broken rule in ``reason``)."""
    tagged = df.withColumn("_reasons", rejection_reasons(rules))
    valid = tagged.where(F.size("_reasons") == 0).drop("_reasons")
    rejected = (tagged.where(F.size("_reasons") > 0)
                .select(*df.columns, F.explode("_reasons").alias("reason")))
    return valid, rejected


def duplicate_keys(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """(table_name, key_value, copies) for every key value occurring more than once."""
    key_text = (F.col(key[0]).cast("string") if len(key) == 1
                else F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key]))
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), key_text.alias("key_value"),
                    F.col("copies").cast("long")))


def missing_parents(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row (a left anti join)."""
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return (child.where(F.col(child_key).isNotNull())
            .join(parents, F.col(child_key) == F.col("_pk"), "left_anti"))


def enforce(violations: int, what: str, mode: str = FAIL) -> None:
    if mode == FAIL and violations:
        raise DataQualityError(f"{what}: {violations} violating rows")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
