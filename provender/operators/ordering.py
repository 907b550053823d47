"""Work along one global order without a task that holds all rows.

Rows are split into ranges of the order columns, sorted within each range and
checkpointed, so that every later step sees the same ranges.  What a range needs
from those before it is one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def sorted_ranges(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """``df`` in sorted range partitions, with ``_part`` and ``_pos`` (from 0) of each row."""
    place = F.monotonically_increasing_id()
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place).checkpoint()
    return (ranged.withColumn("_part", F.shiftright("_place", PART_BITS))
            .withColumn("_pos", F.col("_place").bitwiseAND(F.lit((1 << PART_BITS) - 1))).drop("_place"))


def numbered(df: DataFrame, order: list[Column | str], name: str = "row_no", start: int = 1) -> DataFrame:
    """``df`` with gapless numbers along ``order``, which should tell all rows apart.

    Partitions follow that order too: the files of a plain write, read by name,
    hold the rows as numbered.
    """
    ranged = sorted_ranges(df, order)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    number = (F.col("_before") + F.col("_pos") + F.lit(start)).cast("long")
    return ranged.join(F.broadcast(before), "_part").select(*df.columns, number.alias(name))


def greatest_bound(values: DataFrame, value: str, bounds: DataFrame, bound: str, label: str) -> DataFrame:
    """Each different ``value`` with the ``label`` of the greatest ``bound`` not above it.

    Of equal bounds the greatest label counts; values below every bound get null.
    Values and bounds are lined up by size, and each value takes the last bound
    that it has passed, so no value meets more than one bound.
    """
    kind = values.schema[value].dataType
    passed = F.struct(F.col(bound).cast(kind).alias("bound"), F.col(label).alias("label"))
    marks = bounds.where(F.col(bound).isNotNull()).select(F.col(bound).cast(kind).alias(value), passed.alias("_passed"))
    asked = values.where(F.col(value).isNotNull()).select(value).distinct()
    line = marks.unionByName(asked, allowMissingColumns=True)
    ranged = sorted_ranges(line, [F.col(value), F.col("_passed").isNull()])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("_part").agg(F.max("_passed").alias("_last"))
              .select("_part", F.max("_last").over(earlier).alias("_before")))
    so_far = F.max("_passed").over(Window.partitionBy("_part").orderBy("_pos"))
    return (ranged.withColumn("_here", so_far).where("_passed IS NULL").join(F.broadcast(before), "_part")
            .select(value, F.coalesce("_here", "_before")["label"].alias(label)))


def running_balance(df: DataFrame, account: str, order: list[str], change: str, setting: str) -> DataFrame:
    """``df`` with ``balance`` after each row of its account, and ``balance_before``.

    An account starts from 0.  Along ``order``, which should tell its rows apart, a
    row adds its ``change``, or puts the balance to ``setting`` where that isn't
    null.  An account may span any number of ranges: each range is summed by itself
    and takes over one number, the balance at which the range before it ended.
    """
    kind = df.schema[setting].dataType
    nothing = F.lit(0).cast(kind)
    ranged = sorted_ranges(df, [account, *order])
    here = Window.partitionBy("_part", account).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    # Since the last setting, the balance is its distance from the running total plus that total.
    local = (ranged.withColumn("_total", F.sum(F.when(F.col(setting).isNull(), F.coalesce(change, nothing))
                                               .otherwise(nothing)).over(here).cast(kind))
             .withColumn("_base", F.last((F.col(setting) - F.col("_total")).cast(kind), ignorenulls=True).over(here)))
    ends = local.groupBy("_part", account).agg(F.max_by("_total", "_pos").alias("_sum"),
                                               F.max_by("_base", "_pos").alias("_base"))
    along = Window.partitionBy(account).orderBy("_part")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_so_far") + F.coalesce(F.last(F.col("_base") + F.col("_sum") - F.col("_so_far"), ignorenulls=True)
                                        .over(so_far), nothing)
    # Only the first account of a range can have rows in an earlier one, so this is one row for each range.
    carried = (ends.withColumn("_so_far", F.sum("_sum").over(so_far)).withColumn("_end", end.cast(kind))
               .select("_part", account, F.lag("_end").over(along).alias("_carried")).where("_carried IS NOT NULL"))
    start = F.coalesce("_carried", nothing)
    return (local.join(F.broadcast(carried), ["_part", account], "left")
            .withColumn("balance", (F.col("_total") + F.coalesce("_base", start)).cast(kind))
            .withColumn("balance_before", F.coalesce(F.lag("balance").over(
                Window.partitionBy("_part", account).orderBy("_pos")), start))
            .select(*df.columns, "balance", "balance_before"))
