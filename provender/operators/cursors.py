"""Load cursors and limited batches.

A cursor is the last position a workflow has loaded: an id or a version
timestamp per input.  Only the cursor values reach the driver; the rows are
selected by executors with a pushed-down filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender import schemas
from provender.functions.calendar import DEFAULT_START, format_cursor_ts, literal, parse_cursor_ts
from provender.store import TableStore

CURSOR_TABLE = "_cursors"


class CursorStore:
    """Saved positions, one settings map per workflow key.

    The whole map is a few bytes.  It is saved in the snapshot that names the
    tables, so data and positions change together.
    """

    def __init__(self, store: TableStore, table: str = CURSOR_TABLE):
        self.store = store
        self.table = table

    def _load(self) -> dict[str, dict[str, str]]:
        return self.store.read_state(self.table) or {}

    def settings(self, workflow: str) -> dict[str, str]:
        return dict(self._load().get(workflow, {}))

    def all(self) -> DataFrame:
        """The saved positions as a table (workflow_key, workflow_settings)."""
        rows = sorted(self._load().items())
        return self.store.spark.createDataFrame(rows, schemas.CURSORS)

    def timestamp(self, workflow: str, name: str, default: dt.datetime = DEFAULT_START) -> dt.datetime:
        value = self.settings(workflow).get(name)
        return parse_cursor_ts(value) if value else default

    def integer(self, workflow: str, name: str, default: int = -1) -> int:
        value = self.settings(workflow).get(name)
        return int(value) if value else default

    def save(self, workflow: str, values: dict[str, object]) -> None:
        """Merge ``values`` into the workflow's map; a position never moves back.

        Call only after the data of the batch has been written.
        """
        current = self.settings(workflow)
        merged = dict(current)
        for name, value in values.items():
            if value is None:
                continue
            text = _cursor_text(value)
            old = current.get(name)
            if old is None or _cursor_key(text) > _cursor_key(old):
                merged[name] = text
        if merged == current:
            return
        state = dict(self._load())
        state[workflow] = merged
        self.store.write_state(self.table, state)


def _cursor_text(value) -> str:
    if isinstance(value, dt.datetime):
        return format_cursor_ts(value)
    return str(value)


def _cursor_key(text: str):
    if text.lstrip("-").isdigit():
        return (0, int(text), "")
    return (1, 0, text)


def after(df: DataFrame, column: str, position) -> DataFrame:
    """Rows strictly after the cursor position (pushed down to the scan)."""
    if position is None:
        return df
    return df.where(F.col(column) > literal(position))


def batch_with_ties(df: DataFrame, column: str, position, limit: int) -> tuple[DataFrame, object]:
    """The oldest changes after ``position``, up to ``limit`` rows, without
    splitting rows that share the boundary value.

    Returns the batch and its boundary ``u`` (the next cursor; None when the
    batch is empty).  The boundary is the ``limit``-th smallest value, found
    with a top-k (``TakeOrderedAndProject``: each task keeps ``limit`` values,
    the driver merges them), so only ``limit`` values per task move.
    """
    candidates = after(df, column, position)
    top = candidates.select(column).orderBy(column).limit(limit)
    bound = top.agg(F.max(column).alias("u")).collect()[0]["u"]
    if bound is None:
        return candidates.limit(0), None
    return candidates.where(F.col(column) <= literal(bound)), bound


def max_value(df: DataFrame, column: str | Column):
    """Largest value of a column (the next cursor after a load), or None."""
    c = F.col(column) if isinstance(column, str) else column
    return df.agg(F.max(c).alias("m")).collect()[0]["m"]


def batch_stats(df: DataFrame, column: str) -> tuple[int, object]:
    """Row count and largest ``column`` value of a batch, in one job."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.max(column).alias("m")).collect()[0]
    return row["n"], row["m"]
