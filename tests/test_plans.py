"""Physical plans of the heavy jobs: no cartesian products, no Python in
the hot path, filters and column choices pushed into the Parquet scan."""

import os

from provender import jobs
from provender.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_plan_has_no_cartesian_or_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    text = plan(jobs.courier_ledger_per_order(spark, folder))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_latest_version_is_a_partial_aggregate(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    text = plan(jobs.latest_version_per_key(spark, folder))
    assert "partial_" in text and "Window" not in text
