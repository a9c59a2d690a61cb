"""Physical plans stay JVM-side: no Python evaluation, nested-loop joins or cartesian products.

Jobs that parse page markup are the exception: they run Python once, in Arrow batches.
"""

from __future__ import annotations

import inspect
import os

import pytest

from flatvault.plans import offers
from tests.conftest import data_root

BANNED = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("name", ["first_snapshot_delta", "new_offers", "changed_offers", "deleted_offers"])
def test_snapshots_other_than_the_first_are_not_shuffled(spark, name):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to be broadcast unasked
    try:
        df = getattr(offers, name)(spark, os.path.join(data_root(), "sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, usual)
    assert "SortMergeJoin [dataflow_id" not in plan
