"""The physical plans the jobs should have on real tables."""

import os

import pytest

from tallyframe.plans import text, weblog

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_term_frequency_prunes_columns_and_pushes_the_null_filter(spark, root):
    plan = _plan(weblog.search_term_frequency(spark, root))
    assert "ReadSchema: struct<query:string>" in plan
    assert "IsNotNull(query)" in plan
    assert "partial_count" in plan


def test_top_terms_never_gathers_all_counts_in_one_partition(spark, root):
    plan = _plan(weblog.top_search_terms(spark, root))
    assert "BroadcastHashJoin" in plan
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_sessions_window_runs_over_buckets_not_rows(spark, root):
    plan = _plan(weblog.user_search_sessions(spark, root))
    window_part = plan[plan.index("Window"):]
    assert "HashAggregate" in window_part  # the window reads aggregated buckets
