"""Physical plans: filters reach the scan, no pair explosion, no Python in hot paths."""

import pytest

from actlens.plans import features, graph, installs, recommend
from tests.conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    installs.basket_pair_counts, installs.new_install_pairs, recommend.install_recommendations,
    recommend.ratings_item_recommendations,
    features.multi_hot_features, graph.profile_subgraph_edges,
])
def test_no_cartesian_or_python(spark, job):
    plan = _plan(job(spark, tables("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_date_filter_is_pushed_to_the_scan(spark):
    plan = _plan(installs.packages_per_user(spark, tables("sf0.001")))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(report_date,2026-03-22)" in pushed


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(installs.package_install_counts(spark, tables("sf0.001")))
    assert "ReadSchema: struct<package:string>" in plan
