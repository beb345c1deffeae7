"""Shape of the physical plans: pushdown, pruning, no Python, no pair explosion."""

import os

import pytest

from hangarflow.operators import asof, matching, reconcile
from hangarflow.sources.tables import Tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.01"))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_voucher_filter_and_pruning_reach_the_scan(t):
    p = plan(matching.match_direct(t.workpacks, t.kept))
    assert "PushedFilters: [In(vm" in p or "PushedFilters: [IsNotNull(vm), In(vm" in p
    scan = [line for line in p.splitlines() if "consumption" in line and "ReadSchema" in line][0]
    assert "receiver" not in scan and "posted_at" not in scan


@pytest.mark.parametrize("build", [
    lambda t: matching.matched_consumption(t.workpacks, t.kept),
    lambda t: matching.match_narrow(t.workpacks, t.kept),
    lambda t: asof.utilization_asof(t.workpacks, t.utilization),
    lambda t: reconcile.reconcile_parts(t.workpacks, t.planned, t.kept),
    lambda t: t.master,
])
def test_no_cartesian_product_and_no_python(t, build):
    p = plan(build(t))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p


def test_interval_join_is_keyed_on_station_and_bin(t):
    p = plan(matching.match_interval(t.workpacks, t.kept))
    assert "station" in p and "bin" in p and "CartesianProduct" not in p


def test_attribution_pairs_are_built_once(t):
    p = plan(matching.match_narrow(t.workpacks, t.kept))
    assert "consumption" not in p and "Scan ExistingRDD" in p  # reads the saved pairs only
