"""Physical plan shapes that the jobs rely on for scale."""

import os

import pytest

from conftest import data_root
from sluice.plans import access, dictionary, ticks


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_access_parse_stays_in_the_jvm_without_key_shuffles(spark, folder):
    plan = plan_of(access.access_records(spark, folder))
    assert "EvalPython" not in plan
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert all("RoundRobinPartitioning" in line for line in exchanges)
    assert "ReadSchema: struct<seq:bigint,topic:string,line:string>" in plan


def test_global_scans_partition_rows_by_order_range(spark, folder):
    for df in [ticks.watermark_bounded(spark, folder), ticks.count_window_all(spark, folder)]:
        plan = plan_of(df)
        assert "hashpartitioning(_range_bucket" in plan


def test_lookup_has_no_cartesian_product(spark, folder):
    for df in [dictionary.lookup_asof(spark, folder), dictionary.lookup_salted(spark, folder)]:
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
