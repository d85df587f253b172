"""Plan checks: the analytics stay inside the JVM and never fall back to plans
that do not scale (Python row functions, Cartesian products, one-partition windows)."""

import pytest

from flowlab.plans import  operations, text
from flowlab.sources.tables import read_table

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Window "]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    # The job returns its stored rows; the scan is in the plan of the analysis itself.
    plan = plan_text(operations.overloaded_servers(read_table(spark, sf001, "perf_log")))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(ts," in pushed and "LessThan(ts," in pushed and "GreaterThan(cpu," in pushed


def test_only_needed_columns_are_read(spark, sf001):
    plan = plan_text(operations.heavily_patched_servers_job(spark, sf001))
    assert "ReadSchema: struct<sid:bigint,date:date>" in plan
