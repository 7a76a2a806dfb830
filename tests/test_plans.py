"""Plan properties: no Python UDFs, Cartesian products or unpartitioned windows; names repaired once; pruned scans."""

from __future__ import annotations

import inspect
import re

import pytest

from panelmart import jobs

WRITING = {"build_all_models", "build_models"}
JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in WRITING
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bracket_groups(text: str) -> int:
    """Number of top-level [...] groups in a plan line."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def unpartitioned_windows(text: str) -> list[str]:
    """Window lines print [functions], [partition keys], [ordering]; without keys one group is missing."""
    return [line for line in text.splitlines()
            if re.search(r"\bWindow \[", line) and bracket_groups(line.split("Window ", 1)[1]) < 3]


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_distributed(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad
    # A window without a partition key would run in a single task.
    assert not unpartitioned_windows(text)


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5).withColumn("r", F.rank().over(Window.orderBy("id")))
    assert unpartitioned_windows(plan_text(df))
    df = spark.range(5).withColumn("r", F.rank().over(Window.partitionBy("id").orderBy("id")))
    assert not unpartitioned_windows(plan_text(df))


def test_name_repair_not_inlined_into_filters(spark, sf001):
    optimized = jobs.disease_by_state_year(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    for line in optimized.splitlines():
        if "Filter" in line:
            assert "regexp_replace" not in line, line


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.reporting_completeness(spark, sf001))
    assert "falciparum_share_pct" not in text.split("ReadSchema")[1].split("\n")[0]


def test_top_k_limits_rows_before_shuffle(spark, sf001):
    text = plan_text(jobs.top_burden_districts(spark, sf001))
    assert "WindowGroupLimit" in text


def test_flagship_drops_unused_work(spark, sf001):
    text = plan_text(jobs.top_at_risk_states(spark, sf001))
    assert "count(distinct" not in text.lower()
    assert "TakeOrderedAndProject" in text
