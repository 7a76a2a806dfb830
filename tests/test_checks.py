"""Column checks and orphan joins on small inputs built to fail them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from panelmart.operators.joins import orphan_rows
from panelmart.operators.quality import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    Check,
    evaluate_checks,
    null_rows,
    repeated_values,
    values_outside,
)
from panelmart.plans.checks import orphan_summary


def test_repeated_values_ignore_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [tuple(r) for r in repeated_values(df, "k").collect()] == [("a", 3)]


def test_values_outside_set_ignore_nulls_and_match_case(spark):
    df = spark.createDataFrame([("LOW",), ("bad",), ("bad",), (None,), ("low",)], "t string")
    got = sorted(tuple(r) for r in values_outside(df, "t", ["CRITICAL", "HIGH", "MODERATE", "LOW"]).collect())
    assert got == [("bad", 2), ("low", 1)]


def test_null_rows_let_empty_text_pass(spark):
    df = spark.createDataFrame([("",), (None,), ("x",)], "k string")
    assert null_rows(df, "k").count() == 1


def test_evaluate_checks_counts_failures_per_kind(spark):
    df = spark.createDataFrame(
        [("a", "LOW"), ("a", "bad"), ("b", "bad"), (None, "worse"), (None, None)], "k string, t string"
    )
    checks = [
        Check("m", "k", NOT_NULL),
        Check("m", "k", UNIQUE),
        Check("m", "t", ACCEPTED_VALUES, ("LOW", "HIGH")),
        Check("m", "t", NOT_NULL),
    ]
    rows = {(r.column_name, r.check_name): (r.failures, r.passed) for r in evaluate_checks({"m": df}, checks).collect()}
    assert rows == {
        ("k", NOT_NULL): (2, False),
        ("k", UNIQUE): (1, False),
        ("t", ACCEPTED_VALUES): (2, False),
        ("t", NOT_NULL): (1, False),
    }


def test_evaluate_checks_passes_clean_input(spark):
    df = spark.createDataFrame([("a", "LOW"), ("b", "HIGH")], "k string, t string")
    checks = [Check("m", "k", NOT_NULL), Check("m", "k", UNIQUE), Check("m", "t", ACCEPTED_VALUES, ("LOW", "HIGH"))]
    assert all(r.passed for r in evaluate_checks({"m": df}, checks).collect())


def test_orphans_keep_repeated_children(spark):
    children = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    parents = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    orphans = orphan_rows(children, parents, F.col("k"), "k")
    assert Counter(r.k for r in orphans.collect()) == Counter(["b", "b", None])
    summary = orphan_summary(orphans.where(F.col("k").isNotNull()), "k").first()
    assert (summary.missing_distinct_child_keys, summary.missing_rows) == (1, 2)
