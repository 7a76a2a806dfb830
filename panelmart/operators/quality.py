"""Column checks evaluated as aggregations.

A check passes when it finds no failures. ``not_null`` counts NULL rows
(empty text passes), ``unique`` counts non-NULL values that occur more than
once, and ``accepted_values`` counts distinct non-NULL values outside the
allowed set. All checks of one model run in a single aggregation, except
``unique``, which needs its own grouping by the checked column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str
    values: tuple[str, ...] = ()


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count (``occurrences``)."""
    return (
        df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def values_outside(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """One row per distinct non-NULL value outside ``allowed`` (exact comparison), with its rows."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*allowed)).groupBy(c.alias("value")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def evaluate_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: model, column_name, check_name, failures, passed.

    Each check's failure count is an aggregate named by the check's position;
    literal maps turn the position back into the column and check names, so
    any column name works.
    """
    parts: list[DataFrame] = []
    for model in dict.fromkeys(c.model for c in checks):
        df = models[model]
        mine = [(f"check_{i}", c) for i, c in enumerate(checks) if c.model == model]
        aggs = []
        for name, c in mine:
            col = F.col(c.column)
            if c.kind == NOT_NULL:
                aggs.append(F.count(F.when(col.isNull(), 1)).alias(name))
            elif c.kind == ACCEPTED_VALUES:
                aggs.append(F.count_distinct(F.when(col.isNotNull() & ~col.isin(*c.values), col)).alias(name))
        if aggs:
            row = df.agg(*aggs)
            stacked = row.unpivot([], [name for name, c in mine if c.kind != UNIQUE], "check", "failures")
            parts.append(stacked.select(F.lit(model).alias("model"), "check", F.col("failures").cast("long")))
        for name, c in mine:
            if c.kind == UNIQUE:
                dup = repeated_values(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(dup.select(F.lit(model).alias("model"), F.lit(name).alias("check"),
                                        F.col("failures").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    column_of = F.create_map(*[x for i, c in enumerate(checks) for x in (F.lit(f"check_{i}"), F.lit(c.column))])
    kind_of = F.create_map(*[x for i, c in enumerate(checks) for x in (F.lit(f"check_{i}"), F.lit(c.kind))])
    return out.select(
        "model",
        column_of[F.col("check")].alias("column_name"),
        kind_of[F.col("check")].alias("check_name"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )
