"""Join operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def full_outer_align(
    left: DataFrame,
    right: DataFrame,
    key: str,
    dims: Sequence[str],
    left_cols: Sequence[str],
    right_cols: Sequence[str],
) -> DataFrame:
    """Full outer equi-join on ``key``; each dimension taken from the left side, else the right."""
    l, r = left.alias("l"), right.alias("r")
    joined = l.join(r, F.col(f"l.{key}") == F.col(f"r.{key}"), "full")
    return joined.select(
        *[F.coalesce(F.col(f"l.{d}"), F.col(f"r.{d}")).alias(d) for d in dims],
        *[F.col(f"l.{c}").alias(c) for c in left_cols],
        *[F.col(f"r.{c}").alias(c) for c in right_cols],
    )


def orphan_rows(child: DataFrame, parent_keys: DataFrame, child_key: Column | str, parent_key: str) -> DataFrame:
    """Child rows whose key equals no parent key; repeated children stay repeated.

    The parent side is reduced to its distinct keys first, and the test is a
    left anti join, so the child table is never widened. Spark broadcasts the
    distinct key set when its measured size is under the broadcast threshold
    and falls back to a shuffled join otherwise.
    """
    ck = F.col(child_key) if isinstance(child_key, str) else child_key
    keys = parent_keys.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.join(keys, ck == F.col("_parent_key"), "left_anti")


def latest_known(times: DataFrame, facts: DataFrame, group: str, time: str, fact_time: str) -> DataFrame:
    """For each (group, time) of ``times``, the row of ``facts`` with the latest time not after it: an as-of join.

    ``facts`` has one row per group and time; its other columns are added, and
    its time as ``fact_time``, all null where the group has no fact yet. Both sides
    are sorted together, once per group, so no range of times is ever joined.
    """
    columns = [c for c in facts.columns if c != group]
    fact = facts.select(group, time, F.struct(columns).alias("fact"))
    asked = times.select(group, time, F.lit(None).cast(fact.schema["fact"].dataType).alias("fact"))
    both = asked.withColumn("asked", F.lit(True)).unionByName(fact.withColumn("asked", F.lit(False)))
    # Rows of one time are peers in a range window, so a fact counts for its own time too.
    so_far = Window.partitionBy(group).orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("fact", F.last("fact", ignorenulls=True).over(so_far)).where("asked").select(
        group, time, *[F.col(f"fact.{c}").alias(fact_time if c == time else c) for c in columns])
