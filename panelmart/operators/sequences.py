"""Runs of consecutive integers (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def longest_runs(df: DataFrame, entity: Sequence[str], value: str) -> DataFrame:
    """Per entity, the longest run of consecutive integers in ``value`` (earliest run on ties).

    Input rows may repeat; they are made distinct first. Within an entity,
    ``value - row_number()`` is constant along a run, which labels the runs
    without comparing rows pairwise.
    """
    points = df.select(*entity, F.col(value).alias("_v")).distinct()
    w = Window.partitionBy(*entity).orderBy("_v")
    runs = (
        points.withColumn("_island", F.col("_v") - F.row_number().over(w))
        .groupBy(*entity, "_island")
        .agg(F.count(F.lit(1)).cast("int").alias("_len"), F.min("_v").alias("_start"), F.max("_v").alias("_end"))
    )
    best = F.max(F.struct(F.col("_len"), (-F.col("_start")).alias("_neg_start"), F.col("_start"), F.col("_end")))
    return runs.groupBy(*entity).agg(best.alias("_best")).select(
        *entity,
        F.col("_best._len").alias("longest_run"),
        F.col("_best._start").alias("run_start"),
        F.col("_best._end").alias("run_end"),
    )
