"""Ordinary least squares from distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.sources.storage import stored


def linear_fit(df: DataFrame, group: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group: points, distinct x, slope, intercept, r2 and the largest x.

    Uses population covariance and variances, which Spark accumulates with
    numerically stable, mergeable moments, so a group of any size is fitted
    in one partial-plus-final aggregation.
    """
    stats = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct(x).alias("distinct_x"),
        F.covar_pop(x, y).alias("_sxy"),
        F.var_pop(x).alias("_sxx"),
        F.var_pop(y).alias("_syy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.max(x).alias("max_x"),
    )
    slope = F.col("_sxy") / F.col("_sxx")
    return stats.select(
        *group, "points", "distinct_x",
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(F.col("_syy") != 0, F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))).alias("r2"),
        "max_x",
    )


def period_constants(units: DataFrame) -> DataFrame:
    """``t, x, y``: the constants per period in least-squares fits of ``x`` and of ``y`` on a constant per unit and one per period.

    With the units' means taken out, only one equation per period is left.
    They are solved here; there are as many as there are periods.
    """
    together = (
        units.groupBy(F.sort_array("points.t").alias("periods")).agg(F.count(F.lit(1)).alias("units"))
        .select("periods", F.explode("periods").alias("t"), (F.col("units") / F.size("periods")).alias("share"))
        .select("t", F.explode("periods").alias("other"), "share").groupBy("t", "other").agg(F.sum("share")).collect()
    )
    sums = (
        units.select("mean_x", "mean_y", F.inline("points")).groupBy("t")
        .agg(F.sum(F.col("x") - F.col("mean_x")), F.sum(F.col("y") - F.col("mean_y"))).orderBy("t").collect()
    )
    place = {t: i for i, (t, _, _) in enumerate(sums)}
    shares = np.zeros((len(sums), len(sums)))
    for t, other, share in together:
        shares[place[t], place[other]] = share
    constants = np.zeros((0, 2))
    if sums:
        # Periods without a common unit, directly or through others, leave a level open; the smallest solution is as good as any.
        constants = np.linalg.lstsq(np.diag(shares.sum(axis=1)) - shares, np.array([s[1:] for s in sums]), rcond=1e-10)[0]
    return units.sparkSession.createDataFrame(
        [(t, *map(float, constants[i])) for t, i in place.items()], "t int, period_x double, period_y double")


def two_way_effect(panel: DataFrame, cluster: str, unit: str, period: str, x: str, y: str) -> DataFrame:
    """Fit ``y = effect * x`` plus a constant per unit and one per period: ``observations, units, clusters, effect, std_error``.

    ``panel`` has one row per cluster, unit and period (an integer), without
    nulls; a unit belongs to its cluster. The standard error allows for any
    dependence within a cluster. Both numbers are null where the constants
    explain ``x`` fully. An empty panel gives one row with zeros and nulls.

    What the constants leave of ``x`` and ``y`` is all that the effect depends
    on, and of that only two sums per cluster.
    """
    points = F.collect_list(F.struct(F.col(period).alias("t"), F.col(x).alias("x"), F.col(y).alias("y")))
    units = stored(
        panel.groupBy(F.col(cluster).alias("cluster"), F.col(unit).alias("unit"))
        .agg(points.alias("points"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y")), "panel-units")
    rows = units.select("cluster", "unit", "mean_x", "mean_y", F.inline("points")).join(F.broadcast(period_constants(units)), "t")
    rest_x, rest_y = (F.col(c) - F.col(f"mean_{c}") - F.col(f"period_{c}") for c in "xy")
    count = F.count(F.lit(1))
    sums = (
        rows.groupBy("cluster", "unit")  # taking the unit's mean out again, since its periods' constants have one
        .agg(count.alias("n"), (F.var_pop(rest_x) * count).alias("xx"), (F.covar_pop(rest_x, rest_y) * count).alias("xy"), F.sum(F.col("x") ** 2).alias("size"))
        .groupBy("cluster").agg(F.sum("n").alias("n"), count.alias("units"), *[F.sum(c).alias(c) for c in ("xx", "xy", "size")])
    )
    total = sums.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("observations"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"), count.alias("clusters"),
        # Anything smaller is rounding error.
        F.when(F.sum("xx") > 1e-20 * F.sum("size"), F.sum("xx")).alias("xx"), F.sum("xy").alias("xy"),
        F.collect_list(F.struct("xx", "xy")).alias("by_cluster"))
    effect = F.col("xy") / F.col("xx")
    squares = F.aggregate("by_cluster", F.lit(0.0), lambda s, c: s + F.pow(c["xy"] - F.col("effect") * c["xx"], F.lit(2)))
    return total.withColumn("effect", effect).select(
        "observations", "units", "clusters", "effect", (F.sqrt(squares) / F.col("xx")).alias("std_error"))
