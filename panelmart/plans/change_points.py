"""Years in which a district's incidence moved to a lasting new level.

A series is divided into runs of years, each described by its mean. More runs
always fit better, so every cut must lower the squared error by more than chance
would: by ``PENALTY`` times the variance of the year-to-year noise times the
logarithm of the series' length. The best division is found exactly, by
extending the best divisions of shorter and shorter beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.plans.districts import district_values

PENALTY = 3.0
#: Values closer together than this are equal.
TOLERANCE = 1e-9
SHORTEST_RUN = 2


def best_cuts(values: np.ndarray) -> np.ndarray:
    """For each row, a series: which places begin a new run. All series have the same length."""
    rows, count = values.shape
    cuts = np.zeros((rows, count), bool)
    if count < 2 * SHORTEST_RUN:
        return cuts
    centred = values - values.mean(axis=1, keepdims=True)
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (centred, centred ** 2))
    price = PENALTY * (np.diff(values, axis=1) ** 2).mean(axis=1) / 2 * np.log(count)

    cost, begin = np.full((count + 1, rows), np.inf), np.zeros((count + 1, rows), np.int64)
    for end in range(SHORTEST_RUN, count + 1):
        for start in (0, *range(SHORTEST_RUN, end - SHORTEST_RUN + 1)):
            error = squares[:, end] - squares[:, start] - (sums[:, end] - sums[:, start]) ** 2 / (end - start)
            total = np.maximum(error, 0) + (cost[start] + price if start else 0)
            better = total < cost[end]
            cost[end][better], begin[end][better] = total[better], start

    at, everyone = np.full(rows, count), np.arange(rows)
    while (at := begin[at, everyone]).any():
        cuts[everyone[at > 0], at[at > 0]] = True
    cuts[np.ptp(values, axis=1) <= TOLERANCE] = False
    return cuts


def run_means(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For each place of each row, the mean of the run that it belongs to."""
    starts = cuts.copy()
    starts[:, 0] = True
    run = starts.ravel().cumsum() - 1
    return (np.bincount(run, values.ravel()) / np.bincount(run))[run].reshape(values.shape)


def district_change_points(stg: DataFrame) -> DataFrame:
    """One row per cut: ``state, district, year, level_before, level_after, change``.

    ``year`` is the first of the new level; the levels are the means of the runs
    on either side. Missing years are passed over. Districts without a cut are
    absent. Expects staging with clean names.
    """
    values = F.sort_array(F.collect_list(F.struct("year", "api")))  # at most one a year
    series = district_values(stg).groupBy(F.col("state_clean").alias("state"), F.col("district_clean").alias("district")).agg(
        values.alias("series")).where(F.size("series") >= 2 * SHORTEST_RUN).select(
        "state", "district", F.col("series.year").alias("years"), F.col("series.api").alias("values"))

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, alike in batch.groupby(batch["values"].map(len)):
                values, years = (np.stack(alike[c].tolist()) for c in ("values", "years"))
                cuts = best_cuts(values)
                levels = run_means(values, cuts)
                row, at = np.nonzero(cuts)
                before, after = levels[row, at - 1], levels[row, at]
                yield pd.DataFrame({
                    "state": alike["state"].to_numpy()[row], "district": alike["district"].to_numpy()[row], "year": years[row, at],
                    "level_before": before, "level_after": after, "change": after - before})

    return series.mapInPandas(
        divide, "state string, district string, year int, level_before double, level_after double, change double")
