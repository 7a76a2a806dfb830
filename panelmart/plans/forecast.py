"""Next year's district incidence, with a backtest on the last reported year.

A district is expected at the mean level of its past years, each first carried
forward by a common yearly factor: incidence falls nearly everywhere, while
single years scatter around that path. Older years may count less. Both
numbers are fitted to all districts at once, as the pair that would have
predicted earlier years with the smallest mean error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.plans.districts import MOST_INCIDENCE, district_values
from panelmart.sources.storage import stored

#: What a value is multiplied by for each year that it is carried forward.
YEARLY_FACTORS = (0.7, 0.8, 0.85, 0.9, 0.95, 1.0, 1.1, 1.25)
#: How much a year counts for each year of age.
MEMORIES = (0.5, 0.8, 1.0)
MODELS = tuple(product(YEARLY_FACTORS, MEMORIES))


def padded(lists: pa.ListArray) -> np.ndarray:
    """One row for each list, filled up with NaN."""
    sizes = lists.value_lengths().to_numpy()
    table = np.full((len(sizes), sizes.max(initial=0)), np.nan)
    table[np.arange(table.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return table


def follow(years: np.ndarray, values: np.ndarray, before: int, models: Sequence[tuple[float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """What each model expects in the year ``before`` and its total error until then; a row for each series, a column for each model.

    ``years`` and ``values`` hold a series in each row, in order of years and
    filled up with NaN; only years before ``before`` count. ``level`` and ``weight``
    are sums carried forward from year to year, whose quotient is the value
    expected then. The error adds up how far the values after the first were from
    what was expected of them. Series without a year that counts expect NaN.
    """
    factor, memory = np.array(models).T
    counted = np.where(years < before, years, np.nan)
    oldest = 0 if np.isnan(counted).all() else int(before - np.nanmin(counted))
    levels, weights = (yearly ** np.arange(oldest + 1)[:, None] for yearly in (factor * memory, memory))
    level, weight, error = np.zeros((3, len(years), len(models)))
    at = np.full(len(years), np.nan)
    for year, value in zip(counted.T, values.T):
        there = ~np.isnan(year)
        age = np.where(there & ~np.isnan(at), year - at, 0).astype(int)
        level, weight = level * levels[age], weight * weights[age]
        judged = there & ~np.isnan(at)
        error[judged] += np.abs(level[judged] / weight[judged] - value[judged, None])
        level[there] += value[there, None]
        weight[there] += 1
        at = np.where(there, year, at)
    age = np.where(np.isnan(at), 0, before - at).astype(int)
    with np.errstate(invalid="ignore"):
        return level * levels[age] / (weight * weights[age]), error


def up_to(year: int) -> Column:
    """A district's values before ``year``."""
    return F.filter("series", lambda value: value["year"] < year)


def fit(series: DataFrame, before: int) -> tuple[float, float]:
    """Yearly factor and memory that best predict each district-year before ``before`` from the years before it.

    One row for each candidate comes back from a single aggregation. Without any
    district that has two years, nothing changes from year to year.
    """

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, error = follow(padded(batch["years"]), padded(batch["values"]), before, MODELS)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (*zip(*MODELS), error.sum(axis=0)))], ["factor", "memory", "error"])

    tried = series.where(F.size(up_to(before)) > 1).select(F.col("series.year").alias("years"), F.col("series.api").alias("values"))
    best = (tried.mapInArrow(errors, "factor double, memory double, error double").groupBy("factor", "memory")
            .agg(F.sum("error").alias("error")).orderBy("error", "factor", "memory").select("factor", "memory").first())
    return tuple(best) if best else (1.0, 1.0)


def district_incidence_forecast(stg: DataFrame, last_year: int = 2021) -> DataFrame:
    """One row per district with a value before ``last_year``: ``state, district, actual, last_known, backtest, forecast``.

    ``actual`` is the value of ``last_year`` and ``last_known`` the latest before
    it. ``backtest`` predicts ``last_year`` by a model fitted without it, and
    ``forecast`` the year after by one fitted on all years. Predictions lie from
    0 to 1000. Expects staging with clean names.
    """
    values = district_values(stg).where(F.col("year") <= last_year)
    # A district has one value a year, so its series is short however many rows report it.
    series = stored(
        values.groupBy("state_clean", "district_clean").agg(F.sort_array(F.collect_list(F.struct("year", "api"))).alias("series")),
        "district-series")
    models = {year: fit(series, year) for year in (last_year, last_year + 1)}
    known = ["state", "district", "actual", "last_known"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            years, values = padded(batch["years"]), padded(batch["values"])
            expected = [np.minimum(follow(years, values, year, [model])[0][:, 0], MOST_INCIDENCE) for year, model in models.items()]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in known], *map(pa.array, expected)], [*known, "backtest", "forecast"])

    earlier = up_to(last_year)
    return series.where(F.size(earlier) > 0).select(
        F.col("state_clean").alias("state"), F.col("district_clean").alias("district"),
        F.get(F.filter("series", lambda v: v["year"] == last_year), F.lit(0))["api"].alias("actual"),
        F.element_at(earlier, -1)["api"].alias("last_known"),
        F.col("series.year").alias("years"), F.col("series.api").alias("values"),
    ).mapInArrow(predict, "state string, district string, actual double, last_known double, backtest double, forecast double")
