"""Change points and as-of alignment against brute force on small made-up inputs."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from panelmart.operators.joins import latest_known
from panelmart.plans import capacity, change_points, staging
from panelmart.sources.raw import DISEASE_SCHEMA, FACILITIES_SCHEMA

LABEL = "Calendar Year (Jan - Dec), {}"


def division_cost(values, starts):
    runs = np.split(np.array(values), starts)
    noise = np.mean(np.diff(values) ** 2) / 2
    return sum(((run - run.mean()) ** 2).sum() for run in runs) + 3 * noise * math.log(len(values)) * len(starts)


def test_cuts_have_the_lowest_cost_of_all_divisions():
    rng = np.random.default_rng(3)
    for count in range(1, 11):
        values = rng.normal(0, 1, (25, count)) + 4 * rng.integers(0, 2, (25, 1)) * (np.arange(count) >= count // 2)
        for series, cuts in zip(values, change_points.best_cuts(values)):
            chosen = np.flatnonzero(cuts).tolist()
            assert all(b - a >= 2 for a, b in zip([0, *chosen], [*chosen, count])) or not chosen
            options = [s for n in range(count // 2) for s in combinations(range(2, count - 1), n)
                       if all(b - a >= 2 for a, b in zip([0, *s], [*s, count]))]
            if count > 1 and options:
                assert division_cost(series, chosen) == pytest.approx(min(division_cost(series, [*s]) for s in options))


def test_planted_shifts_are_found_and_flat_series_have_none(spark):
    years = range(2014, 2022)
    series = {"up": {y: 1.0 + 5 * (y >= 2018) + 0.01 * (y % 2) for y in years}, "flat": dict.fromkeys(years, 2.0),
              "short": {2014: 1.0, 2015: 9.0, 2016: 9.0}, "gap": {y: 8.0 - 7 * (y >= 2019) + 0.02 * (y % 3) for y in years if y != 2018}}
    rows = [("Assam", name, LABEL.format(y), None, v, None, None, None) for name, values in series.items() for y, v in values.items()]
    rows.append(("Assam", "up", LABEL.format(2020), None, 9999.0, None, None, None))  # stands for "unknown"
    staged = staging.stage_disease(spark.createDataFrame(rows, DISEASE_SCHEMA), staging.CLEAN)
    found = {r["district"]: r for r in change_points.district_change_points(staged).collect()}
    assert set(found) == {"up", "gap"}
    assert (found["up"]["year"], found["gap"]["year"]) == (2018, 2019)
    assert found["up"]["level_before"] == pytest.approx(1.005) and found["up"]["change"] == pytest.approx(5)
    assert change_points.district_change_points(staged.limit(0)).count() == 0


def test_latest_known_facts_are_never_from_later(spark):
    rng = random.Random(2)
    facts = {(g, t): rng.choice([None, t * 10]) for g in "ab" for t in rng.sample(range(30), 8)}
    times = [(g, t) for g in "abc" for t in rng.sample(range(-2, 33), 20)]
    found = latest_known(spark.createDataFrame(times, "g string, t int"),
                         spark.createDataFrame([(*k, v) for k, v in facts.items()], "g string, t int, v int"), "g", "t", "known").collect()
    assert len(found) == len(times)
    for g, t, known, v in found:
        earlier = [u for h, u in facts if h == g and u <= t]
        assert (known, v) == ((max(earlier), facts[g, max(earlier)]) if earlier else (None, None))


def test_districts_see_the_facilities_of_their_time(spark):
    disease = [("Assam", d, LABEL.format(y), None, api, None, None, None) for d, y, api in
               (("one", 2014, 1.0), ("one", 2016, 4.0), ("one", 2016, 2.0), ("two", 2019, 9999.0), ("two", 2021, 5.0), (None, 2019, 1.0), ("", 2019, 1.0))]
    disease.append(("Goa", "three", "Not Available", None, 1.0, None, None, None))
    disease.append(("Goa", "three", LABEL.format(2018), None, 1.0, None, None, None))

    def facility(state, year, *counts):
        rural, urban = counts
        return ("India", state, LABEL.format(year), 2.0 if rural else None, None, rural, urban, 7.0, None, None, None, None)

    facilities = [facility("Assam", 2015, 3.0, 1.0), facility("Assam", 2015, 10.0, None), facility("Assam", 2018, None, None),
                  facility("Assam", 2020, 0.0, 0.0), facility("Goa", 2019, 5.0, 5.0)]
    found = capacity.facility_as_of_alignment(
        staging.stage_disease(spark.createDataFrame(disease, DISEASE_SCHEMA), staging.CLEAN),
        staging.stage_facilities(spark.createDataFrame(facilities, FACILITIES_SCHEMA), staging.CLEAN)).collect()
    assert {(r["district"], r["year"]): tuple(r)[3:] for r in found} == {
        ("one", 2014): (1.0, None, None, None, None, None, None),
        ("one", 2016): (3.0, 2015, 1, 10, 2, 0, 0.3),
        ("two", 2019): (None, 2015, 4, 10, 2, 0, None),
        ("two", 2021): (5.0, 2020, 1, 0, 0, 0, None),
        ("three", 2018): (1.0, None, None, None, None, None, None)}


def test_means_of_runs_stay_within_their_series():
    values, cuts = np.array([[1.0, 3.0, 8.0], [2.0, 2.0, 5.0]]), np.array([[False, False, True], [False, False, False]])
    assert change_points.run_means(values, cuts).tolist() == [[2, 2, 8], [3, 3, 3]]
