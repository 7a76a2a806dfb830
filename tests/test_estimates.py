"""Estimates, effects and confidence ranges against brute force on small made-up inputs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from panelmart.operators.regression import two_way_effect
from panelmart.plans import capacity, confidence, missing

NAMES = "state_clean string, district_clean string, year string, api double"


def fitted(rows):
    """Effect and clustered error by one least-squares fit with a column per constant."""
    units, periods = sorted({r[:2] for r in rows}), sorted({r[2] for r in rows})
    constants = np.array([[float(r[:2] == u) for u in units] + [float(r[2] == t) for t in periods] for r in rows])
    x, y = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
    left = x - constants @ np.linalg.lstsq(constants, x, rcond=None)[0]
    everything = np.column_stack([x, constants])
    solution = np.linalg.lstsq(everything, y, rcond=None)[0]
    by_state = defaultdict(float)
    for row, product in zip(rows, left * (y - everything @ solution)):
        by_state[row[0]] += product
    return left @ y / (left @ left), np.sqrt(sum(v ** 2 for v in by_state.values())) / (left @ left)


@pytest.mark.parametrize("shift", [0.0, 500.0])
def test_effect_equals_a_fit_with_all_constants(spark, shift):
    rng = random.Random(5)
    scores = {(s, t): rng.uniform(2, 4) for s in "abcd" for t in range(2014, 2020)}
    # The years of state d are in no other state's data, so they hang together by themselves.
    rows = [(s, f"{s}{i % 3}", t + 10 * (s == "d"), scores[s, t], 3 * i + t % 4 - 2 * scores[s, t] + rng.random() + shift * (i == 1))
            for s in "abcd" for i in range(5) for t in range(2014, 2020) if i < 3 and rng.random() < 0.7]
    rows.append(("e", "single", 2014, 9.0, 1.0))
    panel = spark.createDataFrame(rows, "s string, u string, t int, x double, y double")
    found = two_way_effect(panel, "s", "u", "t", "x", "y").first()
    assert tuple(found)[:3] == (len(rows), len({r[:2] for r in rows}), 5)
    assert tuple(found)[3:] == pytest.approx(fitted(rows), rel=1e-8)


def test_no_effect_where_constants_explain_capacity(spark):
    rows = [("a", d, t, 0.1 * t + ord(d) / 3, float(t * ord(d) % 7)) for d in "xyz" for t in range(5)]
    schema = "s string, u string, t int, x double, y double"
    assert tuple(two_way_effect(spark.createDataFrame(rows, schema), "s", "u", "t", "x", "y").first()) == (15, 3, 1, None, None)
    assert tuple(two_way_effect(spark.createDataFrame([], schema), "s", "u", "t", "x", "y").first()) == (0, 0, 0, None, None)


def test_capacity_is_the_largest_score_of_rows_with_centres(spark):
    staged = spark.createDataFrame([(s, "x", str(t), v) for s, t, v in (
        ("a", 2019, 5.0), ("a", 2020, 4.0), ("b", 2019, 1.0), ("b", 2020, 1.0), ("b", 2021, 7.0), ("c", 2019, 3.0))], NAMES)
    counts = "subcenters_rural int, subcenters_urban int, phc_rural int, phc_urban int, chc_rural int, chc_urban int"
    facilities = spark.createDataFrame([
        ("a", "2019", "India", 5, 0, 4, 0, 0, None), ("a", "2020", "India", 95, 0, 4, 0, 0, 0), ("a", "2020", "India", 5, 0, 4, 0, 0, 0),
        ("a", "2019", "India", 9999, 0, 0, 0, 0, 0), ("b", "2019", "India", 5, 0, 4, 0, 0, 0), ("b", "2020", "India", 5, 0, 4, 0, 0, 0),
        ("b", "", "India", 5, 0, 4, 0, 0, 0)], f"state_clean string, year string, country string, {counts}")
    found = capacity.capacity_effect_on_incidence(staged, facilities).first()
    assert found.asDict() == {"observations": 4, "districts": 2, "states": 2, "effect": pytest.approx(-1), "std_error": pytest.approx(0, abs=1e-9)}


def estimates(spark, values):
    staged = spark.createDataFrame([(*key[:2], str(key[2]), v) for key, v in values.items()], NAMES)
    found = missing.missing_incidence_estimates(staged).collect()
    assert len(found) == len({tuple(r)[:3] for r in found})
    return {tuple(r)[:3]: (r.observed, r.estimate) for r in found}


def test_estimates_follow_level_and_year_without_the_value_itself(spark):
    level, year = {"x": 1.0, "y": 2.0, "z": 30.0, "w": 0.5}, {2018: 8.0, 2019: 4.0, 2020: 2.0}
    values = {("a", d, t): level[d] * year[t] for d in level for t in year if (d, t) != ("x", 2019)}
    values |= {("b", "new", 2020): 3.0, ("b", "old", 2018): 1.0}
    found = estimates(spark, values)
    assert set(found) == {("a", d, t) for d in level for t in year} | {("b", d, t) for d in ("new", "old") for t in (2018, 2020)}
    assert {k: v for k, (v, _) in found.items() if v is not None} == values

    def others(t, district):
        rest = [v for (_, d, u), v in values.items() if u == t and d != district]
        return sum(rest) / len(rest)

    for (_, d, t), (_, estimate) in found.items():
        rest = [(v, others(u, d)) for (_, e, u), v in values.items() if e == d and u != t]
        if rest:
            assert estimate == pytest.approx(others(t, d) * sum(v for v, _ in rest) / sum(o for _, o in rest))
    changed = estimates(spark, values | {("a", "z", 2019): 999.9})
    assert changed["a", "z", 2019] == (999.9, found["a", "z", 2019][1])  # to the last bit
    assert changed["a", "x", 2019] != found["a", "x", 2019]


def test_estimates_exist_where_nothing_else_is_known(spark):
    assert estimates(spark, {("a", "x", 2019): 7.0}) == {("a", "x", 2019): (7.0, 0.0)}
    assert estimates(spark, {("a", "x", 2019): 7.0, ("a", "y", 2019): 5.0, ("b", "z", 2019): 0.0})["a", "x", 2019] == (7.0, 5.0)
    assert estimates(spark, {("a", "x", 2018): 1000.0, ("b", "y", 2018): 1.0, ("b", "y", 2019): 900.0})["a", "x", 2018][1] == 1.0
    assert estimates(spark, {}) == {}


def test_drawn_totals_add_up_as_many_values_as_asked():
    draws = np.array([0, 1, 2, 7, 0, 40])
    assert confidence.drawn_totals(np.array([3.0]), draws, np.random.default_rng(1)).tolist() == (3.0 * draws).tolist()
    totals = confidence.drawn_totals(np.array([0.0, 1.0, 5.0]), np.full(20_000, 5), np.random.default_rng(1))
    assert abs(totals.mean() - 10) < 0.2 and abs(totals.var() - 5 * 14 / 3) < 1


@pytest.mark.parametrize("part_size", [512, 4])
def test_ranges_hold_the_middle_of_all_redraws(spark, monkeypatch, part_size):
    monkeypatch.setattr(confidence, "PART_SIZE", part_size)
    rng = np.random.default_rng(1)
    values = {"even": np.full(9, 0.1), "wide": rng.exponential(1, 30), "outlier": np.append(np.zeros(24), 50.0), "one": np.array([0.7]), "same": np.full(3, 0.1)}
    staged = spark.createDataFrame([(s, f"d{i}", "2020", float(v)) for s, vs in values.items() for i, v in enumerate(vs)], NAMES)
    result = confidence.state_rank_confidence(staged)
    found = {r.state: r for r in result.collect()}
    assert found == {r.state: r for r in result.collect()} and set(found) == set(values)

    means = {s: rng.choice(vs, (20000, len(vs))).mean(axis=1) for s, vs in values.items()}
    for state, row in found.items():
        ranks = 1 + sum(m > means[state] + 1e-9 for m in means.values())
        assert row.rank == 1 + sum(vs.mean() > values[state].mean() + 1e-9 for vs in values.values())
        assert (row.districts, row.mean_api) == (len(values[state]), pytest.approx(values[state].mean()))
        for drawn, low, high in ((means[state], row.mean_low, row.mean_high), (ranks, row.rank_low, row.rank_high)):
            for side, bound in ((drawn, low), (-drawn, -high)):
                assert (side < bound - 1e-9).mean() <= 0.05 and (side <= bound + 1e-9).mean() >= 0.01


def test_district_years_are_estimated_by_compiled_functions(spark, capsys):
    staged = spark.createDataFrame([("a", "x", "2019", 7.0), ("a", "y", "2020", 5.0)], NAMES)
    missing.missing_incidence_estimates(staged).explain()
    plan = capsys.readouterr().out
    assert "inline" in plan and "lambda" not in plan  # Spark interprets functions over an array's elements, for every row
