"""Revision history, release refresh and district forecasts on small made-up inputs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from panelmart.plans import checks, forecast, releases, revisions, staging
from panelmart.sources.raw import DISEASE_SCHEMA, FACILITIES_SCHEMA, MORTALITY_SCHEMA, RawTables, table_path

LABEL = "Calendar Year (Jan - Dec), {}"


def history(spark, root):
    return sorted(tuple(r) for r in revisions.read_history(spark, root).collect())


def test_revisions_open_versions_and_repeats_change_nothing(spark, scratch_dir):
    def rates(*rows):
        return spark.createDataFrame([("AAA", 2000, cause, "BTSX", rate) for cause, rate in rows],
                                     "country_iso string, year long, cause_code long, sex string, rate double")

    second = rates((1, 4.0), (2, 0.0), (4, 9.0))
    revisions.merge_delivery(spark, rates((1, 8.0), (2, 0.0), (3, 5.0)), scratch_dir, 1)
    revisions.merge_delivery(spark, second, scratch_dir, 2)
    cell = ("AAA", 2000)
    expected = [
        (*cell, 1, "BTSX", 1, 1, 8.0, False), (*cell, 1, "BTSX", 2, 2, 4.0, True), (*cell, 2, "BTSX", 1, 1, 0.0, True),
        (*cell, 3, "BTSX", 1, 1, 5.0, True), (*cell, 4, "BTSX", 1, 2, 9.0, True)]
    assert history(spark, scratch_dir) == expected
    revisions.merge_delivery(spark, second, scratch_dir, 2)
    assert history(spark, scratch_dir) == expected
    revisions.merge_delivery(spark, second, scratch_dir, 3)  # the same rates under a new number
    assert history(spark, scratch_dir) == expected
    revisions.merge_delivery(spark, rates((1, 8.0)), scratch_dir, 4)  # back to an earlier rate is a change too
    assert [r[4:] for r in history(spark, scratch_dir) if r[2] == 1] == [(1, 1, 8.0, False), (2, 2, 4.0, False), (3, 4, 8.0, True)]


def test_cell_rates_are_the_largest_readable_ones(spark):
    rows = [("AAA", 2000, 1, "t", sex, None, rate, None) for sex, rate in
            (("BTSX", "2.5"), (" btsx", "3"), ("BTSX", "<0.1"), ("MLE", "not reported"), ("other", "1"))]
    rows += [("AAA", None, 1, "t", "BTSX", None, "7", None), (None, 2000, 1, "t", "BTSX", None, "7", None)]
    found = revisions.cell_rates(spark.createDataFrame(rows, MORTALITY_SCHEMA)).collect()
    assert {tuple(r) for r in found} == {("AAA", 2000, 1, "BTSX", 3.0), ("AAA", 2000, 1, "OTHER", 1.0), (None, 2000, 1, "BTSX", 7.0)}


@pytest.fixture()
def release(spark, scratch_dir):
    """Writes the raw files of a made-up release: incidence of one district for each state and year."""

    def write(name: str, incidence: dict[tuple[str, int], float]) -> RawTables:
        folder = f"{scratch_dir}/{name}"
        disease = [(state, "One", LABEL.format(year), "1", api, 1.0, 1.0, 0.1) for (state, year), api in incidence.items()]
        facilities = [("India", state, LABEL.format(year), 1.0, 1.0, 40.0, 1.0, None, None, None, 1.0, 1.0)
                      for state in ("Assam", "Bihar", "Goa") for year in (2018, 2019)]
        for table, rows, schema in (("disease_incidence", disease, DISEASE_SCHEMA), ("phc_facilities", facilities, FACILITIES_SCHEMA),
                                    ("mortality_estimates", [], MORTALITY_SCHEMA)):
            spark.createDataFrame(rows, schema).write.parquet(table_path(folder, table))
        return RawTables(spark, folder)

    return write


def test_a_release_replaces_the_last_one_as_a_whole(spark, scratch_dir, release, monkeypatch):
    root = f"{scratch_dir}/published"
    first = release("first", {("Assam", 2018): 2.0, ("Bihar", 2018): 0.3, ("Goa", 2018): 0.2})
    assert {r["status"] for r in releases.refresh_release(spark, first, root).collect()} == {"new"}

    second = release("second", {("Assam", 2018): 2.0, ("Bihar", 2018): 3.0, ("Goa", 2019): 0.2})
    with monkeypatch.context() as patch:
        def fail(_models):
            raise RuntimeError("lost half-way")
        patch.setattr(checks, "data_quality_report", fail)
        with pytest.raises(RuntimeError):
            releases.refresh_release(spark, second, root)
    assert releases.current_release(spark, root) == 1
    assert spark.newSession().table(checks.RANKINGS).count() == 3

    assert all(".zstd." in name for name in spark.read.parquet(f"{root}/release-1/{checks.STG_DISEASE}").inputFiles())

    changes = {(r["state"], r["year"]): r for r in releases.refresh_release(spark, second, root).collect()}
    status = {r["year"] + r["status"]: (r["api_before"], r["api_after"], r["tier_before"], r["tier_after"], r["rank_before"], r["rank_after"])
              for r in changes.values() if r["rank_before"] != 1}
    assert status == {
        "2018changed": (0.3, 3.0, "MODERATE", "CRITICAL", 2, 1), "2018withdrawn": (0.2, None, "MODERATE", None, 3, None),
        "2019new": (None, 0.2, None, "MODERATE", None, 1)}
    assert [r["rank_after"] for r in changes.values() if r["rank_before"] == 1] == [2]

    other = spark.newSession()
    assert other.table(checks.RANKINGS).count() == 3 and other.table("disease_incidence").count() == 3
    opened = releases.open_release(other, root)
    assert {r["year"] for r in opened[checks.RANKINGS].collect()} == {"2018", "2019"}
    for name, rows in (("data_quality_report", 31), ("top_at_risk_states", 2), ("risk_tier_distribution", 2), ("mart_coverage_stats", 1)):
        assert spark.read.parquet(f"{root}/release-2/{name}").count() == rows


def test_equal_releases_change_nothing_even_with_nan(spark):
    schema = "state string, year string, avg_annual_parasite_incidence double, risk_tier string, burden_rank_in_year int, total_phc int"
    rows = spark.createDataFrame([("a", "2019", float("nan"), "LOW", 1, 5), ("a", "2019", 7.0, "HIGH", 2, 4), ("b", "2019", None, "LOW", 3, None)], schema)
    found = releases.ranking_changes(rows, rows).collect()
    assert [r["status"] for r in found] == ["unchanged"] * 2
    assert {r["rank_after"] for r in found} == {1, 3}


def district_rows(series):
    return [("Assam", name, LABEL.format(year), None, api, None, None, None) for name, values in series.items() for year, api in values.items()]


def test_forecasts_follow_the_common_decline(spark):
    rng = random.Random(1)
    series = {f"d{i}": {year: 10 * i * 0.8 ** (year - 2014) for year in range(2014, 2022) if rng.random() < 0.8} for i in range(1, 40)}
    series |= {"late": {2021: 4.0}, "odd": {2015: 9999.0, 2016: 5.0, 2021: -1.0}}

    def predict(values):
        staged = staging.stage_disease(spark.createDataFrame(district_rows(values), DISEASE_SCHEMA), staging.CLEAN)
        return {r["district"]: r for r in forecast.district_incidence_forecast(staged).collect()}

    found = predict(series)
    assert set(found) == {name for name, values in series.items() if min(values) < 2021}
    for i in range(1, 40):
        row, values = found[f"d{i}"], series[f"d{i}"]
        assert row["actual"] == pytest.approx(values.get(2021)) if 2021 in values else row["actual"] is None
        assert row["last_known"] == pytest.approx(values[max(y for y in values if y < 2021)])
        assert row["backtest"] == pytest.approx(10 * i * 0.8 ** 7) and row["forecast"] == pytest.approx(10 * i * 0.8 ** 8)
    assert found["odd"]["actual"] is None and found["odd"]["last_known"] == 5

    changed = predict({name: values | ({2021: 900.0} if 2021 in values else {}) for name, values in series.items()})
    assert {name: r["backtest"] for name, r in changed.items()} == {name: r["backtest"] for name, r in found.items()}
    assert all(0 <= r["forecast"] <= 1000 for r in changed.values())


def test_forecasts_without_any_history_to_fit(spark):
    staged = staging.stage_disease(spark.createDataFrame(district_rows({"one": {2019: 3.0}}), DISEASE_SCHEMA), staging.CLEAN)
    row, = forecast.district_incidence_forecast(staged).collect()
    assert (row["actual"], row["last_known"], row["backtest"], row["forecast"]) == (None, 3.0, 3.0, 3.0)
    assert forecast.district_incidence_forecast(staged.limit(0)).count() == 0


def test_a_model_carries_each_series_forward_by_itself():
    series = [[(2018, 4.0), (2020, 1.0), (2021, 9.0)], [(2020, 3.0)], [(2021, 5.0)]]
    years, values = (forecast.padded(pa.array([[row[i] for row in s] for s in series])) for i in (0, 1))
    expected, error = forecast.follow(years, values, 2021, [(0.5, 1.0), (1.0, 0.5)])
    # 4 is expected to be 1 after two halvings; with a memory of a half, it counts a quarter as much as the 1 that follows.
    assert expected[0].tolist() == [1 / 2, (4 / 4 + 1) / (1 / 4 + 1)] and expected[1].tolist() == [1.5, 3.0]
    assert np.isnan(expected[2]).all() and error.tolist() == [[0, 3], [0, 0], [0, 0]]
