"""Raw audits, district analyses and panel analyses on made-up rows, with the results worked out by hand."""

from __future__ import annotations

import pytest

from panelmart.plans import audits, districts, panel
from panelmart.sources.raw import DISEASE, DISEASE_SCHEMA, FACILITIES, FACILITIES_SCHEMA, MORTALITY, MORTALITY_SCHEMA

YEAR, NAN = "Calendar Year (Jan - Dec), {}", float("nan")


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark):
    y2019, y2020 = YEAR.format(2019), YEAR.format(2020)
    disease = [("Kerala", "North", y2019, "50", 1.0, 1.0, 1.0, 1.0)] * 3 + [
        ("Kerala", "North", y2019, "50", 2.0, 1.0, 1.0, 1.0), ("Kerala", "NORTH", y2020, "n/a", 1.0, 1.0, 1.0, NAN), ("Kerala", "NORTH", y2020, "n/a", 1.0, 1.0, 1.0, NAN),
        (" KERALA ", "South", "FY 19", "<5", None, None, None, None), ("Atlantis", "Deep", None, None, 1.0, 1.0, 1.0, 1.0), (None, "Deep", y2019, "1e1", 1.0, 1.0, 1.0, 1.0)]
    facilities = [("India", "Kerala", y2019, 2.5, 3.5, 7.0, None, NAN, 1.0, 1.0, 1.0, 1.0), ("India", "Keralam", y2019, *[1.0] * 9)]
    mortality = [("AAA", 2000, 1, "Flu", "BTSX", None, rate, None) for rate in ("1.5", "n/a", "n/a")]
    return {n: spark.createDataFrame(r, s) for n, r, s in (
        (DISEASE, disease, DISEASE_SCHEMA), (FACILITIES, facilities, FACILITIES_SCHEMA), (MORTALITY, mortality, MORTALITY_SCHEMA))}


def test_audits_of_names_and_labels(raw):
    both = raw[DISEASE], raw[FACILITIES]
    assert rows(audits.canonical_state_names(*both)) == [
        (" KERALA ", "erala", "kerala", 1, 0), ("Atlantis", "tlantis", "tlantis", 1, 0), ("Kerala", "erala", "kerala", 6, 1), ("Keralam", "eralam", "kerala", 0, 1)]
    assert rows(audits.unmapped_state_names(*both)) == [("tlantis", 1, 1, 0)]
    assert rows(audits.year_label_audit(*both)) == [(YEAR.format(2019), "2019", 5, 2), (YEAR.format(2020), "2020", 2, 0), ("FY 19", "", 1, 0)]
    nearest = {r[0]: r[1:] for r in rows(audits.fuzzy_state_matching(*both))}
    assert nearest["Keralam"] == ("keralam", "kerala", 1, 1) and nearest["Kerala"][1:] == ("kerala", 0, 7) and len(nearest) == 4


def test_audits_of_values_and_repeats(raw):
    assert rows(audits.unparsable_measure_values(raw[DISEASE], raw[MORTALITY])) == [
        (DISEASE, "falciparum_share_pct", "<5", 1), (DISEASE, "falciparum_share_pct", "n/a", 2), (MORTALITY, "VAL_DTHS_RATE100K_NUMERIC", "n/a", 2)]
    assert rows(audits.duplicate_raw_rows(*[raw[n] for n in (DISEASE, FACILITIES, MORTALITY)])) == [
        (DISEASE, 9, 6, 2, 3), (MORTALITY, 3, 2, 1, 1), (FACILITIES, 2, 2, 0, 0)]
    assert rows(audits.conflicting_restatements(raw[DISEASE])) == [("Kerala", "North", YEAR.format(2019), 4, 2)]
    # Halves go to the even neighbour.
    assert [r[3:] for r in rows(audits.fractional_facility_counts(raw[FACILITIES]))] == [(2.5, 2), (3.5, 4)]
    # The published cleaning deletes the first capital, which leaves "orth" of both spellings.
    assert rows(audits.district_name_collisions(raw[DISEASE])) == [("kerala", "orth", 2, 6)]


@pytest.fixture(scope="module")
def staged(spark):
    cells = [("a", "x", "2018", 1.0), ("a", "x", "2018", 3.0), ("a", "x", "2020", 5.0), ("a", "y", "2018", 3.0), ("a", "y", "2020", 0.0), ("a", "z", "2018", 0.0),
             ("a", "z", "2019", 0.0), ("a", "z", "2019", None), ("b", "x", "2018", 3.0), ("b", "n", "2018", NAN), ("b", "m", "2018", -1.0), (None, "x", "2018", 9.0),
             ("a", None, "2018", 0.5), ("b", "x", "", 8.0), ("b", "q", None, 0.0)]
    return spark.createDataFrame(cells, "state_clean string, district_clean string, year string, api double")


def test_district_levels_and_changes(staged):
    assert rows(districts.top_burden_districts(staged, 2)) == [
        ("2018", 1, "a", "x", 3.0), ("2018", 2, "a", "y", 3.0), ("2019", 1, "a", "z", 0.0), ("2020", 1, "a", "x", 5.0), ("2020", 2, "a", "y", 0.0)]
    changes = {r[:3]: r[3:] for r in rows(districts.district_yoy_change(staged))}
    assert changes["a", "x", "2018"] == (2.0, None, None) and changes["a", "x", "2020"] == (5.0, 2.0, 3.0)
    assert changes["a", "y", "2020"] == (0.0, 3.0, -3.0) and len(changes) == 8
    assert rows(districts.zero_incidence_districts(staged)) == [("a", "z", 2), ("b", "q", 0)]


def test_district_reporting(staged):
    found = {r[:2]: r[2:] for r in rows(districts.reporting_completeness(staged))}
    assert found["a", "2019"] == (2, 1, 0.5) and found["b", "2018"] == (3, 3, 0.0) and found["b", ""] == (1, 1, 0.0) and len(found) == 5
    assert rows(districts.api_distribution_by_year(staged)) == [
        ("", "above_1", 1), ("2018", "above_1", 4), ("2018", "negative", 1), ("2018", "to_0_5", 1), ("2018", "to_1", 1), ("2018", "zero", 1),
        ("2019", "zero", 1), ("2020", "above_1", 1), ("2020", "zero", 1)]
    gaps = {r[:2]: r[2:] for r in rows(districts.district_reporting_gaps(staged))}
    assert gaps["a", "x"] == (2018, 2020, 2, 1) and gaps["a", "z"] == (2018, 2019, 2, 0) and gaps["b", "x"] == (2018, 2018, 1, 0)


@pytest.fixture(scope="module")
def mart(spark):
    cells = [("a", "2019", 2.0, 10, "complete"), ("b", "2019", 0.6, 60, "complete"), ("c", "2019", 0.6, 0, "complete"), ("d", "2019", None, 5, "no_disease_data"),
             ("a", "2020", 0.1, 10, "complete"), ("b", "2020", 4.0, None, "no_phc_data"), ("a", None, 4.0, 9, "complete")]
    return spark.createDataFrame(cells, "state string, year string, avg_annual_parasite_incidence double, total_phc int, join_quality string")


def test_national_and_state_summaries_of_the_mart(mart):
    # Without facilities, state c is complete but not ranked.
    assert rows(panel.national_year_summary(mart)) == [("2019", 4, 3, 2, 1.3, 1, 1, 0, 0), ("2020", 2, 1, 1, 0.1, 0, 0, 0, 1)]
    assert rows(panel.join_quality_by_state(mart)) == [("a", 3, 0, 0, 1.0), ("b", 1, 1, 0, 0.5), ("c", 1, 0, 0, 1.0), ("d", 0, 0, 1, 0.0)]


def test_state_profiles_and_projection(spark):
    cells = [("a", "2017", 4.0, "baseline_year", "ADEQUATE"), ("a", "2018", 3.0, "IMPROVING", "RECOVERING"), ("a", "2020", 1.0, "IMPROVING", "RECOVERING"),
             ("b", "2018", 1.0, "WORSENING", "UNDER_RESOURCED"), ("b", "2019", 3.0, "WORSENING", "UNDER_RESOURCED"), ("c", "2019", 3.0, "STABLE", "ADEQUATE"), ("c", "", 9.0, "STABLE", "ADEQUATE")]
    trends = spark.createDataFrame(cells, "state string, year string, api double, trend_direction string, resource_adequacy string")
    profile = {r[0]: r[1:] for r in rows(panel.state_multi_year_profile(trends))}
    assert profile["a"] == (3, pytest.approx(8 / 3), 1.0, 4.0, "2017", "2020", 2, 0) and profile["b"] == (2, 2.0, 1.0, 3.0, "2018", "2019", 0, 2)
    assert rows(panel.resource_gap_summary(trends)) == [("a", 0, 2, 1, None), ("b", 2, 0, 0, "2019"), ("c", 0, 0, 2, None)]
    fits = {r.state: r for r in panel.api_trend_forecast(trends).collect()}
    assert set(fits) == {"a", "b"} and (fits["a"].points, fits["a"].forecast_year) == (3, 2021)
    assert (fits["a"].slope, fits["a"].forecast, fits["a"].r2) == pytest.approx((-1, 0, 1), abs=1e-6) and fits["b"].forecast == pytest.approx(5)


def test_facility_trends_and_mix(spark):
    cells = [("a", "2017", 5, 100, 2, 1), ("a", "2017", 6, 90, 2, 3), ("a", "2019", 4, 120, 2, 0), ("b", "2019", 0, 7, 1, 0)]
    facilities = spark.createDataFrame(cells, "state string, year string, total_phc int, total_subcenters int, total_chc int, phc_urban int")
    assert rows(panel.facility_capacity_trends(facilities)) == [
        ("a", "2017", 2, 6, 100, 2, None, None, None), ("a", "2019", 1, 4, 120, 2, -2, 20, 0), ("b", "2019", 1, 0, 7, 1, None, None, None)]
    mix = {r[:3]: r[5:] for r in rows(panel.facility_mix(facilities))}
    assert mix["a", "2017", 6] == (0.5, pytest.approx(1 / 3), 15.0) and mix["b", "2019", 0] == (None, None, None)


def test_ranks_and_tiers_over_the_years(spark):
    cells = [("a", "2017", 1.0, 0.5, 2, "HIGH"), ("b", "2017", NAN, None, 1, "LOW"), ("c", "2017", 1.0, NAN, 3, "LOW"), ("d", "2017", 0.5, 0.1, 4, "LOW"),
             ("a", "2018", 1.0, 0.5, 1, "CRITICAL"), ("a", "2020", 1.0, 0.5, 1, "HIGH"), ("b", "2019", 1.0, 0.5, 1, "HIGH"), ("b", "2019", 1.0, 0.5, 1, "LOW")]
    ranked = spark.createDataFrame(cells, "state string, year string, burden_score double, api_per_phc double, burden_rank_in_year int, risk_tier string").selectExpr("*", "7 AS total_phc")
    assert rows(panel.burden_score_rank(ranked).where("year = 2017"), "state", "burden_score_rank") == [("a", 2), ("b", 1), ("c", 2), ("d", 4)]
    assert rows(panel.api_per_phc_rank(ranked).where("year = 2017"), "state", "api_per_phc_rank") == [("a", 2), ("b", 4), ("c", 1), ("d", 3)]
    assert rows(panel.tier_transitions(ranked)) == [("CRITICAL", "HIGH", 1), ("HIGH", "CRITICAL", 1), ("LOW", "HIGH", 1), ("LOW", "LOW", 1)]
    runs = {r[0]: r[1:] for r in rows(panel.persistent_risk_states(ranked))}
    assert set(runs) == {"a", "b"} and 2 in runs["a"] and {2017, 2018} <= set(runs["a"]) and 1 in runs["b"]
