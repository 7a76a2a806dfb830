"""Models and analyses on small made-up inputs, with the expected rows worked out by hand."""

from __future__ import annotations

import pytest

from panelmart.plans import districts, mortality, quarantine
from panelmart.sources import landing
from panelmart.sources.raw import RAW_SCHEMAS

YEAR = "Calendar Year (Jan - Dec), {}"


def test_distinct_counts_need_no_expanded_rows(spark):
    staged = spark.createDataFrame(
        [("a", "x", "2019"), ("a", "x", "2020"), ("a", "y", "2020"), ("a", None, ""), (None, "z", "2019")],
        "state_clean string, district_clean string, year string")
    counted = districts.districts_per_state(staged)
    assert [tuple(r) for r in counted.collect()] == [("a", 2, 4, 3, "2019", "2020")]
    deaths = spark.createDataFrame([("AAA", 2000, 1, "1.5"), ("AAA", 2001, 1, None), ("AAA", 2001, 2, "x")],
                                   "DIM_COUNTRY_CODE string, DIM_YEAR_CODE long, DIM_GHECAUSE_CODE long, VAL_DTHS_RATE100K_NUMERIC string")
    covered = mortality.mortality_country_coverage(deaths)
    assert [tuple(r) for r in covered.collect()] == [("AAA", 2, 2, 3, 1, 1, 2000, 2001)]
    for df in (counted, covered):
        assert "Expand" not in df._jdf.queryExecution().toString()


def test_csv_keeps_line_breaks_and_long_numbers(spark, scratch_dir):
    with open(f"{scratch_dir}/in.csv", "w", newline="") as out:
        out.write('id,note\n1234567890123456789,"two\nlines, and ""quotes"""\n1234567890123456788,plain\n')
    landed = landing.land_csv(spark, f"{scratch_dir}/in.csv", f"{scratch_dir}/out")
    assert {(int(r["id"]), r["note"]) for r in landed.collect()} == {
        (1234567890123456789, 'two\nlines, and "quotes"'), (1234567890123456788, "plain")}


NAMES = "state_clean string, district_clean string, year string, api double"


def test_like_for_like_trends_keep_entering_districts_apart(spark):
    staged = spark.createDataFrame([
        ("a", "x", "2019", 1.0), ("a", "x", "2019", 3.0), ("a", "left", "2019", 10.0), ("a", "x", "2020", 5.0), ("a", "new", "2020", 0.0),
        ("a", "x", "2020", 9999.0), ("a", "y", "2020", -1.0), ("a", "y", "2020", float("nan")), ("a", "x", "2022", 1.0),
        ("b", "x", "2019", 1.0), ("b", "y", "2020", 2.0), (None, "x", "2020", 1.0), ("a", "", "2020", 1.0), ("a", "x", "", 1.0),
    ], NAMES)
    found = {(r.state, r.year): tuple(r)[2:] for r in districts.like_for_like_trends(staged).collect()}
    assert found == {("a", 2020): (1, 1, 1, 6.0, 2.5, 2.0, 5.0, 3.0), ("b", 2020): (0, 1, 1, 1.0, 2.0, None, None, None)}


def test_spelling_pairs_equal_a_comparison_of_all_names(spark):
    names = ["a", "b", "ab", "ba", "abc", "acb", "aab", "abb", "aabb", "abab", "a b", "", "xyz", "xyzz", "xzz", "aa"]
    staged = spark.createDataFrame([(s, n, y, 1.0) for s in ("s", "t") for n in names for y in ("2019", "2020", "")[: 1 + len(n) % 3]]
                                   + [("s", None, "2019", 1.0)], NAMES)

    def one_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    expected = {(s, a, b) for s in ("s", "t") for a in names for b in names if "" < a < b and one_apart(a, b)}
    found = districts.district_spelling_pairs(staged).collect()
    assert {tuple(r)[:3] for r in found} == expected and len(found) == len(expected)
    pair = next(r for r in found if (r.name_a, r.name_b) == ("a", "ab"))
    assert (pair.rows_a, pair.rows_b, pair.shared_years) == (2, 3, 2)


def test_spelling_pairs_send_no_side_of_the_join_to_all_tasks(spark):
    staged = spark.createDataFrame([("s", "ab", "2019", 1.0), ("s", "abc", "2019", 1.0)], NAMES)
    plan = districts.district_spelling_pairs(staged)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_malaria_alignment_keeps_years_of_any_source(spark):
    values = spark.createDataFrame([("a", "x", 2019, 1.0), ("a", "y", 2019, 3.0)], "state_clean string, district_clean string, year int, api double")
    schema = RAW_SCHEMAS["mortality_estimates"]
    national = spark.createDataFrame([
        ("IND", 2019, 1, "Malaria ", "btsx", None, "2.5", None), ("IND", 2019, 1, "malaria", "BTSX", None, "3.5", None),
        ("IND", 2020, 1, "Malaria", "MLE", None, "4", None), ("IND", 2021, 1, "Malaria", "MLE", None, "<0.1", None),
        ("IND", 2019, 2, "Measles", "FMLE", None, "9", None)], schema)
    world = spark.createDataFrame([
        ("AAA", 2018, 1, "Malaria", "BTSX", 1.0, None, 100000.0), ("BBB", 2018, 7, "malaria", "BTSX", 2.0, None, 200000.0)], schema)
    found = sorted(tuple(r) for r in mortality.malaria_alignment(values, national, world).collect())
    assert found == [(2018, 0, None, None, None, None, 1.0), (2019, 2, 2.0, 3.0, None, None, None), (2020, 0, None, None, None, 4.0, None)]


def test_quarantine_names_every_fault(spark):
    year, nan = YEAR.format(2019), float("nan")
    rows = {
        ("Kerala", "x", year, "50", 1.0, 5000.0, 1.0, 1.0): "",
        ("Kerala", "x", year, "n/a", None, None, None, 2.0): "",
        ("\u00a0 ", None, "FY 19", "5", 1.0, 1.0, 1.0, 1.0): "no_state,no_district,no_year",
        ("Kerala", "x", year, "101", 1.0, 1.0, 1.0, 1.0): "out_of_range",
        ("Kerala", "x", year, "5", 1.0, float("inf"), 1.0, 2.0): "out_of_range,falciparum_above_total",
        ("Kerala", "x", year, "5", 9999.0, 1.0, 1.0, nan): "out_of_range",
        ("Kerala", "x", year, "5", nan, 1.0, 1.0, 3.0): "out_of_range",
    }
    checked = quarantine.with_reasons(spark.createDataFrame(list(rows), RAW_SCHEMAS["disease_incidence"])).collect()
    assert [r.reasons for r in checked] == list(rows.values())
