"""Reports, checks and mortality analyses on made-up rows, with the results worked out by hand."""

from __future__ import annotations

import pytest

from panelmart.plans import checks, mortality, staging
from panelmart.sources.raw import DISEASE_SCHEMA, FACILITIES_SCHEMA, MORTALITY_SCHEMA

NAN = float("nan")


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


@pytest.fixture(scope="module")
def raw(spark):
    disease = [("Assam", d, f"Calendar Year (Jan - Dec), {y}", None, 1.0, 1.0, 1.0, 1.0) for d, y in (("One", 2019), ("One", 2020), ("Two", 2019), ("2019", 2018))]
    disease.append(("Bihar", "One", "Calendar Year (Jan - Dec), 2019", None, 1.0, 1.0, 1.0, 1.0))
    facilities = [("India", s, f"Calendar Year (Jan - Dec), {y}", *[1.0] * 9) for s, y in (("Assam", 2019), ("Assam", 2017), ("Assam", 2017), ("Goa", 2019))]
    return spark.createDataFrame(disease, DISEASE_SCHEMA), spark.createDataFrame(facilities, FACILITIES_SCHEMA)


def test_orphan_keys_pair_state_and_district_with_state_and_year(raw):
    # The district called 2019 has the key of a facility row; all others have no partner.
    top = rows(checks.top_orphan_keys(*raw))
    assert [n for _, n in top] == [2, 1, 1] and len({key for key, _ in top}) == 3
    assert [key for key, _ in top[1:]] == sorted(key for key, _ in top[1:])
    assert rows(checks.top_orphan_keys(*raw, k=1)) == top[:1]
    assert rows(checks.orphan_key_summary(*raw)) == [(3, 4)]


def test_state_years_that_only_one_side_has(raw):
    staged = staging.stage_disease(raw[0], staging.CLEAN), staging.stage_facilities(raw[1], staging.CLEAN)
    assert sorted(rows(checks.facility_years_without_disease(*staged), "state_clean", "year", "occurrences")) == [("assam", "2017", 2), ("goa", "2019", 1)]
    orphans = rows(checks.orphan_disease_rows(*staged), "state_clean", "district_clean", "year")
    assert sorted(orphans) == [("assam", "2019", "2018"), ("assam", "one", "2020"), ("bihar", "one", "2019")]
    assert rows(checks.orphan_summary_same_grain(*staged)) == [(3, 3)]


def test_violations_name_the_key_or_value_and_how_often_it_occurs(spark):
    def keys(*values):
        return spark.createDataFrame([(v,) for v in values], "state_year_key string")

    marts = {checks.MART_DISEASE: keys("a", "b", "a", None, None), checks.MART_FACILITIES: keys("a", "c", "c", "c")}
    assert sorted(rows(checks.unique_key_violations(marts))) == [(checks.MART_DISEASE, "a", 2), (checks.MART_FACILITIES, "c", 3)]
    models = {
        checks.MART: spark.createDataFrame([("complete",), ("Complete",), ("Complete",), (None,)], "join_quality string"),
        checks.RANKINGS: spark.createDataFrame([("LOW",), ("SEVERE",)], "risk_tier string"),
        checks.TRENDS: spark.createDataFrame([("STABLE", "ADEQUATE")], "trend_direction string, resource_adequacy string")}
    found = [r for r in rows(checks.accepted_value_violations(models)) if r[2] is not None]
    assert sorted(found) == [(checks.RANKINGS, "risk_tier", "SEVERE", 1), (checks.MART, "join_quality", "Complete", 2)]


@pytest.fixture(scope="module")
def deaths(spark):
    """Country, year, cause, title, sex and rate text; the odd ones are unreadable or have no year."""
    cells = [("AAA", 2000, 1, "Flu", "BTSX", "4"), ("AAA", 2000, 1, "Flu", " btsx", "6"), ("AAA", 2000, 1, "flu ", "MLE", "9"), ("AAA", 2000, 1, "Flu", "FMLE", "3"),
             ("AAA", 2000, 1, "Flu", "other", "99"), ("AAA", 2000, 2, "Gout", "BTSX", "5"), ("AAA", 2000, 3, "Pox", "BTSX", "7"), ("AAA", 2000, 3, "Pox", "MLE", "<0.1"),
             ("AAA", 2003, 1, "Flu", "BTSX", "10"), ("AAA", None, 1, "Flu", "BTSX", "8"), ("AAA", 2003, 2, "Gout", "MLE", "2"), ("AAA", 2003, 2, "Gout", "FMLE", "0")]
    return spark.createDataFrame([(*cell[:5], None, cell[5], None) for cell in cells], MORTALITY_SCHEMA)


def test_mortality_rates_side_by_side(deaths):
    cells = {r[:3]: r[3:] for r in rows(mortality.mortality_rates_by_sex(deaths))}
    assert cells == {("AAA", 2000, 1): (5.0, 3.0, 9.0), ("AAA", 2000, 2): (5.0, None, None), ("AAA", 2000, 3): (7.0, None, None),
                     ("AAA", 2003, 1): (10.0, None, None), ("AAA", 2003, 2): (None, 0.0, 2.0)}
    gaps = {r[:3]: r[5:] for r in rows(mortality.mortality_sex_gap(deaths))}
    assert gaps == {("AAA", 2000, 1): (6.0, 3.0), ("AAA", 2003, 2): (2.0, None)}


def test_top_causes_break_ties_by_code(deaths):
    assert sorted(rows(mortality.top_causes_per_country_year(deaths, 2))) == [
        ("AAA", 2000, 1, 3, 7.0), ("AAA", 2000, 2, 1, 5.0), ("AAA", 2003, 1, 1, 10.0)]


def test_mortality_change_skips_missing_years(deaths):
    series = {(r[1], r[2], r[3]): r[4:] for r in rows(mortality.mortality_yoy_change(deaths))}
    assert series[1, "BTSX", 2000] == (5.0, None, None, None) and series[1, "BTSX", 2003] == (10.0, 5.0, 5.0, 100.0)
    assert series[1, "OTHER", 2000][0] == 99.0 and (3, "MLE", 2000) not in series


def test_titles_fold_case_and_blanks(deaths):
    found = {r[0]: r[1:] for r in rows(mortality.cause_title_variants(deaths), "cause_code", "rows", "titles", "folded_titles", "main_title")}
    assert found == {1: (7, 2, 1, "Flu"), 2: (3, 1, 1, "Gout"), 3: (2, 1, 1, "Pox")}


def test_lineage_ids_that_several_rows_share(deaths):
    # Year and title make the id, so sexes share it: flu in 2000 has four rows that are spelt alike.
    found = rows(mortality.raw_id_collisions(staging.stage_mortality(deaths)), "rows", "sexes")
    assert sorted(found) == [(2, 2), (2, 2), (4, 4)]


def test_avoidable_deaths_are_the_excess_over_the_median_country(spark):
    def table(*cells):
        return spark.createDataFrame([(c, y, cause, "any", sex, None, r, p) for c, y, cause, sex, r, p in cells], MORTALITY_SCHEMA)

    national = table(("IND", 2000, 1, " btsx", "10", 1e6), ("IND", 2000, 1, "BTSX", "20", NAN), ("IND", 2000, 1, "MLE", "99", 9e9),
                     ("IND", 2000, 2, "BTSX", "1", 2e6), ("IND", 2000, 3, "BTSX", "4", 1e6), ("IND", 2001, 2, "BTSX", "5", None),
                     ("IND", 2002, 2, "BTSX", "not reported", 1e6), ("IND", None, 2, "BTSX", "5", 1e6))
    others = table(("AAA", 2000, 1, "BTSX", "2", None), ("AAA", 2000, 1, "btsx", "4", None), ("BBB", 2000, 1, "BTSX", "7", None),
                   ("BBB", 2000, 1, "FMLE", "99", None), ("AAA", 2000, 2, "BTSX", "3", None), ("AAA", 2001, 2, "BTSX", "3", None))
    found = {r[:2]: r[2:] for r in rows(mortality.avoidable_deaths_by_cause(national, others))}
    assert found == {(1, 2000): (15.0, 2, 5.0, 1e6, 100.0), (2, 2000): (1.0, 1, 3.0, 2e6, 0.0), (3, 2000): (4.0, 0, None, 1e6, None),
                     (2, 2001): (5.0, 1, 3.0, None, None)}


def test_cells_with_several_rate_texts(deaths):
    # Sex codes are compared without case and blanks, so both rows of flu in 2000 are one cell.
    assert rows(mortality.mortality_conflicting_values(deaths)) == [("AAA", 2000, 1, "BTSX", 2, 2)]
