"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Every job reads the raw releases under ``root`` and returns a DataFrame;
nothing is collected to the Spark driver. ``build_all_models`` publishes
under the session's shared folder; landing, streaming and the incremental
refresh live in their own modules and take explicit locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmart.plans import (
    audits, build, capacity, change_points, checks, confidence, districts, forecast, gold, missing, mortality, panel, quarantine, reports,
    silver, staging,
)
from panelmart.sources import RawTables
from panelmart.sources.storage import job_root, stored


def _raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables(spark, root)


# Staging -------------------------------------------------------------------

def stage_disease(spark: SparkSession, root: str) -> DataFrame:
    """District indicator rows with repaired state, normalised district, year, typed measures and key."""
    return staging.stage_disease(_raw(spark, root).disease)


def stage_disease_clean_names(spark: SparkSession, root: str) -> DataFrame:
    """Staged district rows as stage_disease, but with the intended name cleaning (first letters and word spaces kept)."""
    return staging.stage_disease(_raw(spark, root).disease, staging.CLEAN)


def stage_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Facility rows with repaired state, year, whole-number counts and a state-year key."""
    return staging.stage_facilities(_raw(spark, root).facilities)


def stage_mortality(spark: SparkSession, root: str) -> DataFrame:
    """Death-rate rows in long form: typed year and rate, unchanged labels, lineage id."""
    return staging.stage_mortality(_raw(spark, root).mortality)


# Silver --------------------------------------------------------------------

def disease_by_state_year(spark: SparkSession, root: str, cleaning: str = staging.PUBLISHED) -> DataFrame:
    """One row per (state, year): distinct districts, rounded means and malaria-positive rows."""
    return silver.disease_by_state_year(staging.stage_disease(_raw(spark, root).disease, cleaning))


def facilities_by_state_year(spark: SparkSession, root: str, cleaning: str = staging.PUBLISHED) -> DataFrame:
    """Capacity rows: missing counts as zero plus rural + urban totals. Row-wise; nothing is grouped."""
    return silver.facilities_by_state_year(staging.stage_facilities(_raw(spark, root).facilities, cleaning))


def health_mart(spark: SparkSession, root: str) -> DataFrame:
    """Burden beside capacity per state-year, keeping unmatched rows of both sides."""
    return silver.health_mart(disease_by_state_year(spark, root), facilities_by_state_year(spark, root))


def health_mart_clean_names(spark: SparkSession, root: str) -> DataFrame:
    """The state-year mart with the intended name cleaning on both the disease and the facility side."""
    return silver.health_mart(
        disease_by_state_year(spark, root, staging.CLEAN), facilities_by_state_year(spark, root, staging.CLEAN)
    )


# Gold ----------------------------------------------------------------------

def state_health_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Complete state-years with facilities: burden score, infrastructure score, risk tier, rank in year."""
    return gold.state_health_rankings(health_mart(spark, root))


def yoy_trends(spark: SparkSession, root: str) -> DataFrame:
    """Each complete state-year against the state's previous complete year."""
    return gold.yoy_trends(health_mart(spark, root))


def _rankings(spark: SparkSession, root: str) -> DataFrame:
    return gold.state_health_rankings(health_mart(spark, root), ordered=False)


def _trends(spark: SparkSession, root: str) -> DataFrame:
    return gold.yoy_trends(health_mart(spark, root), ordered=False)


# Reports -------------------------------------------------------------------

def top_at_risk_states(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recent, highest-ranked CRITICAL or HIGH state-years (ten overall, not per year)."""
    return reports.top_at_risk_states(_rankings(spark, root))


def top_worsening_states(spark: SparkSession, root: str) -> DataFrame:
    """The ten WORSENING state-years with the largest percent rise (a rise from 0 has no percent; last)."""
    return reports.top_worsening_states(_trends(spark, root))


def top_improving_states(spark: SparkSession, root: str) -> DataFrame:
    """The ten IMPROVING state-years with the largest percent fall."""
    return reports.top_improving_states(_trends(spark, root))


def mart_coverage_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row: distinct states and years, rows, complete and incomplete rows (NULL sums on empty input)."""
    return reports.mart_coverage_stats(health_mart(spark, root))


def risk_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Ranked state-years per risk tier, largest first."""
    return reports.risk_tier_distribution(_rankings(spark, root))


# Raw audits ---------------------------------------------------------------

def canonical_state_names(spark: SparkSession, root: str) -> DataFrame:
    """Every raw state spelling with its normalised and canonical form and its rows per table."""
    raw = _raw(spark, root)
    return audits.canonical_state_names(raw.disease, raw.facilities)


def unmapped_state_names(spark: SparkSession, root: str) -> DataFrame:
    """Normalised state names that no repair rule recognises, with their spellings and rows."""
    raw = _raw(spark, root)
    return audits.unmapped_state_names(raw.disease, raw.facilities)


def year_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every raw period label with the year staging extracts from it and its rows per table."""
    raw = _raw(spark, root)
    return audits.year_label_audit(raw.disease, raw.facilities)


def unparsable_measure_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw text measures that do not read as decimal numbers and therefore stage as NULL."""
    raw = _raw(spark, root)
    return audits.unparsable_measure_values(raw.disease, raw.mortality)


def duplicate_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats in each raw table."""
    raw = _raw(spark, root)
    return audits.duplicate_raw_rows(raw.disease, raw.facilities, raw.mortality)


def conflicting_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Raw (State, District, Year) entries reported with two or more different measure combinations."""
    return audits.conflicting_restatements(_raw(spark, root).disease)


def fractional_facility_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw facility counts that are not whole numbers, with the whole number staging makes of them."""
    return audits.fractional_facility_counts(_raw(spark, root).facilities)


def district_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Staged (state, district) names that arise from two or more raw district spellings."""
    return audits.district_name_collisions(_raw(spark, root).disease)


def fuzzy_state_matching(spark: SparkSession, root: str) -> DataFrame:
    """Nearest official state name (edit distance, ties alphabetical) for every raw state spelling."""
    raw = _raw(spark, root)
    return audits.fuzzy_state_matching(raw.disease, raw.facilities)


# District analyses --------------------------------------------------------


def district_rank_in_state_year(spark: SparkSession, root: str) -> DataFrame:
    """Rank every district row by api within its state and year (NaN first, NULL last, gaps after ties)."""
    return districts.district_rank_in_state_year(stage_disease(spark, root))


def top_burden_districts(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the ten districts with the highest api (largest per district-year; ties by name)."""
    return districts.top_burden_districts(stage_disease(spark, root))


def district_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Each district-year's mean api against the district's previous reported year."""
    return districts.district_yoy_change(stage_disease(spark, root))


def zero_incidence_districts(spark: SparkSession, root: str) -> DataFrame:
    """Districts whose every reported api is exactly 0 (NaN and negatives count as non-zero)."""
    return districts.zero_incidence_districts(stage_disease(spark, root))


def reporting_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per state and year: rows, rows with an api value (NaN counts) and the missing share."""
    return districts.reporting_completeness(stage_disease(spark, root))


def api_distribution_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Rows per year in api bands aligned with the risk-tier thresholds."""
    return districts.api_distribution_by_year(stage_disease(spark, root))


def districts_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Per staged state: distinct districts, rows, distinct years and the first and last non-empty year."""
    return districts.districts_per_state(stage_disease(spark, root))


def approx_district_count(spark: SparkSession, root: str) -> DataFrame:
    """Per state-year: exact rows and a HyperLogLog estimate of distinct districts."""
    return districts.approx_district_count(stage_disease(spark, root))


def approx_distinct_districts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year: exact rows and a HyperLogLog estimate of distinct (state, district) pairs."""
    return districts.approx_distinct_districts_by_year(stage_disease(spark, root))


def approx_api_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per year: exact rows and approximate 50th, 90th and 99th percentiles of district api."""
    return districts.approx_api_quantiles(stage_disease(spark, root))


# Mortality analyses -------------------------------------------------------


def mortality_rates_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """One row per country, year and cause with the mean both-sexes, female and male rates side by side."""
    return mortality.mortality_rates_by_sex(_raw(spark, root).mortality)


def top_causes_per_country_year(spark: SparkSession, root: str) -> DataFrame:
    """The five causes with the highest both-sexes rate per country and year (ties by cause code)."""
    return mortality.top_causes_per_country_year(_raw(spark, root).mortality)


def mortality_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Each (country, cause, sex) series' yearly mean rate against its previous reported year."""
    return mortality.mortality_yoy_change(_raw(spark, root).mortality)


def mortality_sex_gap(spark: SparkSession, root: str) -> DataFrame:
    """Male minus female rate, and their ratio when the female rate is positive."""
    return mortality.mortality_sex_gap(_raw(spark, root).mortality)


def cause_title_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spellings per cause code, spellings after folding case and spaces, and the most common title."""
    return mortality.cause_title_variants(_raw(spark, root).mortality)


def cause_global_trend(spark: SparkSession, root: str) -> DataFrame:
    """Population-weighted both-sexes death rate per cause and year across countries."""
    return mortality.cause_global_trend(_raw(spark, root).mortality)


def mortality_country_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per country: years, causes, rows, and rates that are missing or unreadable."""
    return mortality.mortality_country_coverage(_raw(spark, root).mortality)


def mortality_conflicting_values(spark: SparkSession, root: str) -> DataFrame:
    """Cells (country, year, cause, sex) reported with two or more different rate texts."""
    return mortality.mortality_conflicting_values(_raw(spark, root).mortality)


def approx_cause_rate_median(spark: SparkSession, root: str) -> DataFrame:
    """Per cause and year: countries with a both-sexes rate and the approximate median rate."""
    return mortality.approx_cause_rate_median(_raw(spark, root).mortality)


def raw_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Staged mortality lineage ids shared by two or more rows, with the distinct sexes among them."""
    return mortality.raw_id_collisions(stage_mortality(spark, root))


# Panel analyses -----------------------------------------------------------

def national_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per year: states, complete rows, ranked rows, mean state api over ranked rows and rows per tier."""
    return panel.national_year_summary(health_mart(spark, root))


def join_quality_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state: mart rows with both sources, only facilities, only disease data, and the complete share."""
    return panel.join_quality_by_state(health_mart(spark, root))


def state_multi_year_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per state over its complete years: years, mean/min/max api, first/last year, improving/worsening rows."""
    return panel.state_multi_year_profile(_trends(spark, root))


def resource_gap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per state: years per resource-adequacy label and the latest under-resourced year."""
    return panel.resource_gap_summary(_trends(spark, root))


def api_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per state with two or more distinct years: least-squares api trend over years and next year's projection."""
    return panel.api_trend_forecast(_trends(spark, root))


def facility_capacity_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per state-year: the largest totals among its rows and their change from the previous reported year."""
    return panel.facility_capacity_trends(facilities_by_state_year(spark, root))


def burden_score_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank ranked state-years within each year by burden score (NaN largest; gaps after ties)."""
    return panel.burden_score_rank(_rankings(spark, root))


def api_per_phc_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank ranked state-years within each year by api per PHC (NaN first, NULL last; gaps after ties)."""
    return panel.api_per_phc_rank(_rankings(spark, root))


def tier_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of tier pairs between each state's ranked year and its next ranked year."""
    return panel.tier_transitions(_rankings(spark, root))


def persistent_risk_states(spark: SparkSession, root: str) -> DataFrame:
    """Per state, the longest run of consecutive calendar years in the CRITICAL or HIGH tiers."""
    return panel.persistent_risk_states(_rankings(spark, root))


# Checks and diagnostics ---------------------------------------------------

def build_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight models as DataFrames for checks over several models.

    The district rows are staged lazily (their checks need one scan); the
    state-year rollup that the mart and gold models read is shared.
    """
    raw = _raw(spark, root)
    stg_d = staging.stage_disease(raw.disease)
    stg_f = staging.stage_facilities(raw.facilities)
    stg_m = staging.stage_mortality(raw.mortality)
    mart_d = stored(silver.disease_by_state_year(stg_d), "disease-by-state-year")
    mart_f = silver.facilities_by_state_year(stg_f)
    mart = silver.health_mart(mart_d, mart_f)
    return {
        checks.STG_DISEASE: stg_d,
        checks.STG_FACILITIES: stg_f,
        checks.STG_MORTALITY: stg_m,
        checks.MART_DISEASE: mart_d,
        checks.MART_FACILITIES: mart_f,
        checks.MART: mart,
        checks.RANKINGS: gold.state_health_rankings(mart, ordered=False),
        checks.TRENDS: gold.yoy_trends(mart, ordered=False),
    }


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate the 31 declared checks; one row per check with its failures and pass flag."""
    return checks.data_quality_report(build_models(spark, root))


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """State-year keys occurring more than once in either silver state-year mart."""
    return checks.unique_key_violations(build_models(spark, root))


def accepted_value_violations(spark: SparkSession, root: str) -> DataFrame:
    """Label values outside their allowed sets in the mart and gold models."""
    return checks.accepted_value_violations(build_models(spark, root))


def orphan_disease_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged district rows whose state-year has no staged facility row."""
    return checks.orphan_disease_rows(stage_disease(spark, root), stage_facilities(spark, root))


def orphan_summary_same_grain(spark: SparkSession, root: str) -> DataFrame:
    """Distinct state-year keys and rows of staged district rows with no facility row for that state-year."""
    return checks.orphan_summary_same_grain(stage_disease(spark, root), stage_facilities(spark, root))


def facility_years_without_disease(spark: SparkSession, root: str) -> DataFrame:
    """Staged facility state-years with no staged district rows for the same state and year."""
    return checks.facility_years_without_disease(stage_disease(spark, root), stage_facilities(spark, root))


def orphan_key_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys and rows of raw disease rows whose diagnostic key matches no facility key."""
    raw = _raw(spark, root)
    return checks.orphan_key_summary(raw.disease, raw.facilities)


def top_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most frequent orphan diagnostic keys (ties by key)."""
    raw = _raw(spark, root)
    return checks.top_orphan_keys(raw.disease, raw.facilities)


def build_all_models(spark: SparkSession, root: str) -> DataFrame:
    """Publish the raw tables and the eight models under the shared folder; one row per model."""
    return build.build_all_models(spark, _raw(spark, root), job_root(spark, "published"))


# Further analyses ---------------------------------------------------------

def district_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per district: first and last reported calendar year, years reported and years missing in between."""
    return districts.district_reporting_gaps(stage_disease(spark, root))


def facility_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per facility row: urban share of PHCs, CHCs per PHC and sub-centres per PHC (NULL without PHCs)."""
    return panel.facility_mix(facilities_by_state_year(spark, root))


def facility_density_per_district(spark: SparkSession, root: str) -> DataFrame:
    """Facility totals of each state-year per reporting district, to compare states of different size."""
    return panel.facility_density_per_district(health_mart(spark, root))


def like_for_like_trends(spark: SparkSession, root: str) -> DataFrame:
    """Each state's incidence against the year before, over all districts and over those present in both years."""
    return districts.like_for_like_trends(stage_disease_clean_names(spark, root))


def district_spelling_pairs(spark: SparkSession, root: str) -> DataFrame:
    """District names of one state that differ by a single character and may mean one district."""
    return districts.district_spelling_pairs(stage_disease_clean_names(spark, root))


def mortality_malaria_alignment(spark: SparkSession, root: str) -> DataFrame:
    """District malaria incidence beside national malaria death rates and the rate of all other countries, by year."""
    raw = _raw(spark, root)
    values = districts.district_values(stage_disease_clean_names(spark, root))
    return mortality.malaria_alignment(values, raw.national_mortality, raw.mortality)


def quarantine_disease_rows(spark: SparkSession, root: str) -> DataFrame:
    """Publish accepted and quarantined raw district rows as tables; returns the latter with their reasons."""
    return quarantine.quarantine_disease_rows(spark, _raw(spark, root).disease, job_root(spark, "quarantine"))


def district_incidence_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each district's incidence next year as its past suggests, with a backtest on the last reported year."""
    return forecast.district_incidence_forecast(stage_disease_clean_names(spark, root))


def district_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Years in which a district's incidence moved to a lasting new level."""
    return change_points.district_change_points(stage_disease_clean_names(spark, root))


def facility_as_of_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Every district-year beside the latest facility counts that were known by then."""
    return capacity.facility_as_of_alignment(
        stage_disease_clean_names(spark, root), staging.stage_facilities(_raw(spark, root).facilities, staging.CLEAN))


def avoidable_deaths_by_cause(spark: SparkSession, root: str) -> DataFrame:
    """Causes for which the national death rate exceeds the typical country's, and the deaths that this means."""
    return mortality.avoidable_deaths_by_cause(_raw(spark, root).national_mortality, _raw(spark, root).mortality)


def capacity_effect_on_incidence(spark: SparkSession, root: str) -> DataFrame:
    """By how much district incidence changes as the state's facility capacity grows."""
    return capacity.capacity_effect_on_incidence(
        stage_disease_clean_names(spark, root), staging.stage_facilities(_raw(spark, root).facilities, staging.CLEAN))


def missing_incidence_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Incidence of every district and year, estimated from other districts and years, beside what was reported."""
    return missing.missing_incidence_estimates(stage_disease_clean_names(spark, root))


def state_rank_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Each state's yearly incidence rank, with the range it would fall in had other districts been drawn."""
    return confidence.state_rank_confidence(stage_disease_clean_names(spark, root))
