"""Data-quality checks over the built models and key diagnostics between the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.functions import composite_key, diagnostic_key, extract_year
from panelmart.operators.joins import orphan_rows
from panelmart.operators.quality import ACCEPTED_VALUES, NOT_NULL, UNIQUE, Check, evaluate_checks, values_outside
from panelmart.plans.gold import ADEQUACY_LABELS, JOIN_QUALITY_LABELS, TIER_LABELS, TREND_LABELS

# Published model names.
STG_DISEASE = "stg_ndap_disease"
STG_FACILITIES = "stg_ndap_phc"
STG_MORTALITY = "stg_who_ghe"
MART_DISEASE = "mart_disease_by_state_year"
MART_FACILITIES = "mart_phc_by_state_year"
MART = "mart_india_health"
RANKINGS = "gold_state_health_rankings"
TRENDS = "gold_yoy_trends"
MODEL_NAMES = (STG_DISEASE, STG_FACILITIES, STG_MORTALITY, MART_DISEASE, MART_FACILITIES, MART, RANKINGS, TRENDS)


def _nn(model: str, *cols: str) -> list[Check]:
    return [Check(model, c, NOT_NULL) for c in cols]


# The 31 declared column checks, in declaration order.
DECLARED_CHECKS: tuple[Check, ...] = tuple(
    _nn(STG_DISEASE, "facility_id", "state_clean", "year")
    + _nn(STG_FACILITIES, "facility_id", "state_clean", "year")
    + _nn(STG_MORTALITY, "country_iso", "year", "indicator_name")
    + _nn(MART_DISEASE, "state", "year", "state_year_key") + [Check(MART_DISEASE, "state_year_key", UNIQUE)]
    + _nn(MART_FACILITIES, "state", "year", "state_year_key") + [Check(MART_FACILITIES, "state_year_key", UNIQUE)]
    + _nn(MART, "state", "year") + [Check(MART, "join_quality", ACCEPTED_VALUES, JOIN_QUALITY_LABELS)]
    + _nn(RANKINGS, "state", "year", "risk_tier", "burden_rank_in_year")
    + [Check(RANKINGS, "risk_tier", ACCEPTED_VALUES, TIER_LABELS)]
    + _nn(TRENDS, "state", "year", "trend_direction", "resource_adequacy")
    + [Check(TRENDS, "trend_direction", ACCEPTED_VALUES, TREND_LABELS),
       Check(TRENDS, "resource_adequacy", ACCEPTED_VALUES, ADEQUACY_LABELS)]
)


def data_quality_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate the 31 declared checks; one row per check with its failures and pass flag."""
    return evaluate_checks(models, DECLARED_CHECKS)


def unique_key_violations(models: Mapping[str, DataFrame]) -> DataFrame:
    """State-year keys occurring more than once in either silver state-year mart."""
    out = None
    for model in (MART_DISEASE, MART_FACILITIES):
        part = (
            models[model].where(F.col("state_year_key").isNotNull())
            .groupBy("state_year_key").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"), "state_year_key", "occurrences")
        )
        out = part if out is None else out.unionByName(part)
    return out


def accepted_value_violations(models: Mapping[str, DataFrame]) -> DataFrame:
    """Label values outside their allowed sets in the mart and gold models."""
    out = None
    for c in DECLARED_CHECKS:
        if c.kind != ACCEPTED_VALUES:
            continue
        part = values_outside(models[c.model], c.column, c.values).select(
            F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"), "value", "occurrences"
        )
        out = part if out is None else out.unionByName(part)
    return out


# Orphan diagnostics ---------------------------------------------------------

def orphan_disease_rows(stg_disease: DataFrame, stg_facilities: DataFrame) -> DataFrame:
    """Staged district rows whose state-year has no staged facility row."""
    child = stg_disease.select(
        "state_clean", "district_clean", "year",
        composite_key("state_clean", "year").alias("state_year_key"), "api",
    )
    return orphan_rows(child, stg_facilities, "state_year_key", "facility_id")


def orphan_summary(orphans: DataFrame, key: str) -> DataFrame:
    """One row: distinct orphan keys and orphan rows (0 and 0 when there are none)."""
    return orphans.agg(
        F.count_distinct(key).alias("missing_distinct_child_keys"),
        F.count(F.lit(1)).alias("missing_rows"),
    )


def orphan_summary_same_grain(stg_disease: DataFrame, stg_facilities: DataFrame) -> DataFrame:
    return orphan_summary(orphan_disease_rows(stg_disease, stg_facilities), "state_year_key")


def facility_years_without_disease(stg_disease: DataFrame, stg_facilities: DataFrame) -> DataFrame:
    """Staged facility state-years with no staged district rows for the same state and year."""
    parents = stg_disease.select(composite_key("state_clean", "year").alias("k"))
    orphans = orphan_rows(stg_facilities, parents, "facility_id", "k")
    return orphans.groupBy("facility_id").agg(
        F.first("state_clean").alias("state_clean"),
        F.first("year").alias("year"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def diagnostic_orphans(disease: DataFrame, facilities: DataFrame) -> DataFrame:
    """Raw disease rows whose diagnostic key (state + district) matches no facility key (state + year)."""
    child = disease.select(diagnostic_key("State", "District").alias("facility_id"))
    parents = facilities.select(diagnostic_key("State", extract_year("Year")).alias("k"))
    return orphan_rows(child, parents, "facility_id", "k")


def orphan_key_summary(disease: DataFrame, facilities: DataFrame) -> DataFrame:
    return orphan_summary(diagnostic_orphans(disease, facilities), "facility_id")


def top_orphan_keys(disease: DataFrame, facilities: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent orphan diagnostic keys (ties by key)."""
    counts = diagnostic_orphans(disease, facilities).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counts.orderBy(F.col("occurrences").desc(), "facility_id").limit(k)
