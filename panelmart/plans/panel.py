"""Analyses of the state-year panel: national summaries, state profiles, transitions, runs and trends.

Everything here starts from the mart or the gold models, whose size is
bounded by states x years, so grouping and windows work on small inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.operators.regression import linear_fit
from panelmart.operators.sequences import longest_runs
from panelmart.operators.windows import rank_desc
from panelmart.plans.gold import ADEQUACY_LABELS, TIER_LABELS, risk_tier
from panelmart.plans.reports import AT_RISK_TIERS


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def national_year_summary(mart: DataFrame) -> DataFrame:
    """Per year: states, complete rows, ranked rows, mean state api over ranked rows and rows per tier.

    Ranked rows are the rows the rankings keep, so one aggregation over the
    mart gives every column without building the rankings or joining.
    """
    api = F.col("avg_annual_parasite_incidence")
    ranked = (F.col("join_quality") == "complete") & api.isNotNull() & (F.col("total_phc") > 0)
    tier = risk_tier(api, F.col("total_phc"))
    return (
        mart.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count_distinct("state").alias("states"),
            _count_if(F.col("join_quality") == "complete").alias("complete_rows"),
            _count_if(ranked).alias("ranked_rows"),
            F.avg(F.when(ranked, api)).alias("mean_api"),
            *[_count_if(ranked & (tier == t)).alias(t.lower()) for t in TIER_LABELS],
        )
    )


def state_multi_year_profile(trends: DataFrame) -> DataFrame:
    """Per state over its complete years: years, mean/min/max api, first/last year, improving/worsening rows."""
    td = F.col("trend_direction")
    return trends.groupBy("state").agg(
        F.count_distinct("year").alias("years"),
        F.avg("api").alias("mean_api"),
        F.min("api").alias("min_api"),
        F.max("api").alias("max_api"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        _count_if(td == "IMPROVING").alias("improving_years"),
        _count_if(td == "WORSENING").alias("worsening_years"),
    )


def facility_capacity_trends(facilities: DataFrame) -> DataFrame:
    """Per state-year: the largest totals among its rows and their change from the previous reported year."""
    per_year = facilities.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("total_phc").alias("total_phc"),
        F.max("total_subcenters").alias("total_subcenters"),
        F.max("total_chc").alias("total_chc"),
    )
    w = Window.partitionBy("state").orderBy("year")
    return per_year.select(
        "state", "year", "rows", "total_phc", "total_subcenters", "total_chc",
        *[(F.col(c) - F.lag(c).over(w)).alias(name) for c, name in
          (("total_phc", "phc_change"), ("total_subcenters", "subcenter_change"), ("total_chc", "chc_change"))],
    )


def join_quality_by_state(mart: DataFrame) -> DataFrame:
    """Per state: mart rows with both sources, only facilities, only disease data, and the complete share."""
    jq = F.col("join_quality")
    return mart.groupBy("state").agg(
        _count_if(jq == "complete").alias("complete_rows"),
        _count_if(jq == "no_phc_data").alias("no_phc_data_rows"),
        _count_if(jq == "no_disease_data").alias("no_disease_data_rows"),
        (_count_if(jq == "complete") / F.count(F.lit(1))).alias("complete_share"),
    )


def resource_gap_summary(trends: DataFrame) -> DataFrame:
    """Per state: years per resource-adequacy label and the latest under-resourced year."""
    ra = F.col("resource_adequacy")
    return trends.groupBy("state").agg(
        *[_count_if(ra == label).alias(label.lower()) for label in ADEQUACY_LABELS],
        F.max(F.when(ra == "UNDER_RESOURCED", F.col("year"))).alias("last_under_resourced_year"),
    )


def burden_score_rank(rankings: DataFrame) -> DataFrame:
    """Rank ranked state-years within each year by burden score (NaN largest; gaps after ties)."""
    return rankings.select(
        "state", "year", "burden_score", rank_desc(["year"], "burden_score").alias("burden_score_rank"),
        "burden_rank_in_year",
    )


def api_per_phc_rank(rankings: DataFrame) -> DataFrame:
    """Rank ranked state-years within each year by api per PHC (NaN first, NULL last; gaps after ties)."""
    return rankings.select(
        "state", "year", "api_per_phc", "total_phc", rank_desc(["year"], "api_per_phc").alias("api_per_phc_rank")
    )


def tier_transitions(rankings: DataFrame) -> DataFrame:
    """Counts of tier pairs between each state's ranked year and its next ranked year.

    Each state-year's tiers are gathered into a set (at most the four tier
    labels, so bounded), the next year's set comes from ``lead`` over the
    state's years, and every tier of a year is paired with every tier of the
    next year. One pass over the rankings, no self-join.
    """
    per_year = rankings.groupBy("state", "year").agg(F.collect_set("risk_tier").alias("tiers"))
    nxt = F.lead("tiers").over(Window.partitionBy("state").orderBy("year"))
    pairs = per_year.select(F.col("tiers").alias("from_tiers"), nxt.alias("to_tiers")).where(
        F.col("to_tiers").isNotNull()
    )
    return (
        pairs.select(F.explode("from_tiers").alias("from_tier"), "to_tiers")
        .select("from_tier", F.explode("to_tiers").alias("to_tier"))
        .groupBy("from_tier", "to_tier")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def persistent_risk_states(rankings: DataFrame) -> DataFrame:
    """Per state, the longest run of consecutive calendar years in the CRITICAL or HIGH tiers."""
    at_risk = rankings.where(F.col("risk_tier").isin(*AT_RISK_TIERS) & (F.col("year") != "")).select(
        "state", F.col("year").try_cast("int").alias("y")
    ).where(F.col("y").isNotNull())
    return longest_runs(at_risk, ["state"], "y")


def api_trend_forecast(trends: DataFrame) -> DataFrame:
    """Per state with two or more distinct years: least-squares api trend over years and next year's projection."""
    points = trends.select("state", F.col("year").try_cast("int").alias("x"), F.col("api").alias("y")).where(
        F.col("x").isNotNull()
    )
    fit = linear_fit(points, ["state"], "x", "y").where(F.col("distinct_x") >= 2)
    forecast_year = (F.col("max_x") + 1).cast("int")
    return fit.select(
        "state", "points", "slope", "intercept", forecast_year.alias("forecast_year"),
        (F.col("intercept") + F.col("slope") * forecast_year).alias("forecast"), "r2",
    )


# ---------------------------------------------------------------------------


def facility_mix(facilities: DataFrame) -> DataFrame:
    """Per facility row: urban share of PHCs, CHCs per PHC and sub-centres per PHC (NULL without PHCs).

    Describes how a state's capacity is structured, beside the raw totals
    the mart carries.
    """
    phc = F.col("total_phc")
    return facilities.select(
        "state", "year", "total_phc", "total_chc", "total_subcenters",
        F.when(phc > 0, F.col("phc_urban") / phc).alias("urban_phc_share"),
        F.when(phc > 0, F.col("total_chc") / phc).alias("chc_per_phc"),
        F.when(phc > 0, F.col("total_subcenters") / phc).alias("subcenters_per_phc"),
    )


def facility_density_per_district(mart: DataFrame) -> DataFrame:
    """Sub-centres, PHCs and CHCs per reporting district; NULL where either side of a state-year is unknown."""
    districts = F.when(F.col("district_count") != 0, F.col("district_count"))
    totals = {"total_subcenters": "subcenters", "total_phc": "phc", "total_chc": "chc"}
    return mart.select(
        "state", "year", "district_count", *totals, "join_quality",
        *[(F.col(total) / districts).alias(f"{kind}_per_district") for total, kind in totals.items()],
    )
