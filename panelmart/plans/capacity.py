"""District incidence beside the facilities of its state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.operators.joins import latest_known
from panelmart.operators.regression import two_way_effect
from panelmart.plans import gold, silver
from panelmart.plans.districts import district_values, district_years


def facility_as_of_alignment(stg_disease: DataFrame, stg_facilities: DataFrame) -> DataFrame:
    """Every district-year with its state's latest facility counts that are not from a later year.

    ``state, district, year, api, facility_year, years_old, total_phc,
    total_subcenters, total_chc, api_per_phc``. Facility rows without any count
    say nothing; of several rows for a state and year the largest totals stand.
    Expects staging with clean names on both sides.

    The latest year is looked up once for each state and year, and districts
    then join on both, so a state with most of the rows is never sorted.
    """
    districts = district_years(stg_disease).withColumnsRenamed({"state_clean": "state", "district_clean": "district"})
    totals = ("total_phc", "total_subcenters", "total_chc")
    counted = stg_facilities.where(F.coalesce(*silver.COUNT_COLUMNS).isNotNull())
    facilities = (
        silver.facilities_by_state_year(counted).withColumn("year", F.col("year").try_cast("int"))
        .where(F.col("year").isNotNull()).groupBy("state", "year").agg(*[F.max(t).alias(t) for t in totals])
    )
    known = latest_known(districts.select("state", "year").distinct(), facilities, "state", "year", "facility_year")
    phc = F.col("total_phc")
    return districts.join(known, ["state", "year"], "left").select(
        "state", "district", "year", "api", "facility_year", (F.col("year") - F.col("facility_year")).alias("years_old"), *totals,
        F.when(phc > 0, F.col("api") / phc).alias("api_per_phc"))


def capacity_effect_on_incidence(stg_disease: DataFrame, stg_facilities: DataFrame) -> DataFrame:
    """By how much incidence changes as facility capacity grows by one: ``observations, districts, states, effect, std_error``.

    Each district is compared with itself in other years and each year with the
    nation, so neither lasting differences between districts nor a nationwide
    change pass for an effect. Capacity is the infrastructure score of the
    rankings; of several facility rows for a state and year the largest stands.
    Expects staging with clean names on both sides.
    """
    capacity = (
        silver.facilities_by_state_year(stg_facilities).where(F.col("total_phc") > 0)
        .groupBy(F.col("state").alias("state_clean"), F.col("year").try_cast("int").alias("year"))
        .agg(F.max(gold.infrastructure_score()).alias("capacity"))
    )
    panel = district_values(stg_disease).join(capacity, ["state_clean", "year"])
    return two_way_effect(panel, "state_clean", "district_clean", "year", "capacity", "api").withColumnsRenamed(
        {"units": "districts", "clusters": "states"})
