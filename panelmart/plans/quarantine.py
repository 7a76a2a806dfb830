"""Raw district rows that cannot be right, kept apart with the reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.functions import parse_decimal
from panelmart.functions.parsing import YEAR_PATTERN
from panelmart.sources.storage import publish

#: The largest possible value of each measure; none can be negative.
LIMITS = {
    "falciparum_share_pct": 100.0,
    "slide_positivity_rate": 100.0,
    "annual_parasite_incidence": 1000.0,
    "annual_falciparum_incidence": 1000.0,
    "annual_blood_exam_rate": None,
}


def _blank(name: str) -> Column:
    """No text but white space, no-break spaces included."""
    return F.col(name).isNull() | F.col(name).rlike(r"(?U)^\s*$")


def _impossible(name: str, most: float | None) -> Column:
    value = parse_decimal(name) if name == "falciparum_share_pct" else F.col(name)
    # NaN is above every number, infinity included.
    return F.coalesce((value < 0) | (value >= float("inf") if most is None else value > most), F.lit(False))


def with_reasons(disease: DataFrame) -> DataFrame:
    """``disease`` and ``reasons``: all faults of a row, joined by commas; empty for a row without any."""
    total, falciparum = F.col("annual_parasite_incidence"), F.col("annual_falciparum_incidence")
    out_of_range = F.lit(False)
    for name, most in LIMITS.items():
        out_of_range |= _impossible(name, most)
    faults = {
        "no_state": _blank("State"),
        "no_district": _blank("District"),
        "no_year": F.col("Year").isNull() | ~F.col("Year").rlike(YEAR_PATTERN),
        "out_of_range": out_of_range,
        "falciparum_above_total": (falciparum > total) & ~F.isnan(falciparum),
    }
    return disease.withColumn("reasons", F.concat_ws(",", *[F.when(fault, name) for name, fault in faults.items()]))


def quarantine_disease_rows(spark: SparkSession, disease: DataFrame, target: str) -> DataFrame:
    """Write accepted and quarantined rows as two tables under ``target`` and return the quarantined ones."""
    checked = with_reasons(disease)
    publish(spark, checked.where("reasons = ''").drop("reasons"), target, "accepted_disease_rows")
    return publish(spark, checked.where("reasons <> ''"), target, "quarantined_disease_rows")
