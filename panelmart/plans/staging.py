"""Staging models: raw release rows -> typed, named, keyed rows.

Every staging model keeps one output row per input row (repeats included):
they are pure projections, so they stream through the scan without a shuffle
and Catalyst prunes the raw columns they do not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.functions import (
    clean_name,
    composite_key,
    extract_year,
    lineage_id,
    normalize_name,
    parse_decimal,
    repaired_state,
    whole_count,
)

# Raw disease measure columns and the names staging gives them.
DISEASE_MEASURES: tuple[tuple[str, str], ...] = (
    ("falciparum_share_pct", "pf_cases_pct"),
    ("annual_parasite_incidence", "api"),
    ("annual_blood_exam_rate", "aber"),
    ("slide_positivity_rate", "spr"),
    ("annual_falciparum_incidence", "afi"),
)

# Raw facility count columns and the names staging gives them; the three
# wellness-centre columns are not staged.
FACILITY_COUNTS: tuple[tuple[str, str], ...] = (
    ("sub_centres_rural", "subcenters_rural"),
    ("sub_centres_urban", "subcenters_urban"),
    ("phc_rural", "phc_rural"),
    ("phc_urban", "phc_urban"),
    ("chc_rural", "chc_rural"),
    ("chc_urban", "chc_urban"),
)

DISEASE_SOURCE = "NDAP Disease"
FACILITY_SOURCE = "NDAP PHC"
MORTALITY_SOURCE = "WHO GHE"

PUBLISHED = "published"
CLEAN = "clean"


def _normalizer(cleaning: str):
    if cleaning == PUBLISHED:
        return normalize_name
    if cleaning == CLEAN:
        return clean_name
    raise ValueError(f"unknown name cleaning {cleaning!r}")


def _typed(df: DataFrame, raw: str) -> Column:
    dtype = dict(df.dtypes)[raw]
    return parse_decimal(F.col(raw), "string" if dtype == "string" else dtype)


def stage_disease(raw: DataFrame, cleaning: str = PUBLISHED, keep: tuple[str, ...] = ()) -> DataFrame:
    """District indicator rows with repaired state, normalised district, year, typed measures and key.

    ``keep`` names raw columns to carry along unchanged (for audits that pair
    staged values with their raw source).

    The normalised state is computed once in its own projection and the 32
    repair rules read that value (see ``repaired_state`` for why filters on
    the repaired name stay cheap).
    """
    norm = _normalizer(cleaning)
    named = raw.select(
        F.col("State").alias("_state_raw"),
        norm(F.col("State")).alias("_state_norm"),
        norm(F.col("District")).alias("district_clean"),
        extract_year(F.col("Year")).alias("year"),
        *[_typed(raw, src).alias(dst) for src, dst in DISEASE_MEASURES],
        *keep,
    )
    return (
        named.withColumn("state_clean", repaired_state("_state_raw", "_state_norm"))
        .select(
            "state_clean",
            "district_clean",
            composite_key("state_clean", "district_clean").alias("facility_id"),
            "year",
            *[dst for _, dst in DISEASE_MEASURES],
            F.lit(DISEASE_SOURCE).alias("raw_source"),
            *keep,
        )
    )


def stage_facilities(raw: DataFrame, cleaning: str = PUBLISHED) -> DataFrame:
    """Facility rows with repaired state, year, whole-number counts and a state-year key."""
    norm = _normalizer(cleaning)
    named = raw.select(
        F.col("State").alias("_state_raw"),
        norm(F.col("State")).alias("_state_norm"),
        F.col("Country").alias("country"),
        extract_year(F.col("Year")).alias("year"),
        *[whole_count(F.col(src)).alias(dst) for src, dst in FACILITY_COUNTS],
    )
    return (
        named.withColumn("state_clean", repaired_state("_state_raw", "_state_norm"))
        .select(
            "state_clean",
            "country",
            "year",
            composite_key("state_clean", "year").alias("facility_id"),
            *[dst for _, dst in FACILITY_COUNTS],
            F.lit(FACILITY_SOURCE).alias("raw_source"),
        )
    )


INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def strict_int(c: Column, what: str) -> Column:
    """Cast to int, failing the job on a value outside the 32-bit range (NULL stays NULL)."""
    return F.when(
        c.isNull() | c.between(INT32_MIN, INT32_MAX), c.cast("int")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{what} out of 32-bit range: "), c.cast("string"))).cast("int"))


def stage_mortality(raw: DataFrame) -> DataFrame:
    """Death-rate rows in long form: typed year and rate, unchanged labels, lineage id.

    Rows are kept when the raw rate text is non-NULL, so an unreadable rate
    survives with a NULL value. The NULL test runs on the raw column and is
    pushed into the Parquet scan.
    """
    year = strict_int(F.col("DIM_YEAR_CODE"), "DIM_YEAR_CODE")
    return raw.where(F.col("VAL_DTHS_RATE100K_NUMERIC").isNotNull()).select(
        F.col("DIM_COUNTRY_CODE").alias("country_iso"),
        year.alias("year"),
        F.col("DIM_GHECAUSE_TITLE").alias("indicator_name"),
        F.col("DIM_SEX_CODE").alias("sex"),
        _typed(raw, "VAL_DTHS_RATE100K_NUMERIC").alias("value"),
        F.lit(MORTALITY_SOURCE).alias("source"),
        lineage_id("DIM_GHECAUSE_TITLE", "DIM_COUNTRY_CODE", year).alias("raw_id"),
    )
