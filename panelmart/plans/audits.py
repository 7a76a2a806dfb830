"""Audits of the raw releases: how names, labels and values are read, and where they are dirty.

All audits aggregate first (per raw value, per group of copies) so that hot
values - one spelling holding a large share of the rows, or many identical
copies - are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.functions import (
    OFFICIAL_STATE_NAMES,
    canonical_name,
    clean_name,
    extract_year,
    is_decimal_text,
    matches_any_rule,
    normalize_name,
    whole_count,
)
from panelmart.plans.staging import FACILITY_COUNTS, stage_disease
from panelmart.sources.raw import DISEASE, FACILITIES, MORTALITY

DISEASE_MEASURE_COLUMNS = (
    "falciparum_share_pct", "annual_parasite_incidence", "annual_blood_exam_rate",
    "slide_positivity_rate", "annual_falciparum_incidence",
)


def value_counts_both(disease: DataFrame, facilities: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct non-NULL values of a column over both tables with row counts per table (0 when absent)."""
    d = disease.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("disease_rows"))
    f = facilities.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("facility_rows"))
    return d.join(f, column, "full").select(
        F.col(column).alias(alias),
        F.coalesce("disease_rows", F.lit(0)).alias("disease_rows"),
        F.coalesce("facility_rows", F.lit(0)).alias("facility_rows"),
    )


def canonical_state_names(disease: DataFrame, facilities: DataFrame) -> DataFrame:
    """Every raw state spelling with its normalised and canonical form and its rows per table."""
    spellings = value_counts_both(disease, facilities, "State", "raw_state")
    normalized = spellings.select("raw_state", normalize_name("raw_state").alias("normalized"),
                                  "disease_rows", "facility_rows")
    return normalized.select("raw_state", "normalized", canonical_name("normalized").alias("canonical"),
                             "disease_rows", "facility_rows")


def unmapped_state_names(disease: DataFrame, facilities: DataFrame) -> DataFrame:
    """Normalised state names that no repair rule recognises, with their spellings and rows."""
    spellings = value_counts_both(disease, facilities, "State", "raw_state").select(
        normalize_name("raw_state").alias("normalized"), "disease_rows", "facility_rows"
    )
    return (
        spellings.where(~matches_any_rule("normalized"))
        .groupBy("normalized")
        .agg(
            F.count(F.lit(1)).alias("raw_spellings"),
            F.sum("disease_rows").cast("long").alias("disease_rows"),
            F.sum("facility_rows").cast("long").alias("facility_rows"),
        )
    )


def year_label_audit(disease: DataFrame, facilities: DataFrame) -> DataFrame:
    """Every raw period label with the year staging extracts from it and its rows per table."""
    labels = value_counts_both(disease, facilities, "Year", "raw_label")
    return labels.select("raw_label", extract_year("raw_label").alias("year"), "disease_rows", "facility_rows")


def unparsable_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~is_decimal_text(c))
        .groupBy(c.alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "occurrences")
    )


def unparsable_measure_values(disease: DataFrame, mortality: DataFrame) -> DataFrame:
    """Raw text measures that do not read as decimal numbers and therefore stage as NULL."""
    return unparsable_values(disease, DISEASE, "falciparum_share_pct").unionByName(
        unparsable_values(mortality, MORTALITY, "VAL_DTHS_RATE100K_NUMERIC")
    )


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Total, distinct and repeated rows of one table (NULL equals NULL, NaN equals NaN)."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return copies.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, 1).otherwise(0)), F.lit(0)).cast("long").alias("duplicate_groups"),
    ).select(
        F.lit(table_name).alias("table_name"), "total_rows", "distinct_rows", "duplicate_groups",
        (F.col("total_rows") - F.col("distinct_rows")).alias("surplus_rows"),
    )


def duplicate_raw_rows(disease: DataFrame, facilities: DataFrame, mortality: DataFrame) -> DataFrame:
    """Exact repeats in each raw table."""
    return (
        duplicate_summary(disease, DISEASE)
        .unionByName(duplicate_summary(facilities, FACILITIES))
        .unionByName(duplicate_summary(mortality, MORTALITY))
    )


def conflicting_restatements(disease: DataFrame) -> DataFrame:
    """Raw (State, District, Year) entries reported with two or more different measure combinations."""
    keys = ["State", "District", "Year"]
    versions = disease.groupBy(*keys, *DISEASE_MEASURE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(*keys)
        .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
        .select(F.col("State").alias("state"), F.col("District").alias("district"),
                F.col("Year").alias("year_label"), "rows", "versions")
    )


def fractional_facility_counts(facilities: DataFrame) -> DataFrame:
    """Raw facility counts that are not whole numbers, with the whole number staging makes of them."""
    long = facilities.unpivot(
        ["State", "Year"], [src for src, _ in FACILITY_COUNTS], "column_name", "raw_value"
    )
    v = F.col("raw_value")
    return long.where(v.isNotNull() & ~F.isnan(v) & (v != F.rint(v))).select(
        F.col("State").alias("state"), F.col("Year").alias("year_label"), "column_name", "raw_value",
        whole_count(v).alias("rounded"),
    )


def district_name_collisions(disease: DataFrame) -> DataFrame:
    """Staged (state, district) names that arise from two or more raw district spellings."""
    staged = stage_disease(disease, keep=("District",)).where(
        F.col("state_clean").isNotNull() & F.col("district_clean").isNotNull()
    )
    spellings = staged.groupBy("state_clean", "district_clean", "District").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy("state_clean", "district_clean")
        .agg(F.count(F.lit(1)).alias("raw_names"), F.sum("n").cast("long").alias("rows"))
        .where(F.col("raw_names") >= 2)
    )


def fuzzy_state_matching(disease: DataFrame, facilities: DataFrame) -> DataFrame:
    """Nearest official state name (edit distance, ties alphabetical) for every raw state spelling.

    Runs over the distinct spellings only; the official list is a fixed set of
    36 names evaluated as one ``least`` over (distance, name) pairs per row,
    so there is no join with the name list.
    """
    spellings = value_counts_both(disease, facilities, "State", "raw_state").select(
        "raw_state", clean_name("raw_state").alias("cleaned"),
        (F.col("disease_rows") + F.col("facility_rows")).alias("rows"),
    )
    best = F.least(*[
        F.struct(F.levenshtein("cleaned", F.lit(name)).alias("distance"), F.lit(name).alias("nearest"))
        for name in OFFICIAL_STATE_NAMES
    ])
    return spellings.select("raw_state", "cleaned", best.alias("best"), "rows").select(
        "raw_state", "cleaned", F.col("best.nearest").alias("nearest"),
        F.col("best.distance").cast("int").alias("distance"), "rows",
    )
