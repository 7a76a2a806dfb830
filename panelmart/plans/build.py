"""Build and publish all eight models in dependency order.

Each model is written once and read back before its dependants are built,
so the expensive staging of district rows runs a single time and every
later model starts from compact Parquet files instead of a long lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.plans import checks, gold, silver, staging
from panelmart.sources.raw import RawTables, register_raw_tables
from panelmart.sources.storage import publish


def build_models(raw: RawTables, put: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Build the eight models in dependency order; ``put`` writes each under its name and returns it as written."""
    built: dict[str, DataFrame] = {}

    def model(name: str, df: DataFrame) -> DataFrame:
        built[name] = put(name, df)
        return built[name]

    stg_d = model(checks.STG_DISEASE, staging.stage_disease(raw.disease))
    stg_f = model(checks.STG_FACILITIES, staging.stage_facilities(raw.facilities))
    model(checks.STG_MORTALITY, staging.stage_mortality(raw.mortality))
    mart_d = model(checks.MART_DISEASE, silver.disease_by_state_year(stg_d))
    mart_f = model(checks.MART_FACILITIES, silver.facilities_by_state_year(stg_f))
    mart = model(checks.MART, silver.health_mart(mart_d, mart_f))
    model(checks.RANKINGS, gold.state_health_rankings(mart))
    model(checks.TRENDS, gold.yoy_trends(mart))
    return built


def publish_models(spark: SparkSession, raw: RawTables, target_root: str) -> dict[str, DataFrame]:
    """Enter the raw tables in the catalog by name, then build the eight models and publish each as a named table.

    Returns the published tables (read back from their files). Checks and
    reports over several models should run on these, so the district rows
    are staged once instead of once per consuming branch.
    """
    register_raw_tables(raw)
    return build_models(raw, lambda name, df: publish(spark, df, target_root, name))


def build_all_models(spark: SparkSession, raw: RawTables, target_root: str) -> DataFrame:
    """Publish everything (see ``publish_models``); one row per model with its row count."""
    built = publish_models(spark, raw, target_root)
    counts = None
    for name in checks.MODEL_NAMES:
        part = built[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts
