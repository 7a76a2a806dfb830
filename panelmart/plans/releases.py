"""Publishing a data release as a whole, and comparing it with the one before.

A release is built in a folder of its own: models, checks and reports. Only
when everything is written does one further row in the list of releases make
it the current one, so readers see the earlier release until then, and a build
that fails changes nothing for them. Other sessions open the current release by
its folder; where the catalog is persistent, they find its tables by name too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from panelmart.plans import checks, reports
from panelmart.plans.build import build_models
from panelmart.sources.raw import RawTables, register_raw_tables
from panelmart.sources.storage import read_if_present, register

RELEASES = StructType([StructField("release", IntegerType())])

REPORTS = {
    "top_at_risk_states": (reports.top_at_risk_states, checks.RANKINGS),
    "top_worsening_states": (reports.top_worsening_states, checks.TRENDS),
    "top_improving_states": (reports.top_improving_states, checks.TRENDS),
    "mart_coverage_stats": (reports.mart_coverage_stats, checks.MART),
    "risk_tier_distribution": (reports.risk_tier_distribution, checks.RANKINGS),
}


def current_release(spark: SparkSession, root: str) -> int:
    """The number of the release that is published under ``root``; 0 if there is none."""
    return read_if_present(spark, f"{root}/releases", RELEASES).agg(F.max("release")).first()[0] or 0


def open_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current release's models by name, entered in this session's catalog."""
    folder = f"{root}/release-{current_release(spark, root)}"
    return {name: register(spark, name, f"{folder}/{name}") for name in checks.MODEL_NAMES}


def build_release(spark: SparkSession, raw: RawTables, folder: str) -> dict[str, DataFrame]:
    """Write the eight models, ``data_quality_report`` and the five reports to ``folder``; returns the models."""

    def write(name: str, df: DataFrame) -> DataFrame:
        # Earlier releases keep their folders, so files should be small.
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    models = build_models(raw, write)
    write("data_quality_report", checks.data_quality_report(models))
    for name, (report, model) in REPORTS.items():
        write(name, report(models[model]))
    return models


def refresh_release(spark: SparkSession, raw: RawTables, root: str) -> DataFrame:
    """Build a release from ``raw``, let it replace the current one, and return what it changed in the rankings.

    See ``ranking_changes``; without an earlier release every state-year is new.
    Earlier releases keep their folders. A build that failed leaves its folder
    to the next one. One job at a time may publish under a root.
    """
    before = current_release(spark, root)
    models = build_release(spark, raw, f"{root}/release-{before + 1}")
    earlier = models[checks.RANKINGS].limit(0)
    if before:
        earlier = spark.read.schema(earlier.schema).parquet(f"{root}/release-{before}/{checks.RANKINGS}")
    spark.createDataFrame([(before + 1,)], RELEASES).coalesce(1).write.mode("append").parquet(f"{root}/releases")
    open_release(spark, root)
    register_raw_tables(raw)
    return ranking_changes(earlier, models[checks.RANKINGS])


def ranking_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each ranked state-year of two releases side by side: incidence, tier and rank, and whether they changed.

    ``status`` is ``new``, ``withdrawn``, ``changed`` or ``unchanged``. A
    state-year that is repeated in a release stands by its row with the most
    primary health centres.
    """
    measures = {"api": "avg_annual_parasite_incidence", "tier": "risk_tier", "rank": "burden_rank_in_year"}

    def side(rankings: DataFrame, is_after: bool) -> DataFrame:
        row = F.struct("total_phc", *[F.col(column).alias(name) for name, column in measures.items()])
        nothing = F.lit(None)
        return rankings.select("state", "year", *[(row if is_after == of else nothing).alias(name)
                                                  for name, of in (("before", False), ("after", True))])

    both = side(before, False).unionByName(side(after, True)).groupBy("state", "year").agg(
        F.max("before").alias("before"), F.max("after").alias("after"))

    def same(name: str) -> Column:
        return F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}"))

    status = (F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "withdrawn")
              .when(same("api") & same("tier") & same("rank"), "unchanged").otherwise("changed"))
    return both.select("state", "year", status.alias("status"), *[
        F.col(f"{when}.{name}").cast("long" if name == "rank" else both.schema[when].dataType[name].dataType).alias(f"{name}_{when}")
        for name in measures for when in ("before", "after")])
