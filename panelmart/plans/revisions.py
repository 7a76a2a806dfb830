"""A history of death rates over successive deliveries.

Each delivery adds one folder with the rates that it changes or brings for the
first time, and nothing else is ever rewritten. Superseded rates thereby stay,
a delivery costs what it changes, and merging it again writes the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from panelmart.plans.mortality import rated_rows
from panelmart.sources.storage import read_if_present

CELL = ("country_iso", "year", "cause_code", "sex")

VERSIONS = StructType([
    StructField("country_iso", StringType()), StructField("year", LongType()), StructField("cause_code", LongType()),
    StructField("sex", StringType()), StructField("version", IntegerType()), StructField("rate", DoubleType()),
    StructField("delivery", IntegerType()),
])


def cell_rates(mortality: DataFrame) -> DataFrame:
    """One row per country, year, cause and sex with a readable rate: the largest of its rates."""
    return rated_rows(mortality).groupBy(*CELL).agg(F.max("rate").alias("rate"))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of all cells: the cell, ``version, delivery, rate, is_current``."""
    latest = F.max("version").over(Window.partitionBy(*CELL))
    return read_if_present(spark, f"{root}/versions", VERSIONS).select(
        *CELL, "version", "delivery", "rate", (F.col("version") == latest).alias("is_current"))


def merge_delivery(spark: SparkSession, rates: DataFrame, root: str, delivery: int) -> DataFrame:
    """Add the ``rates`` (one row per cell) of delivery number ``delivery`` to the history under ``root``, and return all of it.

    A rate that differs from the cell's current one opens a new version; an
    equal one changes nothing. Deliveries are numbered in the order in which
    they come. One that is merged again is compared with those before it, so the
    history stays as it is; so does a job that failed half-way and is repeated.
    """
    earlier = read_if_present(spark, f"{root}/versions", VERSIONS).where(F.col("delivery") < delivery)
    known = earlier.select(*CELL, "version", "rate", F.lit(None).cast("double").alias("delivered"))
    brought = rates.select(
        *CELL, F.lit(None).cast("int").alias("version"), F.lit(None).cast("double").alias("rate"), F.col("rate").alias("delivered"))
    cells = known.unionByName(brought).groupBy(*CELL).agg(
        F.max("version").alias("last"), F.max_by("rate", "version").alias("current"), F.max("delivered").alias("rate"))
    changed = cells.where(F.col("rate").isNotNull() & ~F.col("rate").eqNullSafe(F.col("current")))
    changed.select(*CELL, (F.coalesce("last", F.lit(0)) + 1).alias("version"), "rate").write.mode("overwrite").parquet(
        f"{root}/versions/delivery={delivery}")
    return read_history(spark, root)
