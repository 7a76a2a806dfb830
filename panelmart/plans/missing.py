"""Estimates for the district-years without a usable incidence.

Districts differ mostly in level, and years in a factor that all districts
share. A district's level is what it reported in its other years, relative to
what the nation reported then; its estimate for a year is that level times the
nation's mean of the year.

No estimate knows the value that it stands for, so that it can be judged by
it: means of others leave the district out. Sums are decimals, from which a
value can be taken away again without a trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.plans.districts import MOST_INCIDENCE, district_values
from panelmart.sources.storage import stored

EXACT = "decimal(20,15)"
#: What is added up over a district's years: its own values, and what the nation reported then.
SUMS = {"api": "reported", "usual": "expected"}


def mean_without(total: str, count: str, own: Column) -> Column:
    """Mean of a group from its exact sum and count, with the value ``own`` left out if there is one; null if none is left."""
    others = F.col(count) - F.when(own.isNotNull(), 1).otherwise(0)
    rest = F.col(total) - F.coalesce(own.cast(EXACT), F.lit(0).cast(EXACT))
    return F.when(others > 0, rest.cast("double") / others)


def missing_incidence_estimates(stg: DataFrame) -> DataFrame:
    """``state, district, year, observed, estimate`` for every district and every year that its state has values for.

    ``observed`` is null where the district has no usable value. ``estimate``,
    from 0 to 1000, uses nothing that the district reported in that year. A
    district without other years is put at the mean of its state's others, or
    else of the nation's, and at 0 where nothing else is known at all.
    Expects staging with clean names.
    """
    values = stored(district_values(stg).withColumnsRenamed({"state_clean": "state", "district_clean": "district"}), "district-values")
    totals = F.sum(F.col("api").cast(EXACT)), F.count("api")
    nation = values.groupBy("year").agg(*[c.alias(f"nation_{name}") for c, name in zip(totals, ("total", "count"))])
    states = values.groupBy("state", "year").agg(*[c.alias(f"state_{name}") for c, name in zip(totals, ("total", "count"))])

    valued = values.join(nation, "year").withColumn("usual", mean_without("nation_total", "nation_count", F.col("api")))
    counts = F.col("usual").isNotNull()
    series = valued.groupBy("state", "district").agg(
        F.collect_list(F.struct("year", "api", "usual")).alias("series"),
        *[F.coalesce(F.sum(F.when(counts, F.col(c).cast(EXACT))), F.lit(0)).alias(name) for c, name in SUMS.items()],
    ).select("*", F.col("series.year").alias("known"), *[F.col(name).cast("double").alias(f"all_{name}") for name in SUMS.values()])
    # Both tables have one row per year or state-year, so a state's years fit in one row.
    years = states.join(nation, "year").groupBy("state").agg(F.collect_list(F.struct(
        "year", "state_total", "state_count", (F.col("nation_total").cast("double") / F.col("nation_count")).alias("nation_mean"),
    )).alias("years"))
    # Most rows are years without a value, which take the district's sums as they are.
    grid = series.join(years, "state").select("*", F.inline("years")).withColumn(
        "own", F.get("series", F.array_position("known", F.col("year")).cast("int") - 1))

    def others(c: str, name: str) -> Column:
        own = F.when(F.col("own.usual").isNotNull(), F.col(f"own.{c}").cast(EXACT))
        return F.when(own.isNull(), F.col(f"all_{name}")).otherwise((F.col(name) - own).cast("double"))

    level = F.when(F.col("expected") > 0, F.col("reported") / F.col("expected"))
    estimate = F.coalesce(level * F.col("nation"), mean_without("state_total", "state_count", F.col("observed")), "nation", F.lit(0.0))
    return grid.select(
        "state", "district", "year", F.col("own.api").alias("observed"), *[others(c, name).alias(name) for c, name in SUMS.items()],
        F.when(F.col("own").isNull(), F.col("nation_mean")).otherwise(F.col("own.usual")).alias("nation"), "state_total", "state_count",
    ).select("state", "district", "year", "observed", F.least(estimate, F.lit(float(MOST_INCIDENCE))).alias("estimate"))
