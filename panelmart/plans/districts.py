"""District-level analyses over staged disease rows."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.operators.topk import rank_rows_by_value, top_k_per_group
from panelmart.sources.storage import stored

# Parasite-incidence bands aligned with the risk-tier thresholds, first match:
# (band, upper bound inclusive or None).
API_BANDS: tuple[tuple[str, float | None], ...] = (
    ("zero", 0.0),
    ("to_0_1", 0.1),
    ("to_0_5", 0.5),
    ("to_1", 1.0),
    ("above_1", None),
)

APPROX_RSD = 0.01
QUANTILES = (0.5, 0.9, 0.99)


def _named_years(stg: DataFrame) -> DataFrame:
    """Rows with a state, district, non-empty year and a usable api (not NULL, not NaN)."""
    api = F.col("api")
    return stg.where(
        F.col("state_clean").isNotNull() & F.col("district_clean").isNotNull()
        & F.col("year").isNotNull() & (F.col("year") != "") & api.isNotNull() & ~F.isnan(api)
    )


def district_rank_in_state_year(stg: DataFrame) -> DataFrame:
    """Rank every district row by api within its state and year (NaN first, NULL last, gaps after ties)."""
    rows = stg.where(F.col("state_clean").isNotNull() & F.col("year").isNotNull()).select(
        "state_clean", "year", "district_clean", "api"
    )
    return rank_rows_by_value(rows, ["state_clean", "year"], "api", "district_rank").select(
        "state_clean", "year", "district_clean", "api", "district_rank"
    )


def top_burden_districts(stg: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the k districts with the highest api (largest per district-year; ties by name)."""
    per_district = _named_years(stg).groupBy("year", "state_clean", "district_clean").agg(F.max("api").alias("api"))
    top = top_k_per_group(
        per_district, ["year"], [F.col("api").desc(), F.col("state_clean"), F.col("district_clean")], k
    )
    return top.select("year", F.col("position").cast("int"), "state_clean", "district_clean", "api")


def district_yoy_change(stg: DataFrame) -> DataFrame:
    """Each district-year's mean api against the district's previous reported year."""
    per_year = _named_years(stg).groupBy("state_clean", "district_clean", "year").agg(F.avg("api").alias("api"))
    w = Window.partitionBy("state_clean", "district_clean").orderBy("year")
    prev = F.lag("api").over(w)
    return per_year.select("state_clean", "district_clean", "year", "api", prev.alias("api_prev")).withColumn(
        "api_change", F.col("api") - F.col("api_prev")
    )


def zero_incidence_districts(stg: DataFrame) -> DataFrame:
    """Districts whose every reported api is exactly 0 (NaN and negatives count as non-zero)."""
    api = F.col("api")
    reported = stg.where(
        F.col("state_clean").isNotNull() & F.col("district_clean").isNotNull() & api.isNotNull()
    )
    return (
        reported.groupBy("state_clean", "district_clean")
        .agg(
            F.sum(F.when((api != 0) | F.isnan(api), 1).otherwise(0)).alias("_nonzero"),
            F.count_distinct("year").alias("years_reported"),
        )
        .where(F.col("_nonzero") == 0)
        .select("state_clean", "district_clean", "years_reported")
    )


def reporting_completeness(stg: DataFrame) -> DataFrame:
    """Per state and year: rows, rows with an api value (NaN counts) and the missing share."""
    return (
        stg.where(F.col("state_clean").isNotNull() & F.col("year").isNotNull())
        .groupBy("state_clean", "year")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("api").alias("api_reported"))
        .withColumn("api_missing_share", F.lit(1.0) - F.col("api_reported") / F.col("rows"))
    )


def api_band(api) -> F.Column:
    expr = F.when(api < 0, "negative")
    for band, upper in API_BANDS:
        expr = expr.when(api <= upper, band) if upper is not None else expr.otherwise(band)
    return expr


def api_distribution_by_year(stg: DataFrame) -> DataFrame:
    """Rows per year in api bands aligned with the risk-tier thresholds."""
    api = F.col("api")
    return (
        stg.where(F.col("year").isNotNull() & api.isNotNull() & ~F.isnan(api))
        .groupBy("year", api_band(api).alias("band"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def districts_per_state(stg: DataFrame) -> DataFrame:
    """Per staged state: distinct districts, rows, distinct years and the first and last non-empty year."""
    year = F.col("year")
    named_year = F.when(year != "", year)
    return (
        stg.where(F.col("state_clean").isNotNull())
        .groupBy("state_clean")
        .agg(
            F.count_distinct("district_clean").alias("districts"),
            F.count(F.lit(1)).alias("rows"),
            F.size(F.collect_set("year")).cast("long").alias("years"),  # a state has few period labels
            F.min(named_year).alias("first_year"),
            F.max(named_year).alias("last_year"),
        )
    )


def approx_district_count(stg: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per state-year: exact rows and a HyperLogLog estimate of distinct districts."""
    return (
        stg.where(F.col("state_clean").isNotNull() & F.col("year").isNotNull())
        .groupBy(F.col("state_clean").alias("state"), "year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("district_clean", rsd).alias("district_count_estimate"),
        )
    )


def approx_distinct_districts_by_year(stg: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per year: exact rows and a HyperLogLog estimate of distinct (state, district) pairs."""
    return (
        stg.where(F.col("state_clean").isNotNull() & F.col("district_clean").isNotNull() & F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(F.struct("state_clean", "district_clean"), rsd).alias("districts_estimate"),
        )
    )


def approx_api_quantiles(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year: exact rows and approximate 50th, 90th and 99th percentiles of district api."""
    api = F.col("api")
    q = F.percentile_approx("api", list(QUANTILES), accuracy)
    return (
        stg.where(F.col("year").isNotNull() & api.isNotNull() & ~F.isnan(api))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("year", "rows", *[F.col("q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)])
    )


def district_reporting_gaps(stg: DataFrame) -> DataFrame:
    """Per district: first and last reported calendar year, years reported and years missing in between.

    Only rows with a four-digit year count; a district whose years are all
    present has ``missing_years`` 0. Useful to see which districts drop out
    of a release for some years before comparing trends.
    """
    y = F.col("year").try_cast("int")
    rows = stg.where(
        F.col("state_clean").isNotNull() & F.col("district_clean").isNotNull() & (F.col("year") != "")
    ).select("state_clean", "district_clean", y.alias("y")).where(F.col("y").isNotNull())
    return (
        rows.groupBy("state_clean", "district_clean")
        .agg(F.min("y").alias("first_year"), F.max("y").alias("last_year"),
             F.count_distinct("y").alias("years_reported"))
        .withColumn("missing_years", (F.col("last_year") - F.col("first_year") + 1 - F.col("years_reported")).cast("long"))
    )


#: No district has more cases than people, so incidence per thousand above this is an error (9999 stands for "unknown").
MOST_INCIDENCE = 1000


def _named(*keys: str) -> Column:
    """Aggregate column ``named``: above 0 where none of the group's keys is null or empty.

    A filter on the keys themselves would be pushed below staging and repeat the
    repair of every name; one on an aggregate stays above it.
    """
    return F.max(reduce(mul, [F.length(key) for key in keys])).alias("named")


def district_values(stg: DataFrame) -> DataFrame:
    """``state_clean, district_clean, year, api``: each district's mean possible incidence in a calendar year.

    Expects staging with clean names. Rows without a state, district or year do not count.
    """
    return (
        stg.where(F.col("state_clean").isNotNull() & F.col("api").between(0, MOST_INCIDENCE))
        .groupBy("state_clean", "district_clean", F.col("year").try_cast("int").alias("year"))
        .agg(F.avg("api").alias("api"), _named("state_clean", "district_clean", "year"))
        .where("named > 0").drop("named")
    )


def district_years(stg: DataFrame) -> DataFrame:
    """As ``district_values``, with ``api`` null for district-years that have rows but no possible value."""
    return (
        stg.where(F.col("state_clean").isNotNull())
        .groupBy("state_clean", "district_clean", F.col("year").try_cast("int").alias("year"))
        .agg(F.avg(F.when(F.col("api").between(0, MOST_INCIDENCE), F.col("api"))).alias("api"), _named("state_clean", "district_clean", "year"))
        .where("named > 0").drop("named")
    )


def like_for_like_trends(stg: DataFrame) -> DataFrame:
    """Each state's mean incidence against the year before, over all districts and over those present in both years.

    A district's value counts for its own year and as the previous value of the
    next one, so both years meet by grouping instead of joining.
    """
    values = district_values(stg)
    api, year = F.col("api"), F.col("year")
    sides = values.select("state_clean", "district_clean", F.inline(F.array(
        F.struct(year.alias("year"), api.alias("now"), F.lit(None).cast("double").alias("prev")),
        F.struct((year + 1).alias("year"), F.lit(None).cast("double").alias("now"), api.alias("prev")))))
    pairs = sides.groupBy("state_clean", "district_clean", "year").agg(F.max("now").alias("now"), F.max("prev").alias("prev"))
    now, prev = F.col("now"), F.col("prev")
    both = now.isNotNull() & prev.isNotNull()
    return (
        pairs.groupBy(F.col("state_clean").alias("state"), "year").agg(
            F.count_if(both).alias("matched"), F.count_if(prev.isNull()).alias("entered"), F.count_if(now.isNull()).alias("dropped"),
            F.avg(prev).alias("all_prev"), F.avg(now).alias("all_now"),
            F.avg(F.when(both, prev)).alias("matched_prev"), F.avg(F.when(both, now)).alias("matched_now"))
        .where(F.col("all_prev").isNotNull() & F.col("all_now").isNotNull())
        .withColumn("matched_change", F.col("matched_now") - F.col("matched_prev"))
    )


def district_spelling_pairs(stg: DataFrame) -> DataFrame:
    """District names of one state that differ by a single character, with their rows and the years both have.

    Two such names become equal when each loses at most one character. Names
    therefore meet on a hash of what is left of them, and only few names can
    share that. Each name is there once for each of its characters, so the stored
    names say little about how much is joined, and neither side is ever sent to
    all tasks. Expects staging with clean names.
    """
    names = stored(
        stg.where(F.col("state_clean").isNotNull())
        .groupBy(F.col("state_clean").alias("state"), F.col("district_clean").alias("name"))
        .agg(F.count(F.lit(1)).alias("rows"), F.collect_set(F.nullif("year", F.lit("")).cast("short")).alias("years"),
             _named("state_clean", "district_clean"))
        .where("named > 0").drop("named"),
        "district-names")
    shortened = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.length("name"))))
    rests = names.select("*", F.explode(F.transform(F.array_distinct(F.array_append(shortened, F.col("name"))), lambda rest: F.xxhash64(rest))).alias("rest"))
    a, b = (rests.select("state", "rest", *[F.col(c).alias(f"{c}_{side}") for c in ("name", "rows", "years")]) for side in "ab")
    return (
        a.join(b.hint("merge"), ["state", "rest"]).where((F.col("name_a") < F.col("name_b")) & (F.levenshtein("name_a", "name_b") == 1))
        .select("state", "name_a", "name_b", "rows_a", "rows_b",
                F.size(F.array_intersect("years_a", "years_b")).cast("long").alias("shared_years"))
        .distinct()
    )
