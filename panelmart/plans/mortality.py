"""Mortality analyses over the raw death-rate estimates.

The rate arrives as text and is read with the same decimal rule as staging;
sex codes are compared after trimming and upper-casing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.functions import is_decimal_text, parse_decimal
from panelmart.operators.topk import top_k_per_group

# Sex codes and the rate column each one feeds.
SEX_COLUMNS: tuple[tuple[str, str], ...] = (("BTSX", "both_sexes"), ("FMLE", "female"), ("MLE", "male"))

RATE_TEXT = "VAL_DTHS_RATE100K_NUMERIC"


def sex_code() -> Column:
    return F.upper(F.trim(F.col("DIM_SEX_CODE")))


def rate() -> Column:
    return parse_decimal(F.col(RATE_TEXT))


def rated_rows(mortality: DataFrame) -> DataFrame:
    """Rows with a year and a readable rate, with sex folded and the rate typed."""
    return mortality.select(
        F.col("DIM_COUNTRY_CODE").alias("country_iso"),
        F.col("DIM_YEAR_CODE").alias("year"),
        F.col("DIM_GHECAUSE_CODE").alias("cause_code"),
        sex_code().alias("sex"),
        rate().alias("rate"),
    ).where(F.col("year").isNotNull() & F.col("rate").isNotNull())


def mortality_rates_by_sex(mortality: DataFrame) -> DataFrame:
    """One row per country, year and cause with the mean both-sexes, female and male rates side by side."""
    rated = rated_rows(mortality).where(F.col("sex").isin(*[code for code, _ in SEX_COLUMNS]))
    return rated.groupBy("country_iso", "year", "cause_code").agg(
        *[F.avg(F.when(F.col("sex") == code, F.col("rate"))).alias(name) for code, name in SEX_COLUMNS]
    )


def top_causes_per_country_year(mortality: DataFrame, k: int = 5) -> DataFrame:
    """The k causes with the highest both-sexes rate per country and year (ties by cause code)."""
    cells = mortality_rates_by_sex(mortality).where(
        F.col("both_sexes").isNotNull() & ~F.isnan("both_sexes")
    )
    top = top_k_per_group(cells, ["country_iso", "year"], [F.col("both_sexes").desc(), F.col("cause_code")], k)
    return top.select("country_iso", "year", F.col("position").cast("int"), "cause_code",
                      F.col("both_sexes").alias("rate"))


def mortality_yoy_change(mortality: DataFrame) -> DataFrame:
    """Each (country, cause, sex) series' yearly mean rate against its previous reported year."""
    rated = rated_rows(mortality).where(~F.isnan("rate"))
    per_year = rated.groupBy("country_iso", "cause_code", "sex", "year").agg(F.avg("rate").alias("rate"))
    w = Window.partitionBy("country_iso", "cause_code", "sex").orderBy("year")
    prev = F.col("rate_prev")
    return (
        per_year.withColumn("rate_prev", F.lag("rate").over(w))
        .withColumn("change", F.col("rate") - prev)
        .withColumn("pct_change", F.when(prev > 0, F.col("change") / prev * 100))
        .select("country_iso", "cause_code", "sex", "year", "rate", "rate_prev", "change", "pct_change")
    )


def mortality_sex_gap(mortality: DataFrame) -> DataFrame:
    """Male minus female rate, and their ratio when the female rate is positive."""
    cells = mortality_rates_by_sex(mortality).where(F.col("male").isNotNull() & F.col("female").isNotNull())
    return cells.select(
        "country_iso", "year", "cause_code", "male", "female",
        (F.col("male") - F.col("female")).alias("gap"),
        F.when(F.col("female") > 0, F.col("male") / F.col("female")).alias("ratio"),
    )


def cause_title_variants(mortality: DataFrame) -> DataFrame:
    """Spellings per cause code, spellings after folding case and spaces, and the most common title."""
    title = F.col("DIM_GHECAUSE_TITLE")
    per_title = mortality.groupBy(F.col("DIM_GHECAUSE_CODE").alias("cause_code"), title.alias("title")).agg(
        F.count(F.lit(1)).alias("n")
    )
    t = F.col("title")
    return per_title.groupBy("cause_code").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(t).alias("titles"),
        F.count_distinct(F.lower(F.trim(t))).alias("folded_titles"),
        F.min_by(t, F.when(t.isNotNull(), F.struct((-F.col("n")).alias("neg_n"), t.alias("t")))).alias("main_title"),
    )


def raw_id_collisions(staged: DataFrame) -> DataFrame:
    """Staged mortality lineage ids shared by two or more rows, with the distinct sexes among them."""
    return (
        staged.groupBy("raw_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sex").alias("sexes"))
        .where(F.col("rows") >= 2)
    )


def cause_global_trend(mortality: DataFrame) -> DataFrame:
    """Population-weighted both-sexes death rate per cause and year across countries."""
    deaths, pop = F.col("VAL_DTHS_COUNT_NUMERIC"), F.col("ATTR_POPULATION_NUMERIC")
    rows = mortality.where(
        F.col("DIM_YEAR_CODE").isNotNull() & (sex_code() == "BTSX") & deaths.isNotNull() & pop.isNotNull()
    )
    return (
        rows.groupBy(F.col("DIM_GHECAUSE_CODE").alias("cause_code"), F.col("DIM_YEAR_CODE").alias("year"))
        .agg(
            F.count_distinct("DIM_COUNTRY_CODE").alias("countries"),
            F.sum(deaths).alias("deaths"),
            F.sum(pop).alias("population"),
        )
        .withColumn("rate", F.when(F.col("population") != 0, F.col("deaths") / F.col("population") * 100000))
    )


def mortality_country_coverage(mortality: DataFrame) -> DataFrame:
    """Per country: years, causes, rows, and rates that are missing or unreadable."""
    text = F.col(RATE_TEXT)
    return mortality.groupBy(F.col("DIM_COUNTRY_CODE").alias("country_iso")).agg(
        # Years and causes are few, so their sets stay small.
        F.size(F.collect_set("DIM_YEAR_CODE")).cast("long").alias("years"),
        F.size(F.collect_set("DIM_GHECAUSE_CODE")).cast("long").alias("causes"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(text.isNull(), 1).otherwise(0)).cast("long").alias("null_rates"),
        F.sum(F.when(text.isNotNull() & ~is_decimal_text(text), 1).otherwise(0)).cast("long").alias("unreadable_rates"),
        F.min("DIM_YEAR_CODE").alias("first_year"),
        F.max("DIM_YEAR_CODE").alias("last_year"),
    )


def mortality_conflicting_values(mortality: DataFrame) -> DataFrame:
    """Cells (country, year, cause, sex) reported with two or more different rate texts."""
    keys = [F.col("DIM_COUNTRY_CODE").alias("country_iso"), F.col("DIM_YEAR_CODE").alias("year"),
            F.col("DIM_GHECAUSE_CODE").alias("cause_code"), sex_code().alias("sex")]
    texts = mortality.groupBy(*keys, F.col(RATE_TEXT).alias("text")).agg(F.count(F.lit(1)).alias("n"))
    return (
        texts.groupBy("country_iso", "year", "cause_code", "sex")
        .agg(F.sum("n").cast("long").alias("rows"), F.count("text").alias("versions"))
        .where(F.col("versions") >= 2)
    )


def approx_cause_rate_median(mortality: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per cause and year: countries with a both-sexes rate and the approximate median rate."""
    cells = mortality_rates_by_sex(mortality).where(F.col("both_sexes").isNotNull() & ~F.isnan("both_sexes"))
    return cells.groupBy("cause_code", "year").agg(
        F.count(F.lit(1)).alias("countries"),
        F.percentile_approx("both_sexes", 0.5, accuracy).alias("median_rate"),
    )


def malaria_alignment(district_values: DataFrame, national: DataFrame, worldwide: DataFrame) -> DataFrame:
    """India's mean district incidence, its national malaria death rates and the rate of all other countries, by year.

    ``district_values`` has one row per district and year with its ``api``. Each
    source comes down to a row per year first; years known to one of them stay.
    """
    def malaria(table: DataFrame) -> DataFrame:
        return table.where((F.lower(F.trim("DIM_GHECAUSE_TITLE")) == "malaria") & F.col("DIM_YEAR_CODE").isNotNull())

    incidence = district_values.groupBy(F.col("year").cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("district_count"), F.avg("api").alias("mean_api"))
    own = rated_rows(malaria(national)).groupBy("year").agg(
        *[F.avg(F.when(F.col("sex") == code, F.col("rate"))).alias(name) for code, name in SEX_COLUMNS])
    # One cause under any code: its codes count as one.
    world = cause_global_trend(malaria(worldwide).withColumn("DIM_GHECAUSE_CODE", F.lit(0))).select(
        "year", F.col("rate").alias("world_rate"))
    rates = [name for _, name in SEX_COLUMNS] + ["world_rate"]
    return (
        incidence.join(own, "year", "full").join(world, "year", "full")
        .where(F.coalesce("mean_api", *rates).isNotNull())
        .select("year", F.coalesce("district_count", F.lit(0)).alias("district_count"), "mean_api", *rates)
    )


def avoidable_deaths_by_cause(national: DataFrame, estimates: DataFrame) -> DataFrame:
    """Yearly deaths by which one country exceeds the typical country's rate, for each cause and year that it reports.

    ``cause_code, year, national_rate, countries, typical_rate, population,
    avoidable_deaths``. Rates are those of both sexes; a country's is the mean of
    its rows, revisions included, and the typical rate is the median over
    countries. Causes below it have 0 avoidable deaths.
    """
    cell = (F.col("DIM_GHECAUSE_CODE").alias("cause_code"), F.col("DIM_YEAR_CODE").alias("year"))

    def counted(mortality: DataFrame) -> DataFrame:
        return mortality.where((sex_code() == "BTSX") & rate().isNotNull() & F.col("DIM_YEAR_CODE").isNotNull())

    population = F.col("ATTR_POPULATION_NUMERIC")
    own = counted(national).groupBy(*cell).agg(
        F.avg(rate()).alias("national_rate"), F.max(F.when(~F.isnan(population), population)).alias("population"))
    typical = (
        counted(estimates).groupBy("DIM_COUNTRY_CODE", *cell).agg(F.avg(rate()).alias("rate"))
        .groupBy("cause_code", "year").agg(F.count(F.lit(1)).alias("countries"), F.median("rate").alias("typical_rate"))
    )
    excess = (F.col("national_rate") - F.col("typical_rate")) * F.col("population") / 100_000
    return own.join(typical, ["cause_code", "year"], "left").select(
        "cause_code", "year", "national_rate", F.coalesce("countries", F.lit(0)).alias("countries"), "typical_rate", "population",
        F.when(excess.isNotNull(), F.greatest(excess, F.lit(0.0))).alias("avoidable_deaths"))
