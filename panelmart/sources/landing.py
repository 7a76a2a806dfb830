"""Landing raw CSV releases as Parquet tables.

Every field is read as text first (headers kept exactly, values verbatim).
Missing-value tokens become NULL, then one distributed pass decides per
column whether all remaining values are numbers; such columns are cast to a
number type that holds them as they are, the rest stay text. The landed copy
replaces any previous one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelmart.sources.storage import stored

# Field values read as missing.
NA_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "NaN", "null")

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Digits that a bigint and a decimal hold whatever their value.
BIGINT_DIGITS, DECIMAL_DIGITS = 18, 38
# Numbers are compared with what a double makes of them up to so many places behind the point.
COMPARED_PLACES = 17


def csv_scan(spark: SparkSession, path: str, line_breaks: bool = True, schema: StructType | None = None) -> DataFrame:
    """Read a CSV file or folder with a header row and quoted fields; every column as verbatim text.

    A declared ``schema`` skips reading the header for names and is checked
    against it; without one, every column is read as text.

    Quoted fields may hold line breaks, so each file is read by one task. A
    caller who knows that there are none can turn ``line_breaks`` off: large
    files are then split, and a row that does not fit the header fails the job.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return (
        reader.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("mode", "PERMISSIVE" if line_breaks else "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )


def _nullify(c: str) -> F.Column:
    col = F.col(f"`{c}`")
    return F.when(col.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(col)


def infer_types(df: DataFrame) -> dict[str, str]:
    """Per column, a type that holds all its values as they are; one aggregation, partial on each task.

    Text if any value is not a number. Else bigint or a decimal for whole
    numbers, double if that gives every value back, and a decimal with room for all
    digits if not. Whole numbers of more than 38 digits stay text, since no
    number type holds them.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        plain = ~F.contains(F.lower(col), F.lit("e"))
        # A plain number's digits on either side of the point; only numbers matter here.
        whole = F.length(F.regexp_replace(F.substring_index(col, ".", 1), "^[+-]", ""))
        places = F.length(col) - F.length(F.substring_index(col, ".", 1)) - 1
        exactly = f"decimal({DECIMAL_DIGITS},{COMPARED_PLACES})"
        short = F.length(col) < BIGINT_DIGITS - 2  # a double holds so few digits anyway
        kept = short | (col.try_cast(exactly) == col.try_cast("double").cast("string").try_cast(exactly))
        aggs.append(F.struct(
            F.bool_and(F.coalesce(col.rlike(NUMBER_PATTERN), F.lit(True))).alias("numbers"),
            F.bool_and(plain).alias("plain"), F.max(whole).alias("whole"), F.greatest(F.max(places), F.lit(0)).alias("places"),
            F.bool_and(~plain | F.coalesce(kept, whole < BIGINT_DIGITS - 2)).alias("as_double")).alias(f"c{i}"))
    return {c: _type_for(facts) for c, facts in zip(df.columns, df.agg(*aggs).first())}


def _type_for(facts: Row) -> str:
    """The type for a column with these facts; all but the first are null where it has no values."""
    if not facts["numbers"]:
        return "string"
    whole, places = facts["whole"] or 0, facts["places"] or 0
    if facts["plain"] is not False and not places:
        return "bigint" if whole <= BIGINT_DIGITS else f"decimal({DECIMAL_DIGITS},0)" if whole <= DECIMAL_DIGITS else "string"
    exact = facts["as_double"] or not facts["plain"] or whole + places > DECIMAL_DIGITS
    return "double" if exact else f"decimal({whole + places},{places})"


def dealt_to_all_cores(df: DataFrame) -> DataFrame:
    """The same rows in at least as many partitions as there are cores; they move only where there are fewer."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def land_csv(spark: SparkSession, src: str, dst: str, line_breaks: bool = True) -> DataFrame:
    """Land one CSV release at ``dst`` as Parquet with unchanged headers; returns the landed table."""
    text = csv_scan(spark, src, line_breaks)
    # Parsed once, by one task for each file, and then typed by all cores.
    cleaned = stored(dealt_to_all_cores(text.select(*[_nullify(c).alias(c) for c in text.columns])), "landed-text")
    types = infer_types(cleaned)
    typed = cleaned.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in types.items()])
    typed.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def land_raw_tables(spark: SparkSession, sources: Mapping[str, str], target_root: str,
                    names: Sequence[str] | None = None) -> DataFrame:
    """Land each named CSV release as ``target_root/<name>.parquet``; one row per table with rows and columns."""
    out = None
    for name in names or list(sources):
        landed = land_csv(spark, sources[name], f"{target_root.rstrip('/')}/{name}.parquet")
        part = landed.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(landed.columns)).cast("int").alias("column_count")
        )
        out = part if out is None else out.unionByName(part)
    return out
