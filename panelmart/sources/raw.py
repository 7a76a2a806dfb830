"""Raw release tables and their declared schemas.

Each raw table lives under a root folder as ``<root>/<name>.parquet`` (a file
or a folder of part files). Reading with the declared schema skips footer
inference over many files and pins the types the staging models expect.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.sources.storage import register

DISEASE = "disease_incidence"
FACILITIES = "phc_facilities"
MORTALITY = "mortality_estimates"
NATIONAL_MORTALITY = "national_mortality"

DISEASE_SCHEMA = T.StructType([
    T.StructField("State", T.StringType()),
    T.StructField("District", T.StringType()),
    T.StructField("Year", T.StringType()),
    T.StructField("falciparum_share_pct", T.StringType()),
    T.StructField("annual_parasite_incidence", T.DoubleType()),
    T.StructField("annual_blood_exam_rate", T.DoubleType()),
    T.StructField("slide_positivity_rate", T.DoubleType()),
    T.StructField("annual_falciparum_incidence", T.DoubleType()),
])

FACILITY_COUNT_COLUMNS = (
    "sub_centres_rural", "sub_centres_urban", "phc_rural", "phc_urban",
    "hwc_sub_centres", "hwc_phc_rural", "hwc_phc_urban", "chc_rural", "chc_urban",
)

FACILITIES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("Country", "State", "Year")]
    + [T.StructField(c, T.DoubleType()) for c in FACILITY_COUNT_COLUMNS]
)

MORTALITY_SCHEMA = T.StructType([
    T.StructField("DIM_COUNTRY_CODE", T.StringType()),
    T.StructField("DIM_YEAR_CODE", T.LongType()),
    T.StructField("DIM_GHECAUSE_CODE", T.LongType()),
    T.StructField("DIM_GHECAUSE_TITLE", T.StringType()),
    T.StructField("DIM_SEX_CODE", T.StringType()),
    T.StructField("VAL_DTHS_COUNT_NUMERIC", T.DoubleType()),
    T.StructField("VAL_DTHS_RATE100K_NUMERIC", T.StringType()),
    T.StructField("ATTR_POPULATION_NUMERIC", T.DoubleType()),
])

#: Rows take about 13 bytes in a file and over 100 in an aggregation, whose memory thus depends on how much a task reads.
SCAN_MB = 32

RAW_SCHEMAS: dict[str, T.StructType] = {
    DISEASE: DISEASE_SCHEMA,
    FACILITIES: FACILITIES_SCHEMA,
    MORTALITY: MORTALITY_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def split_scans_finely(spark: SparkSession) -> None:
    """Let the session's scan tasks read at most ``SCAN_MB`` each, unless they already read less."""
    setting = "spark.sql.files.maxPartitionBytes"
    size, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", spark.conf.get(setting).strip().lower()).groups()
    if int(size) << 10 * " kmgt".index(unit or " ") > SCAN_MB << 20:
        spark.conf.set(setting, f"{SCAN_MB}m")


def split_shuffles_finely(table: DataFrame) -> None:
    """Let the session's shuffles have at least as many parts as the table's scan has tasks, unless they already do.

    Nearly every row can be a district-year of its own, so that what follows a
    shuffle aggregates as many groups as the scan has rows.
    """
    setting, parts = "spark.sql.shuffle.partitions", table.rdd.getNumPartitions()
    if int(table.sparkSession.conf.get(setting)) < parts:
        table.sparkSession.conf.set(setting, parts)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table, with its declared schema where there is one."""
    split_scans_finely(spark)
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    table = reader.parquet(table_path(root, name))
    split_shuffles_finely(table)
    return table


@dataclass
class RawTables:
    """The raw releases under one root, read lazily on first use."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.root, name)
        return self._cache[name]

    @property
    def disease(self) -> DataFrame:
        return self.table(DISEASE)

    @property
    def facilities(self) -> DataFrame:
        return self.table(FACILITIES)

    @property
    def mortality(self) -> DataFrame:
        return self.table(MORTALITY)

    @property
    def national_mortality(self) -> DataFrame:
        """One country's own death rates, in the columns of the estimates."""
        return self.spark.read.schema(MORTALITY_SCHEMA).parquet(table_path(self.root, NATIONAL_MORTALITY))


def register_raw_tables(raw: RawTables) -> None:
    """Enter the raw releases in the catalog under their own names, where their files lie."""
    for name in RAW_SCHEMAS:
        register(raw.spark, name, table_path(raw.root, name))
