"""Jobs that write: streaming staging and rollups with a restart, CSV landing, incremental refresh."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelmart import jobs
from panelmart.plans import quarantine, staging
from panelmart.sources.landing import dealt_to_all_cores, land_raw_tables
from panelmart.sources.raw import DISEASE, DISEASE_SCHEMA, read_raw, split_scans_finely
from panelmart.streaming import jobs as streaming
from tests.compare import match_multisets

LABEL = "Calendar Year (Jan - Dec), {}"

# Made-up district rows with odd values: NULL names, padded and upper-case
# names, repeats, a late row for an old year and a NULL year.
ODD_DISEASE = [
    ("Assam", "Dhubri", LABEL.format(2019), "12", 1.5, 2.0, 3.0, 0.1),
    ("Assam", "Dhubri", LABEL.format(2019), "12", 1.5, 2.0, 3.0, 0.1),
    ("  ASSAM", "dhubri ", LABEL.format(2020), "NA", 0.0, 2.0, None, float("nan")),
    (None, "Nowhere", LABEL.format(2020), "", 2.0, None, 1.0, 1.0),
    ("Bihar", None, None, "7,5", None, 1.0, 1.0, 1.0),
    ("Bihar", "Patna", "Not Available", "45%", 0.5, 1.0, 1.0, 1.0),
]
LATE = [("Assam", "Goalpara", LABEL.format(2019), "3", 4.0, 1.0, 2.0, 0.5)]


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def same(a, b):
    left, right = match_multisets(rows_of(a), rows_of(b), 1e-9)
    assert not left and not right, (left, right)


def test_rollup_state_lies_on_disk(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, name) for name in ("src", "out", "ck"))
    spark.createDataFrame(ODD_DISEASE, DISEASE_SCHEMA).write.parquet(src)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    streaming.state_year_rollup_stream(spark, src, out, ck)
    # Only the disk-based store writes archives of its files; the other one holds all keys in memory.
    assert any(name.endswith(".zip") for _, _, names in os.walk(f"{ck}/state") for name in names)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


@pytest.mark.parametrize("given, expected", [("128m", "32m"), ("134217728b", "32m"), ("1g", "32m"), ("16m", "16m"), ("1048576", "1048576")])
def test_scan_tasks_read_a_bounded_amount(spark, given, expected):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, given)
    split_scans_finely(spark)
    assert spark.conf.get(setting) == expected
    spark.conf.set(setting, before)


def test_shuffles_have_a_part_for_each_scan_task(spark, sf01):
    settings = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    tasks = read_raw(spark, sf01, DISEASE).rdd.getNumPartitions()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name, value in before.items():
        spark.conf.set(name, value)
    assert parts == tasks > 8


@pytest.mark.parametrize("job", [
    jobs.disease_by_state_year,
    jobs.health_mart,
    jobs.unique_key_violations,
    jobs.data_quality_report,
    jobs.build_all_models,
])
def test_district_years_are_spread_over_as_many_tasks_as_the_scan(spark, sf01, job):
    settings = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.shuffle.partitions": "13",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    scan = spark.read.parquet(f"{sf01}/{DISEASE}.parquet").rdd.getNumPartitions()
    group = f"spread-{job.__name__}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        job(spark, sf01).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    tracker = spark.sparkContext.statusTracker()
    stages = {i for j in tracker.getJobIdsForGroup(group) for i in tracker.getJobInfo(j).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    # No shuffle of the district rows goes to the 13 parts that the session asked for.
    assert scan > 13 and scan in tasks and 13 not in tasks, tasks


def test_quarantine_writes_every_row_to_one_of_two_tables(spark, scratch_dir):
    rows = spark.createDataFrame(ODD_DISEASE, DISEASE_SCHEMA)
    faulty = quarantine.quarantine_disease_rows(spark, rows, scratch_dir)
    assert sorted(r.reasons for r in faulty.collect()) == [
        "no_district,no_year", "no_state", "no_year,falciparum_above_total", "out_of_range"]
    same(faulty.drop("reasons").unionByName(spark.table("accepted_disease_rows")), rows)


def test_landing_csv_releases(spark, scratch_dir):
    csv_dir = os.path.join(scratch_dir, "release.csv")
    os.makedirs(csv_dir)
    # Made-up release: a quoted label with a comma, NA tokens, padded text and a numeric column.
    with open(os.path.join(csv_dir, "part-0.csv"), "w") as fh:
        fh.write('State,Year,"count (UOM:Number), Scaling Factor:1",share\n')
        fh.write('" Assam ","Calendar Year (Jan - Dec), 2019",12,NA\n')
        fh.write('Bihar,"Calendar Year (Jan - Dec), 2020",,7.5\n')
        fh.write('Bihar,N/A,3,null\n')
    target = os.path.join(scratch_dir, "landed")
    land_raw_tables(spark, {"release": csv_dir}, target)
    summary = land_raw_tables(spark, {"release": csv_dir}, target).collect()
    assert [tuple(r) for r in summary] == [("release", 3, 4)]
    landed = spark.read.parquet(os.path.join(target, "release.parquet"))
    assert landed.columns == ["State", "Year", "count (UOM:Number), Scaling Factor:1", "share"]
    assert dict(landed.dtypes)["count (UOM:Number), Scaling Factor:1"] == "bigint"
    assert dict(landed.dtypes)["share"] == "double"
    rows = sorted(rows_of(landed), key=str)
    assert (" Assam ", "Calendar Year (Jan - Dec), 2019", 12, None) in rows
    assert ("Bihar", None, 3, None) in rows


def test_landed_numbers_keep_all_digits(spark, scratch_dir):
    # Made-up columns: whole numbers among fractions, fractions that a double holds, exponents, and more digits than any number type.
    columns = {"mixed": ["1234567890123456789", "1.5", "-7"], "double": ["0.12345678901234568", "1234.5", ""],
               "power": ["1e3", "2.5E-1", "3"], "huge": ["9" * 39, "1", "2"], "text": ["1", "x", "2.0"], "none": ["", "NA", "null"]}
    with open(os.path.join(scratch_dir, "numbers.csv"), "w") as fh:
        fh.writelines(",".join(line) + "\n" for line in [columns, *zip(*columns.values())])
    land_raw_tables(spark, {"numbers": os.path.join(scratch_dir, "numbers.csv")}, scratch_dir)
    landed = spark.read.parquet(os.path.join(scratch_dir, "numbers.parquet"))
    assert dict(landed.dtypes) == {
        "mixed": "decimal(20,1)", "double": "double", "power": "double", "huge": "string", "text": "string", "none": "bigint"}
    first, second, third = landed.collect()
    assert (first["mixed"], second["mixed"], third["mixed"]) == (Decimal("1234567890123456789"), Decimal("1.5"), -7)
    assert (first["double"], third["double"], second["power"]) == (0.12345678901234568, None, 0.25)


def test_landing_round_trip_of_a_raw_table(spark, sf001, scratch_dir):
    """Raw table -> CSV -> landed Parquet gives back the same rows, with missing-value tokens as NULL."""
    from panelmart.sources.landing import NA_TOKENS
    from panelmart.sources.raw import read_raw

    raw = read_raw(spark, sf001, "mortality_estimates")
    csv_path = os.path.join(scratch_dir, "mortality.csv")
    (raw.write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(csv_path))
    land_raw_tables(spark, {"mortality_estimates": csv_path}, os.path.join(scratch_dir, "landed"))
    landed = spark.read.parquet(os.path.join(scratch_dir, "landed", "mortality_estimates.parquet"))
    assert landed.columns == raw.columns
    landed_types = dict(landed.dtypes)

    def expect(c: str, t: str):
        col = F.col(c)
        if t == "string":
            col = F.when(col.isin(*NA_TOKENS), None).otherwise(col)
            # A text column whose remaining values are all numbers lands as a number.
            return col.cast(landed_types[c]).alias(c)
        if t == "double":
            return F.when(~F.isnan(col), col).alias(c)
        return col.alias(c)

    expected = raw.select(*[expect(c, t) for c, t in raw.dtypes])
    same(landed, expected)


def test_mortality_stream_stops_on_out_of_range_year(spark, scratch_dir):
    from panelmart.sources.raw import MORTALITY_SCHEMA

    src = os.path.join(scratch_dir, "src")
    spark.createDataFrame([("AAA", 2 ** 40, 10, "Malaria", "BTSX", 1.0, "1.5", 100.0)], MORTALITY_SCHEMA) \
        .write.parquet(src)
    with pytest.raises(Exception):
        streaming.stage_mortality_stream(spark, src, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))


def test_landing_moves_rows_only_to_use_idle_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    for partitions in (1, cores + 1):
        dealt = dealt_to_all_cores(spark.range(0, 100, 1, partitions))
        assert dealt.rdd.getNumPartitions() == max(partitions, cores) and dealt.count() == 100
        assert ("Repartition" in dealt._jdf.queryExecution().optimizedPlan().toString()) == (partitions < cores)
