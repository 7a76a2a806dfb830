"""Streaming jobs over raw release files.

Each job starts a query, runs it until every file present has been consumed
(``availableNow``) and returns the maintained result as a batch DataFrame.
Calling it again after more files land continues from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.functions import composite_key, lineage_id
from panelmart.plans import staging
from panelmart.plans.silver import AVERAGES, burden_columns
from panelmart.sources.raw import DISEASE_SCHEMA, MORTALITY_SCHEMA

ROLLUP_FOLDER = "state_year"
#: Keeps a query's state on the executors' disks, with little of it in memory, however many keys it has.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
NOT_NULL_COLUMNS = ("facility_id", "state_clean", "year")


def read_release_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(spark: SparkSession, writer, settings: dict[str, str]):
    """Start a query under these settings, which it keeps; the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _run(spark: SparkSession, writer, settings: dict[str, str] | None = None) -> None:
    query = _start(spark, writer, settings or {})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stage_disease_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append staged district rows to a Parquet table as raw files land (exactly-once file sink)."""
    staged = staging.stage_disease(read_release_stream(spark, source_dir, DISEASE_SCHEMA, max_files_per_trigger))
    _run(spark, staged.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
         .option("path", output_dir).outputMode("append"))
    return spark.read.parquet(output_dir)


def stage_mortality_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Append staged mortality rows as files land; a year outside 32 bits stops the stream with an error."""
    staged = staging.stage_mortality(read_release_stream(spark, source_dir, MORTALITY_SCHEMA, max_files_per_trigger))
    _run(spark, staged.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
         .option("path", output_dir).outputMode("append"))
    return spark.read.parquet(output_dir)


def replace_state_years(changed: DataFrame, output_dir: str) -> None:
    """Let these rollup rows replace those of the same state and year; each has a folder of its own."""
    (changed.withColumn(ROLLUP_FOLDER, lineage_id("state", "year")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(ROLLUP_FOLDER).parquet(output_dir))


def state_year_rollup_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the state-year disease rollup as raw rows stream in.

    The checkpointed state holds running sums for each state-year and the names
    of the districts seen in it, which are about as many as rows and so kept on disk. A batch passes on each district only when it
    first appears, so districts are counted by adding up. Only the state-years
    that a batch changes are emitted, complete, and replace their earlier row.
    Late rows therefore update their state-year, and a batch that is repeated
    after a failure writes the same rows again.
    """
    staged = staging.stage_disease(
        read_release_stream(spark, source_dir, DISEASE_SCHEMA, max_files_per_trigger)
    ).where(F.col("state_clean").isNotNull() & F.col("year").isNotNull()).withColumnRenamed("state_clean", "state")
    measures = staged.select("state", "year", *[src for src, _ in AVERAGES])
    districts = staged.where(F.col("district_clean").isNotNull()).select("state", "year", "district_clean").dropDuplicates()
    rollup = measures.unionByName(districts, allowMissingColumns=True).groupBy("state", "year").agg(
        F.count("district_clean").alias("district_count"), *burden_columns()
    ).withColumn("state_year_key", composite_key("state", "year"))

    _run(spark, rollup.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
         .foreachBatch(lambda changed, batch_id: replace_state_years(changed, output_dir)), STATE_ON_DISK)
    return spark.read.schema(rollup.schema.add(ROLLUP_FOLDER, "string")).parquet(output_dir).drop(ROLLUP_FOLDER)


def null_key_monitor_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of staged disease rows and of NULLs in each checked key column."""
    staged = staging.stage_disease(read_release_stream(spark, source_dir, DISEASE_SCHEMA, max_files_per_trigger))
    counts = staged.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}") for c in NOT_NULL_COLUMNS],
    )

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    _run(spark, counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
         .foreachBatch(write_totals))
    totals = spark.read.parquet(output_dir)
    return totals.unpivot(["rows"], [f"null_{c}" for c in NOT_NULL_COLUMNS], "column_name", "null_rows").select(
        F.regexp_replace("column_name", "^null_", "").alias("column_name"), "rows", "null_rows"
    )
