"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelmart.sources.storage import shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the session's shared folder that nothing uses yet."""
    return f"{shared_root(spark)}/panelmart/text/{name}-{uuid.uuid4().hex}"


#: With this setting Spark deletes a query's shuffle files as soon as the query has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the session's shared folder and read it back.

    What follows then survives lost executors without repeating earlier steps,
    is planned with the table's real size, and finds the disks free of the
    shuffle files of the steps before. The folder is left in place.
    """
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
