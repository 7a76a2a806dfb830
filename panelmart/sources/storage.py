"""Shared storage locations and table publishing.

Jobs that write (published models, landed releases, streaming outputs and
their checkpoints) put their files under the cluster's shared folder, which
the session names in ``spark.checkpoint.dir``. When only a checkpoint folder
was set programmatically, its parent is used; failing both, the catalog's
warehouse folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this application's durable outputs."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        active = spark.sparkContext.getCheckpointDir()
        if active:
            base = posixpath.dirname(active.rstrip("/"))
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def job_root(spark: SparkSession, job: str) -> str:
    """Stable per-job folder under the shared root, so a rerun replaces the previous outputs."""
    return f"{shared_root(spark)}/panelmart/{job}"


def publish(spark: SparkSession, df: DataFrame, root: str | None, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``root/name`` and enter it in the catalog as table ``name``, replacing an earlier one.

    With a persistent catalog other sessions find the table too. Returns the
    table read back, so later models read the written files rather than
    recomputing their inputs. Without ``root`` the DataFrame is only registered
    as a view (nothing is written).
    """
    if root is None:
        df.createOrReplaceTempView(name)
        return df
    path = f"{root.rstrip('/')}/{name}"
    spark.catalog.dropTempView(name)  # it would hide the table
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return spark.table(name)


def register(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Enter the Parquet files at ``path`` in the catalog as table ``name``, without copying them, and return the table.

    Replaces an earlier entry for files that lie elsewhere. A table that owns
    its files is not replaced, since that would delete them.
    """
    spark.catalog.dropTempView(name)  # it would hide the table
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is the name of a table that owns its files")
        spark.sql(f"DROP TABLE `{name}`")
    spark.catalog.createTable(name, path, "parquet")
    return spark.table(name)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet files at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared root and read it back, for several consumers."""
    path = f"{job_root(df.sparkSession, 'shared')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
