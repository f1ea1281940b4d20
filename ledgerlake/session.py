"""Session settings, shared scratch space and dimension rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (one household or one
# merchant can hold a large share of all rows) and switches joins to
# broadcast when a side turns out small at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlake", **conf) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without that setting, a folder within the session's warehouse, which all
    executors share as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def without_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark deletes the shuffle files of each query as soon as it has ended.

    Otherwise they stay until the driver happens to collect its garbage, and a job
    of many steps fills the disks. Meant for writes whose plan never runs again.
    """
    before = spark.conf.get(REMOVE_SHUFFLE_FILES, "false")
    spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLE_FILES, before)


def reliable_checkpoint(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    The plan above it runs exactly once; later steps (and recomputation
    after a lost executor) read the written files, so the lineage is cut.
    A table keeps column statistics for the readers' filters, unlike an RDD
    checkpoint, and is written in a single pass.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    with without_shuffle_files(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


def dimension_rows(df: DataFrame) -> list:
    """All rows of a dimension that users write by hand, such as the categories, to be put into a plan."""
    return df.collect()
