"""Intermediate tables of corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import scratch_path, without_shuffle_files


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, so that a lost executor never reruns the plan above."""
    path = scratch_path(df.sparkSession, purpose)
    with without_shuffle_files(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Like ``stored``, but bucketed by ``key``: grouping by it, also together with other tables, then leaves these rows in place."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    name = f"stored_{path.rpartition('-')[2]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with without_shuffle_files(spark):
        df.write.option("compression", "zstd").bucketBy(buckets, key).saveAsTable(name, path=path)
    found = spark.table(name)
    found.schema  # resolves the table while the catalog has its name
    spark.sql(f"DROP TABLE {name}")  # of a table with a path of its own, this leaves the files
    return found


@contextmanager
def gathered_by(spark: SparkSession, key: str, purpose: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that adds rows to a stored table and returns all its rows so far, bucketed by ``key`` as by ``stored_by``.

    So rows that come in steps are moved to their key once. (A union of bucketed tables would move them all each time.)
    """
    path = scratch_path(spark, purpose)
    name = f"stored_{path.rpartition('-')[2]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add(df: DataFrame) -> DataFrame:
        with without_shuffle_files(spark):
            df.repartition(key).write.mode("append").option("compression", "zstd").bucketBy(buckets, key).saveAsTable(name, path=path)
        found = spark.table(name)
        found.schema  # resolves the table while the catalog has its name
        return found

    try:
        yield add
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # leaves the files
