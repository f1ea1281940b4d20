"""Intermediate tables and what they leave behind."""

from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored
from ledgerlake.session import reliable_checkpoint


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(",")
    return {x for x in files.split(",") if "shuffle_" in x}


def test_stored_tables_leave_no_shuffle_files(spark):
    for store in (stored, reliable_checkpoint):
        before = shuffle_files(spark)
        table = store(spark.range(1000).repartition(4, "id").groupBy((F.col("id") % 7).alias("k")).count(), "sevenths")
        assert shuffle_files(spark) <= before
        assert table.agg(F.sum("count")).first()[0] == 1000
