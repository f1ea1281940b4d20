"""Differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import reliable_checkpoint

IDS_PER_RANGE = 10_000
MOST_SENT = 10_000_000  # sets of 64 neighbouring ids that are sent to every task; more are joined by shuffling


def _values(table: DataFrame) -> list[Column]:
    """What a row's hash covers: all its values, NULLs told from text."""
    return [x for c in table.columns for x in (F.col(c), F.col(c).isNull())]


def _digests(table: DataFrame, id_range: Column) -> DataFrame:
    """The number of rows in each range of ids and sums over hashes of all their values."""
    values = _values(table)
    hashed = F.xxhash64(*values).alias("h")
    rows = table.select(id_range.alias("range"), hashed, F.hash(*values).alias("g"))
    return rows.groupBy("range").agg(F.struct(F.count(F.lit(1)), F.sum(F.col("h").cast("decimal(20,0)")), F.bit_xor("h"), F.sum(F.col("g").cast("long"))).alias("digest"))


def _rows_that_differ(old: DataFrame, new: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of both versions whose id has another row, or none, in the other one.

    Only ids and hashes are shuffled to find them. The ids found are kept as one bit
    each, so that the tables can be filtered where they are read.
    """
    id_ = F.col(key).cast("long")
    hashes = lambda table, name: table.select(id_.alias("id"), F.xxhash64(*_values(table)).alias(name))
    found = hashes(old, "before").join(hashes(new, "after"), "id", "full").where(~F.col("before").eqNullSafe(F.col("after")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id").bitwiseAND(F.lit(63)).cast("int"))
    ids = reliable_checkpoint(found.groupBy(F.shiftright("id", 6).alias("ids_of")).agg(F.bit_or(bit).alias("bits")), "differing-ids")
    ids = F.broadcast(ids) if ids.count() <= MOST_SENT else ids
    chosen = lambda table: table.join(ids, F.shiftright(id_, 6) == F.col("ids_of")).where(F.getbit("bits", id_.bitwiseAND(F.lit(63)).cast("int")) == 1).select(*table.columns)
    return chosen(old), chosen(new)


def compare_versions(old: DataFrame, new: DataFrame, key: str = "id", ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """Every inserted, deleted and changed row between two versions with the same columns.

    ``key`` is a whole number, unique in each version; rows without one are left
    out. Ranges of ids whose digests agree are equal and drop out first, then single
    rows whose hashes agree, so that only the others are joined. A changed row has one result for each
    differing column, with both values as text; the others have one without.
    Columns: the key, change ('inserted', 'deleted' or 'changed'), column_name,
    old_value and new_value.
    """
    old, new = (x.where(F.col(key).isNotNull()) for x in (old, new.select(*old.columns)))
    id_range = F.floor(F.col(key) / ids_per_range)
    both = _digests(old, id_range).withColumnRenamed("digest", "before").join(_digests(new, id_range), "range", "full")
    differing = both.where(~F.col("before").eqNullSafe(F.col("digest"))).select("range")
    in_ranges = lambda table: table.withColumn("range", id_range).join(differing, "range", "left_semi").drop("range")
    old, new = _rows_that_differ(in_ranges(old), in_ranges(new), key)
    side = lambda table, name: table.select(F.col(key), F.struct(*table.columns).alias(name))
    rows = side(old, "old").join(side(new, "new"), key, "full")
    text = lambda side, c: F.col(f"{side}.{c}").cast("string")
    columns = F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.struct(F.lit(c).alias("column_name"), text("old", c).alias("old_value"), text("new", c).alias("new_value")))
        for c in old.columns if c != key
    ])
    whole_row = F.array(F.struct(*[F.lit(None).cast("string").alias(x) for x in ("column_name", "old_value", "new_value")]))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("changed")
    found = rows.withColumn("change", change).withColumn("cells", F.when(F.col("change") == "changed", F.array_compact(columns)).otherwise(whole_row))
    return found.select(key, "change", F.inline("cells"))
