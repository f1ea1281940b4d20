"""Approximate statistics for peer comparison across many households.

Sketch-based aggregates (quantile summaries, HyperLogLog) combine
partial results map-side and keep a bounded state per group, so they stay
cheap however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.constants import ROUTINE
from ledgerlake.functions.dates import month_of
from ledgerlake.functions.money import cents, from_cents
from ledgerlake.operators.dimensions import CategoryDimension

# Quantile summary accuracy: rank error at most n / ACCURACY.
ACCURACY = 10000


def approx_category_percentiles(ledger: DataFrame, categories: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median, P85 and P99 of households' monthly spending per category.

    The population of a category is abs(signed monthly total) per
    (household, month) with rows of that category.
    """
    dim = CategoryDimension.from_frame(categories)
    monthly = (
        ledger.where(F.col("txn_date").isNotNull() & dim.is_known(F.col("category")))
        .groupBy("household_id", month_of(F.col("txn_date")).alias("month"), "category")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("total"))
    )
    q = F.percentile_approx(cents(F.abs("total")), [0.5, 0.85, 0.99], accuracy)
    out = monthly.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "category", "n", from_cents(F.col("q")[0]).alias("p50"), from_cents(F.col("q")[1]).alias("p85"),
        from_cents(F.col("q")[2]).alias("p99"),
    )


def approx_distinct_vendors(ledger: DataFrame, log_registers: int = 14) -> DataFrame:
    """Approximate number of distinct descriptions per household and year (HyperLogLog sketches).

    The standard error is about 0.8% with 2^14 registers. A sketch of few
    descriptions holds only those, and Spark sorts the rows where a task has many
    groups, so memory doesn't grow with the number of households.
    """
    rows = ledger.where(F.col("txn_date").isNotNull())
    # Sketches skip empty text, which is a description like any other; its hash isn't skipped.
    vendor = F.when(F.col("description").isNotNull(), F.xxhash64("description"))
    return rows.groupBy("household_id", F.year("txn_date").alias("year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(vendor, F.lit(log_registers))).cast("bigint").alias("distinct_estimate")
    )


def approx_overall_percentile(ledger: DataFrame, p: float = 0.90, exclude=ROUTINE, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate P90 of transaction size for every household and month in one pass."""
    rows = ledger.where(
        F.col("txn_date").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("category").isNotNull()
        & ~F.col("category").isin(list(exclude))
    )
    out = rows.groupBy("household_id", month_of(F.col("txn_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(cents(F.abs("amount")), p, accuracy).alias("q")
    )
    return out.select("household_id", "month", "n", from_cents(F.col("q")).cast("decimal(10,2)").alias("p90"))
