"""Outlier reports: percentiles of transaction size, recurrences and unusual expenses."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.constants import FIXED_COSTS, ROUTINE
from ledgerlake.functions.dates import in_period
from ledgerlake.functions.money import cents, to_money
from ledgerlake.operators.dimensions import CategoryDimension
from ledgerlake.operators.percentiles import exact_percentiles


def category_percentile(ledger: DataFrame, period, p: float = 0.85) -> DataFrame:
    """Continuous percentile of abs(amount) per (household, category) in the period, on cents.

    Exact, rounded half-up to the cent, computed without gathering a
    group's amounts in one task (``operators/percentiles.py``). NULL amounts
    are ignored; a group whose amounts are all NULL gets NULL.
    """
    rows = ledger.where(in_period(F.col("txn_date"), period) & F.col("category").isNotNull())
    rows = rows.select("household_id", "category", cents(F.abs("amount")).alias("_cents"))
    return exact_percentiles(rows, ["household_id", "category"], "_cents", {"p85": p})


def overall_percentile(ledger: DataFrame, period, p: float = 0.90, exclude=ROUTINE) -> DataFrame:
    """Continuous percentile of abs(amount) per household over the period's non-routine rows."""
    rows = ledger.where(
        in_period(F.col("txn_date"), period)
        & F.col("category").isNotNull()
        & ~F.col("category").isin(list(exclude))
    ).select("household_id", cents(F.abs("amount")).alias("_cents"))
    return exact_percentiles(rows, ["household_id"], "_cents", {"p90": p})


def transactions_above(ledger: DataFrame, period, p: float = 0.85) -> DataFrame:
    """The period's rows whose size is strictly above their category's percentile."""
    thresholds = category_percentile(ledger, period, p).withColumnRenamed("p85", "threshold")
    rows = ledger.where(in_period(F.col("txn_date"), period) & F.col("category").isNotNull())
    out = rows.join(thresholds, ["household_id", "category"]).where(F.abs("amount") > F.col("threshold"))
    return out.select(
        "id", "household_id", "category", "txn_date", "description", F.abs("amount").alias("abs_amount"), "threshold"
    )


def recurrences_for(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each of ``rows`` (id, household_id, description, abs_amount, txn_date): the household's
    ledger rows with the same description and size on another (non-NULL) date.

    The history is first cut down to the keys the rows carry (a semi-join,
    broadcast when the key set is small), then aggregated once per
    (household, description, size, date); per-key totals come from that
    smaller aggregate. Only ledger rows sharing a key are shuffled.
    """
    keys = rows.where(F.col("description").isNotNull() & F.col("abs_amount").isNotNull()).select(
        "household_id", "description", "abs_amount"
    ).distinct()
    keyed = ledger.where(
        F.col("description").isNotNull() & F.col("amount").isNotNull() & F.col("txn_date").isNotNull()
    ).select("household_id", "description", F.abs("amount").alias("abs_amount"), "txn_date")
    keyed = keyed.join(keys, ["household_id", "description", "abs_amount"], "left_semi")
    per_day = keyed.groupBy("household_id", "description", "abs_amount", "txn_date").agg(
        F.count(F.lit(1)).alias("same_day")
    )
    per_key = per_day.groupBy("household_id", "description", "abs_amount").agg(F.sum("same_day").alias("all_days"))
    out = rows.join(per_key, ["household_id", "description", "abs_amount"], "left").join(
        per_day, ["household_id", "description", "abs_amount", "txn_date"], "left"
    )
    rec = F.coalesce(F.col("all_days"), F.lit(0)) - F.coalesce(F.col("same_day"), F.lit(0))
    rec = F.when(F.col("description").isNull() | F.col("abs_amount").isNull(), F.lit(0)).otherwise(rec)
    return out.withColumn("recurrences", rec.cast("bigint")).drop("all_days", "same_day")


def recurrence_counts(ledger: DataFrame, period) -> DataFrame:
    """For each row of the period: rows of the household with the same description and size on another date."""
    rows = ledger.where(in_period(F.col("txn_date"), period)).select(
        "id", "household_id", "description", F.abs("amount").alias("abs_amount"), "txn_date"
    )
    return recurrences_for(rows, ledger).select("id", "household_id", "description", "abs_amount", "recurrences")


# Size bins per doubling of an expense's size, for locating a rank without one big window.
BINS_PER_DOUBLING = 32


def _size_bin(size_cents):
    """Monotone log-scale bin of a positive size in cents (about 2% wide)."""
    return F.floor(F.log2(size_cents.cast("double")) * F.lit(BINS_PER_DOUBLING)).cast("int")


def top_percentile_expenses(ledger: DataFrame, period, p: float = 0.95, exclude=FIXED_COSTS) -> DataFrame:
    """The period's expenses whose percent rank by amount (descending) is at least ``p``.

    Percent rank = (rank - 1) / (rows - 1), ties sharing the lower rank, so a
    row is kept exactly when at least K = ceil(p * (rows - 1)) rows have a
    smaller expense, i.e. when its size exceeds the K-th smallest size. That
    size is found without ranking a household's rows in one task: sizes are
    counted per (household, log-scale bin), a running count over the (at
    most about a thousand) bins of a household finds the bin holding rank K,
    and only the distinct sizes inside that bin, a narrow range, are ranked.
    A household-month with a single expense returns nothing.
    """
    rows = ledger.where(
        in_period(F.col("txn_date"), period)
        & (F.col("amount") < 0)
        & F.col("category").isNotNull()
        & ~F.col("category").isin(list(exclude))
    ).withColumn("_size", -cents(F.col("amount"))).withColumn("_bin", _size_bin(F.col("_size")))
    per_size = rows.groupBy("household_id", "_bin", "_size").agg(F.count(F.lit(1)).alias("c"))
    per_bin = per_size.groupBy("household_id", "_bin").agg(F.sum("c").alias("c"))
    by_bin = Window.partitionBy("household_id").orderBy("_bin")
    share = F.lit(Decimal(str(p)))
    bins = per_bin.select(
        "household_id", "_bin",
        (F.sum("c").over(by_bin.rowsBetween(Window.unboundedPreceding, 0)) - F.col("c")).alias("before"),
        F.sum("c").over(by_bin.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
        "c",
    ).withColumn("k", F.ceil(share * (F.col("n") - 1)).cast("long"))
    target = bins.where((F.col("n") >= 2) & (F.col("before") < F.col("k")) & (F.col("k") <= F.col("before") + F.col("c")))
    inside = per_size.join(target.select("household_id", "_bin", "before", "k"), ["household_id", "_bin"])
    by_size = Window.partitionBy("household_id").orderBy("_size").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_through", F.col("before") + F.sum("c").over(by_size))
    threshold = ranked.where(F.col("_through") >= F.col("k")).groupBy("household_id").agg(
        F.min("_size").alias("_kth")
    )
    everything = bins.where((F.col("n") >= 2) & (F.col("k") == 0)).select("household_id").distinct().withColumn(
        "_kth", F.lit(0).cast("long")
    )
    cut = threshold.unionByName(everything)
    out = rows.join(cut, "household_id").where(F.col("_size") > F.col("_kth"))
    return out.select(
        "household_id", "id", "description", F.abs("amount").alias("abs_amount"), "txn_date", "category"
    )


def extraordinary_spending(
    ledger: DataFrame, categories: DataFrame, period, exclude=ROUTINE, p_category: float = 0.85,
    p_overall: float = 0.90, month_rows: DataFrame | None = None,
) -> DataFrame:
    """One-off rows of the period, large for their category and overall, that never recur.

    Kept when the category is known and not routine, the size is strictly
    above the category's P85 for the month, at least the month's overall
    P90, and the household has no row with the same description and size
    on another date. Recurrences are counted only for the rows that pass
    the size tests, so the history scan keeps just their keys. ``month_rows``
    may pass the period's ledger rows when the caller already holds them.
    """
    dim = CategoryDimension.from_frame(categories)
    names = dim.names_except(exclude)
    month = ledger if month_rows is None else month_rows
    p85 = category_percentile(month, period, p_category)
    p90 = overall_percentile(month, period, p_overall, exclude)
    rows = month.where(
        in_period(F.col("txn_date"), period) & (F.col("category").isin(names) if names else F.lit(False))
    ).select("id", "household_id", "category", "txn_date", "description", F.abs("amount").alias("abs_amount"))
    large = (
        rows.join(p85, ["household_id", "category"])
        .join(p90, "household_id")
        .where((F.col("abs_amount") > F.col("p85")) & (F.col("abs_amount") >= F.col("p90")))
    )
    out = recurrences_for(large, ledger).where(F.col("recurrences") == 0)
    return out.select("household_id", "id", "category", "txn_date", "description", "abs_amount", "p90")


def outlier_total(extraordinary: DataFrame, top_percentile: DataFrame) -> DataFrame:
    """Total size and row count of each outlier report per household."""

    def totals(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("household_id").agg(
            to_money(F.sum("abs_amount")).alias("total"), F.count(F.lit(1)).alias("rows")
        ).select("household_id", F.lit(name).alias("report"), "total", "rows")

    return totals(extraordinary, "extraordinary").unionByName(totals(top_percentile, "top_percentile"))
