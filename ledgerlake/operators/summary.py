"""Month summary: history statistics, the month's totals and budgets per category.

All of it derives from one aggregate of the ledger per (household, month,
category), so the ledger is scanned and shuffled once; everything after
that works on rows per household and category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.constants import NO_BUDGET
from ledgerlake.functions.dates import in_period, month_bounds, month_of
from ledgerlake.functions.money import MONEY, cents, from_cents, to_money
from ledgerlake.functions.stats import percentile_cents
from ledgerlake.functions.text import budget_phrase
from ledgerlake.operators.dimensions import CategoryDimension
from ledgerlake.session import reliable_checkpoint

STAT_COLUMNS = [
    "p50_monthly_sum",
    "p85_monthly_sum",
    "avg_monthly_sum",
    "stddev_monthly_sum",
    "months_with_spending",
    "avg_percent_variance",
]


def monthly_rollup(ledger: DataFrame, materialize: bool = False) -> DataFrame:
    """Signed total and row count per (household, month, category as stored).

    The base aggregate of most reports. A NULL category and a NULL month are
    groups of their own. Spark combines rows map-side before the shuffle, so
    a merchant or household holding many rows shrinks to a few partial sums.

    With ``materialize`` the aggregate is written once to the shared
    checkpoint folder. Reports that use it in several branches then read
    this small table instead of scanning the ledger once per branch (column
    pruning makes the branches' aggregates differ, so Spark would not reuse
    one shuffle for all of them).
    """
    out = ledger.groupBy("household_id", month_of(F.col("txn_date")).alias("month"), "category").agg(
        to_money(F.coalesce(F.sum("amount"), F.lit(0))).alias("total"),
        F.count(F.lit(1)).alias("rows"),
    )
    return reliable_checkpoint(out, "monthly-rollup") if materialize else out


def latest_period(ledger: DataFrame) -> DataFrame:
    """Each household's latest transaction date and its month (both NULL if it has no dated row)."""
    return ledger.groupBy("household_id").agg(F.max("txn_date").alias("latest_date")).select(
        "household_id", "latest_date", month_of(F.col("latest_date")).alias("latest_month")
    )


def monthly_category_totals(ledger: DataFrame, categories: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Signed total per (household, month, known category).

    A known category without dated rows for a household gets one placeholder
    row with month NULL and total 0, so that every household lists every
    category.
    """
    dim = CategoryDimension.from_frame(categories)
    rollup = monthly_rollup(ledger, materialize=True) if rollup is None else rollup
    used = rollup.where(F.col("month").isNotNull() & dim.is_known(F.col("category"))).select(
        "household_id", "month", "category", F.col("total").alias("monthly_total")
    )
    households = rollup.select("household_id").distinct()
    grid = dim.explode_for(households).select("household_id", "category")
    placeholders = grid.join(used.select("household_id", "category").distinct(), ["household_id", "category"], "left_anti")
    placeholders = placeholders.select(
        "household_id", F.lit(None).cast("date").alias("month"), "category", F.lit(0).cast(MONEY).alias("monthly_total")
    )
    out = used.unionByName(placeholders)
    return out.select(
        "household_id", "month", "category", dim.group_of(F.col("category")).alias("category_group"), "monthly_total"
    )


def _round_cents(x: Column) -> Column:
    return from_cents(F.round(x, 0))


def category_statistics(monthly_totals: DataFrame) -> DataFrame:
    """Statistics of the absolute monthly totals per (household, category).

    Continuous median and P85, mean and population standard deviation, each
    rounded half-up to cents; the number of months with a non-zero total;
    and the spread as a percentage of the mean, from the rounded values
    (NULL when the mean is 0). Months without rows are not filled in.
    """
    x = F.abs(F.col("monthly_total"))
    stats = monthly_totals.groupBy("household_id", "category", "category_group").agg(
        percentile_cents(cents(x), 0.5).alias("p50_monthly_sum"),
        percentile_cents(cents(x), 0.85).alias("p85_monthly_sum"),
        to_money(F.round(F.avg(x), 2)).alias("avg_monthly_sum"),
        _round_cents(F.stddev_pop(cents(x).cast("double"))).alias("stddev_monthly_sum"),
        F.count_if(F.col("monthly_total") != 0).alias("months_with_spending"),
    )
    ratio = F.try_divide(F.col("stddev_monthly_sum"), F.col("avg_monthly_sum")) * F.lit(100)
    variance = F.when(F.col("avg_monthly_sum") == 0, F.lit(None)).otherwise(F.round(ratio, 2).cast("double"))
    return stats.withColumn("avg_percent_variance", variance.cast("double"))


def newest_budgets(budgets: DataFrame) -> DataFrame:
    """The newest budget row per (household, category): latest ``set_at``, then greatest id.

    An aggregate keeping the maximum of (set_at, id, budget) rather than a
    window, so each key is reduced map-side without sorting its history.
    """
    newest = budgets.groupBy("household_id", "category").agg(
        F.max(F.struct("set_at", "id", "budget")).alias("b")
    )
    return newest.select("household_id", "category", F.col("b.budget").alias("budget"), F.col("b.set_at").alias("set_at"))


def current_budgets(budgets: DataFrame, categories: DataFrame, exclude=NO_BUDGET) -> DataFrame:
    """The current budget of each budgetable category per household, NULL if never set.

    One row per (household with budgets, known category not in ``exclude``).
    """
    dim = CategoryDimension.from_frame(categories)
    names = dim.names_except(exclude)
    newest = newest_budgets(budgets.where(F.col("category").isin(names) if names else F.lit(False)))
    grid = dim.explode_for(budgets.select("household_id").distinct(), names).select("household_id", "category")
    return grid.join(newest, ["household_id", "category"], "left").select(
        "household_id", "category", "budget", "set_at"
    )


def _period_sums(rollup: DataFrame, dim: CategoryDimension, period) -> DataFrame:
    start, _ = month_bounds(period)
    return rollup.where((F.col("month") == F.lit(start)) & dim.is_known(F.col("category"))).select(
        "household_id", "category", F.abs(F.col("total")).alias("period_sum")
    )


def month_category_totals(ledger: DataFrame, categories: DataFrame, period, rollup: DataFrame | None = None) -> DataFrame:
    """abs(signed total) of every known category in the period, per household; 0 without rows."""
    dim = CategoryDimension.from_frame(categories)
    households = (ledger if rollup is None else rollup).select("household_id").distinct()
    rollup = monthly_rollup(ledger.where(in_period(F.col("txn_date"), period))) if rollup is None else rollup
    grid = dim.explode_for(households)
    sums = _period_sums(rollup, dim, period)
    return grid.join(sums, ["household_id", "category"], "left").select(
        "household_id",
        "category",
        "category_group",
        to_money(F.coalesce(F.col("period_sum"), F.lit(0))).alias("specified_month_sum"),
    )


def _budget_lookup(budgets: DataFrame, dim: CategoryDimension, exclude) -> DataFrame:
    names = dim.names_except(exclude)
    kept = budgets.where(F.col("category").isin(names) if names else F.lit(False))
    return newest_budgets(kept).select("household_id", "category", "budget")


def budget_status(ledger: DataFrame, categories: DataFrame, budgets: DataFrame, period, exclude=NO_BUDGET) -> DataFrame:
    """The month's total of each category against its current budget, as a phrase."""
    dim = CategoryDimension.from_frame(categories)
    totals = month_category_totals(ledger, categories, period)
    joined = totals.join(_budget_lookup(budgets, dim, exclude), ["household_id", "category"], "left")
    return joined.select(
        "household_id",
        "category",
        "specified_month_sum",
        "budget",
        budget_phrase(F.col("specified_month_sum"), F.col("budget")).alias("budget_status"),
    )


SUMMARY_COLUMNS = [
    "household_id",
    "month",
    "category",
    "category_group",
    *STAT_COLUMNS[:4],
    "months_with_spending",
    "avg_percent_variance",
    "specified_month_sum",
    "budget",
    "budget_status",
]


def _finish_summary(df: DataFrame) -> DataFrame:
    return df.select(
        "household_id",
        "month",
        "category",
        "category_group",
        "p50_monthly_sum",
        "p85_monthly_sum",
        "avg_monthly_sum",
        "stddev_monthly_sum",
        F.col("months_with_spending").cast("bigint").alias("months_with_spending"),
        "avg_percent_variance",
        to_money(F.coalesce(F.col("period_sum"), F.lit(0))).alias("specified_month_sum"),
        F.col("budget").cast("int").alias("budget"),
        budget_phrase(to_money(F.coalesce(F.col("period_sum"), F.lit(0))), F.col("budget")).alias("budget_status"),
    )


def month_summary(
    ledger: DataFrame,
    categories: DataFrame,
    budgets: DataFrame,
    period,
    exclude_budgets=NO_BUDGET,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """The flagship report for one month.

    One row per (household in the ledger, known category): statistics of
    its absolute monthly totals over the whole history, the period's
    absolute total, the current budget (never for ``exclude_budgets``) and
    the budget status. NULL and unknown categories are ignored. A caller
    that already holds ``monthly_rollup(ledger)`` can pass it as ``rollup``.
    """
    dim = CategoryDimension.from_frame(categories)
    rollup = monthly_rollup(ledger, materialize=True) if rollup is None else rollup
    stats = category_statistics(monthly_category_totals(ledger, categories, rollup))
    sums = _period_sums(rollup, dim, period)
    start, _ = month_bounds(period)
    out = (
        stats.join(sums, ["household_id", "category"], "left")
        .join(_budget_lookup(budgets, dim, exclude_budgets), ["household_id", "category"], "left")
        .withColumn("month", F.lit(start))
    )
    return _finish_summary(out)


def month_summary_all_months(
    ledger: DataFrame,
    categories: DataFrame,
    budgets: DataFrame,
    exclude_budgets=NO_BUDGET,
) -> DataFrame:
    """The month summary for every household and every month of its ledger span, in one job.

    Statistics cover the whole history, so they repeat across a household's
    months; only the month, its total and the budget status vary. The
    budget is the household's current one. A household's span becomes a row per
    month only after the joins that could send it to every task: Spark takes such
    rows for as few as the spans.
    """
    dim = CategoryDimension.from_frame(categories)
    rollup = monthly_rollup(ledger, materialize=True)
    stats = category_statistics(monthly_category_totals(ledger, categories, rollup))
    spans = (
        rollup.where(F.col("month").isNotNull())
        .groupBy("household_id")
        .agg(F.min("month").alias("first"), F.max("month").alias("last"))
    )
    months = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
    sums = rollup.where(F.col("month").isNotNull() & dim.is_known(F.col("category"))).select(
        "household_id", "month", "category", F.abs(F.col("total")).alias("period_sum")
    )
    out = (
        stats.join(_budget_lookup(budgets, dim, exclude_budgets), ["household_id", "category"], "left")
        .join(spans, "household_id")
        .withColumn("month", months)
        .join(sums.hint("merge"), ["household_id", "month", "category"], "left")
    )
    return _finish_summary(out)
