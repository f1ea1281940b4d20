"""Month-summary jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.constants import DEFAULT_PERIOD
from ledgerlake.operators import summary as ops
from ledgerlake.sources.tables import Tables


def month_summary(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Category statistics, month total, budget and status per household for one month."""
    t = Tables(spark, data_dir)
    return ops.month_summary(t.ledger, t.categories, t.budgets, period)


def month_summary_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month summary for every household and month of its ledger span."""
    t = Tables(spark, data_dir)
    return ops.month_summary_all_months(t.ledger, t.categories, t.budgets)


def monthly_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed total per household, month and known category, with placeholders."""
    t = Tables(spark, data_dir)
    return ops.monthly_category_totals(t.ledger, t.categories)


def category_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """History statistics of absolute monthly totals per household and category."""
    t = Tables(spark, data_dir)
    return ops.category_statistics(ops.monthly_category_totals(t.ledger, t.categories))


def month_category_totals(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """abs(total) of every known category in one month per household."""
    t = Tables(spark, data_dir)
    return ops.month_category_totals(t.ledger, t.categories, period)


def current_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest budget of each budgetable category per household."""
    t = Tables(spark, data_dir)
    return ops.current_budgets(t.budgets, t.categories)


def budget_status(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Month total against current budget, as a phrase."""
    t = Tables(spark, data_dir)
    return ops.budget_status(t.ledger, t.categories, t.budgets, period)


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each household's latest transaction date and month."""
    return ops.latest_period(Tables(spark, data_dir).ledger)
