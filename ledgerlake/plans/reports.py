"""Report jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.constants import DEFAULT_PERIOD
from ledgerlake.operators import outliers, reports
from ledgerlake.operators import summary as summary_ops
from ledgerlake.sources.tables import Tables


def income_statement(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Group subtotals as columns and net income per household for one month."""
    t = Tables(spark, data_dir)
    return reports.income_statement(t.ledger, t.categories, period)


def net_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net income per household and month over each household's span."""
    return reports.net_income(Tables(spark, data_dir).ledger)


def group_subtotals(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Signed subtotal per category group for one month."""
    t = Tables(spark, data_dir)
    return reports.group_subtotals(t.ledger, t.categories, period)


def actual_spending(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Signed total per stored category for one month."""
    return reports.actual_spending(Tables(spark, data_dir).ledger, period)


def category_transactions(
    spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, category: str = "Groceries"
) -> DataFrame:
    """Drill-down into one category's transactions of a month, newest first."""
    return reports.category_transactions(Tables(spark, data_dir).ledger, period, category)


def vendor_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows matching each vendor request's text."""
    t = Tables(spark, data_dir)
    return reports.vendor_transactions(t.ledger, t.edit_requests)


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows flagged for review."""
    t = Tables(spark, data_dir)
    return reports.flagged_transactions(t.ledger, t.flags)


def lookup_vendor_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped category of each vendor named in a request."""
    t = Tables(spark, data_dir)
    return reports.lookup_vendor_category(t.edit_requests, t.vendor_map)


def spending_profile(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Chart data of non-revenue categories for one month."""
    t = Tables(spark, data_dir)
    return reports.spending_profile(summary_ops.month_summary(t.ledger, t.categories, t.budgets, period))


def rank_overspend(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Non-routine categories ranked by month sum above median."""
    t = Tables(spark, data_dir)
    return reports.rank_overspend(summary_ops.month_summary(t.ledger, t.categories, t.budgets, period))


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excluded, unknown and known rows per household and month."""
    t = Tables(spark, data_dir)
    return reports.category_coverage(t.ledger, t.categories)


def spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each used category's total."""
    t = Tables(spark, data_dir)
    return reports.spending_trend(t.ledger, t.categories)


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges repeating in at least three months."""
    return reports.recurring_charges(Tables(spark, data_dir).ledger)


def near_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows equal up to description case, spacing or card."""
    return reports.near_duplicate_transactions(Tables(spark, data_dir).ledger)


def budget_adherence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's category totals against the budget then in force."""
    t = Tables(spark, data_dir)
    return reports.budget_adherence_history(t.ledger, t.budgets, t.categories)


def category_percentile(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """P85 of transaction size per household and category for one month."""
    return outliers.category_percentile(Tables(spark, data_dir).ledger, period)


def overall_percentile(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """P90 of transaction size over non-routine categories per household."""
    return outliers.overall_percentile(Tables(spark, data_dir).ledger, period)


def transactions_above(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Rows strictly above their category's P85."""
    return outliers.transactions_above(Tables(spark, data_dir).ledger, period)


def recurrence_counts(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """How often each row of the month recurs on other dates."""
    return outliers.recurrence_counts(Tables(spark, data_dir).ledger, period)


def top_percentile_expenses(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """The month's expenses in the top five percent by percent rank."""
    return outliers.top_percentile_expenses(Tables(spark, data_dir).ledger, period)


def extraordinary_spending(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """One-off expenses large for their category and overall."""
    t = Tables(spark, data_dir)
    return outliers.extraordinary_spending(t.ledger, t.categories, period)


def outlier_total(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Total size of both outlier reports per household."""
    t = Tables(spark, data_dir)
    return outliers.outlier_total(
        outliers.extraordinary_spending(t.ledger, t.categories, period),
        outliers.top_percentile_expenses(t.ledger, period),
    )


def annual_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end totals per category, group and overall, for each month and the whole year."""
    t = Tables(spark, data_dir)
    return reports.annual_statement(t.ledger, t.categories)
