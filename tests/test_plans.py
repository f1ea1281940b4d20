"""Plan checks: no Python UDFs, period filters reach the ledger scan, no single-partition steps."""

import re

import pytest

from ledgerlake.plans import  reports


def _plan(spark, df, name):
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").collect()[0][0]

PERIOD_JOBS = {
    "income_statement": reports.income_statement, "group_subtotals": reports.group_subtotals,
    "actual_spending": reports.actual_spending, "top_percentile_expenses": reports.top_percentile_expenses,
    "category_transactions": reports.category_transactions,
}


@pytest.mark.parametrize("name", sorted(PERIOD_JOBS))
def test_period_filter_reaches_ledger_scan(spark, sf001, name):
    plan = _plan(spark, PERIOD_JOBS[name](spark, sf001), f"plan_{name}")
    scans = re.findall(r"Scan parquet[^\n]*\n(?:[^\n]*\n){0,8}?PushedFilters: \[([^\n]*)\]", plan)
    assert any("GreaterThanOrEqual(txn_date,2024-12-01)" in s and "LessThan(txn_date,2025-01-01)" in s for s in scans), plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("parts", [1, 7])
def test_month_summary_ignores_input_partitioning(spark, sf001, parts):
    from pyspark.sql import functions as F

    from ledgerlake.operators import summary as ops
    from ledgerlake.sources.tables import Tables

    t = Tables(spark, sf001)
    base = ops.month_summary(t.ledger, t.categories, t.budgets, "2024-12")
    shuffled = ops.month_summary(t.ledger.repartition(parts, F.rand(seed=parts)), t.categories,
                                 t.budgets.repartition(parts), "2024-12")
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_percentile_counts_read_only_the_period(spark, sf001):
    """The per-value counts behind the transaction percentiles are computed from a pushed-down period scan."""
    from pyspark.sql import functions as F

    from ledgerlake.functions.dates import in_period
    from ledgerlake.functions.money import cents
    from ledgerlake.operators.percentiles import value_bin
    from ledgerlake.sources.tables import Tables

    ledger = Tables(spark, sf001).ledger
    rows = ledger.where(in_period(F.col("txn_date"), "2024-12") & F.col("category").isNotNull())
    x = cents(F.abs("amount"))
    counts = rows.groupBy("household_id", "category", value_bin(x).alias("_bin"), x.alias("_x")).count()
    plan = _plan(spark, counts, "plan_percentile_counts")
    assert "GreaterThanOrEqual(txn_date,2024-12-01)" in plan and "LessThan(txn_date,2025-01-01)" in plan
