import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.operators import summary


def _ledger(spark, rows):
    schema = "id bigint, household_id bigint, card string, txn_date date, description string, category string, type string, amount decimal(10,2), memo string"
    return spark.createDataFrame(rows, schema)


def _row(i, d, cat, amt, h=1):
    return (i, h, "Card1", d, f"row {i}", cat, "Sale", Decimal(amt), None)


@pytest.fixture
def small_case(spark):
    D = dt.date
    rows = [
        _row(1, D(2024, 1, 5), "Groceries", "-100.00"),
        _row(2, D(2024, 2, 5), "Groceries", "-200.00"),
        _row(3, D(2024, 3, 5), "Groceries", "-350.00"),
        _row(4, D(2024, 3, 6), "Groceries", "-52.50"),
        _row(5, D(2024, 1, 5), "Drink", "-10.00"),
        _row(6, D(2024, 3, 5), "Drink", "-20.08"),
        _row(7, D(2024, 2, 5), "Travel", "-500.00"),
        _row(8, D(2024, 2, 6), "Travel", "500.00"),
        _row(9, D(2024, 3, 7), "Travel", "80.00"),
        _row(10, D(2024, 3, 8), "Salary", "3000.00"),
        _row(11, D(2024, 3, 9), "Custom", "-40.00"),
        _row(12, D(2024, 3, 9), None, "-999.00"),
    ]
    cats = spark.createDataFrame(
        [("Groceries", "Non-discretionary"), ("Drink", "Discretionary"), ("Travel", "Discretionary"),
         ("Salary", "Revenue"), ("Home", "Non-discretionary")],
        "category string, category_group string",
    )
    ts = dt.datetime
    budgets = spark.createDataFrame(
        [(1, 1, "Groceries", 300, ts(2024, 1, 1)), (2, 1, "Groceries", 400, ts(2024, 2, 1)),
         (3, 1, "Drink", 25, ts(2024, 1, 1)), (4, 1, "Travel", 100, ts(2024, 1, 1)), (5, 1, "Home", 0, ts(2024, 1, 1))],
        "id bigint, household_id bigint, category string, budget int, set_at timestamp_ntz",
    )
    return _ledger(spark, rows), cats, budgets


def test_month_summary_small_case(small_case):
    ledger, cats, budgets = small_case
    out = {r.category: r for r in summary.month_summary(ledger, cats, budgets, "2024-03").collect()}
    assert len(out) == 5
    g = out["Groceries"]
    assert (g.p50_monthly_sum, g.p85_monthly_sum, g.avg_monthly_sum, g.stddev_monthly_sum) == (
        Decimal("200.00"), Decimal("341.75"), Decimal("234.17"), Decimal("125.84"))
    assert g.months_with_spending == 3 and g.avg_percent_variance == 53.74
    assert g.specified_month_sum == Decimal("402.50") and g.budget == 400
    assert g.budget_status == "Over budget by $3"
    t = out["Travel"]
    assert (t.p50_monthly_sum, t.p85_monthly_sum, t.avg_monthly_sum, t.stddev_monthly_sum) == (
        Decimal("40.00"), Decimal("68.00"), Decimal("40.00"), Decimal("40.00"))
    assert t.months_with_spending == 1 and t.budget is None and t.budget_status == ""
    d = out["Drink"]
    assert (d.p50_monthly_sum, d.p85_monthly_sum, d.stddev_monthly_sum) == (
        Decimal("15.04"), Decimal("18.57"), Decimal("5.04"))
    assert d.avg_percent_variance == 33.51 and d.budget_status == "Under budget by $5"
    h = out["Home"]
    assert h.months_with_spending == 0 and h.avg_percent_variance is None
    assert h.budget_status == "On budget" and h.specified_month_sum == Decimal("0.00")
    s = out["Salary"]
    assert s.budget is None and s.specified_month_sum == Decimal("3000.00")


def test_all_months_agrees_with_single_month(small_case):
    ledger, cats, budgets = small_case
    allm = summary.month_summary_all_months(ledger, cats, budgets)
    assert allm.count() == 3 * 5
    march = allm.where("month = DATE'2024-03-01'").drop("month").collect()
    single = summary.month_summary(ledger, cats, budgets, "2024-03").drop("month").collect()
    assert sorted(march) == sorted(single)


def test_latest_period_null_dates(spark):
    ledger = _ledger(spark, [_row(1, None, "Drink", "-1.00", h=5), _row(2, dt.date(2024, 5, 9), "Drink", "-1.00", h=6)])
    got = {r.household_id: r for r in summary.latest_period(ledger).collect()}
    assert got[5].latest_date is None and got[5].latest_month is None
    assert got[6].latest_month == dt.date(2024, 5, 1)


def test_top_percentile_ties_and_single_rows(spark):
    from ledgerlake.operators.outliers import top_percentile_expenses

    D = dt.date
    rows = [_row(k, D(2024, 3, 1 + k % 20), "Shopping", f"-{k}.00") for k in range(1, 22)]
    rows.append(_row(30, D(2024, 3, 2), "Drink", "-5.00", h=2))
    rows += [_row(40 + i, D(2024, 3, 3), "Drink", "-7.00", h=3) for i in range(3)]
    got = sorted((r.household_id, r.abs_amount) for r in top_percentile_expenses(_ledger(spark, rows), "2024-03").collect())
    # 21 rows: ranks 0.95 and 1.0 are kept (20.00 and 21.00); one row and all-tied rows give nothing.
    assert got == [(1, Decimal("20.00")), (1, Decimal("21.00"))]
