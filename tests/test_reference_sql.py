"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from ledgerlake.plans import reports, summary
from ledgerlake.sqlref import reference_sql, reference_sql_files
from tests.oracle import assert_same_rows

JOBS = {
    "month_summary": summary.month_summary,
    "top_percentile_expenses": reports.top_percentile_expenses,
    "recurrence_counts": reports.recurrence_counts,
    "extraordinary_spending": reports.extraordinary_spending,
    "income_statement": reports.income_statement,
    "net_income": reports.net_income,
    "spending_trend": reports.spending_trend,
    "budget_adherence_history": reports.budget_adherence_history,
    "near_duplicate_transactions": reports.near_duplicate_transactions,
    "recurring_charges": reports.recurring_charges,
    "category_coverage": reports.category_coverage,
}


@pytest.mark.parametrize("name", sorted(n for n in reference_sql_files() if n in JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(JOBS[name](spark, folder), reference_sql(name), folder)
