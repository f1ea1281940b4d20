import datetime as dt
import re
from decimal import Decimal

import pytest

from ledgerlake.operators import insights as operators
from ledgerlake.sources.tables import table_schema


def _ledger(spark, rows):
    """Ledger rows from (household, date, description, category, amount), made up for the test."""
    full = [(i, h, "Card1", dt.date.fromisoformat(d) if d else None, x, c, "Sale", None if a is None else Decimal(a), "") for i, (h, d, x, c, a) in enumerate(rows, 1)]
    return spark.createDataFrame(full, table_schema("ledger"))


def test_budget_suggestions_by_hand(spark):
    ledger = _ledger(spark, [
        (1, "2024-12-01", "a", "Food", "-10.00"), (1, "2024-12-31", "b", "Food", "-20.00"), (1, "2024-11-05", "c", "Food", "-10.01"),
        (1, "2024-01-01", "d", "Food", None), (1, "2023-12-31", "e", "Food", "-999.00"), (1, "2024-12-01", "f", "Travel", "-5.00"),
        (1, None, "g", "Food", "-7.00"), (1, "2024-12-01", "h", None, "-5.00"),
    ])
    categories = spark.createDataFrame([("Food", "Discretionary"), ("Travel", "Discretionary")], table_schema("categories"))
    # Totals 0, 10.01 and 30.00: the P85 lies 0.7 of the way from the second to the third, at 24.003.
    assert [tuple(r) for r in operators.budget_suggestions(ledger, categories, "2024-12").collect()] == [(1, "Food", Decimal("24.00"), 24)]


def test_rule_audit_by_hand(spark):
    ledger = _ledger(spark, [(1, "2024-12-01", "Ride Cafe", "Dining", "-1.00"), (1, None, "RIDE", None, "-1.00"), (2, "2024-12-01", None, "Dining", "-1.00")])
    rules = spark.createDataFrame([(1, "cafe", "Dining"), (2, "Ride", "Travel"), (3, "*", "Home")], table_schema("rules"))
    got = {r.priority: (r.matches, r.decides, r.agrees) for r in operators.rule_audit(ledger, rules).collect()}
    assert got == {1: (1, 1, 1), 2: (2, 1, 0), 3: (0, 0, 0)}


def test_cash_flow_calendar_by_hand(spark):
    rent = [(1, f"2024-{m:02}-{d}", "RENT", None, "-80.00") for m, d in ((8, 31), (10, 30), (12, 31))]
    gym = [(1, f"2024-{m:02}-05", "GYM", "Health", "-30.00") for m in (7, 8, 12)]
    ended = [(1, f"2024-{m:02}-05", "OLD", "Health", "-30.00") for m in (7, 8, 9, 10)]
    lines = [("b", 2, "12/30/2024", "$1,00.00"), ("a", 3, "12/30/2024", "$90.00"), ("c", 2, "1/1/2025", "$5.00"), ("d", 2, "12/31/2024", "n/a")]
    bank = spark.createDataFrame([(p, n, 1, d, None, None, None, None, None, None, b) for p, n, d, b in lines], table_schema("bank_lines"))
    got = operators.cash_flow_calendar(_ledger(spark, rent + gym + ended), bank, "2025-02").collect()
    assert got == []  # nothing came in January
    got = operators.cash_flow_calendar(_ledger(spark, rent + gym + ended), bank, "2025-01").orderBy("expected_date").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("GYM", Decimal("30.00"), dt.date(2025, 1, 5), Decimal("60.00"), False),
        ("RENT", Decimal("80.00"), dt.date(2025, 1, 31), Decimal("-20.00"), True),
    ]
