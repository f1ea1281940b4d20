"""Bank balances, card payments, table versions, budget history and the annual statement."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.operators import bank_checks, versions
from ledgerlake.plans import checks


def _lines(spark, rows):
    """Lines (path, number, household, day of March, amount, balance), made up for the test."""
    full = [(p, n, h, dt.date(2024, 3, d), Decimal(a), None if b is None else Decimal(b)) for p, n, h, d, a, b in rows]
    return spark.createDataFrame(full, "source_path string, line_no int, household_id bigint, txn_date date, amount decimal(10,2), balance decimal(18,2)")


def test_lost_lines_break_the_balance(spark):
    lines = _lines(spark, [("a", 4, 1, 1, "10", None), ("a", 3, 1, 1, "-3", None), ("a", 2, 1, 5, "5", None), ("b", 2, 1, 5, "1", None), ("b", 1, 1, 9, "2", None), ("a", 1, 2, 1, "7", None)])
    balanced = bank_checks.with_running_balance(lines)
    assert {(r.source_path, r.line_no, r.household_id): int(r.balance) for r in balanced.collect()} == {
        ("a", 4, 1): 10, ("a", 3, 1): 7, ("a", 2, 1): 12, ("b", 2, 1): 13, ("b", 1, 1): 15, ("a", 1, 2): 7,
    }
    assert bank_checks.balance_breaks(balanced).count() == 0
    # Without two neighbouring lines, only the line after them differs, by their sum.
    found = bank_checks.balance_breaks(balanced.where("not (household_id = 1 and line_no in (2, 3) and source_path = 'a')")).collect()
    assert [(r.source_path, r.line_no, int(r.difference)) for r in found] == [("b", 2, 2)]


def test_own_balances_of_statements(spark, sf001):
    found = checks.bank_balance_breaks(spark, sf001)
    assert found.count() > 0 and found.where("difference = 0 or difference is null").count() == 0


def test_payments_pair_one_to_one(spark):
    bank = _lines(spark, [("b", i, 1, d, "-500", None) for i, d in enumerate([1, 2, 9, 20, 21])] + [("b", 9, 2, 1, "-500", None), ("b", 10, 1, 1, "-501", None)]).drop("balance")
    card = _lines(spark, [("c", i, 1, d, "500", None) for i, d in enumerate([6, 7, 7, 15, 27])] + [("c", 8, 2, 7, "500", None), ("c", 9, 1, 2, "-500", None)]).drop("balance")
    cards = card.selectExpr("*", "if(line_no = 2, 'B', 'A') card").unionByName(card.where("line_no = 0").selectExpr("*", "'A' card").replace("c", "d", "source_path"))
    found = {r.line_no: (r.card_path, r.card_line_no) for r in bank_checks.match_payments(bank, cards).collect()}
    assert found == {0: ("c", 0), 1: ("c", 1), 2: ("c", 2), 3: ("c", 3), 4: (None, None), 9: (None, None), 10: (None, None)}


def test_pairs_of_statements(spark, sf001):
    found = checks.card_payment_partners(spark, sf001)
    partners = found.where("card_path is not null").select("card_path", "card_line_no")
    assert found.count() > 0 and partners.count() == partners.distinct().count()


def test_versions_differ_where_rows_do(spark):
    old = spark.createDataFrame([(i, "a", None) for i in range(40)] + [(100, "", None), (None, "x", "y")], "id bigint, b string, c string")
    new = spark.createDataFrame([(i, "a", None) for i in range(40) if i != 7] + [(100, None, ""), (101, "n", "n")], "id bigint, b string, c string")
    found = versions.compare_versions(old, new, ids_per_range=10)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(7, "deleted", None, None, None), (101, "inserted", None, None, None), (100, "changed", "b", "", None), (100, "changed", "c", None, "")], key=str
    )
    assert versions.compare_versions(old, old).count() == 0
    back = {(r.id, r.change): (r.new_value, r.old_value) for r in versions.compare_versions(new, old).collect()}
    assert back[7, "inserted"] == (None, None) and back[101, "deleted"] == (None, None)


def test_changes_between_stored_ledgers(spark, sf001):
    path = f"{sf001}/ledger.parquet"
    assert checks.ledger_changes(spark, path, path).count() == 0


def test_only_differing_rows_of_versions_are_joined(spark):
    rows = [(i, "a", None) for i in range(-70, 200)]
    old = spark.createDataFrame(rows, "id long, x string, y string")
    new = spark.createDataFrame([(-64, "a", "a"), (-63, None, None), (130, "b", None), (500, "a", None), *(r for r in rows if r[0] not in (-64, -63, 130, 7))], old.schema)
    before, after = versions._rows_that_differ(old, new, "id")
    assert sorted(r.id for r in before.collect()) == [-64, -63, 7, 130]
    assert sorted(r.id for r in after.collect()) == [-64, -63, 130, 500]
