"""End-to-end import from CSV statement files written by the test (all content made up for the test)."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from ledgerlake.sources.statements import read_bank_csv, read_card_csv

CARD_CSV = """Transaction Date,Post Date,Description,Category,Type,Amount,Memo
03/01/2024,03/02/2024,Ride Cafe,Food & Drink,Sale,-4.50,
03/01/2024,03/02/2024,Ride Cafe,Food & Drink,Sale,-4.50,
3/2/2024,3/3/2024,NET *FI 88,Shopping,Sale,-30.00,
03/03/2024,03/04/2024,CITY WATER,Bills & Utilities,Sale,-60.00,
03/04/2024,03/05/2024,CORNER SHOP,Groceries,Sale,-12.00,
03/05/2024,03/06/2024,BARBER,Personal,Sale,-25.00,
03/06/2024,03/06/2024,AUTOMATIC PAYMENT - THANK,,Payment,500.00,
02/30/2024,03/01/2024,CORNER SHOP,Groceries,Sale,-1.00,
"""
BANK_CSV = """Date,Status,Type,CheckNumber,Description,Withdrawal,Deposit,RunningBalance
03/01/2024,Posted,ACH,,ACME PAYROLL,,"$3,000.00",
03/06/2024,Posted,ACH,,Chase Credit Crd,$500.00,,
03/07/2024,Posted,TRANSFER,,TO BROKERAGE,$100.00,,
03/08/2024,Posted,,,LOAN TO FRIEND,$40.00,,
"""


@pytest.fixture
def statement_files():
    root = tempfile.mkdtemp(prefix="landing-")
    folder = os.path.join(root, "b000", "h1")
    os.makedirs(folder)
    card = os.path.join(folder, "Card1234_march.csv")
    bank = os.path.join(folder, "bank_2024-03.csv")
    with open(card, "w") as f:
        f.write(CARD_CSV)
    with open(bank, "w") as f:
        f.write(BANK_CSV)
    return card, bank


@pytest.fixture
def dims(spark):
    rules = spark.createDataFrame(
        [(1, "CAFE", "Drink"), (2, "RIDE", "Transportation"), (3, "NET *FI", "Monthly fixed cost")],
        "priority int, keyword string, category string")
    ts = dt.datetime(2024, 1, 1)
    overrides = spark.createDataFrame(
        [(1, "CITY WATER", "Home", ts), (1, "ACME PAYROLL", "Salary", ts), (1, "LOAN TO FRIEND", "EXCLUDE", ts),
         (1, "LOAN TO FRIEND", "EXCLUDE", ts)],
        "household_id bigint, description string, category string, answered_at timestamp_ntz")
    return rules, overrides


def _empty_ledger(spark):
    return spark.createDataFrame([], "id bigint, household_id bigint, card string, txn_date date, description string, "
                                     "category string, type string, amount decimal(10,2), memo string")


LEDGER_CSV = """Card,Transaction Date,Description,Household,Category,Type,Amount,Memo
Card1,1/5/2024,CORNER SHOP,1,Groceries,Sale,-12.00,
Card1,1/5/2024,CORNER SHOP,1,Groceries,Sale,-12.00,second copy
,2/1/2024,manual fix,1,Home,,-5.00,
,2/1/2024,manual fix,1,Home,,-5.00,
Card1,13/1/2024,BAD DATE,1,Home,Sale,-1.00,
Card1,1/6/2024,BAD AMOUNT,1,Home,Sale,"1,000.00",
"""


def test_card_label_from_file_name_with_space(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="landing-"), "b001", "h7")
    os.makedirs(folder)
    path = os.path.join(folder, "Card 3487_statement.csv")
    with open(path, "w") as f:
        f.write("Transaction Date,Description,Category,Type,Amount,Memo\n11/01/2024,PIXEL PIZZA CO #8739,Food & Drink,Sale,-53.89,\n")
    bare = os.path.join(folder, "Card9999.csv")
    with open(bare, "w") as f:
        f.write("Description,Amount,Transaction Date,Type,Category\nTAPHOUSE,-4.00,1/2/2024,Sale,\n")
    from ledgerlake.sources.statements import parse_card_lines

    rows = {r.description: r for r in parse_card_lines(read_card_csv(spark, [path, bare])).collect()}
    assert rows["PIXEL PIZZA CO #8739"].card == "Card 3487"
    assert rows["PIXEL PIZZA CO #8739"].household_id == 7
    assert rows["PIXEL PIZZA CO #8739"].source_path.endswith("Card 3487_statement.csv")
    # Columns bind by header name; a file without '_' keeps its whole name; a missing memo reads as ''.
    assert rows["TAPHOUSE"].card == "Card9999.csv" and rows["TAPHOUSE"].amount == Decimal("-4.00")
    assert rows["TAPHOUSE"].memo == "" and rows["TAPHOUSE"].txn_date == dt.date(2024, 1, 2)


def test_quarantine_reasons(spark, statement_files):
    from ledgerlake.sources.statements import quarantine_bank_lines, quarantine_card_lines

    card_path, bank_path = statement_files
    bad = quarantine_card_lines(read_card_csv(spark, [card_path])).collect()
    assert [(r.line_no, r.reason) for r in bad] == [(9, "unreadable date 02/30/2024")]
    assert quarantine_bank_lines(read_bank_csv(spark, [bank_path])).count() == 0
