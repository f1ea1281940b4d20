"""Whole statement files: nothing is lost, and unreadable ones are named (all small files made up for the test)."""

import csv
import io
import tempfile

import pytest
from ledgerlake.sources.statements import open_statement_files, statement_lines
from ledgerlake.sources.tables import Tables, table_schema

HEADER = "Transaction Date,Description,Category,Type,Amount"
WIDE = ",".join(f"Extra {i}" for i in range(40))
FILES = {
    "a/Card1_x.csv": f'{WIDE},{HEADER}\r\n{"," * 40}1/2/2024,"CAFE ""BLUE"", 2\r\nnd floor",Food,Sale,-4.50\r\n\r\n',
    "a/Card2_x.csv": 'Amount,Type,Category,Description,Transaction Date,Memo\n-1.00,Sale,"",SHOP,"1/3/2024"\n-2.00,Sale,Food,,1/4/2024,note',
    "b/none.csv": "\r\n\n",
    "b/open.csv": f'{HEADER}\n1/2/2024,"CAFE,Food,Sale,-4.50\n',
    "b/lacks.csv": "Transaction Date,description,Category,Type,Amount\n1/2/2024,CAFE,Food,Sale,-4.50\n",
    "b/wide.csv": f"{HEADER}\n1/2/2024,CAFE,Food,Sale,-4.50,\n",
    "b/bare.csv": HEADER,
}


@pytest.fixture
def files(spark):
    return spark.createDataFrame([(p, 1, "card", c) for p, c in FILES.items()], table_schema("statement_files"))


def test_fields_and_reasons(files):
    opened = open_statement_files(files)
    reasons = {r.path: r.reason for r in opened.collect()}
    assert reasons == {
        "a/Card1_x.csv": None, "a/Card2_x.csv": None, "b/bare.csv": None, "b/none.csv": "empty", "b/open.csv": "open quote",
        "b/lacks.csv": "missing column", "b/wide.csv": "too many fields",
    }
    got = {(r.source_path, r.line_no): r for r in statement_lines(opened, "card").collect()}
    assert set(got) == {("a/Card1_x.csv", 1), ("a/Card2_x.csv", 1), ("a/Card2_x.csv", 2)}
    first, second, third = (got[k] for k in sorted(got))
    assert (first.transaction_date, first.description, first.amount) == ("1/2/2024", 'CAFE "BLUE", 2\r\nnd floor', "-4.50")
    assert (second.transaction_date, second.category, second.memo, second.amount) == ("1/3/2024", None, None, "-1.00")
    assert (third.description, third.memo) == (None, "note")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_fields_as_a_csv_reader(spark, data_root, scale):
    table = Tables(spark, f"{data_root}/{scale}").statement_files
    opened = open_statement_files(table)
    readable = {r.path for r in opened.where("reason IS NULL").select("path").collect()}
    names = {"card": ("Transaction Date", "Description", "Amount", "Memo"), "bank": ("Date", "Description", "Withdrawal", "Deposit")}
    columns = {"card": ("transaction_date", "description", "amount", "memo"), "bank": ("date", "description", "withdrawal", "deposit")}
    for layout in ("card", "bank"):
        want = []
        for r in table.where(f"layout = '{layout}'").collect():
            if r.path in readable:
                rows = [x for x in csv.reader(io.StringIO(r.content, newline="")) if x]
                for n, row in enumerate(rows[1:], 1):
                    values = dict(zip(rows[0], row))
                    want.append((r.path, n, *(values.get(x) or None for x in names[layout])))
        got = [tuple(r) for r in statement_lines(opened, layout).select("source_path", "line_no", *columns[layout]).collect()]
        assert len(want) > 0 and sorted(got, key=repr) == sorted(want, key=repr)
