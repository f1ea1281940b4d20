import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from ledgerlake.plans import load


def test_seed_dimension_job(spark):
    existing = spark.createDataFrame([("Home", "Non-discretionary")], "category string, category_group string")
    batch = spark.createDataFrame([("Home", "Misc", 1), ("Pets", "Misc", 2)], "category string, category_group string, pos int")
    out = load.run_seed_dimension(existing, batch, "category", "category_group", "pos", tempfile.mkdtemp() + "/dim")
    table = {r.category: r.category_group for r in spark.read.parquet(out["table"]).collect()}
    assert table == {"Home": "Non-discretionary", "Pets": "Misc"}


def test_append_job(spark):
    schema = "id bigint, household_id bigint, card string, txn_date date, description string, category string, type string, amount decimal(10,2), memo string"
    ledger = spark.createDataFrame([(5, 1, "C", dt.date(2024, 1, 2), "A", "Home", "Sale", Decimal("-1.00"), None)], schema)
    batch = spark.createDataFrame(
        [(1, 1, "C", dt.date(2024, 1, 2), "A", "Home", "Sale", Decimal("-1.00"), None),
         (2, 1, "C", dt.date(2024, 1, 3), "B", "Home", "Sale", Decimal("-2.00"), None)],
        "pos bigint, household_id bigint, card string, txn_date date, description string, category string, "
        "type string, amount decimal(10,2), memo string")
    path = load.run_append(ledger, batch, ["pos"], tempfile.mkdtemp() + "/ledger")
    rows = {r.id: r.description for r in spark.read.parquet(path).collect()}
    assert rows == {5: "A", 6: "B"}
