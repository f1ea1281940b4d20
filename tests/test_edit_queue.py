import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import edits
from ledgerlake.operators.edit_queue import apply_edit_requests
from ledgerlake.plans import close
from ledgerlake.sources.tables import Tables
from tests.test_edits import LEDGER, _req


def test_queue_applies_mixed_requests_in_order(spark):
    ledger = spark.createDataFrame(
        [(1, 1, "C", dt.date(2024, 1, 31), "A_B MART", "Shopping", "Sale", Decimal("-90.00"), "m"),
         (2, 1, "C", dt.date(2024, 1, 5), "OTHER", "Home", "Sale", Decimal("-10.00"), None)], LEDGER)
    flags = spark.createDataFrame([(2, dt.datetime(2024, 1, 6))], "transaction_id bigint, created_at timestamp_ntz")
    vmap = spark.createDataFrame([], "id bigint, household_id bigint, vendor string, category string")
    budgets = spark.createDataFrame([], "id bigint, household_id bigint, category string, budget int, set_at timestamp_ntz")
    cats = spark.createDataFrame([("Home", "Non-discretionary"), ("Shopping", "Discretionary")], "category string, category_group string")
    req = _req(spark, [
        dict(request_id=1, action="recategorize", transaction_id=1, category="Home"),
        dict(request_id=2, action="set_memo", transaction_id=1, memo="fresh"),
        dict(request_id=3, action="recategorize_vendor", household_id=1, vendor="A_B", category="Shopping"),
        dict(request_id=4, action="amortize", transaction_id=1, months=3),
        dict(request_id=5, action="flag", transaction_id=1),
        dict(request_id=6, action="flag", transaction_id=1),
        dict(request_id=7, action="recategorize", transaction_id=2, category="Shopping"),
        dict(request_id=8, action="set_budget", household_id=1, category="Home", amount=Decimal("12.90")),
        dict(request_id=9, action="recategorize", transaction_id=42, category="Home"),
    ])
    res = apply_edit_requests(ledger, flags, vmap, budgets, cats, req)
    rows = {r.id: r for r in res.ledger.collect()}
    assert rows[1].category == "Shopping" and rows[1].amount == Decimal("-30.00")
    assert rows[1].memo == "fresh. Recategorized by user from Home 1/3 amortized transaction."
    new = sorted((r for r in rows.values() if r.id > 2), key=lambda r: r.id)
    assert [(r.id, r.txn_date, r.amount) for r in new] == [
        (3, dt.date(2024, 2, 29), Decimal("-30.00")), (4, dt.date(2024, 3, 31), Decimal("-30.00"))]
    # Flag twice: second is already flagged; recategorize unflags id 2.
    assert {r.transaction_id for r in res.flags.collect()} == {1}
    out = {r.request_id: (r.status, r.reason) for r in res.outcomes.collect()}
    assert out[5][0] == "flagged" and out[6][0] == "already flagged"
    assert out[9] == ("refused", "unknown transaction id")
    assert [r.budget for r in res.budgets.collect()] == [12]


def test_queue_matches_single_action_operator(spark, sf001):
    t = Tables(spark, sf001)
    res = close.edit_queue(spark, sf001)
    req = t.edit_requests
    # Ids touched only by recategorize requests must match the recategorize operator.
    others = req.where(F.col("action").isin("set_amount", "set_memo", "amortize")).select(F.col("transaction_id").alias("id"))
    vendor_hit = edits.vendor_matches(t.ledger, req).select("id")
    single = edits.recategorize(t.ledger, t.flags, req).join(others, "id", "left_anti").join(vendor_hit, "id", "left_anti")
    got = res.ledger.join(single.select("id"), "id", "left_semi").select("id", "category", "memo")
    assert single.count() > 0
    assert got.exceptAll(single.select("id", "category", "memo")).count() == 0


def _one_at_a_time(ledger, requests):
    """The ledger after each request in turn, in plain Python; ids of new rows follow the requests."""
    rows, stored = {r[0]: dict(zip(COLUMNS, r)) for r in ledger}, {r[0] for r in ledger}
    refused = set()

    def recategorize(row, category):
        row["memo"] = (row["memo"] or "") + f". Recategorized by user from {row['category']}" + ("" if category else f". Set to NULL by user from {row['category']}")
        row["category"] = category

    for r in sorted(requests, key=lambda r: r["request_id"]):
        row = rows.get(r.get("transaction_id")) if r.get("transaction_id") in stored else None
        if r["action"] == "recategorize":
            recategorize(row, r["category"])
        elif r["action"] == "set_amount":
            row["amount"] = r["amount"]
        elif r["action"] == "recategorize_vendor":
            for other in rows.values():
                if other["household_id"] == r["household_id"] and r["vendor"] in (other["description"] or ""):
                    recategorize(other, r["category"])
        elif r["action"] == "adjust":
            new = dict.fromkeys(COLUMNS) | {"id": max(rows) + 1, "txn_date": r["month"]}
            rows[new["id"]] = new | {x: r.get(x) for x in ("household_id", "description", "category", "amount")}
        elif row["txn_date"] is None or row["amount"] is None:
            refused.add(r["request_id"])
        else:
            n, first = r["months"], row["txn_date"]
            row["amount"] = row["amount"] / n
            for k in range(2, n + 1):
                memo = f" {k}/{n} amortized transaction. Original transaction ID: {row['id']}"
                new = row | {"id": max(rows) + 1, "type": None, "memo": memo, "txn_date": first.replace(month=first.month + k - 1)}
                rows[new["id"]] = new
            row["memo"] = (row["memo"] or "") + f" 1/{n} amortized transaction."
    return rows, refused


COLUMNS = ["id", "household_id", "card", "txn_date", "description", "category", "type", "amount", "memo"]


def test_queue_equals_one_request_at_a_time(spark):
    day = dt.date(2024, 1, 5)
    rows = [
        (1, 1, "C", day, "GYM CLUB", "Home", "Sale", Decimal("-90.00"), "m"), (2, 1, "C", None, "GYM", "Home", "Sale", Decimal("-10.00"), None),
        (3, 1, "C", day, "GYM", None, "Sale", None, None), (4, 2, "C", day, "GYM", "Home", "Sale", Decimal("-8.00"), ""), (5, 1, "C", day, None, "Home", "Sale", None, None),
    ]
    requests = [
        dict(request_id=1, action="recategorize_vendor", household_id=1, vendor="GYM", category="Shopping"),
        dict(request_id=2, action="amortize", transaction_id=1, months=3),
        dict(request_id=3, action="adjust", household_id=1, month=dt.date(2024, 3, 1), description="GYM refund", category="Home", amount=Decimal("5.00")),
        dict(request_id=4, action="recategorize_vendor", household_id=1, vendor="GYM", category=None),
        dict(request_id=5, action="amortize", transaction_id=2, months=2),
        dict(request_id=6, action="amortize", transaction_id=3, months=2),
        dict(request_id=7, action="set_amount", transaction_id=5, amount=Decimal("-6.00")),
        dict(request_id=8, action="amortize", transaction_id=5, months=2),
        dict(request_id=9, action="recategorize_vendor", household_id=1, vendor="CLUB", category="Home"),
        dict(request_id=10, action="adjust", household_id=1, month=dt.date(2024, 4, 1), description="GYM CLUB", category="Home", amount=Decimal("1.00")),
        dict(request_id=11, action="recategorize", transaction_id=4, category="Shopping"),
    ]
    expected, refused = _one_at_a_time(rows, requests)
    flags = spark.createDataFrame([], "transaction_id bigint, created_at timestamp_ntz")
    vendor_map = spark.createDataFrame([], "id bigint, household_id bigint, vendor string, category string")
    budgets = spark.createDataFrame([], "id bigint, household_id bigint, category string, budget int, set_at timestamp_ntz")
    categories = spark.createDataFrame([("Home", "Non-discretionary"), ("Shopping", "Discretionary")], "category string, category_group string")
    got = apply_edit_requests(spark.createDataFrame(rows, LEDGER), flags, vendor_map, budgets, categories, _req(spark, requests))
    assert {r.id: r.asDict() for r in got.ledger.collect()} == expected
    assert {r.request_id for r in got.outcomes.where("status = 'refused'").collect()} == refused == {5, 6}
