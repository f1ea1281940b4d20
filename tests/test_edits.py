import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.operators import edits, vendors
from ledgerlake.plans import edits as plans
from ledgerlake.sources.tables import Tables

JOBS = {
    "recategorize": plans.recategorize,
    "recategorize_vendor": plans.recategorize_vendor,
    "flag_transactions": plans.flag_transactions,
    "unflag_transactions": plans.unflag_transactions,
    "update_transactions": plans.update_transactions,
    "set_budgets": plans.set_budgets,
    "add_adjustments": plans.add_adjustments,
    "upsert_vendor_map": plans.upsert_vendor_map,
    "amortize_transactions": plans.amortize_transactions,
}


LEDGER = "id bigint, household_id bigint, card string, txn_date date, description string, category string, type string, amount decimal(10,2), memo string"
REQ = ("request_id bigint, requested_at timestamp_ntz, action string, transaction_id bigint, household_id bigint, "
       "vendor string, category string, amount decimal(10,2), memo string, months int, month date, description string")


def _req(spark, rows):
    full = []
    for r in rows:
        base = dict(request_id=None, requested_at=dt.datetime(2024, 5, 1), action=None, transaction_id=None, household_id=None,
                    vendor=None, category=None, amount=None, memo=None, months=None, month=None, description=None)
        base.update(r)
        full.append(tuple(base.values()))
    return spark.createDataFrame(full, REQ)


@pytest.fixture
def shop(spark):
    rows = [(1, 1, "C", dt.date(2024, 1, 31), "A_B MART", "Shopping", "Sale", Decimal("-100.00"), None),
            (2, 1, "C", dt.date(2024, 1, 5), "AXB MART", "Shopping", "Sale", Decimal("-10.00"), None),
            (3, 1, "C", dt.date(2024, 1, 6), "a_b mart", "Shopping", "Sale", Decimal("-10.00"), None)]
    flags = spark.createDataFrame([(i, dt.datetime(2024, 2, 1)) for i in (1, 2, 3)], "transaction_id bigint, created_at timestamp_ntz")
    return spark.createDataFrame(rows, LEDGER), flags


def test_recategorize_notes_and_unflags(spark, shop):
    ledger, flags = shop
    req = _req(spark, [dict(request_id=1, action="recategorize", transaction_id=1, category="Home"),
                       dict(request_id=2, action="recategorize", transaction_id=1, category=None),
                       dict(request_id=3, action="recategorize", transaction_id=99, category="Home")])
    out = edits.recategorize(ledger, flags, req).collect()
    assert len(out) == 1 and out[0].category is None and out[0].unflagged
    assert out[0].memo == (". Recategorized by user from Shopping. Recategorized by user from Home"
                           ". Set to NULL by user from Home")
    refused = edits.refused_by_id(ledger, req, "recategorize").collect()
    assert [r.request_id for r in refused] == [3]


def test_vendor_text_is_literal_and_case_sensitive(spark, shop):
    ledger, _ = shop
    req = _req(spark, [dict(request_id=1, action="recategorize_vendor", household_id=1, vendor="A_B", category="Home")])
    out = edits.recategorize_vendor(ledger, req).collect()
    assert [(r.id, r.category) for r in out] == [(1, "Home")]


def test_amortize_spreads_over_month_ends(spark, shop):
    ledger, _ = shop
    req = _req(spark, [dict(request_id=1, action="amortize", transaction_id=1, months=3),
                       dict(request_id=2, action="amortize", transaction_id=2, months=0)])
    out = sorted(edits.amortize_transactions(ledger, req).collect(), key=lambda r: (r.request_id, r.k or 0))
    got = [(r.k, r.txn_date, r.amount) for r in out if not r.refused]
    assert got == [(1, dt.date(2024, 1, 31), Decimal("-33.33")), (2, dt.date(2024, 2, 29), Decimal("-33.33")),
                   (3, dt.date(2024, 3, 31), Decimal("-33.33"))]
    assert [r.request_id for r in out if r.refused] == [2]
    changed, new_rows = edits.amortized_ledger_rows(ledger, req)
    assert changed.collect()[0].memo == " 1/3 amortized transaction."
    notes = sorted(r.memo for r in new_rows.collect())
    assert notes[0] == " 2/3 amortized transaction. Original transaction ID: 1"
    assert all(r.type is None for r in new_rows.collect())


def test_budgets_truncate_and_adjustments_repeat(spark):
    cats = spark.createDataFrame([("Home", "Non-discretionary")], "category string, category_group string")
    req = _req(spark, [dict(request_id=1, action="set_budget", household_id=1, category="Home", amount=Decimal("99.99")),
                       dict(request_id=2, action="set_budget", household_id=1, category="Nope", amount=Decimal("5")),
                       dict(request_id=3, action="adjust", household_id=1, month=dt.date(2024, 3, 1), amount=Decimal("-5.00"), description="fix"),
                       dict(request_id=4, action="adjust", household_id=1, month=dt.date(2024, 3, 1), amount=Decimal("-5.00"), description="fix")])
    assert [r.budget for r in edits.set_budgets(req, cats).collect()] == [99]
    assert len(edits.add_adjustments(req).collect()) == 2


def test_many_vendor_requests_find_the_same_rows(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    few = edits.recategorize_vendor(t.ledger, t.edit_requests)
    monkeypatch.setattr(vendors, "MOST_SENT_REQUESTS", 3)
    many = edits.recategorize_vendor(t.ledger, t.edit_requests)
    assert few.count() > 0 and few.exceptAll(many).count() == 0 == many.exceptAll(few).count()
