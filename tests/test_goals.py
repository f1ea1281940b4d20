import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.operators import goals


LEDGER = "id bigint, household_id bigint, card string, txn_date date, description string, category string, type string, amount decimal(10,2), memo string"
GOALS = "id bigint, household_id bigint, description string, breakdown string, effective_date date, terminal_date date, created_at timestamp_ntz"
ITEMS = "id bigint, goal_id bigint, category string, description string, amount decimal(10,2), date date, created_at timestamp_ntz"


@pytest.fixture
def cats(spark):
    return spark.createDataFrame([("Category1", "Misc"), ("Category2", "Misc")], "category string, category_group string")


def _ledger(spark):
    rows = []
    for m in range(1, 7):
        last = (dt.date(2023, m + 1, 1) - dt.timedelta(days=1))
        rows.append((m, 1, "Card1", last, "PAY", "Salary", "Sale", Decimal("1000.00"), None))
    return spark.createDataFrame(rows, LEDGER)


def test_allocation_splits_each_finished_month(spark, cats):
    g = spark.createDataFrame(
        [(1, 1, "split", '{"Category1": 0.6, "Category2": 0.4}', dt.date(2023, 1, 1), None, dt.datetime(2023, 1, 1))], GOALS
    )
    out = goals.allocate_surplus(_ledger(spark), g, cats, "2023-07-01").collect()
    assert len(out) == 12
    amounts = sorted({(r.description, r.amount) for r in out})
    assert amounts == [("Category1", Decimal("600.00")), ("Category2", Decimal("400.00"))]
    assert {r.date for r in out} == {dt.date(2023, m, 1) for m in range(1, 7)}
    assert {r.category for r in out} == {"Category1", "Category2"}
    assert len(goals.allocate_surplus(_ledger(spark), g, cats, "2023-06-30").collect()) == 10


def test_backfill_skips_stored_items(spark, cats):
    g = spark.createDataFrame(
        [(1, 1, "split", '{"Category1": 0.6, "Category2": 0.4}', dt.date(2023, 1, 1), None, dt.datetime(2023, 1, 1))], GOALS
    )
    stored = spark.createDataFrame(
        [(1, 1, "Category1", "Category1", Decimal("1.00"), dt.date(2023, 3, 15), dt.datetime(2023, 4, 1))], ITEMS
    )
    out = goals.goal_backfill(_ledger(spark), g, stored, cats, "2023-07-01").collect()
    assert len(out) == 11
    assert not any(r.description == "Category1" and r.date == dt.date(2023, 3, 1) for r in out)


def test_goal_weights_validity(spark, cats):
    rows = [
        (1, 1, "ok", '{"Savings": 0.5, "Category1": 0.25, "Zero": 0}', dt.date(2024, 1, 1), None, None),
        (2, 1, "too much", '{"Savings": 0.7, "Investment": 0.4}', dt.date(2024, 1, 1), None, None),
        (3, 1, "negative", '{"Savings": -0.1}', dt.date(2024, 1, 1), None, None),
        (4, 1, "empty", "{}", dt.date(2024, 1, 1), None, None),
        (5, 1, "python quotes", "{'Savings': 0.5}", dt.date(2024, 1, 1), None, None),
        (6, 1, "text value", '{"Savings": "half"}', dt.date(2024, 1, 1), None, None),
    ]
    w = {(r.goal_id, r.target): r for r in goals.goal_weights(spark.createDataFrame(rows, GOALS), cats).collect()}
    assert set(k for k in w if k[0] == 1) == {(1, "Savings"), (1, "Category1")}
    assert w[(1, "Savings")].valid and w[(1, "Category1")].category == "Category1"
    assert w[(1, "Savings")].category is None and abs(w[(1, "Savings")].unallocated - 0.25) < 1e-12
    assert not w[(2, "Savings")].valid and not w[(3, "Savings")].valid
    for gid in (4, 5, 6):
        assert (gid, None) in w and not w[(gid, None)].valid


def test_projection_matches_month_by_month_schedule(spark):
    acc = spark.createDataFrame(
        [(1, "Savings", Decimal("0"), Decimal("100.00")), (1, "Investment", Decimal("0"), Decimal("-50.00")),
         (1, "Travel", Decimal("0"), Decimal("30.00"))],
        "household_id bigint, target string, accumulation decimal(18,2), latest_amount decimal(10,2)",
    )
    growth = goals.project_growth(acc)
    sched = goals.projection_schedule(growth)
    proj = {r.target: r.projection for r in growth.collect()}
    assert set(proj) == {"Savings", "Investment"}
    for target, rate in (("Savings", 0.03), ("Investment", 0.08)):
        c = 100.0 if target == "Savings" else -50.0
        b = 0.0
        for _ in range(120):
            b = (b + c) * (1 + rate / 12)
        assert abs(proj[target] - b) < 1e-6
        last = [r.balance for r in sched.collect() if r.target == target and r.k == 120][0]
        assert abs(last - b) < 1e-6


def test_add_goals_validates_and_numbers(spark, cats):
    stored = spark.createDataFrame(
        [(7, 1, "trip", '{"Savings": 1}', dt.date(2024, 1, 1), None, dt.datetime(2024, 1, 1))], GOALS)
    req = spark.createDataFrame(
        [(1, 1, "house", '{"Savings": 0.5, "Category1": 0.5, "Zero": 0}', "2024-03-01"),
         (2, 1, "trip", '{"Savings": 0.5}', "2024-03-01"),
         (3, 1, "car", '{"Savings": 1.5}', "2024-03-01"),
         (4, 1, "boat", '{"Savings": 0.5}', "2024-02-30"),
         (5, 1, "house", '{"Savings": 0.5}', "2024-04-01"),
         (6, 2, "school", '{"Investment": 0.25}', "2024-5-1")],
        "request_id bigint, household_id bigint, description string, breakdown string, effective_date string")
    added, refused = goals.add_goals(stored, req, cats, now="2024-06-01 00:00:00")
    got = {r.description: r for r in added.collect()}
    assert set(got) == {"house", "school"}
    assert sorted(r.id for r in got.values()) == [8, 9]
    assert '"Zero"' not in got["house"].breakdown and got["school"].effective_date == dt.date(2024, 5, 1)
    reasons = {r.request_id: r.reason for r in refused.collect()}
    assert reasons == {2: "duplicate description", 3: "bad breakdown", 4: "no start date", 5: "duplicate description"}


def test_household_without_dated_rows_gets_no_allocation(spark, cats):
    ledger = spark.createDataFrame([(1, 5, "C", None, "PAY", "Category1", "Sale", Decimal("10.00"), None)], LEDGER)
    g = spark.createDataFrame(
        [(1, 5, "g", '{"Category1": 1}', dt.date(2023, 1, 1), None, dt.datetime(2023, 1, 1))], GOALS)
    assert goals.allocate_surplus(ledger, g, cats, "2024-01-01").count() == 0
