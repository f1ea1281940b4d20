"""Plans and steps that keep memory and time in proportion to the tables."""

import datetime as dt

from ledgerlake.operators import approx, quality, reports, summary
from ledgerlake.operators.vendors import vendor_texts

DAY = dt.date(2024, 1, 5)


def plan_of(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_months_of_a_span_are_never_sent_to_every_task(spark, capsys):
    ledger = spark.createDataFrame([(1, 1, DAY, "Food", 5), (2, 1, dt.date(2024, 3, 1), "Food", 7)], "id long, household_id long, txn_date date, category string, amount int")
    ledger = ledger.withColumn("amount", ledger.amount.cast("decimal(10,2)"))
    categories = spark.createDataFrame([("Food", "Misc")], "category string, category_group string")
    budgets = spark.createDataFrame([], "id long, household_id long, category string, budget int, set_at timestamp_ntz")
    found = summary.month_summary_all_months(ledger, categories, budgets)
    assert [(r.month.month, int(r.specified_month_sum)) for r in found.orderBy("month").collect()] == [(1, 5), (2, 0), (3, 7)]
    lines = plan_of(found, capsys).split("AdaptiveSparkPlan")[-1].splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for k, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = next((j for j in range(k + 1, len(lines)) if depth(lines[j]) <= depth(line)), len(lines))
            assert not any("explode(sequence" in x for x in lines[k:below])


def test_vendor_texts_are_searched_for_once(spark):
    requests = spark.createDataFrame([(k, 1, "Cafe") for k in range(5)], "request_id long, household_id long, vendor string")
    assert vendor_texts(requests).count() == 1
    ledger = spark.createDataFrame([(1, 1, DAY, "My Cafe", 5, "Food"), (2, 2, DAY, "Cafe", 5, "Food")], "id long, household_id long, txn_date date, description string, amount int, category string")
    found = reports.vendor_transactions(ledger, requests.selectExpr("*", "'map_vendor' action", "'Food' category"))
    assert sorted((r.request_id, r.id) for r in found.collect()) == [(k, 1) for k in range(5)]


def test_referenced_keys_are_not_sent_to_every_task(spark, capsys):
    found = quality.missing_reference(spark.createDataFrame([(1,), (9,), (None,)], "k long"), "k", spark.range(5), "id")
    assert [r.k for r in found.collect()] == [9]
    assert "Broadcast" not in plan_of(found, capsys)


def test_vendor_sketches_hold_only_what_they_saw(spark, capsys):
    rows = [(1, DAY, x) for x in ("a", "b", "b", "", None)] + [(2, DAY, None)]
    found = approx.approx_distinct_vendors(spark.createDataFrame(rows, "household_id long, txn_date date, description string"))
    assert {r.household_id: r.distinct_estimate for r in found.collect()} == {1: 3, 2: 0}
    assert "ObjectHashAggregate" in plan_of(found, capsys)  # falls back to sorting, so it holds few sketches at once
