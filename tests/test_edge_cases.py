"""Cases worked out by hand for text shares, missing months, stored NULLs, spacing and tables in several files."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.functions.text import normalize_description
from ledgerlake.operators.dimensions import CategoryDimension
from ledgerlake.operators.goals import active_months, goal_weights
from ledgerlake.operators.quality import load_dimension


def test_only_numbers_in_one_json_object_are_shares(spark):
    texts = ['{"Savings": 0.5}', '{"Savings": "0.5"}', '{"Savings": 0.5} junk', '{"Savings": null}', "{'Savings': 0.5}", None]
    goals = spark.createDataFrame([(i, 1, x) for i, x in enumerate(texts)], "id long, household_id long, breakdown string")
    categories = spark.createDataFrame([("Dining", "Discretionary")], "category string, category_group string")
    found = {r.goal_id: (r.valid, r.fraction) for r in goal_weights(goals, categories).collect()}
    assert found == {0: (True, 0.5), 1: (False, None), 2: (False, None), 3: (False, None), 4: (False, None), 5: (False, None)}


def test_a_goal_has_no_months_where_the_ledger_has_none(spark):
    goals = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), dt.date(2024, 3, 1), None), (2, dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 2, 1)), (3, dt.date(2024, 1, 1), None, None)],
        "id long, effective_date date, terminal_date date, last date",
    )
    assert [(r.id, r.month.month) for r in active_months(goals, None, F.col("last")).orderBy("id", "month").collect()] == [(2, 1), (2, 2)]


def test_a_stored_key_without_value_is_not_added_again(spark):
    stored = spark.createDataFrame([("Dining", None)], "category string, category_group string")
    batch = spark.createDataFrame([("Dining", "Misc", 1), ("Rent", "Misc", 2)], "category string, category_group string, position int")
    found = {r.category: (r.status, r.stored) for r in load_dimension(stored, batch, "category", "category_group", "position").collect()}
    assert found == {"Dining": ("rejected", None), "Rent": ("added", "Misc")}


def test_leading_tabs_do_not_matter(spark):
    row = spark.createDataFrame([("\t Corner  SHOP \n",)], "text string").select(normalize_description(F.col("text"))).first()
    assert row[0] == "corner shop"


def test_thousands_of_categories(spark):
    rows = [(f"c{i}", "Misc") for i in range(5_001)]
    table = spark.createDataFrame(rows, "category string, category_group string")
    known = CategoryDimension.from_frame(table).is_known(F.col("category"))
    assert table.where(known).count() == 5_001
