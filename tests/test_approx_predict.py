import math

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import predict
from ledgerlake.plans import approx


def _population(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ledger AS SELECT * FROM read_parquet('{folder}/ledger.parquet')")
    con.execute(f"CREATE VIEW categories AS SELECT * FROM read_parquet('{folder}/categories.parquet')")
    pops = {}
    for key, x in con.sql(sql).fetchall():
        pops.setdefault(key, []).append(x)
    return {k: sorted(v) for k, v in pops.items()}


def _rank_ok(values, v, q, slack):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_category_percentiles_within_rank_error(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    pops = _population(folder, """
        SELECT category, ABS(COALESCE(SUM(amount), 0)) FROM ledger
        WHERE txn_date IS NOT NULL AND category IN (SELECT category FROM categories)
        GROUP BY household_id, date_trunc('month', txn_date), category""")
    rows = approx.approx_category_percentiles(spark, folder).collect()
    assert {r.category for r in rows} == set(pops)
    for r in rows:
        vals = pops[r.category]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.85, r.p85), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, 0.01 * len(vals)), (r.category, q, v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overall_percentile_within_rank_error(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    pops = _population(folder, """
        SELECT household_id || '/' || CAST(date_trunc('month', txn_date) AS DATE), ABS(amount) FROM ledger
        WHERE txn_date IS NOT NULL AND amount IS NOT NULL AND category IS NOT NULL
          AND category NOT IN ('Rental income', 'Salary', 'Monthly fixed cost', 'Monthly property expense')""")
    rows = approx.approx_overall_percentile(spark, folder).collect()
    assert len(rows) == len(pops)
    for r in rows:
        vals = pops[f"{r.household_id}/{r.month}"]
        assert r.n == len(vals) and _rank_ok(vals, r.p90, 0.9, 0.01 * len(vals) + 1)


def test_distinct_vendors_within_error(spark, sf001):
    exact = {(r.household_id, r.year): r.n for r in spark.read.parquet(f"{sf001}/ledger.parquet")
             .where("txn_date IS NOT NULL").groupBy("household_id", F.year("txn_date").alias("year"))
             .agg(F.countDistinct("description").alias("n")).collect()}
    got = {(r.household_id, r.year): r.distinct_estimate for r in approx.approx_distinct_vendors(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n), (k, n, got[k])


def test_prediction_accuracy_on_held_out_rows(spark, sf001):
    row = approx.prediction_accuracy(spark, sf001).first()
    assert row.held_out > 0 and row.accuracy >= 0.9


def test_prediction_ignores_case_and_spacing(spark):
    # Made-up labelled history for the test.
    labelled = spark.createDataFrame(
        [(1, "BEANLINE CAFE #12", "Drink"), (2, "beanline cafe", "Drink"), (3, "HARVEST BIN FOODS", "Groceries"),
         (4, "Harvest Bin", "Groceries")], "id bigint, description string, category string")
    model = predict.train(labelled)
    q = spark.createDataFrame([("Beanline  Cafe 99",), ("  beanline CAFE",), ("harvest   bin market",), (None,)], "description string")
    got = [r.suggested for r in predict.predict(model, q).collect()]
    assert got.count("Drink") == 2 and "Groceries" in got and None not in got
