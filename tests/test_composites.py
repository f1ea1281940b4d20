import tempfile

from pyspark.sql import functions as F

from ledgerlake.operators import reports, summary
from ledgerlake.plans import close
from ledgerlake.sources.tables import Tables


def test_dashboard_sections(spark, sf001):
    t = Tables(spark, sf001)
    h = t.ledger.agg(F.min("household_id")).first()[0]
    rows = close.household_dashboard(spark, sf001, household_id=h).collect()
    assert {r.household_id for r in rows} == {h}
    sections = {r.section for r in rows}
    assert {"summary", "income", "chart"} <= sections
    n_categories = t.categories.count()
    assert sum(1 for r in rows if r.section == "summary") == n_categories
    income = reports.income_statement(t.ledger.where(F.col("household_id") == h), t.categories, "2024-12").collect()
    net = [r.amount for r in rows if r.section == "income" and r.item == "Net income"]
    assert net == ([income[0].net_income] if income else [])


def test_edit_queue_writes_consistent_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="edits-") + "/v2"
    paths = close.write_edit_queue(close.edit_queue(spark, sf001), out)
    ledger = spark.read.parquet(paths["ledger"])
    flags = spark.read.parquet(paths["flags"])
    vmap = spark.read.parquet(paths["vendor_map"])
    assert ledger.select("id").distinct().count() == ledger.count()
    assert flags.join(ledger.select(F.col("id").alias("transaction_id")), "transaction_id", "left_anti").count() == \
        spark.read.parquet(f"{sf001}/flags.parquet").join(
            spark.read.parquet(f"{sf001}/ledger.parquet").select(F.col("id").alias("transaction_id")), "transaction_id", "left_anti").count()
    assert vmap.select("id").distinct().count() == vmap.count()
    assert vmap.groupBy("household_id", "vendor").count().where("count > 1").count() == 0
    outcomes = spark.read.parquet(paths["outcomes"])
    assert outcomes.count() == spark.read.parquet(f"{sf001}/edit_requests.parquet").count()
    summary_after = summary.month_summary(ledger, Tables(spark, sf001).categories, spark.read.parquet(paths["budgets"]), "2024-12")
    assert summary_after.count() > 0


def test_closed_month_can_be_appended(spark, sf001):
    t = Tables(spark, sf001)
    paths = close.close_month(spark, sf001, tempfile.mkdtemp(prefix="close-") + "/2024-12")
    new = spark.read.parquet(paths["goal_items_new"])
    assert new.schema.simpleString() == t.goal_items.select(*new.columns).schema.simpleString() and set(new.columns) == set(t.goal_items.columns)
    both = t.goal_items.unionByName(new)
    assert new.count() > 0 and both.select("id").distinct().count() == both.count()
    ledger = spark.read.parquet(paths["ledger"])
    assert ledger.select("id").distinct().count() == ledger.count() > t.ledger.count()
