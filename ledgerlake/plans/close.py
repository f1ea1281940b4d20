"""Composite jobs: apply the edit queue, close a month, and the household dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.constants import DEFAULT_PERIOD
from ledgerlake.functions.dates import in_period, month_bounds
from ledgerlake.functions.money import MONEY, to_money
from ledgerlake.operators import goals, ingest, outliers, reports, summary
from ledgerlake.operators.edit_queue import EditResult
from ledgerlake.operators.edit_queue import apply_edit_requests as apply_queue
from ledgerlake.plans.goals import stored_goal_items
from ledgerlake.session import reliable_checkpoint
from ledgerlake.sources.tables import Tables, write_ledger


def edit_queue(spark: SparkSession, data_dir: str) -> EditResult:
    """Every table's next version after the whole request queue."""
    t = Tables(spark, data_dir)
    return apply_queue(t.ledger, t.flags, t.vendor_map, t.budgets, t.categories, t.edit_requests)


def apply_edit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of every queued request: applied, a flag status, or refused with a reason."""
    return edit_queue(spark, data_dir).outcomes


def write_edit_queue(result: EditResult, out_dir: str) -> dict[str, str]:
    """Write the next versions of ledger, flags, vendor map and budgets, and the outcomes."""
    paths = {name: f"{out_dir}/{name}" for name in ("ledger", "flags", "vendor_map", "budgets", "outcomes")}
    write_ledger(result.ledger, paths["ledger"])
    result.flags.write.mode("errorifexists").parquet(paths["flags"])
    result.vendor_map.write.mode("errorifexists").parquet(paths["vendor_map"])
    result.budgets.write.mode("errorifexists").parquet(paths["budgets"])
    result.outcomes.write.mode("errorifexists").parquet(paths["outcomes"])
    return paths


def _close_parts(t: Tables, period, today):
    """The month close's pieces over the ledger after import.

    The new ledger is aggregated once into the monthly rollup (shared by the
    summary, the allocation and the close figures), and the month's rows are
    written once for both outlier reports, so the ledger is not rescanned
    for every report.
    """
    appended = ingest.ingest_statements(t.card_lines, t.bank_lines, t.rules, t.overrides, t.ledger)
    cols = ["id", "household_id", "card", "txn_date", "description", "category", "type", "amount", "memo"]
    ledger = t.ledger.unionByName(appended.select(*cols))
    rollup = summary.monthly_rollup(ledger, materialize=True)
    month_summary = summary.month_summary(ledger, t.categories, t.budgets, period, rollup=rollup)
    month_rows = reliable_checkpoint(ledger.where(in_period(F.col("txn_date"), period)), "close-month-rows")
    extraordinary = outliers.extraordinary_spending(ledger, t.categories, period, month_rows=month_rows)
    top = outliers.top_percentile_expenses(month_rows, period)
    backfill = goals.goal_backfill(ledger, t.goals, t.goal_items, t.categories, today, rollup=rollup)
    return appended, ledger, rollup, month_summary, extraordinary, top, backfill


def monthly_close(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, today=None) -> DataFrame:
    """Close a month for all households: import statements, then report and allocate on the new ledger.

    One row per household with ledger rows: rows imported, the month's net
    income, the totals of both outlier reports, the goal items the backfill
    adds, and the categories over budget.
    """
    t = Tables(spark, data_dir)
    start, end = month_bounds(period)
    today = today or end
    appended, ledger, rollup, month_summary, extraordinary, top, backfill = _close_parts(t, period, today)
    imported = appended.groupBy("household_id").agg(F.count(F.lit(1)).alias("rows_imported"))
    net = rollup.where((F.col("month") == F.lit(start)) & F.col("category").isNotNull()) \
        .groupBy("household_id").agg(to_money(F.sum("total")).alias("net_income"))
    totals = outliers.outlier_total(extraordinary, top).groupBy("household_id").agg(
        to_money(F.sum(F.when(F.col("report") == "extraordinary", F.col("total")))).alias("extraordinary_total"),
        to_money(F.sum(F.when(F.col("report") == "top_percentile", F.col("total")))).alias("top_percentile_total"),
    )
    g = t.goals.select(F.col("id").alias("goal_id"), "household_id")
    items = backfill.join(g, "goal_id").groupBy("household_id").agg(F.count(F.lit(1)).alias("goal_items_added"))
    over = month_summary.where(F.col("budget_status").startswith("Over")).groupBy("household_id").agg(
        F.count(F.lit(1)).alias("categories_over_budget")
    )
    households = rollup.select("household_id").distinct()
    out = households
    for part in (imported, net, totals, items, over):
        out = out.join(part, "household_id", "left")
    zero = F.lit(0).cast(MONEY)
    return out.select(
        "household_id",
        F.lit(start).alias("month"),
        F.coalesce("rows_imported", F.lit(0)).cast("bigint").alias("rows_imported"),
        F.coalesce("net_income", zero).alias("net_income"),
        F.coalesce("extraordinary_total", zero).alias("extraordinary_total"),
        F.coalesce("top_percentile_total", zero).alias("top_percentile_total"),
        F.coalesce("goal_items_added", F.lit(0)).cast("bigint").alias("goal_items_added"),
        F.coalesce("categories_over_budget", F.lit(0)).cast("bigint").alias("categories_over_budget"),
    )


INCOME_LINES = [
    ("Revenue", "revenue"), ("Cost of revenue", "cost_of_revenue"), ("Discretionary", "discretionary"),
    ("Non-discretionary", "non_discretionary"), ("Misc", "misc"), ("Net income", "net_income"),
]


def household_dashboard(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, household_id=None) -> DataFrame:
    """The month view of each household (or one): summary, income statement, goal progress and chart data.

    Long format, one row per item: ``section`` ('summary', 'income',
    'goal', 'chart'), ``item`` (a category, group or target), ``amount``
    (the main figure), ``detail`` (budget status, projection or label).
    """
    t = Tables(spark, data_dir)
    ledger, budgets, goal_tbl = t.ledger, t.budgets, t.goals
    if household_id is not None:
        ledger = ledger.where(F.col("household_id") == household_id)
        budgets = budgets.where(F.col("household_id") == household_id)
        goal_tbl = goal_tbl.where(F.col("household_id") == household_id)
    month_summary = summary.month_summary(ledger, t.categories, budgets, period)
    income = reports.income_statement(ledger, t.categories, period)
    progress = goals.goal_progress(goal_tbl, t.goal_items, ledger, period)
    chart = reports.spending_profile(month_summary)
    parts = [
        month_summary.select("household_id", F.lit("summary").alias("section"), F.col("category").alias("item"),
                             F.col("specified_month_sum").alias("amount"), F.col("budget_status").alias("detail")),
        income.select("household_id", F.inline(F.array(*[
            F.struct(F.lit("income").alias("section"), F.lit(label).alias("item"), F.col(col).alias("amount"),
                     F.lit(None).cast("string").alias("detail"))
            for label, col in INCOME_LINES
        ]))),
        progress.select("household_id", F.lit("goal").alias("section"), F.col("target").alias("item"),
                        F.coalesce(F.col("net"), F.col("accumulation")).alias("amount"),
                        F.when(F.col("projection").isNotNull(), F.format_number("projection", 2))
                        .otherwise(F.concat(F.lit("reduction "), F.col("reduction").cast("string"))).alias("detail")),
        chart.select("household_id", F.lit("chart").alias("section"), F.col("category").alias("item"),
                     F.col("specified_month_sum").alias("amount"), F.col("label").alias("detail")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    start, _ = month_bounds(period)
    return out.select("household_id", F.lit(start).alias("month"), "section", "item", to_money(F.col("amount")).alias("amount"), "detail")


def close_month(spark: SparkSession, data_dir: str, out_dir: str, period=DEFAULT_PERIOD, now=None) -> dict[str, str]:
    """Run the month close and write its outputs: new ledger, summary, outliers and new goal items."""
    t = Tables(spark, data_dir)
    _, end = month_bounds(period)
    appended, ledger, _, month_summary, extraordinary, top, backfill = _close_parts(t, period, end)
    paths = {name: f"{out_dir}/{name}" for name in ("ledger", "month_summary", "extraordinary", "top_percentile", "goal_items_new")}
    write_ledger(ledger, paths["ledger"])
    month_summary.write.mode("errorifexists").parquet(paths["month_summary"])
    extraordinary.write.mode("errorifexists").parquet(paths["extraordinary"])
    top.write.mode("errorifexists").parquet(paths["top_percentile"])
    items = stored_goal_items(backfill, t.goal_items, now or dt.datetime.combine(end, dt.time()))
    items.write.mode("errorifexists").parquet(paths["goal_items_new"])
    return paths
