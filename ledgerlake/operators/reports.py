"""Monthly reports: income statement, net income, drill-downs, coverage and trends."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.constants import CATEGORY_GROUPS, NO_BUDGET, ROUTINE
from ledgerlake.functions.dates import in_period, month_of
from ledgerlake.functions.money import to_money
from ledgerlake.functions.text import budget_phrase, normalize_description
from ledgerlake.operators.dimensions import CategoryDimension
from ledgerlake.operators.summary import monthly_rollup
from ledgerlake.operators.vendors import rows_of_vendors

VENDOR_ACTIONS = ("recategorize_vendor", "map_vendor")


def _money_sum(c) -> F.Column:
    return to_money(F.coalesce(F.sum(c), F.lit(0)))


def household_months(rollup: DataFrame) -> DataFrame:
    """Every calendar month from each household's first to last dated ledger month."""
    return (
        rollup.where(F.col("month").isNotNull())
        .groupBy("household_id")
        .agg(F.min("month").alias("first"), F.max("month").alias("last"))
        .select("household_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )


def group_subtotals(ledger: DataFrame, categories: DataFrame, period) -> DataFrame:
    """Signed subtotal per (household, category group) over the period's known-category rows."""
    dim = CategoryDimension.from_frame(categories)
    rows = ledger.where(in_period(F.col("txn_date"), period) & dim.is_known(F.col("category")))
    return rows.groupBy("household_id", dim.group_of(F.col("category")).alias("category_group")).agg(
        _money_sum("amount").alias("subtotal")
    )


def income_statement(ledger: DataFrame, categories: DataFrame, period, groups=CATEGORY_GROUPS) -> DataFrame:
    """The five group subtotals as columns and their sum as net income, per household.

    Households with any row in the period are listed; a group without rows
    gives 0. Conditional sums replace a pivot, so one aggregation suffices.
    """
    dim = CategoryDimension.from_frame(categories)
    grp = dim.group_of(F.col("category"))
    names = {
        "Revenue": "revenue",
        "Cost of revenue": "cost_of_revenue",
        "Discretionary": "discretionary",
        "Non-discretionary": "non_discretionary",
        "Misc": "misc",
    }
    rows = ledger.where(in_period(F.col("txn_date"), period))
    sums = [_money_sum(F.when(grp == F.lit(g), F.col("amount"))).alias(names[g]) for g in groups]
    out = rows.groupBy("household_id").agg(*sums)
    total = sum((F.col(names[g]) for g in groups[1:]), F.col(names[groups[0]]))
    return out.withColumn("net_income", to_money(total))


def net_income_by_month(rollup: DataFrame) -> DataFrame:
    """Net income per (household, month) over its whole ledger span.

    The signed sum of every row with a non-NULL category, known or not; 0
    for a month without such rows.
    """
    sums = (
        rollup.where(F.col("month").isNotNull() & F.col("category").isNotNull())
        .groupBy("household_id", "month")
        .agg(to_money(F.sum("total")).alias("net"))
    )
    return household_months(rollup).join(sums, ["household_id", "month"], "left").select(
        "household_id", "month", to_money(F.coalesce(F.col("net"), F.lit(0))).alias("net_income")
    )


def net_income(ledger: DataFrame) -> DataFrame:
    """Net income per household and month; unknown categories count, NULL ones do not."""
    return net_income_by_month(monthly_rollup(ledger, materialize=True))


def actual_spending(ledger: DataFrame, period) -> DataFrame:
    """Signed total per (household, category as stored) in the period; NULL is its own group."""
    rows = ledger.where(in_period(F.col("txn_date"), period))
    return rows.groupBy("household_id", "category").agg(to_money(F.sum("amount")).alias("actual_amount"))


def category_transactions(ledger: DataFrame, period, category: str) -> DataFrame:
    """Every transaction of one category in the period, newest first."""
    rows = ledger.where(in_period(F.col("txn_date"), period) & (F.col("category") == F.lit(category)))
    return rows.select(
        "id", "household_id", "card", "txn_date", "description", "amount", "category", "memo"
    ).orderBy(F.desc("txn_date"), F.desc("id"))


def vendor_requests(edit_requests: DataFrame, actions=VENDOR_ACTIONS) -> DataFrame:
    """Requests naming a vendor text, with their household."""
    return edit_requests.where(F.col("action").isin(list(actions)) & F.col("vendor").isNotNull()).select(
        "request_id", "household_id", "vendor", "category", "action"
    )


def vendor_transactions(ledger: DataFrame, edit_requests: DataFrame) -> DataFrame:
    """Ledger rows of the request's household whose description contains the vendor literally.

    See ``rows_of_vendors`` for how requests and rows meet.
    """
    rows = ledger.select("id", "household_id", "txn_date", "description", "amount", "category")
    joined = rows_of_vendors(rows, vendor_requests(edit_requests).select("request_id", "household_id", "vendor"))
    return joined.select("request_id", "id", "household_id", "txn_date", "description", "amount", "category")


def flagged_transactions(ledger: DataFrame, flags: DataFrame) -> DataFrame:
    """Ledger rows flagged for review, with the flag's time."""
    f = flags.groupBy("transaction_id").agg(F.max("created_at").alias("flagged_at"))
    return ledger.join(f, ledger.id == f.transaction_id).select(
        "id", "household_id", "txn_date", "description", "amount", "category", "memo", "flagged_at"
    )


def lookup_vendor_category(edit_requests: DataFrame, vendor_map: DataFrame) -> DataFrame:
    """The mapped category (exact household and vendor text) for each request naming a vendor."""
    req = edit_requests.where(F.col("vendor").isNotNull()).select("request_id", "household_id", "vendor")
    mapped = vendor_map.groupBy("household_id", "vendor").agg(F.max_by("category", "id").alias("mapped_category"))
    return req.join(mapped, ["household_id", "vendor"], "left").select(
        "request_id", "household_id", "vendor", "mapped_category"
    )


def spending_profile(summary: DataFrame) -> DataFrame:
    """Chart data: non-revenue categories with the month's sum, P50, P85 and a ``$`` label."""
    rows = summary.where(F.coalesce(F.col("category_group") != F.lit("Revenue"), F.lit(True)))
    label = F.concat(F.lit("$"), F.ceil(F.col("specified_month_sum")).cast("long").cast("string"))
    return rows.select(
        "household_id", "category", "specified_month_sum", "p50_monthly_sum", "p85_monthly_sum", label.alias("label")
    )


def rank_overspend(summary: DataFrame, exclude=ROUTINE) -> DataFrame:
    """Categories ranked by how far the month's sum exceeds the historical median."""
    rows = summary.where(~F.col("category").isin(list(exclude))).withColumn(
        "overspend", to_money(F.col("specified_month_sum") - F.col("p50_monthly_sum"))
    )
    w = Window.partitionBy("household_id").orderBy(F.desc("overspend"), F.asc("category"))
    return rows.select("household_id", "category", "overspend", F.row_number().over(w).cast("int").alias("rank"))


def category_coverage(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Per household and month: rows excluded, in unknown categories and in known ones."""
    dim = CategoryDimension.from_frame(categories)
    known = dim.is_known(F.col("category"))
    unknown = F.col("category").isNotNull() & ~known
    a = F.abs(F.col("amount"))
    out = (
        ledger.where(F.col("txn_date").isNotNull())
        .groupBy("household_id", month_of(F.col("txn_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("category").isNull()).alias("excluded"),
            F.count_if(unknown).alias("unknown"),
            F.count_if(known).alias("known"),
            F.sum(F.when(known, a)).alias("known_abs"),
            F.sum(a).alias("all_abs"),
        )
    )
    share = F.when(F.coalesce(F.col("all_abs"), F.lit(0)) == 0, F.lit(None)).otherwise(
        F.coalesce(F.col("known_abs"), F.lit(0)).cast("double") / F.col("all_abs").cast("double")
    )
    return out.select("household_id", "month", "rows", "excluded", "unknown", "known", share.alias("known_amount_share"))


def spending_trend(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Month-over-month change of each used known category's signed total.

    Every month of the household's span is listed (0 without rows), so the
    previous row of the (household, category) series is the previous
    calendar month.
    """
    dim = CategoryDimension.from_frame(categories)
    rollup = monthly_rollup(ledger, materialize=True)
    known = rollup.where(dim.is_known(F.col("category")))
    used = known.select("household_id", "category").distinct()
    grid = household_months(rollup).join(used, "household_id")
    sums = known.where(F.col("month").isNotNull()).select("household_id", "month", "category", "total")
    filled = grid.join(sums, ["household_id", "month", "category"], "left").withColumn(
        "total", to_money(F.coalesce(F.col("total"), F.lit(0)))
    )
    w = Window.partitionBy("household_id", "category").orderBy("month")
    prev = F.lag("total").over(w)
    return filled.select(
        "household_id",
        "category",
        "month",
        "total",
        prev.alias("previous"),
        to_money(F.col("total") - prev).alias("change"),
    )


def recurring_charges(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Charges repeating with the same description and size in at least ``min_months`` months.

    Two aggregations (per month, then per charge) instead of a distinct
    count, so each stage combines map-side.
    """
    rows = ledger.where(
        (F.col("amount") < 0) & F.col("description").isNotNull() & F.col("txn_date").isNotNull()
    ).select("household_id", "description", F.abs("amount").alias("abs_amount"), "txn_date")
    per_month = rows.groupBy(
        "household_id", "description", "abs_amount", month_of(F.col("txn_date")).alias("month")
    ).agg(F.count(F.lit(1)).alias("n"), F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi"))
    out = per_month.groupBy("household_id", "description", "abs_amount").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("n").alias("occurrences"),
        F.min("lo").alias("first_date"),
        F.max("hi").alias("last_date"),
    )
    return out.where(F.col("months") >= min_months).select(
        "household_id",
        "description",
        F.col("abs_amount").cast("decimal(10,2)").alias("abs_amount"),
        F.col("months").cast("bigint").alias("months"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
        "first_date",
        "last_date",
    )


def near_duplicate_transactions(ledger: DataFrame) -> DataFrame:
    """Rows that equal another row of the household up to description case, spacing or card.

    Groups are counted with an aggregate and joined back, so a large group
    of copies is combined map-side and split by skew handling in the join.
    """
    rows = ledger.where(
        F.col("txn_date").isNotNull() & F.col("amount").isNotNull() & F.col("description").isNotNull()
    ).select("id", "household_id", "txn_date", "amount", normalize_description(F.col("description")).alias("norm"))
    keys = ["household_id", "txn_date", "amount", "norm"]
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"), F.min("id").alias("first_id")).where(
        F.col("group_size") >= 2
    )
    return rows.join(groups, keys).select("id", "household_id", "txn_date", "amount", "group_size", "first_id")


def budget_adherence_history(
    ledger: DataFrame, budgets: DataFrame, categories: DataFrame, exclude=NO_BUDGET
) -> DataFrame:
    """Each month's category total against the budget in force in that month.

    The budget in force is the newest version set before the next month
    began. Versions are reduced to the last one per month, then carried
    forward over the household's months with a running ``last`` per
    (household, category).
    """
    dim = CategoryDimension.from_frame(categories)
    names = dim.names_except(exclude)
    rollup = monthly_rollup(ledger, materialize=True)
    months = household_months(rollup)
    kept = budgets.where(F.col("category").isin(names) if names else F.lit(False))
    versions = kept.groupBy(
        "household_id", "category", month_of(F.col("set_at").cast("date")).alias("month")
    ).agg(F.max(F.struct("set_at", "id", "budget")).alias("v"))
    bud_keys = versions.select("household_id", "category").distinct()
    grid = months.join(bud_keys, "household_id").withColumn("v", F.lit(None).cast(versions.schema["v"].dataType))
    grid = grid.withColumn("in_grid", F.lit(True))
    versions = versions.withColumn("in_grid", F.lit(False))
    both = grid.unionByName(versions)
    w = (
        Window.partitionBy("household_id", "category")
        .orderBy("month", "in_grid")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = both.withColumn("cur", F.last("v", ignorenulls=True).over(w)).where(
        F.col("in_grid") & F.col("cur").isNotNull()
    )
    sums = rollup.where(F.col("month").isNotNull()).select("household_id", "month", "category", "total")
    out = carried.join(sums, ["household_id", "month", "category"], "left")
    month_sum = to_money(F.abs(F.coalesce(F.col("total"), F.lit(0))))
    return out.select(
        "household_id",
        "month",
        "category",
        month_sum.alias("month_sum"),
        F.col("cur.budget").alias("budget"),
        budget_phrase(month_sum, F.col("cur.budget")).alias("budget_status"),
    )


def annual_statement(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Signed totals per household and year, for each month and the whole year, by category, category group and overall.

    Only rows of known categories with a date count. All levels come from one
    monthly aggregate through grouping sets; ``month`` is NULL for the whole year,
    and a level's columns are NULL above it.
    """
    dim = CategoryDimension.from_frame(categories)
    known = monthly_rollup(ledger).where(F.col("month").isNotNull() & dim.is_known(F.col("category")))
    known = known.select("household_id", F.year("month").alias("year"), "month", dim.group_of(F.col("category")).alias("category_group"), "category", "total")
    levels = [[], ["category_group"], ["category_group", "category"]]
    sets = [[F.col(c) for c in ["household_id", "year", *month, *level]] for month in ([], ["month"]) for level in levels]
    columns = [F.col(c) for c in ["household_id", "year", "month", "category_group", "category"]]
    level = F.when(F.grouping("category") == 0, "category").when(F.grouping("category_group") == 0, "group").otherwise("all")
    found = known.groupingSets(sets, *columns).agg(level.alias("level"), to_money(F.sum("total")).alias("total"))
    return found.select("household_id", "year", "month", "level", "category_group", "category", "total")
