"""Further household insights: savings rate, spending by merchant and subscription price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.constants import NO_BUDGET
from ledgerlake.functions.dates import month_bounds, month_of, parse_mdy
from ledgerlake.functions.money import MONEY, PLAIN_DECIMAL, cents, from_cents, to_money
from ledgerlake.operators.dimensions import CategoryDimension
from ledgerlake.operators.keyword_index import keyword_matches
from ledgerlake.operators.predict import description_key
from ledgerlake.operators.reports import household_months
from ledgerlake.operators.summary import monthly_rollup
from ledgerlake.session import reliable_checkpoint


def savings_rate(ledger: DataFrame, categories: DataFrame, window_months: int = 12) -> DataFrame:
    """Share of revenue kept per household and month, and over the trailing ``window_months``.

    net_income is the signed sum over known categories (as in the income
    statement) and revenue the 'Revenue' group's sum; the rate is NULL when
    revenue is 0. Every month of the household's span is listed.
    """
    dim = CategoryDimension.from_frame(categories)
    rollup = monthly_rollup(ledger, materialize=True)
    known = rollup.where(F.col("month").isNotNull() & dim.is_known(F.col("category")))
    grp = dim.group_of(F.col("category"))
    sums = known.groupBy("household_id", "month").agg(
        F.sum("total").alias("net"), F.sum(F.when(grp == "Revenue", F.col("total"))).alias("rev")
    )
    filled = household_months(rollup).join(sums, ["household_id", "month"], "left").select(
        "household_id", "month",
        to_money(F.coalesce("net", F.lit(0))).alias("net_income"),
        to_money(F.coalesce("rev", F.lit(0))).alias("revenue"),
    )
    idx = (F.year("month") * 12 + F.month("month")).cast("long")
    w = Window.partitionBy("household_id").orderBy(idx).rangeBetween(-(window_months - 1), 0)
    rate = F.when(F.col("revenue") == 0, F.lit(None)).otherwise(
        F.col("net_income").cast("double") / F.col("revenue").cast("double"))
    trailing_net = F.sum("net_income").over(w)
    trailing_rev = F.sum("revenue").over(w)
    trailing = F.when(trailing_rev == 0, F.lit(None)).otherwise(trailing_net.cast("double") / trailing_rev.cast("double"))
    return filled.select("household_id", "month", "net_income", "revenue", rate.alias("savings_rate"),
                         trailing.alias("trailing_savings_rate"))


def merchant_spending(ledger: DataFrame) -> DataFrame:
    """Spending per household, month and normalized merchant, with its share of the month's spending.

    Expenses only (amount < 0); the merchant is the description lower-cased
    with digits, punctuation and extra spaces removed, so store numbers and
    order codes merge. Month totals come from an aggregate joined back.
    """
    rows = ledger.where((F.col("amount") < 0) & F.col("txn_date").isNotNull() & F.col("description").isNotNull())
    per = rows.groupBy(
        "household_id", month_of(F.col("txn_date")).alias("month"), description_key(F.col("description")).alias("merchant")
    ).agg(to_money(-F.sum("amount")).alias("spent"), F.count(F.lit(1)).alias("rows"))
    month_total = per.groupBy("household_id", "month").agg(F.sum("spent").alias("month_spent"))
    out = per.join(month_total, ["household_id", "month"])
    return out.select("household_id", "month", "merchant", "spent", "rows",
                      (F.col("spent").cast("double") / F.col("month_spent").cast("double")).alias("share"))


def subscription_price_changes(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Recurring charges whose price changed from one month to the next.

    A charge is a description with exactly one expense in a month. Series
    with at least ``min_months`` such months are followed month by month;
    one row per consecutive pair of months with different amounts.
    """
    rows = ledger.where((F.col("amount") < 0) & F.col("txn_date").isNotNull() & F.col("description").isNotNull())
    monthly = rows.groupBy("household_id", "description", month_of(F.col("txn_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.abs("amount")).alias("price")
    ).where(F.col("n") == 1)
    series = monthly.groupBy("household_id", "description").agg(F.count(F.lit(1)).alias("months")).where(
        F.col("months") >= min_months
    )
    kept = monthly.join(series.select("household_id", "description"), ["household_id", "description"])
    w = Window.partitionBy("household_id", "description").orderBy("month")
    with_prev = kept.select(
        "household_id", "description", "month", "price",
        F.lag("month").over(w).alias("prev_month"), F.lag("price").over(w).alias("prev_price"),
    )
    changed = with_prev.where(
        (F.col("prev_month") == F.add_months(F.col("month"), -1)) & (F.col("prev_price") != F.col("price"))
    )
    return changed.select(
        "household_id", "description", "month",
        F.col("prev_price").cast("decimal(10,2)").alias("old_price"), F.col("price").cast("decimal(10,2)").alias("new_price"),
    )


def budget_suggestions(ledger: DataFrame, categories: DataFrame, period) -> DataFrame:
    """A budget per household and budgetable category: the P85 of its totals in the twelve months up to the period.

    Months without rows of the category are left out. The percentile interpolates
    between exact cents; the suggestion drops the cents.
    """
    _, end = month_bounds(period)
    recent = ledger.where((F.col("txn_date") >= F.add_months(F.lit(end), -12)) & (F.col("txn_date") < F.lit(end)))
    budgetable = categories.select("category").where(~F.col("category").isin(*NO_BUDGET)).distinct()
    totals = monthly_rollup(recent.join(budgetable, "category", "left_semi"))
    # At most twelve values for each household and category.
    sizes = totals.groupBy("household_id", "category").agg(F.array_sort(F.collect_list(F.abs(cents(F.col("total"))))).alias("x"))
    place = (F.size("x") - 1) * 85
    low = F.get("x", F.floor(place / 100).cast("int"))
    high = F.coalesce(F.get("x", F.floor(place / 100).cast("int") + 1), low)
    hundredths = low * (100 - place % 100) + high * (place % 100)
    p85 = from_cents(F.floor((hundredths + 50) / 100))
    return sizes.select("household_id", "category", p85.alias("p85_monthly_sum"), F.floor(p85).cast("bigint").alias("suggested_budget"))


def rule_audit(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """For each keyword rule: the ledger rows that it matches, those that it decides, and those of them stored with its category."""
    lines = ledger.where(F.col("description").isNotNull()).groupBy(F.lower("description").alias("text"), F.col("category").alias("stored")).agg(F.count(F.lit(1)).alias("rows"))
    lines = reliable_checkpoint(lines, "categorized-descriptions")
    matches = reliable_checkpoint(keyword_matches(lines.select("text").distinct(), rules), "keyword-matches")
    first = matches.groupBy("text").agg(F.min("priority").alias("first"))
    each = lines.join(matches.join(first, "text"), "text")
    decided = F.when(F.col("priority") == F.col("first"), F.col("rows"))
    counts = each.groupBy("priority").agg(
        F.sum("rows").alias("matches"),
        F.sum(decided).alias("decides"),
        F.sum(F.when(F.col("category") == F.col("stored"), decided)).alias("agrees"),
    )
    found = rules.select("priority", "keyword", "category").join(counts, "priority", "left")
    return found.select("priority", "keyword", "category", *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ("matches", "decides", "agrees")])


def cash_flow_calendar(ledger: DataFrame, bank_lines: DataFrame, period, floor=0) -> DataFrame:
    """The charges that each household can expect in the period by date, and whether they push its balance below ``floor``.

    A charge is expected if it came in at least three of the six months before,
    the last one included, and on the day that it came on most often. The balance
    starts from the newest readable bank line before the period; without one the
    balance is NULL.
    """
    start, end = month_bounds(period)
    key = ["household_id", "description", "amount"]
    before = ledger.where((F.col("txn_date") >= F.add_months(F.lit(start), -6)) & (F.col("txn_date") < F.lit(start)))
    charges = before.where((F.col("amount") < 0) & F.col("description").isNotNull() & F.col("household_id").isNotNull())
    days = charges.groupBy(*key, F.dayofmonth("txn_date").alias("day")).agg(
        F.count(F.lit(1)).alias("times"), F.collect_set(month_of(F.col("txn_date"))).alias("months")
    )
    usual = days.groupBy(*key).agg(
        F.max_by("day", F.struct("times", -F.col("day"))).alias("day"), F.array_distinct(F.flatten(F.collect_list("months"))).alias("months")
    )
    expected = usual.where((F.size("months") >= 3) & F.array_contains("months", F.add_months(F.lit(start), -1))).select(
        "household_id", "description", (-F.col("amount")).cast("decimal(10,2)").alias("amount"),
        F.least(F.date_add(F.lit(start), F.col("day") - 1), F.date_sub(F.lit(end), 1)).alias("expected_date"),
    )
    balance = F.translate("running_balance", "$,", "")
    lines = bank_lines.select(
        "household_id", "source_path", "line_no", parse_mdy(F.col("date")).alias("on"),
        F.when(balance.rlike(PLAIN_DECIMAL), balance.try_cast(MONEY)).alias("balance"),
    ).where(F.col("balance").isNotNull() & (F.col("on") < F.lit(start)))
    age = F.date_diff(F.lit(start), F.col("on"))
    opening = lines.groupBy("household_id").agg(F.min_by("balance", F.struct(age, "source_path", "line_no")).alias("opening"))
    by_day = expected.groupBy("household_id", "expected_date").agg(F.sum("amount").alias("due"))
    so_far = F.sum("due").over(Window.partitionBy("household_id").orderBy("expected_date"))
    after = by_day.select("household_id", "expected_date", so_far.alias("so_far")).join(opening, "household_id", "left")
    after = after.select("household_id", "expected_date", to_money(F.col("opening") - F.col("so_far")).alias("balance_after"))
    found = expected.join(after, ["household_id", "expected_date"])
    return found.select("household_id", "description", "amount", "expected_date", "balance_after", (F.col("balance_after") < floor).alias("low_balance"))
