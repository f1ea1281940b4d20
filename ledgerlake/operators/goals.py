"""Savings goals: breakdown weights, monthly surplus allocation, progress and projections.

A goal splits each finished month's net income over its targets by fixed
fractions. Targets are ``Savings``, ``Investment``, category names or custom
names. Everything is per-goal or per-household row work plus joins on
(goal) or (household, month); no step gathers a household's history into
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.constants import CUSTOM_GOAL_LABEL, GROWTH_RATES, PROJECTION_MONTHS
from ledgerlake.functions.dates import month_bounds, month_of, to_date_value
from ledgerlake.functions.money import MONEY, to_money
from ledgerlake.operators.dimensions import CategoryDimension
from ledgerlake.operators.ids import next_id_base, number_rows
from ledgerlake.operators.summary import latest_period, monthly_rollup

FRACTION = "decimal(30,16)"
SLACK = 1e-9


def parse_breakdown(breakdown: Column) -> Column:
    """A breakdown's JSON object as a map target -> exact fraction; NULL if it is not such an object.

    Strict JSON: single-quoted (Python-style) text and text after the object
    do not parse, and a value of another type than number, such as a number in
    quotes, makes the whole text NULL.
    """
    # The parser stops after the first value, so text after the object shows only within brackets.
    objects = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), breakdown, F.lit("]"))), "$", "array<map<string,variant>>")
    number = lambda v: F.schema_of_variant(v).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    numbers = (F.size(objects) == 1) & F.forall(F.map_values(F.get(objects, F.lit(0))), number)
    parsed = F.from_json(breakdown, f"map<string,{FRACTION}>", {"allowSingleQuotes": "false", "mode": "PERMISSIVE"})
    return F.when(numbers, parsed)


def goal_weights(goals: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per (goal, target) with a non-zero fraction, with the goal's validity.

    ``valid`` holds when the breakdown is a JSON object of numbers, none
    negative, at least one non-zero, summing to at most 1. ``unallocated``
    is 1 minus the sum. A text that does not parse, or that has no non-zero
    fraction, gives one row with a NULL target.
    """
    dim = CategoryDimension.from_frame(categories)
    parsed = goals.select("id", "household_id", parse_breakdown(F.col("breakdown")).alias("w"))
    values = F.map_values(F.col("w"))
    total = F.aggregate(values, F.lit(0).cast(FRACTION), lambda acc, x: (acc + F.coalesce(x, F.lit(0))).cast(FRACTION))
    any_null = F.exists(values, lambda x: x.isNull())
    any_negative = F.exists(values, lambda x: x < 0)
    any_nonzero = F.exists(values, lambda x: x != 0)
    valid = (
        F.col("w").isNotNull()
        & ~F.coalesce(any_null, F.lit(True))
        & ~F.coalesce(any_negative, F.lit(True))
        & F.coalesce(any_nonzero, F.lit(False))
        & (total.cast("double") <= F.lit(1 + SLACK))
    )
    with_flags = parsed.select(
        "id",
        "household_id",
        "w",
        valid.alias("valid"),
        F.when(F.col("w").isNotNull(), F.lit(1) - total.cast("double")).alias("unallocated"),
    )
    entries = with_flags.select(
        "id", "household_id", "valid", "unallocated", F.explode_outer(F.map_entries(F.col("w"))).alias("e")
    ).where(F.col("e").isNull() | (F.col("e.value") != 0) | F.col("e.value").isNull())
    no_rows = with_flags.where(F.col("w").isNull() | ~F.exists(F.map_values("w"), lambda x: x != 0)).select(
        "id", "household_id", "valid", "unallocated", F.lit(None).cast(f"struct<key:string,value:{FRACTION}>").alias("e")
    )
    rows = entries.where(F.col("e").isNotNull()).unionByName(no_rows)
    target = F.col("e.key")
    return rows.select(
        F.col("id").alias("goal_id"),
        "household_id",
        target.alias("target"),
        F.col("e.value").cast("double").alias("fraction"),
        F.when(dim.is_known(target), target).alias("category"),
        "valid",
        "unallocated",
        F.col("e.value").alias("exact_fraction"),
    )


def validate_goal_requests(goals: DataFrame, categories: DataFrame) -> DataFrame:
    """Whether each goal, taken as a creation request in id order, would be accepted, and why not."""
    weights = goal_weights(goals, categories).groupBy("goal_id").agg(
        F.bool_and("valid").alias("valid"), F.first("unallocated").alias("unallocated")
    )
    firsts = goals.groupBy("description").agg(F.min("id").alias("first_id"))
    df = goals.join(weights, goals.id == weights.goal_id, "left").join(firsts, "description", "left")
    reason = (
        F.when(~F.coalesce(F.col("valid"), F.lit(False)), F.lit("bad breakdown"))
        .when(F.col("effective_date").isNull(), F.lit("no start date"))
        .when(F.col("id") > F.col("first_id"), F.lit("duplicate description"))
        .otherwise(F.lit("ok"))
    )
    out = df.select(F.col("id").alias("goal_id"), "household_id", reason.alias("reason"), "unallocated")
    accepted = F.col("reason") == "ok"
    return out.select(
        "goal_id",
        "household_id",
        accepted.alias("accepted"),
        "reason",
        (accepted & (F.col("unallocated") > F.lit(SLACK))).alias("warning"),
    )


def first_active_month(effective_date: Column) -> Column:
    """The first month whose day 1 is on or after the effective date."""
    m = month_of(effective_date)
    return F.when(effective_date == m, m).otherwise(F.add_months(m, 1))


def active_months(goals: DataFrame, first_month, last_month: Column | dt.date) -> DataFrame:
    """One row per (goal, month) in which the goal is active, between the two months.

    Active in m: effective_date <= day 1 of m and (no terminal date or day 1
    of m <= terminal_date). ``last_month`` may be a column (per household);
    where it is NULL there are no months.
    """
    lo = first_active_month(F.col("effective_date"))
    if first_month is not None:
        lo = F.greatest(lo, F.lit(to_date_value(first_month)))
    last = last_month if isinstance(last_month, Column) else F.lit(to_date_value(last_month))
    # least() passes over NULL, so a missing last month must be kept apart.
    hi = F.when(F.col("terminal_date").isNull() | last.isNull(), last).otherwise(F.least(last, month_of(F.col("terminal_date"))))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array())
    return goals.where(F.col("effective_date").isNotNull()).withColumn("month", F.explode(months))


def active_goals(goals: DataFrame, first_month="2019-01-01", last_month="2024-12-01") -> DataFrame:
    """Which goals are active in each month of the span."""
    return active_months(goals, first_month, last_month).select(
        F.col("id").alias("goal_id"), "month", "household_id", "description", "breakdown"
    )


def allocate_surplus(
    ledger: DataFrame, goals: DataFrame, categories: DataFrame, today=None, rollup: DataFrame | None = None
) -> DataFrame:
    """Each finished month's net income split over each valid goal's targets.

    Months run from the goal's first active month to its household's latest
    ledger month, ending at the last month that finished on or before
    ``today``. amount = net income x fraction, rounded half-up to cents.
    ``rollup`` may pass an existing ``monthly_rollup(ledger)``.
    """
    today = to_date_value(today or "2025-01-01")
    last_finished = F.add_months(F.trunc(F.lit(today), "month"), -1)
    weights = goal_weights(goals, categories).where(F.col("valid") & F.col("target").isNotNull())
    if rollup is None:
        latest = latest_period(ledger).select("household_id", "latest_month")
    else:
        latest = rollup.groupBy("household_id").agg(F.max("month").alias("latest_month"))
    valid_goals = goals.join(weights.select(F.col("goal_id").alias("id")).distinct(), "id", "left_semi")
    with_latest = valid_goals.join(latest, "household_id")
    last = F.when(F.col("latest_month").isNotNull(), F.least(F.col("latest_month"), last_finished))
    months = active_months(with_latest, None, last)
    if rollup is None:
        rollup = monthly_rollup(ledger.join(goals.select("household_id").distinct(), "household_id", "left_semi"))
    net = rollup.where(F.col("category").isNotNull() & F.col("month").isNotNull()).groupBy(
        "household_id", "month"
    ).agg(F.sum("total").alias("net"))
    per_month = months.select(F.col("id").alias("goal_id"), "household_id", "month").join(
        net, ["household_id", "month"], "left"
    )
    alloc = per_month.join(weights.select("goal_id", "target", "category", "exact_fraction"), "goal_id")
    share = F.col("exact_fraction").cast("decimal(22,16)")
    amount = F.round(F.coalesce(F.col("net"), F.lit(0)).cast(MONEY) * share, 2)
    return alloc.select(
        "goal_id",
        F.col("target").alias("description"),
        "category",
        F.col("month").alias("date"),
        to_money(amount).alias("amount"),
    )


def goal_backfill(
    ledger: DataFrame, goals: DataFrame, goal_items: DataFrame, categories: DataFrame, today=None,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Allocations not stored yet: no item of the same goal, target and month exists."""
    alloc = allocate_surplus(ledger, goals, categories, today, rollup).withColumn("_m", F.col("date"))
    stored = goal_items.select("goal_id", "description", month_of(F.col("date")).alias("_m")).distinct()
    return alloc.join(stored, ["goal_id", "description", "_m"], "left_anti").drop("_m")


def goals_active_on(goals: DataFrame, period) -> DataFrame:
    """Goals active on day 1 of the period."""
    d, _ = month_bounds(period)
    active = (F.col("effective_date") <= F.lit(d)) & (
        F.col("terminal_date").isNull() | (F.col("terminal_date") >= F.lit(d))
    )
    return goals.where(active)


def _active_items(goals: DataFrame, goal_items: DataFrame, period) -> DataFrame:
    g = goals_active_on(goals, period).select(F.col("id").alias("goal_id"), "household_id")
    return goal_items.join(g, "goal_id")


def latest_contributions(goals: DataFrame, goal_items: DataFrame, period) -> DataFrame:
    """The newest item (by date, then id, any date) per (household, target) of the active goals."""
    items = _active_items(goals, goal_items, period)
    newest = items.groupBy("household_id", F.col("description").alias("target")).agg(
        F.max(F.struct("date", "id", "amount")).alias("n")
    )
    return newest.select(
        "household_id", "target", F.col("n.id").alias("item_id"), F.col("n.date").alias("date"),
        F.col("n.amount").alias("latest_amount"),
    )


def goal_accumulations(goals: DataFrame, goal_items: DataFrame, period) -> DataFrame:
    """Per (household, target) of the active goals: amount accumulated up to day 1, and the latest item."""
    d, _ = month_bounds(period)
    items = _active_items(goals, goal_items, period)
    upto = F.col("date") <= F.lit(d)
    out = items.groupBy("household_id", F.col("description").alias("target")).agg(
        to_money(F.sum(F.when(upto, F.col("amount")))).alias("accumulation"),
        F.count_if(upto).alias("_n"),
        F.max(F.struct("date", "id", "amount")).alias("_latest"),
    )
    return out.where(F.col("_n") > 0).select(
        "household_id", "target", "accumulation", F.col("_latest.amount").alias("latest_amount")
    )


def growth_rates(rates=None) -> Column:
    """Map target -> yearly growth rate."""
    rates = rates or GROWTH_RATES
    pairs = []
    for k, v in rates.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.create_map(*pairs)


def annuity_value(c: Column, monthly_rate: Column, n) -> Column:
    """Value after n months of adding c before each month's growth, from 0."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    grown = F.pow(F.lit(1.0) + monthly_rate, n_col)
    return F.when(
        monthly_rate == 0, c * n_col
    ).otherwise(c * (F.lit(1.0) + monthly_rate) * (grown - F.lit(1.0)) / monthly_rate)


def project_growth(accumulations: DataFrame, rates=None, months: int = PROJECTION_MONTHS) -> DataFrame:
    """Ten-year value of paying the latest Savings or Investment contribution monthly."""
    rate = F.try_element_at(growth_rates(rates), F.col("target"))
    rows = accumulations.withColumn("rate", rate).where(F.col("rate").isNotNull())
    c = F.col("latest_amount").cast("double")
    return rows.select(
        "household_id", "target", "latest_amount", "rate",
        annuity_value(c, F.col("rate") / 12, months).alias("projection"),
    )


def projection_schedule(growth: DataFrame, months: int = PROJECTION_MONTHS) -> DataFrame:
    """The month-by-month balance behind each projection, k = 1..months."""
    rows = growth.select("household_id", "target", "latest_amount", "rate", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("k"))
    c = F.col("latest_amount").cast("double")
    return rows.select(
        "household_id", "target", F.col("k").cast("int").alias("k"),
        annuity_value(c, F.col("rate") / 12, F.col("k")).alias("balance"),
    )


def goal_progress(goals: DataFrame, goal_items: DataFrame, ledger: DataFrame, period, rates=None) -> DataFrame:
    """Accumulation, latest contribution, spending reduction, net progress and projection per target."""
    acc = goal_accumulations(goals, goal_items, period)
    rate = F.try_element_at(growth_rates(rates), F.col("target"))
    start, end = month_bounds(period)
    spent = (
        ledger.where((F.col("txn_date") >= F.lit(start)) & (F.col("txn_date") < F.lit(end)) & F.col("category").isNotNull())
        .join(acc.select("household_id").distinct(), "household_id", "left_semi")
        .groupBy("household_id", F.col("category").alias("target"))
        .agg(F.sum("amount").alias("spent"))
    )
    out = acc.withColumn("rate", rate).join(spent, ["household_id", "target"], "left")
    is_growth = F.col("rate").isNotNull()
    reduction = F.when(~is_growth, to_money(F.coalesce(F.col("spent"), F.lit(0))))
    c = F.col("latest_amount").cast("double")
    return out.select(
        "household_id",
        "target",
        "accumulation",
        to_money(F.col("latest_amount")).alias("latest_amount"),
        reduction.alias("reduction"),
        to_money(F.col("accumulation") + reduction).alias("net"),
        F.when(is_growth, annuity_value(c, F.col("rate") / 12, PROJECTION_MONTHS)).alias("projection"),
    )


def goal_items_in_month(goal_items: DataFrame, goals: DataFrame, period) -> DataFrame:
    """Items dated anywhere in the period, with their goal's household."""
    start, end = month_bounds(period)
    items = goal_items.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    g = goals.select(F.col("id").alias("goal_id"), "household_id")
    return items.join(g, "goal_id", "left").select(
        F.col("id").alias("item_id"), "household_id", "goal_id", "category", "description"
    )


def goal_statement(goal_items: DataFrame, goals: DataFrame, period) -> DataFrame:
    """Items dated on day 1 of the period, with readable labels for custom targets."""
    start, _ = month_bounds(period)
    items = goal_items.where(F.col("date") == F.lit(start))
    g = goals.select(F.col("id").alias("goal_id"), "household_id", F.col("description").alias("goal_description"))
    label = F.coalesce(F.col("category"), F.lit(CUSTOM_GOAL_LABEL))
    return items.join(g, "goal_id").select(
        F.col("id").alias("item_id"), "household_id", "goal_id", "goal_description",
        label.alias("category_label"), F.coalesce(F.col("description"), label).alias("description_label"), "amount",
    )


def goal_balance_history(goal_items: DataFrame, goals: DataFrame, last_month="2024-12-01", rates=None) -> DataFrame:
    """Month-by-month compounded balance of each household's Savings and Investment targets.

    balance(m) = (balance(m-1) + c(m)) * (1 + i) unrolls to
    (1 + i)^(k+1) * sum_{j<=k} c(j) * (1 + i)^(-j) for month index k, so a
    running sum over the (household, target) series gives every balance.
    """
    rates = rates or GROWTH_RATES
    last = to_date_value(last_month)
    g = goals.select(F.col("id").alias("goal_id"), "household_id")
    items = goal_items.where(F.col("description").isin(list(rates))).join(g, "goal_id")
    monthly = items.groupBy("household_id", F.col("description").alias("target"), month_of(F.col("date")).alias("month")).agg(
        F.sum("amount").alias("c")
    )
    firsts = monthly.groupBy("household_id", "target").agg(F.min("month").alias("first"))
    grid = firsts.where(F.col("first") <= F.lit(last)).select(
        "household_id", "target", "first",
        F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    filled = grid.join(monthly, ["household_id", "target", "month"], "left").withColumn(
        "contribution", to_money(F.coalesce(F.col("c"), F.lit(0)))
    )
    growth = F.lit(1.0) + F.try_element_at(growth_rates(rates), F.col("target")) / 12
    k = F.months_between(F.col("month"), F.col("first")).cast("int")
    w = Window.partitionBy("household_id", "target").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    discounted = F.sum(F.col("contribution").cast("double") * F.pow(growth, -k)).over(w)
    return filled.select(
        "household_id", "target", "month", "contribution", (F.pow(growth, k + 1) * discounted).alias("balance")
    )


def judge_requests(goals: DataFrame, requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Goal requests with ``_start``, the date that they ask for, and ``reason``, why they are refused (NULL if accepted)."""
    as_goals = requests.select(
        F.col("request_id").alias("id"), "household_id", "description", "breakdown",
        F.lit(None).cast("date").alias("effective_date"), F.lit(None).cast("date").alias("terminal_date"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )
    validity = goal_weights(as_goals, categories).groupBy(F.col("goal_id").alias("request_id")).agg(F.bool_and("valid").alias("_valid"))
    text = F.col("effective_date").cast("string")
    start = F.when(text.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(text, "yyyy-M-d"))
    req = requests.withColumn("_start", start).join(validity, "request_id")
    taken = goals.select("description").distinct().withColumn("_taken", F.lit(True))
    # Only a request that is fit otherwise can take a description.
    firsts = req.where(F.col("_valid") & F.col("_start").isNotNull()).groupBy("description").agg(F.min("request_id").alias("_first"))
    req = req.join(taken, "description", "left").join(firsts, "description", "left")
    return req.withColumn(
        "reason",
        F.when(~F.col("_valid"), F.lit("bad breakdown"))
        .when(F.col("_start").isNull(), F.lit("no start date"))
        .when(F.coalesce("_taken", F.lit(False)) | (F.col("request_id") != F.col("_first")), F.lit("duplicate description")),
    )


def goal_creation_report(requests: DataFrame, added: DataFrame, refused: DataFrame, allocations: DataFrame) -> DataFrame:
    """What became of each goal request: status, new goal's id and start, and its allocations' number and sum."""
    sums = allocations.groupBy("goal_id").agg(F.count(F.lit(1)).alias("items"), F.sum("amount").alias("allocated"))
    created = added.select("request_id", F.col("id").alias("goal_id"), F.col("effective_date").alias("start_date"))
    found = requests.select("request_id").join(refused.select("request_id", "reason"), "request_id", "left")
    found = found.join(created, "request_id", "left").join(sums, "goal_id", "left")
    return found.select(
        "request_id", F.coalesce("reason", F.lit("created")).alias("status"), "goal_id", "start_date",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"), to_money(F.coalesce("allocated", F.lit(0))).alias("allocated"),
    )


def stale_goal_items(
    ledger: DataFrame, goals: DataFrame, goal_items: DataFrame, categories: DataFrame, today=None
) -> DataFrame:
    """Stored allocations, by goal, target and month, whose sum is no longer what the month's net income gives."""
    month = month_of(F.col("date")).alias("month")
    stored = goal_items.groupBy("goal_id", "description", month).agg(to_money(F.sum("amount")).alias("stored"))
    due = allocate_surplus(ledger, goals, categories, today).select("goal_id", "description", F.col("date").alias("month"), "amount")
    found = stored.join(due, ["goal_id", "description", "month"], "left")
    found = found.withColumn("due", to_money(F.coalesce("amount", F.lit(0)))).where("stored <> due")
    return found.select("goal_id", "description", "month", "stored", "due", to_money(F.col("due") - F.col("stored")).alias("difference"))


def add_goals(goals: DataFrame, requests: DataFrame, categories: DataFrame, now=None) -> tuple[DataFrame, DataFrame]:
    """Create goals from requests: (accepted goal rows with new ids, refused requests with reasons).

    ``requests`` has request_id, household_id, description, breakdown (JSON
    text) and effective_date (a DATE, or ISO ``yyyy-mm-dd`` text). A request
    is accepted when its breakdown is valid, its date reads, and no stored
    goal or earlier request has the same description. Accepted goals are
    open (no terminal date); their breakdown is stored as normalized JSON
    without zero shares.
    """
    req = judge_requests(goals, requests, categories)
    refused = req.where(F.col("reason").isNotNull()).select("request_id", "household_id", "description", "reason")
    accepted = req.where(F.col("reason").isNull())
    shares = F.map_filter(parse_breakdown(F.col("breakdown")), lambda k, v: v != 0)
    normalized = F.to_json(F.transform_values(shares, lambda k, v: v.cast("double")))
    created = F.lit(now).cast("timestamp_ntz") if now else F.localtimestamp()
    rows = accepted.select(
        "request_id", "household_id", "description", normalized.alias("breakdown"),
        F.col("_start").alias("effective_date"), F.lit(None).cast("date").alias("terminal_date"),
        created.alias("created_at"),
    )
    numbered = number_rows(rows, ["request_id"], "id", next_id_base(goals))
    return numbered.select(*goals.columns, "request_id"), refused
