"""Apply the whole edit queue in request order, producing the next version of every table.

Requests of different kinds can touch the same ledger row (recategorize,
recategorize a vendor, set the amount or memo, amortize). Each row's own
requests are gathered, sorted by request id and folded with ``aggregate``,
so the result equals applying the queue one request at a time. Rows that an
adjustment or an amortization creates take part in the vendor requests after it.
Requests by id name rows of the stored ledger, and of several amortizations of a
row the newest counts. Flags are folded the same way per transaction id. The vendor map and budgets only
depend on their own requests and use the set-wise operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import STORED_MONEY
from ledgerlake.functions.text import contains_literal
from ledgerlake.operators import edits
from ledgerlake.operators.dimensions import CategoryDimension
from ledgerlake.operators.ids import next_id_base, number_rows
from ledgerlake.operators.vendors import rows_of_vendors

ROW_ACTIONS = ("recategorize", "set_amount", "set_memo", "amortize")
ID_ACTIONS = ROW_ACTIONS + ("flag", "unflag")


@dataclass
class EditResult:
    """Next versions of the edited tables and the outcome of every request."""

    ledger: DataFrame
    flags: DataFrame
    vendor_map: DataFrame
    budgets: DataFrame
    outcomes: DataFrame


def _event(df: DataFrame) -> DataFrame:
    return df.select(
        "id",
        F.struct(
            "request_id", "action", F.col("category").alias("new_category"), F.col("amount").alias("new_amount"),
            F.col("memo").alias("new_memo"), "months",
        ).alias("e"),
    )


def _step(state: Column, e: Column) -> Column:
    """One request applied to a row's (category, memo, amount, amortizations)."""
    action = e["action"]
    recat = action.isin("recategorize", "recategorize_vendor")
    memo_base = F.coalesce(state["memo"], F.lit(""))
    n = e["months"]
    installment = F.round(state["amount"] / n, 2).cast(STORED_MONEY)
    amortize = (action == "amortize") & state["amount"].isNotNull()
    new_cat = F.when(recat, e["new_category"]).otherwise(state["cat"])
    new_memo = (
        F.when(recat, F.concat(memo_base, edits.recategorize_note(state["cat"], e["new_category"])))
        .when(action == "set_memo", e["new_memo"])
        .when(amortize, F.concat(memo_base, F.lit(" 1/"), n.cast("string"), F.lit(" amortized transaction.")))
        .otherwise(state["memo"])
    )
    new_amount = (
        F.when(action == "set_amount", e["new_amount"].cast(STORED_MONEY))
        .when(amortize, installment)
        .otherwise(state["amount"])
    )
    record = F.struct(e["request_id"].alias("request_id"), n.alias("n"), installment.alias("installment"),
                      state["cat"].alias("category"))
    amort = F.when(amortize, F.concat(state["amort"], F.array(record))).otherwise(state["amort"])
    return F.struct(new_cat.alias("cat"), new_memo.alias("memo"), new_amount.alias("amount"), amort.alias("amort"))


def _start(row: Column | None = None) -> Column:
    """The state of a ledger row before its requests, from its columns or from a struct of them."""
    of = F.col if row is None else row.getField
    amortizations = F.array().cast("array<struct<request_id:bigint,n:int,installment:decimal(10,2),category:string>>")
    return F.struct(of("category").alias("cat"), of("memo").alias("memo"), of("amount").alias("amount"), amortizations.alias("amort"))


def _with_refusals(ledger: DataFrame, edit_requests: DataFrame) -> DataFrame:
    """The requests with ``_known`` (their id is in the ledger) and ``_refusal``, why a request by id changes no row."""
    rows = ledger.select(F.col("id").alias("transaction_id"), F.col("txn_date").alias("_date"), F.col("amount").alias("_amount"))
    known = edits.named_rows(rows, edit_requests).dropDuplicates(["transaction_id"]).withColumn("_known", F.lit(True))
    newest = edits.requests_for(edit_requests, "amortize").groupBy("transaction_id").agg(F.max("request_id").alias("_newest"))
    # An amortization divides the amount that the row has by then.
    amounts = edits.requests_for(edit_requests, "set_amount").join(newest, "transaction_id").where(F.col("request_id") < F.col("_newest"))
    amounts = amounts.groupBy("transaction_id").agg(F.max_by(F.struct(F.col("amount").alias("v")), "request_id").alias("_set"))
    req = edit_requests
    for part in (known, newest, amounts):
        req = req.join(part, "transaction_id", "left")
    amount = F.when(F.col("_set").isNotNull(), F.col("_set.v")).otherwise(F.col("_amount"))
    amortize = F.col("action") == "amortize"
    refusal = (
        F.when(F.col("action").isin(*ID_ACTIONS) & F.col("_known").isNull(), F.lit("unknown transaction id"))
        .when(amortize & (F.col("months").isNull() | (F.col("months") < 1)), F.lit("months must be at least 1"))
        .when(amortize & (F.col("request_id") != F.col("_newest")), F.lit("superseded by a later amortize request"))
        .when(amortize & (F.col("_date").isNull() | amount.isNull()), F.lit("transaction has no date or amount"))
    )
    return req.withColumn("_refusal", refusal).drop("_date", "_amount", "_newest", "_set")


def _edited_later(new_rows: DataFrame, vendor_requests: DataFrame) -> DataFrame:
    """Created rows (by request_id and k) after the vendor requests that follow the one that created them."""
    later = _event(vendor_requests.withColumn("id", F.col("request_id"))).withColumnRenamed("id", "_later")
    later = later.join(vendor_requests.select(F.col("request_id").alias("_later"), F.col("household_id").alias("_h"), F.col("vendor").alias("_vendor")), "_later")
    hit = (F.col("household_id") == F.col("_h")) & contains_literal(F.col("description"), F.col("_vendor")) & (F.col("_later") > F.col("request_id"))
    grouped = new_rows.join(later, hit, "left").groupBy("request_id", "k").agg(
        F.first(F.struct(*new_rows.columns)).alias("row"), F.array_sort(F.collect_list("e")).alias("events")
    )
    folded = grouped.withColumn("s", F.aggregate("events", _start(F.col("row")), _step))
    changed = {"category": F.col("s.cat"), "memo": F.col("s.memo")}
    return folded.select(*(changed.get(name, F.col("row").getField(name)).alias(name) for name in new_rows.columns))


def apply_edit_requests(
    ledger: DataFrame,
    flags: DataFrame,
    vendor_map: DataFrame,
    budgets: DataFrame,
    categories: DataFrame,
    edit_requests: DataFrame,
) -> EditResult:
    """Apply every queued request in ``request_id`` order."""
    dim = CategoryDimension.from_frame(categories)
    req = _with_refusals(ledger, edit_requests)
    by_id_ok = req.where(F.col("action").isin(*ROW_ACTIONS) & F.col("_refusal").isNull()).withColumn("id", F.col("transaction_id"))

    vendor_req = edit_requests.where((F.col("action") == "recategorize_vendor") & F.col("vendor").isNotNull())
    matched = rows_of_vendors(
        ledger.select("id", "household_id", "description"),
        vendor_req.select("request_id", "action", "household_id", "vendor", "category", "amount", "memo", "months"),
    )
    events = _event(by_id_ok).unionByName(_event(matched))
    grouped = events.groupBy("id").agg(F.array_sort(F.collect_list("e")).alias("events"))
    base = ledger.join(grouped, "id", "left")
    folded = base.withColumn(
        "s", F.when(F.col("events").isNull(), _start()).otherwise(F.aggregate("events", _start(), _step))
    )
    changed_ledger = folded.select(
        "id", "household_id", "card", "txn_date", "description", F.col("s.cat").alias("category"), "type",
        F.col("s.amount").alias("amount"), F.col("s.memo").alias("memo"), F.col("s.amort").alias("_amort"),
    )

    # Installment rows of amortizations and adjustment rows get new ids.
    inst = changed_ledger.where(F.size("_amort") > 0).select(
        F.col("id").alias("source_id"), "household_id", "card", "txn_date", "description",
        F.explode("_amort").alias("a"),
    ).withColumn("k", F.explode(F.sequence(F.lit(2), F.greatest(F.col("a.n"), F.lit(2)))))
    inst = inst.where(F.col("k") <= F.col("a.n")).select(
        F.col("a.request_id").alias("request_id"), F.col("k").cast("int").alias("k"), "household_id", "card",
        F.add_months("txn_date", F.col("k") - 1).alias("txn_date"), "description",
        F.col("a.category").alias("category"), F.lit(None).cast("string").alias("type"),
        F.col("a.installment").alias("amount"),
        F.concat(
            F.lit(" "), F.col("k").cast("string"), F.lit("/"), F.col("a.n").cast("string"),
            F.lit(" amortized transaction. Original transaction ID: "), F.col("source_id").cast("string"),
        ).alias("memo"),
    )
    adjust = edits.add_adjustments(edit_requests).select(
        "request_id", F.lit(1).alias("k"), "household_id", "card", "txn_date", "description", "category", "type",
        "amount", "memo",
    )
    created = _edited_later(inst.unionByName(adjust), vendor_req)
    new_rows = number_rows(created, ["request_id", "k"], "id", next_id_base(ledger))
    ledger_cols = ["id", "household_id", "card", "txn_date", "description", "category", "type", "amount", "memo"]
    next_ledger = changed_ledger.select(*ledger_cols).unionByName(new_rows.select(*ledger_cols))

    next_flags, flag_status = _apply_flags(flags, req)
    outcomes = _outcomes(req, dim, flag_status, edit_requests, categories)
    next_vendor_map = _next_vendor_map(vendor_map, edit_requests, categories)
    new_budgets = edits.set_budgets(edit_requests, categories)
    numbered_budgets = number_rows(new_budgets, ["request_id"], "id", next_id_base(budgets))
    next_budgets = budgets.unionByName(numbered_budgets.select(*budgets.columns))
    return EditResult(next_ledger, next_flags, next_vendor_map, next_budgets, outcomes)


def _apply_flags(flags: DataFrame, req: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold flag, unflag and recategorize requests per transaction id over the current flags."""
    ev = req.where(F.col("action").isin("flag", "unflag", "recategorize") & F.col("_known")).select(
        "transaction_id", F.struct("request_id", "action", "requested_at").alias("e")
    )
    grouped = ev.groupBy("transaction_id").agg(F.array_sort(F.collect_list("e")).alias("events"))
    current = flags.groupBy("transaction_id").agg(F.max("created_at").alias("created_at"))
    both = current.join(grouped, "transaction_id", "full")
    status_t = "array<struct<request_id:bigint,status:string>>"
    start = F.struct(
        F.col("created_at").isNotNull().alias("on"), F.col("created_at").alias("at"),
        F.array().cast(status_t).alias("st"),
    )

    def step(s, e):
        is_flag = e["action"] == "flag"
        status = F.when(s["on"], F.lit("already flagged")).otherwise(F.lit("flagged"))
        st = F.when(is_flag, F.concat(s["st"], F.array(F.struct(e["request_id"].alias("request_id"), status.alias("status"))))).otherwise(s["st"])
        on = F.when(is_flag, F.lit(True)).otherwise(F.lit(False))
        at = F.when(is_flag & ~s["on"], e["requested_at"]).when(is_flag, s["at"]).otherwise(F.lit(None).cast("timestamp_ntz"))
        return F.struct(on.alias("on"), at.alias("at"), st.alias("st"))

    folded = both.withColumn(
        "s", F.when(F.col("events").isNull(), start).otherwise(F.aggregate("events", start, step))
    )
    next_flags = folded.where(F.col("s.on")).select("transaction_id", F.col("s.at").alias("created_at"))
    statuses = folded.select(F.explode("s.st").alias("x")).select("x.request_id", "x.status")
    return next_flags, statuses


def _next_vendor_map(vendor_map: DataFrame, edit_requests: DataFrame, categories: DataFrame) -> DataFrame:
    mapped = edits.upsert_vendor_map(vendor_map, edit_requests, categories)
    keep = mapped.where(F.col("id").isNotNull())
    new = mapped.where(F.col("id").isNull()).drop("id")
    numbered = number_rows(new, ["household_id", "vendor"], "id", next_id_base(vendor_map))
    return keep.select("id", "household_id", "vendor", "category").unionByName(
        numbered.select("id", "household_id", "vendor", "category")
    )


def _outcomes(req: DataFrame, dim: CategoryDimension, flag_status: DataFrame, edit_requests: DataFrame,
              categories: DataFrame) -> DataFrame:
    """One row per request: 'applied', 'refused' with a reason, or the flag status."""
    unknown_cat = F.col("category").isNotNull() & ~dim.is_known(F.col("category"))
    reason = (
        F.when(F.col("_refusal").isNotNull(), F.col("_refusal"))
        .when((F.col("action") == "map_vendor") & (F.col("vendor").isNull() | unknown_cat), F.lit("missing vendor or unknown category"))
        .when((F.col("action") == "recategorize_vendor") & F.col("vendor").isNull(), F.lit("missing vendor"))
        .when((F.col("action") == "set_budget") & (F.col("household_id").isNull() | F.col("amount").isNull() | ~dim.is_known(F.col("category"))),
              F.lit("missing value or unknown category"))
        .when((F.col("action") == "adjust") & (F.col("household_id").isNull() | F.col("month").isNull() | F.col("amount").isNull()),
              F.lit("missing household, month or amount"))
        .when(~F.col("action").isin(*ID_ACTIONS, "recategorize_vendor", "map_vendor", "set_budget", "adjust"), F.lit("unknown action"))
    )
    out = req.select("request_id", "action", reason.alias("reason")).join(flag_status, "request_id", "left")
    status = F.when(F.col("reason").isNotNull(), F.lit("refused")).otherwise(F.coalesce(F.col("status"), F.lit("applied")))
    note = F.when((F.col("action") == "recategorize_vendor") & F.col("reason").isNull(), F.lit(None))
    return out.select("request_id", "action", status.alias("status"), F.coalesce(F.col("reason"), note).alias("reason"))
