"""Batch edits from the request queue: each takes a table and requests and returns changes.

Requests apply in ``request_id`` order. Where several requests touch the
same ledger row, the row's own requests are gathered (a handful per row),
sorted and folded with ``aggregate``, so later requests see the effect of
earlier ones, exactly as if applied one at a time. Refused requests are
returned with a reason by the ``refused_*`` functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.constants import NOTE_RECATEGORIZED, NOTE_SET_NULL
from ledgerlake.functions.dates import month_of
from ledgerlake.functions.money import STORED_MONEY
from ledgerlake.functions.text import text_or_none
from ledgerlake.operators.dimensions import CategoryDimension
from ledgerlake.operators.vendors import rows_of_vendors


def requests_for(edit_requests: DataFrame, *actions: str) -> DataFrame:
    """Requests with one of the actions."""
    return edit_requests.where(F.col("action").isin(list(actions)))


def recategorize_note(old: Column, new: Column) -> Column:
    """Memo note of one recategorization: from ``old``, plus a second note when set to NULL."""
    first = F.concat(F.lit(NOTE_RECATEGORIZED), text_or_none(old))
    return F.when(new.isNull(), F.concat(first, F.lit(NOTE_SET_NULL), text_or_none(old))).otherwise(first)


def _fold_recategorizations(rows: DataFrame, key: str) -> DataFrame:
    """Fold each row's (request_id, category) list over its original category and memo.

    ``rows`` has one row per (ledger row, request) with the ledger row's
    ``category`` and ``memo`` and the request's ``request_id`` and
    ``new_category``.
    """
    grouped = rows.groupBy(key, "household_id", "category", "memo").agg(
        F.array_sort(F.collect_list(F.struct("request_id", "new_category"))).alias("reqs")
    )
    start = F.struct(F.col("category").alias("cat"), F.coalesce(F.col("memo"), F.lit("")).alias("memo"))

    def step(state, req):
        return F.struct(
            req["new_category"].alias("cat"),
            F.concat(state["memo"], recategorize_note(state["cat"], req["new_category"])).alias("memo"),
        )

    folded = grouped.withColumn("s", F.aggregate("reqs", start, step))
    return folded.select(key, "household_id", F.col("s.cat").alias("category"), F.col("s.memo").alias("memo"))


def recategorize(ledger: DataFrame, flags: DataFrame, edit_requests: DataFrame) -> DataFrame:
    """Apply category changes by id: new category, memo notes, and whether the row was flagged."""
    req = requests_for(edit_requests, "recategorize").select(
        "request_id", F.col("transaction_id").alias("id"), F.col("category").alias("new_category")
    )
    rows = ledger.select("id", "household_id", "category", "memo").join(req, "id")
    out = _fold_recategorizations(rows, "id")
    flagged = flags.select(F.col("transaction_id").alias("id")).distinct().withColumn("unflagged", F.lit(True))
    return out.join(flagged, "id", "left").select(
        "id", "household_id", "category", "memo", F.coalesce(F.col("unflagged"), F.lit(False)).alias("unflagged")
    )


def named_rows(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows whose ``transaction_id`` a request names.

    The large table stands on the left, so that Spark can send it the few ids
    instead of shuffling it; outer joins then meet only these rows.
    """
    return rows.join(requests.select("transaction_id").distinct(), "transaction_id", "left_semi")


def refused_by_id(ledger: DataFrame, edit_requests: DataFrame, *actions: str) -> DataFrame:
    """Requests naming a transaction id that is not in the ledger."""
    req = requests_for(edit_requests, *actions)
    known = named_rows(ledger.select(F.col("id").alias("transaction_id")), req)
    return req.join(known, "transaction_id", "left_anti").select(
        "request_id", "action", "transaction_id", F.lit("unknown transaction id").alias("reason")
    )


def vendor_matches(ledger: DataFrame, edit_requests: DataFrame) -> DataFrame:
    """(ledger row, request) pairs where the row's description contains the request's vendor literally."""
    req = requests_for(edit_requests, "recategorize_vendor").where(F.col("vendor").isNotNull()).select(
        "request_id", "household_id", "vendor", F.col("category").alias("new_category")
    )
    return rows_of_vendors(ledger.select("id", "household_id", "description", "category", "memo"), req)


def recategorize_vendor(ledger: DataFrame, edit_requests: DataFrame) -> DataFrame:
    """Recategorize every row of each vendor (literal, case-sensitive substring), over all history."""
    return _fold_recategorizations(vendor_matches(ledger, edit_requests), "id")


def vendor_map_requests(edit_requests: DataFrame) -> DataFrame:
    return requests_for(edit_requests, "map_vendor", "recategorize_vendor").where(F.col("vendor").isNotNull())


def refused_vendor_map(edit_requests: DataFrame, categories: DataFrame) -> DataFrame:
    """Vendor mapping requests naming a category that does not exist."""
    dim = CategoryDimension.from_frame(categories)
    req = vendor_map_requests(edit_requests)
    return req.where(F.col("category").isNotNull() & ~dim.is_known(F.col("category"))).select(
        "request_id", "action", "household_id", "vendor", F.lit("unknown category").alias("reason")
    )


def upsert_vendor_map(vendor_map: DataFrame, edit_requests: DataFrame, categories: DataFrame) -> DataFrame:
    """The vendor map after the requests: set or replace a mapping, or remove it for a NULL category.

    Only the last accepted request per (household, vendor) decides; requests
    naming unknown categories change nothing.
    """
    dim = CategoryDimension.from_frame(categories)
    req = vendor_map_requests(edit_requests).where(F.col("category").isNull() | dim.is_known(F.col("category")))
    last = req.groupBy("household_id", "vendor").agg(
        F.max_by(F.struct(F.col("category").alias("c")), "request_id").alias("last"), F.max("request_id").alias("rid")
    )
    existing = vendor_map.groupBy("household_id", "vendor").agg(
        F.max_by("category", "id").alias("category"), F.max("id").alias("id")
    )
    merged = existing.join(last, ["household_id", "vendor"], "full")
    category = F.when(F.col("last").isNotNull(), F.col("last.c")).otherwise(F.col("category"))
    return merged.select("household_id", "vendor", category.alias("category"), "id").where(
        F.col("category").isNotNull()
    )


def add_adjustments(edit_requests: DataFrame) -> DataFrame:
    """Manual ledger rows, one per accepted request, dated day 1 of the requested month."""
    req = requests_for(edit_requests, "adjust").where(
        F.col("household_id").isNotNull() & F.col("month").isNotNull() & F.col("amount").isNotNull()
    )
    return req.select(
        "request_id",
        "household_id",
        month_of(F.col("month")).alias("txn_date"),
        "description",
        "category",
        F.col("amount").cast(STORED_MONEY).alias("amount"),
        F.lit(None).cast("string").alias("card"),
        F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("string").alias("memo"),
    )


def refused_adjustments(edit_requests: DataFrame) -> DataFrame:
    req = requests_for(edit_requests, "adjust")
    missing = F.col("household_id").isNull() | F.col("month").isNull() | F.col("amount").isNull()
    return req.where(missing).select("request_id", "action", F.lit("missing household, month or amount").alias("reason"))


def set_budgets(edit_requests: DataFrame, categories: DataFrame) -> DataFrame:
    """New budget versions for known categories, truncated toward zero to whole dollars."""
    dim = CategoryDimension.from_frame(categories)
    req = requests_for(edit_requests, "set_budget").where(
        F.col("household_id").isNotNull() & F.col("amount").isNotNull() & dim.is_known(F.col("category"))
    )
    return req.select(
        "request_id", "household_id", "category", F.col("amount").cast("int").alias("budget"),
        F.col("requested_at").alias("set_at"),
    )


def refused_budgets(edit_requests: DataFrame, categories: DataFrame) -> DataFrame:
    dim = CategoryDimension.from_frame(categories)
    req = requests_for(edit_requests, "set_budget")
    ok = F.col("household_id").isNotNull() & F.col("amount").isNotNull() & dim.is_known(F.col("category"))
    return req.where(~ok).select("request_id", "action", F.lit("missing value or unknown category").alias("reason"))


def flag_transactions(ledger: DataFrame, flags: DataFrame, edit_requests: DataFrame) -> DataFrame:
    """Status of each flag request: unknown id, already flagged, or flagged now."""
    req = requests_for(edit_requests, "flag").select("request_id", "transaction_id", "requested_at")
    known = named_rows(ledger.select(F.col("id").alias("transaction_id")), req).distinct().withColumn("_known", F.lit(True))
    flagged = flags.select("transaction_id").distinct().withColumn("_flagged", F.lit(True))
    df = req.join(known, "transaction_id", "left").join(flagged, "transaction_id", "left")
    fresh = df.where(F.col("_known") & F.col("_flagged").isNull())
    firsts = fresh.groupBy("transaction_id").agg(F.min("request_id").alias("_first"))
    df = df.join(firsts, "transaction_id", "left")
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown"))
        .when(F.col("_flagged") | (F.col("request_id") != F.col("_first")), F.lit("already flagged"))
        .otherwise(F.lit("flagged"))
    )
    return df.select(
        "request_id", "transaction_id", status.alias("status"),
        F.when(status == "flagged", F.col("requested_at")).alias("created_at"),
    )


def unflag_transactions(flags: DataFrame, edit_requests: DataFrame) -> DataFrame:
    """Flags left after removing every id named by an unflag request."""
    named = requests_for(edit_requests, "unflag").where(F.col("transaction_id").isNotNull()).select("transaction_id")
    return flags.join(named, "transaction_id", "left_anti")


def update_transactions(ledger: DataFrame, edit_requests: DataFrame) -> DataFrame:
    """New amount and memo of each row named by set_amount or set_memo requests; the latest wins."""
    req = requests_for(edit_requests, "set_amount", "set_memo").where(F.col("transaction_id").isNotNull())
    latest = req.groupBy(F.col("transaction_id").alias("id")).agg(
        F.max_by(F.struct(F.col("amount").alias("v")), F.when(F.col("action") == "set_amount", F.col("request_id"))).alias("a"),
        F.max(F.when(F.col("action") == "set_amount", F.col("request_id"))).alias("a_id"),
        F.max_by(F.struct(F.col("memo").alias("v")), F.when(F.col("action") == "set_memo", F.col("request_id"))).alias("m"),
        F.max(F.when(F.col("action") == "set_memo", F.col("request_id"))).alias("m_id"),
    )
    df = ledger.select("id", "household_id", "amount", "memo").join(latest, "id")
    return df.select(
        "id",
        "household_id",
        F.when(F.col("a_id").isNotNull(), F.col("a.v")).otherwise(F.col("amount")).cast(STORED_MONEY).alias("amount"),
        F.when(F.col("m_id").isNotNull(), F.col("m.v")).otherwise(F.col("memo")).alias("memo"),
    )


def amortize_requests(ledger: DataFrame, edit_requests: DataFrame) -> DataFrame:
    """The counting amortize request of each transaction, with the ledger row and a refusal reason."""
    req = requests_for(edit_requests, "amortize")
    req = req.groupBy("transaction_id").agg(
        F.max_by(F.struct("request_id", "months", "household_id"), "request_id").alias("r")
    ).select("transaction_id", "r.*")
    rows = ledger.select(
        F.col("id").alias("transaction_id"), F.col("household_id").alias("row_household"), "card", "txn_date",
        "description", "category", F.col("amount").alias("row_amount"), "memo",
    )
    df = req.select("request_id", "transaction_id", "months", "household_id").join(
        named_rows(rows, req), "transaction_id", "left"
    )
    reason = (
        F.when(F.col("months").isNull() | (F.col("months") < 1), F.lit("months must be at least 1"))
        .when(F.col("row_household").isNull(), F.lit("unknown transaction id"))
        .when(F.col("txn_date").isNull() | F.col("row_amount").isNull(), F.lit("transaction has no date or amount"))
    )
    return df.withColumn("reason", reason)


def amortize_transactions(ledger: DataFrame, edit_requests: DataFrame) -> DataFrame:
    """Installments of each accepted amortize request, and one row per refused request.

    Installment k of n is dated the original date plus k - 1 months
    (clamped to month end) and carries amount / n rounded half-up to cents;
    installment 1 is the original row itself.
    """
    df = amortize_requests(ledger, edit_requests)
    ok = df.where(F.col("reason").isNull())
    installment = F.round(F.col("row_amount") / F.col("months"), 2).cast(STORED_MONEY)
    rows = ok.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("months")))).select(
        "request_id", "transaction_id", F.col("k").cast("int").alias("k"), F.col("months").cast("int").alias("n"),
        F.add_months(F.col("txn_date"), F.col("k") - 1).alias("txn_date"), installment.alias("amount"),
        F.col("row_household").alias("household_id"), "category", F.lit(False).alias("refused"),
    )
    refused = df.where(F.col("reason").isNotNull()).select(
        "request_id", "transaction_id", F.lit(None).cast("int").alias("k"), F.col("months").cast("int").alias("n"),
        F.lit(None).cast("date").alias("txn_date"), F.lit(None).cast(STORED_MONEY).alias("amount"),
        F.coalesce(F.col("row_household"), F.col("household_id")).alias("household_id"),
        F.lit(None).cast("string").alias("category"), F.lit(True).alias("refused"),
    )
    return rows.unionByName(refused)


def amortized_ledger_rows(ledger: DataFrame, edit_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changed original rows, new installment rows without ids) for the accepted amortize requests."""
    df = amortize_requests(ledger, edit_requests).where(F.col("reason").isNull())
    n = F.col("months")
    installment = F.round(F.col("row_amount") / n, 2).cast(STORED_MONEY)
    memo = F.coalesce(F.col("memo"), F.lit(""))
    changed = df.select(
        F.col("transaction_id").alias("id"), installment.alias("amount"),
        F.concat(memo, F.lit(" 1/"), n.cast("string"), F.lit(" amortized transaction.")).alias("memo"),
    )
    extra = df.where(n > 1).withColumn("k", F.explode(F.sequence(F.lit(2), n)))
    new_rows = extra.select(
        F.col("row_household").alias("household_id"), "card",
        F.add_months(F.col("txn_date"), F.col("k") - 1).alias("txn_date"), "description", "category",
        F.lit(None).cast("string").alias("type"), installment.alias("amount"),
        F.concat(
            F.lit(" "), F.col("k").cast("string"), F.lit("/"), n.cast("string"),
            F.lit(" amortized transaction. Original transaction ID: "), F.col("transaction_id").cast("string"),
        ).alias("memo"),
        F.col("transaction_id").alias("source_id"), F.col("k").alias("installment"),
    )
    return changed, new_rows
