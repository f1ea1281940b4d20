"""Checks of bank statements: running balances, and card payments on both statements."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlake.constants import BANK_CARD_PAYMENT_TEXT, CARD_PAYMENT_DESCRIPTION
from ledgerlake.functions.dates import parse_mdy
from ledgerlake.functions.money import MONEY, PLAIN_DECIMAL, parse_plain_decimal, to_money
from ledgerlake.sources.statements import card_label, typed_bank_lines

PAYMENT_DAYS = 5  # between a payment on the two statements, at most
ROWS_PER_CALL = 50_000


def within_day() -> WindowSpec:
    """A day's lines of one household in their order: files by name, each with its newest line first."""
    return Window.partitionBy("household_id", "txn_date").orderBy(F.asc("source_path"), F.desc("line_no"))


def dated_bank_lines(bank_lines: DataFrame) -> DataFrame:
    """All bank lines with a readable date and amount, card payments and transfers too, with the bank's own balance (NULL if unreadable)."""
    balance = F.translate("running_balance", "$,", "")
    lines = bank_lines.withColumn("balance", F.when(balance.rlike(PLAIN_DECIMAL), balance.try_cast(MONEY)))
    return typed_bank_lines(lines, "balance").where("valid").select("source_path", "line_no", "household_id", "txn_date", "amount", "balance")


def with_running_balance(lines: DataFrame) -> DataFrame:
    """Replace ``balance`` by the sum of the household's amounts up to each line.

    Days are added up first, so that no window holds more than the lines of one
    day or the days of one household.
    """
    day = ["household_id", "txn_date"]
    before = F.sum("day_total").over(Window.partitionBy("household_id").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1))
    days = lines.groupBy(*day).agg(F.sum("amount").alias("day_total")).select(*day, F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.sum("amount").over(within_day().rowsBetween(Window.unboundedPreceding, 0))
    return lines.withColumn("balance", inside).join(days, day).withColumn("balance", to_money(F.col("balance") + F.col("before"))).drop("before")


def balance_breaks(lines: DataFrame) -> DataFrame:
    """The lines whose balance isn't the preceding line's balance and their own amount.

    A household's lines follow each other by date, then as in ``within_day``; those
    without a balance are passed over. A line's predecessor is in its own day, or
    it is the last line of the latest day before.
    """
    day = ["household_id", "txn_date"]
    known = lines.where(F.col("balance").isNotNull())
    last = known.groupBy(*day).agg(F.max_by("balance", F.struct("source_path", -F.col("line_no"))).alias("last"))
    before = last.select(*day, F.lag("last").over(Window.partitionBy("household_id").orderBy("txn_date")).alias("before"))
    previous = F.lag("balance").over(within_day())
    found = known.withColumn("previous", previous).join(before, day)
    found = found.withColumn("expected_balance", to_money(F.coalesce("previous", "before") + F.col("amount"))).where("balance != expected_balance")
    return found.select(
        "source_path", "line_no", "household_id", "txn_date", "amount", to_money(F.col("balance")).alias("balance"), "expected_balance",
        to_money(F.col("balance") - F.col("expected_balance")).alias("difference"),
    )


def bank_card_payments(bank_lines: DataFrame) -> DataFrame:
    """Bank lines that pay a card bill; an unreadable date or amount is NULL."""
    paid = F.contains(F.lower("description"), F.lit(BANK_CARD_PAYMENT_TEXT))
    return typed_bank_lines(bank_lines.where(paid)).select("source_path", "line_no", "household_id", "txn_date", "amount")


def card_payments(card_lines: DataFrame) -> DataFrame:
    """Card lines that are payments to the card; an unreadable date or amount is NULL."""
    return card_lines.where(F.col("description") == CARD_PAYMENT_DESCRIPTION).select(
        "source_path", "line_no", "household_id", card_label(F.col("source_path")).alias("card"),
        parse_mdy(F.col("transaction_date")).alias("txn_date"), parse_plain_decimal(F.col("amount")).alias("amount"),
    )


def _pair(rows: pd.DataFrame, days: int) -> pd.DataFrame:
    """Give each bank payment, in order, the first free card payment of its run within ``days``; ``rows`` is sorted by run, date, path and line."""
    free: dict[tuple, list] = {}
    for r in rows[~rows["from_bank"]].itertuples():
        free.setdefault((r.household_id, r.owed, r.run), []).append((r.txn_date, r.source_path, r.line_no))
    found = []
    for r in rows[rows["from_bank"]].itertuples():
        waiting = free.get((r.household_id, r.owed, r.run), [])
        while waiting and (r.txn_date - waiting[0][0]).days > days:
            waiting.pop(0)  # too old for this payment and for all later ones
        if waiting and (waiting[0][0] - r.txn_date).days <= days:
            found.append((r.source_path, r.line_no, *waiting.pop(0)[1:]))
    return pd.DataFrame(found, columns=["source_path", "line_no", "card_path", "card_line_no"])


def match_payments(bank: DataFrame, card: DataFrame, days: int = PAYMENT_DAYS) -> DataFrame:
    """Each bank payment with the card payment that it is, one to one; NULL where a card statement is missing.

    Payments pair if household and amount agree, with opposite signs, and their
    dates are at most ``days`` apart. Bank payments choose in order of date, path
    and line, each the first that is free. Card payments equal in household, card,
    date and amount are one. Payments of one household and amount fall into runs,
    cut where more than ``days`` pass without any, and each run is matched by itself.
    """
    order = F.struct("source_path", "line_no")
    once = card.groupBy("household_id", "card", "txn_date", "amount").agg(F.min(order).alias("at")).select("household_id", "txn_date", "amount", "at.source_path", "at.line_no")
    shape = lambda rows, from_bank: rows.select("household_id", (F.col("amount") * (-1 if from_bank else 1)).cast("decimal(18,2)").alias("owed"), "txn_date", "source_path", "line_no", F.lit(from_bank).alias("from_bank"))
    rows = shape(bank, True).unionByName(shape(once, False)).where(F.col("txn_date").isNotNull() & F.col("owed").isNotNull() & F.col("household_id").isNotNull())
    same = Window.partitionBy("household_id", "owed").orderBy("txn_date", "source_path", "line_no", "from_bank")
    starts = F.coalesce(F.datediff("txn_date", F.lag("txn_date").over(same)) > days, F.lit(False)).cast("int")
    rows = rows.withColumn("starts", starts).withColumn("run", F.sum("starts").over(same)).drop("starts")
    calls = bank.count() // ROWS_PER_CALL + 1
    call = F.pmod(F.xxhash64("household_id", "owed", "run"), F.lit(calls)).alias("call")
    sort = ["household_id", "owed", "run", "txn_date", "source_path", "line_no"]
    pairs = rows.groupBy(call).applyInPandas(lambda x: _pair(x.sort_values(sort), days), "source_path string, line_no int, card_path string, card_line_no int")
    return bank.join(pairs, ["source_path", "line_no"], "left").select("source_path", "line_no", "household_id", "txn_date", "amount", "card_path", "card_line_no")
