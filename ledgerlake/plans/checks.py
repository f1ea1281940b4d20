"""Checks over stored tables: bank balances, card payments and new table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import bank_checks, versions
from ledgerlake.sources.tables import Tables, conform


def bank_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank lines that don't follow from the statements' own running balance: lines are missing, doubled or altered there."""
    return bank_checks.balance_breaks(bank_checks.dated_bank_lines(Tables(spark, data_dir).bank_lines))


def card_payment_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card payment on the bank statements with its line on a card statement, if that is there."""
    t = Tables(spark, data_dir)
    return bank_checks.match_payments(bank_checks.bank_card_payments(t.bank_lines), bank_checks.card_payments(t.card_lines))


def ledger_changes(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """What a new ledger version inserts, deletes and changes."""
    return versions.compare_versions(*(conform(spark.read.parquet(path), "ledger") for path in (old_path, new_path)))
