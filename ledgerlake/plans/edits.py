"""Edit jobs: apply queued requests to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import edits
from ledgerlake.sources.tables import Tables


def recategorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows changed by recategorize requests, with memo notes and unflag marks."""
    t = Tables(spark, data_dir)
    return edits.recategorize(t.ledger, t.flags, t.edit_requests)


def recategorize_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows changed by vendor recategorization requests."""
    t = Tables(spark, data_dir)
    return edits.recategorize_vendor(t.ledger, t.edit_requests)


def upsert_vendor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor map after mapping requests."""
    t = Tables(spark, data_dir)
    return edits.upsert_vendor_map(t.vendor_map, t.edit_requests, t.categories).select("household_id", "vendor", "category")


def add_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual adjustment rows from adjust requests."""
    return edits.add_adjustments(Tables(spark, data_dir).edit_requests)


def set_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """New budget versions from set_budget requests."""
    t = Tables(spark, data_dir)
    return edits.set_budgets(t.edit_requests, t.categories)


def flag_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each flag request."""
    t = Tables(spark, data_dir)
    return edits.flag_transactions(t.ledger, t.flags, t.edit_requests)


def unflag_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags remaining after unflag requests."""
    t = Tables(spark, data_dir)
    return edits.unflag_transactions(t.flags, t.edit_requests)


def update_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose amount or memo is overwritten by requests."""
    t = Tables(spark, data_dir)
    return edits.update_transactions(t.ledger, t.edit_requests)


def amortize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installments of accepted amortize requests and refused requests."""
    t = Tables(spark, data_dir)
    return edits.amortize_transactions(t.ledger, t.edit_requests)
