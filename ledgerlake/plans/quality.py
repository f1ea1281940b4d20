"""Data quality jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import quality
from ledgerlake.sources.tables import Tables

PROFILED_TABLES = [
    "ledger", "card_lines", "bank_lines", "categories", "rules", "overrides", "vendor_map",
    "budgets", "goals", "goal_items", "flags", "edit_requests",
]


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a primary, unique or foreign key."""
    t = Tables(spark, data_dir)
    return quality.integrity_report(t.ledger, t.budgets, t.vendor_map, t.goals, t.goal_items, t.flags, t.categories, t.rules)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and sample rows of every stored table."""
    t = Tables(spark, data_dir)
    return quality.table_profile({name: getattr(t, name) for name in PROFILED_TABLES})


def list_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories by name and rules by priority, with positions."""
    t = Tables(spark, data_dir)
    return quality.list_dimensions(t.categories, t.rules)
