"""Stored ledger tables, read from Parquet.

Each table lives in ``<root>/<name>.parquet``. Readers select the columns
the jobs use by name, so a scan only reads what a plan needs, and cast them
to the types the operators expect.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column names and Spark types of every stored table.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "ledger": [
        ("id", "bigint"),
        ("household_id", "bigint"),
        ("card", "string"),
        ("txn_date", "date"),
        ("description", "string"),
        ("category", "string"),
        ("type", "string"),
        ("amount", "decimal(10,2)"),
        ("memo", "string"),
    ],
    "card_lines": [
        ("source_path", "string"),
        ("line_no", "int"),
        ("household_id", "bigint"),
        ("transaction_date", "string"),
        ("post_date", "string"),
        ("description", "string"),
        ("category", "string"),
        ("type", "string"),
        ("amount", "string"),
        ("memo", "string"),
    ],
    "bank_lines": [
        ("source_path", "string"),
        ("line_no", "int"),
        ("household_id", "bigint"),
        ("date", "string"),
        ("status", "string"),
        ("type", "string"),
        ("check_number", "string"),
        ("description", "string"),
        ("withdrawal", "string"),
        ("deposit", "string"),
        ("running_balance", "string"),
    ],
    "statement_files": [("path", "string"), ("household_id", "bigint"), ("layout", "string"), ("content", "string")],
    "goal_requests": [
        ("request_id", "bigint"),
        ("requested_at", "timestamp_ntz"),
        ("household_id", "bigint"),
        ("description", "string"),
        ("breakdown", "string"),
        ("effective_date", "string"),
    ],
    "categories": [("category", "string"), ("category_group", "string")],
    "rules": [("priority", "int"), ("keyword", "string"), ("category", "string")],
    "overrides": [
        ("household_id", "bigint"),
        ("description", "string"),
        ("category", "string"),
        ("answered_at", "timestamp_ntz"),
    ],
    "vendor_map": [
        ("id", "bigint"),
        ("household_id", "bigint"),
        ("vendor", "string"),
        ("category", "string"),
    ],
    "budgets": [
        ("id", "bigint"),
        ("household_id", "bigint"),
        ("category", "string"),
        ("budget", "int"),
        ("set_at", "timestamp_ntz"),
    ],
    "goals": [
        ("id", "bigint"),
        ("household_id", "bigint"),
        ("description", "string"),
        ("breakdown", "string"),
        ("effective_date", "date"),
        ("terminal_date", "date"),
        ("created_at", "timestamp_ntz"),
    ],
    "goal_items": [
        ("id", "bigint"),
        ("goal_id", "bigint"),
        ("category", "string"),
        ("description", "string"),
        ("amount", "decimal(10,2)"),
        ("date", "date"),
        ("created_at", "timestamp_ntz"),
    ],
    "flags": [("transaction_id", "bigint"), ("created_at", "timestamp_ntz")],
    "edit_requests": [
        ("request_id", "bigint"),
        ("requested_at", "timestamp_ntz"),
        ("action", "string"),
        ("transaction_id", "bigint"),
        ("household_id", "bigint"),
        ("vendor", "string"),
        ("category", "string"),
        ("amount", "decimal(10,2)"),
        ("memo", "string"),
        ("months", "int"),
        ("month", "date"),
        ("description", "string"),
    ],
}


# Storage order of written ledger versions: by date, then household. Each
# file and row group then covers a narrow date range, so the period filters
# of the monthly reports skip most of the table.
LEDGER_ORDER = ["txn_date", "household_id"]


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Write a ledger version in storage order; refuses an existing path."""
    ordered = ledger.repartitionByRange(*LEDGER_ORDER).sortWithinPartitions(*LEDGER_ORDER)
    ordered.write.mode("errorifexists").parquet(path)


def spark_type(name: str) -> DataType:
    """A Spark type from its SQL name (the few types the tables use)."""
    simple = {
        "bigint": LongType(), "int": IntegerType(), "string": StringType(), "date": DateType(),
        "double": DoubleType(), "boolean": BooleanType(), "timestamp_ntz": TimestampNTZType(),
    }
    if name in simple:
        return simple[name]
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return DecimalType(int(precision), int(scale))
    raise ValueError(f"unsupported type {name}")


def struct_of(columns: list[tuple[str, str]]) -> StructType:
    """A schema from (column, SQL type name) pairs."""
    return StructType([StructField(c, spark_type(t)) for c, t in columns])


def table_schema(name: str) -> StructType:
    """The schema of a stored table."""
    return struct_of(SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's columns by name and cast them to the expected types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table from ``<root>/<name>.parquet``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return conform(df, name) if name in SCHEMAS else df


@dataclass
class Tables:
    """Lazy access to the stored tables under one root folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
