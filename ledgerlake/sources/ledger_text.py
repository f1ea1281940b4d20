"""Ledger exports in the ledger layout: already categorized rows as text.

The layout has a header with Household, Card, Transaction Date,
Description, Category, Type, Amount and Memo. Columns are bound by header
name, so their order in a file does not matter.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import parse_mdy
from ledgerlake.functions.money import parse_plain_decimal

# Header names of the ledger layout, mapped to text columns.
LEDGER_HEADER = {
    "Household": "household",
    "Card": "card",
    "Transaction Date": "transaction_date",
    "Description": "description",
    "Category": "category",
    "Type": "type",
    "Amount": "amount",
    "Memo": "memo",
}


def read_ledger_csv(spark: SparkSession, paths) -> DataFrame:
    """Ledger-layout CSV files as text rows with ``source_path`` and ``position``, which orders a file's rows.

    Columns bind by each file's header; empty cells, and columns that a file
    lacks, read as NULL. Large files are read by several tasks, except those with
    a line whose quotes don't pair up: there a quoted field may go on in the next
    line, and one task reads the whole file.
    """
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value")
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1
    lines = lines.withColumn("row", F.monotonically_increasing_id())
    files = lines.groupBy("path").agg(F.min_by("value", F.when(F.col("start") == 0, F.col("row"))).alias("header"), F.bool_or(odd).alias("line_breaks"))
    layouts = files.groupBy("header", "line_breaks").agg(F.collect_list("path").alias("paths"))
    position = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    source_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    found = spark.createDataFrame([], "source_path string, position struct<block: bigint, row: bigint>, " + ", ".join(f"{x} string" for x in LEDGER_HEADER.values()))
    for _, line_breaks, same in layouts.collect():  # two entries at most for each order of columns; Spark's driver lists the files anyway
        rows = spark.read.csv([unquote(x) for x in same], header=True, escape='"', multiLine=line_breaks)
        cols = [(F.col(f"`{h}`") if h in rows.columns else F.lit(None).cast("string")).alias(c) for h, c in LEDGER_HEADER.items()]
        found = found.unionByName(rows.select(source_path.alias("source_path"), position.alias("position"), *cols))
    return found


def parse_ledger_text(rows: DataFrame) -> DataFrame:
    """Typed ledger rows from ledger-layout text; ``valid`` is false when a date or amount does not parse.

    A missing date or amount is NULL and valid.

    Other columns of ``rows`` (such as an order or a source id) are kept.
    """
    extra = [c for c in rows.columns if c not in LEDGER_HEADER.values()]

    def reads(text, parse):
        return text.isNull() | parse(text).isNotNull()

    return rows.select(
        *extra,
        F.col("household").try_cast("bigint").alias("household_id"),
        "card",
        parse_mdy(F.col("transaction_date")).alias("txn_date"),
        "description",
        "category",
        "type",
        parse_plain_decimal(F.col("amount")).alias("amount"),
        "memo",
        (reads(F.col("transaction_date"), parse_mdy) & reads(F.col("amount"), parse_plain_decimal)).alias("valid"),
    )


def render_ledger_text(ledger: DataFrame) -> DataFrame:
    """Ledger rows rendered in the ledger layout (dates as unpadded month/day/year)."""
    extra = [c for c in ledger.columns if c not in ("household_id", "card", "txn_date", "description", "category", "type", "amount", "memo")]
    return ledger.select(
        *extra,
        F.col("household_id").cast("string").alias("household"),
        "card",
        F.date_format("txn_date", "M/d/yyyy").alias("transaction_date"),
        "description",
        "category",
        "type",
        F.col("amount").cast("string").alias("amount"),
        "memo",
    )
