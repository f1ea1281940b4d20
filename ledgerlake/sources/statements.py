"""Card and bank statement lines: reading CSV files and parsing lines into ledger rows.

Statement lines arrive as text exactly as the CSV files hold them (the
``card_lines`` and ``bank_lines`` layouts). Parsing keeps every line and
marks the ones whose date or amount cannot be read as invalid, so they can
be set aside with a reason instead of stopping an import.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.constants import (
    BANK_ACCOUNT_LABEL,
    BANK_CARD_PAYMENT_TEXT,
    BANK_TRANSFER_TYPE,
    CARD_PAYMENT_DESCRIPTION,
)
from ledgerlake.functions.dates import parse_mdy
from ledgerlake.functions.money import PLAIN_DECIMAL, STORED_MONEY, parse_plain_decimal

# Header names of the two statement layouts, mapped to line columns.
CARD_HEADER = {
    "Transaction Date": "transaction_date",
    "Post Date": "post_date",
    "Description": "description",
    "Category": "category",
    "Type": "type",
    "Amount": "amount",
    "Memo": "memo",
}
BANK_HEADER = {
    "Date": "date",
    "Status": "status",
    "Type": "type",
    "CheckNumber": "check_number",
    "Description": "description",
    "Withdrawal": "withdrawal",
    "Deposit": "deposit",
    "RunningBalance": "running_balance",
}


def file_name(path):
    """The part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def card_label(path):
    """Card label: the file name up to its first ``_``, or the whole name without one."""
    return F.substring_index(file_name(path), "_", 1)


# Columns that a statement file needs for its lines to become ledger rows.
NEEDED_COLUMNS = {
    "card": ["Transaction Date", "Description", "Category", "Type", "Amount"],
    "bank": ["Date", "Description", "Type", "Withdrawal", "Deposit"],
}
HEADERS = {"card": CARD_HEADER, "bank": BANK_HEADER}

# A record: everything up to a line break outside quotes.
CSV_RECORD = r'(?:[^"\n]++|"[^"]*+")++'
CSV_OPTIONS = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}


def field_count(record: Column) -> Column:
    """Number of fields of a CSV record: the commas outside quotes, and one."""
    return F.length(F.regexp_replace(record, r'"[^"]*+"|[^",]++', "")) + 1


def csv_fields(record: Column, width: int) -> Column:
    """The first ``width`` fields of a CSV record as an array; empty and missing ones are NULL."""
    schema = ", ".join(f"f{i} string" for i in range(width))
    # Within transform() the record is parsed once, not once for each field.
    parsed = F.array(F.from_csv(record, schema, CSV_OPTIONS))
    return F.get(F.transform(parsed, lambda x: F.array(*[x.getField(f"f{i}") for i in range(width)])), F.lit(0))


def open_statement_files(files: DataFrame) -> DataFrame:
    """Whole statement files (path, household_id, layout, content) split into records, with a reason if unreadable.

    ``records`` holds the file's records as text, the header first, without empty
    lines. ``reason`` is NULL for a readable file, else the first that applies of
    ``empty`` (no header), ``open quote`` (a quoted field never ends), ``missing
    column`` and ``too many fields`` (a record has more of them than the header).
    """
    content = F.regexp_replace(F.coalesce("content", F.lit("")), "^\ufeff", "")
    quotes = F.length("content") - F.length(F.replace(F.col("content"), F.lit('"'), F.lit("")))
    lines = F.transform(F.regexp_extract_all("content", F.lit(CSV_RECORD), F.lit(0)), lambda x: F.regexp_replace(x, "\r$", ""))
    split = files.select("path", "household_id", "layout", content.alias("content")).select(
        "path", "household_id", "layout",
        (quotes % 2 == 1).alias("open"),
        F.rlike("content", F.lit(r"[^\r\n]")).alias("filled"),
        F.when(quotes % 2 == 0, F.filter(lines, lambda x: x != "")).alias("records"),
    )
    split = split.withColumn("header", F.get("records", F.lit(0)))
    width = split.agg(F.max(field_count(F.col("header")))).first()[0] or 1
    names = split.withColumn("names", csv_fields(F.col("header"), width))
    lacks = F.lit(False)
    for layout, needed in NEEDED_COLUMNS.items():
        known = F.size(F.array_intersect("names", F.array(*map(F.lit, needed)))) == len(needed)
        lacks = lacks | ((F.col("layout") == layout) & ~known)
    wide = F.exists("records", lambda x: field_count(x) > field_count(F.col("header")))
    reason = (
        F.when(~F.col("filled"), "empty")
        .when(F.col("open"), "open quote")
        .when(lacks, "missing column")
        .when(wide, "too many fields")
    )
    return names.select("path", "household_id", "layout", "names", "records", reason.alias("reason"))


def statement_lines(opened: DataFrame, layout: str) -> DataFrame:
    """The records of the readable files of a layout as statement lines, bound to columns by each file's header.

    ``line_no`` numbers a file's records from 1, the header not counted. Columns
    that a file lacks are NULL.
    """
    good = opened.where((F.col("layout") == layout) & F.col("reason").isNull())
    width = good.agg(F.max(F.size("names"))).first()[0] or 1
    records = good.select("path", "household_id", "names", F.posexplode("records").alias("line_no", "record")).where("line_no > 0")
    fields = records.withColumn("fields", csv_fields(F.col("record"), width))
    cols = []
    for header, name in HEADERS[layout].items():
        at = F.array_position("names", F.lit(header)).cast("int")
        cols.append(F.get("fields", at - 1).alias(name))
    return fields.select(F.col("path").alias("source_path"), "line_no", "household_id", *cols)


def read_statement_files(spark: SparkSession, paths, layout: str) -> DataFrame:
    """Statement files from storage, whole, for ``open_statement_files``.

    The household comes from an ``h<id>`` folder in the path.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    household = F.regexp_extract(path, r"/h([0-9]+)/", 1)
    return spark.read.text(paths, wholetext=True).select(
        path.alias("path"), F.when(household != "", household.cast("bigint")).alias("household_id"),
        F.lit(layout).alias("layout"), F.col("value").alias("content"),
    )


def read_card_csv(spark: SparkSession, paths) -> DataFrame:
    """The lines of readable card statement files in the ``card_lines`` layout; ``line_no`` 2 is the first after the header."""
    opened = open_statement_files(read_statement_files(spark, paths, "card"))
    return statement_lines(opened, "card").withColumn("line_no", F.col("line_no") + 1)


def read_bank_csv(spark: SparkSession, paths) -> DataFrame:
    """The lines of readable bank statement files in the ``bank_lines`` layout."""
    opened = open_statement_files(read_statement_files(spark, paths, "bank"))
    return statement_lines(opened, "bank").withColumn("line_no", F.col("line_no") + 1)


def not_card_payment(description):
    """Keeps every line except a payment to the card itself; NULL descriptions stay."""
    return ~description.eqNullSafe(F.lit(CARD_PAYMENT_DESCRIPTION))


def not_bank_transfer(description, line_type):
    """Drops bank lines paying a card bill (any case) and transfers; NULLs stay."""
    pays_card = F.coalesce(F.contains(F.lower(description), F.lit(BANK_CARD_PAYMENT_TEXT)), F.lit(False))
    return ~pays_card & ~line_type.eqNullSafe(F.lit(BANK_TRANSFER_TYPE))


def parse_card_lines(card_lines: DataFrame) -> DataFrame:
    """Card lines as typed ledger-shaped rows, payments to the card dropped.

    The date is read as month/day/year, the amount as a plain signed
    decimal; either failing makes the line invalid. The memo defaults to
    ``''``.
    """
    kept = card_lines.where(not_card_payment(F.col("description")))
    return kept.select(
        "source_path",
        "line_no",
        "household_id",
        card_label(F.col("source_path")).alias("card"),
        parse_mdy(F.col("transaction_date")).alias("txn_date"),
        "description",
        "category",
        "type",
        parse_plain_decimal(F.col("amount")).alias("amount"),
        F.coalesce(F.col("memo"), F.lit("")).alias("memo"),
    ).withColumn("valid", F.col("txn_date").isNotNull() & F.col("amount").isNotNull())


def _bank_side(text):
    cleaned = F.translate(text, "$,", "")
    blank = text.isNull() | (F.trim(cleaned) == "")
    value = F.when(cleaned.rlike(PLAIN_DECIMAL), cleaned.try_cast(STORED_MONEY))
    return F.when(blank, F.lit(0).cast(STORED_MONEY)).otherwise(value)


def typed_bank_lines(bank_lines: DataFrame, *also: str) -> DataFrame:
    """Bank lines as typed ledger-shaped rows with signed amounts, with the columns ``also``.

    The amount is deposit minus withdrawal after removing ``$`` and ``,`` (blank
    reads as 0); a side that is not then a plain decimal makes the line invalid.
    """
    amount = (_bank_side(F.col("deposit")) - _bank_side(F.col("withdrawal"))).try_cast(STORED_MONEY)
    return bank_lines.select(
        "source_path",
        "line_no",
        "household_id",
        F.lit(BANK_ACCOUNT_LABEL).alias("card"),
        parse_mdy(F.col("date")).alias("txn_date"),
        "description",
        "type",
        amount.alias("amount"),
        F.lit("").alias("memo"),
        *also,
    ).withColumn("valid", F.col("txn_date").isNotNull() & F.col("amount").isNotNull())


def parse_bank_lines(bank_lines: DataFrame) -> DataFrame:
    """Bank lines as typed ledger-shaped rows; card payments and transfers are dropped."""
    return typed_bank_lines(bank_lines.where(not_bank_transfer(F.col("description"), F.col("type"))))


def invalid_reason(date_text, date_ok, amount_text, amount_ok):
    """Why a line cannot be imported, quoting the text that did not read."""
    shown_date = F.coalesce(date_text, F.lit("NULL"))
    shown_amount = F.coalesce(amount_text, F.lit("NULL"))
    return (
        F.when(~date_ok & ~amount_ok,
               F.concat(F.lit("unreadable date "), shown_date, F.lit(" and amount "), shown_amount))
        .when(~date_ok, F.concat(F.lit("unreadable date "), shown_date))
        .when(~amount_ok, F.concat(F.lit("unreadable amount "), shown_amount))
    )


def quarantine_card_lines(card_lines: DataFrame) -> DataFrame:
    """Card lines that cannot be imported, with the reason."""
    parsed = parse_card_lines(card_lines)
    raw = card_lines.select("source_path", "line_no", F.col("transaction_date").alias("_date_text"),
                            F.col("amount").alias("_amount_text"))
    bad = parsed.where(~F.col("valid")).join(raw, ["source_path", "line_no"])
    reason = invalid_reason(F.col("_date_text"), F.col("txn_date").isNotNull(), F.col("_amount_text"),
                            F.col("amount").isNotNull())
    return bad.select("source_path", "line_no", "household_id", reason.alias("reason"))


def quarantine_bank_lines(bank_lines: DataFrame) -> DataFrame:
    """Bank lines that cannot be imported, with the reason."""
    parsed = parse_bank_lines(bank_lines)
    raw = bank_lines.select(
        "source_path", "line_no", F.col("date").alias("_date_text"),
        F.concat_ws(" / ", F.coalesce("withdrawal", F.lit("")), F.coalesce("deposit", F.lit(""))).alias("_amount_text"),
    )
    bad = parsed.where(~F.col("valid")).join(raw, ["source_path", "line_no"])
    reason = invalid_reason(F.col("_date_text"), F.col("txn_date").isNotNull(), F.col("_amount_text"),
                            F.col("amount").isNotNull())
    return bad.select("source_path", "line_no", "household_id", reason.alias("reason"))
