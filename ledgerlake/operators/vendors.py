"""Ledger rows that vendor requests name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import contains_literal

MOST_SENT_REQUESTS = 50_000  # requests that are sent to every task, a few MB
SHARES = 64  # into which each household's rows are dealt otherwise


def vendor_texts(requests: DataFrame) -> DataFrame:
    """Each household's vendor texts once, with the other columns of the requests that name them in a list."""
    others = [c for c in requests.columns if c not in ("household_id", "vendor")]
    return requests.groupBy(F.col("household_id").alias("_household"), "vendor").agg(F.collect_list(F.struct(*others)).alias("_requests"))


def rows_of_vendors(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Every pair of a row and a request of its household whose vendor the description contains literally.

    ``rows`` has id, household_id and description; ``requests`` has household_id,
    vendor and columns that rows lack, which the result takes over, vendor included.
    A household may hold a large part of all rows and of all requests, which often name
    the same vendors, so each text is searched for once. Few requests are sent to where the
    rows are; many are repeated for each of a household's shares, so that its rows
    are spread over tasks.
    """
    columns = [*rows.columns, *(c for c in requests.columns if c != "household_id")]
    texts = vendor_texts(requests)
    same = (F.col("household_id") == F.col("_household")) & contains_literal(F.col("description"), F.col("vendor"))
    rows = rows.where(F.col("description").isNotNull())
    if requests.count() <= MOST_SENT_REQUESTS:
        return rows.join(F.broadcast(texts), same).select("*", F.inline("_requests")).select(*columns)
    rows = rows.withColumn("_share", F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int"))
    texts = texts.withColumn("_of_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return rows.join(texts, same & (F.col("_share") == F.col("_of_share"))).select("*", F.inline("_requests")).select(*columns)
