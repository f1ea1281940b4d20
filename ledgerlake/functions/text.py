"""Text helpers: literal matching, normalization and report phrases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.constants import NONE_TEXT


def contains_literal(text: Column, needle: Column) -> Column:
    """Case-sensitive literal substring test; ``%`` and ``_`` are plain characters.

    NULL text never matches.
    """
    return F.coalesce(F.contains(text, needle), F.lit(False))


def normalize_description(text: Column) -> Column:
    """Collapse runs of white space to one space, trim, and lower-case."""
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def text_or_none(c: Column) -> Column:
    """A category name inside a memo note; NULL is written as ``None``."""
    return F.coalesce(c, F.lit(NONE_TEXT))


def budget_phrase(month_sum: Column, budget: Column) -> Column:
    """Budget status phrase.

    ``''`` without a budget; ``Under budget by $N`` or ``Over budget by $N``
    with N the difference rounded half-up to whole dollars (so ``$0`` can
    appear); ``On budget`` when the month's sum equals the budget exactly.
    """
    b = budget.cast("decimal(18,2)")
    diff = F.round(F.abs(month_sum - b), 0).cast("long").cast("string")
    return (
        F.when(budget.isNull(), F.lit(""))
        .when(month_sum < b, F.concat(F.lit("Under budget by $"), diff))
        .when(month_sum > b, F.concat(F.lit("Over budget by $"), diff))
        .otherwise(F.lit("On budget"))
    )
