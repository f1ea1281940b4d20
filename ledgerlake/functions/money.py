"""Money as exact decimals and integer cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Stored transaction amounts.
STORED_MONEY = DecimalType(10, 2)
# Sums and other derived money; monthly totals can outgrow DECIMAL(10,2).
MONEY = DecimalType(18, 2)

# A plain signed decimal with at most two decimals, as statements print it.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"


def to_money(c: Column) -> Column:
    """Cast a decimal expression to DECIMAL(18,2)."""
    return c.cast(MONEY)


def cents(c: Column) -> Column:
    """Exact integer cents of a decimal amount."""
    return (c * F.lit(100)).cast("long")


def from_cents(c: Column) -> Column:
    """DECIMAL(18,2) from integer cents (a long or an already rounded number)."""
    return (c.cast(DecimalType(20, 0)) / F.lit(100)).cast(MONEY)


def parse_plain_decimal(text: Column) -> Column:
    """Amount text as DECIMAL(10,2), or NULL unless it is a plain decimal.

    White space, thousands separators, currency symbols, parentheses and more
    than two decimals make the value NULL, as does a value too large for the
    stored type.
    """
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(STORED_MONEY))
