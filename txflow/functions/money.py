"""Exact decimal arithmetic for USD amounts.

Amounts are represented as doubles, but floating-point sums depend on summation order, and therefore
on partitioning. Sums, comparisons and rankings use decimals to stay deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

# Scale 6 holds the product of a scale-2 amount and a scale-4 rate without rounding.
AMOUNT_TYPE = DecimalType(18, 6)
VOLUME_TYPE = DecimalType(28, 6)


def to_decimal_usd(column: str = "amount_usd") -> Column:
    """Cast a USD amount to decimal, rounding half up to six places."""
    return col(column).cast(AMOUNT_TYPE)


def decimal_sum(amounts: Column | str) -> Column:
    """Sum decimal amounts, returning 0 if there are none."""
    return coalesce(F.sum(amounts), lit(0)).cast(VOLUME_TYPE)


def sum_usd_volume(condition: Column | None = None) -> Column:
    """Sum ``amount_usd`` as an exact decimal, optionally only for rows matching ``condition``."""
    return decimal_sum(
        to_decimal_usd() if condition is None else when(condition, to_decimal_usd())
    )
