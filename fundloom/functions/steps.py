"""Conversions between stored decimals and fixed-point integers.

Decimal sums exceed 18 digits of precision, and Spark processes such wide values several times more
slowly than integers. Fixed-point arithmetic is equally exact for scaled values up to 9e18.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import rint

# Decimal scales of stored prices, units and monetary amounts.
PRICE_PLACES = 4
UNIT_PLACES = 3
MONEY_PLACES = 2


def to_fixed_point(value: Column, scale: int) -> Column:
    """Convert a number to the nearest fixed-point integer; exact for decimals of up to 15 digits."""
    return rint(value.cast("double") * 10**scale).cast("long")


def from_fixed_point(value: Column, scale: int, decimal_type: str) -> Column:
    """Convert a fixed-point integer back to a decimal."""
    return (value * Decimal(1).scaleb(-scale)).cast(decimal_type)
