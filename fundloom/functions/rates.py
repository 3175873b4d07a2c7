"""Price ratios and compound annual growth rates (CAGR)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    greatest,
    lit,
    log10,
    nullif,
    try_divide,
)

from fundloom.functions.steps import PRICE_PLACES, to_fixed_point

# Growth rates are computed from a price ratio rounded to this many significant digits.
RATIO_DIGITS = 4
MAX_RATIO_DIGITS = 8


def price_ratio(end_price: Column, start_price: Column) -> Column:
    """Divide the end price by the start price. Fixed-point operands ensure equal ratios yield identical doubles."""
    return try_divide(
        to_fixed_point(end_price, PRICE_PLACES),
        to_fixed_point(start_price, PRICE_PLACES),
    )


def rounded_ratio(
    end_price: Column, start_price: Column, digits: int = RATIO_DIGITS
) -> Column:
    """Round the exact ratio of two prices half up to `digits` significant digits.

    The start price must be positive and the end price non-negative. The operands are scaled so
    that the significant digits fall before the decimal point. Rounding uses integer arithmetic
    so that floating-point error cannot affect ties.
    """
    if not 1 <= digits <= MAX_RATIO_DIGITS:
        raise ValueError(f"digits must be from 1 to {MAX_RATIO_DIGITS}, got {digits}")
    shift = digits - 1 - floor(log10(price_ratio(end_price, start_price)))
    scale_up = F.pow(10, greatest(shift, lit(0))).cast("long")
    scale_down = F.pow(10, greatest(-shift, lit(0))).cast("long")
    numerator = to_fixed_point(end_price, PRICE_PLACES) * scale_up
    denominator = to_fixed_point(start_price, PRICE_PLACES) * scale_down
    significand = call_function(
        "div", 2 * numerator + denominator, nullif(2 * denominator, lit(0))
    )
    return significand * scale_down / scale_up


def annual_rate(ratio: Column, years: Column | int) -> Column:
    """Return the annual growth rate, as a fraction, that compounds to `ratio` over `years`."""
    return F.pow(ratio, try_divide(lit(1.0), lit(years))) - 1


def cagr(
    start_price: Column,
    end_price: Column,
    years: Column | int,
    ratio_digits: int | None = RATIO_DIGITS,
) -> Column:
    """Compute the compound annual growth rate between two prices; `ratio_digits=None` disables rounding."""
    if ratio_digits is None:
        return annual_rate(price_ratio(end_price, start_price), years)
    return annual_rate(rounded_ratio(end_price, start_price, ratio_digits), years)
