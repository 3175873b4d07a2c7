"""Column expressions for classifying and totalling purchases and redemptions by `txn_type`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fundloom.schemas import GROSS_MONEY_TYPE, PURCHASE, REDEEM


def is_purchase() -> Column:
    """Return whether the transaction is a purchase (fund inflow)."""
    return col("txn_type") == PURCHASE


def is_redemption() -> Column:
    """Return whether the transaction is a redemption (fund outflow)."""
    return col("txn_type") == REDEEM


def signed_flow(column: str) -> Column:
    """Return the change in the fund's balance: positive for a purchase, negative for a redemption.

    A redemption without a fund code cannot be attributed to a balance and contributes zero.
    """
    value = col(column)
    return (
        when(is_purchase(), value)
        .when(is_redemption() & col("schema_code").isNotNull(), -value)
        .otherwise(decimal_zero())
    )


def gross_totals() -> list[Column]:
    """Sum amounts by transaction type as `purchased` and `redeemed`, defaulting to 0 when no rows match."""
    return [
        coalesce_zero(F.sum(when(condition, col("total_amount"))))
        .cast(GROSS_MONEY_TYPE)
        .alias(name)
        for name, condition in (
            ("purchased", is_purchase()),
            ("redeemed", is_redemption()),
        )
    ]


def decimal_zero() -> Column:
    """Return a one-digit decimal zero, which does not widen the decimal it is combined with."""
    return lit(0).cast("decimal(1,0)")


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null decimal with zero."""
    return coalesce(amount, decimal_zero())
