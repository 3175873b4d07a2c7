"""Portfolio performance over time: daily value and time-weighted return.

Neither job cross-joins funds with days. A fund's value changes only when it is traded or priced,
so those deltas are aggregated per day and then cumulatively summed over the calendar.
The only unpartitioned windows run over that calendar, which has one row per day.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_sub,
    greatest,
    lag,
    last,
    last_day,
    lead,
    least,
    lit,
    product,
    try_divide,
    when,
    zeroifnull,
)

from fundloom.functions.dates import day_of, explode_date_range, month_start
from fundloom.functions.flows import (
    is_purchase,
    coalesce_zero,
    signed_flow,
    decimal_zero,
)
from fundloom.functions.steps import (
    MONEY_PLACES,
    UNIT_PLACES,
    from_fixed_point,
    to_fixed_point,
)
from fundloom.operators.closes import daily_closes
from fundloom.operators.joins import filter_by_codes
from fundloom.schemas import NET_UNITS_TYPE, TOTAL_MONEY_TYPE, TOTAL_VALUE_TYPE


def portfolio_value_history(ledger: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the market value and net amount invested for each day from the first transaction to the last.

    A fund is included from its first purchase and is valued at its latest close, however stale.
    """
    was_purchased = col("was_purchased")
    is_priced = col("price").isNotNull()
    totals = _daily_totals(
        _fund_states(filter_by_codes(ledger, None), ticks),
        {
            "funds_priced": (was_purchased & is_priced).cast("long"),
            "funds_unpriced": (was_purchased & ~is_priced).cast("long"),
            "market_value": when(
                was_purchased & is_priced, col("units") * col("price")
            ).otherwise(decimal_zero()),
            "invested": when(was_purchased, col("invested_steps")).otherwise(0),
        },
        (col("first_trade"), col("last_trade")),
    )
    invested = from_fixed_point(col("invested"), MONEY_PLACES, TOTAL_MONEY_TYPE)
    return totals.withColumns(
        {
            "market_value": col("market_value").cast(TOTAL_VALUE_TYPE),
            "invested": invested,
        }
    )


def time_weighted_return(ledger: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute the portfolio's monthly and cumulative growth factors, excluding the effect of cash flows.

    The daily factor is the value of the previous day's closing holdings at the current day's prices,
    divided by their value at the previous prices. Only positive, priced holdings are included.
    """
    prev_units, prev_price = (
        lag(name).over(_fund_history_window()) for name in ("units", "price")
    )
    market_gain = coalesce_zero(
        when(prev_units > 0, prev_units * (col("price") - prev_price))
    )
    daily = _daily_totals(
        _fund_states(ledger, ticks),
        {"value": coalesce_zero(when(col("units") > 0, col("units") * col("price")))},
        (month_start("first_trade"), last_day("last_trade")),
        flows={"gain": market_gain},
    )
    opening_value = lag("value").over(Window.orderBy("day"))
    # Leave one digit of precision for the carry so that Spark adds the decimals without rounding.
    closing_value = opening_value.cast("decimal(37,7)") + col("gain").cast(
        "decimal(37,7)"
    )
    growth = try_divide(closing_value.cast("double"), opening_value.cast("double"))
    monthly = (
        daily.withColumn("factor", coalesce(growth, lit(1.0)))
        .groupBy(month_start("day").alias("month"))
        .agg(product("factor").alias("month_factor"))
    )
    return monthly.withColumn(
        "total_factor", product("month_factor").over(Window.orderBy("month"))
    )


def _fund_history_window() -> WindowSpec:
    """Return a per-fund window ordered by day, with each day's close sorted before its trades."""
    return Window.partitionBy("schema_code").orderBy("day", "is_traded")


def _fund_states(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each fund's `units`, `invested_steps`, `price` and `was_purchased` after each close and day's trades."""
    # Sum fixed-point integers, because wide decimals are several times slower.
    daily_trades = trades.groupBy("schema_code", day_of("txn_date").alias("day")).agg(
        F.sum(to_fixed_point(signed_flow("qty"), UNIT_PLACES)).alias("units"),
        F.sum(to_fixed_point(signed_flow("total_amount"), MONEY_PLACES)).alias(
            "invested"
        ),
        bool_or(is_purchase()).alias("was_purchased"),
    )
    events = daily_trades.unionByName(daily_closes(ticks), allowMissingColumns=True)
    running_window = _fund_history_window().rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumn("is_traded", col("was_purchased").isNotNull()).select(
        "schema_code",
        "day",
        "is_traded",
        from_fixed_point(
            zeroifnull(F.sum("units").over(running_window)), UNIT_PLACES, NET_UNITS_TYPE
        ).alias("units"),
        F.sum("invested").over(running_window).alias("invested_steps"),
        last("nav", ignorenulls=True).over(running_window).alias("price"),
        bool_or("was_purchased")
        .over(running_window)
        .eqNullSafe(True)
        .alias("was_purchased"),
    )


def _daily_totals(
    states: DataFrame,
    balances: Mapping[str, Column],
    date_range: tuple[Column, Column],
    flows: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum across funds for each day in `date_range`, which is expressed in terms of `first_trade` and `last_trade`.

    A fund's `balances` are carried forward until its next row; its `flows` apply only on the day they occur.
    """
    deltas = {
        name: balance - lag(balance, 1, 0).over(_fund_history_window())
        for name, balance in balances.items()
    } | (flows or {})
    daily_deltas = (
        states.select(
            "day", "is_traded", *(delta.alias(name) for name, delta in deltas.items())
        )
        .groupBy(col("day").alias("changed_on"))
        .agg(
            *(F.sum(name).alias(name) for name in deltas),
            bool_or("is_traded").alias("is_traded")
        )
    )
    date_window = Window.orderBy("changed_on")
    trade_day = when(col("is_traded"), col("changed_on"))
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_bounds = daily_deltas.withColumns(
        {
            "first_trade": F.min(trade_day).over(full_window),
            "last_trade": F.max(trade_day).over(full_window),
            "is_first": lag("changed_on").over(date_window).isNull(),
            "next_change": lead("changed_on").over(date_window),
        }
    )
    # Fill date gaps: expand each row up to the next change, and extend the first and last rows to cover the range.
    start = least("changed_on", when(col("is_first"), date_range[0]))
    end = coalesce(date_sub("next_change", 1), greatest("changed_on", date_range[1]))
    zero_filled_deltas = {
        name: when(col("day") == col("changed_on"), col(name)).otherwise(0)
        for name in deltas
    }
    calendar = with_bounds.withColumn(
        "day", explode_date_range(start, end)
    ).withColumns(zero_filled_deltas)
    running_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = calendar.withColumns(
        {name: F.sum(name).over(running_window) for name in balances}
    )
    return totals.filter(col("day").between(*date_range)).select("day", *deltas)
