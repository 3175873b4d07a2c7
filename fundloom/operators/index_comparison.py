"""Benchmark each fund's value against the same cash flows invested in index funds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    desc,
    expm1,
    lag,
    log,
    zeroifnull,
)

from fundloom.functions.dates import day_of
from fundloom.functions.flows import is_purchase, signed_flow
from fundloom.functions.rates import price_ratio
from fundloom.operators.closes import filled_daily_nav, fund_daily_window
from fundloom.operators.joins import filter_by_codes
from fundloom.operators.risk import MARKET_TYPE, daily_median_return
from fundloom.schemas import NET_MONEY_TYPE, NET_UNITS_TYPE
from fundloom.sources.scratch import materialize


def value_vs_index(ledger: DataFrame, funds: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return `invested`, `current_value`, `index_value` and the `excess` over the index for each purchased fund.

    `index_value` compounds each cash flow at the median daily index fund return, starting the day
    after the transaction. If there are no index funds, it equals the amount invested.
    """
    trades = ledger.withColumn("day", day_of("txn_date"))
    # The market gains have one row per calendar day, so they are safe to broadcast.
    trades_with_gain = trades.join(
        broadcast(_market_gain_after(trades.select("day").distinct(), funds, ticks)),
        "day",
    )
    positions = trades_with_gain.groupBy("schema_code").agg(
        F.sum(signed_flow("total_amount")).cast(NET_MONEY_TYPE).alias("invested"),
        F.sum(signed_flow("qty")).cast(NET_UNITS_TYPE).alias("qty_owned"),
        F.sum(signed_flow("total_amount") * col("gain")).alias("index_gain"),
        bool_or(is_purchase()).alias("was_purchased"),
    )
    current_value = col("qty_owned") * col("nav")
    index_value = col("invested") + col("index_gain")
    return (
        positions.filter("was_purchased")
        .join(funds, "schema_code")
        .select(
            "schema_code",
            "invested",
            current_value.alias("current_value"),
            index_value.alias("index_value"),
        )
        .withColumn("excess", col("current_value") - col("index_value"))
    )


def _market_gain_after(
    trade_days: DataFrame, funds: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Compute the cumulative market `gain`, as a fraction, after each day with a trade or a market return."""
    prices = filled_daily_nav(
        filter_by_codes(ticks, funds.filter(col("type") == MARKET_TYPE))
    )
    log_return = log(price_ratio(col("nav"), lag("nav").over(fund_daily_window())))
    returns = materialize(
        prices.select("schema_code", "day", log_return.alias("log_return")).dropna()
    )
    later_days_window = Window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    market_returns = daily_median_return(returns).join(trade_days, "day", "full")
    return market_returns.select(
        "day",
        expm1(zeroifnull(F.sum("market_return").over(later_days_window))).alias("gain"),
    )
