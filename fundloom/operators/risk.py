"""Fund risk metrics: volatility, beta, maximum drawdown and return correlation."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    desc,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from fundloom.functions.rates import price_ratio
from fundloom.operators.closes import daily_closes, fund_daily_window, log_returns
from fundloom.operators.ordered import OrderedGroups, sum_of
from fundloom.operators.portfolio import valued_positions
from fundloom.sources.scratch import materialize

TRADING_DAYS_PER_YEAR = 252
MIN_RETURNS = 30
MARKET_TYPE = "index"
TOP_HOLDINGS = 50


def annualized_volatility() -> Column:
    """Return an aggregate expression for the annualized standard deviation of daily `log_return` values."""
    return stddev_samp("log_return") * math.sqrt(TRADING_DAYS_PER_YEAR)


def daily_median_return(
    returns: DataFrame, rows_per_block: int | None = None
) -> DataFrame:
    """Compute the exact median `log_return` per day, as `market_return`.

    The built-in median would hold all of a day's returns in one task's memory, so this ranks
    them in blocks and selects the middle rows instead.
    """
    daily_groups = OrderedGroups(["day"], ["log_return", "schema_code"], rows_per_block)
    ranked = daily_groups.running(daily_groups.split(returns), place=sum_of(lit(1)))
    # One row per calendar day, so safe to broadcast.
    daily_counts = broadcast(returns.groupBy("day").count())
    median_rows = ranked.join(daily_counts, "day").filter(
        F.abs(2 * col("place") - col("count") - 1) <= 1
    )
    return median_rows.groupBy("day").agg(avg("log_return").alias("market_return"))


def fund_risk(ticks: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute each fund's annualized volatility and its beta against the median index fund return."""
    returns = materialize(log_returns(ticks))
    index_returns = returns.join(
        funds.filter(col("type") == MARKET_TYPE), "schema_code", "semi"
    )
    # One row per calendar day, so safe to broadcast.
    market_returns = broadcast(daily_median_return(index_returns))
    beta = try_divide(
        covar_pop("log_return", "market_return"), var_pop("market_return")
    )
    return (
        returns.join(market_returns, "day", "left")
        .groupBy("schema_code")
        .agg(
            count("*").alias("return_count"),
            annualized_volatility().alias("volatility"),
            when(
                (count("market_return") >= MIN_RETURNS)
                & _has_distinct_values("market_return"),
                beta,
            ).alias("beta"),
        )
        .filter(col("return_count") >= MIN_RETURNS)
    )


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Compute each fund's maximum drawdown, with its peak, trough and recovery dates."""
    running_window = fund_daily_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = fund_daily_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    drawdown_struct = struct(
        price_ratio(col("nav"), col("peak.nav")).alias("share_left"), "day", "peak"
    )
    has_recovered = (col("day") > col("worst.day")) & (
        col("nav") >= col("worst.peak.nav")
    )
    max_drawdowns = (
        daily_closes(ticks)
        .withColumn("peak", F.max(struct("nav", "day")).over(running_window))
        .withColumn("worst", F.min(drawdown_struct).over(full_window))
        .groupBy(
            "schema_code",
            (1 - col("worst.share_left")).alias("max_drawdown"),
            col("worst.peak.day").alias("peak_day"),
            col("worst.day").alias("trough_day"),
        )
        .agg(F.min(when(has_recovered, col("day"))).alias("recovery_day"))
    )
    date_columns = ("peak_day", "trough_day", "recovery_day")
    return max_drawdowns.withColumns(
        {name: when(col("max_drawdown") > 0, col(name)) for name in date_columns}
    )


def top_holding_correlations(
    ledger: DataFrame, funds: DataFrame, ticks: DataFrame, top_n: int = TOP_HOLDINGS
) -> DataFrame:
    """Compute pairwise correlations of daily returns for the portfolio's largest holdings.

    Ticks are first filtered to those `top_n` funds, which bounds the broadcast size and the number of pairs.
    """
    top_holdings = (
        valued_positions(ledger, funds, "inner")
        .filter(col("current_value") > 0)
        .orderBy(desc("current_value"), "schema_code")
        .limit(top_n)
    )
    returns = log_returns(
        ticks.join(broadcast(top_holdings.select("schema_code")), "schema_code", "semi")
    )
    returns_a, returns_b = (
        returns.toDF(f"code_{side}", "day", f"return_{side}") for side in "ab"
    )
    stddev_product = stddev_pop("return_a") * stddev_pop("return_b")
    correlation = try_divide(covar_pop("return_a", "return_b"), stddev_product)
    return (
        returns_a.join(returns_b, "day")
        .filter(col("code_a") < col("code_b"))
        .groupBy("code_a", "code_b")
        .agg(
            count("*").alias("shared_days"),
            when(
                _has_distinct_values("return_a") & _has_distinct_values("return_b"),
                correlation,
            ).alias("correlation"),
        )
        .filter(col("shared_days") >= MIN_RETURNS)
    )


def _has_distinct_values(column: str) -> Column:
    return F.min(column) < F.max(column)
