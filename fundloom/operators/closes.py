"""Cleaned daily closing prices and the time series derived from them.

A fund's close is its last positive price of the day. Timestamp ties are broken by the latest
`created_at`, then by the highest price. Closes are computed per fund and day, with map-side
aggregation, before anything is grouped by fund alone. A window over a fund's closes therefore
holds at most one row per calendar day, regardless of its tick count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    lead,
    least,
    log,
    max_by,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from fundloom.functions.dates import day_of, explode_date_range, month_start
from fundloom.functions.rates import price_ratio
from fundloom.functions.steps import PRICE_PLACES, to_fixed_point

# A close is forward-filled over missing prices for at most this many days.
MAX_PRICE_AGE_DAYS = 7

# Closes further apart than this span a gap in the data, not one trading day.
MAX_RETURN_GAP_DAYS = 5

# The models treat an absolute log return above this threshold as a data error.
MAX_PLAUSIBLE_PRICE_CHANGE = 0.4

MOVING_AVERAGE_SPANS = (50, 200)


def fund_daily_window() -> WindowSpec:
    """Return a window partitioned by fund and ordered by ascending day."""
    return Window.partitionBy("schema_code").orderBy("day")


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a fund code and a positive price, and add their `day`."""
    valid_ticks = ticks.filter(col("schema_code").isNotNull() & (col("tick_value") > 0))
    return valid_ticks.withColumn("day", day_of("tick_date"))


def close_sort_key() -> Column:
    """Return a struct sort key whose maximum over valid ticks is the latest close."""
    return struct("tick_date", "created_at", "tick_value")


def first_close() -> Column:
    """Return an aggregate expression for the earliest close among valid ticks, as a `close_sort_key` struct."""
    return F.max(
        struct((-unix_date("day")).alias("age"), close_sort_key().alias("close"))
    )["close"]


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Return one row per fund and day with a close: `schema_code`, `day`, `nav`."""
    daily_groups = filter_valid_ticks(ticks).groupBy("schema_code", "day")
    return daily_groups.agg(F.max(close_sort_key())["tick_value"].alias("nav"))


def first_and_last_closes(ticks: DataFrame) -> DataFrame:
    """Return each fund's earliest and latest close, using a single aggregation."""
    boundary_closes = (
        filter_valid_ticks(ticks)
        .groupBy("schema_code")
        .agg(first_close().alias("first"), F.max(close_sort_key()).alias("last"))
    )
    return boundary_closes.select(
        "schema_code",
        day_of("first.tick_date").alias("first_day"),
        day_of("last.tick_date").alias("last_day"),
        col("first.tick_value").alias("first_close"),
        col("last.tick_value").alias("last_close"),
    )


def log_returns(ticks: DataFrame) -> DataFrame:
    """Compute log returns between each fund's consecutive closes: `schema_code`, `day`, `log_return`."""
    returns = daily_closes(ticks).select(
        "schema_code",
        "day",
        datediff("day", lag("day").over(fund_daily_window())).alias("gap"),
        log(price_ratio(col("nav"), lag("nav").over(fund_daily_window()))).alias(
            "log_return"
        ),
    )
    return returns.filter(col("gap") <= MAX_RETURN_GAP_DAYS).drop("gap")


def daily_returns(ticks: DataFrame) -> DataFrame:
    """Compute each close's simple return since the previous close and its moving averages.

    Averages use the difference of two exact running totals, so their cost does not grow with the span.
    """
    fund_window = fund_daily_window()
    cumulative_window = fund_window.rowsBetween(Window.unboundedPreceding, 0)
    closes = daily_closes(ticks).withColumns(
        {
            "place": row_number().over(fund_window),
            "total": F.sum(to_fixed_point(col("nav"), PRICE_PLACES)).over(
                cumulative_window
            ),
        }
    )

    def moving_average(span: int) -> Column:
        rolling_sum = col("total") - lag("total", span, 0).over(fund_window)
        return when(
            col("place") >= span, rolling_sum / (span * 10**PRICE_PLACES)
        ).alias(f"average_{span}")

    return closes.select(
        "schema_code",
        "day",
        "nav",
        lag("day").over(fund_window).alias("previous_day"),
        (price_ratio(col("nav"), lag("nav").over(fund_window)) - 1).alias(
            "daily_return"
        ),
        *map(moving_average, MOVING_AVERAGE_SPANS),
    )


def filled_daily_nav(ticks: DataFrame) -> DataFrame:
    """Return a price for every calendar day from a fund's first close to its last, forward-filling gaps."""
    return _forward_fill_closes(ticks, coalesce(_day_before_next_close(), col("day")))


def with_recent_close(
    df: DataFrame, ticks: DataFrame, max_age_days: int = MAX_PRICE_AGE_DAYS
) -> DataFrame:
    """Add `nav` and `price_day`: the latest close on each row's `day` or up to `max_age_days` before.

    Each close is forward-filled over the few days on which it applies. This turns the as-of join into
    an equi-join on fund and day, which reduces skew by distributing a hot fund across its days.
    """
    prices = _forward_fill_closes(
        ticks, least(_day_before_next_close(), date_add("day", max_age_days))
    )
    return df.join(prices, ["schema_code", "day"], "left")


def monthly_nav_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate closes into monthly OHLC bars per fund, with the month-over-month return."""
    # One shuffle by fund serves both the monthly grouping and the window after it.
    closes = daily_closes(ticks).repartition("schema_code")
    bars = closes.groupBy("schema_code", month_start("day").alias("month")).agg(
        min_by("nav", "day").alias("open_nav"),
        F.max("nav").alias("high_nav"),
        F.min("nav").alias("low_nav"),
        max_by("nav", "day").alias("close_nav"),
        count("*").alias("day_count"),
    )
    monthly_window = Window.partitionBy("schema_code").orderBy("month")
    is_consecutive = add_months(lag("month").over(monthly_window), 1) == col("month")
    month_return = (
        price_ratio(col("close_nav"), lag("close_nav").over(monthly_window)) - 1
    )
    return bars.withColumn("month_return", when(is_consecutive, month_return))


def _day_before_next_close() -> Column:
    return date_sub(lead("day").over(fund_daily_window()), 1)


def _forward_fill_closes(ticks: DataFrame, last_day: Column) -> DataFrame:
    intervals = (
        daily_closes(ticks)
        .withColumn("last_day", last_day)
        .withColumnRenamed("day", "price_day")
    )
    days = explode_date_range(col("price_day"), col("last_day"))
    return intervals.select("schema_code", days.alias("day"), "nav", "price_day")
