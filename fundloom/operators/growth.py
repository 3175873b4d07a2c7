"""Fund growth rates: point-to-point, full-history, trailing and rolling CAGR, and log-linear trends."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    dayofmonth,
    desc,
    exp,
    explode,
    expr,
    inline,
    lit,
    log,
    month,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
    year,
)

from fundloom.functions.dates import (
    DAYS_PER_YEAR,
    TimestampLike,
    day_of,
    timestamp_literal,
    plus_days,
    plus_months,
)
from fundloom.functions.rates import RATIO_DIGITS, annual_rate, cagr, rounded_ratio
from fundloom.operators.closes import (
    MAX_PRICE_AGE_DAYS,
    close_sort_key,
    daily_closes,
    first_and_last_closes,
    filter_valid_ticks,
)
from fundloom.operators.joins import skew_safe_join
from fundloom.operators.portfolio import valued_positions
from fundloom.operators.prices import get_endpoint_ticks
from fundloom.schemas import TIMESTAMP_TYPE

LAST_YEAR = 9999
MIN_HISTORY_DAYS = 365
MIN_TREND_CLOSES = 30


def fund_cagr(
    ticks: DataFrame,
    start: TimestampLike,
    years: int,
    ratio_digits: int | None = RATIO_DIGITS,
) -> DataFrame:
    """Compute CAGR over `years` whole years from `start` for each fund with a price at either endpoint.

    Timestamps must match exactly, with no fallback to a nearby tick. `cagr` is null unless `status`
    is "ok". The other statuses are "missing" (an endpoint has no price), "ambiguous" (an endpoint
    has multiple distinct prices) and "invalid" (the rate is undefined).
    """
    is_start_tick = col("tick_date") == timestamp_literal(start)
    prices = (
        get_endpoint_ticks(ticks, start, years)
        .groupBy("schema_code")
        .agg(
            *_min_max_price_aggs(when(is_start_tick, col("tick_value")), "start"),
            *_min_max_price_aggs(when(~is_start_tick, col("tick_value")), "end"),
        )
    )
    return _build_cagr_results(
        prices.withColumn("status", _price_status()),
        "schema_code",
        lit(years),
        ratio_digits,
    )


def cagr_for_requests(requests: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute CAGR for each request, given its fund, start date and number of whole years.

    Follows the same rules as `fund_cagr`. Incomplete or out-of-range requests get the status "bad_request".
    """
    years = col("years_forward")
    is_valid = col("schema_code").isNotNull() & years.between(
        1, LAST_YEAR - year("start_date")
    )
    start = col("start_date").cast(TIMESTAMP_TYPE)
    periods = requests.withColumns(
        {
            "start": when(is_valid, start),
            "end": when(is_valid, plus_months(start, 12 * years)),
        }
    )
    lookup_keys = periods.select(
        "schema_code", explode(array("start", "end")).alias("tick_date")
    ).distinct()
    endpoint_ticks = skew_safe_join(
        ticks, lookup_keys, ["schema_code", "tick_date"], "semi"
    )
    for endpoint in ("start", "end"):
        prices = endpoint_ticks.groupBy("schema_code", col("tick_date").alias(endpoint))
        periods = skew_safe_join(
            periods,
            prices.agg(*_min_max_price_aggs(col("tick_value"), endpoint)),
            ["schema_code", endpoint],
        )
    status = when(col("start").isNull(), "bad_request").otherwise(_price_status())
    return _build_cagr_results(
        periods.withColumn("status", status), "request_id", years, RATIO_DIGITS
    )


def asset_summary(
    ledger: DataFrame,
    funds: DataFrame,
    ticks: DataFrame,
    start: TimestampLike,
    years: int = 1,
) -> DataFrame:
    """Return the amount invested, market value, gain or loss, and CAGR for each purchased fund."""
    positions = valued_positions(ledger.filter(col("schema_code").isNotNull()), funds)
    return positions.join(fund_cagr(ticks, start, years), "schema_code", "left").select(
        "schema_code",
        "name",
        "type",
        "invested",
        "current_value",
        (col("current_value") - col("invested")).alias("growth"),
        "cagr",
    )


def cagr_since_first_tick(ticks: DataFrame) -> DataFrame:
    """Compute each fund's CAGR from its first close to its last, or null with less than a year of history."""
    days = datediff("last_day", "first_day")
    rate = cagr(col("start_price"), col("end_price"), days / DAYS_PER_YEAR)
    endpoints = first_and_last_closes(ticks).withColumnsRenamed(
        {"first_close": "start_price", "last_close": "end_price"}
    )
    return endpoints.withColumns(
        {"years": days / DAYS_PER_YEAR, "cagr": when(days >= MIN_HISTORY_DAYS, rate)}
    )


def trailing_cagr_ranks(
    ticks: DataFrame,
    funds: DataFrame,
    end_day: TimestampLike,
    spans: Sequence[int] = (1, 3, 5),
) -> DataFrame:
    """Rank funds within their asset type by trailing CAGR for each period in `spans` (in years).

    A missing price falls back to a close up to a week old. Ranks are derived from fund counts per
    rounded price ratio, so no single task has to sort all the funds of one type.
    """
    end = day_of(timestamp_literal(end_day)).cast(TIMESTAMP_TYPE)
    in_lookback = {
        years: _is_in_price_lookback(plus_months(end, -12 * years))
        for years in (0, *spans)
    }
    prices = (
        filter_valid_ticks(ticks)
        .filter(reduce(or_, in_lookback.values()))
        .groupBy("schema_code")
        .agg(
            *(
                F.max(when(in_lookback[y], close_sort_key()))["tick_value"].alias(
                    f"price_{y}"
                )
                for y in in_lookback
            )
        )
    )
    start_prices = [
        struct(lit(y).alias("years"), col(f"price_{y}").alias("start_price"))
        for y in spans
    ]
    ratios = (
        prices.join(funds, "schema_code")
        .select(
            "schema_code",
            "type",
            col("price_0").alias("end_price"),
            inline(array(*start_prices)),
        )
        .dropna(subset=["start_price", "end_price"])
        .withColumn("ratio", rounded_ratio(col("end_price"), col("start_price")))
    )
    rank_window = Window.partitionBy("type", "years").orderBy(desc("ratio"))
    peer_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ratio_ranks = (
        ratios.groupBy("type", "years", "ratio")
        .agg(count("*").alias("tied"))
        .withColumn("type_rank", F.sum("tied").over(rank_window) - col("tied") + 1)
        .withColumn("peer_count", F.sum("tied").over(peer_window))
    )
    rate = annual_rate(col("ratio"), col("years"))
    ranked = ratios.join(ratio_ranks, ["type", "years", "ratio"], "left")
    return ranked.select(
        "schema_code", "years", "type", rate.alias("cagr"), "type_rank", "peer_count"
    )


def rolling_cagr(ticks: DataFrame, spans: Sequence[int] = (1, 3)) -> DataFrame:
    """Compute min, median and max CAGR over all rolling windows of `spans` years with a close at both endpoints."""
    # With dates encoded as yyyymmdd integers, an anniversary is at a fixed offset (one less for
    # 29 February), so a range frame can look it up without a self-join.
    date_key = year("day") * 10_000 + month("day") * 100 + dayofmonth("day")
    fund_window = Window.partitionBy("schema_code").orderBy("day_digits")

    def build_period_struct(years: int) -> Column:
        anniversary_window = fund_window.rangeBetween(
            years * 10_000 - 1, years * 10_000
        )
        return struct(
            lit(years).alias("years"),
            F.max(struct("day", "nav")).over(anniversary_window).alias("end"),
        )

    rates = (
        daily_closes(ticks)
        .withColumn("day_digits", date_key)
        .withColumn("windows", array(*map(build_period_struct, spans)))
        .select("schema_code", "day", "nav", inline("windows"))
        .filter(col("end.day") == add_months("day", 12 * col("years")))
        .withColumn("rate", cagr(col("nav"), col("end.nav"), col("years")))
    )
    return rates.groupBy("schema_code", "years").agg(
        count("*").alias("window_count"),
        count_if(col("rate") < 0).alias("loss_count"),
        F.min("rate").alias("min_cagr"),
        expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY rate)").alias("median_cagr"),
        F.max("rate").alias("max_cagr"),
    )


def nav_trend(ticks: DataFrame, min_closes: int = MIN_TREND_CLOSES) -> DataFrame:
    """Fit an exponential trend for each fund by least-squares regression of log closing NAV on time."""
    log_nav = log("nav")
    time_years = unix_date("day") / DAYS_PER_YEAR
    slope = try_divide(covar_pop(log_nav, time_years), var_pop(time_years))
    r_squared = try_divide(slope * covar_pop(log_nav, time_years), var_pop(log_nav))
    return (
        daily_closes(ticks)
        .groupBy("schema_code")
        .agg(
            count("*").alias("close_count"),
            exp(slope).alias("yearly_factor"),
            exp(avg(log_nav) + slope * (F.max(time_years) - avg(time_years))).alias(
                "trend_nav"
            ),
            when(F.min("nav") < F.max("nav"), r_squared).alias("r_squared"),
        )
        .filter(col("close_count") >= min_closes)
    )


def _is_in_price_lookback(day_start: Column) -> Column:
    tick_time = col("tick_date")
    return (tick_time >= plus_days(day_start, -MAX_PRICE_AGE_DAYS)) & (
        tick_time < plus_days(day_start, 1)
    )


def _min_max_price_aggs(price: Column, endpoint: str) -> list[Column]:
    """Build min and max aggregates, which detect missing or conflicting prices without a distinct count."""
    return [
        F.min(price).alias(f"{endpoint}_low"),
        F.max(price).alias(f"{endpoint}_high"),
    ]


def _unique_price(endpoint: str) -> Column:
    return when(
        col(f"{endpoint}_low") == col(f"{endpoint}_high"), col(f"{endpoint}_low")
    )


def _price_status() -> Column:
    start_price = _unique_price("start")
    end_price = _unique_price("end")
    return (
        when(col("start_low").isNull() | col("end_low").isNull(), "missing")
        .when(start_price.isNull() | end_price.isNull(), "ambiguous")
        .when((start_price <= 0) | (end_price < 0), "invalid")
        .otherwise("ok")
    )


def _build_cagr_results(
    prices: DataFrame, key_column: str, years: Column, ratio_digits: int | None
) -> DataFrame:
    rate = cagr(col("start_low"), col("end_low"), years, ratio_digits)
    return prices.select(
        key_column,
        _unique_price("start").alias("start_price"),
        _unique_price("end").alias("end_price"),
        when(col("status") == "ok", rate).alias("cagr"),
        "status",
    )
