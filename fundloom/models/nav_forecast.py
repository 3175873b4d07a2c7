"""Forecast each fund's NAV over a fixed horizon, with a prediction interval.

The model is a random walk whose drift and volatility are estimated from exponentially weighted past
closes. It is backtested on every close whose outcome is known, and each error is standardized by the
forecast volatility. The quantiles of these errors across all funds set the interval, so it reflects
observed forecast errors instead of assuming a normal distribution.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    log,
    percentile_approx,
    row_number,
    sort_array,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from fundloom.functions.dates import day_of
from fundloom.operators.closes import (
    MAX_PLAUSIBLE_PRICE_CHANGE,
    MAX_PRICE_AGE_DAYS,
    daily_closes,
    fund_daily_window,
)
from fundloom.session import estimate_task_count
from fundloom.sources.scratch import materialize

HORIZON_DAYS = 30
COVERAGE = 0.8

# The weight of a close-to-close return halves after this many days.
HALF_LIFE_DAYS = 180
MIN_STEPS = 10

# Outliers are detected against the median of this many prior closes, so a level shift is accepted once it is the majority.
LEVEL_CLOSES = 9

# Effective sample size of the normal prior that is blended with the empirical quantiles.
PRIOR_OUTCOMES = 200

# Tasks sort their rows in memory, so larger inputs get more partitions rather than larger ones.
TICKS_PER_TASK = 500_000


def forecast_nav_range(
    ticks: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    coverage: float = COVERAGE,
    half_life_days: int = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return each fund's `forecast_nav` on `forecast_day`, `horizon_days` after its last non-outlier close.

    `low_nav` and `high_nav` bound the prediction interval at the given `coverage`. All three NAVs are
    null for a fund with insufficient history. If the fund's latest close is an outlier, it is reported
    as `doubted_nav`: either a bad price or a level shift that the forecast does not reflect.
    """
    forecasts = materialize(
        _rolling_forecasts(
            _closes_without_outliers(ticks), horizon_days, half_life_days
        )
    )
    lower_quantile, upper_quantile = _error_quantiles(
        forecasts, [(1 - coverage) / 2, (1 + coverage) / 2]
    )

    def project_nav(z_score: float) -> Column:
        return col("nav") * exp(col("drift") + z_score * col("spread"))

    return forecasts.filter("is_last").select(
        "schema_code",
        col("day").alias("last_day"),
        col("nav").alias("last_nav"),
        date_add("day", horizon_days).alias("forecast_day"),
        project_nav(0.0).alias("forecast_nav"),
        project_nav(min(lower_quantile, 0.0)).alias("low_nav"),
        project_nav(max(upper_quantile, 0.0)).alias("high_nav"),
        "doubted_nav",
    )


def _partitioned_closes(ticks: DataFrame) -> DataFrame:
    """Return daily closes, repartitioned by fund if the tick count exceeds `TICKS_PER_TASK`."""
    tick_count = ticks.count()
    if tick_count <= TICKS_PER_TASK:
        return daily_closes(ticks)
    num_partitions = estimate_task_count(ticks.sparkSession, tick_count, TICKS_PER_TASK)
    partitioned_ticks = ticks.repartition(
        num_partitions, "schema_code", day_of("tick_date")
    )
    return daily_closes(partitioned_ticks).repartition(num_partitions, "schema_code")


def _closes_without_outliers(ticks: DataFrame) -> DataFrame:
    """Return non-outlier closes, each with its `age` in days and its fund's `doubted_nav`."""
    full_window = fund_daily_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_log_navs = array(
        *(
            lag("level", offset + 1).over(fund_daily_window())
            for offset in range(LEVEL_CLOSES)
        )
    )
    prior_count = least(row_number().over(fund_daily_window()) - 1, lit(LEVEL_CLOSES))
    median = get(sort_array(prior_log_navs, asc=False), (prior_count / 2).cast("int"))
    closes = _partitioned_closes(ticks).withColumn("level", log("nav"))
    flagged = closes.withColumn(
        "is_doubted",
        (F.abs(col("level") - median) > MAX_PLAUSIBLE_PRICE_CHANGE).eqNullSafe(True),
    )
    last_close_columns = {
        "doubted_nav": last(when(col("is_doubted"), col("nav"))).over(full_window),
        "age": datediff(last("day").over(full_window), "day"),
    }
    return flagged.withColumns(last_close_columns).filter(~col("is_doubted"))


def _rolling_forecasts(
    closes: DataFrame, horizon_days: int, half_life_days: int
) -> DataFrame:
    """Compute each close's expected log return (`drift`), volatility (`spread`) and standardized forecast `error`."""
    fund_window = Window.partitionBy("schema_code").orderBy("time")
    cumulative_window = fund_window.rowsBetween(Window.unboundedPreceding, 0)
    log_return = col("level") - lag("level").over(fund_window)
    terms = {
        "steps": lit(1),
        "days": col("time") - lag("time").over(fund_window),
        "moves": log_return,
        "squares": log_return**2,
    }
    is_plausible = F.abs(log_return) <= MAX_PLAUSIBLE_PRICE_CHANGE
    # Dividing the weighted running sum by the current row's weight decays each term by its distance from that row.
    weight = F.pow(0.5, col("age") / half_life_days)
    horizon_window = fund_window.rangeBetween(
        max(horizon_days - MAX_PRICE_AGE_DAYS, 1), horizon_days
    )
    realized_return, elapsed_days = (
        last(name).over(horizon_window) - col(name) for name in ("level", "time")
    )
    running_sums = (
        closes.withColumn("time", unix_date("day"))
        .withColumns(
            {
                name: when(is_plausible, term).otherwise(0)
                for name, term in terms.items()
            }
        )
        .withColumns(
            {
                name: try_divide(
                    F.sum(col(name) * weight).over(cumulative_window), weight
                )
                for name in terms
            }
            | {
                "n_steps": F.sum("steps").over(cumulative_window),
                "is_last": lead("day").over(fund_window).isNull(),
            }
            | {"change": realized_return, "horizons": elapsed_days / horizon_days}
        )
    )
    horizon_scale = when(
        col("n_steps") >= MIN_STEPS, try_divide(lit(horizon_days), col("days"))
    )
    sum_sq_deviations = greatest(
        col("squares") - try_divide(col("moves") ** 2, col("steps")), lit(0.0)
    )
    # Shrink the drift towards zero; it is halved when it is three standard errors from zero.
    drift_weight = coalesce(
        try_divide(col("moves") ** 2, col("moves") ** 2 + 9 * sum_sq_deviations),
        lit(0.0),
    )
    residual = col("change") - col("drift") * col("horizons")
    return (
        running_sums.withColumns(
            {
                "drift": drift_weight * col("moves") * horizon_scale,
                "spread": sqrt(sum_sq_deviations * horizon_scale),
            }
        )
        .withColumn("error", try_divide(residual, col("spread") * sqrt("horizons")))
        .select(
            "schema_code",
            "day",
            "nav",
            "doubted_nav",
            "is_last",
            "drift",
            "spread",
            "error",
        )
    )


def _error_quantiles(forecasts: DataFrame, probabilities: list[float]) -> list[float]:
    sample_size, empirical = forecasts.agg(
        count("error"), percentile_approx("error", probabilities)
    ).first()
    normal = [NormalDist().inv_cdf(p) for p in probabilities]
    weight = sample_size / (sample_size + PRIOR_OUTCOMES)
    return [
        weight * observed + (1 - weight) * prior
        for observed, prior in zip(empirical or normal, normal, strict=True)
    ]
