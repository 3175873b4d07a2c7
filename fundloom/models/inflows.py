"""Monthly inflow forecasting for each fund.

Standing orders, which are booked at midnight, mostly repeat from one month to the next. One-off
purchases are noisy and are smoothed exponentially. The forecast is

    scale * (last month's standing orders + exponentially weighted mean of one-off purchases)

where the scale and decay are chosen by grid search to minimize absolute error over all funds and all
months before the forecast month. Errors in older months are down-weighted.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from fundloom.functions.dates import (
    TimestampLike,
    day_of,
    timestamp_literal,
    month_index,
)
from fundloom.functions.flows import is_purchase, coalesce_zero
from fundloom.functions.steps import MONEY_PLACES, to_fixed_point
from fundloom.operators.joins import filter_by_codes
from fundloom.schemas import GROSS_MONEY_TYPE, TIMESTAMP_TYPE
from fundloom.sources.scratch import materialize

# The weight of a month's errors relative to those of the following month.
ERROR_DECAY = 0.8

# Hyperparameter grid. Decay is the weight of a month relative to the following month.
DECAY_GRID = (0.2, 0.4, 0.6, 0.75, 0.9)
SCALE_GRID = tuple(percent / 100 for percent in range(60, 145, 5))

# Fallback (decay, scale) when no earlier month is available for training.
DEFAULT_HYPERPARAMETERS = (0.6, 1.0)


def forecast_inflows(
    ledger: DataFrame, month: TimestampLike, error_decay: float = ERROR_DECAY
) -> DataFrame:
    """Return `actual`, `baseline` and `forecast` purchases in `month` for each fund with earlier purchases.

    The baseline is the fund's unweighted monthly mean. Baseline and forecast only use data before `month`.
    """
    histories = materialize(_collect_histories(_monthly_purchases(ledger, month)))
    decay, scale = _tune_hyperparameters(
        _smoothed_levels(histories, DECAY_GRID).filter(col("target") < 0), error_decay
    )
    forecasts = _smoothed_levels(histories, [decay]).filter(col("target") == 0)
    return forecasts.select(
        "schema_code", "actual", "baseline", (col("level") * scale).alias("forecast")
    )


def _monthly_purchases(ledger: DataFrame, month: TimestampLike) -> DataFrame:
    """Sum `total` and `standing` purchases by fund and `month` offset, up to the forecast month at offset 0."""
    amount = col("total_amount")
    is_standing = col("txn_date") == day_of("txn_date").cast(TIMESTAMP_TYPE)
    return (
        filter_by_codes(ledger, None)
        .withColumn(
            "month", month_index("txn_date") - month_index(timestamp_literal(month))
        )
        .filter(is_purchase() & (amount > 0) & (col("month") <= 0))
        .groupBy("schema_code", "month")
        .agg(
            F.sum(amount).alias("total"),
            coalesce_zero(F.sum(when(is_standing, amount))).alias("standing"),
        )
    )


def _collect_histories(monthly_purchases: DataFrame) -> DataFrame:
    """Return one row per fund, with its history in the `earlier` map (at most one entry per calendar month)."""
    is_earlier = col("month") < 0
    amounts = struct(
        *(col(name).cast("double").alias(name) for name in ("total", "standing"))
    )
    histories = monthly_purchases.groupBy("schema_code").agg(
        F.min("month").alias("first_month"),
        map_from_entries(
            collect_list(when(is_earlier, struct("month", amounts)))
        ).alias("earlier"),
        coalesce_zero(F.sum(when(~is_earlier, col("total"))))
        .cast(GROSS_MONEY_TYPE)
        .alias("actual"),
        try_divide(
            F.sum(when(is_earlier, col("total"))).cast("double"), -F.min("month")
        ).alias("baseline"),
    )
    return histories.filter(col("first_month") < 0)


def _smoothed_levels(histories: DataFrame, decays: Iterable[float]) -> DataFrame:
    """Compute the one-step-ahead `level` and observed `outcome` per fund, decay and `target` month."""

    def get_amount(month: Column, field: str) -> Column:
        return zeroifnull(try_element_at("earlier", month)[field])

    def append_decayed_sum(acc: Column, target: Column) -> Column:
        one_off = get_amount(target - 1, "total") - get_amount(target - 1, "standing")
        decayed_sum = one_off + col("decay") * zeroifnull(
            try_element_at(acc, lit(-1))["faded"]
        )
        return array_append(
            acc, struct(target.alias("target"), decayed_sum.alias("faded"))
        )

    targets = sequence(col("first_month") + 1, lit(0))
    decayed_sums = aggregate(
        targets,
        array().cast("array<struct<target: int, faded: double>>"),
        append_decayed_sum,
    )
    total_weight = (1 - F.pow("decay", col("target") - col("first_month"))) / (
        1 - col("decay")
    )
    level = get_amount(col("target") - 1, "standing") + col("faded") / total_weight
    exploded = histories.withColumn("decay", explode(lit(list(decays)))).select(
        "*", inline(decayed_sums)
    )
    return exploded.withColumns(
        {"level": level, "outcome": get_amount(col("target"), "total")}
    )


def _tune_hyperparameters(
    training: DataFrame, error_decay: float
) -> tuple[float, float]:
    # Sum weighted errors as fixed-point integers so that the result is independent of row order.
    error = to_fixed_point(
        F.abs(col("level") * col("scale") - col("outcome")) * col("weight"),
        MONEY_PLACES,
    )
    weighted = training.withColumn("weight", F.pow(error_decay, -1 - col("target")))
    trials = weighted.withColumn("scale", explode(lit(list(SCALE_GRID)))).groupBy(
        "decay", "scale"
    )
    best = (
        trials.agg(F.sum(error).alias("error"))
        .orderBy("error", "decay", "scale")
        .first()
    )
    return (best.decay, best.scale) if best else DEFAULT_HYPERPARAMETERS
