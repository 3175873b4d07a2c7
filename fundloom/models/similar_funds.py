"""Find funds with correlated recent monthly returns, to identify overlap and substitutes."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from fundloom.functions.dates import (
    TimestampLike,
    timestamp_literal,
    month_start,
    plus_months,
)
from fundloom.functions.rates import price_ratio
from fundloom.operators.closes import close_sort_key, filter_valid_ticks
from fundloom.operators.neighbours import SEARCH_RADIUS_FACTOR, nearest_neighbours
from fundloom.schemas import TIMESTAMP_TYPE

PROFILE_MONTHS = 12
NUM_SIMILAR_FUNDS = 5


def similar_funds(
    ticks: DataFrame,
    last_month: TimestampLike,
    top_k: int = NUM_SIMILAR_FUNDS,
    radius_factor: float = SEARCH_RADIUS_FACTOR,
) -> DataFrame:
    """Return each fund's `top_k` most correlated funds, by monthly returns in the year ending with `last_month`.

    The correlations are exact, but the search is approximate and may occasionally return a slightly weaker match.
    """
    neighbours = nearest_neighbours(
        return_profiles(ticks, last_month), top_k, radius_factor
    )
    return neighbours.toDF("schema_code", "place", "similar_code", "correlation")


def return_profiles(ticks: DataFrame, last_month: TimestampLike) -> DataFrame:
    """Build each fund's monthly return vector, mean-centred and L2-normalized so that dot products are correlations.

    A fund is excluded if its returns are constant, or if it lacks a close in any profile month or the month before.
    """
    end = plus_months(
        month_start(timestamp_literal(last_month)).cast(TIMESTAMP_TYPE), 1
    )
    start = plus_months(end, -PROFILE_MONTHS - 1)
    prices = (get("months", index)["nav"] for index in range(PROFILE_MONTHS + 1))
    return (
        filter_valid_ticks(ticks)
        .filter((col("tick_date") >= start) & (col("tick_date") < end))
        .groupBy("schema_code", month_start("day").alias("month"))
        .agg(F.max(close_sort_key())["tick_value"].alias("nav"))
        .groupBy("schema_code")
        .agg(sort_array(collect_list(struct("month", "nav"))).alias("months"))
        .filter(size("months") == PROFILE_MONTHS + 1)
        .withColumn(
            "growth",
            array(
                *(
                    price_ratio(current, previous)
                    for previous, current in pairwise(prices)
                )
            ),
        )
        .filter(array_min("growth") < array_max("growth"))
        .withColumn("mean", _array_sum(col("growth")) / PROFILE_MONTHS)
        .withColumn("centred", transform("growth", lambda growth: growth - col("mean")))
        .withColumn("length", sqrt(_array_sum(transform("centred", lambda x: x * x))))
        .select(
            col("schema_code").alias("id"),
            transform("centred", lambda x: x / col("length")).alias("vector"),
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
