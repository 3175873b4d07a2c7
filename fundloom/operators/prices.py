"""Price history lookups. Ticks are returned as stored, and timestamps must match exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from fundloom.functions.dates import (
    TimestampLike,
    day_of,
    timestamp_literal,
    plus_days,
    plus_months,
)
from fundloom.operators.joins import Codes, as_list, filter_by_codes
from fundloom.schemas import HISTORY_MONTHS, TICKS


def ticks_on(
    ticks: DataFrame, base_time: TimestampLike, offset_days: int = 0
) -> DataFrame:
    """Return all ticks at exactly `base_time` plus `offset_days` days."""
    return ticks.filter(
        col("tick_date") == plus_days(timestamp_literal(base_time), offset_days)
    ).select(TICKS.data_columns)


def get_endpoint_ticks(
    ticks: DataFrame, start: TimestampLike, years: int, codes: Codes = None
) -> DataFrame:
    """Return the selected funds' ticks at exactly `start` or `years` calendar years later, unsorted."""
    if years < 1:
        raise ValueError(f"years must be at least 1, got {years}")
    is_endpoint = col("tick_date").isin(
        timestamp_literal(start), plus_months(timestamp_literal(start), 12 * years)
    )
    return filter_by_codes(ticks.filter(is_endpoint), codes).select(TICKS.data_columns)


def endpoint_prices(
    ticks: DataFrame, start: TimestampLike, years: int, codes: Codes = None
) -> DataFrame:
    """Return the start and end prices needed to compute a growth rate, oldest first."""
    return get_endpoint_ticks(ticks, start, years, codes).orderBy(
        "tick_date", "schema_code", "tick_value"
    )


def trailing_history(
    ticks: DataFrame, as_of: TimestampLike | Column, months: int = HISTORY_MONTHS
) -> DataFrame:
    """Return the ticks in the `months` calendar months ending at `as_of`, inclusive of both bounds."""
    end = as_of if isinstance(as_of, Column) else timestamp_literal(as_of)
    return ticks.filter(col("tick_date").between(plus_months(end, -months), end))


def nav_series(ticks: DataFrame, funds: DataFrame, codes: Codes = None) -> DataFrame:
    """Return the selected funds' prices for charting, labelled by fund name and ordered by time, then name."""
    named_ticks = filter_by_codes(ticks, codes).join(
        funds.select("schema_code", "name"), "schema_code", "left"
    )
    series = named_ticks.select(
        "schema_code",
        col("tick_date").alias("time"),
        col("name").alias("metric"),
        "tick_value",
    )
    # The last two sort columns let Spark split a skewed timestamp across several tasks.
    return series.orderBy("time", asc_nulls_last("metric"), "schema_code", "tick_value")


def first_tick_date(ticks: DataFrame, codes: Codes = None) -> DataFrame:
    """Return each selected fund's earliest tick date and the following day; null for a fund without ticks."""
    if codes is not None and not isinstance(codes, DataFrame):
        ticks = filter_by_codes(ticks, codes)
        codes = ticks.sparkSession.createDataFrame(
            [(code,) for code in as_list(codes)], "schema_code string"
        )
    first_ticks = (
        filter_by_codes(ticks, None)
        .groupBy("schema_code")
        .agg(F.min("tick_date").alias("first_tick"))
    )
    if codes is not None:
        first_ticks = (
            codes.select("schema_code")
            .distinct()
            .join(first_ticks, "schema_code", "left")
        )
    return first_ticks.withColumns(
        {
            "first_day": day_of("first_tick").cast("string"),
            "next_day": plus_days(col("first_tick"), 1),
        }
    )
