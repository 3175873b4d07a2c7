"""Reports based on machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.dates import TimestampLike
from fundloom.models import (
    fund_types,
    inflows,
    nav_forecast,
    peer_groups,
    similar_funds,
    suggestions,
    unusual,
)
from fundloom.operators.holdings import current_holdings
from fundloom.schemas import (
    FUNDS,
    INCOMING_TXNS,
    LEDGER,
    PAYLOADS,
    TICKS,
    TYPE_OVERRIDES,
)
from fundloom.sources.warehouse import read_table, read_tables


def approx_similar_funds(
    spark: SparkSession, data_dir: str, last_month: TimestampLike = "2022-03-01"
) -> DataFrame:
    """Find each fund's five approximate nearest neighbors by monthly returns over the trailing year."""
    return similar_funds.similar_funds(read_table(spark, data_dir, TICKS), last_month)


def predict_fund_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fund's asset type, using the manual type overrides as training labels."""
    return fund_types.predict_fund_type(
        *read_tables(spark, data_dir, FUNDS, TICKS, TYPE_OVERRIDES)
    )


def cluster_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into five peer groups by return and risk."""
    return peer_groups.cluster_funds(read_table(spark, data_dir, TICKS))


def forecast_inflows(
    spark: SparkSession, data_dir: str, month: TimestampLike = "2022-03-01"
) -> DataFrame:
    """Return each fund's forecast purchases for `month`, with a naive baseline and the actuals."""
    return inflows.forecast_inflows(read_table(spark, data_dir, LEDGER), month)


def forecast_nav_range(
    spark: SparkSession, data_dir: str, horizon_days: int = nav_forecast.HORIZON_DAYS
) -> DataFrame:
    """Forecast each fund's NAV with an 80% prediction interval, one month ahead by default."""
    return nav_forecast.forecast_nav_range(
        read_table(spark, data_dir, TICKS), horizon_days
    )


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each incoming transaction from its size, price and timing."""
    return unusual.unusual_transactions(
        *read_tables(spark, data_dir, INCOMING_TXNS, TICKS)
    )


def suggest_funds(
    spark: SparkSession, data_dir: str, count: int = suggestions.NUM_SUGGESTIONS
) -> DataFrame:
    """Recommend funds that each account does not hold but similar accounts do."""
    payloads, funds = read_tables(spark, data_dir, PAYLOADS, FUNDS)
    return suggestions.suggest_funds(current_holdings(payloads), funds, count)
