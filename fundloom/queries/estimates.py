"""Approximate counts and quantiles."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators import estimates
from fundloom.schemas import FUNDS, INCOMING_TXNS, LEDGER, TICKS
from fundloom.sources.warehouse import read_table, read_tables


def approx_folios_per_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct folios with transactions, per fund and overall."""
    return estimates.approx_folios_per_fund(read_table(spark, data_dir, INCOMING_TXNS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles per asset type."""
    return estimates.approx_amount_quantiles(
        *read_tables(spark, data_dir, LEDGER, FUNDS)
    )


def approx_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate one-day historical value at risk (VaR) per asset type and year."""
    return estimates.approx_value_at_risk(*read_tables(spark, data_dir, TICKS, FUNDS))


def approx_busiest_funds(
    spark: SparkSession, data_dir: str, min_share: float = estimates.HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy hitters: funds that account for a large share of all transactions."""
    return estimates.get_heavy_hitter_funds(
        read_table(spark, data_dir, LEDGER), min_share
    )


APPROX_BUSIEST_FUNDS_SQL = """
SELECT schema_code, count(*) AS txn_estimate, (sum(count(*)) OVER ())::BIGINT AS total_txns
FROM ledger WHERE schema_code IS NOT NULL GROUP BY schema_code QUALIFY txn_estimate >= 0.0045 * total_txns
"""
