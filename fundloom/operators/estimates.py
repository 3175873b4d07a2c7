"""Summaries built from mergeable partial aggregates, whose size is independent of group size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
    year,
)

from fundloom.operators.closes import log_returns
from fundloom.operators.joins import filter_by_codes

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2000

# 2 ** 14 HyperLogLog registers give a standard error of under 1 percent.
HLL_REGISTER_BITS = 14

HEAVY_HITTER_SHARE = 0.0045


def approx_folios_per_fund(records: DataFrame) -> DataFrame:
    """Estimate the distinct folio count per fund, plus an overall count with a null fund code."""
    # Folios are hashed first because the sketch would skip an empty string.
    sketches = (
        records.dropna(subset=["schema_code", "folio_number"])
        .groupBy("schema_code")
        .agg(
            hll_sketch_agg(xxhash64("folio_number"), HLL_REGISTER_BITS).alias("sketch")
        )
    )
    merged_sketch = sketches.agg(hll_union_agg("sketch").alias("sketch"))
    return sketches.unionByName(merged_sketch, allowMissingColumns=True).select(
        "schema_code", hll_sketch_estimate("sketch").alias("folio_estimate")
    )


def approx_amount_quantiles(ledger: DataFrame, funds: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of amounts, per asset and transaction type."""
    groups = ledger.join(funds, "schema_code", "left").groupBy("type", "txn_type")
    quantiles = _approx_quantile_columns(
        "total_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return groups.agg(count("*").alias("txn_count"), *quantiles)


def approx_value_at_risk(ticks: DataFrame, funds: DataFrame) -> DataFrame:
    """Estimate the 1st and 5th percentile of daily log returns, per asset type and year."""
    groups = (
        log_returns(ticks)
        .join(funds, "schema_code")
        .groupBy("type", year("day").alias("year"))
    )
    return groups.agg(
        count("*").alias("return_count"),
        *_approx_quantile_columns("log_return", {"p01": 0.01, "p05": 0.05})
    )


def get_heavy_hitter_funds(
    ledger: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the funds that account for at least `min_share` of all transactions with a fund code.

    Map-side aggregation shuffles only one count per fund and task, so the counts can be exact.
    """
    trades = filter_by_codes(ledger, None)
    counts = trades.groupBy("schema_code").agg(count("*").alias("txn_estimate"))
    counts = counts.withColumn("total_txns", counts.agg(F.sum("txn_estimate")).scalar())
    return counts.filter(col("txn_estimate") >= col("total_txns") * min_share)


def _approx_quantile_columns(
    column: str, probabilities: Mapping[str, float]
) -> list[Column]:
    estimates = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
