"""Score transactions for manual review by how anomalous their size, price and timing are.

Each score component is a surprisal, roughly the value's negative log-likelihood, so the components
are additive. A transaction is compared with leave-one-out statistics for its folio and fund. Folios
with few transactions are smoothed towards the fund's statistics. Only per-group counts and sums
are needed, so a group's rows are never collected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    greatest,
    hour,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    weekday,
    when,
)

from fundloom.functions.dates import day_of
from fundloom.operators.closes import with_recent_close
from fundloom.operators.folios import POSITION_KEYS, deduplicate_transactions
from fundloom.operators.joins import skew_safe_join
from fundloom.sources.scratch import materialize

# Weight of the parent group's prior, in transactions, when smoothing a group's statistics.
PRIOR_WEIGHT = 2.0

# Deviations treated as normal noise: in log amount, and in price relative to the NAV.
MIN_SIZE_SPREAD = 0.3
TYPICAL_PRICE_DEVIATION = 0.005

# One time slot per hour of the day, separately for weekdays and weekends.
TIME_SLOTS = 48

# Degrees of freedom of the Student t distribution, whose heavy tails keep one component from dominating the score.
DEGREES_OF_FREEDOM = 4

SCORE_COMPONENTS = ("size", "price", "timing")
FUND_GROUP_KEY = ["schema_code", "txn_type"]
FOLIO_GROUP_KEY = [*POSITION_KEYS, "txn_type"]


def unusual_transactions(records: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return every complete transaction with its anomaly `score`, the three components and the `main_reason`.

    `price_score` is null if the fund has no close within the preceding week.
    """
    trades = deduplicate_transactions(
        records, ["txn_date", "txn_price", "total_amount"]
    ).withColumns(
        {
            "day": day_of("txn_date"),
            "size": asinh("total_amount"),
            "slot": hour("txn_date")
            + when(weekday(day_of("txn_date")) >= 5, 24).otherwise(0),
        }
    )
    trades = materialize(with_recent_close(trades, ticks))
    with_stats = _with_peer_stats(
        _with_peer_stats(trades, trades, "folio", FOLIO_GROUP_KEY),
        trades,
        "fund",
        FUND_GROUP_KEY,
    )
    price_deviation = (
        col("txn_price").cast("double") / col("nav") - 1
    ) / TYPICAL_PRICE_DEVIATION
    scored = with_stats.withColumns(
        {
            "size_score": _size_anomaly_score(),
            "price_score": _student_t_surprisal(price_deviation**2),
            "timing_score": _timing_anomaly_score(),
        }
    )
    scores = {
        component: coalesce(f"{component}_score", lit(0.0))
        for component in SCORE_COMPONENTS
    }
    top_component = greatest(
        *(
            struct(score.alias("score"), lit(name).alias("name"))
            for name, score in scores.items()
        )
    )
    return scored.select(
        "txn_id",
        *FOLIO_GROUP_KEY,
        "txn_date",
        "total_amount",
        "txn_price",
        "nav",
        *(f"{component}_score" for component in SCORE_COMPONENTS),
        sum(scores.values()).alias("score"),
        top_component["name"].alias("main_reason"),
    )


def _with_peer_stats(
    df: DataFrame, trades: DataFrame, stats_column: str, group_keys: list[str]
) -> DataFrame:
    """Add a `stats_column` struct of leave-one-out aggregates for each row's group and time slot."""
    size = col("size")
    terms = {"count": lit(1), "sizes": size, "squares": size**2}
    # Each window partition has at most TIME_SLOTS rows after aggregation.
    group_window = Window.partitionBy(group_keys)
    group_stats = trades.groupBy(*group_keys, "slot").agg(
        struct(
            *(
                F.sum(F.sum(term)).over(group_window).alias(field)
                for field, term in terms.items()
            ),
            count("*").alias("in_slot"),
        ).alias(stats_column)
    )
    row_terms = terms | {"in_slot": lit(1)}
    peer_stats = struct(
        *(
            (col(f"{stats_column}.{field}") - term).alias(field)
            for field, term in row_terms.items()
        )
    )
    return skew_safe_join(df, group_stats, [*group_keys, "slot"], "inner").withColumn(
        stats_column, peer_stats
    )


def _smoothed_mean(stats_column: str, field: str, prior: Column) -> Column:
    """Return the group mean of `field`, shrunk towards `prior` more strongly for small groups."""
    return (col(f"{stats_column}.{field}") + PRIOR_WEIGHT * prior) / (
        col(f"{stats_column}.count") + PRIOR_WEIGHT
    )


def _size_anomaly_score() -> Column:
    mean, mean_square = (
        _smoothed_mean("folio", field, try_divide(f"fund.{field}", "fund.count"))
        for field in ("sizes", "squares")
    )
    variance = F.abs(mean_square - mean**2) + MIN_SIZE_SPREAD**2
    return coalesce(
        _student_t_surprisal((col("size") - mean) ** 2 / variance), lit(0.0)
    )


def _timing_anomaly_score() -> Column:
    return -log(
        _smoothed_mean(
            "folio", "in_slot", _smoothed_mean("fund", "in_slot", lit(1 / TIME_SLOTS))
        )
    )


def _student_t_surprisal(squared_deviations: Column) -> Column:
    return (DEGREES_OF_FREEDOM + 1) / 2 * log1p(squared_deviations / DEGREES_OF_FREEDOM)
