"""Asset type classification from a fund's name, expense ratio and price volatility.

Each fund is represented as a set of categorical features, and a naive Bayes model is trained on the
manually labelled funds. The model consists only of counts, so subtracting a fund's own counts gives
the exact leave-one-out model. Labelled funds therefore also get out-of-sample predictions, from a
single aggregation and without random cross-validation folds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    covar_pop,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    lag,
    lit,
    log,
    lower,
    regexp_extract_all,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from fundloom.functions.rates import price_ratio
from fundloom.operators.closes import (
    MAX_PLAUSIBLE_PRICE_CHANGE,
    MAX_RETURN_GAP_DAYS,
    daily_closes,
    fund_daily_window,
)
from fundloom.operators.joins import skew_safe_join
from fundloom.schemas import ASSET_TYPES
from fundloom.sources.scratch import materialize

MIN_PRICED_DAYS = 30

# Pseudo-count, in funds, for smoothing each type's feature rate towards the overall rate.
SMOOTHING = 5.0

# Log-scale bin width for discretizing numeric features.
BIN_WIDTH = 0.35

# Log-likelihoods are summed as decimals so that row order cannot change a prediction.
EVIDENCE_TYPE = "decimal(18,9)"


def predict_fund_type(
    funds: DataFrame, ticks: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return `label` (if any), `predicted_type` and `confidence` for each fund with enough price history.

    The prediction is null only if no other eligible fund is labelled.
    """
    labels = overrides.filter(col("type").isin(*ASSET_TYPES)).withColumnRenamed(
        "type", "label"
    )
    examples = materialize(
        build_fund_features(funds, ticks).join(labels, "schema_code", "left")
    )
    class_counts = examples.agg(*_label_counts()).first().asDict()
    loo_class_counts = {
        asset_type: lit(count) - _has_label(asset_type)
        for asset_type, count in class_counts.items()
    }

    features = examples.select("schema_code", "label", explode("traits").alias("trait"))
    features_with_counts = skew_safe_join(
        features, features.groupBy("trait").agg(*_label_counts()), "trait"
    )
    loo_feature_counts = {
        asset_type: col(asset_type) - _has_label(asset_type)
        for asset_type in ASSET_TYPES
    }
    overall_rate = try_divide(
        sum(loo_feature_counts.values()), sum(loo_class_counts.values())
    )

    def score(asset_type: str) -> Column:
        # A feature absent from all other labelled funds gives log(0), which is null and skipped by the sum.
        likelihood = (loo_feature_counts[asset_type] + SMOOTHING * overall_rate) / (
            loo_class_counts[asset_type] + SMOOTHING
        )
        return (
            coalesce(F.sum(log(likelihood).cast(EVIDENCE_TYPE)), lit(0))
            + log(loo_class_counts[asset_type])
        ).alias(asset_type)

    scores = features_with_counts.groupBy("schema_code", "label").agg(
        *map(score, ASSET_TYPES)
    )
    max_score = greatest(*ASSET_TYPES)
    softmax_denominator = sum(
        coalesce(exp(col(asset_type) - max_score), lit(0.0))
        for asset_type in ASSET_TYPES
    )
    return scores.select(
        "schema_code",
        "label",
        coalesce(
            *(
                when(col(asset_type) == max_score, asset_type)
                for asset_type in ASSET_TYPES
            )
        ).alias("predicted_type"),
        try_divide(lit(1.0), softmax_denominator).alias("confidence"),
    )


def build_fund_features(funds: DataFrame, ticks: DataFrame) -> DataFrame:
    """Build each fund's `traits` from its name tokens and its binned expense ratio and volatility features."""
    name_tokens = regexp_extract_all(lower("name"), lit(r"\p{L}+"), 0)
    bins = (
        _bin_feature(name)
        for name in ("expense_ratio", "swing", "own_swing", "own_share")
    )
    features = array_union(name_tokens, array(*bins))
    return funds.join(_price_volatility_features(ticks), "schema_code").select(
        "schema_code", features.alias("traits")
    )


def _price_volatility_features(ticks: DataFrame) -> DataFrame:
    """Compute each fund's volatility (`swing`) and its idiosyncratic part relative to the average fund."""
    log_return = log(price_ratio(col("nav"), lag("nav").over(fund_daily_window())))
    returns = materialize(
        daily_closes(ticks).select(
            "schema_code",
            "day",
            datediff("day", lag("day").over(fund_daily_window())).alias("gap"),
            when(F.abs(log_return) <= MAX_PLAUSIBLE_PRICE_CHANGE, log_return).alias(
                "move"
            ),
        )
    )
    is_daily = col("gap") <= MAX_RETURN_GAP_DAYS
    # One row per calendar day, so an unpartitioned window and a broadcast are both safe.
    market = returns.groupBy("day").agg(
        F.sum(avg(when(is_daily, col("move"))))
        .over(Window.orderBy("day"))
        .alias("market_level")
    )
    market_return = col("market_level") - lag("market_level").over(fund_daily_window())
    daily_scale = when(is_daily, 1.0).otherwise(sqrt(7 / (5 * col("gap"))))
    paired_returns = returns.join(broadcast(market), "day").select(
        "schema_code",
        (col("move") * daily_scale).alias("move"),
        when(col("move").isNotNull(), market_return * daily_scale).alias("market_move"),
    )
    correlation = try_divide(
        covar_pop("move", "market_move"), stddev_pop("move") * stddev_pop("market_move")
    )
    return (
        paired_returns.groupBy("schema_code")
        .agg(
            F.count("*").alias("priced_days"),
            stddev_pop("move").alias("swing"),
            F.abs(1 - correlation * correlation).alias("own_share"),
        )
        .filter(col("priced_days") >= MIN_PRICED_DAYS)
        .withColumn("own_swing", col("swing") * sqrt("own_share"))
    )


def _bin_feature(column_name: str) -> Column:
    """Return the column's log-scale bin label. Null and near-zero values share one bin."""
    bin_index = floor(log(greatest(column_name, lit(1e-9))) / BIN_WIDTH)
    return concat(lit(f"{column_name}:"), bin_index.cast("string"))


def _has_label(asset_type: str) -> Column:
    return col("label").eqNullSafe(asset_type).cast("int")


def _label_counts() -> list[Column]:
    return [
        count_if(col("label") == asset_type).alias(asset_type)
        for asset_type in ASSET_TYPES
    ]
