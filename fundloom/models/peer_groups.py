"""Cluster funds into peer groups by return and risk, regardless of their declared type."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    row_number,
    stddev_pop,
    struct,
)

from fundloom.operators.closes import log_returns
from fundloom.operators.risk import (
    MIN_RETURNS,
    TRADING_DAYS_PER_YEAR,
    annualized_volatility,
)
from fundloom.sources.scratch import materialize

FEATURE_COLUMNS = ["mean_return", "volatility"]
NUM_PEER_GROUPS = 5
MAX_ITERATIONS = 200
MAX_ATTEMPTS = 10

# K-means has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 1e-6


def cluster_funds(ticks: DataFrame, num_clusters: int = NUM_PEER_GROUPS) -> DataFrame:
    """Return each fund's annualized mean return and volatility, and its `cluster`, numbered by ascending volatility."""
    profiles = (
        log_returns(ticks)
        .groupBy("schema_code")
        .agg(
            count("*").alias("return_count"),
            (avg("log_return") * TRADING_DAYS_PER_YEAR).alias("mean_return"),
            annualized_volatility().alias("volatility"),
        )
    )
    return assign_peer_groups(
        profiles.filter(col("return_count") >= MIN_RETURNS).drop("return_count"),
        num_clusters,
    )


def assign_peer_groups(
    profiles: DataFrame, num_clusters: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Add `cluster` by running k-means on the two features, each scaled to unit variance.

    If there are at most `num_clusters` distinct points, each point gets its own cluster.
    """
    profiles = materialize(profiles)
    point_count, *stddevs = profiles.agg(
        count_distinct(*FEATURE_COLUMNS), *map(stddev_pop, FEATURE_COLUMNS)
    ).first()
    if point_count <= num_clusters:
        clustered = profiles.withColumn("group", struct(*FEATURE_COLUMNS))
    else:
        clustered = _run_k_means(profiles, stddevs, num_clusters)
    volatility_window = Window.orderBy(avg("volatility"), "group")
    cluster_ids = clustered.groupBy("group").agg(
        (row_number().over(volatility_window) - 1).alias("cluster")
    )
    # There is one row per cluster, so the unpartitioned window and the broadcast are safe.
    return clustered.join(broadcast(cluster_ids), "group").select(
        *profiles.columns, "cluster"
    )


def _run_k_means(
    profiles: DataFrame, stddevs: list[float], num_clusters: int
) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    scaled = {
        f"scaled_{name}": col(name) / (stddev or 1.0)
        for name, stddev in zip(FEATURE_COLUMNS, stddevs, strict=True)
    }
    features = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        profiles.withColumns(scaled)
    )
    # A single extreme outlier can consume an entire initialization step, so use one step per cluster.
    k_means = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        predictionCol="group",
    )
    for seed in range(MAX_ATTEMPTS):
        model = k_means.setSeed(seed).fit(features)
        if all(model.summary.clusterSizes):
            return model.transform(features)
    raise RuntimeError(
        f"k-means found fewer than {num_clusters} groups in {MAX_ATTEMPTS} attempts"
    )
