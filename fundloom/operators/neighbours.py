"""Approximate k-nearest-neighbour search over unit vectors, without an all-pairs comparison.

About sqrt(n) points are sampled as pivots, and each point is assigned to the Voronoi cell of its
nearest pivot. A search of the point's own cell gives an upper bound on the distance to its
neighbours. It then probes every cell whose boundary is within the resulting search radius. The
number of probes is not capped, and stays at about twenty as n grows. Spark shuffles points by cell;
within a cell, similarities are computed by matrix multiplication.
"""

import math

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pandas_udf,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
    zip_with,
)

from fundloom.operators.joins import skew_safe_join
from fundloom.sources.scratch import materialize

# Search radius as a fraction of the distance to the k-th neighbour in the point's own cell. At 1, no
# neighbour better by more than TOLERANCE is missed; at 0.5, under 1 percent are missed in 12 dimensions.
SEARCH_RADIUS_FACTOR = 0.5
TOLERANCE = 0.005

# Pivots are collected and broadcast, so their number is capped; past the cap, cells grow instead.
MAX_PIVOTS = 2**16

# Vectors that are equal when rounded to this many decimal places are treated as duplicates.
DEDUP_DECIMALS = 4

# Maximum number of similarity matrix entries that a task holds in memory at once.
MAX_MATRIX_ENTRIES = 4_000_000

# Pivots are sampled from the points, so cell sizes are balanced. Probes are salted into buckets of about this size.
VISITORS_PER_PART = 20_000


def nearest_neighbours(
    points: DataFrame, k: int, radius_factor: float = SEARCH_RADIUS_FACTOR
) -> DataFrame:
    """Return each point's `k` nearest neighbours: `id`, `place` (1-based rank), `neighbour`, `similarity`.

    `points` must have a unique string `id` and a unit-norm `vector`. Similarity is the dot product.
    """
    points = materialize(
        points.withColumn(
            "site", transform("vector", lambda x: F.round(x, DEDUP_DECIMALS))
        )
    )
    # Duplicates would skew a single cell. Search only k + 1 of them; the rest use those as their neighbours.
    representatives = materialize(
        _top_n_per_group(points, Window.partitionBy("site").orderBy("id"), k + 1)
    )
    candidates = _search_neighbours(
        representatives.select("id", "vector"), k, radius_factor
    ).unionByName(_find_duplicate_neighbours(points, representatives, k))
    rank_window = Window.partitionBy("id").orderBy(desc("similarity"), "neighbour")
    return _top_n_per_group(candidates, rank_window, k).select(
        "id", "place", "neighbour", "similarity"
    )


def _top_n_per_group(df: DataFrame, window: WindowSpec, n: int) -> DataFrame:
    """Keep the top `n` rows per group. Spark also limits map-side, so a large group is never shuffled in full."""
    return df.withColumn("place", row_number().over(window)).where(col("place") <= n)


def _find_duplicate_neighbours(
    points: DataFrame, representatives: DataFrame, k: int
) -> DataFrame:
    neighbours = representatives.where(col("place") <= k).select(
        "site", col("id").alias("neighbour"), col("vector").alias("other")
    )
    similarity = aggregate(
        zip_with("vector", "other", lambda x, y: x * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    pairs = points.join(representatives, "id", "anti").join(neighbours, "site")
    return pairs.select("id", "neighbour", similarity.alias("similarity"))


def _search_neighbours(points: DataFrame, k: int, radius_factor: float) -> DataFrame:
    pivot_count = min(math.isqrt(points.count()), MAX_PIVOTS)
    pivot_rows = (
        points.orderBy(xxhash64("id")).limit(pivot_count).select("vector").collect()
    )
    pivots = points.sparkSession.sparkContext.broadcast(
        np.array([row.vector for row in pivot_rows])
    )
    members = materialize(_with_cell(points, pivots))
    return _top_k_per_cell(
        materialize(_assign_probe_cells(members, pivots, k, radius_factor)), members, k
    )


def _with_cell(points: DataFrame, pivots: Broadcast) -> DataFrame:
    @pandas_udf("int")
    def find_nearest_pivot(vectors: pd.Series) -> pd.Series:
        chunks = np.array_split(
            np.stack(vectors),
            1 + len(vectors) * len(pivots.value) // MAX_MATRIX_ENTRIES,
        )
        return pd.Series(
            np.concatenate(
                [(chunk @ pivots.value.T).argmax(axis=1) for chunk in chunks]
            )
        )

    return points.withColumn("cell", find_nearest_pivot("vector"))


def _assign_probe_cells(
    members: DataFrame, pivots: Broadcast, k: int, radius_factor: float
) -> DataFrame:
    """Return one row per point and `cell` to probe, including the point's own cell."""

    def find_probe_cells(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(cell_pdf["vector"])
        # The boundary between two cells is the perpendicular bisector of the segment joining their pivots.
        normals = pivots.value[cell_pdf["cell"].iloc[0]] - pivots.value
        normals /= np.maximum(
            np.linalg.norm(normals, axis=1, keepdims=True), np.finfo(float).tiny
        )
        probe_cells = []
        for chunk in np.array_split(
            vectors,
            1 + len(vectors) * (len(vectors) + len(normals)) // MAX_MATRIX_ENTRIES,
        ):
            has_k_neighbours = len(vectors) > k
            kth_similarity = (
                np.partition(chunk @ vectors.T, -k - 1)[:, -k - 1]
                if has_k_neighbours
                else np.full(len(chunk), -1.0)
            )
            radius = np.sqrt(np.maximum(2 - 2 * (kth_similarity + TOLERANCE), 0)) * (
                radius_factor if has_k_neighbours else 1
            )
            probe_cells.extend(
                map(np.flatnonzero, chunk @ normals.T <= radius[:, None])
            )
        return cell_pdf[["id", "vector"]].assign(cells=probe_cells)

    assignments = members.groupBy("cell").applyInPandas(
        find_probe_cells, "id string, vector array<double>, cells array<int>"
    )
    return assignments.select("id", "vector", explode("cells").alias("cell"))


def _top_k_per_cell(probes: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Return the most similar cell members for each probe: `id`, `neighbour`, `similarity`."""

    def search_cell(probes_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        if probes_pdf.empty or cell_pdf.empty:
            return pd.DataFrame(columns=["id", "neighbour", "similarity"])
        vectors = np.stack(cell_pdf["vector"])
        candidate_count = min(k + 1, len(cell_pdf))
        top_indices, similarities = [], []
        for chunk in np.array_split(
            np.stack(probes_pdf["vector"]),
            1 + len(probes_pdf) * len(cell_pdf) // MAX_MATRIX_ENTRIES,
        ):
            scores = chunk @ vectors.T
            top_indices.append(
                np.argpartition(scores, -candidate_count)[:, -candidate_count:].copy()
            )
            similarities.append(np.take_along_axis(scores, top_indices[-1], axis=1))
        return pd.DataFrame(
            {
                "id": probes_pdf["id"].to_numpy().repeat(candidate_count),
                "neighbour": cell_pdf["id"].to_numpy()[
                    np.concatenate(top_indices).ravel()
                ],
                "similarity": np.concatenate(similarities).ravel(),
            }
        )

    salt_counts = probes.groupBy("cell").agg(
        ceil(count("*") / VISITORS_PER_PART).alias("parts")
    )
    salted_probes = skew_safe_join(probes, salt_counts, "cell").withColumn(
        "part", pmod(xxhash64("id"), col("parts"))
    )
    replicated_members = skew_safe_join(members, salt_counts, "cell").withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    cogrouped = (
        salted_probes.drop("parts")
        .groupBy("cell", "part")
        .cogroup(replicated_members.drop("parts").groupBy("cell", "part"))
    )
    candidates = cogrouped.applyInPandas(
        search_cell, "id string, neighbour string, similarity double"
    )
    return candidates.where(col("id") != col("neighbour"))
