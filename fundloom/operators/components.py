"""Connected components by randomized contraction.

Each iteration merges every node into a leader at most two hops away and keeps only the edges between
different leaders. Leaders are chosen with a new hash seed on every iteration, so the graph shrinks by a
constant factor regardless of topology: a star needs one iteration, and a path of n edges about log n.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from fundloom.operators.joins import skew_safe_join
from fundloom.sources.scratch import ScratchDir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with a `leader`, the representative node of its connected component.

    `edges` has two columns of nodes. Self-loops and edges with a null endpoint are ignored.
    """
    scratch = ScratchDir(edges.sparkSession)
    remaining_edges = _normalize_edges(edges.toDF("left", "right"))
    leader_mappings = []
    for seed in count():
        leader_mappings.append(scratch.stage(_choose_leaders(remaining_edges, seed)))
        remaining_edges = scratch.stage(
            _normalize_edges(
                _contract_edges(remaining_edges, leader_mappings[-1])
            ).distinct()
        )
        if remaining_edges.isEmpty():
            break
    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = skew_safe_join(leaders, roots.toDF("leader", "root"), "leader")
        roots = scratch.stage(
            joined.select("node", coalesce("root", "leader").alias("leader"))
        )
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(col("left") != col("right"))
    return valid_edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash within two hops."""
    endpoints = ("node", "neighbour")
    bidirectional_edges = edges.toDF(*endpoints).union(edges.select("right", "left"))
    hash_keys = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in endpoints
    ]
    one_hop_minima = bidirectional_edges.groupBy("neighbour").agg(
        F.min(least(*hash_keys)).alias("ticket")
    )
    return (
        skew_safe_join(bidirectional_edges, one_hop_minima, "neighbour")
        .groupBy("node")
        .agg(F.min("ticket")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        edges = (
            skew_safe_join(edges, leaders.toDF(endpoint, "leader"), endpoint)
            .withColumn(endpoint, col("leader"))
            .drop("leader")
        )
    return edges
