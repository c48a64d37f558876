"""Connected components of an edge list, using only DataFrame operations."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.operators.hot_keys import join_many_to_one
from salesloom.operators.lookups import fits_broadcast
from salesloom.scratch import ScratchWorkspace

_EDGES_PER_TASK = 250_000


def look_up(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table with unique keys: broadcast if small, else handle skew."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)
    return join_many_to_one(df, lookup_df, join_key, how)


def connected_components(links_df: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
    """Return a `component` label for every `node` that has an edge (`a`, `b`) to another node.

    Uses randomized contraction. Each iteration merges every node into its minimum neighbour under
    a new pseudo-random order, which shrinks any graph, even a chain, by a constant factor. Every
    iteration is materialized, so losing an executor only recomputes part of one iteration.
    """
    contractions = []
    edges_df = workspace.store(_normalize_edges(links_df))
    for seed in count():
        num_partitions = math.ceil(edges_df.count() / _EDGES_PER_TASK)
        if not num_partitions:
            break
        contractions.append(
            workspace.store(
                _find_min_neighbours(edges_df, seed).coalesce(num_partitions)
            )
        )
        for endpoint in ("a", "b"):
            joined_df = look_up(
                edges_df, contractions[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges_df = joined_df.drop(endpoint).withColumnRenamed("component", endpoint)
        edges_df = workspace.store(_normalize_edges(edges_df).coalesce(num_partitions))

    labels_df = (
        contractions.pop() if contractions else edges_df.toDF("node", "component")
    )
    for contraction_df in reversed(contractions):
        composed_df = look_up(
            contraction_df, labels_df.toDF("component", "later"), "component", "left"
        )
        final_label = F.coalesce("later", "component").alias("component")
        labels_df = workspace.store(composed_df.select("node", final_label))
    return labels_df


def find_group_representatives(
    nodes_df: DataFrame, links_df: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    """Materialize the representative (`leader`) of every `node` that has edges or duplicates.

    `nodes_df` has one row per `node`, with its number of `copies` and the `first` copy as any
    sortable type. The representative is the minimum `first` in the node's component.
    """
    members_df = workspace.store(
        look_up(nodes_df, connected_components(links_df, workspace), "node", "left")
        .filter(F.isnotnull("component") | (F.col("copies") > 1))
        .select("node", "first", F.coalesce("component", "node").alias("component"))
    )
    representatives_df = workspace.store(
        members_df.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return workspace.store(
        look_up(members_df, representatives_df, "component").select("node", "leader")
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    sort_keys = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("order"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*sort_keys).alias("end")
    )
    return endpoints_df.groupBy("node").agg(F.min("end")["node"].alias("component"))
