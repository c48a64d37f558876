"""K-means clustering of customers by recency, frequency and monetary value (RFM).

Avoiding poor local optima takes many initializations, and MLlib would rescan the customers for
each one. Here a single pass serves every initialization and every k, both during k-means++ seeding
and during Lloyd iterations. Each pass scans all customers but collects only centroid-level results.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.scratch import materialize

log = logging.getLogger(__name__)

# Log transforms keep a few very large buyers from dominating the clusters.
FEATURE_EXPRESSIONS = {
    "recency_axis": "double(recency)",
    "frequency_axis": "log1p(frequency)",
    "monetary_axis": "log1p(greatest(monetary, 0))",
}

# All initializations run for the trial iterations; then only the lowest-cost one per k continues.
NUM_INITIALIZATIONS = 16
CANDIDATES_PER_CENTROID = 3
TRIAL_ITERATIONS = 4
# A fit has converged once no centroid moves further than this along any feature.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 200

# Effectively equidistant from all customers, so the first centroid is sampled uniformly.
_SENTINEL_CENTROIDS = [[1e9] * len(FEATURE_EXPRESSIONS)]


@dataclass(frozen=True)
class _KMeansFit:
    """Up to `k` centroids, with metrics from the iteration that produced them."""

    k: int
    centres: np.ndarray
    moved: float = math.inf
    customers: int = 0
    unexplained_share: float = 0.0


def assign_clusters(
    metrics: DataFrame, k: int = 5, seed: int = 1, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Add a `cluster` column, from 0 to k - 1, to the output of `rfm.compute_metrics`.

    If the fit has not converged after `max_iterations`, it is used as is and a warning is logged.
    """
    points = _standardize_features(metrics)
    [fit] = _fit_kmeans(points, [k], seed, max_iterations)
    return _assign_nearest_centroid(points, {0: fit.centres}, k).select(
        *metrics.columns, "cluster"
    )


def compare_cluster_counts(
    metrics: DataFrame,
    k_values: Sequence[int] = range(2, 9),
    seed: int = 1,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the within-cluster share of total variance for each k.

    The share falls as k rises; the point where it levels off (the elbow) is a good choice of k.
    """
    fits = _fit_kmeans(_standardize_features(metrics), k_values, seed, max_iterations)
    values_sql = ", ".join(
        f"({fit.k}, {fit.customers}L, {fit.unexplained_share}D)" for fit in fits
    )
    return metrics.sparkSession.sql(
        f"VALUES {values_sql} AS fits (k, customers, unexplained_share)"
    )


def _standardize_features(metrics: DataFrame) -> DataFrame:
    """Materialize the metrics with a row hash and z-scored features; constant features become 0."""
    features = metrics.withColumns(
        {feature: F.expr(sql) for feature, sql in FEATURE_EXPRESSIONS.items()}
    )
    agg_funcs = (F.avg, F.stddev_pop, F.min, F.max)
    stats = features.agg(
        *[
            F.array(*[func(feature) for func in agg_funcs])
            for feature in FEATURE_EXPRESSIONS
        ]
    ).first()
    # Compare min and max, since rounding can give a constant feature a tiny nonzero stddev.
    standardized = {
        feature: (
            (F.col(feature) - mean) / stddev if min_value != max_value else F.lit(0.0)
        )
        for feature, (mean, stddev, min_value, max_value) in zip(
            FEATURE_EXPRESSIONS, stats, strict=True
        )
    }
    # Every pass multiplies the rows, so partitioning by input size would give too few tasks.
    points = features.withColumns(
        {**standardized, "row_hash": F.xxhash64(*metrics.columns)}
    )
    num_partitions = metrics.sparkSession.sparkContext.defaultParallelism
    return materialize(points.repartition(num_partitions, "row_hash"))


def _fit_kmeans(
    points: DataFrame, k_values: Sequence[int], seed: int, max_iterations: int
) -> list[_KMeansFit]:
    if min(*k_values, max_iterations) < 1:
        raise ValueError("There must be at least one cluster and one iteration")
    initializations = _init_centroids(points, max(k_values), seed)
    if not initializations[0]:
        return [
            _KMeansFit(k, np.zeros((1, len(FEATURE_EXPRESSIONS)))) for k in k_values
        ]

    fits = [
        _KMeansFit(k, np.array(centroids[:k]))
        for k in k_values
        for centroids in initializations
    ]
    for iteration in range(1, max_iterations + 1):
        if not (
            active_fits := [fit for fit in fits if fit.moved > CONVERGENCE_TOLERANCE]
        ):
            break
        fits = [
            fit for fit in fits if fit.moved <= CONVERGENCE_TOLERANCE
        ] + _run_lloyd_iteration(points, active_fits, max(k_values))
        if iteration == TRIAL_ITERATIONS:
            fits = _select_best_fits(fits, k_values)
    fits = _select_best_fits(fits, k_values)
    if unconverged_ks := [fit.k for fit in fits if fit.moved > CONVERGENCE_TOLERANCE]:
        log.warning(
            "K-means not settled in %d iterations for k = %s",
            max_iterations,
            unconverged_ks,
        )
    return fits


def _select_best_fits(
    fits: Sequence[_KMeansFit], k_values: Sequence[int]
) -> list[_KMeansFit]:
    ranked = sorted(fits, key=lambda fit: fit.unexplained_share)
    return [next(fit for fit in ranked if fit.k == k) for k in k_values]


def _init_centroids(
    points: DataFrame, max_k: int, seed: int
) -> list[list[list[float]]]:
    """Choose up to `max_k` distinct centroids for each initialization using greedy k-means++.

    Each step adds the best of several candidates, sampled with probability proportional to squared
    distance. One pass both scores the current candidates and samples the next ones for each. For
    the weighted sampling, every point gets an exponentially distributed key with its weight as the
    rate, and the point with the smallest key is selected.
    """
    sampling_keys = {}
    for draw in range(CANDIDATES_PER_CENTROID):
        random_bits = F.pmod(
            F.xxhash64(F.lit(seed), F.lit(draw), "fit", "row_hash"), F.lit(2**52)
        )
        sampling_keys[f"wait_{draw}"] = F.try_divide(
            -F.log((random_bits + 1) / 2**52), "distance"
        )
    sample_exprs = [
        F.array([F.min_by(feature, key) for feature in FEATURE_EXPRESSIONS])
        for key in sampling_keys
    ]

    candidates: list[tuple[int, list]] = [
        (init_id, []) for init_id in range(NUM_INITIALIZATIONS)
    ]
    for step in range(max_k + 1):
        candidates_by_fit = dict(
            enumerate(candidates, step * NUM_INITIALIZATIONS * CANDIDATES_PER_CENTROID)
        )
        centroids_by_fit = {
            fit_id: centroids or _SENTINEL_CENTROIDS
            for fit_id, (_, centroids) in candidates_by_fit.items()
        }
        grouped = (
            _assign_nearest_centroid(points, centroids_by_fit, max_k)
            .withColumns(sampling_keys)
            .groupBy("fit")
        )
        cost_rows = sorted(grouped.agg(F.sum("distance"), *sample_exprs).collect())
        initializations = [[] for _ in range(NUM_INITIALIZATIONS)]
        candidates = []
        for init_id, rows in groupby(
            cost_rows, key=lambda row: candidates_by_fit[row.fit][0]
        ):
            fit_id, _, *samples = min(rows, key=lambda row: row[1])
            initializations[init_id] = best = candidates_by_fit[fit_id][1]
            candidates += [
                (init_id, best if None in point else [*best, point])
                for point in samples
            ]
        if not candidates:
            break
    return initializations


def _run_lloyd_iteration(
    points: DataFrame, fits: Sequence[_KMeansFit], max_k: int
) -> list[_KMeansFit]:
    """For each fit, assign customers to the nearest centroid and move centroids to the cluster means."""
    squared_norm = F.expr(_squared_distance(["0"] * len(FEATURE_EXPRESSIONS)))
    cluster_stats = (
        _assign_nearest_centroid(
            points, dict(enumerate(fit.centres for fit in fits)), max_k
        )
        .groupBy("fit", "cluster")
        .agg(F.count("*"), F.sum(squared_norm), *map(F.avg, FEATURE_EXPRESSIONS))
    )
    updated_fits = []
    for fit_id, rows in groupby(
        sorted(cluster_stats.collect()), key=lambda row: row.fit
    ):
        _, cluster_ids, sizes, sums_of_squares, *feature_means = map(
            np.array, zip(*rows, strict=True)
        )
        means = np.column_stack(feature_means)
        total_ss = sums_of_squares.sum()
        within_ss = max(total_ss - sizes @ (means**2).sum(axis=1), 0.0)
        max_shift = abs(means - fits[fit_id].centres[cluster_ids]).max()
        unexplained_share = within_ss / total_ss if total_ss else 0.0
        updated_fits.append(
            _KMeansFit(fits[fit_id].k, means, max_shift, sizes.sum(), unexplained_share)
        )
    return updated_fits


def _assign_nearest_centroid(
    points: DataFrame, centroids_by_fit: Mapping[int, Sequence], max_k: int
) -> DataFrame:
    """Return one row per point and `fit`, with the nearest `cluster` and the squared `distance` to it.

    Centroids are passed as columns, padded to `max_k` by repetition, so one short expression serves
    all fits and passes. A separate expression for each would generate more code than the JVM compiles.
    """
    structs_sql = ", ".join(
        f"struct({fit_id}, {', '.join(f'{coord}D' for coord in np.resize(centroids, max_k * len(FEATURE_EXPRESSIONS)))})"
        for fit_id, centroids in centroids_by_fit.items()
    )
    centroid_cols = [
        [f"{feature}_{n}" for feature in FEATURE_EXPRESSIONS] for n in range(max_k)
    ]
    distance_cols = [f"distance_{n}" for n in range(max_k)]
    distance_exprs = [
        f"{_squared_distance(centroid_cols[n])} AS {distance_cols[n]}"
        for n in range(max_k)
    ]
    when_clauses = " ".join(
        f"WHEN {col_name} THEN {n}" for n, col_name in enumerate(distance_cols)
    )
    return (
        points.selectExpr(
            "*",
            f"inline(array({structs_sql})) AS (fit, {', '.join(np.ravel(centroid_cols))})",
        )
        .selectExpr("*", *distance_exprs)
        .selectExpr(
            "*", f"least(double('inf'), {', '.join(distance_cols)}) AS distance"
        )
        .selectExpr("*", f"CASE distance {when_clauses} END AS cluster")
    )


def _squared_distance(centroid: Sequence[str]) -> str:
    diffs = (
        f"({feature} - {coord})"
        for feature, coord in zip(FEATURE_EXPRESSIONS, centroid, strict=True)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)
