"""Test clustering against a NumPy k-means reference and the repeat-purchase model on holdout data."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesloom.operators import clustering, repeat_purchase, rfm
from salesloom.operators.orders import filter_placed_before, filter_placed_since
from salesloom.plans import segments
from salesloom.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import make_df, order

CUTOFF_DATE = datetime(2014, 7, 1)


@pytest.fixture(params=["sample", "odd"])
def filled_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def standardized_points(rows):
    features = np.array(
        [[r.recency, r.frequency, max(r.monetary, 0)] for r in rows], dtype=float
    )
    features[:, 1:] = np.log1p(features[:, 1:])
    return (features - features.mean(axis=0)) / features.std(axis=0)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def squared_distances_to_centroids(points, labels):
    """Return each point's squared distances to all centroids and to its assigned centroid."""
    cluster_ids, cluster_indices = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distances = squared_distances(points, centroids)
    return distances, distances[np.arange(len(points)), cluster_indices]


def best_kmeans_cost(points, k):
    costs = []
    for rng in map(np.random.default_rng, range(10)):
        labels = None
        new_labels = squared_distances(points, rng.permutation(points)[:k]).argmin(
            axis=1
        )
        while not np.array_equal(labels, new_labels):
            labels = new_labels
            distances, assigned_distances = squared_distances_to_centroids(
                points, labels
            )
            new_labels = distances.argmin(axis=1)
        costs.append(assigned_distances.sum())
    return min(costs)


def auc_gain_over_recency(predictions_df):
    """Return the ROC AUC of the predicted probabilities minus that of a recency baseline."""
    pdf = predictions_df.toPandas()
    rank_gains = pdf.probability.rank() - pdf.recency.rank(ascending=False)
    return rank_gains[pdf.ordered_again].mean() / (~pdf.ordered_again).sum()


def test_clusters_converge_with_near_optimal_cost(spark, filled_dir):
    rows = segments.customer_clusters(spark, filled_dir).collect()
    points = standardized_points(rows)
    labels = np.array([row.cluster for row in rows])
    distances, assigned_distances = squared_distances_to_centroids(points, labels)
    assert set(labels) == set(range(5))
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= 1.15 * best_kmeans_cost(points, 5)


def test_unexplained_variance_is_near_optimal_for_each_k(spark, filled_dir):
    metrics_df = rfm.compute_metrics(read_table(spark, filled_dir, "order_header"))
    points = standardized_points(metrics_df.collect())
    rows = sorted(segments.customer_cluster_count(spark, filled_dir).collect())
    assert [row[:2] for row in rows] == [(k, len(points)) for k in range(2, 9)]
    for row in rows:
        best_share = best_kmeans_cost(points, row.k) / (points**2).sum()
        assert abs(row.unexplained_share - best_share) <= 0.25 * best_share + 0.01
        assert row.unexplained_share <= 1.05 * best_share


@pytest.mark.parametrize(
    "totals", [[5], [5, 5], [1, 1, 900, "900.0001", "900.01", 901]]
)
def test_at_most_k_distinct_points_get_one_cluster_each(spark, totals):
    orders = [order(n, "2013-01-01", n, total) for n, total in enumerate(totals)]
    rows = clustering.assign_clusters(
        rfm.compute_metrics(make_df(spark, "order_header", orders))
    ).collect()
    assert len({row.cluster for row in rows}) == len(set(totals))
    assert len({(row.cluster, row.monetary) for row in rows}) == len(set(totals))


def test_non_convergence_is_logged(spark, caplog):
    metrics_df = spark.range(2_000).selectExpr(
        "id % 997 AS recency", "id % 89 AS frequency", "id AS monetary"
    )
    [converged] = clustering.compare_cluster_counts(metrics_df, [3]).collect()
    assert "not settled" not in caplog.text
    [unconverged] = clustering.compare_cluster_counts(
        metrics_df, [3], max_iterations=1
    ).collect()
    assert "not settled in 1 iterations for k = [3]" in caplog.text
    assert (
        converged.customers == 2_000
        and converged.unexplained_share < unconverged.unexplained_share
    )


def test_constant_features_add_no_variance(spark):
    metrics_df = spark.range(400, numPartitions=7).selectExpr(
        "id AS customer_id",
        "element_at(array(0, 2, 10, 12), int(id % 4) + 1) AS recency",
        "6 AS frequency",
        "0.1 AS monetary",
    )
    assert_same_rows(
        clustering.compare_cluster_counts(metrics_df, [2]), [(2, 400, 1 / 26)]
    )


def test_models_handle_empty_input(spark, empty_dir):
    assert segments.customer_clusters(spark, empty_dir).isEmpty()
    assert segments.repeat_purchase_model(spark, empty_dir).isEmpty()
    cluster_counts_df = segments.customer_cluster_count(spark, empty_dir)
    assert_same_rows(cluster_counts_df, [(k, 0, 0.0) for k in range(2, 9)])


def test_repeat_purchase_features_and_labels_match_sql(spark, filled_dir):
    predictions_df = segments.repeat_purchase_model(spark, filled_dir, CUTOFF_DATE)
    expected_sql = """
        SELECT customer_id, min(-day) FILTER (day < 0)::INT AS recency,
               count(*) FILTER (day < 0) AS frequency,
               bool_or(day BETWEEN 0 AND 179) AS ordered_again
        FROM (SELECT customer_id, order_date::DATE - DATE '2014-07-01' AS day FROM order_header)
        WHERE customer_id IS NOT NULL GROUP BY 1 HAVING frequency > 0
    """
    valid_df = predictions_df.filter(F.col("probability").between(0, 1))
    assert_matches_sql(valid_df.drop("probability"), expected_sql, filled_dir)


def test_model_outperforms_recency_baseline_on_large_sample(spark, large_sample_dir):
    assert (
        auc_gain_over_recency(
            segments.repeat_purchase_model(spark, large_sample_dir, CUTOFF_DATE)
        )
        > 0
    )


def test_model_is_comparable_to_recency_baseline_on_small_sample(spark, sample_dir):
    assert (
        auc_gain_over_recency(
            segments.repeat_purchase_model(spark, sample_dir, CUTOFF_DATE)
        )
        > -0.01
    )


def test_orders_after_cutoff_do_not_leak_into_predictions(spark, sample_dir):
    orders = read_table(spark, sample_dir, "order_header")
    assert_same_rows(
        repeat_purchase.predict(orders, CUTOFF_DATE).drop("ordered_again"),
        repeat_purchase.predict(
            filter_placed_before(orders, CUTOFF_DATE), CUTOFF_DATE
        ).drop("ordered_again"),
    )


def test_model_fits_when_history_is_shorter_than_horizon(spark):
    # The compared customers have the same recency, so only a fitted model can distinguish them.
    order_days = [
        (n, day) for n in range(40) for day in ((1, 5, 9, 20, 28) if n % 2 else (28,))
    ]
    order_days += [(n, n % 9 + 1) for n in range(40, 60)]
    orders = [
        order(order_id, f"2014-06-{day:02}", n, 5)
        for order_id, (n, day) in enumerate(order_days)
    ]
    rows = repeat_purchase.predict(
        make_df(spark, "order_header", orders), CUTOFF_DATE
    ).collect()
    probability_by_frequency = {
        row.frequency: row.probability for row in rows if row.recency == 3
    }
    assert 0 < probability_by_frequency[1] < probability_by_frequency[5] < 1


def test_model_is_comparable_to_recency_baseline_on_short_history(
    spark, large_sample_dir
):
    recent_df = filter_placed_since(
        read_table(spark, large_sample_dir, "order_header"), datetime(2014, 1, 3)
    )
    assert (
        auc_gain_over_recency(repeat_purchase.predict(recent_df, CUTOFF_DATE)) > -0.01
    )


def test_single_class_training_data_is_logged_and_falls_back_to_prior(spark, caplog):
    orders = [order(1, "2014-06-30", 1), order(2, "2013-01-01", 2)]
    rows = sorted(
        repeat_purchase.predict(
            make_df(spark, "order_header", orders), CUTOFF_DATE
        ).collect()
    )
    assert "0 of 1 past customers returned" in caplog.text
    assert 1 > rows[0].probability > rows[1].probability > 0
