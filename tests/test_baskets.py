"""Test basket analysis and recommendations against brute-force results and holdout orders."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, permutations

import pytest

from salesloom.operators import baskets, recommendations
from salesloom.plans.baskets import (
    PRODUCTS_BOUGHT_TOGETHER_SQL,
    product_recommendations,
    recommendation_accuracy,
)
from salesloom.sources.tables import SalesTables, read_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import make_catalogue, make_df, lines, order, tables


@pytest.mark.parametrize("max_paired_lines", [0, 4, 100])
def test_bulk_orders_are_fully_counted(spark, odd_dir, max_paired_lines):
    order_lines = read_table(spark, odd_dir, "order_detail")
    pairs_df = baskets.find_bought_together(
        order_lines, max_paired_lines=max_paired_lines
    )
    assert_matches_sql(pairs_df, PRODUCTS_BOUGHT_TOGETHER_SQL, odd_dir)


def test_very_large_order_avoids_pair_explosion(spark):
    large_order_df = spark.range(100_000).selectExpr(
        "1L AS sales_order_id", "id AS product_id"
    )
    pairs_df = baskets.find_bought_together(large_order_df, partners=1)
    assert_same_rows(
        pairs_df.groupBy("other_product_id").count(), [(0, 99_999), (1, 1)]
    )


def test_finds_frequent_itemsets_of_all_sizes(spark):
    rng = random.Random(1)
    transactions = [
        rng.choices([-2, 1, 2, 3, 10, 11, 2**40], k=rng.randint(1, 12))
        for _ in range(50)
    ]
    line_items = [
        (order_id, product)
        for order_id, basket in enumerate(transactions)
        for product in basket
    ]
    counts = Counter(
        itemset
        for basket in transactions
        for size in range(1, 8)
        for itemset in combinations(sorted(set(basket)), size)
    )
    # 14% of 50 is exactly 7, though slightly more in floating point.
    expected = [
        (",".join(map(str, s)), len(s), n, n / 50) for s, n in counts.items() if n >= 7
    ]
    assert max(row[1] for row in expected) >= 4

    order_lines = make_df(
        spark, "order_detail", lines(*line_items, (None, 1), (99, None))
    )
    assert_same_rows(
        baskets.find_frequent_itemsets(order_lines, min_orders=2, min_share=0.14),
        expected,
    )


def test_recommends_top_scoring_unpurchased_products(spark, odd_dir):
    customer_products = defaultdict(set)
    order_products = defaultdict(set)
    for line in recommendations.build_purchases(
        SalesTables.in_folder(spark, odd_dir)
    ).collect():
        customer_products[line.customer_id].add(line.product_id)
        order_products[line.sales_order_id].add(line.product_id)
    buyer_counts = Counter(
        product for products in customer_products.values() for product in products
    )
    order_counts = Counter(
        product for basket in order_products.values() for product in basket
    )
    pair_counts = Counter(
        pair for basket in order_products.values() for pair in permutations(basket, 2)
    )

    actual = defaultdict(list)
    for row in product_recommendations(spark, odd_dir).orderBy("rank").collect():
        actual[row.customer_id].append(row)

    assert actual.keys() == {
        customer
        for customer in customer_products
        if customer_products[customer] != set(buyer_counts)
    }
    for customer, products in customer_products.items():
        scores = {
            product: count / len(customer_products)
            for product, count in buyer_counts.items()
        }
        for product in products:
            neighbours = sorted(
                (-n, other)
                for (item, other), n in pair_counts.items()
                if item == product
            )
            for _, other in neighbours[:10]:
                pair_count = pair_counts[product, other]
                shrinkage_weight = pair_count / (
                    pair_count + recommendations.SHRINKAGE_ORDERS
                )
                scores[other] += shrinkage_weight * pair_count / order_counts[product]
        candidates = {
            product: score
            for product, score in scores.items()
            if product not in products
        }
        rows = actual[customer]
        assert [row.score for row in rows] == pytest.approx(
            sorted(candidates.values())[::-1][:10]
        )
        assert [row.score for row in rows] == pytest.approx(
            [candidates[row.product_id] for row in rows]
        )
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1))


def test_model_learns_synthetic_pairs_missed_by_best_sellers(spark):
    # Products 2n and 2n + 1 are bought together. Customers with ID >= 100 buy the second
    # product only in the holdout period.
    pair_orders = [
        (n, "2013-01-01", n, [n % 10 * 2, n % 10 * 2 + 1]) for n in range(80)
    ]
    first_orders = [(100 + n, "2013-01-01", 100 + n, [2 * n]) for n in range(10)]
    holdout_orders = [
        (200 + n, "2014-01-01", 100 + n, [2 * n + 1, None, 404]) for n in range(10)
    ]
    all_orders = pair_orders + first_orders + holdout_orders
    sales = tables(
        spark,
        order_header=[order(*entry[:3]) for entry in all_orders],
        order_detail=lines(
            *[(entry[0], product) for entry in all_orders for product in entry[3]]
        ),
        **make_catalogue(Boats=range(20)),
    )
    purchases_df = recommendations.build_purchases(sales)
    assert_same_rows(
        recommendations.evaluate_holdout(purchases_df, datetime(2014, 1, 1), count=1),
        [("item_to_item", 10, 10, 1.0, 1.0), ("best_sellers", 10, 0, 0.0, 0.0)],
    )


def test_model_outperforms_best_sellers_on_holdout_orders(spark, large_sample_dir):
    accuracy_df = recommendation_accuracy(spark, large_sample_dir)
    recall = dict(accuracy_df.select("method", "recall").collect())
    assert recall["item_to_item"] > recall["best_sellers"] > 0


def test_empty_input_returns_no_recommendations(spark, empty_dir):
    assert product_recommendations(spark, empty_dir).isEmpty()
