"""Tests that the graph and search operators match brute-force reference implementations."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest

from stallbook.analytics.network import craftsman_influence
from stallbook.operators.components import find_component_roots
from stallbook.operators.overlap import find_pairs_with_shared_buyers
from stallbook.operators.shelves import get_unowned_candidates
from stallbook.operators.winners import top_n_per_group
from tests.builders import make_order, make_warehouse_tables, write_tables
from tests.comparison import connect, collect_sorted_rows


def test_connected_components_of_long_chain_star_and_ring(spark):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    chain = nodes[:200]
    star = nodes[200:380]
    ring = nodes[380:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*ring, ring[0]]),
        (900, 900),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            find_component_roots(
                spark.createDataFrame(edges * 2, "a long, b long"), "a", "b"
            )
        )
        == expected
    )


def exact_influence(data_dir):
    edges = (
        connect(data_dir)
        .sql("select distinct craftsman_id, customer_id from f_order")
        .fetchall()
    )
    node_index = defaultdict(lambda: len(node_index))
    indexed_edges = [
        (node_index["craftsman", craftsman_id], node_index["customer", customer_id])
        for craftsman_id, customer_id in edges
    ]
    num_nodes = len(node_index)
    adjacency = np.zeros((num_nodes, num_nodes))
    for src, dst in indexed_edges:
        adjacency[src, dst] = adjacency[dst, src] = 1
    degrees = adjacency.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * adjacency / degrees,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return {
        entity_id: (degrees[i], scores[i])
        for (entity, entity_id), i in node_index.items()
        if entity == "craftsman"
    }


def assert_influence_matches_exact(spark, data_dir):
    expected = exact_influence(data_dir)
    actual = craftsman_influence(spark, data_dir).collect()
    assert sorted(row.craftsman_id for row in actual) == sorted(expected)
    for row in actual:
        customer_count, score = expected[row.craftsman_id]
        assert (row.customers, row.score) == (
            customer_count,
            pytest.approx(score, rel=1e-3),
        )


def test_influence_matches_exact_pagerank(spark, sample_dir):
    assert_influence_matches_exact(spark, sample_dir)


@pytest.mark.usefixtures("no_broadcasts")
def test_influence_on_hub_path_and_isolated_pair(spark, tmp_path):
    hub = [(i, 1) for i in range(400)]
    path = [(1000 + i // 2, 1000 + (i + 1) // 2) for i in range(30)]
    edges = [*hub, *path, (5000, 5000), (5000, 5000)]
    orders = [
        make_order(i, None, craftsman_id=craftsman_id, customer_id=customer_id)
        for i, (craftsman_id, customer_id) in enumerate(edges)
    ]
    assert_influence_matches_exact(
        spark, write_tables(tmp_path, make_warehouse_tables(orders))
    )


@pytest.mark.parametrize(("occasion", "min_jaccard"), [("day", "0"), (None, "0.25")])
@pytest.mark.parametrize("wholesalers", [2, 4])
def test_shared_buyers_with_wholesaler_count_below_and_above_min_shared(
    spark, occasion, min_jaccard, wholesalers
):
    rng = random.Random(2)
    purchases = [
        (rng.randrange(90), rng.randrange(60), rng.randrange(2)) for _ in range(600)
    ]
    purchases += [
        (item, 100 + buyer, 0)
        for buyer in range(wholesalers)
        for item in range(90)
        if rng.random() < 0.8
    ]
    buyers_by_item = defaultdict(set)
    baskets_by_item = defaultdict(set)
    for item, buyer, day in purchases:
        buyers_by_item[item].add(buyer)
        baskets_by_item[item].add((buyer, day if occasion else 0))
    expected = []
    for a, b in combinations(sorted(buyers_by_item), 2):
        shared_count = len(
            {buyer for buyer, _ in baskets_by_item[a] & baskets_by_item[b]}
        )
        if shared_count >= max(
            3, Decimal(min_jaccard) * len(buyers_by_item[a] | buyers_by_item[b])
        ):
            expected.append(
                (a, b, shared_count, len(buyers_by_item[a]), len(buyers_by_item[b]))
            )

    purchases_df = spark.createDataFrame(purchases, "item long, buyer long, day int")
    pairs_df = find_pairs_with_shared_buyers(
        purchases_df,
        "item",
        "buyer",
        occasion,
        min_shared=3,
        min_jaccard=Decimal(min_jaccard),
    )
    assert expected
    assert collect_sorted_rows(pairs_df) == expected


def test_finds_top_unowned_items_when_buyer_owns_most_candidates(spark):
    group_items_df = spark.range(9000).selectExpr("0 as shelf", "id as item")
    buyer_groups_df = spark.range(3).selectExpr("id as buyer", "0 as shelf")
    owned_df = spark.range(8999).selectExpr(
        "explode(array(1L, 2L)) as buyer", "id as item"
    )
    owned_df = owned_df.where("buyer = 2 or (item != 17 and item < 5000)")
    column_names = {"buyer": "buyer", "shelf": "shelf", "item": "item"}
    candidates_df = get_unowned_candidates(
        buyer_groups_df,
        group_items_df,
        owned_df,
        **column_names,
        best_first=["item"],
        count=2
    )
    top_items_df = top_n_per_group(
        candidates_df, ["buyer"], ["item"], 2, "place"
    ).select("buyer", "item")
    assert collect_sorted_rows(top_items_df) == [
        (0, 0),
        (0, 1),
        (1, 17),
        (1, 5000),
        (2, 8999),
    ]
