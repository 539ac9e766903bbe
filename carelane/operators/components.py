"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the minimum hash among itself and its
neighbours. The graph shrinks by a constant factor per iteration regardless of its shape, so even a
long chain needs only a logarithmic number of iterations, each cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.operators.hot_keys import KeyColumn, find_hot_keys, salted_left_join
from carelane.session import materialize, materialize_with_count


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the id of one member.

    Pass isolated nodes as self-loops. Every iteration is materialized to shared storage, so losing
    an executor costs at most one iteration.
    """
    edges, num_edges = _deduplicate_edges(edge_list)
    leader_mappings = []
    while num_edges or not leader_mappings:
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)), "leaders")
        )
        edges, num_edges = _deduplicate_edges(
            _contract_edges(edges, leader_mappings[-1])
        )
    components = leader_mappings.pop()
    hot_keys = find_hot_keys(
        *(KeyColumn(leaders, "component") for leaders in leader_mappings)
    )
    for leaders in reversed(leader_mappings):
        final_labels = components.toDF("component", "final")
        components = salted_left_join(
            leaders, final_labels, "component", "node", hot_keys
        ).selectExpr("node", "coalesce(final, component) as component")
    return components


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.toDF("a", "b").selectExpr(
        "least(a, b) as a", "greatest(a, b) as b"
    )
    return materialize_with_count(undirected.distinct(), "edges")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    sort_key = "struct(xxhash64({0}, {1}) as hash, {1} as name)"
    min_endpoint = f"least({sort_key.format(seed, 'a')}, {sort_key.format(seed, 'b')}) as better_end"
    return (
        edges.selectExpr("explode(array(a, b)) as node", min_endpoint)
        .groupBy("node")
        .agg(F.expr("min(better_end).name as component"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(KeyColumn(edges, "a"), KeyColumn(edges, "b"))
    for endpoint, other_endpoint in ("ab", "ba"):
        edges = salted_left_join(
            edges,
            leaders.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            other_endpoint,
            hot_keys,
        )
    return edges.filter("new_a != new_b").select("new_a", "new_b")
