"""Tests that dual-tree search matches brute force and prunes candidates where possible."""

import math
from itertools import combinations

import numpy as np
import pytest

from carelane.llm import plain_sql, queries
from carelane.llm.cover_tree import CoverTree, DualTreeSearch
from carelane.llm.search import RegionIndex, top_inner_products
from tests.helpers import assert_same_rows
from tests.llm.corpora import run_sql, with_extra_columns, write_corpus


def generate_vectors(kind, size=3000):
    rng = np.random.default_rng(5)
    centres = rng.integers(-900, 900, (40, 32))
    return {
        "clustered": centres[np.arange(size) % 40] + rng.integers(-9, 9, (size, 32)),
        "uniform": rng.integers(-64, 64, (size, 64)),
        "tied": rng.integers(-1, 2, (size, 3)),
        "equal": np.ones((size, 4), int),
        "of all scales": rng.integers(-3, 4, (size, 2))
        << rng.integers(29, size=(size, 1)),
    }[kind]


def brute_force_top_k(vectors, query_ids, k):
    scores = vectors[query_ids] @ vectors.T
    rankings = np.argsort(-scores, axis=1, kind="stable")
    top_ids = np.array(
        [ids[ids != query_id][:k] for query_id, ids in zip(query_ids, rankings)]
    )
    return top_ids, np.take_along_axis(scores, top_ids, axis=1)


@pytest.mark.parametrize(
    "kind", ["clustered", "uniform", "tied", "equal", "of all scales"]
)
def test_dual_tree_search_matches_brute_force(kind):
    vectors = generate_vectors(kind)
    ids = np.arange(len(vectors))
    search = DualTreeSearch(vectors[::7], ids[::7], vectors, ids, 5)
    top_ids, scores = brute_force_top_k(vectors, ids[::7], 5)
    assert (search.best == top_ids).all() and (search.scores == scores).all()


def test_most_pairs_of_clustered_vectors_are_pruned():
    vectors = generate_vectors("clustered", 20_000)
    ids = np.arange(20_000)
    search = DualTreeSearch(vectors[::7], ids[::7], vectors, ids, 5)
    assert search.scored < 0.1 * len(ids[::7]) * len(ids)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    vectors = generate_vectors("clustered")
    tree = CoverTree(vectors)
    for node, children in enumerate(tree.children):
        distances = np.linalg.norm(
            vectors[tree.members[node]] - tree.centres[node], axis=1
        )
        assert distances.max() == pytest.approx(tree.radii[node])
        if len(children):
            assert (tree.centres[children[0]] == tree.centres[node]).all()
            assert sorted(np.concatenate(tree.chunks(children))) == sorted(
                tree.members[node]
            )
            for centre_a, centre_b in combinations(tree.centres[children], 2):
                assert np.linalg.norm(centre_a - centre_b) > tree.radii[node] / 2


def test_multi_block_search_handles_ties_and_column_name_collisions(spark):
    vectors = generate_vectors("tied", 400)
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id int, vector array<int>"
    )
    df = with_extra_columns(df, "id score rank query_id is_query")
    result = top_inner_products(df.filter("vec_id < 150"), df, 4, block_components=200)
    top_ids, scores = brute_force_top_k(vectors, range(150), 4)
    expected = [
        (n, k + 1, top_ids[n, k], scores[n, k]) for n in range(150) for k in range(4)
    ]
    assert sorted(result.collect()) == expected


@pytest.mark.parametrize(
    "k", [5, 30], ids=["a lone outlier", "more than any block holds"]
)
def test_returns_top_k_when_first_block_has_too_few_matches(spark, k):
    vectors = np.random.default_rng(0).integers(-20, 21, (40, 2))
    vectors[0] = 1000, 1000
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id int, vector array<int>"
    )
    result = top_inner_products(df, df, k, block_components=16)
    top_ids, scores = brute_force_top_k(vectors, range(40), k)
    expected = [
        (n, i + 1, top_ids[n, i], scores[n, i]) for n in range(40) for i in range(k)
    ]
    assert sorted(result.collect()) == expected


@pytest.fixture
def visits(monkeypatch):
    """Record the number of (query, block) pairs processed in each search step."""
    counts, original_search = [], RegionIndex.search

    def search_spy(index, routed_queries, k):
        counts.append(routed_queries.count())
        return original_search(index, routed_queries, k)

    monkeypatch.setattr(RegionIndex, "search", search_spy)
    return counts


def test_duplicate_vectors_avoid_all_pairs_comparison(spark, visits):
    vectors = generate_vectors("clustered")
    vectors[::3] = 2 * vectors[0]
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id int, vector array<int>"
    )
    duplicate_ids = range(0, 300, 3)
    query_df = df.filter(df.vec_id.isin(*duplicate_ids))
    result = top_inner_products(query_df, df.union(df), 3, block_components=50 * 32)
    top_ids, scores = brute_force_top_k(vectors, duplicate_ids, 3)
    expected = [
        (3 * n, k + 1, top_ids[n, k], scores[n, k])
        for n in range(100)
        for k in range(3)
    ]
    assert sorted(result.collect()) == expected
    assert sum(visits) < 2 * len(duplicate_ids)


def test_queries_scan_few_blocks_of_clustered_vectors(spark, visits):
    vectors = generate_vectors("clustered")
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id int, vector array<int>"
    )
    result = top_inner_products(
        df.filter("vec_id < 100"), df, 3, block_components=50 * 32
    )
    top_ids, scores = brute_force_top_k(vectors, range(100), 3)
    expected = [
        (n, k + 1, top_ids[n, k], scores[n, k]) for n in range(100) for k in range(3)
    ]
    assert sorted(result.collect()) == expected
    assert sum(visits) < 0.1 * 100 * len(vectors) / 50


def test_handles_mismatched_dimensions_overflow_and_too_few_candidates(spark):
    vectors = [
        (0, [2**40, 1]),
        (1, [2**22, 1, 7]),
        (2, []),
        (3, [2**40]),
        (4, [-(2**40)]),
    ]
    df = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    assert sorted(top_inner_products(df.filter("vec_id = 0"), df, 9).collect()) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 1, 2**62 + 1),
        (0, 3, 2, 0),
        (0, 4, 4, -(2**63)),
    ]


def test_nearest_embeddings_query_matches_plain_sql(
    spark, medium_dir, empty_dir, tmp_path
):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    embeddings = [
        *(
            (n, [n % 3 - 0.501, n % 2 * 0.25])
            for n in (-50, 0, 1, 2, 3, 3, 4, 6, 7, 9, 50, 50)
        ),
        *zip((100, 150, 200, 250, 11, 12, 13, 14), invalid_vectors * 2),
        (None, [9.0, 9.0]),
    ]
    for folder in (
        medium_dir,
        write_corpus(tmp_path, embeddings=embeddings),
        empty_dir,
    ):
        expected = run_sql(folder, plain_sql.NEAREST_EMBEDDINGS)
        assert bool(expected) == (folder != empty_dir)
        assert_same_rows(queries.nearest_embeddings(spark, folder), expected)
