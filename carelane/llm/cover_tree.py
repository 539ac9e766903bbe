"""Dual-tree maximum inner product search between a block of queries and a block of candidates.

Both blocks are indexed by cover trees. The centres and covering radii of two nodes bound every
score between their members (Curtin and Ram, "Dual-tree fast exact max-kernel search", 2014). A
node pair is pruned if that bound is below the lowest current k-th score among its queries.
"""

from __future__ import annotations

from itertools import product

import numpy as np

LOWEST, HIGHEST = -(2**63), 2**63 - 1

_LEAF_SIZE = 64
_MAX_CHILDREN = 32
_CHUNK_SIZE = 1024


class CoverTree:
    """A hierarchy of bounding balls over vectors, rooted at node 0.

    A node's centre is one of its members and is also the centre of its first child. Child centres
    are more than half the parent's radius apart, and each member is assigned to the nearest one.
    In high dimensions, covering a ball at half its radius can require one child per member, so the
    fan-out is capped. Radii are computed from the data rather than assumed, so all bounds hold.
    """

    def __init__(self, vectors: np.ndarray):
        points = vectors.astype(np.float64)
        nodes = [(0, np.arange(len(points)))]
        radii = []
        self.children = []
        for centre, members in nodes:
            radii.append(_distances(points[members], points[centre]).max())
            children = (
                _split_node(points, centre, members, radii[-1])
                if len(members) > _LEAF_SIZE
                else []
            )
            self.children.append(np.arange(len(nodes), len(nodes) + len(children)))
            nodes.extend(children)
        self.members = [members for _, members in nodes]
        self.centres = points[[centre for centre, _ in nodes]]
        self.radii = np.array(radii)
        self.is_leaf = np.array([not len(children) for children in self.children])

    def groups(self, nodes: np.ndarray) -> list[np.ndarray]:
        """Group indices into ``nodes``: all leaves in one scoring batch, each inner node alone."""
        leaves = np.flatnonzero(self.is_leaf[nodes])
        inner = np.flatnonzero(~self.is_leaf[nodes])
        return [group for group in (leaves, *inner[:, None]) if len(group)]

    def below(self, group: np.ndarray) -> np.ndarray:
        """Return the children of a single inner node, or a group of leaves unchanged."""
        return group if self.is_leaf[group[0]] else self.children[group[0]]

    def chunks(self, leaves: np.ndarray) -> list[np.ndarray]:
        """Return the row indices of the leaves' members in chunks of bounded size."""
        rows = np.concatenate([self.members[leaf] for leaf in leaves])
        return np.split(rows, range(_CHUNK_SIZE, len(rows), _CHUNK_SIZE))


class DualTreeSearch:
    """Finds the top ``k`` candidates for each query, given two non-empty integer matrices.

    Ties go to the earlier candidate. Candidates that share the query's id or score below its entry
    in ``min_scores`` are excluded. ``best`` holds the candidates' row indices, padded with -1, and
    ``scores`` holds their scores. ``scored`` counts the pairs that were not pruned.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        candidates: np.ndarray,
        candidate_ids: np.ndarray,
        k: int,
        min_scores: np.ndarray | int = LOWEST,
    ):
        self._queries = queries
        self._query_ids = query_ids
        self._candidates = candidates
        self._candidate_ids = candidate_ids
        self._query_tree = CoverTree(queries)
        self._candidate_tree = CoverTree(candidates)
        self.best = np.full((len(queries), k), -1)
        self.scores = np.full((len(queries), k), np.reshape(min_scores, (-1, 1)))
        self.scored = 0
        self._visit(np.array([0]), np.array([0]))

    def _visit(self, q_nodes: np.ndarray, c_nodes: np.ndarray) -> None:
        """Search sibling query nodes ``q_nodes`` against sibling candidate nodes ``c_nodes``."""
        left = self._query_tree
        right = self._candidate_tree
        bounds = score_upper_bounds(
            left.centres[q_nodes],
            left.radii[q_nodes],
            right.centres[c_nodes],
            right.radii[c_nodes],
        )
        for rows in left.groups(q_nodes):
            thresholds = self._floors(q_nodes[rows])
            priority = bounds[rows].max(axis=0)
            for columns in sorted(
                right.groups(c_nodes), key=lambda group: -priority[group].max()
            ):
                is_open = bounds[np.ix_(rows, columns)] >= thresholds[:, None]
                if not is_open.any():
                    continue
                q_open = q_nodes[rows[is_open.any(1)]]
                c_open = c_nodes[columns[is_open.any(0)]]
                if left.is_leaf[q_open[0]] and right.is_leaf[c_open[0]]:
                    for queries, candidates in product(
                        left.chunks(q_open), right.chunks(c_open)
                    ):
                        self._score(queries, candidates)
                else:
                    self._visit(left.below(q_open), right.below(c_open))
                thresholds = self._floors(q_nodes[rows])

    def _floors(self, q_nodes: np.ndarray) -> np.ndarray:
        """Return each node's pruning threshold: the lowest k-th score among its queries."""
        return np.array(
            [self.scores[self._query_tree.members[node], -1].min() for node in q_nodes]
        )

    def _score(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Score all pairs and merge qualifying candidates into each query's top-k list."""
        scores = _inner_products(self._queries[queries], self._candidates[candidates])
        self.scored += scores.size
        ids_differ = self._query_ids[queries, None] != self._candidate_ids[candidates]
        rows, columns = np.nonzero(ids_differ & (scores >= self.scores[queries, -1:]))
        k = self.best.shape[1]
        q_rows = np.append(np.repeat(np.arange(len(queries)), k), rows)
        matches = np.append(self.best[queries], candidates[columns])
        match_scores = np.append(self.scores[queries], scores[rows, columns])
        order = np.lexsort((matches, matches < 0, ~match_scores, q_rows))
        top_k = order[
            np.searchsorted(q_rows[order], range(len(queries)))[:, None] + np.arange(k)
        ]
        self.best[queries], self.scores[queries] = matches[top_k], match_scores[top_k]


def score_upper_bounds(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on member scores for each pair of balls, with a rounding margin."""
    norms = np.linalg.norm(centres, axis=1), np.linalg.norm(other_centres, axis=1)
    max_dot = np.outer(norms[0] + radii, norms[1] + other_radii)
    return np.maximum(
        centres @ other_centres.T + max_dot * (1 + 1e-9) - np.outer(*norms), LOWEST
    )


def farthest_first(
    points: np.ndarray, start: int, max_centres: int, radius: float = 0.0
) -> tuple[list[int], np.ndarray]:
    """Select up to ``max_centres`` centres, stopping once all points are within ``radius`` of one.

    Returns the centres' row indices and, for each point, its nearest centre's index in that list.
    """
    centres = [start]
    nearest = np.zeros(len(points), int)
    min_distances = _distances(points, points[start])
    while min_distances.max() > radius and len(centres) < max_centres:
        centres.append(min_distances.argmax())
        distances = _distances(points, points[centres[-1]])
        nearest[distances < min_distances] = len(centres) - 1
        min_distances = np.minimum(min_distances, distances)
    return centres, nearest


def _split_node(
    points: np.ndarray, centre: int, members: np.ndarray, radius: float
) -> list[tuple[int, np.ndarray]]:
    """Return each child's centre and members, or no children for a trivial or skewed split."""
    start = np.searchsorted(members, centre)
    centres, nearest = farthest_first(points[members], start, _MAX_CHILDREN, radius / 2)
    is_skewed = len(centres) == _MAX_CHILDREN and np.bincount(
        nearest
    ).max() > 0.9 * len(members)
    if len(centres) == 1 or is_skewed:
        return []
    return [
        (members[row], members[nearest == child]) for child, row in enumerate(centres)
    ]


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = points - centre
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, in float64 if all sums fit in 53 bits, else in Python ints."""
    floats = left.astype(np.float64), right.astype(np.float64)
    if np.abs(floats[0]).sum(axis=1).max() * np.abs(floats[1]).max(initial=0) < 2**53:
        return (floats[0] @ floats[1].T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(LOWEST, HIGHEST)
        .astype(np.int64)
    )
