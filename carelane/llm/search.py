"""Exact top-k maximum inner product search over integer vectors.

The top level of the candidate tree is distributed across the cluster. Each candidate is assigned
to the *region* of its nearest centre, and large regions are hash-partitioned into *blocks*. A query
first probes one promising block. Its k-th score there is a lower bound (``floor``) used to prune
regions whose covering radii rule out reaching that score. Within each block, queries are matched
to candidates with a dual cover tree search.

Duplicate vectors tie on every score, so radius bounds cannot prune them. Since ties are broken by
smaller id, only the first k + 1 duplicates can ever match, and the rest are not indexed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.llm import cover_tree
from carelane.llm.batches import as_matrix, batch_udf
from carelane.llm.columns import ColumnOrName
from carelane.llm.sampling import hash_sample
from carelane.operators.hot_keys import KeyColumn, find_hot_keys
from carelane.operators.ranking import top_n_per_key
from carelane.operators.reshape import union_by_name
from carelane.session import materialize

# Default number of vector components per block (32 MB).
BLOCK_COMPONENTS = 1 << 22

# Centres are chosen from a bounded sample, which affects performance but never the result.
MAX_REGIONS = 2048
SAMPLE_PER_REGION = 8

_MIN_BLOCK_ROWS = 2048
_ROUTING_BATCH_SIZE = 1024


def quantise(vector: ColumnOrName, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``. Null and non-finite components become null."""

    def quantise_component(value: Column) -> Column:
        double_value = value.cast("double")
        return F.when(F.abs(double_value) < math.inf, F.floor(double_value * scale))

    return F.transform(vector, quantise_component)


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    *,
    vec_id: str = "vec_id",
    vector: ColumnOrName = "vector",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id, rank, vec_id, score``.

    Ranks start at 1, and ties are broken by smaller id. A query never matches a candidate with the
    same id. Rows with a null id, vector or component are dropped. Rows are deduplicated, and
    different queries with the same id share one ranking. Shorter vectors are zero-padded.
    Scores are exact but are clamped to the range of a long. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index = RegionIndex(
        _select_valid_vectors(candidates_df, vec_id, vector), k + 1, block_components
    )
    routed_df = materialize(
        index.with_home_block(_select_valid_vectors(queries_df, vec_id, vector), k),
        "queries",
    )
    min_score = F.lit(cover_tree.LOWEST)
    initial_matches_df = materialize(
        index.search(routed_df.withColumn("floor", min_score), k), "matches"
    )
    bounds_df = initial_matches_df.filter(F.col("rank") == k).selectExpr(
        "query_id as id", "score as floor"
    )
    bounded_df = routed_df.join(bounds_df, "id", "left").withColumn(
        "floor", F.coalesce("floor", min_score)
    )
    return _rank_matches(
        initial_matches_df.union(index.search(index.within_reach(bounded_df), k)), k
    )


class RegionIndex:
    """Index of ``id, vector`` rows by region and block, keeping each vector's first ``copies``."""

    def __init__(self, candidates_df: DataFrame, copies: int, block_components: int):
        spark = candidates_df.sparkSession
        num_rows, dim = candidates_df.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        rows_per_core = max(
            num_rows // spark.sparkContext.defaultParallelism, _MIN_BLOCK_ROWS
        )
        self._block_rows = max(1, min(block_components // dim, rows_per_core))
        num_regions = min(MAX_REGIONS, num_rows // self._block_rows + 1)
        sample = hash_sample(
            candidates_df.select("vector"), SAMPLE_PER_REGION * num_regions
        ).toArrow()
        points = (
            _to_float_matrix(sample["vector"], dim) if num_rows else np.zeros((1, dim))
        )
        centres = self._centres = points[
            cover_tree.farthest_first(points, 0, num_regions)[0]
        ]

        def find_nearest_centres(vectors: pa.Array) -> pa.Array:
            points = _to_float_matrix(vectors, dim)
            regions = (2 * points @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)
            distances = np.linalg.norm(points - centres[regions], axis=1)
            return pa.StructArray.from_arrays([regions, distances], ["region", "gap"])

        assignment = batch_udf(find_nearest_centres, "region int, gap double")("vector")
        eligible_df = top_n_per_key(
            candidates_df.distinct(), ["vector"], ["id"], copies, "copy"
        )
        assigned_df = eligible_df.withColumn("place", assignment).select(
            "id", "vector", "place.*"
        )
        assigned_df = materialize(assigned_df, "regions")
        self._radii = np.zeros(len(centres))
        self._sizes = np.zeros(len(centres), np.int64)
        region_stats_df = assigned_df.groupBy("region").agg(F.max("gap"), F.count("*"))
        for region, radius, size in region_stats_df.collect():
            self._radii[region], self._sizes[region] = radius, size
        block_counts = (
            np.ceil(self._sizes / self._block_rows).clip(min=1).astype(np.int32)
        )
        block_table = pa.table(
            {"region": np.arange(len(centres), dtype=np.int32), "blocks": block_counts}
        )
        self._blocks = F.broadcast(spark.createDataFrame(block_table))
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._tasks = max(2 * int(block_counts.sum()), shuffle_partitions)
        self._candidates = self._in_blocks(assigned_df)

    def with_home_block(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Route each distinct query to one ``block`` of the ``region`` whose centre scores highest.

        Small outlier regions may not yield a k-th score, so they are skipped if larger ones exist.
        """
        eligible_regions = np.flatnonzero(self._sizes >= min(k + 1, self._sizes.max()))
        centres = self._centres[eligible_regions]

        def find_best_regions(vectors: pa.Array) -> pa.Array:
            return pa.array(
                eligible_regions[
                    (_to_float_matrix(vectors, centres.shape[1]) @ centres.T).argmax(
                        axis=1
                    )
                ]
            )

        region = batch_udf(find_best_regions, "int")("vector")
        return self._in_blocks(queries_df.distinct().withColumn("region", region))

    def within_reach(self, queries_df: DataFrame) -> DataFrame:
        """Fan out each query to every other block whose score upper bound reaches its ``floor``."""
        centres, radii = self._centres, self._radii

        def route_batch(vectors: pa.Array, lower_bounds: pa.Array) -> pa.Array:
            points = _to_float_matrix(vectors, centres.shape[1])
            upper_bounds = cover_tree.score_upper_bounds(
                points, np.zeros(len(points)), centres, radii
            )
            should_probe = upper_bounds >= lower_bounds.to_numpy()[:, None]
            end_offsets = should_probe.sum(axis=1).cumsum()
            return pa.ListArray.from_arrays(
                np.append(0, end_offsets), should_probe.nonzero()[1]
            )

        @F.arrow_udf("array<int>")
        def find_probe_regions(vectors: pa.Array, lower_bounds: pa.Array) -> pa.Array:
            batches = (
                slice(n, n + _ROUTING_BATCH_SIZE)
                for n in range(0, len(lower_bounds), _ROUTING_BATCH_SIZE)
            )
            return pa.concat_arrays(
                [route_batch(vectors[batch], lower_bounds[batch]) for batch in batches]
            )

        return (
            queries_df.withColumn("home", F.struct("region", "block"))
            .withColumn(
                "region", F.explode_outer(find_probe_regions("vector", "floor"))
            )
            .join(self._blocks, "region")
            .withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
            .filter("struct(region, block) != home")
            .drop("home", "blocks")
        )

    def search(self, probes_df: DataFrame, k: int) -> DataFrame:
        """Return each query's top matches scoring at least ``floor`` in the blocks it probes.

        To handle skew, hot blocks are replicated and their queries are salted across the replicas.
        """
        block_key = F.struct("region", "block")
        hot_keys = find_hot_keys(
            KeyColumn(probes_df, block_key, pair_limit=self._block_rows)
        )
        salted_dfs = hot_keys.salted(
            probes_df, block_key, "id", "vector"
        ), hot_keys.copied(self._candidates, block_key)
        tile_keys = ("region", "block", "_salt")
        tiles = (
            union_by_name(salted_dfs)
            .repartition(self._tasks, *tile_keys)
            .groupBy(*tile_keys)
        )
        schema = "query_id long, vec_id long, score long"
        return _rank_matches(
            tiles.applyInArrow(lambda tile: _search_tile(tile, k), schema), k
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        block_expr = "pmod(hash(vector, id), blocks) as block"
        return df.join(self._blocks, "region", "left").selectExpr(
            "id", "vector", "region", block_expr
        )


def _select_valid_vectors(
    df: DataFrame, vec_id: str, vector: ColumnOrName
) -> DataFrame:
    return (
        df.select(vec_id, vector)
        .toDF("id", "vector")
        .selectExpr("bigint(id) as id", "cast(vector as array<bigint>) as vector")
        .filter("id is not null and forall(vector, component -> component is not null)")
    )


def _rank_matches(matches_df: DataFrame, k: int) -> DataFrame:
    ranked_df = top_n_per_key(
        matches_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Search one tile. Rows with a non-null ``floor`` are queries; the rest are candidates."""
    queries = tile.filter(tile["floor"].is_valid())
    candidates = tile.filter(tile["floor"].is_null()).sort_by("id")
    column_names = ["query_id", "vec_id", "score"]
    if not queries.num_rows or not candidates.num_rows:
        return pa.table([np.empty(0, np.int64)] * 3, column_names)
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    dim = _max_vector_length(tile["vector"])
    lower_bounds = queries["floor"].to_numpy()
    query_matrix = as_matrix(queries["vector"], dim)
    candidate_matrix = as_matrix(candidates["vector"], dim)
    search = cover_tree.DualTreeSearch(
        query_matrix, query_ids, candidate_matrix, candidate_ids, k, lower_bounds
    )
    hits = np.nonzero(search.best >= 0)
    matches = [
        query_ids[hits[0]],
        candidate_ids[search.best[hits]],
        search.scores[hits],
    ]
    return pa.table(matches, column_names)


def _to_float_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a float matrix with ``dim`` columns.

    Components beyond the candidates' dimension do not affect scores and are truncated.
    """
    return as_matrix(vectors, max(dim, _max_vector_length(vectors)))[:, :dim].astype(
        np.float64
    )


def _max_vector_length(vectors: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py() or 0
