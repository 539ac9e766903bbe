"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and pivot distance tables.

Each distinct fingerprint gets a table of its Hamming distances to fixed *pivots*. By the triangle
inequality, the difference between two fingerprints' distances to any pivot is a lower bound on
their distance. Pairs are pruned on this bound, and the rest are verified by exact Hamming distance.

The table also drives candidate generation. The 64 bits are split into ``max_distance + 2`` *parts*,
and each part has pivots with bits set in that part only. The distance to such a pivot, minus the
distance to zero, depends only on that part. Near duplicates match in at least two parts, so they
share a *cell*: a blocking key built from those two parts' pivot distances.

Many variants of one text skew the data into a few cells. An oversized cell is subdivided in the
same way, using new pivots with a different partitioning of the bits. At a distance of two, three
rounds leave only eight bits unconstrained, so the work stays linear in the number of fingerprints.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.llm.batches import batch_udf
from carelane.llm.columns import (
    ColumnOrName,
    stashed_column_names,
    restore_columns,
    row_hash,
    stash_columns,
    sanitize_text,
)
from carelane.operators.components import connected_components
from carelane.operators.hot_keys import KeyColumn, find_hot_keys, salted_left_join
from carelane.operators.ranking import first_per_key
from carelane.operators.reshape import union_by_name
from carelane.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_PIVOTS_PER_PART = 12
_FREE_PIVOTS = 15

# Texts are shingled in 256 kB chunks, each extended to the next word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of each full text, as a signed long.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. A text shorter than
    ``shingle_words`` is a single shingle; a null or blank text has the fingerprint 0.
    """

    def compute_fingerprint(content: bytes) -> bytes:
        bit_votes = np.zeros(64, np.int64)
        for shingles in _iter_shingles(content, shingle_words):
            hashes = map(
                xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)
            )
            bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
                -1, 64
            )
            bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
        return np.packbits(bit_votes > 0).tobytes()

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(compute_fingerprint, texts.to_pylist())), np.int64
            )
        )

    return batch_udf(simhash_batch, "long")(sanitize_text(text).cast("binary"))


def near_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, tile_size: int = 256
) -> DataFrame:
    """Find all pairs ``a < b`` within ``max_distance`` bits in a distinct ``fingerprint`` column.

    A cell with more than ``tile_size`` members is salted into groups of about that size, and each
    pair of groups is compared separately, so task size is independent of cell size. A cell is
    subdivided first if that replicates fewer rows than salting would.
    """
    if not 0 <= max_distance <= 14:
        raise ValueError("max_distance must be from 0 to 14")
    parts = max_distance + 2
    pivots = _generate_pivots(parts, stride=1) + _random_pivots(
        seed=0, masks=[2**64 - 1] * _FREE_PIVOTS
    )
    members = _build_candidate_cells(fingerprints, parts, tile_size).withColumn(
        "distances", _pivot_distances(pivots)
    )
    left = members.selectExpr(
        "fingerprint as a",
        "distances as a_distances",
        "cell",
        "own as low",
        "explode(sequence(own, groups - 1)) as high",
    )
    right = members.selectExpr(
        "fingerprint as b",
        "distances as b_distances",
        "cell",
        "explode(sequence(0, own)) as low",
        "own as high",
    )
    # Check the free (unmasked) pivots first: they are the most selective within a cell.
    pivot_indices = f"sequence({len(pivots) - 1}, 0)"
    pivot_filter = f"forall({pivot_indices}, n -> abs(a_distances[n] - b_distances[n]) <= {max_distance})"
    return (
        left.join(right.hint("merge"), ["cell", "low", "high"])
        .filter("low < high or a < b")
        .filter(f"{pivot_filter} and bit_count(a ^ b) <= {max_distance}")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum id in the document's connected component, and is null only if
    all its ids are null. Identical fingerprints, such as the 0 of all null and blank texts, are
    deduplicated before the search, so exact duplicates generate no pairs. Duplicate input rows are
    preserved. Texts are read once and never shuffled.
    """
    hashed_docs = docs.select(doc_id, simhash(text, shingle_words)).toDF(
        "doc_id", "fingerprint"
    )
    hashed_docs = materialize(
        hashed_docs.withColumn("row", F.monotonically_increasing_id()), "simhashes"
    )
    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least_id")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    components = connected_components(near_pairs(fingerprints, max_distance))
    members = components.toDF("fingerprint", "component").join(
        fingerprints, "fingerprint"
    )
    members = materialize(members, "components")
    component_ids = members.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labeled_members = salted_left_join(
        members.drop("least_id"), component_ids, "component", "fingerprint"
    )
    labels = fingerprints.join(labeled_members, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(component_id, least_id) as component_id"
    )
    labeled_docs = salted_left_join(hashed_docs, labels, "fingerprint", "row")
    return labeled_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, with all its columns.

    Null ids sort last. Ties on id are broken by the text hash, then by the row hash.
    """
    identity = F.struct(F.isnull(doc_id), F.col(doc_id).alias("id"), F.xxhash64(text))
    keyed_docs = stash_columns(docs, identity=identity, text=text)
    groups = near_duplicate_groups(
        keyed_docs,
        doc_id="identity",
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    canonical_ids = (
        groups.filter("doc_id = component_id")
        .selectExpr("doc_id as identity")
        .distinct()
    )
    # With identical join key types on both sides, the join reuses the preceding shuffle.
    keyed_docs = keyed_docs.withColumn(
        "identity", F.col("identity").cast(canonical_ids.schema[0].dataType)
    )
    deduplicated = first_per_key(
        keyed_docs, ["identity"], [row_hash(*stashed_column_names(docs))]
    )
    return restore_columns(deduplicated.join(canonical_ids, "identity", "semi"), docs)


def _iter_shingles(
    content: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield a text's shingles chunk by chunk, carrying trailing words over to the next chunk."""
    words, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(content):
        words += chunk[0].lower().split()
        if len(words) >= shingle_words:
            yield zip(*(words[start:] for start in range(shingle_words)))
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if words and is_short:
        yield [words]


def _build_candidate_cells(
    fingerprints: DataFrame, parts: int, tile_size: int
) -> DataFrame:
    """Assign fingerprints to salted cells so that every near-duplicate pair shares at least one."""
    is_oversized = F.col("groups") > math.comb(parts, 2)
    oversized = fingerprints.selectExpr("fingerprint", "0L as cell")
    finalized = []
    stride = 1
    while True:
        members = _assign_groups(_subdivide_cells(oversized, parts, stride), tile_size)
        oversized = members.filter(is_oversized)
        stride = stride * parts
        if stride * parts > 64 or oversized.isEmpty():
            return union_by_name([*finalized, members])
        finalized.append(members.filter(~is_oversized))


def _subdivide_cells(members: DataFrame, parts: int, stride: int) -> DataFrame:
    """Explode each member into one child ``cell`` per pair of parts, keyed by pivot distances."""
    part_distances = (
        f"slice(distances, 2 + part * {_PIVOTS_PER_PART}, {_PIVOTS_PER_PART})"
    )
    part_hash = f"xxhash64(part, transform({part_distances}, distance -> distance - distances[0]))"
    cell_keys = (
        f"xxhash64(cell, places[{i}], places[{j}])"
        for i, j in combinations(range(parts), 2)
    )
    return (
        members.withColumn(
            "distances", _pivot_distances(_generate_pivots(parts, stride))
        )
        .withColumn(
            "places",
            F.expr(f"transform(sequence(0, {parts - 1}), part -> {part_hash})"),
        )
        .selectExpr("fingerprint", f"explode(array({', '.join(cell_keys)})) as cell")
    )


def _assign_groups(members: DataFrame, tile_size: int) -> DataFrame:
    """Add each cell's salt count (``groups``) and each row's salt (``own``); drop singleton cells."""
    hot_cells = find_hot_keys(KeyColumn(members, "cell", pair_limit=tile_size))
    salted = (
        hot_cells.tagged(members, "cell")
        .selectExpr("fingerprint", "cell", "coalesce(_salts, 1) as groups")
        .withColumn("own", F.expr("int(pmod(xxhash64(fingerprint), groups))"))
        .withColumn("members", F.count("*").over(Window.partitionBy("cell", "own")))
    )
    return materialize(
        salted.filter("members > 1 or groups > 1").drop("members"), "cells"
    )


def _pivot_distances(pivots: Sequence[int]) -> Column:
    """Compute the Hamming distance from ``fingerprint`` to each pivot."""
    literals = ", ".join(f"{pivot}L" for pivot in pivots)
    return F.expr(
        f"transform(array({literals}), pivot -> tinyint(bit_count(fingerprint ^ pivot)))"
    )


def _generate_pivots(parts: int, stride: int) -> list[int]:
    """Return zero, then each part's pivots; bits go to parts round-robin, ``stride`` at a time."""
    masks = [0] * parts
    for bit in range(64):
        masks[bit // stride % parts] |= 1 << bit
    return [
        0,
        *_random_pivots(
            stride, [mask for mask in masks for _ in range(_PIVOTS_PER_PART)]
        ),
    ]


def _random_pivots(seed: int, masks: Sequence[int]) -> list[int]:
    """Return a random subset of each mask's bits, as a signed long."""
    rng = random.Random(seed)
    unsigned = np.array([mask & rng.getrandbits(64) for mask in masks], np.uint64)
    return unsigned.view(np.int64).tolist()
