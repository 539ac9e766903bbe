"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import math
import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from carelane.llm import queries, simhash
from carelane.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_pairs
from tests.helpers import assert_same_rows, make_dataframe, read_table, values
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    get_physical_plan,
    generate_text,
    with_extra_columns,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_groups(docs):
    fingerprints = [fingerprint(text) for _, text in docs]
    groups = {value: {value} for value in fingerprints}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    docs_with_id = [
        (value, doc_id)
        for value, (doc_id, _) in zip(fingerprints, docs)
        if doc_id is not None
    ]
    return [
        dict(
            doc_id=doc_id,
            fingerprint=f"{value:016x}",
            component_id=min(
                (n for other, n in docs_with_id if other in groups[value]), default=None
            ),
        )
        for value, (doc_id, _) in zip(fingerprints, docs)
    ]


def test_near_duplicates_query_matches_brute_force(spark, any_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_table(any_dir, "documents")]
    assert_same_rows(
        queries.near_duplicates(spark, any_dir), compute_reference_groups(docs)
    )


def test_shingles_span_chunk_boundaries_in_long_texts(spark):
    gap, word = " " * 300_000, "X" * 300_000
    texts = [
        gap,
        f"{gap}a{gap}b",
        f"a b c{gap}{gap}d",
        f"{word} {word}",
        f"a {word} b {word} c d",
    ]
    result = make_documents(spark, list(enumerate(texts))).select(
        "doc_id", simhash.simhash("text")
    )
    assert [value % 2**64 for _, value in sorted(result.collect())] == [
        *map(fingerprint, texts)
    ]


@pytest.mark.parametrize(
    "max_distance, tile_size", [(0, 256), (2, 256), (2, 8), (3, 16)]
)
def test_finds_all_near_pairs_in_oversized_buckets(spark, max_distance, tile_size):
    rng, fingerprints = random.Random(max_distance), [0, -1, -(2**63)]
    while len(fingerprints) < 900:
        flipped = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(63), 2)
        )
        fingerprints += [flipped, rng.getrandbits(64) - 2**63, 1 << rng.randrange(63)]
    fingerprints = sorted(set(fingerprints))
    distances = {
        (a, b): ((a ^ b) % 2**64).bit_count() for a, b in combinations(fingerprints, 2)
    }
    expected = [
        pair for pair, distance in distances.items() if distance <= max_distance
    ]
    df = make_dataframe(spark, "fingerprint:long", [(value,) for value in fingerprints])
    pairs = near_pairs(df, max_distance, tile_size)
    assert sorted(map(tuple, pairs.collect())) == expected
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(pairs))


def test_similar_fingerprints_avoid_all_pairs_comparison(spark):
    rng = random.Random(0)
    flip_mask = 0x3333_3333_3333_3333
    variants = [
        rng.getrandbits(64) & rng.getrandbits(64) & flip_mask for _ in range(4000)
    ]
    fingerprints = np.unique(variants)
    df = make_dataframe(
        spark, "fingerprint:long", [(value,) for value in fingerprints.tolist()]
    )
    sizes = (
        simhash._build_candidate_cells(df, parts=4, tile_size=8)
        .groupBy("cell")
        .count()
        .collect()
    )
    assert (
        sum(math.comb(size, 2) for _, size in sizes)
        < math.comb(len(fingerprints), 2) / 20
    )

    a, b = np.nonzero(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2, 1)
    )
    expected = list(zip(fingerprints[a].tolist(), fingerprints[b].tolist()))
    assert (
        expected
        and sorted(map(tuple, near_pairs(df, tile_size=8).collect())) == expected
    )


@pytest.mark.usefixtures("low_hot_limit")
def test_groups_transitive_near_duplicates_and_many_exact_duplicates(spark):
    words = generate_text(1, 3300).split()
    docs = [
        (500 - offset, " ".join(words[offset : offset + 3000]))
        for offset in range(0, 300, 2)
    ]
    docs += [(1000 + i, "the very same text") for i in range(200)]
    expected = compute_reference_groups(docs)
    groups, fingerprints = (
        {row[name] for row in expected} for name in ("component_id", "fingerprint")
    )
    assert len(groups) < len(fingerprints) / 3
    result = near_duplicate_groups(make_documents(spark, docs))
    assert dict(values(result, "doc_id", "component_id")) == {
        row["doc_id"]: row["component_id"] for row in expected
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    extra_columns = "identity fingerprint component_id _position"
    docs = with_extra_columns(make_documents(spark, EDGE_CASE_DOCUMENTS), extra_columns)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    rows = deduplicated.collect()
    assert sorted(((row.doc_id, row.source) for row in rows), key=repr) == [
        (-9, "c"),
        (1, "a"),
        (4, None),
        (5, None),
        (6, "b"),
        (7, "a"),
        (7, "c"),
        (None, None),
    ]
    assert {(row.identity, row.fingerprint) for row in rows} == {
        ("identity", "fingerprint")
    }
