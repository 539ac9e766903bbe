"""Test that I-Match signatures match exactly when texts have the same terms in the IDF range."""

import math
import re
from collections import Counter
from statistics import mean

import pytest
import regex
import xxhash

from carelane.llm import fingerprints as imatch
from tests.helpers import read_table, values
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)


def extract_terms(text):
    return frozenset(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


@pytest.mark.parametrize("broadcast_limit", [1_000_000, 0])
def test_signatures_match_brute_force(spark, small_dir, monkeypatch, broadcast_limit):
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", broadcast_limit)
    texts = [doc["text"] for doc in read_table(small_dir, "documents")]
    reordered = [
        " ".join([*reversed(texts[n].split()), "The", f"rare{n}"]) for n in range(9)
    ]
    texts += reordered + [row[1] for row in EDGE_CASE_DOCUMENTS]
    doc_freqs = Counter(term for text in texts for term in extract_terms(text))
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if 2 <= math.log(len(texts) / count) <= 5
    }

    docs = make_documents(spark, list(enumerate(texts)))
    lexicon = imatch.fit_lexicon(docs, min_idf=2, max_idf=5)
    expected_hashes = {
        xxhash.xxh64_intdigest(term.encode(), 42) for term in lexicon_terms
    }
    assert {term % 2**64 for term in values(lexicon, "term")} == expected_hashes

    def get_signature_terms(text):
        return (
            extract_terms(text) & lexicon_terms
            if len(extract_terms(text) & lexicon_terms) >= 5
            else extract_terms(text)
        )

    fingerprints = dict(imatch.fingerprints(docs, lexicon).collect())
    pairs = {
        (get_signature_terms(text), tuple(fingerprints[n]))
        for n, text in enumerate(texts)
    }
    assert (
        len(pairs)
        == len({terms for terms, _ in pairs})
        == len({fingerprint[0] for _, fingerprint in pairs})
    )
    assert len(pairs) < len(set(texts)) - 5


def test_jaccard_estimate_approximates_true_similarity(spark):
    def make_text(pair, shift):
        return " ".join(f"t{pair}x{n}" for n in range(shift, shift + 120))

    jaccard_by_shift = {0: 1, 6: 114 / 126, 40: 80 / 160, 120: 0}
    rows = [
        (pair, shift, make_text(pair, shift))
        for pair in range(60)
        for shift in jaccard_by_shift
    ]
    docs = spark.createDataFrame(rows, "pair int, shift int, text string")
    fingerprints_df = imatch.fingerprints(
        docs, imatch.fit_lexicon(docs), keep=["pair", "shift"]
    )
    originals_df = fingerprints_df.where("shift = 0").selectExpr(
        "pair", "fingerprint as original"
    )
    similarity = imatch.estimate_jaccard("fingerprint", "original")
    results = (
        fingerprints_df.join(originals_df, "pair").select("shift", similarity).collect()
    )
    for shift, jaccard in jaccard_by_shift.items():
        estimates = [estimate for row_shift, estimate in results if row_shift == shift]
        assert mean(estimates) == pytest.approx(
            jaccard, abs=0.07 if 0 < jaccard < 1 else 0
        )


@pytest.mark.parametrize("terms", [30_000, 300_000])
def test_jaccard_estimate_tracks_overlap_for_very_long_texts(spark, terms):
    shifts = [0, terms // 20, terms // 3, terms]
    texts = [" ".join(f"t{n}" for n in range(shift, shift + terms)) for shift in shifts]
    docs = make_documents(spark, list(zip(shifts, texts))).repartition(8, "doc_id")
    lexicon = spark.range(2 * terms).selectExpr("xxhash64('t' || id) as term")
    fingerprints = dict(imatch.fingerprints(docs, lexicon).collect())
    rows = [(shift, fingerprints[0], fingerprints[shift]) for shift in shifts]
    pairs_df = spark.createDataFrame(
        rows, "shift int, one array<bigint>, other array<bigint>"
    )
    for shift, estimate in pairs_df.select(
        "shift", imatch.estimate_jaccard("one", "other")
    ).collect():
        jaccard_distance = 2 * shift / (terms + shift)
        assert jaccard_distance / 2 <= 1 - estimate <= jaccard_distance * 2
        assert (estimate > 0) == (shift < terms)


def test_lexicon_retains_terms_of_heavily_duplicated_text(spark):
    other_texts = [f"the other{n} {'shared' if n < 8 else ''}" for n in range(60)]
    docs = make_documents(
        spark, list(enumerate(["the copied shared"] * 30 + other_texts))
    )
    lexicon = {term % 2**64 for term in values(imatch.fit_lexicon(docs), "term")}
    words = ["the", "copied", "shared"]
    lexicon_words = [
        word for word in words if xxhash.xxh64_intdigest(word.encode(), 42) in lexicon
    ]
    assert lexicon_words == ["copied", "shared"]


@pytest.mark.parametrize("copies", [21, 50, 120])
def test_near_duplicates_in_large_cluster_have_high_similarity(spark, copies):
    text = generate_text(0, 120)
    near_duplicates = [f"{text} added", f"{text} two more", text.split(" ", 1)[1]]
    cluster = [text] * (copies - len(near_duplicates)) + near_duplicates
    other_texts = [generate_text(n, 120) for n in range(copies, 150)]
    docs = make_documents(spark, list(enumerate(cluster + other_texts)))
    fingerprints_df = imatch.fingerprints(docs, imatch.fit_lexicon(docs))
    original_df = fingerprints_df.where("doc_id = 0").selectExpr(
        "fingerprint as original"
    )
    similarity = imatch.estimate_jaccard("fingerprint", "original")
    similarity_by_id = dict(
        fingerprints_df.crossJoin(original_df).select("doc_id", similarity).collect()
    )
    assert min(similarity_by_id[n] for n in range(copies)) > 0.9
    assert max(similarity_by_id[n] for n in range(copies, 150)) < 0.5


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    names = "term terms place listed copies all_terms Fingerprint"
    docs = with_extra_columns(make_documents(spark, EDGE_CASE_DOCUMENTS), names)
    fingerprints_df = imatch.fingerprints(
        docs, imatch.fit_lexicon(docs), keep=["doc_id", *names.split()]
    )
    assert fingerprints_df.columns == ["doc_id", *names.split()[:-1], "fingerprint"]
    rows = fingerprints_df.withColumn(
        "shown", imatch.format_fingerprint("fingerprint")
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert {(row.term, row.copies) for row in rows} == {("term", "copies")}
    (blank_fingerprint,) = {row.shown for row in rows if row.doc_id in (1, 2, 3)}
    assert re.fullmatch("[0-9a-f]{16}:{50}", blank_fingerprint)


def test_empty_input_returns_no_fingerprints(spark):
    docs = make_documents(spark, [])
    assert imatch.fingerprints(docs, imatch.fit_lexicon(docs)).collect() == []


def test_plan_has_no_python_udfs_or_extra_shuffle(spark):
    docs = make_documents(spark, [(1, generate_text(1, 9))]).repartition(2, "doc_id")
    plan = get_physical_plan(imatch.fingerprints(docs, imatch.fit_lexicon(docs)))
    assert not re.search("Python|Pandas|Arrow", plan)
    assert plan.count("Exchange hashpartitioning") == 1
