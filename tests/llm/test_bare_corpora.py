"""Test that every query returns the expected result on single-row and all-blank corpora."""

import pytest

from carelane.llm import queries
from carelane.session import map_concurrently
from tests.helpers import values
from tests.llm.corpora import write_corpus

ONE_ROW = {
    "documents": [(-(2**63), "two words", "en", "a")],
    "labels": [(-(2**63), 1)],
    "embeddings": [(0, [1.0])],
    "pages": [(1, "http://example.org/", "<p>")],
}
BLANK_ROWS = {
    "documents": [(1,), (2,)],
    "labels": [(1,), (2,)],
    "embeddings": [(0, []), (1, []), (2,)],
    "pages": [(1,), (2,)],
}

# (query, output column, expected values for ONE_ROW, expected values for BLANK_ROWS)
EXPECTED = [
    (queries.token_round_trip, "n_tokens", [2], [0, 0]),
    (queries.document_token_counts, "n_tokens", [2], [0, 0]),
    (queries.quality_scores, "predicted", [1], [1, 1]),
    (queries.document_languages, "lang_pred", ["en"], ["und", "und"]),
    (queries.near_duplicates, "component_id", [-(2**63)], [1, 1]),
    (queries.document_shards, "shard", [0], [0, 1]),
    (queries.nearest_embeddings, "score", [], [0]),
    (queries.archive_round_trip, "record_type", ["response"], ["response", "revisit"]),
    (queries.source_mix, "taken", [2], [0, 0]),
]


@pytest.mark.parametrize("case", [0, 1], ids=["one row", "only blanks"])
def test_queries_handle_minimal_corpora(spark, tmp_path, case):
    folder = write_corpus(tmp_path, **(ONE_ROW, BLANK_ROWS)[case])
    actual = map_concurrently(
        spark, lambda spec: values(spec[0](spark, folder), spec[1]), EXPECTED
    )
    assert actual == [expected[case] for _, _, *expected in EXPECTED]
