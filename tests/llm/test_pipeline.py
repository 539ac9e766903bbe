"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from carelane.session import materialize
from tests.helpers import read_table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    with_extra_columns,
    split_words,
)


def test_injected_documents_are_dropped_by_expected_stages(spark, medium_dir, library):
    docs = read_table(medium_dir, "documents")
    labels = {row["doc_id"]: row["quality"] for row in read_table(medium_dir, "labels")}
    good_docs = [
        doc for doc in docs if labels.get(doc["doc_id"]) == 1 and len(doc["text"]) > 200
    ]
    longest_text = max((doc["text"] for doc in good_docs), key=len)
    latin_to_runic = {ord("a") + offset: 0x16A0 + offset for offset in range(26)}
    # Deliberately corrupted or duplicated test documents.
    injected = {
        -1: "buy " * 300,
        -2: next(doc["text"] for doc in good_docs if doc["lang"] == "en")
        .lower()
        .translate(latin_to_runic),
        9001: longest_text,
        9002: longest_text.replace(" ", "  ") + " too",
    }
    rows = [(doc["doc_id"], doc["text"], doc["lang"], doc["source"]) for doc in docs]
    df = make_documents(
        spark, rows + [(n, text, None, "src0") for n, text in injected.items()]
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = df
        df = materialize(stage(spark, df, medium_dir), name)
        assert df.columns == input_df.columns or name == "tokens"
        outputs[name] = df.collect()
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()}

    assert -1 not in ids["quality"] and -2 not in ids["language"]
    assert {doc["doc_id"] for doc in good_docs} | {9001, 9002} <= ids["language"].keys()
    assert sum(labels.get(doc_id) == 0 for doc_id in ids["quality"]) <= 1
    assert not {9001, 9002} & ids["near_duplicates"].keys()
    texts = [row.text for row in outputs["near_duplicates"]]
    assert len(set(texts)) == len(texts) > 0.8 * len(outputs["language"])

    assert ids["mix"].keys() < ids["near_duplicates"].keys() and max(
        ids["mix"].values()
    ) in (2, 3)
    total_words = sum(len(split_words(row.text)) for row in outputs["mix"])
    assert total_words == pytest.approx(
        sum(len(split_words(text)) for text in texts), rel=0.02
    )
    assert ids["tokens"] == ids["mix"]
    assert all(
        row.token_ids == library.encode(row.text).ids for row in outputs["tokens"]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_edge_case_rows_and_column_name_collisions(spark, odd_dir, name, stage):
    docs = with_extra_columns(
        make_documents(spark, EDGE_CASE_DOCUMENTS),
        "score language size content shard quality",
    )
    result = stage(spark, docs, odd_dir)
    assert result.columns[: len(docs.columns)] == docs.columns
    rows = result.collect()
    assert rows and {row[:4] for row in rows} <= set(EDGE_CASE_DOCUMENTS)
    assert {(row.score, row.size, row.shard) for row in rows} == {
        ("score", "size", "shard")
    }
    if name in ("language", "mix"):
        assert all(split_words(row.text) for row in rows)


def test_runs_end_to_end_on_edge_case_and_empty_corpora(spark, odd_dir, empty_dir):
    rows = corpus_pipeline.run(spark, odd_dir).collect()
    assert rows and all(row.n_tokens == len(row.token_ids) > 0 for row in rows)
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
