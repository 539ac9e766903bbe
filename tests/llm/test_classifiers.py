"""Tests for the quality and language classifiers: held-out accuracy, numerics and edge cases."""

import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from carelane.llm import language, quality, queries
from carelane.llm.additive_model import fit_additive_model
from tests.helpers import assert_same_rows, collect_dicts, read_table
from tests.llm.corpora import make_documents, table, with_extra_columns, write_corpus


def checksum(doc_id):
    return zlib.crc32(str(doc_id).encode())


def test_quality_accuracy_on_held_out_labels(spark, medium_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(medium_dir, "labels")}
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert all(row.held_out == (checksum(row.doc_id) % 5 == 0) for row in rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert mean(row.predicted == label for row in held_out_rows) >= 0.95


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_table(medium_dir, "documents")
    }
    rows = queries.document_languages(spark, medium_dir).collect()
    assert all(row.held_out == (checksum(row.doc_id) % 4 == 2) for row in rows)
    assert (
        mean(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.document_languages])
def test_predictions_ignore_held_out_labels_sources_and_row_order(
    spark, small_dir, tmp_path, query
):
    docs = [
        (
            doc["doc_id"],
            doc["text"],
            "xx" if checksum(doc["doc_id"]) % 4 == 2 else doc["lang"],
        )
        for doc in read_table(small_dir, "documents")
    ]
    labels = [
        (row["doc_id"], row["quality"] ^ (checksum(row["doc_id"]) % 5 == 0))
        for row in read_table(small_dir, "labels")
    ]
    altered_dir = write_corpus(tmp_path, documents=docs[::-1], labels=labels[::-1])
    assert_same_rows(query(spark, altered_dir), collect_dicts(query(spark, small_dir)))


@pytest.mark.parametrize("query", [queries.quality_scores, queries.document_languages])
def test_scores_every_edge_case_row(spark, odd_dir, empty_dir, query):
    rows = query(spark, odd_dir).collect()
    ids = [doc["doc_id"] for doc in read_table(odd_dir, "documents")]
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)
    assert len({row.score for row in rows if row.doc_id in (1, 2, 3)}) == 1
    assert query(spark, empty_dir).collect() == []


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    assert accuracy(fit_additive_model(features[:3000], labels[:3000], pairs=0)) < 0.6
    model = fit_additive_model(features[:3000], labels[:3000], pairs=1)
    assert model.terms[-1].features == (1, 3) and accuracy(model) > 0.95


def test_additive_model_fits_nonlinear_effect():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, size=(20_000, 1))
    true_probs = 1 / (1 + np.exp(features[:, 0] ** 2 - 1.5))
    model = fit_additive_model(
        features, (rng.random(len(features)) < true_probs).astype(float), rounds=200
    )
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.02


def test_text_features_match_hand_computed_values():
    (row,) = quality.extract_text_features(pa.array([b"go go go go\n\nSTOP #1."]))
    assert dict(zip(quality.FEATURES, row)) == pytest.approx(
        dict.fromkeys(quality.FEATURES, 0)
        | dict(lower_case=8 / 21, upper_case=4 / 21, digits=1 / 21, full_stops=1 / 21)
        | dict(
            symbols=1 / 21,
            words=6,
            word_length=2.5,
            short_words=5 / 6,
            distinct_words=0.5,
        )
        | dict(commonest_word=4 / 6, stuttered_words=0.5, distinct_triples=5 / 6)
        | dict(line_length=3, distinct_lines=1, finished_lines=0.5)
    )
    (row,) = quality.extract_text_features(
        pa.array(["café | now!! 7, -- été.".encode()])
    )
    features = dict(zip(quality.FEATURES, row))
    assert (features["bare_symbols"], features["odd_endings"]) == (2 / 6, 3 / 6)


def test_quality_training_caps_examples_and_ignores_extra_columns(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_additive_model", lambda features, labels: features.shape
    )
    docs = make_documents(spark, [(n % 50, f"text {n}" * n) for n in range(200)])
    labels = spark.createDataFrame(table("labels", [(n, n % 2) for n in range(50)]))
    docs = with_extra_columns(docs, "id label quality measures")
    labels = with_extra_columns(labels, "text id")
    assert quality.fit_quality_model(docs, labels, max_examples=20) == (
        20,
        len(quality.FEATURES),
    )


def test_quality_score_defaults_to_half_without_labels(spark):
    docs = make_documents(spark, [(1, "text"), (2, None)])
    model = quality.fit_quality_model(docs, spark.createDataFrame(table("labels", [])))
    assert docs.select(quality.quality_score("text", model)).collect() == [
        (0.5,),
        (0.5,),
    ]


def test_kernel_matches_ngram_cosine_similarity():
    texts = ["the cat", "The Cat sat", "der Kater saß", "x", "猫が座る"]

    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[n : n + size] for size in range(1, 5) for n in range(len(padded))
        }

    ngram_sets = [*map(extract_ngrams, texts)]
    spectra = [*map(language.spectrum, texts)]
    expected = np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:3]]
            for a in ngram_sets
        ]
    )
    kernel = language.PresenceKernel(spectra[:3])
    assert kernel.rows(spectra) == pytest.approx(expected)

    coefficients = np.array([[1.0, -2.0], [0.5, 0.0], [-1.0, 3.0]])
    model = language.LanguageModel(
        ["a", "b"], kernel.grams, kernel.multiplied_out(coefficients)
    )
    exp_logits = np.exp(expected @ coefficients)
    assert model.probabilities(spectra) == pytest.approx(
        exp_logits / exp_logits.sum(1)[:, None], abs=1e-6
    )


@pytest.mark.parametrize("piece_chars", [1, 2, 5])
def test_spectrum_is_independent_of_chunk_size(monkeypatch, piece_chars):
    texts = ["", "x", "Der Kater saß 😀 auf der Matte"]
    expected = [language.spectrum(text).tolist() for text in texts]
    monkeypatch.setattr(language, "_PIECE_CHARS", piece_chars)
    assert [language.spectrum(text).tolist() for text in texts] == expected


def test_language_confidence_is_low_for_no_letters_or_unknown_script(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language.fit_language_model(
        with_extra_columns(docs, "language hash turn texts kernel")
    )
    test_docs = make_documents(
        spark, list(enumerate([None, "", "12 + 3 = 15 😀", "これは日本語の文です"]))
    )
    *no_letters, (unknown_script,) = test_docs.select(
        language.predict_language("text", model)
    ).collect()
    assert no_letters == [(("und", 0.0),)] * 3
    assert unknown_script.language in model.languages and unknown_script.score < 0.5


def test_learns_rare_language_despite_class_imbalance_and_duplicates(spark):
    rows = [(n, f"the thing number {n if n % 2 else 0}", "en") for n in range(3000)]
    docs = make_documents(spark, [*rows, (-1, "żółć gęślą jaźń", "pl")])
    model = language.fit_language_model(docs, max_examples=40, landmarks=8)
    predicted_lang = language.predict_language("text", model)["language"]
    assert docs.filter(predicted_lang != docs.lang).count() == 0
    with pytest.raises(ValueError, match="2 languages"):
        language.fit_language_model(docs, landmarks=1)


def test_predicts_confidently_with_one_example_per_language(spark):
    phrases = {
        "en": "the red house",
        "de": "das rote Haus",
        "fr": "où est-il",
        "pl": "żółty dom",
    }
    docs = make_documents(spark, [(0, text, lang) for lang, text in phrases.items()])
    prediction = language.predict_language("text", language.fit_language_model(docs))
    assert (
        docs.filter(
            (prediction["language"] == docs.lang) & (prediction["score"] > 0.5)
        ).count()
        == 4
    )


def test_language_is_undetermined_without_training_examples(spark):
    docs = make_documents(spark, [(1, "some text", None), (2, "other text", "und")])
    prediction = language.predict_language("text", language.fit_language_model(docs))
    assert docs.select(prediction).collect() == [(("und", 0.0),)] * 2
