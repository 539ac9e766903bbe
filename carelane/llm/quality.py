"""Quality classifier: an additive model over text structure and repetition features.

The features use no word lists, so one model works for any language with space-separated words.
Each learned lookup table covers one or two named features and can be inspected or plotted.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.llm.additive_model import AdditiveModel, fit_additive_model
from carelane.llm.batches import as_lists, as_matrix, batch_udf, get_bytes_and_offsets
from carelane.llm.columns import ColumnOrName, sanitize_text
from carelane.llm.sampling import hash_sample

MIN_SCORE = 0.3
MAX_EXAMPLES = 20_000

_CHUNK_BYTES = 1 << 18

# Each class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "beyond_ascii": bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_~",
    "markup": b"|<>[]{}\\/",
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)]
)
_IS_WORDLIKE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_IS_USUAL_ENDING = _IS_WORDLIKE | np.isin(range(256), list(b".,"))

FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "bare_symbols",
    "odd_endings",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "distinct_triples",
    "line_length",
    "distinct_lines",
    "finished_lines",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: ColumnOrName = "text",
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> AdditiveModel:
    """Train on documents labeled 1 (good) or 0 (bad), joined to ``labels`` by id.

    At most ``max_examples`` documents are sampled by hash. Features are extracted on the executors,
    so the text is never collected. Null ids and other label values are ignored. Examples are
    deduplicated; a document with both labels counts toward both classes. With no training examples,
    every text scores 0.5.
    """
    labels_df = labels.select(doc_id, F.col(label).cast("double")).toDF("id", "label")
    sampled_df = hash_sample(
        labels_df.filter("id is not null and label in (0, 1)"), max_examples
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return as_lists(extract_text_features(texts))

    examples = (
        docs.select(doc_id, sanitize_text(text).cast("binary"))
        .toDF("id", "text")
        .join(F.broadcast(sampled_df), "id")
        .select(
            "id",
            "label",
            batch_udf(extract_features, "array<double>")("text").alias("measures"),
        )
        .distinct()
        .orderBy(F.xxhash64("id", "measures"), "label")
        .limit(max_examples)
        .toArrow()
    )
    features = as_matrix(examples["measures"], len(FEATURES))
    return fit_additive_model(features, examples["label"].to_numpy())


def quality_score(text: ColumnOrName, model: AdditiveModel) -> Column:
    """Return the probability that a document is good quality, based only on its full text.

    Null is treated as empty. As a column expression, this needs no shuffle and no other columns.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return batch_udf(score_batch, "double")(sanitize_text(text).cast("binary"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per UTF-8 encoded text. Blank texts get all zeros."""
    features = np.zeros((len(texts), len(FEATURES)))
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.cast(pa.large_string()))
    )
    for row, text, words in zip(features, texts.to_pylist(), word_lists):
        if text and not text.isspace():
            byte_fractions = _byte_counts(text) @ _BYTE_CLASS_MATRIX / len(text)
            row[:] = (
                *byte_fractions,
                *_word_features(words.values),
                *_line_features(text, len(words)),
            )
    return features


def _byte_counts(text: bytes) -> np.ndarray:
    """Count occurrences of each byte value, in chunks because numpy upcasts bytes to 64 bits."""
    data = np.frombuffer(text, np.uint8)
    chunks = (
        data[start : start + _CHUNK_BYTES]
        for start in range(0, len(data), _CHUNK_BYTES)
    )
    return sum(np.bincount(chunk, minlength=256) for chunk in chunks)


def _word_features(words: pa.Array) -> tuple[float, ...]:
    num_words = len(words)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    counts = np.bincount(word_ids)
    vocab_bytes, offsets = get_bytes_and_offsets(encoded.dictionary)
    lengths = np.diff(offsets)
    trigrams = np.sort(
        (word_ids[:-2] * len(counts) + word_ids[1:-1]) * len(counts) + word_ids[2:]
    )
    return (
        num_words,
        counts @ lengths / num_words,
        counts @ (lengths <= 3) / num_words,
        counts
        @ ~np.logical_or.reduceat(_IS_WORDLIKE[vocab_bytes], offsets[:-1])
        / num_words,
        counts @ ~_IS_USUAL_ENDING[vocab_bytes[offsets[1:] - 1]] / num_words,
        len(counts) / num_words,
        counts.max() / num_words,
        np.count_nonzero(word_ids[1:] == word_ids[:-1]) / num_words,
        1 - np.count_nonzero(trigrams[1:] == trigrams[:-1]) / num_words,
    )


def _line_features(text: bytes, words: int) -> tuple[float, ...]:
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    num_punctuated = sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines)
    return words / len(lines), len(set(lines)) / len(lines), num_punctuated / len(lines)
