"""Language identification using a string kernel and kernel ridge regression.

A text's *spectrum* is the set of its character n-grams of lengths one to four. The blended
presence kernel of two texts is the number of n-grams they share, normalised so that a text has
similarity 1 with itself (Ionescu, Popescu and Cahill, EMNLP 2014). A one-vs-rest regression for
each language is solved in the span of a few hundred *landmark* texts (the Nyström
method). The landmark coefficients are then converted to primal weights per n-gram, which give
the same scores with one matrix product per batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.llm.batches import as_lists, as_matrix, batch_udf
from carelane.llm.columns import ColumnOrName, sanitize_text
from carelane.llm.sampling import hash_prefilter
from carelane.operators.ranking import top_n_per_key
from carelane.operators.reshape import repartition_across_cores
from carelane.session import materialize, materialize_with_count

UNDETERMINED = "und"
MAX_EXAMPLES = 8_000
LANDMARKS = 384

_LONGEST_GRAM = 4
_GRAM_BITS = 22
_MULTIPLIER = np.uint32(0x9E3779B1)
_MATRIX_CELLS = 1 << 22
_PIECE_CHARS = 1 << 18
_RIDGE = 0.01
_LETTER = r"\p{L}"
_SAMPLE_SORT_KEYS = [("language", "ascending"), ("turn", "ascending")]


class LanguageModel(NamedTuple):
    """The trained ``languages`` and one row of ``weights`` per landmark n-gram in ``grams``."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def probabilities(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of language probabilities per spectrum."""
        sums = np.concatenate(
            [
                batch @ self.weights
                for batch in _iter_presence_matrices(spectra, self.grams)
            ]
        )
        return _softmax(sums / _norms(spectra)[:, None])


def fit_language_model(
    docs: DataFrame,
    *,
    text: ColumnOrName = "text",
    language: ColumnOrName = "lang",
    max_examples: int = MAX_EXAMPLES,
    landmarks: int = LANDMARKS,
) -> LanguageModel:
    """Train on at most ``max_examples`` full texts, with an equal quota per language.

    Texts are deduplicated and sampled by hash. Rows with a null or ``und`` language, or with no
    letters, are skipped. No text is collected to the driver, only the spectra of the ``landmarks``
    and each example's kernel values against them. The number of languages must not exceed the
    number of landmarks.
    """
    labelled = docs.select(sanitize_text(text), language).toDF("text", "language")
    labelled = labelled.filter(
        (F.col("language") != UNDETERMINED) & F.col("text").rlike(_LETTER)
    )
    sample_df, n_languages = _balanced_sample(labelled, max_examples, landmarks)
    if not n_languages:
        return LanguageModel([], np.empty(0, np.int32), np.empty((0, 0)))

    basis = _collect_spectra(
        sample_df.filter(F.col("turn") <= landmarks // n_languages)
    )
    kernel = PresenceKernel(basis)

    def eval_kernel(texts: pa.Array) -> pa.Array:
        return as_lists(kernel.rows([spectrum(text) for text in texts.to_pylist()]))

    examples = (
        repartition_across_cores(sample_df, "language", "turn")
        .select(
            "language",
            "turn",
            batch_udf(eval_kernel, "array<float>")("text").alias("kernel"),
        )
        .toArrow()
        .sort_by(_SAMPLE_SORT_KEYS)
    )
    languages, labels = np.unique(examples["language"].to_numpy(), return_inverse=True)
    coefficients = _fit_kernel_ridge(
        as_matrix(examples["kernel"], len(basis)), kernel.rows(basis), labels
    )
    return LanguageModel(
        languages.tolist(), kernel.grams, kernel.multiplied_out(coefficients)
    )


def predict_language(text: ColumnOrName, model: LanguageModel) -> Column:
    """Return a struct of each full text's most likely ``language`` and its probability ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is
    empty. Ties go to the language that sorts first. This is a column function, so it needs no
    shuffle and affects no other column.
    """
    languages = pa.array([*model.languages, UNDETERMINED], pa.string())

    def predict_batch(texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        if model.languages and is_valid.any():
            probs = model.probabilities([*map(spectrum, texts.drop_null().to_pylist())])
            labels[is_valid], scores[is_valid] = probs.argmax(axis=1), probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [languages.take(labels), scores], ["language", "score"]
        )

    valid_text = F.when(F.regexp_like(text, F.lit(_LETTER)), sanitize_text(text))
    return batch_udf(predict_batch, "language string, score double")(valid_text)


def spectrum(text: str) -> np.ndarray:
    """Return the sorted distinct 22-bit n-gram hashes of the lower-cased, space-padded text."""
    padded = f" {text.lower()} "
    grams = np.empty(0, np.uint32)
    for start in range(0, len(padded), _PIECE_CHARS):
        chunk = padded[start : start + _PIECE_CHARS + _LONGEST_GRAM - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = [code_points * _MULTIPLIER]
        for shift in range(1, _LONGEST_GRAM):
            hashes.append((hashes[-1][:-1] + code_points[shift:]) * _MULTIPLIER)
        grams = np.sort(np.append(grams, np.concatenate(hashes) >> (32 - _GRAM_BITS)))
        grams = grams[np.append(True, grams[1:] != grams[:-1])]
    return grams


class PresenceKernel:
    """The presence kernel against fixed landmark spectra, whose n-grams are stored in ``grams``."""

    def __init__(self, landmarks: Sequence[np.ndarray]):
        self._landmarks = landmarks
        self.grams = np.unique(np.concatenate(landmarks))

    def rows(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        """Return the kernel matrix, with one row per spectrum and one column per landmark."""
        shared = self.grams[np.isin(self.grams, np.concatenate(spectra), kind="table")]
        counts = np.zeros((len(spectra), len(self._landmarks)), np.float32)
        step = _MATRIX_CELLS // max(counts.shape)
        for start in range(0, len(shared), step):
            left, right = (
                np.concatenate(
                    [*_iter_presence_matrices(side, shared[start : start + step])]
                )
                for side in (spectra, self._landmarks)
            )
            counts += left @ right.T
        return (counts / np.outer(_norms(spectra), _norms(self._landmarks))).astype(
            np.float32
        )

    def multiplied_out(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark dual coefficients to equivalent per-n-gram primal weights."""
        weights = np.zeros((len(self.grams), coefficients.shape[1]))
        for landmark, row in zip(self._landmarks, coefficients):
            weights[np.searchsorted(self.grams, landmark)] += row / np.sqrt(
                len(landmark)
            )
        return weights


def _balanced_sample(
    labelled: DataFrame, size: int, max_languages: int
) -> tuple[DataFrame, int]:
    """Return sampled distinct texts, ranked per language as ``turn``, and the language count."""
    hashed_df = labelled.withColumn("hash", F.xxhash64("text"))
    counts_df = hashed_df.groupBy("language").agg(
        F.approx_count_distinct("hash").alias("texts")
    )
    counts_df, n_languages = materialize_with_count(counts_df, "languages")
    if n_languages > min(size, max_languages):
        raise ValueError(
            f"{n_languages} languages need at least as many landmarks and examples"
        )
    quota = size // max(n_languages, 1)
    prefiltered_df = (
        hashed_df.join(F.broadcast(counts_df), "language")
        .filter(hash_prefilter(F.col("hash"), quota, F.col("texts")))
        .select("language", "hash", "text")
        .distinct()
    )
    sample_df = top_n_per_key(prefiltered_df, ["language"], ["hash"], quota, "turn")
    return materialize(sample_df, "examples"), n_languages


def _collect_spectra(examples: DataFrame) -> list[np.ndarray]:
    """Collect the spectra of a small set of examples, sorted by ``language`` and ``turn``."""

    def compute_spectra(texts: pa.Array) -> pa.Array:
        return pa.array([spectrum(text).view(np.int32) for text in texts.to_pylist()])

    grams = batch_udf(compute_spectra, "array<int>")("text").alias("grams")
    table = (
        examples.select("language", "turn", grams).toArrow().sort_by(_SAMPLE_SORT_KEYS)
    )
    return [hashes.values.to_numpy().view(np.uint32) for hashes in table["grams"]]


def _fit_kernel_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit one-vs-rest coefficients per landmark, scaled so that a softmax gives probabilities.

    The scale maximises the likelihood of the leave-one-out predictions. It has a lower bound,
    since languages with a single example would otherwise flatten all probabilities.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    whitening = eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
        eigenvalues[eigenvalues > 1e-5]
    )
    features = kernel @ whitening
    targets = np.eye(labels.max() + 1)[labels]
    inverse = np.linalg.inv(features.T @ features + _RIDGE * np.eye(features.shape[1]))
    solution = inverse @ (features.T @ targets)
    leverage = np.einsum("ij,ij->i", features @ inverse, features)
    loo_predictions = targets - (targets - features @ solution) / (
        1 - leverage[:, None]
    )

    def log_likelihood(scale: float) -> float:
        return np.log(_softmax(scale * loo_predictions)[targets == 1] + 1e-12).sum()

    return max(np.geomspace(4, 32, 13), key=log_likelihood) * whitening @ solution


def _iter_presence_matrices(
    spectra: Sequence[np.ndarray], grams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield bounded-size indicator matrices marking which ``grams`` each spectrum contains."""
    column_index = np.zeros(1 << _GRAM_BITS, np.int32)
    column_index[grams] = np.arange(1, len(grams) + 1)
    batch_size = max(1, _MATRIX_CELLS // len(grams))
    for start in range(0, len(spectra), batch_size):
        batch = spectra[start : start + batch_size]
        matrix = np.zeros((len(batch), len(grams) + 1), np.float32)
        for row, hashes in zip(matrix, batch):
            row[column_index.take(hashes)] = 1
        yield matrix[:, 1:]


def _norms(spectra: Sequence[np.ndarray]) -> np.ndarray:
    return np.sqrt([len(hashes) for hashes in spectra])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
