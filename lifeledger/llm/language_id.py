"""Language identification using string kernels and kernel ridge regression.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, normalized so that self-similarity is 1. Feature hashing maps n-grams to a fixed number
of columns, which turns the kernel into a matrix product. A one-vs-rest ridge regression is fitted
for each language in the span of a few landmark texts (the Nystrom method).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.llm.arrays import GOLDEN_RATIO_64, to_list_array, to_matrix
from lifeledger.llm.texts import apply_in_batches, decode_strings
from lifeledger.workspace import materialize

UNDETERMINED = "und"
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MULTIPLIER = np.uint32(GOLDEN_RATIO_64 >> 32)
# Number of texts per matrix product, and number of characters hashed per chunk.
_MATRIX_ROWS, _STEP = 32, 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier over hashed n-grams, with one column of `weights` per language.

    `weights` is the landmark features times their coefficients, so multiplying a text's features by
    it is equivalent to evaluating the kernel against each landmark and applying the coefficients.
    """

    languages: list[str]
    weights: np.ndarray
    longest_gram: int

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add the predicted language `lang_pred` and its regression `score`, clipped to [0, 1].

        Reads only `text`, without truncation. Ties go to the language that sorts first. Null texts
        and texts without letters get `und` with score 0, as do all texts if the model is empty.
        """
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(self.weights)
        labels = pa.array([*self.languages, UNDETERMINED])
        longest_gram = self.longest_gram

        def classify(column: pa.Array) -> pa.Array:
            texts = decode_strings(column)
            raw_scores = np.vstack(
                [
                    batch @ broadcast_weights.value
                    for batch in vectorize_ngrams(texts, longest_gram)
                ]
            )
            undetermined_scores = np.where(
                list(map(_has_letter, texts)), -np.inf, np.inf
            )
            label_idx = np.column_stack([raw_scores, undetermined_scores]).argmax(
                axis=1
            )
            scores = raw_scores.max(axis=1, initial=0).clip(max=1) * (
                label_idx < len(labels) - 1
            )
            columns = [labels.take(label_idx), scores.astype(np.float64)]
            return pa.StructArray.from_arrays(columns, ["language", "score"])

        return_type = "struct<language: string, score: double>"
        prediction = apply_in_batches(
            classify, F.col("text").cast("string"), return_type
        )
        return documents.withColumn("lang_pred", prediction).withColumns(
            {
                "lang_pred": F.col("lang_pred.language"),
                "score": F.col("lang_pred.score"),
            }
        )


def fit_language_model(
    documents: DataFrame,
    *,
    max_examples: int = 8192,
    landmarks: int = 256,
    longest_gram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model predicting `lang` from `text` on a class-balanced sample of up to `max_examples`.

    Examples are sampled by text hash, so duplicates count once and ids don't affect the sample. Rows
    with a null language or no letters are ignored. Each language needs at least one landmark, so a
    ValueError is raised if there are more languages than `landmarks`.
    """
    languages, examples = _sample_examples(
        documents, max_examples, min(landmarks, max_examples)
    )
    if not languages:
        return LanguageModel([], np.zeros((_NUM_FEATURES, 0), np.float32), longest_gram)
    landmark_bits = _select_landmarks(examples, landmarks, longest_gram)
    broadcast_landmarks = documents.sparkSession.sparkContext.broadcast(landmark_bits)

    def compute_kernel_rows(column: pa.Array) -> pa.Array:
        columns, basis = _build_landmark_basis(broadcast_landmarks.value)
        batches = vectorize_ngrams(decode_strings(column), longest_gram)
        return to_list_array(
            np.vstack([batch.take(columns, axis=1) @ basis.T for batch in batches])
        )

    kernel = apply_in_batches(compute_kernel_rows, "text", "array<float>").alias(
        "kernel"
    )
    kernel_table = examples.select("lang", "turn", kernel).toArrow()
    kernel_table = kernel_table.sort_by([("lang", "ascending"), ("turn", "ascending")])
    targets = np.array(
        [
            [lang == label for lang in languages]
            for label in kernel_table["lang"].to_pylist()
        ]
    )
    columns, basis = _build_landmark_basis(landmark_bits)
    coefficients = fit_nystrom_ridge(
        to_matrix(kernel_table["kernel"], len(basis)), basis @ basis.T, targets, ridge
    )
    weights = np.zeros((_NUM_FEATURES, len(languages)), np.float32)
    weights[columns] = basis.T @ coefficients.astype(np.float32)
    return LanguageModel(languages, weights, longest_gram)


def vectorize_ngrams(texts: list[str], longest_gram: int) -> Iterator[np.ndarray]:
    """Yield batches of L2-normalized n-gram presence vectors, whose dot products give the kernel."""
    for start in range(0, len(texts), _MATRIX_ROWS):
        batch = texts[start : start + _MATRIX_ROWS]
        presence = np.zeros((len(batch), _NUM_FEATURES), bool)
        for row, text in zip(presence, batch):
            _set_ngram_features(row, f" {text.lower()} ", longest_gram)
        yield _normalize_rows(presence)


def fit_nystrom_ridge(
    cross_kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    targets: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit Nystrom kernel ridge regression and return the landmark coefficients for each target."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = cross_kernel @ whitening
    gram = features.T @ features + ridge * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(gram, features.T @ targets)


def _sample_examples(
    documents: DataFrame, max_examples: int, max_languages: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a sample of distinct texts, ranked per language in `turn`."""
    labelled = documents.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    per_language = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts = dict(per_language.limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; raise landmarks and max_examples"
        )
    quota = max_examples // max(len(counts), 1)
    # Downsample to twice the quota first to avoid shuffling every row of a dominant language.
    sample_rates = F.map_from_arrays(
        F.lit(list(counts)).cast("array<string>"),
        F.lit([2 * quota / max(count, 1) for count in counts.values()]).cast(
            "array<double>"
        ),
    )
    uniform_hash = F.xxhash64("text") / 2.0**64 + 0.5
    sampled = (
        labelled.filter(uniform_hash <= F.try_element_at(sample_rates, F.col("lang")))
        .distinct()
        .withColumn(
            "turn",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(uniform_hash, "text")
            ),
        )
        .filter(F.col("turn") <= quota)
        .repartition("turn")
    )
    return sorted(counts), materialize(sampled, "examples")


def _select_landmarks(
    examples: DataFrame, num_landmarks: int, longest_gram: int
) -> np.ndarray:
    """Select landmarks round-robin across languages and return their bit-packed n-gram features."""

    def pack_features(column: pa.Array) -> pa.Array:
        batches = vectorize_ngrams(decode_strings(column), longest_gram)
        return pa.array(
            [np.packbits(row > 0).tobytes() for batch in batches for row in batch]
        )

    selected = examples.orderBy("turn", "lang").limit(num_landmarks)
    rows = selected.select(apply_in_batches(pack_features, "text", "binary")).collect()
    landmark_bits = sorted(bits for (bits,) in rows)
    return np.frombuffer(b"".join(landmark_bits), np.uint8).reshape(
        len(landmark_bits), -1
    )


def _build_landmark_basis(landmark_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature columns set in any landmark and the normalized landmark rows over them."""
    columns = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(landmark_bits)))
    return columns, _normalize_rows(
        np.unpackbits(landmark_bits, axis=1).take(columns, axis=1)
    )


def _set_ngram_features(row: np.ndarray, text: str, longest_gram: int) -> None:
    for start in range(0, len(text), _STEP):
        chunk = text[start : start + _STEP + longest_gram - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for length in range(longest_gram):
            hashes = (hashes[:-1] + code_points[length:]) * _MULTIPLIER
            row[(hashes >> 32 - _FEATURE_BITS).astype(np.intp)] = True


def _normalize_rows(presence: np.ndarray) -> np.ndarray:
    ngram_counts = np.array([np.count_nonzero(row) for row in presence], np.float32)
    return presence * ngram_counts[:, None] ** np.float32(-0.5)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
