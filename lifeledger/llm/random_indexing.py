"""Random-indexing word vectors (Kanerva et al. 2000) and pooled document features.

For each relative context position, every word has a sparse index vector with one +1 and one -1. A
word's vector is the sum of its neighbours' index vectors over all its occurrences in the corpus.
Words are hashed into a fixed number of buckets, so the table size is independent of the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeledger.llm.arrays import hash_integers
from lifeledger.llm.texts import WHITE_SPACE, Texts, iter_batches


def _byte_class(byte: int) -> int:
    """Classify a byte so that runs of letters, digits, symbols or newlines each form a word."""
    character = bytes([byte])
    if character in WHITE_SPACE:
        return int(character == b"\n")
    return 2 if character.isalpha() or byte > 127 else 3 if character.isdigit() else 4


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))


def learn_word_vectors(
    documents: DataFrame,
    num_buckets: int = 1 << 15,
    dimensions: int = 64,
    window: int = 2,
) -> np.ndarray:
    """Learn a `num_buckets` by `dimensions` matrix of unit vectors from all words in `text`.

    Each task computes partial context sums, which Spark then aggregates. The sums are integers, so
    they are independent of the partitioning. The component common to all contexts is projected out,
    and each word's own index vector is added to distinguish words with similar contexts.
    """
    dim_cols = [f"d{dimension}" for dimension in range(dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _sum_context_vectors(
            (batch.column(0) for batch in batches), num_buckets, dimensions, window
        )
        nonzero_idx = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_idx, *sums[nonzero_idx].T.copy()], names=["word", *dim_cols]
        )

    context_sums = (
        documents.select(F.col("text").cast("string"))
        .mapInArrow(
            sum_contexts, ", ".join(f"{name} long" for name in ["word", *dim_cols])
        )
        .groupBy("word")
        .sum(*dim_cols)
        .toArrow()
    )
    word_ids, *columns = (column.to_numpy() for column in context_sums.columns)
    contexts = np.zeros((num_buckets, dimensions))
    contexts[word_ids] = np.column_stack(columns)
    common_component = _l2_normalize(contexts.sum(axis=0))
    vectors = _l2_normalize(contexts)
    vectors -= np.outer(vectors @ common_component, common_component)
    positive_dims, negative_dims = _build_index_vectors(num_buckets, dimensions, 0)
    vectors[np.arange(num_buckets), positive_dims] += 0.5
    vectors[np.arange(num_buckets), negative_dims] -= 0.5
    return _l2_normalize(vectors).astype(np.float32)


def pooled(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """Return one row of `pooled_width` features per text, all zero for a text without words.

    The features are the mean word vector, the total variance around it, and three statistics of
    the total and distinct word counts. These statistics saturate, so a text longer than any seen
    in training does not become an outlier.
    """
    word_ids, offsets = _hash_words(texts, len(vectors))
    features = np.zeros((len(offsets) - 1, pooled_width(vectors)), np.float32)
    for row in np.flatnonzero(np.diff(offsets)):
        doc_words = word_ids[offsets[row] : offsets[row + 1]]
        distinct, counts = np.unique(doc_words, return_counts=True)
        mean = (counts / len(doc_words)).astype(np.float32) @ vectors[distinct]
        lexical_diversity = np.log1p(len(distinct)) / np.log1p(len(doc_words))
        features[row, :-4] = mean
        features[row, -4:] = (
            1 - mean @ mean,
            len(doc_words) ** -0.5,
            len(distinct) ** -0.5,
            lexical_diversity,
        )
    return features


def pooled_width(vectors: np.ndarray) -> int:
    return vectors.shape[1] + 4


def _sum_context_vectors(
    columns: Iterator[pa.Array], num_buckets: int, dimensions: int, window: int
) -> np.ndarray:
    # A padding token, whose +1 and -1 cancel out, stops contexts from crossing text boundaries.
    index_vectors = {
        step: [
            np.append(dims, 0)
            for dims in _build_index_vectors(num_buckets, dimensions, step)
        ]
        for step in range(-window, window + 1)
    }
    sums = np.zeros((num_buckets + 1) * dimensions, np.int64)
    for column in iter_batches(columns):
        word_ids, offsets = _hash_words(Texts.from_arrow(column), num_buckets)
        word_ids = np.insert(
            word_ids.astype(np.int64), np.repeat(offsets, window), num_buckets
        )
        row_offsets = word_ids * dimensions
        for step in range(1, window + 1):
            left = slice(None, -step)
            right = slice(step, None)
            for centre, neighbour, relative_pos in (
                (left, right, step),
                (right, left, -step),
            ):
                for dims, sign in zip(index_vectors[relative_pos], (1, -1)):
                    np.add.at(
                        sums, row_offsets[centre] + dims[word_ids[neighbour]], sign
                    )
    return sums.reshape(-1, dimensions)[:num_buckets]


def _hash_words(texts: Texts, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, offsets = texts.tokens(_BYTE_CLASSES)
    return (texts.hashes(starts, ends) % np.uint64(num_buckets)).astype(
        np.int32
    ), offsets


def _build_index_vectors(
    num_buckets: int, dimensions: int, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the +1 and -1 dimensions of each word's index vector at relative position `step`."""
    hashes = (hash_integers(np.arange(num_buckets), seed=step) >> np.uint64(1)).astype(
        np.int64
    )
    positive_dims = hashes % dimensions
    return (
        positive_dims,
        (positive_dims + 1 + hashes // dimensions % (dimensions - 1)) % dimensions,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True).clip(min=1e-12)
