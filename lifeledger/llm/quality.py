"""Document quality classifier: a neural network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeledger.llm.arrays import to_list_array, to_matrix
from lifeledger.llm.network import Network, fit_network
from lifeledger.llm.random_indexing import learn_word_vectors, pooled, pooled_width
from lifeledger.llm.texts import Texts, apply_in_batches


@dataclass(frozen=True)
class QualityModel:
    """Scores documents using only their full text. Model size is independent of the corpus.

    Null, empty and whitespace-only texts score 0. Rows are scored independently, regardless of id.
    """

    word_vectors: np.ndarray
    network: Network

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the calibrated probability that a document's label is 1."""
        return documents.withColumn("score", self._probability(documents))

    def keep(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Return the documents that score at least `min_score`."""
        return documents.filter(self._probability(documents) >= min_score)

    def _probability(self, documents: DataFrame) -> Column:
        vectors_bc = documents.sparkSession.sparkContext.broadcast(self.word_vectors)
        network = self.network

        def score_batch(column: pa.Array) -> pa.Array:
            scores = network.probabilities(
                pooled(Texts.from_arrow(column), vectors_bc.value)
            )
            has_words = pc.match_substring_regex(column, "[^[:space:]]").fill_null(
                False
            )
            return pc.if_else(has_words, scores, 0.0)

        return apply_in_batches(score_batch, F.col("text").cast("string"), "double")


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    hidden_units: int = 32,
) -> QualityModel:
    """Learn word vectors from all `documents`, and the network from `labels` (`doc_id`, `quality`).

    The network is trained on at most `max_examples` labelled documents, sampled by a hash of their
    id. Labels are ignored if they are not 0 or 1, have a null id or match no document. Rows are
    deduplicated, and a document with both labels is an example of each class. If there are no
    labels, non-blank texts score 0.5.
    """
    word_vectors = learn_word_vectors(documents)
    vectors_bc = documents.sparkSession.sparkContext.broadcast(word_vectors)
    sample_order = F.xxhash64("doc_id"), "doc_id", "quality"
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
        .orderBy(*sample_order)
        .limit(max_examples)
    )

    def featurize(column: pa.Array) -> pa.Array:
        return to_list_array(pooled(Texts.from_arrow(column), vectors_bc.value))

    examples = (
        documents.select("doc_id", F.col("text").cast("string"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            apply_in_batches(featurize, "text", "array<float>").alias("pooled"),
        )
        .distinct()
        # Duplicate ids can fan out in the join, so reapply the limit.
        .orderBy(*sample_order, "pooled")
        .limit(max_examples)
        .toArrow()
    )
    features = to_matrix(examples["pooled"], pooled_width(word_vectors))
    network = fit_network(features, examples["quality"].to_numpy(), hidden_units)
    return QualityModel(word_vectors, network)
