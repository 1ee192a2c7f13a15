import random
import zlib

import numpy as np
import pytest

from lifeledger.llm import queries
from lifeledger.llm.network import fit_network, fit_temperature
from lifeledger.llm.quality import fit_quality_model
from lifeledger.llm.random_indexing import learn_word_vectors, pooled
from lifeledger.llm.texts import Texts
from tests.llm import corpus


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_words_in_similar_contexts_get_similar_vectors_regardless_of_partitioning(
    spark,
):
    texts = [
        "my old cat sleeps here",
        "my old dog sleeps here",
        "prices of steel rose again",
    ] * 9
    rows = list(enumerate([*texts, corpus.random_text(random.Random(1), 3000)]))
    vectors = learn_word_vectors(corpus.documents(spark, rows))
    cat, dog, steel = pooled(Texts.of([b"cat", b"dog", b"steel"]), vectors)[
        :, : vectors.shape[1]
    ]
    assert cat @ dog > 0.5 > cat @ steel
    assert (
        vectors == learn_word_vectors(corpus.documents(spark, rows[::-1], partitions=1))
    ).all()


def test_network_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(2)
    features = rng.uniform(-1, 1, (8000, 2))
    true_probabilities = np.where(features.prod(axis=1) > 0, 0.85, 0.15)
    labels = (rng.random(8000) < true_probabilities).astype(int)
    probabilities = fit_network(features[:4000], labels[:4000], 16).probabilities(
        features[4000:]
    )
    assert np.abs(probabilities - true_probabilities[4000:]).mean() < 0.08


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_scores_full_text_with_edge_case_rows_and_labels(spark):
    rng = random.Random(4)
    # Odd-numbered IDs get synthetic, deliberately corrupted text.
    # Randomize lengths so that they do not leak the label.
    texts = (corpus.words(rng, 20 * 2 ** rng.randrange(8)) for _ in range(80))
    rows = [
        (n, (" ### " if n % 2 else " ").join(words)) for n, words in enumerate(texts)
    ]
    rows += [
        (500, corpus.random_text(rng, 60) + " ### x" * 200_000),
        *corpus.EDGE_CASE_ROWS,
    ]
    rows += [(501, corpus.random_text(rng, 200_000))]
    labels = [
        *((n, 1 - n % 2) for n in range(60)),
        (0, 1),
        (61, None),
        (None, 0),
        (62, 7),
        (777, 1),
    ]
    df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    model = fit_quality_model(df, make_labels_df(spark, labels), max_examples=50)

    scored_df = model.score(df)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert all((scores[n] > 0.5) == (n % 2 == 0) for n in range(80))
    assert scores[500] < 0.5 < scores[501]
    assert scores[900] == scores[901] == scores[902] == 0
    assert all(0 <= score <= 1 for score in scores.values())
    assert scored_df.count() == len(rows) and corpus.preserves_clashing_columns(
        scored_df, "score"
    )
    filtered_df = model.keep(df, 0.5)
    assert (
        filtered_df.columns == df.columns
        and filtered_df.filter("doc_id between 0 and 79").count() == 40
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(903, 1), (904, 1)], 0.75)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    df = corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    scored_df = fit_quality_model(df, make_labels_df(spark, labels)).score(df)
    expected = [
        score if text and text.strip() else 0 for _, text in corpus.EDGE_CASE_ROWS
    ]
    assert [row.score for row in scored_df.collect()] == pytest.approx(expected)


def test_empty_input_returns_no_scores(spark):
    empty_df = corpus.documents(spark, [])
    assert (
        fit_quality_model(empty_df, make_labels_df(spark, [(1, 1)]))
        .score(empty_df)
        .collect()
        == []
    )


def test_report_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    rows = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [row for row in rows if row.held_out and row.quality == label]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.95
