import random
import zlib

import numpy as np
import pytest

from lifeledger.llm import queries
from lifeledger.llm.language_id import (
    fit_language_model,
    fit_nystrom_ridge,
    vectorize_ngrams,
)
from tests.llm import corpus

# Synthetic languages, each defined by its alphabet.
ALPHABETS = {"aa": "aeilmnor", "bb": "aeikstuz", "cc": "αεικλμνο"}


def make_labelled_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string, lang string")


def random_text_in_language(
    rng: random.Random, language: str, num_words: int = 30
) -> str:
    return " ".join(corpus.words(rng, num_words, ALPHABETS[language]))


def test_ngram_vector_dot_products_match_presence_kernel():
    texts = ["The cat, the cat", "the hat", "日本語"]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1)} for t in padded
    ]
    expected = [[len(a & b) / (len(a) * len(b)) ** 0.5 for a in ngrams] for b in ngrams]
    (vectors,) = vectorize_ngrams(texts, 3)
    assert vectors @ vectors.T == pytest.approx(np.array(expected), abs=1e-6)


def test_nystrom_matches_exact_kernel_ridge_when_all_examples_are_landmarks():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20, 30))
    targets = rng.normal(size=(20, 3))
    kernel = features @ features.T
    expected = np.linalg.solve(kernel + 0.5 * np.eye(20), targets)
    assert fit_nystrom_ridge(kernel, kernel, targets, 0.5) == pytest.approx(expected)


def test_handles_rare_language_edge_cases_and_long_texts(spark):
    rng = random.Random(2)
    languages = ["aa"] * 600 + ["bb"] * 30 + ["cc"] * 3
    rows = [
        (n, random_text_in_language(rng, language), language)
        for n, language in enumerate(languages)
    ]
    rows += [rows[0]] * 400 + [(1, None, "dd"), (2, "123", "dd"), (None, "text", None)]
    training_df = corpus.with_clashing_columns(make_labelled_df(spark, rows))
    model = fit_language_model(training_df, max_examples=60, landmarks=12)
    assert model.languages == ["aa", "bb", "cc"]

    test_labels = {n: language for n, language in enumerate([*ALPHABETS] * 10)}
    test_rows = [
        (n, random_text_in_language(rng, language))
        for n, language in test_labels.items()
    ]
    test_rows += [
        (500, "1 " * 700_000 + random_text_in_language(rng, "cc")),
        (501, "12 + 3!"),
        *corpus.EDGE_CASE_ROWS,
    ]
    result_df = model.predict(
        corpus.with_clashing_columns(corpus.documents(spark, test_rows))
    )
    predictions = {
        row.doc_id: (row.lang_pred, row.score) for row in result_df.collect()
    }
    assert {n: predictions[n][0] for n in test_labels} == test_labels and predictions[
        500
    ][0] == "cc"
    assert {predictions[n] for n in (501, 900, 901, 902)} == {("und", 0.0)}
    assert predictions[904][0] in ALPHABETS and all(
        0 <= score <= 1 for _, score in predictions.values()
    )
    assert result_df.count() == len(test_rows) and corpus.preserves_clashing_columns(
        result_df, "score"
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    assert model.predict(corpus.documents(spark, [])).collect() == []
    assert model.predict(corpus.documents(spark, [(1, "words")])).first()[2:] == (
        "und",
        0.0,
    )


def test_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            make_labelled_df(spark, ((1, "text", language) for language in ALPHABETS)),
            landmarks=2,
        )


def test_report_predicts_languages_of_held_out_documents(spark, corpus_dir):
    labels_df = queries.read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, corpus_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
