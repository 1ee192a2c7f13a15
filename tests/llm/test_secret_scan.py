"""All credentials in this module are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifeledger.llm import queries
from lifeledger.llm.randomness import ENCODINGS, log_p_random
from lifeledger.llm.secret_scan import (
    compute_evidence_cutoffs,
    find_secrets,
    redact_secrets,
)
from tests.llm import corpus

SECRET_NAME_PATTERN = "(password|passwd|secret|token|api_?key)"
PATTERNS = {
    "assign": (
        rf"""(?ai){SECRET_NAME_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
KEY = "".join(random.Random(0).choices("".join(ENCODINGS["base62"]), k=32))
STRUCTURED_TOKENS = [
    "AbstractSingletonProxyFactoryBean",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "xxxxxxxxxxxxxxx1xxxxxxxxxxxxxxxx",
    "usr/lib/python3/site/packages/numpy",
    "the-quick-brown-fox-jumps-over-v2",
    "ZQWKRTPLMNBXVCHG3847562910384756",
    # Hand-typed to look random, but alternates case too regularly to be random.
    "q8ZrT2vLx0WbN7kYd4HsPj9uEc3MgA6f",
]


def find_pattern_spans(text: str | None, whole: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_keys(encoding: str, count: int, length: int) -> list[str]:
    rng = random.Random(length)
    alphabet = "".join(ENCODINGS[encoding])
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def compute_p_values(spark, tokens: list[str]) -> np.ndarray:
    df = corpus.documents(spark, enumerate(tokens)).select(
        F.exp(log_p_random(F.col("text")))
    )
    return np.array([row[0] for row in df.collect()])


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(9)
    parts = [
        *[
            "token",
            "PassWord",
            "api_key",
            "APIKEY",
            "ſecret",
            "=",
            ":",
            " ",
            '"',
            "'",
            "\n",
        ],
        *[
            "AKIA",
            "ABCDEFGH23456789",
            "0123456789ab",
            "abcde",
            "é",
            "\U0001f600",
            "token:",
            ".",
        ],
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(600)]
    texts += ["token:token:abcdefg", "é token=abcdef " * 20_000, "f" * 300_000]
    rows = [*enumerate(texts), *corpus.EDGE_CASE_ROWS]
    scanned_df = find_secrets(
        corpus.with_clashing_columns(corpus.documents(spark, rows))
    )
    results = scanned_df.select("text", "secrets").collect()
    assert len(results) == len(rows) and corpus.preserves_clashing_columns(scanned_df)
    for text, spans in results:
        assert [
            tuple(span) for span in spans if span.kind != "random"
        ] == find_pattern_spans(text)


def test_random_key_p_values_are_approximately_uniform_in_every_encoding(spark):
    keys = [key for encoding in ENCODINGS for key in random_keys(encoding, 400, 40)]
    for p_values in compute_p_values(spark, keys).reshape(len(ENCODINGS), -1):
        assert (p_values < 0.05).mean() == pytest.approx(0.05, abs=0.04)
        assert np.median(p_values) == pytest.approx(0.5, abs=0.1)


def test_detects_random_keys_and_ignores_structured_tokens(spark):
    keys = [*random_keys("base64", 100, 40), *random_keys("base62", 100, 24)]
    rows = enumerate(f"é {token}, and more" for token in [*keys, *STRUCTURED_TOKENS])
    spans_df = find_secrets(corpus.documents(spark, rows)).select(
        "text", F.inline("secrets")
    )
    detected = {
        row.text[row.start : row.end]
        for row in spans_df.where("kind = 'random'").collect()
    }
    assert detected <= set(keys) and len(detected) >= 0.97 * len(keys)


def test_computes_benjamini_hochberg_cutoff_per_length_bucket(spark):
    skewed_keys = [
        key[:16] + key[16:].lower() for key in random_keys("base62", 300, 44)
    ]
    short_keys = random_keys("base62", 300, 24)
    expected = {}
    for length_bucket, tokens in ((10, skewed_keys), (9, short_keys)):
        levels = np.sort(np.floor(-4 * np.log2(compute_p_values(spark, tokens))))[::-1]
        significant = levels[2 ** (-levels / 4) <= 0.05 * np.arange(1, 301) / 300]
        expected |= {length_bucket: significant.min()} if len(significant) else {}
    assert 10 in expected
    assert (
        compute_evidence_cutoffs(
            corpus.documents(spark, enumerate(skewed_keys + short_keys)), 0.05
        )
        == expected
    )


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    redactions = {
        f'\U0001f600 token = "{"3fa9" * 8}.v2" é': '\U0001f600 token = "[SECRET]" é',
        f"{KEY}\ufeff and AKIA{'X7' * 8}": "[SECRET]\ufeff and [SECRET]",
        "é secret: hunter22\n" * 5000: "é secret: [SECRET]\n" * 5000,
    }
    rows = [*enumerate(redactions), *corpus.EDGE_CASE_ROWS]
    df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    result = redact_secrets(df)
    assert result.columns == df.columns and corpus.preserves_clashing_columns(result)
    assert [row.text for row in result.collect()] == [
        redactions.get(text, text) for _, text in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(corpus.documents(spark, [])).collect() == []


def test_report_includes_variable_name_in_assignment_span(spark, tmp_path):
    expected = {
        f'\U0001f600 Token = "{"3fa9" * 6}"': "assign:2:35,hex:11:35",
        f"api_key:AKIA{'X7' * 8}": "assign:0:28,access:8:28",
        "password=short passwd=longer": "assign:15:28",
        "token:token:abcdefg": "",
    }
    corpus.documents(spark, enumerate(expected)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]


def test_report_matches_regexes_without_python_udfs_or_shuffles(
    spark, corpus_dir, corpus_texts
):
    report_df = queries.secret_spans(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", corpus.get_executed_plan(report_df)
    )
    rows = report_df.collect()
    assert len(rows) == len(corpus_texts) and any(row.spans for row in rows)
    for row in rows:
        matches = find_pattern_spans(corpus_texts[row.doc_id], whole=True)
        spans = [":".join(map(str, span)) for span in matches]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        assert row[1:4] == tuple(
            sum(s.startswith(kind) for s in spans) for kind in PATTERNS
        )
