import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifeledger.llm import near_dedup, queries, queries_sql
from lifeledger.llm.arrays import hash_integers, lengths_to_offsets
from lifeledger.llm.near_dedup import (
    compute_num_bands,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from lifeledger.llm.superminhash import Sets, build_shingle_sets, compute_signatures
from lifeledger.llm.texts import Texts
from tests.comparison import assert_same_rows, run_sql
from tests.llm import corpus

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_dedup(
    rows: list[tuple], width: int, threshold: Fraction
) -> Counter:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if None not in (id_a, id_b) and a and len(a & b) >= threshold * len(a | b):
            min_root, max_root = sorted((roots[id_a], roots[id_b]))
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return Counter(
        (node, len(shingle_set), roots[node], roots[node] == node)
        for node, shingle_set in shingle_sets
    )


def make_sets(*arrays: np.ndarray) -> Sets:
    return Sets(
        hash_integers(np.concatenate(arrays)),
        lengths_to_offsets(np.array(list(map(len, arrays)))),
    )


def reference_signature(elements: np.ndarray, num_slots: int) -> list[int]:
    """Compute a SuperMinHash signature from every rank of every element, without early stopping."""
    signature = [2**64] * num_slots
    hashes = np.stack(
        [hash_integers(elements, seed=rank) for rank in range(num_slots)], axis=1
    )
    for element_hashes in hashes.tolist():
        permutation = list(range(num_slots))
        for rank, hash_value in enumerate(element_hashes):
            swap_index = rank + (hash_value % 2**24 * (num_slots - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 40 | hash_value >> 24
            )
    return signature


def test_early_stopping_and_splitting_large_sets_preserve_signatures():
    sets = make_sets(*(np.arange(size) for size in (1, 2, 7, 40, 300, 20_000)))
    for row, signature in enumerate(compute_signatures(sets, 16)):
        assert signature.tolist() == reference_signature(
            sets.take(np.array([row])).elements, 16
        )


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    pairs = [
        np.arange(30) + 100 * trial + shift
        for trial in range(2000)
        for shift in (0, 10)
    ]
    signatures = compute_signatures(make_sets(*pairs), 128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / 128


def test_long_words_are_hashed_without_truncation():
    prefix = b"x" * 100
    texts = [prefix + b"a", prefix + b"b", prefix + b"A", b"a", b"a\0"]
    elements = build_shingle_sets(Texts.of(texts), 3).elements
    assert elements[0] == elements[2] and len(set(elements)) == 4


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_num_bands_meets_target_false_negative_rate(threshold):
    assert (1 - threshold**6) ** compute_num_bands(threshold, 6, 1e-6) <= 1e-6


def test_groups_match_brute_force_near_threshold_and_on_edge_cases(spark):
    rng = random.Random(1)
    base_text = corpus.random_text(rng, 120)
    long_text = corpus.random_text(rng, 60_000)
    texts = [
        corpus.replace_random_words(rng, base_text, rng.randint(1, 4))
        for _ in range(150)
    ]
    chain = [corpus.random_text(rng, 100)]
    while len(chain) < 25:
        chain.append(corpus.replace_random_words(rng, chain[-1], 2))
    # A Jaccard similarity of 17/20 shingles is exactly at the threshold; 16/19 is just below it.
    at_threshold = corpus.words(rng, 22)
    below_threshold = corpus.words(rng, 21)
    texts += [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:19],
            below_threshold,
            below_threshold[:18],
        )
    ]
    texts += [
        *chain,
        long_text,
        corpus.replace_random_words(rng, long_text, 500),
        "ONE",
        "two texts under one id",
    ]
    rows = [*zip(rng.sample(range(800), len(texts)), texts), *corpus.EDGE_CASE_ROWS]

    df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    groups_df = find_near_duplicate_groups(df, 3, 0.85, block_shingles=4000)
    assert corpus.count_rows(groups_df, *COLUMNS) == brute_force_near_dedup(
        rows, 3, Fraction(85, 100)
    )


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the number of documents in each tile passed to `confirmed_links`."""
    sizes = []
    original_confirmed_links = near_dedup.confirmed_links

    def instrumented_confirmed_links(assignments_df, **kwargs):
        sizes.extend(
            row["count"] for row in assignments_df.groupBy("tile").count().collect()
        )
        return original_confirmed_links(assignments_df, **kwargs)

    monkeypatch.setattr(near_dedup, "confirmed_links", instrumented_confirmed_links)
    return sizes


def test_documents_sharing_a_passage_are_compared_only_with_pivots(spark, tile_sizes):
    rng = random.Random(3)
    passage = corpus.random_text(rng, 100)
    rows = [
        (doc_id, f"{passage} {corpus.random_text(rng, 30)}") for doc_id in range(1500)
    ]
    groups_df = find_near_duplicate_groups(
        corpus.documents(spark, rows), block_shingles=5000
    )
    assert corpus.count_rows(groups_df, "kept") == {(True,): 1500}
    assert sum(tile_sizes) < 12 * len(rows)


def test_large_duplicate_group_is_verified_in_small_tiles(spark, tile_sizes):
    rng = random.Random(2)
    base_text = corpus.random_text(rng, 200)
    rows = [
        (doc_id, corpus.replace_random_words(rng, base_text, doc_id % 2))
        for doc_id in range(3000)
    ]
    groups_df = find_near_duplicate_groups(
        corpus.documents(spark, rows), block_shingles=20_000
    )
    assert corpus.count_rows(groups_df, "component_id") == {(0,): 3000}
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 3 * len(rows)


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    df = corpus.with_clashing_columns(
        corpus.documents(spark, corpus.EDGE_CASE_ROWS * 2)
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns and corpus.preserves_clashing_columns(
        deduped_df
    )
    expected = set(corpus.EDGE_CASE_ROWS) - {(905, corpus.SENTENCE)}
    assert corpus.count_rows(deduped_df, "doc_id", "text") == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(corpus.documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, corpus_dir):
    report_df = queries.near_duplicates(spark, corpus_dir)
    assert report_df.filter(~F.col("kept")).count() > 50
    assert_same_rows(
        report_df.toArrow(), run_sql(queries_sql.NEAR_DUPLICATES, Path(corpus_dir))
    )
