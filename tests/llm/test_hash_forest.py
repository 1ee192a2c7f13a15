import math

import numpy as np
import pytest

from lifeledger.llm import queries
from lifeledger.llm.hash_forest import HashForest, find_nearest_neighbours
from tests.llm import corpus


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def cosine_similarities(vectors: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit_vectors[query_ids] @ unit_vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    return scores


def check_and_compute_recall(results: list, vectors: np.ndarray) -> float:
    """Validate scores and ranks and return recall@5, using every 50th vector as a query."""
    query_ids = np.arange(0, len(vectors), 50)
    hits = 0
    for query_id, scores in zip(query_ids, cosine_similarities(vectors, query_ids)):
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: -row.score,
        )
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert [row.score for row in neighbours] == pytest.approx(
            scores[[r.vec_id for r in neighbours]], 1e-12
        )
        hits += len({row.vec_id for row in neighbours} & set(np.argsort(-scores)[:5]))
    return hits / (5 * len(query_ids))


def test_full_shard_of_random_vectors_meets_recall_target():
    vectors = np.random.default_rng(1).standard_normal((32_768, 64))
    query_ids = np.arange(100)
    true_neighbours = np.argsort(-cosine_similarities(vectors, query_ids))[:, :5]
    candidates = list(HashForest(vectors, 128).candidates(vectors[query_ids], 96))
    assert np.mean([np.isin(*pair) for pair in zip(true_neighbours, candidates)]) > 0.93
    assert np.mean(list(map(len, candidates))) < len(vectors) / 2


def test_clustered_vectors_need_few_candidates_across_shards_and_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 32)).repeat(20, axis=0) + rng.normal(
        0, 0.2, (4000, 32)
    )
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        df, df, 5, trees=12, candidates_per_tree=12, shard_rows=1500
    )
    assert (
        check_and_compute_recall(
            neighbours_df.filter("query_id % 50 = 0").collect(), vectors
        )
        > 0.95
    )


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 20),
        *[(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [1e300, 0.0]), (2, [1e300, 0.0])],
        *[
            (4, [0.0, 1.0]),
            (4, [3.0, 4.0]),
            (5, [-1e-300, 0.0]),
            (6, [1.0]),
            (None, [1.0, 0.0]),
        ],
    ]
    df = corpus.with_clashing_columns(make_embeddings_df(spark, rows))
    neighbours_df = find_nearest_neighbours(
        df, df.filter("vec_id = 0 or vec_id > 5"), 5
    )
    expected = [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, 0.6), (0, 4, 5, -1.0)]
    assert sorted(map(tuple, neighbours_df.collect())) == expected


def test_returns_smallest_ids_among_duplicate_vectors(spark):
    df = make_embeddings_df(
        spark, ((vec_id, [0.1, 0.7, 0.3] * 9) for vec_id in range(3000))
    )
    neighbours_df = find_nearest_neighbours(
        df, df.filter("vec_id = 2"), 3, shard_rows=700
    )
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [0, 1, 3]


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    empty_df = make_embeddings_df(spark, [])
    single_df = make_embeddings_df(spark, [(0, [1.0])])
    for vectors_df, query_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert find_nearest_neighbours(vectors_df, query_df, 5).collect() == []


def test_report_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings_df = queries.read_corpus_table(spark, data_dir, "embeddings").orderBy(
        "vec_id"
    )
    vectors = np.array([row.embedding for row in embeddings_df.collect()])
    assert (
        check_and_compute_recall(
            queries.embedding_neighbours(spark, data_dir).collect(), vectors
        )
        >= 0.9
    )
