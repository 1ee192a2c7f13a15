"""Approximate nearest neighbour search by cosine similarity with an LSH Forest (Bawa et al. 2005).

Each tree is a sorted array of 64-bit random hyperplane hashes, so a hash prefix maps to a contiguous
range. A query descends every tree to its longest matching prefix, then ascends all trees
synchronously until it has enough candidates. Candidates are ranked by exact cosine similarity.

Vectors are hash-partitioned into shards by id and digest, so duplicate embeddings don't cause skew.
Each shard is indexed separately and searched with one block of queries at a time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.llm.arrays import changes, to_matrix, concat_ranges

_HASH_BITS = 64
# Bit masks selecting the bits after the prefix, indexed by prefix length.
_SUFFIX_MASKS = np.array(
    [(1 << _HASH_BITS - length) - 1 for length in range(_HASH_BITS + 1)], np.uint64
)
_QUERY_BATCH_SIZE = 1024
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    trees: int = 128,
    candidates_per_tree: int = 96,
    shard_rows: int = 32_768,
) -> DataFrame:
    """Return the approximate top `k` vectors per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. `score` is the exact cosine
    similarity in double precision, with ties broken by the smaller id. A query never matches its own
    id or a vector of a different dimension. Rows with a null id are skipped, as are vectors that are
    null, zero, or contain a null or non-finite component. Rows with the same id are deduplicated,
    keeping the highest score.

    In each shard, the search widens until it averages `candidates_per_tree` candidates per tree. The
    defaults give a recall above 0.9 even on unclustered vectors; clustered data needs much lower
    settings.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    num_shards, num_blocks = (
        max(1, math.ceil(df.count() / shard_rows)) for df in (vectors, queries)
    )
    keyed_vectors = vectors.select(
        "*",
        _hash_partition_id(num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    keyed_queries = queries.select(
        "*",
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
    )
    group_keys = "shard", "block", "width"
    search = partial(
        _search_shard, k=k, trees=trees, per_tree=max(candidates_per_tree, k + 1)
    )
    matches = (
        keyed_vectors.groupBy(*group_keys)
        .cogroup(keyed_queries.groupBy(*group_keys))
        .applyInArrow(
            lambda shard, block: search(shard, block),
            "query_id long, vec_id long, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class HashForest:
    """An in-memory LSH Forest index over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int):
        shape = trees, vectors.shape[1], _HASH_BITS
        self._planes = np.random.default_rng(0).standard_normal(shape, np.float32)
        self._strings = self._hash(vectors)
        self._rows = np.empty(self._strings.shape, np.int32)
        for hashes, rows in zip(self._strings, self._rows):
            rows[:] = np.argsort(hashes)
            hashes[:] = hashes[rows]

    def candidates(self, queries: np.ndarray, per_tree: int) -> Iterator[np.ndarray]:
        """Yield each query's candidate rows at the longest prefix averaging `per_tree` per tree."""
        trees, num_rows = self._strings.shape
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            hashes = self._hash(queries[batch_start : batch_start + _QUERY_BATCH_SIZE])
            starts, ends = self._ascend(hashes, self._descend(hashes), per_tree * trees)
            for start, end in zip(starts.T, ends.T):
                leaves = concat_ranges(start + num_rows * np.arange(trees), end - start)
                is_candidate = np.zeros(num_rows, bool)
                is_candidate[self._rows.take(leaves)] = True
                yield np.flatnonzero(is_candidate)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float32)
        hashes = np.empty((len(self._planes), len(vectors)), np.uint64)
        for tree, planes in enumerate(self._planes):
            hashes[tree] = np.packbits(vectors @ planes > 0).view(">u8")
        return hashes

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix each query shares with a row in any tree."""
        min_xor = np.full(hashes.shape[1], _SUFFIX_MASKS[0])
        for tree, query_hashes in zip(self._strings, hashes):
            insert_idx = np.searchsorted(tree, query_hashes)
            for neighbour_idx in (insert_idx - 1, insert_idx):
                min_xor = np.minimum(
                    min_xor, tree.take(neighbour_idx, mode="clip") ^ query_hashes
                )
        return (min_xor[:, None] <= _SUFFIX_MASKS[1:]).sum(axis=1)

    def _ascend(
        self, hashes: np.ndarray, prefix_lengths: np.ndarray, min_candidates: int
    ) -> np.ndarray:
        """Shorten each query's prefix in all trees at once and return the final range per tree."""
        bounds = np.zeros((2, *hashes.shape), np.int64)
        starts, ends = bounds
        active = np.arange(len(prefix_lengths))
        while len(active):
            suffix_masks = _SUFFIX_MASKS[prefix_lengths[active]]
            for tree, query_hashes, start, end in zip(
                self._strings, hashes[:, active], starts, ends
            ):
                start[active] = np.searchsorted(tree, query_hashes & ~suffix_masks)
                end[active] = np.searchsorted(
                    tree, query_hashes | suffix_masks, "right"
                )
            too_few = (ends[:, active] - starts[:, active]).sum(axis=0) < min_candidates
            active = active[too_few & (prefix_lengths[active] > 0)]
            prefix_lengths[active] -= 1
        return bounds


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, trees: int, per_tree: int
) -> pa.Table:
    if not len(shard) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    (ids, vectors, norms), (query_ids, queries, query_norms) = _to_numpy_arrays(
        shard
    ), _to_numpy_arrays(block)
    results = []
    candidates = HashForest(vectors, trees).candidates(queries, per_tree)
    for query_id, query, norm, rows in zip(query_ids, queries, query_norms, candidates):
        rows = rows[ids[rows] != query_id]
        # Unlike a BLAS product, einsum sums every row in the same order, so equal vectors tie.
        scores = np.einsum("ij,j->i", vectors[rows], query) / (norms[rows] * norm)
        top_ids, scores = _select_top_k(ids[rows], scores, k)
        results.append((np.full(len(top_ids), query_id), top_ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], _RESULT_SCHEMA
    )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` highest-scoring distinct ids and their scores. `ids` must be sorted."""
    starts = np.flatnonzero(changes(ids))
    ids = ids[starts]
    scores = np.maximum.reduceat(scores, starts)
    if len(ids) > k:
        candidate_idx = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        top_idx = candidate_idx[np.argsort(-scores[candidate_idx], kind="stable")[:k]]
        ids, scores = ids[top_idx], scores[top_idx]
    return ids, scores


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, vectors and norms of the distinct rows, sorted by id.

    Vectors are scaled by a power of two, which preserves cosine similarity and avoids overflow and
    underflow when squaring.
    """
    ids = table["vec_id"].to_numpy()
    vectors = to_matrix(table["embedding"], table["width"][0].as_py())
    order = np.lexsort((table["digest"].to_numpy(), ids))
    order = order[changes(ids[order], table["digest"].to_numpy()[order])]
    _, exponents = np.frexp(np.abs(vectors[order]).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors[order], -exponents)
    return ids[order], vectors, np.linalg.norm(vectors, axis=1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists(embedding, lambda component: component != 0)
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        embedding.alias("embedding"),
        F.size(embedding).alias("width"),
        F.xxhash64(embedding).alias("digest"),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "digest"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
