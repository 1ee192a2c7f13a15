"""Verify near-duplicate candidates against their full shingle sets, in tiles of bounded size."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lifeledger.llm.arrays import (
    changes,
    find,
    segment_ids,
    release_memory,
    find_runs,
    slices_by_weight,
    segment_sums,
)
from lifeledger.llm.shards import Shards, Tally
from lifeledger.llm.superminhash import Sets, build_shingle_sets
from lifeledger.llm.texts import BATCH_BYTES, Texts
from lifeledger.operators.components import union_find
from lifeledger.operators.lookups import look_up
from lifeledger.workspace import materialize

_MAX_MATRIX_CELLS = 1 << 22


def confirmed_links(
    seats: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return edges (`one`, `other`) connecting nodes that meet the Jaccard `threshold` in a tile.

    Each row of `seats` assigns a `doc_id`, representing a `node`, to the `left` side of a `tile`,
    the `right` side, or both. The sides are compared with a matrix product. Union-find then reduces
    each tile's matches to fewer edges than it has documents, so the raw pairs never leave the task.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            edges = union_find(
                *np.hstack(list(_find_similar_pairs(tiles, shingle_words, threshold)))
            )
            yield pa.record_batch(list(edges), names=["one", "other"])

    # The join key is skewed: the pivot of a dominant group is assigned to very many tiles.
    tile_documents = look_up(
        materialize(seats, "seats"), texts, "doc_id", "inner"
    ).drop("doc_id")
    tiles = tile_documents.repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(verify_partition, "one long, other long")


def find_candidate_documents(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the `doc_id` of each text that could meet `threshold` with a text of another `node`.

    To qualify, at least that fraction of its shingles must also occur in other nodes. The check is
    exact and runs in linear time, and avoids comparing the many documents that only share a passage.
    """

    def build_shard_shingles(shard: pa.Table) -> Sets:
        return build_shingle_sets(Texts.from_arrow(shard["text"]), shingle_words)

    def tally_shingle_nodes(shard: pa.Table) -> Tally:
        """Emit entries that track each shingle's minimum node and, via bitwise NOT, its maximum."""
        sets = build_shard_shingles(shard)
        nodes = np.repeat(
            pc.struct_field(shard["others"], "node").to_numpy(), sets.sizes
        )
        keys, labels = (
            np.concatenate([values, ~values]) for values in (sets.elements, nodes)
        )
        return Tally(keys, np.ones(len(keys), np.int64), labels)

    def filter_candidates(shard: pa.Table, responses: pa.Table) -> pa.Table:
        sets = build_shard_shingles(shard)
        totals = Tally.from_blocks(responses)
        min_entries = totals.look_up(sets.elements)
        max_entries = totals.look_up(~sets.elements)
        n_shared = segment_sums(
            (min_entries.counts > 0) & (min_entries.labels != ~max_entries.labels),
            sets.offsets,
        )
        is_candidate = (
            n_shared * threshold.denominator >= sets.sizes * threshold.numerator
        )
        return shard.select(["doc_id"]).filter(is_candidate)

    shards = Shards(texts, BATCH_BYTES)
    return shards.apply(
        filter_candidates, "doc_id long", shards.tally(tally_shingle_nodes, 2)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile into small tables without splitting any tile."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        starts = np.flatnonzero(changes(rows["tile"].to_numpy()))
        lengths = (
            pc.binary_length(rows["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        for tiles in slices_by_weight(
            np.add.reduceat(lengths, starts)[:-1], BATCH_BYTES
        ):
            yield rows[starts[tiles.start] : starts[tiles.stop]]
        pending = rows[starts[-1] :].to_batches()
        release_memory()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_similar_pairs(
    tiles: pa.Table, shingle_words: int, threshold: Fraction
) -> Iterator[np.ndarray]:
    sets = build_shingle_sets(Texts.from_arrow(tiles["text"]), shingle_words)
    nodes, on_left, on_right = (
        tiles[name].to_numpy() for name in ("node", "left", "right")
    )
    for start, size in zip(*find_runs(changes(tiles["tile"].to_numpy()))):
        rows = np.arange(start, start + size)
        left = rows[on_left[rows]]
        right = rows[on_right[rows]]
        left_sets = sets.take(left)
        right_sets = sets.take(right)
        intersection = _compute_intersection_sizes(left_sets, right_sets)
        union = left_sets.sizes[:, None] + right_sets.sizes - intersection
        is_similar = (
            intersection * threshold.denominator >= union * threshold.numerator
        ) & (intersection > 0)
        left_indices, right_indices = np.nonzero(is_similar)
        yield np.stack(
            union_find(nodes[left[left_indices]], nodes[right[right_indices]])
        )


def _compute_intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    common = np.intersect1d(*(_distinct(side.elements) for side in (left, right)), True)
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    chunk_size = max(1, _MAX_MATRIX_CELLS // sum(counts.shape))
    for start in range(0, len(common), chunk_size):
        columns = common[start : start + chunk_size]
        counts += (
            _build_incidence_matrix(left, columns)
            @ _build_incidence_matrix(right, columns).T
        ).astype(np.int64)
    return counts


def _distinct(elements: np.ndarray) -> np.ndarray:
    sorted_elements = np.sort(elements)
    return sorted_elements[changes(sorted_elements)]


def _build_incidence_matrix(sets: Sets, columns: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(sets.sizes), len(columns)), np.float32)
    found, column_indices = find(columns, sets.elements)
    matrix[segment_ids(sets.sizes)[found], column_indices] = 1
    return matrix
