"""Pack tokenized documents into training sequences with Karmarkar-Karp multiway differencing.

Each task packs its own partition in pools with a bounded token count, so packing needs no shuffle
and is unaffected by skewed sources or groups of duplicates. Differencing assigns documents to
windows. The remaining gaps are then filled with pieces from the least-filled windows.
"""

import heapq
import math
from bisect import insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, count, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lifeledger.llm.arrays import release_memory
from lifeledger.llm.bpe import TOKEN_DTYPE

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
_BATCH_TOKENS = 1 << 20
_POOL_PIECES = 1 << 16
_NEARLY_FULL = 0.97
_LEAST_CLOSED_SHARE = 0.05


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def cut(self, num_tokens: int) -> tuple["_Piece", "_Piece"]:
        """Split this piece into its first `num_tokens` tokens and the remainder."""
        byte_offset = num_tokens * TOKEN_DTYPE.itemsize
        doc_id, start, length, doc_tokens, ids = self
        return (
            _Piece(doc_id, start, num_tokens, doc_tokens, ids[:byte_offset]),
            _Piece(
                doc_id,
                start + num_tokens,
                length - num_tokens,
                doc_tokens,
                ids[byte_offset:],
            ),
        )


def pack_sequences(
    encoded_df: DataFrame,
    capacity: int,
    separator_id: int | None,
    *,
    least_gap: int | None = 16,
    pool_windows: int = 1024,
) -> DataFrame:
    """Pack the `token_ids` of each `doc_id`, followed by `separator_id`, into sequences.

    Each output row has a unique `sequence_id`, at most `capacity` unpadded `token_ids`, and the
    metadata of its `pieces`: `doc_id`, `start` in the document, `length`, `doc_tokens` and `offset`
    in the sequence. Documents are split every `capacity` tokens. The remainder is packed as a
    single piece, in a pool holding about `pool_windows` sequences' worth of tokens.

    Packing only whole pieces can leave nearly half of every sequence empty. For each sequence's
    worth of gaps of at least `least_gap` tokens, the least-filled sequence is therefore split up to
    fill them. Set `least_gap` to None to disable gap filling.

    Null `token_ids` are treated as empty, so the document contributes only its separator. All rows
    are packed, including duplicates and rows with a null `doc_id`. Other columns are ignored. Which
    documents share a sequence depends on the partitioning, but not on row order within a partition.
    """
    if capacity < 1 or pool_windows < 1 or (least_gap is not None and least_gap < 1):
        raise ValueError("capacity, least_gap and pool_windows must be positive")
    separator = (
        b"" if separator_id is None else np.array(separator_id, TOKEN_DTYPE).tobytes()
    )

    def pack_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, group in groupby(
            batches, lambda batch: batch["partition"][0].as_py()
        ):
            pieces = _split_into_pieces(group, separator, capacity)
            sequences = _pack_pieces(pieces, capacity, least_gap, pool_windows)
            rows = map(_build_sequence_row, count(partition_id << 32), sequences)
            while batch := list(islice(rows, math.ceil(_BATCH_TOKENS / capacity))):
                yield pa.RecordBatch.from_pylist(batch, _SEQUENCES)
        release_memory()

    return (
        encoded_df.select(F.col("doc_id").cast("long"), "token_ids")
        # Sort deterministically so that a retried task builds the same sequences.
        .sortWithinPartitions("doc_id", "token_ids")
        .withColumn("partition", F.spark_partition_id())
        .mapInArrow(pack_partitions, from_arrow_schema(_SEQUENCES))
    )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Group the indices of `lengths` into balanced windows that each fit within `capacity`.

    No length may exceed `capacity`. Differencing starts from a lower bound on the window count.
    Whenever a window overflows, the count is increased and the items are repacked. Nearly full
    windows are closed instead, since repacking them would spread the added capacity over all
    windows as padding. Each iteration either closes a minimum fraction of the windows or grows the
    number of extra windows by at least 50%, so the loop converges quickly.
    """
    closed_windows, pending, num_extra = [], list(range(len(lengths))), 0
    while True:
        sizes = [lengths[item] for item in pending]
        min_windows = max(
            math.ceil(sum(sizes) / capacity), sum(2 * size > capacity for size in sizes)
        )
        windows = [
            (load, [pending[index] for index in members])
            for load, members in differencing(sizes, min_windows + num_extra)
        ]
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return closed_windows + [members for _, members in windows]
        nearly_full = [
            members for load, members in windows if _NEARLY_FULL <= load / capacity <= 1
        ]
        if len(nearly_full) >= _LEAST_CLOSED_SHARE * len(windows):
            closed_windows += nearly_full
            pending, num_extra = sorted(set(pending).difference(*nearly_full)), 0
        else:
            num_extra += math.ceil(max(overflow / capacity, num_extra / 2))


def differencing(lengths: Sequence[int], windows: int) -> list[tuple[int, list[int]]]:
    """Run Karmarkar-Karp differencing and return the load and item indices of each window.

    Each item starts as its own partial partition. The two partitions with the largest spread
    between maximum and minimum load are merged repeatedly until one remains. A merge pairs the
    fullest window of one with the emptiest of the other so that the imbalances cancel. Empty
    windows are not stored.
    """
    heap = [
        (-length, index, [(length, [index])]) for index, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, target), (_, _, source) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        if len(target) < len(source):
            target, source = source, target
        overlap = max(len(target) + len(source) - windows, 0)
        pairs = zip(target[:overlap], reversed(source[:overlap]))
        source[:overlap] = [
            (a + b, a_items + b_items) for (a, a_items), (b, b_items) in pairs
        ]
        del target[:overlap]
        for window in source:
            insort(target, window, key=itemgetter(0))
        min_load = target[0][0] if len(target) == windows else 0
        heapq.heappush(heap, (min_load - target[-1][0], tiebreaker, target))
    return heap[0][2] if heap else []


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], separator: bytes, capacity: int
) -> Iterator[_Piece]:
    bytes_per_token = TOKEN_DTYPE.itemsize
    for batch in batches:
        for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = (value.as_py() or b"") + separator
            num_tokens = len(ids) // bytes_per_token
            for start in range(0, num_tokens, capacity):
                chunk = ids[
                    start * bytes_per_token : (start + capacity) * bytes_per_token
                ]
                yield _Piece(
                    doc_id, start, len(chunk) // bytes_per_token, num_tokens, chunk
                )


def _pack_pieces(
    pieces: Iterable[_Piece], capacity: int, least_gap: int | None, pool_windows: int
) -> Iterator[list[_Piece]]:
    def pack_pool(pool: list[_Piece]) -> Iterable[list[_Piece]]:
        assignments = pack_windows([piece.length for piece in pool], capacity)
        windows = [
            [pool[index] for index in sorted(members)] for members in assignments
        ]
        return (
            windows
            if least_gap is None
            else _fill_window_gaps(windows, capacity, least_gap)
        )

    pool, pooled_tokens = [], 0
    for piece in pieces:
        if piece.length == capacity:
            yield [piece]
            continue
        pool.append(piece)
        pooled_tokens += piece.length
        if pooled_tokens >= pool_windows * capacity or len(pool) == _POOL_PIECES:
            yield from pack_pool(pool)
            pool, pooled_tokens = [], 0
    yield from pack_pool(pool)


def _fill_window_gaps(
    windows: list[list[_Piece]], capacity: int, least_gap: int
) -> Iterator[list[_Piece]]:
    """Redistribute as many of the least-filled windows as fit into the gaps of the others."""

    def get_gap(window: list[_Piece]) -> int:
        return capacity - sum(piece.length for piece in window)

    sorted_windows = sorted(windows, key=get_gap, reverse=True)
    num_surplus = (
        sum(gap for gap in map(get_gap, windows) if gap >= least_gap) // capacity
    )
    unassigned = [piece for window in sorted_windows[:num_surplus] for piece in window]
    for window in sorted_windows[num_surplus:]:
        gap = get_gap(window)
        while gap and unassigned:
            piece = unassigned.pop()
            if piece.length > gap:
                piece, remainder = piece.cut(gap)
                unassigned.append(remainder)
            window.append(piece)
            gap -= piece.length
        yield window


def _build_sequence_row(sequence_id: int, pieces: list[_Piece]) -> dict:
    offsets = accumulate((piece.length for piece in pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "token_ids": b"".join(piece.ids for piece in pieces),
        "pieces": [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)],
    }
