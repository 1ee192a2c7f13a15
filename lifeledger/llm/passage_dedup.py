"""Deduplicate passages across documents with suffix arrays, keeping the earliest document's copy.

Merging the suffix arrays of every pair of shards would take quadratic time, so text is first
shuffled to co-locate duplicates. Each window has an anchor, the minimum hash of the n-grams inside
it (winnowing, Schleimer et al. 2003). Identical windows have identical anchors, so it is safe to
skip windows with a unique anchor and route the rest to their anchor's partition (the `home`
column). The anchors of a duplicated passage share a partition, so the passage is not fragmented.
Anchors are used only for routing: matching compares the bytes in each partition's suffix arrays.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    changes,
    hash_integers,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from lifeledger.llm.shards import SHARD_BYTES, Shards, Tally, truncate_keys
from lifeledger.llm.suffix_arrays import find_first_occurrences, sliding_windows
from lifeledger.llm.texts import Texts, eight_byte_windows

# Each block of this many bytes in a document has its own candidate partition for its anchors.
_PARTITION_KEY_BYTES = 1024
# Number of positions hashed, shuffled as one passage or returned at a time.
_CHUNK_SIZE = 1 << 15
_POSITION_SCHEMA = "doc_id long, row_key long, start long"


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    *,
    shard_bytes: int = SHARD_BYTES,
    suffix_array_bytes: int = 1 << 18,
    copies_per_home: int = 2048,
) -> DataFrame:
    """Remove every span of at least `min_bytes` bytes that occurs in a document with a smaller id.

    Matching uses the original UTF-8 bytes, before any removal. `text` is replaced by `kept_bytes`,
    which is binary because a removal may split a character, and `removed_spans`, the maximal
    removed ranges as byte offsets `start` and `end` (exclusive).

    Null text is treated as empty. Repeats within a document, or across rows with the same id, are
    not removed, so duplicate rows get identical results. Rows with a null id are excluded from
    matching. The keyword-only arguments control task size and never affect the result: an anchor
    with more than `copies_per_home` occurrences is salted across several partitions, whose
    unresolved windows are compared in a second pass.
    """
    if not 8 <= min_bytes <= _CHUNK_SIZE:
        raise ValueError(f"min_bytes must lie between 8 and {_CHUNK_SIZE}")
    shards = Shards(documents, shard_bytes)
    anchor_kwargs = {"width": min_bytes, "homes": shards.count}
    shared_anchors = shards.tally(partial(_count_anchors, **anchor_kwargs), 2)
    passages = shards.apply(
        partial(
            _extract_shared_passages, **anchor_kwargs, copies_per_home=copies_per_home
        ),
        f"home int, {_POSITION_SCHEMA}, crowded boolean, passage binary",
        shared_anchors,
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _match_passages(
            pa.Table.from_batches(batches), min_bytes, suffix_array_bytes
        )

    grouped = shards.dealt(passages, "home")
    matches = grouped.applyInArrow(
        match_partition, f"{_POSITION_SCHEMA}, end long, leftover binary"
    )
    spans = _resolve_remaining_windows(matches).withColumn(
        "shard", shards.shard_of("row_key")
    )
    output_schema = (
        "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
    )
    return shards.as_documents(shards.annotate(_remove_spans, output_schema, spans))


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor; `starts` are byte offsets in the shard."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    proposed_homes: np.ndarray


def _find_anchor_runs(
    shard: pa.Table, texts: Texts, width: int, homes: int
) -> _AnchorRuns:
    text_starts = texts.offsets[:-1]
    is_eligible = shard["doc_id"].is_valid().to_numpy() & changes(
        *_get_row_identifiers(shard)
    )
    window_counts = np.maximum(np.diff(texts.offsets) - width + 1, 0) * is_eligible
    block_counts = -(-window_counts // _PARTITION_KEY_BYTES)
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[
        np.repeat(text_starts, block_counts)
        + _PARTITION_KEY_BYTES * concat_ranges(0, block_counts)
    ] = True
    is_boundary[text_starts + window_counts] = True

    words = eight_byte_windows(texts.data, beyond=width)
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(texts.data), _CHUNK_SIZE):
        end = min(start + _CHUNK_SIZE, len(texts.data))
        min_hashes = _compute_window_anchors(words[start : end + width - 8], width)
        is_boundary[start:end] |= changes(min_hashes)
        anchors.append(min_hashes[np.flatnonzero(is_boundary[start:end])])

    starts = np.flatnonzero(is_boundary[:-1])
    rows = segment_ids(np.diff(np.searchsorted(starts, texts.offsets)))
    local_starts = starts - text_starts[rows]
    partition_keys = hash_integers(
        shard["row_key"].to_numpy()[rows] ^ local_starts // _PARTITION_KEY_BYTES
    ) >> np.uint64(32)
    columns = (
        rows,
        starts,
        np.diff(starts, append=len(texts.data)),
        truncate_keys(hash_integers(np.concatenate(anchors)), homes),
        partition_keys.astype(np.int64),
    )
    is_valid_run = local_starts < window_counts[rows]
    return _AnchorRuns(*(column[is_valid_run] for column in columns))


def _compute_window_anchors(words: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor of each window that is fully covered by the eight-byte `words`."""
    # Longer n-grams would match by chance less often, but change the anchor more often.
    ngram_size = max(8, width * 9 // 16)
    word_hashes = hash_integers(np.ascontiguousarray(words))
    hashes = word_hashes[ngram_size - 8 :].copy()
    for offset in range(0, ngram_size - 8, 8):
        hashes *= np.uint64(GOLDEN_RATIO_64)
        hashes += word_hashes[offset : offset + len(hashes)]
    num_covered = 1
    num_ngrams = width - ngram_size + 1
    while num_covered < num_ngrams:
        step = min(num_covered, num_ngrams - num_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered += step
    return hashes


def _count_anchors(shard: pa.Table, width: int, homes: int) -> Tally:
    runs = _find_anchor_runs(shard, Texts.from_arrow(shard["text"]), width, homes)
    return Tally(
        runs.anchors, np.ones(len(runs.anchors), np.int64), runs.proposed_homes
    )


def _extract_shared_passages(
    shard: pa.Table, anchors: pa.Table, width: int, homes: int, copies_per_home: int
) -> pa.Table:
    """Extract the text of windows with a non-unique anchor and assign it a target partition."""
    texts = Texts.from_arrow(shard["text"])
    runs = _find_anchor_runs(shard, texts, width, homes)
    totals = Tally.from_blocks(anchors).look_up(runs.anchors)
    shared_idx = np.flatnonzero(totals.counts)
    rows, starts, window_counts, _, partition_keys = (
        column[shared_idx] for column in runs
    )
    num_salts = -(-totals.counts[shared_idx] // copies_per_home)
    partition_ids = hash_integers(
        totals.labels[shared_idx] ^ (partition_keys % num_salts) << 32
    ) % np.uint64(homes)

    skipped_bytes = starts - lengths_to_offsets(window_counts)[:-1]
    first_idx = np.flatnonzero(
        changes(skipped_bytes, partition_ids, num_salts > 1, starts // _CHUNK_SIZE)
    )
    rows, starts, lengths = (
        rows[first_idx],
        starts[first_idx],
        np.add.reduceat(window_counts, first_idx) + width - 1,
    )
    passages = [
        texts.data[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    return pa.table(
        {
            "home": partition_ids[first_idx].astype(np.int32),
            "doc_id": shard["doc_id"].take(rows),
            "row_key": shard["row_key"].take(rows),
            "start": starts - texts.offsets[rows],
            "crowded": num_salts[first_idx] > 1,
            "passage": pa.array(passages, pa.binary()),
        }
    )


def _match_passages(
    partition: pa.Table, width: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans seen in an earlier document of this partition, then unresolved salted windows."""
    partition = partition.sort_by("doc_id")
    passages = Texts.from_arrow(partition["passage"])
    doc_id, row_key = _get_row_identifiers(partition)
    shift = partition["start"].to_numpy() - passages.offsets[:-1]
    is_salted = partition["crowded"].to_numpy()
    first_seen = find_first_occurrences(passages, width, shard_bytes)
    # Passages are sorted by id, so any byte before this offset belongs to a smaller id.
    doc_starts = passages.offsets[np.searchsorted(doc_id, doc_id)]
    byte_to_row = segment_ids(np.diff(passages.offsets))

    def build_span_batch(
        pos: np.ndarray, lengths: np.ndarray | int, unresolved: pa.Array
    ) -> pa.RecordBatch:
        row = byte_to_row[pos]
        columns = [
            doc_id[row],
            row_key[row],
            pos + shift[row],
            pos + shift[row] + lengths,
            unresolved,
        ]
        return pa.record_batch(
            columns, names=["doc_id", "row_key", "start", "end", "leftover"]
        )

    is_earliest = first_seen >= doc_starts[byte_to_row]
    boundaries = np.flatnonzero(
        np.diff((first_seen >= 0) & ~is_earliest, prepend=False, append=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    yield build_span_batch(
        starts, ends - starts + width - 1, pa.nulls(len(starts), pa.binary())
    )
    unresolved_starts = np.flatnonzero(is_earliest & is_salted[byte_to_row])
    for chunk_start in range(0, len(unresolved_starts), _CHUNK_SIZE):
        pos = unresolved_starts[chunk_start : chunk_start + _CHUNK_SIZE]
        content = sliding_windows(passages.data, width)[pos].view(np.uint8)
        yield build_span_batch(
            pos, width, to_binary_array(content, np.arange(len(pos) + 1) * width)
        )


def _resolve_remaining_windows(matches: DataFrame) -> DataFrame:
    """Return matched spans plus windows that occur in an earlier document in another partition."""
    is_resolved = F.col("leftover").isNull()
    window_spec = Window.partitionBy(
        "leftover", F.when(is_resolved, F.col("row_key"))
    ).orderBy("doc_id")
    ranked = matches.withColumn("rank", F.rank().over(window_spec))
    return ranked.filter(is_resolved | (F.col("rank") > 1)).drop("leftover", "rank")


def _remove_spans(shard: pa.Table, spans: pa.Table) -> pa.Table:
    texts = Texts.from_arrow(shard["text"])
    join_keys = ["doc_id", "row_key"]
    row_lookup = shard.select(join_keys).append_column(
        "row", pa.array(np.arange(len(shard)))
    )
    spans = spans.join(row_lookup, join_keys, join_type="inner", use_threads=False)
    spans = spans.sort_by([("row", "ascending"), ("start", "ascending")])
    rows = spans["row"].to_numpy()
    starts, ends = (
        spans[name].to_numpy() + texts.offsets[rows] for name in ("start", "end")
    )

    is_new_span = changes(rows)
    is_new_span[1:] |= starts[1:] > np.maximum.accumulate(ends)[:-1]
    first_idx = np.flatnonzero(is_new_span)
    rows, starts, ends = (
        rows[first_idx],
        starts[first_idx],
        np.maximum.reduceat(ends, first_idx),
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(rows, np.arange(len(shard) + 1))
    kept_offsets = texts.offsets - lengths_to_offsets(ends - starts)[span_offsets]
    removed = pa.StructArray.from_arrays(
        [starts - texts.offsets[rows], ends - texts.offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "kept_bytes": to_binary_array(
                np.frombuffer(texts.data, np.uint8)[keep_mask], kept_offsets
            ),
            "removed_spans": pa.ListArray.from_arrays(
                pa.array(span_offsets, pa.int32()), removed
            ),
        }
    )


def _get_row_identifiers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["doc_id"].fill_null(0).to_numpy(), table["row_key"].to_numpy()
