"""Build and merge suffix arrays over shards of text to find duplicate fixed-width windows.

Only the first `depth` bytes of a suffix matter, so sorting and comparison stop there. Text is
treated as zero-padded at the end.
"""

import numpy as np

from lifeledger.llm.arrays import changes, find_runs, slices_by_weight
from lifeledger.llm.texts import Texts, eight_byte_windows

# Group, rank and position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = (1 << _POSITION_BITS) - 1


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the positions of `data` sorted by suffix, using Larsson-Sadakane prefix doubling.

    Suffixes are grouped by their first eight bytes. Each round sorts only the groups that still
    have several members, by the rank of the suffix that follows their common prefix. This doubles
    the sorted depth.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"a suffix array holds at most {MAX_BYTES} bytes")
    prefixes = eight_byte_windows(data, ">u8").astype(np.uint64)
    suffix_array = np.argsort(prefixes)
    indices = np.arange(len(data))
    suffixes = suffix_array
    keys = prefixes[suffix_array]
    rank = np.zeros(len(data) + depth, np.int64)
    sorted_depth = 8
    while sorted_depth < depth and len(indices):
        is_group_start = changes(keys)
        group_ids = np.maximum.accumulate(indices * is_group_start) + 1
        rank[suffixes] = group_ids
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        packed = (
            group_ids[unsorted] << _POSITION_BITS | rank[suffixes + sorted_depth]
        ) << _POSITION_BITS | suffixes
        packed.sort()
        suffixes = packed & MAX_BYTES
        keys = packed >> _POSITION_BITS
        suffix_array[indices] = suffixes
        sorted_depth *= 2
    return suffix_array


def build_lcp_array(data: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to `depth`.

    As in Kasai's algorithm, lengths are propagated along the text: if consecutive positions have
    consecutive predecessors, their lengths differ by one. Bytes are compared only at the end of
    each such chain, vectorized across all chains.
    """
    if not data:
        return np.zeros(0, np.int64)
    text = np.frombuffer(data, np.uint8)
    words = eight_byte_windows(data, beyond=depth + 1)
    predecessors = np.empty(len(data), np.int64)
    predecessors[suffix_array] = np.append(len(data), suffix_array[:-1])
    continues_chain = (predecessors[1:] == predecessors[:-1] + 1) & (
        text.take(predecessors[:-1], mode="clip") == text[:-1]
    )
    chain_ends = np.flatnonzero(np.append(~continues_chain, True))

    chain_lcp = np.full(len(chain_ends), depth)
    chains = np.arange(len(chain_ends))
    left = chain_ends
    right = predecessors[chain_ends]
    for offset in range(0, depth, 8):
        difference = words[left + offset] ^ words[right + offset]
        mismatched = np.flatnonzero(difference)
        matched = np.flatnonzero(difference == 0)
        bits = difference[mismatched]
        chain_lcp[chains[mismatched]] = (
            offset + np.bitwise_count(~bits & (bits - 1)).astype(np.int64) // 8
        )
        chains = chains[matched]
        left = left[matched]
        right = right[matched]
    match_ends = np.repeat(chain_ends + chain_lcp, np.diff(chain_ends, prepend=-1))
    lengths = np.minimum(match_ends[suffix_array] - suffix_array, depth)
    lengths[0] = 0
    return lengths


def find_first_occurrences(passages: Texts, width: int, shard_bytes: int) -> np.ndarray:
    """Return where each `width`-byte window first occurs, or -1 if it runs past its passage.

    The passages are split into shards. A shard's suffix and LCP arrays give its distinct windows in
    sorted order. Binary search then finds each window, or its insertion point, in the merged array
    of the earlier shards.
    """
    data, offsets = passages
    first_occurrences = np.full(len(data), -1, np.int64)
    windows = sliding_windows(data, width)
    merged = np.zeros(0, np.int64)
    for shard in slices_by_weight(np.diff(offsets), shard_bytes):
        bounds = offsets[shard.start : shard.stop + 1]
        positions, starts, sizes = _group_equal_windows(data, bounds, width)
        distinct = np.minimum.reduceat(positions, starts)
        indices, found = _search_suffix_array(windows, merged, windows[distinct])
        distinct[found] = merged[indices[found]]
        first_occurrences[positions] = np.repeat(distinct, sizes)
        merged = np.insert(merged, indices[~found], distinct[~found])
    return first_occurrences


def sliding_windows(data: bytes, width: int) -> np.ndarray:
    """Return a view of every complete `width`-byte window of `data`."""
    return np.ndarray(max(len(data) - width + 1, 0), f"S{width}", data, strides=(1,))


def _group_equal_windows(
    data: bytes, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Sort the windows of the passages in `bounds`; return positions and runs of equal windows."""
    text = data[bounds[0] : bounds[-1]]
    suffix_array = build_suffix_array(text, width)
    group_ids = np.cumsum(build_lcp_array(text, suffix_array, width) < width)
    within_passage = np.arange(bounds[0], bounds[-1]) + width <= np.repeat(
        bounds[1:], np.diff(bounds)
    )
    indices = np.flatnonzero(within_passage[suffix_array])
    return suffix_array[indices] + bounds[0], *find_runs(changes(group_ids[indices]))


def _search_suffix_array(
    windows: np.ndarray, suffix_array: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each query window's insertion point in `suffix_array` and whether it is present."""
    if not len(suffix_array):
        return np.zeros(len(queries), np.int64), np.zeros(len(queries), bool)
    # NumPy requires `sorter` to be as long as the array; repeating the last entry is harmless.
    sorter = np.pad(suffix_array, (0, len(windows) - len(suffix_array)), "edge")
    indices = np.minimum(
        np.searchsorted(windows, queries, sorter=sorter), len(suffix_array)
    )
    return indices, windows[suffix_array.take(indices, mode="clip")] == queries
