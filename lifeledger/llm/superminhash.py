"""Build shingle sets from texts and compute their SuperMinHash signatures (Ertl 2017)."""

from typing import NamedTuple

import numpy as np

from lifeledger.llm.arrays import (
    changes,
    hash_integers,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slices_by_weight,
)
from lifeledger.llm.texts import Texts

_UNSET = np.iinfo(np.uint64).max
# Bits of each 64-bit hash used to choose the slot. The rest form the value's fractional part.
_CHOICE_BITS = 24
# Number of elements whose permutations are held in memory at once.
_ELEMENTS_PER_BATCH = 1 << 14


class Sets(NamedTuple):
    """Sorted sets of 64-bit hashes; set `i` is `elements[offsets[i]:offsets[i + 1]]`."""

    elements: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "Sets":
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        return Sets(
            self.elements[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
        )


def build_shingle_sets(texts: Texts, shingle_words: int) -> Sets:
    """Return the distinct hashed shingles of `shingle_words` words per text, ignoring ASCII case.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    texts = texts.lowered()
    starts, ends, offsets = texts.tokens()
    n_words = np.diff(offsets)
    sizes = np.maximum(n_words - shingle_words + 1, n_words > 0)
    padding = (shingle_words - n_words).clip(min=0)
    word_hashes = np.insert(
        texts.hashes(starts, ends), np.repeat(offsets[1:], padding), 0
    )
    shingles = hash_integers(word_hashes)
    for step in range(1, shingle_words):
        shingles = hash_integers(shingles[:-1] + word_hashes[step:])
    shingles = shingles[
        concat_ranges(lengths_to_offsets(n_words + padding)[:-1], sizes)
    ]

    bounds = lengths_to_offsets(sizes)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    distinct = np.flatnonzero(changes(shingles, segment_ids(sizes)))
    return Sets(shingles[distinct], np.searchsorted(distinct, bounds))


def compute_signatures(sets: Sets, n_slots: int) -> np.ndarray:
    """Return one signature per set. A slot matches with probability equal to Jaccard similarity.

    Each element assigns ranks 0 to `n_slots - 1` to the slots using its own permutation and adds a
    random fraction; each slot keeps its minimum value. An element that is the minimum in one slot
    is thus unlikely to be so in another, which gives lower variance than independent hashes.
    """
    # The signature of a union is the minimum of its parts' signatures, so large sets are chunked.
    chunk_counts = -(-sets.sizes // _ELEMENTS_PER_BATCH)
    set_ids = segment_ids(chunk_counts)
    starts = sets.offsets[set_ids] + _ELEMENTS_PER_BATCH * concat_ranges(
        0, chunk_counts
    )
    chunks = Sets(sets.elements, np.append(starts, len(sets.elements)))
    # Batch sets of similar size together, since small sets need many ranks and large sets few.
    size_order = np.argsort(chunks.sizes)
    signatures = np.full((len(chunk_counts), n_slots), _UNSET)
    for batch in slices_by_weight(chunks.sizes[size_order], _ELEMENTS_PER_BATCH):
        rows = size_order[batch]
        for row, signature in zip(
            set_ids[rows].tolist(), _assign_ranks(chunks.take(rows), n_slots)
        ):
            np.minimum(signatures[row], signature, out=signatures[row])
    return signatures


def _assign_ranks(sets: Sets, n_slots: int) -> np.ndarray:
    """Run the Fisher-Yates shuffles of all elements in lockstep, one rank at a time.

    A set is finished once all its slots have a value, since later ranks can only be larger.
    """
    elements = sets.elements
    set_ids = segment_ids(sets.sizes)
    signatures = np.full((len(sets.sizes), n_slots), _UNSET)
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(elements)
    )
    offsets = np.arange(len(elements)) * n_slots
    for rank in range(n_slots):
        hashes = hash_integers(elements, seed=rank)
        swap_distance = (hashes.view(np.int64) & (1 << _CHOICE_BITS) - 1) * (
            n_slots - rank
        ) >> _CHOICE_BITS
        current_index = offsets + rank
        swap_index = current_index + swap_distance
        slot = permutations[swap_index]
        permutations[swap_index] = permutations[current_index]
        value = hashes >> np.uint64(_CHOICE_BITS) | np.uint64(rank << 64 - _CHOICE_BITS)
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slot, value)

        is_active = (signatures.max(axis=1) == _UNSET)[set_ids]
        if not is_active.any():
            break
        if not is_active.all():
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            offsets = offsets[is_active]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each band to a 64-bit key."""
    n_rows, n_slots = signatures.shape
    slot_hashes = hash_integers(signatures ^ hash_integers(np.arange(n_slots)))
    return (
        slot_hashes.reshape(n_rows, n_bands, n_slots // n_bands)
        .sum(axis=2)
        .view(np.int64)
    )
