"""Byte-pair encoding and decoding of a corpus, with merge rounds vectorized across words.

Token ids are stored as one binary value per text, holding little-endian unsigned 32-bit integers
that a training job reads with `numpy.frombuffer(value, TOKEN_DTYPE)`. There is no shuffle, and only
the vocabulary is broadcast, so executors don't need the vocabulary file.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeledger.llm.arrays import (
    to_binary_array,
    changes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    slices_by_weight,
)
from lifeledger.llm.pretokens import Splitter
from lifeledger.llm.texts import Texts, apply_in_batches, decode_strings
from lifeledger.llm.vocabulary import NO_MERGE, Vocabulary

TOKEN_DTYPE = np.dtype("<u4")
# Each distinct word in a batch is merged once, in chunks of this many bytes per array.
_MERGE_BATCH_BYTES = 1 << 17


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode `text` as `token_ids`, matching the `tokenizers` library with no special tokens added.

    Special-token strings in a text map to their token ids. Null and empty texts produce no ids, and
    invalid UTF-8 is treated as U+FFFD. Only `text` is read, and rows are encoded independently.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vars(vocabulary))
    splitter = Splitter(vocabulary.marks_word_ends)

    def encode_batch(column: pa.Array) -> pa.Array:
        return to_binary_array(
            *encode_texts(
                decode_strings(column), Vocabulary(**broadcast_vocab.value), splitter
            )
        )

    token_ids = apply_in_batches(encode_batch, F.col("text").cast("string"), "binary")
    return documents.withColumn("token_ids", token_ids)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into `text`, keeping special tokens and decoding word ends as spaces.

    Null ids give an empty text, unknown ids are skipped, and truncated characters become U+FFFD.
    """
    token_bytes = pa.array([*vocabulary.token_bytes, b""], pa.large_binary())
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(token_bytes)

    def decode_batch(column: pa.Array) -> pa.Array:
        data, offsets = Texts.from_arrow(column)
        token_ids = np.frombuffer(data, TOKEN_DTYPE).clip(
            max=len(broadcast_tokens.value) - 1
        )
        _, token_offsets, text_buffer = broadcast_tokens.value.take(token_ids).buffers()
        bounds = np.frombuffer(token_offsets, np.int64)[
            offsets // TOKEN_DTYPE.itemsize
        ].tolist()
        texts = (
            text_buffer[start:end].to_pybytes()
            for start, end in zip(bounds, bounds[1:])
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return encoded.withColumn(
        "text", apply_in_batches(decode_batch, "token_ids", "string")
    )


def encode_texts(
    texts: list[str], vocabulary: Vocabulary, splitter: Splitter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the per-text offsets into them."""
    longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    segments = []
    text_offsets = [0]
    special_positions = []
    special_ids = []
    for text in texts:
        parts = special_pattern.split(text)
        special_positions += range(
            len(segments) + 1, len(segments) + 1 + len(parts) // 2
        )
        special_ids += [vocabulary.special_ids[token] for token in parts[1::2]]
        segments += [splitter.normalized(part).encode() for part in parts[::2]]
        text_offsets.append(len(segments))

    words, word_offsets = splitter.words(Texts.of(segments))
    dict_encoded = words.dictionary_encode()
    word_tokens = _encode_words(dict_encoded.dictionary, vocabulary).take(
        dict_encoded.indices
    )
    segment_offsets = word_tokens.offsets.to_numpy()[word_offsets]
    token_ids = word_tokens.values.to_numpy()
    if special_ids:
        token_ids = np.insert(
            token_ids, segment_offsets[special_positions], special_ids
        )
    num_specials_before = np.subtract(text_offsets, np.arange(len(text_offsets)))
    return token_ids, segment_offsets[text_offsets] + num_specials_before


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the list of token ids for each word.

    Words are split between bytes that are never adjacent in any token, since no merge can join
    them. This avoids rescanning the whole of a very long word for every merge.
    """
    data, offsets = Texts.from_arrow(words)
    data = np.frombuffer(data, np.uint8)
    symbols = vocabulary.byte_ids[data]
    symbols[offsets[1:] - 1] = vocabulary.last_byte_ids[data[offsets[1:] - 1]]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable[data[:-1], data[1:]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    lengths = np.diff(bounds)

    token_ids = [np.zeros(0, np.int32)]
    token_counts = [np.zeros(0, np.int64)]
    for batch in slices_by_weight(lengths, _MERGE_BATCH_BYTES):
        batch_symbols = symbols[bounds[batch.start] : bounds[batch.stop]]
        merged, word_ids = _apply_merges(
            batch_symbols, segment_ids(lengths[batch]).astype(np.int32), vocabulary
        )
        token_ids.append(merged)
        token_counts.append(np.bincount(word_ids))
    token_offsets = lengths_to_offsets(np.concatenate(token_counts))[
        np.searchsorted(bounds, offsets)
    ]
    return pa.LargeListArray.from_arrays(
        token_offsets, np.concatenate(token_ids).astype(TOKEN_DTYPE)
    )


def _apply_merges(
    symbols: np.ndarray, word_ids: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to a flat array of symbols, where `word_ids` maps each symbol to its word.

    Each round merges all occurrences of each word's lowest-ranked pair and removes finished words
    from the working array. Only pairs adjacent to a merge have their ranks looked up again.
    """
    ranks = np.empty(len(symbols), np.int32)
    is_stale = np.ones(len(symbols), bool)
    finished = []
    while len(symbols):
        is_word_start = changes(word_ids)
        pair_indices = np.flatnonzero(is_stale[:-1] & ~is_word_start[1:])
        ranks[pair_indices] = vocabulary.ranks(
            symbols[pair_indices], symbols[pair_indices + 1]
        )
        starts, lengths = find_runs(is_word_start)
        ranks[starts + lengths - 1] = NO_MERGE

        min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
        is_active = min_ranks != NO_MERGE
        finished_indices = np.flatnonzero(~is_active)
        finished.append(
            np.stack([symbols[finished_indices], word_ids[finished_indices]])
        )
        merge_indices = _drop_overlapping_pairs(
            np.flatnonzero((ranks == min_ranks) & is_active)
        )
        symbols[merge_indices] = vocabulary.merged_ids[ranks[merge_indices]]
        is_active[merge_indices + 1] = False
        is_stale = np.zeros(len(symbols), bool)
        is_stale[merge_indices] = True
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        word_ids = word_ids[active]
        ranks = ranks[active]
        is_stale = is_stale[active]
        is_stale[:-1] |= is_stale[1:]
    symbols, word_ids = np.hstack(finished)
    order = np.argsort(word_ids, kind="stable")
    return symbols[order], word_ids[order]


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as `aaaa`."""
    is_run_start = changes(indices - np.arange(len(indices)))
    return (
        indices
        if is_run_start.all()
        else indices[concat_ranges(0, find_runs(is_run_start)[1]) % 2 == 0]
    )
