"""Text batches stored in one UTF-8 byte buffer, and helpers to compute columns from them."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lifeledger.llm.arrays import (
    hash_integers,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    slices_by_weight,
    segment_sums,
)

BATCH_BYTES = 2 << 20
# Per-row overhead added to the text size, so that batches of empty texts are bounded too.
ROW_BYTES = 128
WHITE_SPACE = b" \t\n\v\f\r"
_NOT_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Tokens(NamedTuple):
    """Token byte ranges in a batch; the tokens of text `i` are `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """Concatenated texts; text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, values: Sequence[bytes]) -> "Texts":
        return cls(
            b"".join(values),
            lengths_to_offsets(np.fromiter(map(len, values), np.int64)),
        )

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if not len(values):
            return cls.of([])
        _, offsets_buffer, data = values.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def lowered(self) -> "Texts":
        """Return the texts with only ASCII letters lowercased."""
        return self._replace(data=self.data.lower())

    def classes(self, table: bytes) -> np.ndarray:
        """Map each byte to its class using a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def tokens(self, table: bytes = _NOT_SPACE) -> Tokens:
        """Tokenize into maximal runs of one nonzero byte class; by default, split on whitespace."""
        classes = self.classes(table)
        is_boundary = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        in_token = classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_token)
        ends = np.flatnonzero(is_boundary[1:] & in_token) + 1
        return Tokens(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each byte range."""
        words = eight_byte_windows(self.data)
        lengths = ends - starts
        hashes = hash_integers(words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_ranges = np.flatnonzero(lengths > 8)
        n_tail_words = (lengths[long_ranges] - 1) // 8
        tail_offsets = 8 * concat_ranges(1, n_tail_words)
        range_ids = np.repeat(long_ranges, n_tail_words)
        tail_words = (
            words[starts[range_ids] + tail_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - tail_offsets, 8)]
        )
        hashes[long_ranges] += segment_sums(
            hash_integers(tail_words ^ hash_integers(tail_offsets)),
            lengths_to_offsets(n_tail_words),
        )
        return hashes + lengths.astype(np.uint64)


def eight_byte_windows(data: bytes, dtype: str = "<u8", beyond: int = 0) -> np.ndarray:
    """Read eight bytes as a number at each position of zero-padded `data`, plus `beyond` more."""
    return np.ndarray(len(data) + beyond, dtype, data + bytes(beyond + 8), strides=(1,))


def iter_batches(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split string or binary arrays into batches of about `BATCH_BYTES`."""
    for column in columns:
        row_sizes = (
            pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        for rows in slices_by_weight(row_sizes, BATCH_BYTES):
            yield column[rows]
        release_memory()


def apply_in_batches(
    function: Callable[[pa.Array], pa.Array], column: Column | str, result_type: str
) -> Column:
    """Apply `function` to a string or binary column in batches of about `BATCH_BYTES`."""

    def map_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(function, iter_batches(columns))

    # Mark the UDF nondeterministic, or Spark would re-evaluate it in every filter and projection
    # that uses its result.
    return F.arrow_udf(map_batches, result_type).asNondeterministic()(column)


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a column to strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    values = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [value.decode(errors="replace") for value in values]
