"""Pre-tokenize texts by character class into the words within which BPE merges are applied.

This is a vectorized equivalent of the split patterns of the two tokenizer families.
"""

import re

import numpy as np
import pyarrow as pa
from tokenizers import normalizers, pre_tokenizers

from lifeledger.llm.arrays import to_binary_array
from lifeledger.llm.texts import Texts

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Contraction suffixes (after the apostrophe) that are split into separate words.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Excludes Latin letters and common punctuation, which are stable across Unicode versions and NFC.
_NON_LATIN_PATTERN = re.compile("[^\x00-\u024f\u2010-\u2027]")


class Splitter:
    """Pre-tokenizer that matches the `tokenizers` library and caches its Unicode class lookups."""

    def __init__(self, marks_word_ends: bool):
        self._marks_word_ends = marks_word_ends
        self._classes: dict[int, int] = {}
        self._ascii = bytes(map(self._class_of, range(128))) + bytes([_UNKNOWN]) * 128

    def normalized(self, text: str) -> str:
        if not self._marks_word_ends:
            return text
        if text.isascii() or not _NON_LATIN_PATTERN.search(text):
            return text.lower()
        return normalizers.Lowercase().normalize_str(
            normalizers.NFC().normalize_str(text)
        )

    def words(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Split normalized texts into a flat word array and return it with per-text offsets."""
        data = np.frombuffer(texts.data, np.uint8)
        classes = self._byte_classes(texts)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[texts.offsets] = True
        is_boundary = is_text_start.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]
        if self._marks_word_ends:
            is_boundary[:-1] |= (classes == _NUMBER) & ~_is_continuation_byte(data)
        else:
            _join_spaces_to_words(is_boundary, data, classes == _SPACE, is_text_start)
        _split_contractions(is_boundary, data, is_text_start)

        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries)
        starts = boundaries[:-1]
        if self._marks_word_ends:
            non_space_idx = np.flatnonzero(classes[starts] != _SPACE)
            words = words.take(non_space_idx)
            starts = starts[non_space_idx]
        return words, np.searchsorted(starts, texts.offsets)

    def _byte_classes(self, texts: Texts) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = texts.classes(self._ascii).copy()
        non_ascii_idx = np.flatnonzero(classes == _UNKNOWN)
        characters = (
            np.frombuffer(texts.data, np.uint8)[non_ascii_idx].tobytes().decode()
        )
        code_points = np.frombuffer(characters.encode("utf-32-le"), "<u4")
        class_lookup = np.bincount(code_points)
        for code_point in np.flatnonzero(class_lookup).tolist():
            class_lookup[code_point] = self._class_of(code_point)
        byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        classes[non_ascii_idx] = np.repeat(class_lookup[code_points], byte_widths)
        return classes

    def _class_of(self, code_point: int) -> int:
        if code_point not in self._classes:
            split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
            samples = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
            matching_classes = (
                kind
                for prefix, kind in samples.items()
                if len(split(prefix + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matching_classes, _SPACE)
        return self._classes[code_point]


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def _join_spaces_to_words(
    is_boundary: np.ndarray,
    data: np.ndarray,
    is_whitespace: np.ndarray,
    is_text_start: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; attach a plain space to that word."""
    precedes_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    is_prefix_space = precedes_word & (data[:-1] == ord(" "))
    is_boundary[1:-1] &= ~is_prefix_space
    is_boundary[:-2] |= is_prefix_space
    other_whitespace_idx = np.flatnonzero(precedes_word & ~is_prefix_space)
    while (is_continuation := _is_continuation_byte(data[other_whitespace_idx])).any():
        other_whitespace_idx -= is_continuation
    is_boundary[other_whitespace_idx] = True


def _split_contractions(
    is_boundary: np.ndarray, data: np.ndarray, is_text_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
