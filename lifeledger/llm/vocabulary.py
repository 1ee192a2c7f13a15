"""Load a byte-level BPE vocabulary from a public tokenizer's JSON file."""

import json
import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np

NO_MERGE = np.iinfo(np.int32).max

# Bytes that tokenizer files map to their own code point. The rest map to 256 and up, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Pre-tokenizer split pattern for vocabularies with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """BPE merges stored as arrays for binary search, and the bytes of each token.

    Two tokenizer families are supported. One leaves text unchanged and attaches a space to the next
    word. The other (`marks_word_ends`) lowercases, drops whitespace and has separate end-of-word
    tokens. `joinable[a, b]` is true if any token contains byte `a` followed by byte `b`.
    """

    marks_word_ends: bool
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joinable: np.ndarray
    token_bytes: list[bytes]
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a tokenizer JSON file, raising ValueError if its configuration is unsupported."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        model = config["model"]
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab_size = max([*ids.values(), *special_ids.values()]) + 1
        _check_merge_order(merges, vocab_size)

        byte_encoder = _bytes_to_unicode()
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_encoder)}
        token_bytes = [b""] * vocab_size
        for token, token_id in ids.items():
            stem = token.removesuffix(suffix)
            token_text = token if stem == token else f"{stem} "
            token_bytes[token_id] = token_text.translate(byte_decoder).encode("latin-1")
        for token, token_id in special_ids.items():
            token_bytes[token_id] = token.encode()

        keys = merges[:, 0] * vocab_size + merges[:, 1]
        order = np.argsort(keys)
        return cls(
            marks_word_ends=bool(suffix),
            byte_ids=np.array([ids[char] for char in byte_encoder], np.int32),
            last_byte_ids=np.array(
                [ids[char + suffix] for char in byte_encoder], np.int32
            ),
            # A sentinel larger than every key keeps binary search results in bounds.
            pair_keys=np.append(keys[order], vocab_size * vocab_size),
            pair_ranks=np.append(order, NO_MERGE).astype(np.int32),
            merged_ids=merges[:, 2].astype(np.int32),
            joinable=_build_joinable_table(token_bytes),
            token_bytes=token_bytes,
            special_ids=special_ids,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or `NO_MERGE` if it has none."""
        keys = left.astype(np.int64) * len(self.token_bytes) + right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )


def _bytes_to_unicode() -> list[str]:
    extra_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in _PRINTABLE else next(extra_code_points))
        for byte in range(256)
    ]


def _build_joinable_table(token_bytes: list[bytes]) -> np.ndarray:
    table = np.zeros((256, 256), bool)
    for byte_pair in {pair for token in token_bytes for pair in pairwise(token)}:
        table[byte_pair] = True
    return table


def _check_supported(config: dict) -> None:
    model = config["model"]
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    pipeline = (
        [step["type"] for step in normalizer.get("normalizers", [normalizer]) if step],
        [split.get("pattern") for split in splits],
        byte_level.get("use_regex", True),
    )
    end_of_word_pipeline = (
        ["NFC", "Replace", "Lowercase"],
        [{"Regex": _WORD_PATTERN}],
        False,
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (model["type"], byte_level.get("type")) != ("BPE", "ByteLevel")
        or pipeline
        != (end_of_word_pipeline if model.get("end_of_word_suffix") else ([], [], True))
        or byte_level.get("add_prefix_space")
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("not a byte-level BPE tokenizer of a supported form")


def _check_merge_order(merges: np.ndarray, vocab_size: int) -> None:
    """Check that every merge is ranked after the merges that produce its inputs.

    Merging all equal pairs in a word at once is correct only if that enables no earlier merge.
    """
    ranks = np.arange(len(merges))
    producer_ranks = np.full(vocab_size, -1)
    np.maximum.at(producer_ranks, merges[:, 2], ranks)
    if (producer_ranks[merges[:, :2]] >= ranks[:, None]).any():
        raise ValueError("a merge comes before one that makes its parts")
