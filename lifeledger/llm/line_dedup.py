"""Boilerplate line removal by template mining with a fixed-depth parse tree, as in log parsers.

The tree branches on a line's token count and then on its leading tokens. Within a leaf, the token at
each position is either part of the template or a variable field. This depends on its document
frequency at that position rather than on input order, so a skewed leaf never has to be processed in
a single task. Leaves, tokens and templates are each counted over the whole corpus.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeledger.llm.arrays import (
    to_binary_array,
    changes,
    find,
    hash_integers,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from lifeledger.llm.shards import SHARD_BYTES, Shards, Tally
from lifeledger.llm.texts import Texts
from lifeledger.workspace import materialize

# Template placeholders for a token containing a digit, and for any other variable field.
_NUMBER, _WILDCARD = np.uint64(1), np.uint64(2)
# With fewer fixed tokens than this, a wildcard would match ordinary short sentences.
_MIN_FIXED_TOKENS = 4
# Thresholds for fixed text too long to repeat by chance: a byte length, or a multi-token phrase.
_LONG_BYTES = 32
_PHRASE_TOKENS, _PHRASE_BYTES = 3, 16
_IS_DIGIT = bytes(byte in b"0123456789" for byte in range(256))
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class TemplateRules:
    """Settings for extracting templates and dropping the lines that match them.

    Lines are tokenized on whitespace, and the first `depth` tokens select the leaf. A token with a
    digit is a variable field. The top `fixed_share` of a line's tokens by support (at least four)
    are fixed if each occurs in `min_documents` documents. Any other token is then a field if it
    occurs in fewer documents or has under half their support. A line that would be mostly fields is
    matched verbatim, so rows of numbers don't collapse into one template.

    A line is dropped if it or its template occurs in two documents and is too long to repeat by
    chance: its fixed tokens total at least 32 bytes, or 16 bytes across three or more tokens. Only
    the 32-byte rule applies to templates with a wildcard, since their fixed tokens are common ones.
    Shorter lines are dropped once they occur in `min_documents` documents. With `keep_first`, the
    document with the smallest id keeps the line or template, so one copy of heavily duplicated text
    is retained.
    """

    min_documents: int = 10
    depth: int = 2
    fixed_share: float = 0.7
    keep_first: bool = True

    def __post_init__(self):
        if self.min_documents < 2 or self.depth < 1 or not 0 < self.fixed_share <= 1:
            raise ValueError(
                "need min_documents >= 2, depth >= 1 and fixed_share in (0, 1]"
            )


def drop_template_lines(
    documents: DataFrame,
    rules: TemplateRules = TemplateRules(),
    *,
    shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove boilerplate lines from `text` and add the `n_lines` and `n_dropped` counts.

    Lines are removed with their trailing newline. Blank lines are kept and not counted, and null and
    empty texts are unchanged. Duplicate rows count as one document and get identical results; rows
    that share only an id count separately. A row with a null id never qualifies for `keep_first`.
    """
    tree = _TemplateTree(rules)
    shards = Shards(documents, shard_bytes)
    return shards.as_documents(tree.clean(shards))


def strip_template_lines(
    documents: DataFrame,
    rules: TemplateRules = TemplateRules(),
    *,
    copies: DataFrame | None = None
) -> DataFrame:
    """Like `drop_template_lines`, but omit the counts and documents whose lines were all dropped.

    `copies` maps each near duplicate's `doc_id` to the id of its `original`. Near duplicates aren't
    counted and keep any line their original may keep, so they aren't reduced to their differences.
    """
    tree = _TemplateTree(rules)
    shards = Shards(documents)
    should_keep = (F.col("n_dropped") == 0) | (F.col("n_dropped") < F.col("n_lines"))
    remaining = tree.clean(shards, copies).filter(should_keep)
    return shards.as_documents(remaining.drop("n_lines", "n_dropped"))


class _LineTokens(NamedTuple):
    """The tokens of a set of lines, stored as flat arrays with per-line offsets."""

    lines: np.ndarray
    positions: np.ndarray
    literal: np.ndarray
    masked: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        return hash_integers(tokens ^ hash_integers(self.positions))

    def line_keys(self, tokens: np.ndarray) -> np.ndarray:
        return segment_sums(self.keys(tokens), self.offsets)

    def are_long(self, tokens: np.ndarray) -> np.ndarray:
        """Return a mask of the lines whose fixed `tokens` are too long to repeat by chance."""
        is_wildcard = tokens == _WILDCARD
        is_fixed = ~is_wildcard & (tokens != _NUMBER)
        n_bytes = segment_sums(self.lengths * is_fixed, self.offsets)
        is_phrase = (segment_sums(is_fixed, self.offsets) >= _PHRASE_TOKENS) & (
            n_bytes >= _PHRASE_BYTES
        )
        return (n_bytes >= _LONG_BYTES) | (
            is_phrase & (segment_sums(is_wildcard, self.offsets) == 0)
        )


class _Lines:
    """The non-blank lines of a shard and their leaf keys.

    A document mapped to an `original` in `side_input` takes that id and is excluded from counts.
    """

    def __init__(self, shard: pa.Table, depth: int, side_input: pa.Table | None = None):
        self.texts = Texts.from_arrow(shard["text"])
        self.ids = shard["doc_id"].fill_null(_NO_ID).to_numpy()
        self._counted = changes(shard["row_key"].to_numpy(), self.ids)
        self._copied = np.zeros(len(shard), bool)
        if side_input is not None and "original" in side_input.column_names:
            copies = (
                side_input.select(["doc_id", "original"]).drop_null().sort_by("doc_id")
            )
            self._copied, match_idx = find(copies["doc_id"].to_numpy(), self.ids)
            self.ids = self.ids.copy()
            self.ids[self._copied] = copies["original"].to_numpy()[match_idx]
        self._tokens = self.texts.tokens()
        digits = np.flatnonzero(self.texts.classes(_IS_DIGIT).view(bool))
        self._has_digit = np.zeros(len(self._tokens.starts), bool)
        self._has_digit[np.searchsorted(self._tokens.ends, digits, "right")] = True

        newlines = np.flatnonzero(np.frombuffer(self.texts.data, np.uint8) == ord("\n"))
        bounds = np.union1d(newlines + 1, self.texts.offsets)
        first_tokens = np.searchsorted(self._tokens.starts, bounds)
        non_blank = np.flatnonzero(np.diff(first_tokens))
        self.starts = bounds[non_blank]
        self.ends = bounds[non_blank + 1]
        self._first_tokens = first_tokens[non_blank]
        self.sizes = np.diff(first_tokens)[non_blank]
        self.rows = np.searchsorted(self.texts.offsets, self.starts, "right") - 1
        prefixes = self.cells(np.arange(len(non_blank)), depth)
        self.leaves = hash_integers(
            prefixes.line_keys(prefixes.masked) ^ hash_integers(self.sizes, seed=1)
        )

    def cells(self, line_idx: np.ndarray, max_tokens: int | None = None) -> _LineTokens:
        """Return the tokens of the given lines, optionally only the first `max_tokens` of each."""
        sizes = self.sizes[line_idx].clip(max=max_tokens)
        token_idx = concat_ranges(self._first_tokens[line_idx], sizes)
        starts = self._tokens.starts[token_idx]
        ends = self._tokens.ends[token_idx]
        literal = self.texts.hashes(starts, ends)
        masked = np.where(self._has_digit[token_idx], _NUMBER, literal)
        coordinates = np.repeat(line_idx, sizes), concat_ranges(0, sizes)
        return _LineTokens(
            *coordinates, literal, masked, ends - starts, lengths_to_offsets(sizes)
        )

    def token_keys(self, line_tokens: _LineTokens) -> np.ndarray:
        return line_tokens.keys(line_tokens.masked) ^ self.leaves[line_tokens.lines]

    def in_common_leaves(self, frequent_keys: Tally) -> np.ndarray:
        """Return indices of lines whose leaf has enough documents to infer wildcards."""
        return np.flatnonzero(frequent_keys.look_up(self.leaves).counts)

    def per_document(self, keys: np.ndarray, line_idx: np.ndarray) -> Tally:
        """Return one entry per distinct (key, document) pair, labelled with the document id."""
        rows = self.rows[line_idx]
        _, unique_idx = np.unique(keys ^ hash_integers(rows), return_index=True)
        unique_idx = unique_idx[self._counted[rows[unique_idx]]]
        # Emit near duplicates with count 0, since a shard only receives totals for keys it emitted.
        is_original = ~self._copied[rows[unique_idx]]
        ids = self.ids[rows[unique_idx]]
        return Tally(
            keys[unique_idx],
            is_original.astype(np.int64),
            np.where(is_original, ids, _NO_ID),
        )


@dataclass(frozen=True)
class _TemplateTree:
    """Runs four passes over each shard, feeding the frequent keys from each pass into the next."""

    rules: TemplateRules

    def clean(self, shards: Shards, copies: DataFrame | None = None) -> DataFrame:
        if copies is not None:
            id_columns = (F.col(name).cast("long") for name in ("doc_id", "original"))
            copies = materialize(
                shards.addressed(copies.select(*id_columns).distinct()), "copies"
            )

        def with_copies(keys: DataFrame) -> DataFrame:
            return (
                keys
                if copies is None
                else keys.unionByName(copies, allowMissingColumns=True)
            )

        min_documents = self.rules.min_documents
        leaves = shards.tally(self.count_leaves, min_documents)
        tokens = shards.tally(self.count_tokens, min_documents, with_copies(leaves))
        templates = shards.tally(self.count_templates, 2, with_copies(tokens))
        schema = "text string, n_lines long, n_dropped long"
        return shards.annotate(
            self.drop_lines, schema, with_copies(tokens.union(templates))
        )

    def count_leaves(self, shard: pa.Table) -> Tally:
        lines = _Lines(shard, self.rules.depth)
        return lines.per_document(lines.leaves, np.arange(len(lines.leaves)))

    def count_tokens(self, shard: pa.Table, side_input: pa.Table) -> Tally:
        """Count tokens in frequent leaves and re-emit those leaves, as later passes need both."""
        lines = _Lines(shard, self.rules.depth, side_input)
        candidate_idx = lines.in_common_leaves(Tally.from_blocks(side_input))
        line_tokens = lines.cells(candidate_idx)
        keys = np.concatenate(
            [lines.token_keys(line_tokens), lines.leaves[candidate_idx]]
        )
        return lines.per_document(
            keys, np.concatenate([line_tokens.lines, candidate_idx])
        )

    def count_templates(self, shard: pa.Table, side_input: pa.Table) -> Tally:
        lines = _Lines(shard, self.rules.depth, side_input)
        templates, line_idx, _ = self._templates(lines, Tally.from_blocks(side_input))
        return lines.per_document(templates, line_idx)

    def drop_lines(self, shard: pa.Table, side_input: pa.Table) -> pa.Table:
        lines = _Lines(shard, self.rules.depth, side_input)
        frequent_keys = Tally.from_blocks(side_input)
        templates, line_idx, min_counts = self._templates(lines, frequent_keys)
        _, doc_counts, first_id = frequent_keys.look_up(templates)
        ids = lines.ids[lines.rows[line_idx]]
        keep_as_first = (ids == first_id) & (ids != _NO_ID) & self.rules.keep_first
        dropped = np.unique(line_idx[(doc_counts >= min_counts) & ~keep_as_first])

        data, offsets = lines.texts
        lengths = (lines.ends - lines.starts)[dropped]
        n_dropped = np.bincount(lines.rows[dropped], minlength=len(shard))
        cleaned_texts = to_binary_array(
            np.delete(
                np.frombuffer(data, np.uint8),
                concat_ranges(lines.starts[dropped], lengths),
            ),
            offsets - lengths_to_offsets(lengths)[lengths_to_offsets(n_dropped)],
        )
        nullable_idx = pa.array(
            np.arange(len(shard)), mask=shard["text"].is_null().to_numpy()
        )
        return pa.table(
            {
                "text": cleaned_texts.view(pa.string()).take(nullable_idx),
                "n_lines": np.bincount(lines.rows, minlength=len(shard)),
                "n_dropped": n_dropped,
            }
        )

    def _templates(self, lines: _Lines, frequent_keys: Tally) -> tuple[np.ndarray, ...]:
        """Return template keys, their line indices, and the document count at which each is dropped.

        A line with fields also gets a verbatim key, as it may be long while its template isn't.
        """
        all_idx = np.arange(len(lines.sizes))
        line_tokens = lines.cells(all_idx)
        candidate_idx = lines.in_common_leaves(frequent_keys)
        tokens = line_tokens.masked.copy()
        token_idx = concat_ranges(
            line_tokens.offsets[candidate_idx], lines.sizes[candidate_idx]
        )
        tokens[token_idx[self._wildcards(lines, candidate_idx, frequent_keys)]] = (
            _WILDCARD
        )
        n_fields = segment_sums(
            (tokens == _NUMBER) | (tokens == _WILDCARD), line_tokens.offsets
        )
        tokens = np.where(
            (2 * n_fields > lines.sizes)[line_tokens.lines], line_tokens.literal, tokens
        )

        templated_idx = np.flatnonzero((n_fields > 0) & (2 * n_fields <= lines.sizes))
        verbatim = lines.cells(templated_idx)
        keys = np.concatenate(
            [line_tokens.line_keys(tokens), verbatim.line_keys(verbatim.literal)]
        )
        is_long = np.concatenate(
            [line_tokens.are_long(tokens), verbatim.are_long(verbatim.literal)]
        )
        min_counts = np.where(is_long, 2, self.rules.min_documents)
        return (
            hash_integers(keys, seed=2),
            np.concatenate([all_idx, templated_idx]),
            min_counts,
        )

    def _wildcards(
        self, lines: _Lines, candidate_idx: np.ndarray, frequent_keys: Tally
    ) -> np.ndarray:
        """Return a mask of the candidate lines' tokens that have too little support to be fixed."""
        line_tokens = lines.cells(candidate_idx)
        sizes = lines.sizes[candidate_idx]
        support = frequent_keys.look_up(lines.token_keys(line_tokens)).counts
        segment_idx = segment_ids(sizes)
        n_fixed = (
            np.ceil(self.rules.fixed_share * sizes)
            .astype(np.int64)
            .clip(_MIN_FIXED_TOKENS, sizes)
        )
        sorted_support = support[np.lexsort((-support, segment_idx))]
        min_fixed_support = sorted_support[line_tokens.offsets[:-1] + n_fixed - 1]
        return 2 * support < min_fixed_support[segment_idx]
