"""Partition documents into bounded-size shards and give each the corpus-wide counts of its keys.

The texts are shuffled once, and every pass over the shards reuses that exchange. Keys are sent in
packed blocks to reducers (the `keeper` column), which aggregate over progressively wider ranges of
shards. The totals return along the same path (a butterfly network). Even a hot key that occurs in
every document therefore sends only a bounded number of entries to any reducer.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lifeledger.llm.arrays import (
    to_binary_array,
    changes,
    find,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    find_runs,
)
from lifeledger.llm.texts import ROW_BYTES, Texts
from lifeledger.operators.lookups import look_up
from lifeledger.workspace import materialize

SHARD_BYTES = 4 << 20
_TASK_BYTES = 128 << 20
# Maximum number of blocks that one shard or reducer sends or receives per aggregation round.
_MOST_PARTNERS = 8192
_ENTRY_BYTES = 24
_QUESTIONS = "keeper int, block binary, sender int"
_ANSWERS = "shard int, block binary"


class Tally(NamedTuple):
    """64-bit keys, each with a count and a label. Counts aggregate by sum and labels by minimum."""

    keys: np.ndarray
    counts: np.ndarray
    labels: np.ndarray

    @classmethod
    def from_blocks(cls, blocks: pa.Table) -> "Tally":
        """Deserialize the blocks that `Shards.tally` sent to a shard, sorting entries by key."""
        entries, _ = _unpack(blocks)
        return entries.take(np.argsort(entries.keys))

    def take(self, rows: np.ndarray) -> "Tally":
        return Tally(*(column[rows] for column in self))

    def summed(self) -> tuple["Tally", np.ndarray]:
        """Aggregate by key, returning the result and each input entry's index in it."""
        order = np.argsort(self.keys)
        keys, counts, labels = self.take(order)
        is_group_start = changes(keys)
        starts = np.flatnonzero(is_group_start)
        inverse = np.empty(len(order), np.int64)
        inverse[order] = np.cumsum(is_group_start) - 1
        totals = np.add.reduceat(counts, starts), np.minimum.reduceat(labels, starts)
        return Tally(keys[starts], *totals), inverse

    def look_up(self, keys: np.ndarray) -> "Tally":
        """Look up `keys` in this tally, which must be sorted. Missing keys get count and label 0."""
        found, indices = find(self.keys, keys)
        counts, labels = np.zeros((2, len(keys)), np.int64)
        counts[found], labels[found] = self.counts[indices], self.labels[indices]
        return Tally(keys, counts, labels)


class Shards:
    """Documents partitioned into shards of about `shard_bytes` of text.

    A shard is an Arrow table of `doc_id`, `text` and `row_key`, a hash of both. It is sorted by
    that key, so a retried task sees the same table and duplicate rows are adjacent. Shards are
    assigned to tasks round-robin. The task count is the session's shuffle partition count,
    increased if each task would otherwise hold over 128 MB.

    A `row_key` is skewed if its duplicate rows would fill a shard. Only one row per skewed key is
    sharded, and `annotate` copies its result to all the duplicates.
    """

    def __init__(self, documents: DataFrame, shard_bytes: int = SHARD_BYTES):
        rows = documents.select(
            F.xxhash64("doc_id", "text").alias("row_key"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("text").cast("string").alias("text"),
            F.struct("*").dropFields("text").alias("others"),
        )
        total_bytes, skewed_keys = _measure_size_and_skew(rows, shard_bytes)
        self._columns = documents.columns
        self._rows = rows
        self._piles = skewed_keys
        if skewed_keys is not None:
            deduplicated = look_up(rows, skewed_keys, "row_key", "semi").dropDuplicates(
                ["row_key"]
            )
            rows = look_up(rows, skewed_keys, "row_key", "anti").union(deduplicated)

        spark = documents.sparkSession
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.count = max(
            math.ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
        )
        self._tasks = min(
            max(math.ceil(total_bytes / _TASK_BYTES), partitions), self.count
        )
        self._shards = self.dealt(rows.select(self.shard_of("row_key"), "*"), "shard")

    def shard_of(self, row_key: Column | str) -> Column:
        return F.pmod(row_key, F.lit(self.count)).cast("int").alias("shard")

    def addressed(self, doc_attributes: DataFrame) -> DataFrame:
        """Join `doc_attributes` (one row per `doc_id`) to each `shard` that contains that ID."""
        doc_shards = self._rows.select(self.shard_of("row_key"), "doc_id").distinct()
        return doc_shards.join(doc_attributes, "doc_id")

    def dealt(self, rows: DataFrame, number: str) -> GroupedData:
        """Partition and group `rows` by a dense int column. Hashing would load tasks unevenly."""
        return rows.repartitionById(self._tasks, number).groupBy(number)

    def apply(
        self,
        function: Callable[..., pa.Table],
        schema: StructType | str,
        *side_inputs: DataFrame
    ) -> DataFrame:
        """Apply `function` to each shard, optionally cogrouped with one side input on `shard`."""
        if not side_inputs:
            return self._shards.applyInArrow(
                lambda rows: function(_sort_by_row_key(rows)), schema
            )
        (side_input,) = side_inputs
        return self._shards.cogroup(self.dealt(side_input, "shard")).applyInArrow(
            lambda rows, side_rows: function(_sort_by_row_key(rows), side_rows), schema
        )

    def tally(
        self,
        build_entries: Callable[..., Tally],
        min_count: int,
        *side_inputs: DataFrame
    ) -> DataFrame:
        """Aggregate entries across shards and send each shard its keys that reach `min_count`."""
        n_rounds = max(1, math.ceil(math.log(self.count, _MOST_PARTNERS)))
        fan_out = math.ceil(self.count ** (1 / n_rounds))

        def build_requests(rows: pa.Table, *side_tables: pa.Table) -> pa.Table:
            return _build_count_requests(
                build_entries(rows, *side_tables), rows["shard"][0], fan_out
            )

        return self._answers(
            self.apply(build_requests, _QUESTIONS, *side_inputs),
            min_count,
            fan_out,
            fan_out,
        )

    def annotate(
        self, function: Callable[..., pa.Table], schema: str, side_input: DataFrame
    ) -> DataFrame:
        """Like `apply`, for a function that returns one row per document. See `as_documents`."""

        def annotate_shard(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            annotations = function(rows, side_rows)
            release_memory()
            keyed = annotations.append_column("row_key", rows["row_key"])
            return keyed.append_column("others", rows["others"])

        passthrough = self._rows.select("row_key", "others")
        output_schema = StructType([*StructType.fromDDL(schema), *passthrough.schema])
        annotated = self.apply(annotate_shard, output_schema, side_input)
        if self._piles is not None:
            annotated = _restore_skewed_rows(annotated, self._piles, passthrough)
        return annotated.drop("row_key")

    def as_documents(self, annotated: DataFrame) -> DataFrame:
        """Restore the input columns except the original text; annotations add or replace columns."""
        columns = {
            name.lower(): F.col("others")[name].alias(name) for name in self._columns
        }
        columns.update({name: F.col(name) for name in annotated.drop("others").columns})
        if "text" not in annotated.columns:
            del columns["text"]
        return annotated.select(*columns.values())

    def _answers(
        self, requests: DataFrame, min_count: int, group_size: int, fan_out: int
    ) -> DataFrame:
        """Return totals to the senders of `requests`. Each reducer covers `group_size` shards."""

        def build_responses(blocks: pa.Table) -> pa.Table:
            entries, sizes = _unpack(blocks)
            totals, inverse = entries.summed()
            return _build_count_responses(
                totals.take(inverse),
                np.repeat(blocks["sender"].to_numpy(), sizes),
                min_count,
            )

        def forward_requests(blocks: pa.Table) -> pa.Table:
            entries, _ = _unpack(blocks)
            return _build_count_requests(
                entries, blocks["keeper"][0], group_size * fan_out
            )

        def relay_responses(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            entries, sizes = _unpack(blocks)
            totals = Tally.from_blocks(responses).look_up(entries.keys)
            return _build_count_responses(
                totals, np.repeat(blocks["sender"].to_numpy(), sizes), min_count
            )

        reducers = self.dealt(requests, "keeper")
        if group_size >= self.count:
            return reducers.applyInArrow(build_responses, _ANSWERS)
        forwarded = reducers.applyInArrow(forward_requests, _QUESTIONS)
        totals = self._answers(forwarded, min_count, group_size * fan_out, fan_out)
        return reducers.cogroup(self.dealt(totals, "shard")).applyInArrow(
            relay_responses, _ANSWERS
        )


def truncate_keys(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Truncate keys to take four bytes in a block. Use where a rare collision only adds work."""
    return _assign_buckets(keys, n_shards) << np.uint64(32) | keys & np.uint64(
        0xFFFFFFFF
    )


def _measure_size_and_skew(
    rows: DataFrame, shard_bytes: int
) -> tuple[int, DataFrame | None]:
    """Return the total bytes to shard and the skewed `row_key` values (None if there are none)."""
    row_bytes = F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + ROW_BYTES
    sizes = (
        rows.select("row_key", row_bytes.alias("weight"))
        .groupBy("row_key")
        .agg(F.max("weight").alias("once"), F.sum("weight").alias("together"))
    )
    is_skewed = F.col("together") - F.col("once") > shard_bytes
    sharded_bytes = F.when(is_skewed, F.col("once")).otherwise(F.col("together"))
    total_bytes, has_skew = sizes.agg(
        F.zeroifnull(F.sum(sharded_bytes)), F.bool_or(is_skewed)
    ).first()
    return total_bytes, (
        materialize(sizes.filter(is_skewed).select("row_key"), "piles")
        if has_skew
        else None
    )


def _restore_skewed_rows(
    annotated: DataFrame, skewed_keys: DataFrame, rows: DataFrame
) -> DataFrame:
    """Expand the single annotated row of each skewed key to all `rows` with that key."""
    materialized = materialize(annotated, "annotated")
    results = materialize(
        materialized.drop("others").join(skewed_keys, "row_key", "semi"), "pile-results"
    )
    restored = look_up(rows, results, "row_key", "inner")
    return materialized.join(skewed_keys, "row_key", "anti").unionByName(restored)


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (keys >> np.uint64(32)) % np.uint64(n_buckets)


def _build_count_requests(
    entries: Tally, sender: pa.Scalar, group_size: int
) -> pa.Table:
    """Pre-aggregate entries and pack one block per reducer in the sender's group of shards."""
    partial_totals, _ = entries.summed()
    first_reducer = sender.as_py() // group_size * group_size
    blocks = _pack(
        partial_totals,
        first_reducer + _assign_buckets(partial_totals.keys, group_size),
        "keeper",
    )
    return blocks.append_column("sender", pa.repeat(sender, len(blocks)))


def _build_count_responses(
    totals: Tally, senders: np.ndarray, min_count: int
) -> pa.Table:
    is_frequent = totals.counts >= min_count
    return _pack(totals.take(is_frequent), senders[is_frequent], "shard")


def _sort_by_row_key(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("row_key", "ascending"), ("doc_id", "ascending")])


def _pack(entries: Tally, destinations: np.ndarray, name: str) -> pa.Table:
    """Serialize one block per destination, split into byte planes so that unused bytes compress."""
    order = np.argsort(destinations, kind="stable")
    starts, sizes = find_runs(changes(destinations[order]))
    positions, stride = _compute_byte_layout(sizes)
    data = np.zeros(len(order) * _ENTRY_BYTES, np.uint8)
    for first_plane, column in zip(range(0, _ENTRY_BYTES, 8), entries.take(order)):
        values = column.astype("<u8")
        for byte in range(-(-int(values.max(initial=0)).bit_length() // 8)):
            data[positions + (first_plane + byte) * stride] = values.view(np.uint8)[
                byte::8
            ]
    blocks = to_binary_array(data, _ENTRY_BYTES * lengths_to_offsets(sizes))
    return pa.table(
        {name: destinations[order[starts]].astype(np.int32), "block": blocks}
    )


def _unpack(blocks: pa.Table) -> tuple[Tally, np.ndarray]:
    """Deserialize all blocks, returning their entries and the entry count of each block."""
    data, offsets = Texts.from_arrow(blocks["block"])
    data = np.frombuffer(data, np.uint8)
    sizes = np.diff(offsets) // _ENTRY_BYTES
    positions, stride = _compute_byte_layout(sizes)
    matrix = np.empty((len(positions), _ENTRY_BYTES), np.uint8)
    for plane in matrix.T:
        plane[:] = data[positions]
        positions += stride
    keys, counts, labels = matrix.view("<i8").T
    return Tally(keys.astype(np.uint64), counts, labels), sizes


def _compute_byte_layout(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-byte offset and byte stride of each entry in the concatenated blocks."""
    return concat_ranges(
        _ENTRY_BYTES * lengths_to_offsets(sizes)[:-1], sizes
    ), np.repeat(sizes, sizes)
