"""Array and regex column expressions that scale linearly on very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def running_totals(values: Column) -> Column:
    """Return the prefix sums of a non-empty integer array.

    Appending copies the array, so prefix sums are computed within blocks and across block totals.
    """

    def prefix_sums(numbers: Column, initial: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(initial).cast("array<long>"),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(numbers, start, _BLOCK_SIZE))

    def accumulate_blocks(blocks: Column) -> Column:
        block_offsets = prefix_sums(
            F.transform(blocks, lambda block: total(block).cast("long")), F.lit(0)
        )
        return F.zip_with(
            blocks,
            F.slice(block_offsets, 1, F.size(blocks)),
            lambda block, offset: F.slice(prefix_sums(block, offset), 2, _BLOCK_SIZE),
        )

    return F.flatten(let(let(values, split_into_blocks), accumulate_blocks))


def regex_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as `match` and exclusive `end` in code points."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        span_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        end_offsets = F.when(
            F.size(matches) > 0, running_totals(span_lengths)
        ).otherwise(F.array())
        return F.zip_with(
            matches,
            end_offsets,
            lambda match, end: F.struct(match.alias("match"), end.alias("end")),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)
