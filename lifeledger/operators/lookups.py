"""Skew-aware joins between a large DataFrame and a stored lookup table with one row per key.

Adaptive query execution (AQE) also splits skewed partitions, but detects them by compressed size.
Duplicate records compress to almost nothing, so AQE misses that skew until it is extreme.
"""

import re
from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeledger.functions.identity import fingerprint
from lifeledger.sources.filesystem import Location

# Upper bound on both the number of hot keys and the salt buckets per key. Any remaining skew is
# left to AQE.
MAX_SALT_BUCKETS = 1000
# Matches types that Spark cannot hash, at any nesting depth.
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


def look_up(
    df: DataFrame,
    lookup_table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_table` with an inner, left, semi or anti join. Key types must match.

    Spark broadcasts `lookup_table` if its files fit the session's broadcast threshold. Otherwise,
    hot keys are salted and their lookup rows are replicated for every salt. Hot keys are detected
    in `df`, or in `source` if given, which should have the same keys and be cheaper to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(2 * num_partitions, MAX_SALT_BUCKETS)
    key_source = df if source is None else source
    hot_keys = (
        []
        if _fits_broadcast(lookup_table)
        else _find_hot_keys(key_source, keys, num_buckets)
    )
    if not hot_keys:
        return df.join(lookup_table, keys, how)

    num_salts = F.when(fingerprint(*keys).isin(hot_keys), num_buckets).otherwise(1)
    # Unlike a random salt, a hash is stable across task retries. Row content distributes the rows
    # of one partition, and the partition ID distributes duplicates of one row.
    hashable_columns = [
        name for name, dtype in df.dtypes if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_columns)
    salted = df.withColumn(
        "salt",
        F.when(num_salts > 1, F.pmod(row_hash, num_salts).cast("int")).otherwise(0),
    )
    replicated = lookup_table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def _find_hot_keys(df: DataFrame, keys: Sequence[str], num_buckets: int) -> list[int]:
    """Return fingerprints of keys in over 1/`num_buckets` of rows, using a fixed-size sketch."""
    top_keys = F.call_function("approx_top_k", "fingerprint", F.lit(num_buckets))
    candidates, total = (
        df.select(fingerprint(*keys)).agg(top_keys, F.count("*")).first()
    )
    return [key for key, count in candidates if count > total / num_buckets]


def _fits_broadcast(table: DataFrame) -> bool:
    spark = table.sparkSession
    threshold = _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    file_sizes = (Location(spark, unquote(uri)).size() for uri in table.inputFiles())
    return all(total_bytes <= threshold for total_bytes in accumulate(file_sizes))


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size setting, such as `10MB` or `-1`, into bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
