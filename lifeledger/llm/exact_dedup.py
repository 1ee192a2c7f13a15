"""Exact deduplication that keeps hot keys out of the shuffle, using only DataFrame functions.

A Misra-Gries summary finds candidate heavy hitters, and an exact aggregation verifies them and
selects the row to keep for each. The result has at most one row per counter, so it is broadcast and
matching rows are resolved map-side. Every other digest has less than one partition's share of the
rows and is shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.workspace import materialize

# Maximum number of counters supported by `freqItems`, Spark's Misra-Gries implementation.
MAX_COUNTERS = 10_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def exact_copy_groups(documents: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the SHA-256 `digest` for each input row.

    Texts are duplicates if they match after ASCII lowercasing; null is treated as empty. Each group
    keeps the row with the largest id, with null ids ranked last. Repeated rows are all counted, but
    only one is kept. A digest is a heavy hitter if it covers more than `1 / counters` of the rows,
    which affects the query plan but never the result.
    """
    digests = _compute_digests(documents)
    joined_df = digests.join(
        F.broadcast(heavy_hitters(digests, counters)), "digest", "left"
    )
    is_heavy_hitter = F.col("group_size").isNotNull()
    digest_window = Window.partitionBy("digest")
    infrequent_df = joined_df.filter(~is_heavy_hitter).withColumns(
        {
            "winner": F.max("entry").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return (
        joined_df.filter(is_heavy_hitter)
        .unionByName(infrequent_df)
        .select(
            "entry.doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("entry.row") == F.col("winner.row")).alias("kept"),
            "digest",
        )
    )


def drop_exact_copies(documents: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Deduplicate documents, returning the rows that `exact_copy_groups` keeps.

    Heavy-hitter duplicates are filtered out before any text is shuffled.
    """
    heavy_hitters_df = F.broadcast(heavy_hitters(_compute_digests(documents), counters))
    hashed_df = documents.select(
        "doc_id", text_digest("text"), F.struct("*").alias("document")
    )
    is_candidate = F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(
        F.col("winner.doc_id")
    )
    dedup_window = Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    return (
        hashed_df.join(heavy_hitters_df, "digest", "left")
        .filter(is_candidate)
        .withColumn("place", F.row_number().over(dedup_window))
        .filter(F.col("place") == 1)
        .select("document.*")
    )


def heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact `group_size` and max `entry` for digests in over `1 / counters` of rows."""
    if not 1 <= counters <= MAX_COUNTERS:
        raise ValueError(f"counters must lie between 1 and {MAX_COUNTERS}")
    # `freqItems` compares binary values by identity, so hash each digest to a numeric key.
    keyed_df = digests.withColumn("key", F.xxhash64("digest"))
    summary = keyed_df.freqItems(["key"], 1 / counters)
    candidate_keys = summary.select(F.explode("key_freqItems").alias("key"))
    verified_df = (
        keyed_df.join(F.broadcast(candidate_keys), "key", "left_semi")
        .groupBy("digest")
        .agg(F.max("entry").alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, digests.count() / counters))
    )
    # The summary depends on merge order, so materialize to give all readers the same result.
    return materialize(verified_df, "heavy-hitters")


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 `digest` of the ASCII-lowercased text, treating null as empty."""
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )
    return F.unhex(F.sha2(lowercased, 256)).alias("digest")


def _compute_digests(documents: DataFrame) -> DataFrame:
    """Materialize each row's `digest` and an `entry` of `doc_id` plus a tie-breaking row id."""
    entry = F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias(
        "entry"
    )
    return materialize(documents.select(text_digest("text"), entry), "digests")
