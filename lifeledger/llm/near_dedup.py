"""Near-duplicate detection with SuperMinHash signatures, LSH banding, verification and union-find.

Documents with identical shingle sets are deduplicated first, and the rest are bucketed by signature
band. Each bucket member is compared with a single pivot, which links a large group of near
duplicates in linear time. In buckets that still contain several groups, members with too many unique
shingles are pruned. Remaining members outside the largest group are then compared with all others,
so no candidate pair is missed.
"""

import math
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    hash_integers,
    segment_sums,
)
from lifeledger.llm.set_links import confirmed_links, find_candidate_documents
from lifeledger.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from lifeledger.llm.texts import Texts, apply_in_batches
from lifeledger.operators.components import connected_components
from lifeledger.operators.lookups import look_up
from lifeledger.workspace import materialize

# Per-document overhead, in shingles, which caps the number of short texts in a block.
_ROW_SHINGLES = 128
_PIVOT_SHINGLES = 20_000


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    band_slots: int = 6,
    miss_rate: float = 1e-6,
    block_shingles: int = 200_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    Documents are linked if the Jaccard similarity of their `shingle_words`-word shingle sets is at
    least `threshold`. Words are split on ASCII whitespace, and only A to Z are lowercased.
    `component_id` is the smallest id in the connected component, and that document is kept. Enough
    bands of `band_slots` slots are used to keep the false negative rate at the threshold below
    `miss_rate`. Every link is verified against the full shingle sets, stored as 64-bit hashes.
    `block_shingles` sets the size of the verification tasks and never affects the result.

    A text with too few words is a single shingle. Null and blank texts have no shingles and are
    never linked. Rows that share an id are treated as one document with the links of all its texts.
    A row with a null id is never linked, has a null component and is kept.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("need shingle_words >= 1 and a threshold in (0, 1]")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    num_bands = compute_num_bands(threshold, band_slots, miss_rate)
    sketches = materialize(
        _compute_sketches(texts, shingle_words, num_bands, band_slots), "sketches"
    )
    unique_sketches, duplicate_links = _deduplicate_sketches(sketches)
    # Small blocks balance the load and are cheap here, since only the pivot is replicated.
    members = _get_bucket_members(unique_sketches, min(block_shingles, _PIVOT_SHINGLES))

    candidate_ids = members.select("doc_id").distinct()
    candidates = materialize(
        texts.join(candidate_ids, "doc_id", "left_semi").distinct(), "candidates"
    )
    similarity_args = {
        "shingle_words": shingle_words,
        "threshold": Fraction(threshold).limit_denominator(),
    }
    verify_links = partial(confirmed_links, texts=candidates, **similarity_args)
    pivot_groups = materialize(
        _find_components(verify_links(_assign_pivot_tiles(members))), "pivot-groups"
    )

    unresolved_members = materialize(
        _get_unresolved_members(members, pivot_groups), "open-members"
    )
    unresolved_texts = candidates.join(
        unresolved_members.select("doc_id", "node").distinct(), "doc_id"
    )
    candidate_members = unresolved_members.join(
        find_candidate_documents(unresolved_texts, **similarity_args),
        "doc_id",
        "left_semi",
    )
    remaining_links = verify_links(
        _assign_remaining_tiles(
            materialize(candidate_members, "hopeful"), block_shingles
        )
    )
    groups = _find_components(duplicate_links, pivot_groups, remaining_links)

    component = F.coalesce("component", "doc_id")
    return sketches.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents kept by `find_near_duplicate_groups`, deduplicated on id and text."""
    groups = find_near_duplicate_groups(documents, shingle_words, threshold)
    dropped = groups.filter(~F.col("kept")).select("doc_id").alias("dropped")
    join_condition = F.col("documents.doc_id") == F.col("dropped.doc_id")
    remaining = documents.alias("documents").join(dropped, join_condition, "left_anti")
    return remaining.dropDuplicates(["doc_id", "text"])


def compute_num_bands(threshold: float, band_slots: int, miss_rate: float) -> int:
    """Return the fewest bands that keep the false negative rate at `threshold` within `miss_rate`."""
    if threshold == 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_slots)))


def _compute_sketches(
    texts: DataFrame, shingle_words: int, num_bands: int, band_slots: int
) -> DataFrame:
    def sketch_batch(column: pa.Array) -> pa.Array:
        sets = build_shingle_sets(Texts.from_arrow(column), shingle_words)
        digest_parts = [
            segment_sums(hashes, sets.offsets)
            for hashes in (sets.elements, hash_integers(sets.elements))
        ]
        digests = to_binary_array(
            np.column_stack(digest_parts).ravel(), 2 * np.arange(len(column) + 1)
        )
        buckets = to_list_array(
            compute_band_keys(
                compute_signatures(sets, num_bands * band_slots), num_bands
            )
        )
        names = ["n_shingles", "digest", "buckets"]
        return pa.StructArray.from_arrays([sets.sizes, digests, buckets], names)

    return_type = "struct<n_shingles: long, digest: binary, buckets: array<long>>"
    sketched = texts.select(
        "doc_id", apply_in_batches(sketch_batch, "text", return_type).alias("sketch")
    )
    return sketched.select("doc_id", "sketch.*")


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id sketch per distinct shingle set, and links to it from its duplicates."""
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    per_set = valid_sketches.groupBy("digest", "n_shingles", "buckets").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    unique_sketches = materialize(per_set, "originals")
    duplicated_sets = unique_sketches.filter(F.col("copies") > 1).select(
        "digest", "original"
    )
    links = look_up(
        valid_sketches.select("doc_id", "digest"), duplicated_sets, "digest", "inner"
    )
    return unique_sketches.withColumnRenamed("original", "doc_id"), links.select(
        "doc_id", "original"
    )


def _get_bucket_members(unique_sketches: DataFrame, block_shingles: int) -> DataFrame:
    """Return members of non-singleton buckets, with the bucket's `pivot` and number of `blocks`."""
    weight = (F.col("n_shingles") + _ROW_SHINGLES).alias("weight")
    entries = unique_sketches.select(
        "doc_id", weight, F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"),
        F.count("*").alias("size"),
        F.ceil(F.sum("weight") / block_shingles).alias("blocks"),
    )
    shared_buckets = materialize(
        buckets.filter(F.col("size") > 1).drop("size"), "buckets"
    )
    return materialize(look_up(entries, shared_buckets, "bucket", "inner"), "members")


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign documents to tiles that each compare a pivot with one block of its bucket members."""
    pairs = (
        members.filter(F.col("doc_id") != F.col("pivot"))
        .groupBy("pivot", "doc_id")
        .agg(F.xxhash64("pivot", _block_id(F.max("blocks"))).alias("tile"))
    )
    sides = pairs.select(
        "tile", F.posexplode(F.array("pivot", "doc_id")).alias("side", "doc_id")
    )
    return sides.distinct().select(
        "tile",
        "doc_id",
        F.col("doc_id").alias("node"),
        (F.col("side") == 0).alias("left"),
        (F.col("side") == 1).alias("right"),
    )


def _assign_remaining_tiles(
    unresolved_members: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign documents to tiles that cover every cross-group pair with the same `lead`.

    For each lead, blocks of members outside the lead group are numbered first and paired with all
    blocks. The lead group's own blocks are numbered next and paired only with the outer blocks.
    """
    is_outer = F.col("node") != F.col("lead")
    sizes = unresolved_members.groupBy("lead").agg(
        F.ceil(F.sum(F.when(is_outer, F.col("weight"))) / block_shingles).alias(
            "outer"
        ),
        F.ceil(F.sum(F.when(~is_outer, F.col("weight"))) / block_shingles).alias(
            "inner"
        ),
    )
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    block_id = F.when(is_outer, _block_id(num_outer)).otherwise(
        num_outer + _block_id(num_inner)
    )
    paired_block_ids = F.sequence(
        F.lit(0), F.when(is_outer, num_outer + num_inner).otherwise(num_outer) - 1
    )
    block_counts = materialize(sizes.fillna(0).filter(num_outer > 0), "blocks")
    members_with_counts = look_up(unresolved_members, block_counts, "lead", "inner")
    return members_with_counts.select(
        "*", block_id.alias("own"), F.explode(paired_block_ids).alias("partner")
    ).select(
        F.xxhash64(
            "lead", F.least("own", "partner"), F.greatest("own", "partner")
        ).alias("tile"),
        "doc_id",
        "node",
        (F.col("own") <= F.col("partner")).alias("left"),
        (F.col("own") >= F.col("partner")).alias("right"),
    )


def _get_unresolved_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return members of buckets that contain several groups, with the largest group as `lead`.

    A large group fills a bucket in every band, so merging buckets by lead avoids repeat comparisons.
    """
    members_with_group = (
        members.filter(F.col("doc_id") != F.col("pivot"))
        .join(groups, F.col("doc_id") == F.col("node"), "left")
        .select(
            "bucket",
            "doc_id",
            "weight",
            F.coalesce("component", "doc_id").alias("node"),
        )
    )
    largest_groups = (
        members_with_group.groupBy("bucket", "node")
        .count()
        .groupBy("bucket")
        .agg(
            F.min_by("node", F.struct(-F.col("count"), "node")).alias("lead"),
            F.count("*").alias("groups"),
        )
    )
    unresolved_buckets = materialize(
        largest_groups.filter(F.col("groups") > 1).drop("groups"), "leads"
    )
    return (
        look_up(
            members_with_group, unresolved_buckets, "bucket", "inner", source=members
        )
        .drop("bucket")
        .distinct()
    )


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _find_components(*links: DataFrame) -> DataFrame:
    """Find connected components, using the second endpoint for locality as many edges share it."""
    edges = reduce(DataFrame.union, links).toDF("one", "other")
    return connected_components(edges.withColumn("locality", F.col("other")))
