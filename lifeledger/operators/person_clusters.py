"""Entity resolution: cluster lines that describe the same death across chains of corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeledger.functions.identity import (
    DEATH_KEY,
    death_year,
    has_certificate,
    is_identifiable,
)
from lifeledger.functions.names import full_name
from lifeledger.operators.components import connected_components
from lifeledger.operators.lookups import look_up
from lifeledger.operators.records import parse_records
from lifeledger.workspace import materialize

_LINK_KEYS = ("certificate", "person")


def cluster_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a `cluster_id` (the smallest connected `line_id`) and a `cluster_size`.

    Lines are linked by certificate, or by name and dates. To avoid pairwise comparison, each line
    points to the first line with its key, and creates an edge only if its two keys point to
    different lines. The graph therefore contains only corrections, not duplicates.
    """
    links = materialize(
        _build_edges(materialize(_build_link_keys(lines), "line-keys")), "first-lines"
    )
    edges = links.filter(F.col("one") != F.col("other")).drop("line_id").distinct()
    components = materialize(connected_components(edges), "components")
    assignments = look_up(
        links, components.withColumnRenamed("node", "one"), "one"
    ).select("line_id", F.coalesce("component", "one").alias("cluster_id"))
    sizes = assignments.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    multi_line_clusters = materialize(
        sizes.filter(F.col("cluster_size") > 1), "cluster-sizes"
    )
    return look_up(assignments, multi_line_clusters, "cluster_id").select(
        "line_id",
        "cluster_id",
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _build_link_keys(lines: DataFrame) -> DataFrame:
    """Build each line's `_LINK_KEYS`, null if invalid. No field contains the newline delimiter."""
    certificate_parts = (F.lit("c"), "code_lieu_deces", death_year(), "num_acte_deces")
    person_parts = (
        F.lit("p"),
        full_name(),
        F.unix_date("date_naissance"),
        F.unix_date("date_deces"),
    )
    return parse_records(lines, [*DEATH_KEY, "num_acte_deces"]).select(
        "line_id",
        F.when(has_certificate(), F.concat_ws("\n", *certificate_parts)).alias(
            "certificate"
        ),
        F.when(is_identifiable(), F.concat_ws("\n", *person_parts)).alias("person"),
        # Both keys include the year of death, so no cluster spans multiple years.
        death_year().alias("locality"),
    )


def _build_edges(line_keys: DataFrame) -> DataFrame:
    """Link each line to the first lines (`one`, `other`) sharing its keys, or to itself if none."""
    shared_keys = materialize(
        line_keys.select("line_id", F.explode(F.array(*_LINK_KEYS)).alias("key"))
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("line_id").alias("first"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
        .drop("lines"),
        "shared-keys",
    )
    joined = line_keys
    for key in _LINK_KEYS:
        joined = look_up(
            joined, shared_keys.toDF(key, f"by_{key}"), key, source=line_keys
        ).drop(key)
    return joined.select(
        "line_id",
        F.coalesce("by_certificate", "by_person", "line_id").alias("one"),
        F.coalesce("by_person", "by_certificate", "line_id").alias("other"),
        "locality",
    )
