"""Overlap between published files, and delays between death and publication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.functions.files import file_year
from lifeledger.functions.fixed_width import FIELD_POSITIONS
from lifeledger.functions.identity import DEATH_KEY, death_year, fingerprint
from lifeledger.functions.places import departement, has_place
from lifeledger.operators.records import parse_records

RECORD_LENGTH = max(end for _, end in FIELD_POSITIONS.values())


def file_overlap(lines: DataFrame) -> DataFrame:
    """Count the distinct lines in each file and in both, for every pair of overlapping files.

    To avoid a self-join, each distinct line is reduced to the set of files that contain it. The few
    resulting sets are counted, and only those are exploded into file pairs.
    """
    file_sets = (
        lines.select(
            "file_name",
            F.rtrim(F.substring("value", 1, RECORD_LENGTH)).alias("content"),
        )
        .groupBy(fingerprint("content"), "content")
        .agg(F.sort_array(F.collect_set("file_name")).alias("files"))
        .groupBy("files")
        .agg(F.count_if(F.col("content") != "").alias("contents"))
        .filter(F.col("contents") > 0)
    )
    overlap_matrix = (
        file_sets.withColumn("file_a", F.explode("files"))
        .withColumn("file_b", F.explode("files"))
        .groupBy("file_a", "file_b")
        .agg(F.sum("contents").alias("shared"))
    )
    # A file's maximum overlap is with itself, which equals its distinct line count.
    return overlap_matrix.select(
        "file_a",
        "file_b",
        F.max("shared").over(Window.partitionBy("file_a")).alias("contents_a"),
        F.max("shared").over(Window.partitionBy("file_b")).alias("contents_b"),
        "shared",
    ).filter(F.col("file_a") < F.col("file_b"))


def filter_yearly_lines(lines: DataFrame) -> DataFrame:
    """Keep only lines from yearly files and add their `file_year`."""
    return lines.withColumn("file_year", file_year()).filter(
        F.col("file_year").isNotNull()
    )


def registration_delays(lines: DataFrame) -> DataFrame:
    """Count deaths by department, death year and years until first appearance in a yearly file."""
    deaths = (
        parse_records(filter_yearly_lines(lines), DEATH_KEY)
        .filter(has_place() & F.col("date_deces").isNotNull())
        .groupBy(*DEATH_KEY)
        .agg(F.min("file_year").alias("registered"))
    )
    delays = deaths.groupBy(
        departement().alias("code_departement"),
        death_year().alias("annee_deces"),
        F.greatest(F.col("registered") - death_year(), F.lit(0)).alias("delay_years"),
    ).agg(F.count("*").alias("nombre_deces"))
    window = Window.partitionBy("code_departement", "annee_deces")
    running_total = F.sum("nombre_deces").over(window.orderBy("delay_years"))
    return delays.withColumn(
        "cumulative_share", running_total / F.sum("nombre_deces").over(window)
    )
