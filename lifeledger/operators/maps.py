"""Choropleth map tables: each department outline with its metric value, or null if missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeledger.operators.mean_ages import explode_thresholds, mean_ages


def build_map_table(
    outlines: DataFrame, values: DataFrame, metric: str, layers: Sequence[str] = ()
) -> DataFrame:
    """Left-join the outlines to the `metric` column of `values`, keyed by `code_departement`.

    `layers` are the columns that distinguish multiple values for one department. Layer columns also
    present in `outlines` become join keys, so those layers stay complete when values are missing.
    """
    metric_values = values.select(
        F.col("code_departement").alias("code"), *layers, metric
    )
    shared_layers = [layer for layer in layers if layer in outlines.columns]
    return outlines.join(metric_values, [*shared_layers, "code"], "left")


def life_expectancy_map(
    outlines: DataFrame, expectancy: DataFrame, year: int | None = None
) -> DataFrame:
    """Return one row per outline and available year, or exactly one per outline given `year`."""
    values = expectancy if year is None else expectancy.filter(F.col("annee") == year)
    return build_map_table(outlines, values, "esperance", ["annee"])


def mean_age_map(
    outlines: DataFrame, totals: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Return the mean age per outline and threshold, computed from department age totals."""
    outline_layers = outlines.select(explode_thresholds(thresholds), "*")
    return build_map_table(
        outline_layers, mean_ages(totals, thresholds), "age_moyen_deces", ["threshold"]
    )


def all_rings(outlines: DataFrame) -> Column:
    """Return the points of each outline ring, falling back to `contour` if `rings` is absent."""
    return F.col("rings.contour") if "rings" in outlines.columns else F.array("contour")


def neighbours(outlines: DataFrame) -> DataFrame:
    """Return each outline's `code` and the array of `neighbours` that share a point with it."""
    adjacency = (
        outlines.select("code", F.inline(F.flatten(all_rings(outlines))))
        .groupBy("lon", "lat")
        .agg(F.collect_set("code").alias("codes"))
        .select(F.explode("codes").alias("code"), "codes")
        .union(outlines.select("code", F.array("code")))
    )
    neighbour_codes = F.array_except(F.flatten(F.collect_set("codes")), F.array("code"))
    return adjacency.groupBy("code").agg(neighbour_codes.alias("neighbours"))
