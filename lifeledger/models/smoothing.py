"""Spatial smoothing of mean age at death, to stabilize departments with few deaths."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeledger.functions.ages import has_dates, mean_age
from lifeledger.functions.identity import death_year
from lifeledger.functions.places import departement
from lifeledger.operators.maps import neighbours
from lifeledger.operators.mean_ages import age_totals
from lifeledger.workspace import materialize

_SCHEMA = "code string, annee int, dated_records long, age_moyen_deces double, smoothed_age double"


def smooth_mean_ages(
    deaths: DataFrame, outlines: DataFrame, strength: float = 10
) -> DataFrame:
    """Compute the mean age and `smoothed_age` for each area in `outlines` and each year.

    Smoothing weights the mean of the neighbours' smoothed ages as `strength` extra records. This
    gives one linear system per year, with one unknown per area, solved exactly in a single task.
    """
    code = departement().alias("code")
    year = death_year().alias("annee")
    area_totals = age_totals(deaths.where(has_dates()), code, year).join(
        outlines, "code", "semi"
    )
    means = materialize(
        area_totals.select(
            "code", "annee", "dated_records", mean_age().alias("age_moyen_deces")
        ),
        "yearly-means",
    )
    years = means.agg(F.collect_set("annee")).scalar()
    adjacency = neighbours(outlines).withColumn("years", years)
    area_years = (
        adjacency.select("code", "neighbours", F.explode("years").alias("annee"))
        .join(means, ["code", "annee"], "left")
        .fillna({"dated_records": 0})
    )

    def smooth_year(pdf: pd.DataFrame) -> pd.DataFrame:
        areas = pdf.sort_values("code")
        return areas.assign(smoothed_age=_solve(areas, strength)).drop(
            columns="neighbours"
        )

    return area_years.groupBy("annee").applyInPandas(smooth_year, _SCHEMA)


def _solve(areas: pd.DataFrame, strength: float) -> np.ndarray:
    """Solve for one year's smoothed ages. Connected components with no records get NaN."""
    code_to_index = {code: i for i, code in enumerate(areas["code"])}
    weights = np.zeros((len(code_to_index), len(code_to_index)))
    for i, codes in enumerate(areas["neighbours"]):
        weights[i, [code_to_index[code] for code in codes]] = strength / max(
            len(codes), 1
        )

    record_counts = areas["dated_records"].to_numpy(float)
    reachable = record_counts > 0
    while (expanded := reachable | (weights @ reachable > 0)).sum() > reachable.sum():
        reachable = expanded

    matrix = np.diag(record_counts + weights.sum(axis=1)) - weights
    age_sums = record_counts * areas["age_moyen_deces"].to_numpy(float, na_value=0)
    smoothed = np.full(len(code_to_index), np.nan)
    smoothed[reachable] = np.linalg.solve(
        matrix[reachable][:, reachable], age_sums[reachable]
    )
    return smoothed
