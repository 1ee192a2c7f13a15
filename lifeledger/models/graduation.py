"""Smooth disaggregation of population bands into single years of age."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeledger.operators.exposure import AREA_YEAR_KEY


def graduate(bands: DataFrame) -> DataFrame:
    """Split bands into smooth single-age populations, preserving each band's total.

    The result is non-negative and minimizes the sum of squared differences between consecutive
    ages. Each département-year is solved independently, with one unknown per age. An open-ended
    band is assigned entirely to its first age.
    """
    ages = bands.select(
        "annee",
        F.col("departement").alias("code_departement"),
        F.explode(F.sequence("age_de", F.coalesce("age_jusqua", "age_de"))).alias(
            "age"
        ),
        "age_de",
        F.col("population").cast("double"),
        F.col("age_jusqua").isNull().alias("open"),
    )
    open_bands = ages.filter("open").drop("open")
    closed_bands = ages.filter("NOT open").drop("open")
    num_partitions = bands.sparkSession.sparkContext.defaultParallelism
    groups = closed_bands.repartition(num_partitions, *AREA_YEAR_KEY).groupBy(
        *AREA_YEAR_KEY
    )
    return groups.applyInArrow(_graduate_group, closed_bands.schema).union(open_bands)


def _graduate_group(ages: pa.Table) -> pa.Table:
    ages = ages.sort_by("age")
    _, first_rows, band_ids = np.unique(
        ages["age_de"].to_numpy(), return_index=True, return_inverse=True
    )
    split = solve_smoothest_split(
        ages["age"].to_numpy(), band_ids, ages["population"].to_numpy()[first_rows]
    )
    return ages.drop_columns("population").append_column("population", pa.array(split))


def solve_smoothest_split(
    ages: np.ndarray, band_ids: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Solve for one group's smoothest split using the active-set method.

    `ages` must be ascending, and `band_ids` maps each age to its index in `totals`.

    Starting from an even split, step toward the optimum over the free variables, fixing any that
    reach 0. At that optimum, free the variable with the most negative Lagrange multiplier, and
    repeat until none is negative.
    """
    lower = np.flatnonzero(np.diff(ages) == 1)
    roughness = np.zeros((len(ages), len(ages)))
    roughness[lower, lower + 1] = roughness[lower + 1, lower] = -1
    np.fill_diagonal(roughness, -roughness.sum(axis=1))

    nonempty_bands = np.flatnonzero(totals > 0)
    membership = (band_ids == nonempty_bands[:, None]).astype(float)
    kkt_matrix = np.block(
        [[roughness, membership.T], [membership, np.zeros((len(nonempty_bands),) * 2)]]
    )
    rhs = np.concatenate([np.zeros(len(ages)), totals[nonempty_bands]])

    split = (totals / np.bincount(band_ids))[band_ids]
    free = split > 0
    while True:
        unknowns = np.concatenate([free, np.ones(len(nonempty_bands), bool)])
        solution = np.zeros(len(rhs))
        solution[unknowns] = np.linalg.solve(
            kkt_matrix[unknowns][:, unknowns], rhs[unknowns]
        )
        optimum = solution[: len(ages)]
        infeasible = np.flatnonzero(optimum < 0)
        if len(infeasible):
            step_sizes = split[infeasible] / (split[infeasible] - optimum[infeasible])
            split = np.maximum(split + step_sizes.min() * (optimum - split), 0)
            free[infeasible[step_sizes.argmin()]] = False
            continue
        split = optimum
        multipliers = np.where(
            ~free & (totals[band_ids] > 0), kkt_matrix[: len(ages)] @ solution, 0
        )
        if multipliers.min() >= -1e-9 * totals.max():
            # Rescale to the band totals: a large band's rounding errors can distort a small neighbour.
            return (
                split
                * (totals / np.maximum(np.bincount(band_ids, split), 0.5))[band_ids]
            )
        free[multipliers.argmin()] = True
