"""Confidence intervals for life expectancy, from a parametric bootstrap of the death counts."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lifeledger.operators.exposure import AREA_YEAR_KEY

_SCHEMA = (
    "code_departement string, annee int, esperance double, low double, high double"
)


def bootstrap_life_expectancy_intervals(
    survival: DataFrame, num_samples: int = 500
) -> DataFrame:
    """Compute the clamped `esperance` and its 95% interval (`low`, `high`) per département-year.

    Each death count from `survival_probabilities` is resampled from a Poisson distribution. Cost
    scales with the number of cells, not records. Each group is seeded from its key, so results are
    reproducible.
    """

    def bootstrap(key: tuple, cells: pa.Table) -> pa.Table:
        code, year = (part.as_py() for part in key)
        by_age = cells.sort_by("age")
        ages, deaths, population = (
            by_age[c].to_numpy() for c in ("age", "nombre_deces", "population")
        )
        rng = np.random.default_rng(zlib.crc32(f"{code}/{year}".encode()))
        scenarios = np.vstack([deaths, rng.poisson(deaths, (num_samples, len(deaths)))])
        expectancies = _compute_life_expectancies(ages, scenarios, population)
        low, high = np.quantile(expectancies[1:], [0.025, 0.975])
        estimates = {"esperance": [expectancies[0]], "low": [low], "high": [high]}
        return pa.table(
            {**{name: cells[name][:1] for name in AREA_YEAR_KEY}, **estimates}
        )

    num_partitions = survival.sparkSession.sparkContext.defaultParallelism
    groups = (
        survival.drop("pi")
        .repartition(num_partitions, *AREA_YEAR_KEY)
        .groupBy(*AREA_YEAR_KEY)
    )
    return groups.applyInArrow(bootstrap, _SCHEMA)


def _compute_life_expectancies(
    ages: np.ndarray, deaths: np.ndarray, population: np.ndarray
) -> np.ndarray:
    """Compute clamped life expectancy from age 1 for each row of `deaths` (one column per age)."""
    survival_probs = np.ones((len(deaths), ages.max() + 1))
    survival_probs[:, ages] = np.maximum(population - deaths, 0) / np.maximum(
        population, 1
    )
    return survival_probs[:, 1:].cumprod(axis=1).sum(axis=1)
