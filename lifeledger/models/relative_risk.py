"""Relative mortality risk per département, jointly adjusted for age and calendar year.

This is a Poisson regression on three categorical effects, fitted by Newton's method. In each
iteration, Spark aggregates the fitted deaths by every pair of effects. These sums give the gradient
and Hessian of the log-likelihood, and their size depends only on the number of factors.
"""

import json
import math
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeledger.operators.exposure import (
    AREA_YEAR_KEY,
    exposure_by_age,
    filter_metropolitan_bands,
)
from lifeledger.workspace import materialize

# The open-ended band starts here in older editions, so higher ages aren't comparable across years.
AGE_LIMIT = 90

TOLERANCE = 1e-9
MAX_ITERATIONS = 200
MAX_STEP_SIZE = 3.0

_EFFECTS = ("age", "year", "area")


def estimate_relative_risks(counts: DataFrame, bands: DataFrame) -> DataFrame:
    """Estimate each département's `relative_risk`, its factor in a multiplicative model.

    The model is deaths = population x age factor x year factor x département factor. Fitted deaths
    match the observed total of every age, year and département. The risks are normalized to a mean
    of 1, weighted by `person_years`.
    """
    areas, years = (
        filter_metropolitan_bands(bands)
        .agg(*map(_distinct_values, ("departement", "annee")))
        .first()
    )
    exposure = exposure_by_age(counts, filter_metropolitan_bands(bands), AREA_YEAR_KEY)
    # All factors are stored in one vector: ages, then years, then départements.
    area_offset = AGE_LIMIT + len(years)
    cells = materialize(
        exposure.filter(
            (F.col("age") < AGE_LIMIT) & (F.col("population") > 0)
        ).withColumns(
            {
                "year": AGE_LIMIT + _index_of(years, "int", "annee"),
                "area": area_offset + _index_of(areas, "string", "code_departement"),
            }
        ),
        "risk-cells",
    )
    num_factors = area_offset + len(areas)
    deaths, population = (
        matrix.diagonal()
        for matrix in _compute_cross_sums(
            cells, num_factors, F.col("nombre_deces"), F.col("population")
        )
    )
    factors = np.zeros(num_factors)
    if deaths.any():
        factors = _fit(cells, deaths, population)
        factors /= np.average(factors[area_offset:], weights=population[area_offset:])
    return cells.groupBy("code_departement").agg(
        F.sum("nombre_deces").alias("nombre_deces"),
        F.sum("population").alias("person_years"),
        _array_literal(factors.tolist(), "double")[F.max("area")].alias(
            "relative_risk"
        ),
    )


def _fit(cells: DataFrame, deaths: np.ndarray, population: np.ndarray) -> np.ndarray:
    """Fit maximum-likelihood factors, starting from crude rates; levels with no deaths get 0."""
    factors = np.zeros(len(deaths))
    active = deaths > 0
    observed = deaths[active]
    log_factors = np.log(
        observed / population[active] / (deaths.sum() / population.sum()) ** (2 / 3)
    )
    best_log_likelihood = -np.inf
    step = np.zeros(len(log_factors))
    for _ in range(MAX_ITERATIONS):
        factors[active] = np.exp(log_factors + step)
        (sums,) = _compute_cross_sums(cells, len(factors), _fitted_deaths(factors))
        hessian = sums[active][:, active]
        fitted = hessian.diagonal()
        if np.abs(fitted / observed - 1).max() < TOLERANCE:
            return factors
        log_likelihood = observed @ (log_factors + step) - fitted.sum() / len(_EFFECTS)
        if log_likelihood < best_log_likelihood - TOLERANCE * abs(best_log_likelihood):
            step /= 2
            continue
        best_log_likelihood = log_likelihood
        log_factors = log_factors + step
        # The effects are only identifiable up to a constant, so the system is singular.
        scale = 1 / np.sqrt(fitted)
        scaled_hessian = hessian * np.outer(scale, scale)
        step = (
            scale
            * np.linalg.lstsq(scaled_hessian, scale * (observed - fitted), rcond=1e-13)[
                0
            ]
        )
        step *= min(1.0, MAX_STEP_SIZE / np.abs(step).max())
    raise RuntimeError(
        f"relative risks have not converged after {MAX_ITERATIONS} steps"
    )


def _fitted_deaths(factors: np.ndarray) -> Column:
    vector = _array_literal(factors.tolist(), "double")
    return math.prod(
        (vector[F.col(effect)] for effect in _EFFECTS), start=F.col("population")
    )


def _compute_cross_sums(
    cells: DataFrame, num_factors: int, *measures: Column
) -> np.ndarray:
    """Return one matrix per measure, holding its sum for every pair of factors."""
    names = [f"sum_{i}" for i in range(len(measures))]
    pairs = list(combinations(_EFFECTS, 2))
    sums = (
        cells.withColumns(dict(zip(names, measures)))
        .groupingSets(pairs, *_EFFECTS)
        .agg(*(F.sum(name).alias(name) for name in names))
        .select(F.least(*_EFFECTS), F.greatest(*_EFFECTS), *names)
    )
    row_idx, col_idx, *values = (column.to_numpy() for column in sums.toArrow().columns)
    matrices = np.zeros((len(measures), num_factors, num_factors))
    matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = values
    # Each row counts its factor's total twice, once for each of the other two effects.
    matrices[:, range(num_factors), range(num_factors)] = matrices.sum(axis=2) / 2
    return matrices


def _distinct_values(column: str) -> Column:
    return F.sort_array(F.collect_set(column))


def _index_of(values: list, element_type: str, column: str) -> Column:
    return (
        F.array_position(_array_literal(values, element_type), F.col(column)).cast(
            "int"
        )
        - 1
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from `values`, using JSON to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
