"""Exponential model of adult mortality by age (Gompertz 1825), fitted per département."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeledger.operators.exposure import exposure_by_age, filter_metropolitan_bands

FIRST_AGE, LAST_AGE = 40, 89
CENTRAL_AGE, EXTRAPOLATED_AGE = 70, 100

# Bisection finds the slope (log growth) in [-_SLOPE_RANGE, _SLOPE_RANGE] to double precision.
_SLOPE_RANGE = 20.0
_BISECTION_STEPS = 56


def fit_gompertz(counts: DataFrame, bands: DataFrame) -> DataFrame:
    """Fit `rate_at_70` and yearly `growth` by Poisson maximum likelihood and derive `rate_at_100`.

    The estimates are null for a département with deaths at fewer than two ages.
    """
    exposure = (
        exposure_by_age(
            counts,
            _filter_inhabited_bands(filter_metropolitan_bands(bands)),
            ["code_departement"],
        )
        .filter(F.col("age").between(FIRST_AGE, LAST_AGE))
        .withColumn("offset", F.col("age") - CENTRAL_AGE)
    )
    deaths = F.col("nombre_deces")
    area_stats = exposure.groupBy("code_departement").agg(
        F.sum(deaths).alias("nombre_deces"),
        F.count_if(deaths > 0).alias("ages_with_deaths"),
        F.try_divide(F.sum(deaths * F.col("offset")), F.sum(deaths)).alias(
            "mean_offset"
        ),
        F.sort_array(F.collect_list(F.struct("offset", "population"))).alias("ages"),
    )
    slope = F.col("slope")
    rate = deaths / _sum_over_ages(lambda age: _relative_deaths(age, slope))
    return area_stats.withColumn(
        "slope", F.when(F.col("ages_with_deaths") >= 2, _solve_slope())
    ).select(
        "code_departement",
        deaths,
        rate.alias("rate_at_70"),
        F.exp(slope).alias("growth"),
        (rate * F.exp(slope * (EXTRAPOLATED_AGE - CENTRAL_AGE))).alias("rate_at_100"),
    )


def _filter_inhabited_bands(bands: DataFrame) -> DataFrame:
    """Keep bands with at least one inhabitant per age when split evenly."""
    return bands.filter(
        F.col("population") > F.coalesce("age_jusqua", "age_de") - F.col("age_de")
    )


def _solve_slope() -> Column:
    """Use bisection to find the slope at which fitted and observed deaths have the same mean age.

    This is the likelihood equation with the intercept profiled out. Bisection applies because the
    fitted mean age increases with the slope.
    """

    def bisection_step(slope: Column, iteration: Column) -> Column:
        residual = _sum_over_ages(
            lambda age: (age["offset"] - F.col("mean_offset"))
            * _relative_deaths(age, slope)
        )
        return slope - F.signum(residual) * _SLOPE_RANGE / F.pow(F.lit(2.0), iteration)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), F.lit(0.0), bisection_step
    )


def _relative_deaths(age: Column, slope: Column) -> Column:
    return age["population"] * F.exp(slope * age["offset"])


def _sum_over_ages(term: Callable[[Column], Column]) -> Column:
    return F.aggregate("ages", F.lit(0.0), lambda total, age: total + term(age))
