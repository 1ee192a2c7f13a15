"""Life-table calculations. Arrays hold one element per year of age, so they stay small."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def survival_probability() -> Column:
    """Return `(population - nombre_deces) / population`, or 0 if there is no population.

    The result is negative when deaths exceed the population.
    """
    survivors = F.col("population") - F.col("nombre_deces")
    return F.coalesce(F.try_divide(survivors, "population"), F.lit(0.0))


def clamp(probability: Column) -> Column:
    """Clamp a negative survival probability to 0."""
    return F.greatest(probability, F.lit(0.0))


def fill_missing_ages(curve: Column) -> Column:
    """Return survival probabilities from age 1 to the last age in `curve`, filling gaps with 1.

    A curve is an array of (`age`, `pi`) structs sorted by ascending age.
    """

    def append_point(acc: Column, point: Column) -> Column:
        padding = F.array_repeat(F.lit(1.0), point["age"] - 1 - F.array_size(acc))
        return F.concat(acc, padding, F.array(point["pi"]))

    return F.aggregate(
        _filter_from_age(curve, 1), F.array().cast("array<double>"), append_point
    )


def curve_life_expectancy(
    curve: Column, min_age: int, *, clamped: bool = False
) -> Column:
    """Compute `expected_years` for a curve from `min_age`, assuming no deaths at missing ages."""

    def advance_cohort(cohort: Column, point: Column) -> Column:
        survival = cohort["alive"] * (clamp(point["pi"]) if clamped else point["pi"])
        years = (
            cohort["years"]
            + cohort["alive"] * (point["age"] - cohort["age"] - 1)
            + survival
        )
        return F.struct(
            point["age"].alias("age"), survival.alias("alive"), years.alias("years")
        )

    initial_cohort = F.struct(
        F.lit(min_age - 1).alias("age"),
        F.lit(1.0).alias("alive"),
        F.lit(0.0).alias("years"),
    )
    return F.aggregate(
        _filter_from_age(curve, min_age), initial_cohort, advance_cohort
    )["years"]


def expected_years(probabilities: Column) -> Column:
    """Return expected whole years lived: the sum of the cumulative products of `probabilities`."""

    def advance_cohort(cohort: Column, probability: Column) -> Column:
        survival = cohort["alive"] * probability
        return F.struct(
            survival.alias("alive"), (cohort["years"] + survival).alias("years")
        )

    initial_cohort = F.struct(F.lit(1.0).alias("alive"), F.lit(0.0).alias("years"))
    return F.aggregate(probabilities, initial_cohort, advance_cohort)["years"]


def _filter_from_age(curve: Column, min_age: int) -> Column:
    return F.filter(curve, lambda point: point["age"] >= min_age)
