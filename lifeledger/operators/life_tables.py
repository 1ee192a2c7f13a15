"""Survival chances and life expectancy per département and year.

All functions start from death counts (see `exposure.count_deaths`), so stored, merged and streamed
counts share one life table. A group holds one row for each year of age, never records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.functions.survival import (
    curve_life_expectancy,
    fill_missing_ages,
    survival_probability,
)
from lifeledger.operators.exposure import (
    AREA_YEAR_KEY,
    CELL_KEY,
    distribute_band_population,
    with_population,
)


def survival_probabilities(
    counts: DataFrame, bands: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the survival probability `pi` for each age with both deaths and a population."""
    cells = with_population(counts, distribute_band_population(bands, by), by)
    return cells.withColumn("pi", survival_probability())


def survival_curves(survival: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate an (`age`, `pi`) `curve` and total deaths per department, year and `by`."""
    return survival.groupBy(*AREA_YEAR_KEY, *by).agg(
        F.sort_array(F.collect_list(F.struct("age", "pi"))).alias("curve"),
        F.sum("nombre_deces").alias("nombre_deces"),
    )


def life_expectancy_from_curve(
    *, include_age_zero: bool = False, clamped: bool = False
) -> Column:
    """Return the life expectancy for a `survival_curves` row as a 32-bit float.

    The published figure starts at age 1 and allows negative survival probabilities.
    `include_age_zero` includes infant deaths, and `clamped` clamps negative probabilities to 0.
    """
    first_age = 0 if include_age_zero else 1
    return curve_life_expectancy(F.col("curve"), first_age, clamped=clamped).cast(
        "float"
    )


def life_expectancy(
    counts: DataFrame,
    bands: DataFrame,
    by: Sequence[str] = (),
    *,
    include_age_zero: bool = False,
    clamped: bool = False,
) -> DataFrame:
    """Compute `esperance` per department, year and `by`. Both inputs need the `by` columns."""
    curves = survival_curves(survival_probabilities(counts, bands, by), by)
    expectancy = life_expectancy_from_curve(
        include_age_zero=include_age_zero, clamped=clamped
    )
    return curves.select(*AREA_YEAR_KEY, *by, expectancy.alias("esperance"))


def survival_lists(survival: DataFrame) -> DataFrame:
    """Return the observed `ages`, and `pis` for ages 1 to `max_age`, per department and year."""
    return survival_curves(survival).select(
        *AREA_YEAR_KEY,
        F.array_max("curve.age").alias("max_age"),
        F.col("curve.age").alias("ages"),
        fill_missing_ages(F.col("curve")).alias("pis"),
    )


def life_expectancy_variants(survival: DataFrame) -> DataFrame:
    """Compute life expectancy for all four combinations of its corrections in one aggregation."""
    variants = [
        F.struct(
            F.lit(age_zero).alias("include_age_zero"),
            F.lit(clamped).alias("clamped"),
            life_expectancy_from_curve(
                include_age_zero=age_zero, clamped=clamped
            ).alias("esperance"),
        )
        for age_zero in (False, True)
        for clamped in (False, True)
    ]
    return survival_curves(survival).select(
        *AREA_YEAR_KEY, F.inline(F.array(*variants))
    )


def life_expectancy_by_sex(counts: DataFrame, bands: DataFrame) -> DataFrame:
    """Compute life expectancy pivoted by sex. Both inputs must have a `sexe` column."""

    def expectancy_for(sex_code: int) -> Column:
        return F.max(F.when(F.col("sexe") == sex_code, F.col("esperance")))

    return (
        life_expectancy(counts, bands, by=["sexe"])
        .groupBy(*AREA_YEAR_KEY)
        .agg(
            expectancy_for(1).alias("esperance_hommes"),
            expectancy_for(2).alias("esperance_femmes"),
        )
    )


def pooled_life_expectancy(
    counts: DataFrame, bands: DataFrame, years: int = 5
) -> DataFrame:
    """Compute life expectancy from deaths and population pooled over a rolling window of `years`.

    Each window ends in a year with population bands; `years_pooled` counts the years in the window
    that have them.
    """
    window_end_year = F.explode(F.sequence("annee", F.col("annee") + (years - 1)))

    def rolling_sum(df: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
        return (
            df.withColumn("annee", window_end_year)
            .groupBy(*keys)
            .agg(F.sum(metric).alias(metric))
        )

    population = distribute_band_population(bands)
    cells = with_population(
        rolling_sum(with_population(counts, population), CELL_KEY, "nombre_deces"),
        rolling_sum(
            population, [*AREA_YEAR_KEY, "first_age", "last_age"], "population"
        ),
    )
    window = (
        Window.partitionBy("code_departement")
        .orderBy("annee")
        .rangeBetween(1 - years, 0)
    )
    band_years = population.select(*AREA_YEAR_KEY).distinct()
    year_counts = band_years.withColumn(
        "years_pooled", F.count("*").over(window).cast("int")
    )
    return (
        survival_curves(cells.withColumn("pi", survival_probability()))
        .join(year_counts, list(AREA_YEAR_KEY))
        .select(
            *AREA_YEAR_KEY,
            "years_pooled",
            "nombre_deces",
            life_expectancy_from_curve().alias("esperance"),
        )
    )


def rank_departements(expectancy: DataFrame) -> DataFrame:
    """Add each department's yearly rank and its rank change since the previous calendar year."""
    year_window = Window.partitionBy("annee")
    previous_year_window = (
        Window.partitionBy("code_departement").orderBy("annee").rangeBetween(-1, -1)
    )
    return (
        expectancy.withColumns(
            {
                "position": F.rank().over(year_window.orderBy(F.desc("esperance"))),
                "ranked": F.count("*").over(year_window).cast("int"),
                "year_median": F.median(F.col("esperance").cast("double")).over(
                    year_window
                ),
            }
        )
        .withColumn("previous_position", F.max("position").over(previous_year_window))
        .withColumn("places_gained", F.col("previous_position") - F.col("position"))
    )
