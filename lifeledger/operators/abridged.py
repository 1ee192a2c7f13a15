"""Abridged life tables using the age bands of the population data (Chiang 1984).

The published life expectancy distributes each band uniformly, excludes infants and stops at the
open-ended band. This module follows statistical offices instead: each band is one life table
interval and the open-ended band covers all remaining ages. The resulting life expectancy at birth
is comparable with official figures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.operators.exposure import AREA_YEAR_KEY, deaths_by_band

# Mean age in years of infant deaths, which are concentrated early in the first year.
INFANT_YEARS = 0.1

_BAND_COLUMNS = ("age_de", "age_jusqua")


def abridged_life_table(counts: DataFrame, bands: DataFrame) -> DataFrame:
    """Build an abridged life table with one row per department, year and age band.

    Includes `death_rate`, `dying` (probability of death within the band), `survivors` (probability
    of surviving from birth to the band) and `remaining_years`. Deaths are assumed uniform within
    each band except the first, which uses the observed ages.

    Bands with no known population and open-ended bands with no deaths are flagged as `borrowed`.
    Their rate is imputed from the national rate for that band and year, falling back to all years.
    A value is null only if the bands it depends on are not contiguous or have no national rate.
    """
    width = F.col("age_jusqua") - F.col("age_de") + 1
    rate = F.col("death_rate")
    is_closed = F.col("age_jusqua").isNotNull()
    # Mean years lost within the band per death.
    years_lost = width - F.coalesce(
        F.when(F.col("age_de") == 0, F.col("mean_age")), width / 2
    )
    raw_probability = width * rate / (1 + years_lost * rate)
    death_probability = F.when(~is_closed | (raw_probability > 1), 1.0).otherwise(
        raw_probability
    )
    years_lived = F.when(is_closed, width - years_lost * F.col("dying")).otherwise(
        1 / rate
    )
    intervals = (
        _with_death_rates(_aggregate_band_deaths(counts, _fill_missing_bands(bands)))
        .withColumn("dying", death_probability)
        .withColumn(
            "step", F.struct(*_BAND_COLUMNS, "dying", years_lived.alias("lived"))
        )
    )
    by_age = Window.partitionBy(*AREA_YEAR_KEY).orderBy("age_de")
    younger = by_age.rowsBetween(Window.unboundedPreceding, -1)
    current_and_older = by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    known_width = F.coalesce(F.when(rate.isNotNull(), width), F.lit(-1))
    is_contiguous = F.zeroifnull(F.sum(known_width).over(younger)) == F.col("age_de")
    survivors = F.coalesce(F.product(1 - F.col("dying")).over(younger), F.lit(1.0))
    return intervals.withColumns(
        {
            "survivors": F.when(is_contiguous, survivors),
            "remaining_years": _remaining_years(
                F.collect_list("step").over(current_and_older)
            ),
        }
    ).drop("step", "mean_age")


def get_life_expectancy_at(life_table: DataFrame, ages: Sequence[int]) -> DataFrame:
    """Return total deaths and `esperance_<age>` per department-year of an `abridged_life_table`.

    Life expectancy is null unless a band starts at that age. `borrowed_bands` counts the bands
    that fall back to the national rate.
    """

    def life_expectancy_at(age: int) -> Column:
        return F.max(F.when(F.col("age_de") == age, F.col("remaining_years")))

    aggregates = [life_expectancy_at(age).alias(f"esperance_{age}") for age in ages]
    return life_table.groupBy(*AREA_YEAR_KEY).agg(
        F.sum("nombre_deces").alias("nombre_deces"),
        *aggregates,
        F.count_if("borrowed").alias("borrowed_bands"),
    )


def _fill_missing_bands(bands: DataFrame) -> DataFrame:
    """Pad years lacking an open-ended band with the prior year's upper bands, at population 0."""
    area_year_key = ["departement", "annee"]
    truncated = (
        bands.groupBy(*area_year_key)
        .agg(
            F.max("age_jusqua").alias("reach"),
            F.bool_or(F.isnull("age_jusqua")).alias("open"),
        )
        .filter(~F.col("open"))
    )
    prior_year = bands.withColumns(
        {"annee": F.col("annee") + 1, "population": F.lit(0)}
    )
    missing = prior_year.join(truncated, area_year_key).filter(
        F.col("age_de") > F.col("reach")
    )
    return bands.union(missing.select(*bands.columns))


def _aggregate_band_deaths(counts: DataFrame, bands: DataFrame) -> DataFrame:
    age = F.when(F.col("age") == 0, INFANT_YEARS).otherwise(F.col("age") + 0.5)
    mean_age = F.try_divide(F.sum(age * F.col("nombre_deces")), F.sum("nombre_deces"))
    return deaths_by_band(counts, bands, mean_age.alias("mean_age"))


def _with_death_rates(bands: DataFrame) -> DataFrame:
    """Add `death_rate`, and a `borrowed` flag for bands that fall back to the national rate."""
    deaths = F.when(F.col("population") > 0, F.col("nombre_deces"))

    def rate(count: Column, exposure: Column) -> Column:
        return F.when(
            F.col("age_jusqua").isNotNull() | (count > 0), F.try_divide(count, exposure)
        )

    local = rate(deaths, F.col("population"))
    windows = Window.partitionBy(*_BAND_COLUMNS, "annee"), Window.partitionBy(
        *_BAND_COLUMNS
    )
    pooled = (rate(F.sum(deaths).over(w), F.sum("population").over(w)) for w in windows)
    return bands.withColumns(
        {"death_rate": F.coalesce(local, *pooled), "borrowed": local.isNull()}
    )


def _remaining_years(intervals: Column) -> Column:
    """Compute life expectancy at the first of `intervals` by folding from oldest to youngest."""

    def accumulate(acc: Column, band: Column) -> Column:
        next_years = F.when(band["age_jusqua"] + 1 == acc["age_de"], acc["years"])
        tail = F.when(band["age_jusqua"].isNull(), 0.0).otherwise(
            (1 - band["dying"]) * next_years
        )
        return F.struct(
            band["age_de"].alias("age_de"), (band["lived"] + tail).alias("years")
        )

    initial_value = F.lit(None).cast("struct<age_de: int, years: double>")
    return F.aggregate(F.reverse(intervals), initial_value, accumulate)["years"]
