"""Death counts and population by department, year and age, used to compute death rates.

Only `count_deaths` scans individual records. Its keys have low cardinality, so partial aggregation
before the shuffle prevents skew from high-volume places. All downstream data is bounded by
departments x years x ages, regardless of the record count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeledger.functions.ages import completed_age, rounded_age
from lifeledger.functions.identity import death_year
from lifeledger.functions.places import departement, has_place

AREA_YEAR_KEY = ("code_departement", "annee")
CELL_KEY = (*AREA_YEAR_KEY, "age")


def count_key_columns(
    *, overseas: bool = False, completed_years: bool = False
) -> list[Column]:
    """Return the department, year and age grouping columns for death counts.

    Published figures use rounded age. Set `completed_years` to match the population data instead.
    """
    age = completed_age() if completed_years else rounded_age()
    columns = departement(overseas=overseas), death_year(), age
    return [column.alias(name) for column, name in zip(columns, CELL_KEY)]


def count_deaths(
    deaths: DataFrame,
    by: Sequence[str] = (),
    *,
    overseas: bool = False,
    completed_years: bool = False,
) -> DataFrame:
    """Count deaths with a known place as `nombre_deces`, grouped by `CELL_KEY` and `by`.

    Missing dates produce a null year or age, which matches no population row.
    """
    return (
        deaths.filter(has_place())
        .select(
            *count_key_columns(overseas=overseas, completed_years=completed_years), *by
        )
        .groupBy(*CELL_KEY, *by)
        .agg(F.count("*").alias("nombre_deces"))
    )


def filter_metropolitan_bands(bands: DataFrame) -> DataFrame:
    """Keep bands with a two-character code. Overseas deaths all map to 97 and match no band."""
    return bands.filter(F.length("departement") == 2)


def distribute_band_population(bands: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each band's `first_age`, `last_age` and `population` per single year of age.

    The population is truncated to an integer, and an open-ended band covers only its first age.
    """
    first_age = F.col("age_de")
    last_age = F.coalesce("age_jusqua", "age_de")
    return bands.filter(last_age >= first_age).select(
        F.col("departement").alias("code_departement"),
        "annee",
        *by,
        first_age.alias("first_age"),
        last_age.alias("last_age"),
        F.try_divide("population", last_age - first_age + 1)
        .cast("int")
        .alias("population"),
    )


def single_ages(bands: DataFrame) -> DataFrame:
    """Explode each band into one row per year of age, splitting its population evenly."""
    return distribute_band_population(bands).select(
        "annee", "code_departement", _explode_ages(), "population"
    )


def with_population(
    counts: DataFrame, age_ranges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join `counts` to the per-age `population` in `age_ranges`, dropping unmatched rows.

    A range join avoids exploding the bands. Populations of overlapping bands are summed.
    """
    return (
        counts.join(age_ranges, [*AREA_YEAR_KEY, *by])
        .filter(F.col("age").between(F.col("first_age"), F.col("last_age")))
        .groupBy(*counts.columns)
        .agg(F.sum("population").alias("population"))
    )


def exposure_by_age(
    counts: DataFrame, bands: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum `nombre_deces` and `population`, grouped by age and `by` (department, year or both).

    Ages with no deaths get a count of 0. Deaths not covered by any band are excluded.
    """
    distributed_bands = distribute_band_population(bands)
    deaths = with_population(counts, distributed_bands).select(
        *by, "age", "nombre_deces"
    )
    population = (
        distributed_bands.groupBy(*by, "first_age", "last_age")
        .agg(F.sum("population").alias("population"))
        .select(*by, _explode_ages(), F.lit(0).alias("nombre_deces"), "population")
    )
    return (
        population.unionByName(deaths, allowMissingColumns=True)
        .groupBy(*by, "age")
        .agg(
            F.sum("nombre_deces").alias("nombre_deces"),
            F.sum("population").alias("population"),
        )
    )


def deaths_by_band(
    counts: DataFrame, bands: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute `nombre_deces` and any extra `aggregates` over the counts in each band.

    An open-ended band includes all higher ages.
    """
    join_condition = (
        (F.col("cell.code_departement") == F.col("departement"))
        & (F.col("cell.annee") == F.col("band.annee"))
        & F.col("age").between(F.col("age_de"), F.coalesce("age_jusqua", "age"))
    )
    return (
        bands.alias("band")
        .join(counts.alias("cell"), join_condition, "left")
        .groupBy("departement", "band.annee", "age_de", "age_jusqua", "population")
        .agg(F.zeroifnull(F.sum("nombre_deces")).alias("nombre_deces"), *aggregates)
        .withColumnRenamed("departement", "code_departement")
    )


def _explode_ages() -> Column:
    return F.explode(F.sequence("first_age", "last_age")).alias("age")
