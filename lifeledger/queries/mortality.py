"""Life table queries, from record-level ages to national and cohort aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeledger.operators import (
    abridged,
    demography,
    life_tables,
    migration,
    weekly,
    workbook,
)
from lifeledger.operators.exposure import count_deaths, single_ages
from lifeledger.operators.merging import deduplicate, latest_bands
from lifeledger.operators.records import PLACE_AND_DATES, with_ages
from lifeledger.queries.inputs import load_counts_and_bands, to_published_counts
from lifeledger.sources.tables import Register


def death_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's department, year of death, and rounded and fractional age.

    Life tables use the rounded age and means use the fractional age. No rows are filtered, so any
    record's contribution can be traced.
    """
    return with_ages(Register(spark, data_dir).deaths.select(*PLACE_AND_DATES))


def death_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deaths by department, year and rounded age.

    Life tables need only these aggregates of the records. The counts sum to the number of records
    with a place of death; those with missing dates are grouped under a null year or age.
    """
    return to_published_counts(count_deaths(Register(spark, data_dir).deaths))


def population_single_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each population age band uniformly into single-year ages.

    Counts are rounded down, and an open-ended band is assigned entirely to its lower bound.
    """
    return single_ages(Register(spark, data_dir).bands)


def survival_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of surviving each age, per département and year.

    Only ages with both deaths and a population have a row. `pi` is 0 where nobody lives, and
    negative where deaths outnumber inhabitants.
    """
    int_casts = {
        name: F.col(name).cast("int") for name in ("nombre_deces", "population")
    }
    return _load_survival(spark, data_dir).withColumns(int_casts)


def survival_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect survival probabilities into a dense array per department and year.

    The array runs from age 1 to the highest observed age. Ages with no deaths are filled with 1.
    """
    return life_tables.survival_lists(_load_survival(spark, data_dir))


def life_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Life expectancy per département and year.

    It is the sum of the chances of still being alive at each age, from 1 to the highest at which
    someone died, under that year's death rates.
    """
    return life_tables.life_expectancy(*load_counts_and_bands(spark, data_dir))


def life_expectancy_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute life expectancy with and without infant deaths and clamping of negative survival.

    The published figure applies neither correction. The four rows per department and year show
    its sensitivity to each.
    """
    return life_tables.life_expectancy_variants(_load_survival(spark, data_dir))


def life_expectancy_all_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute life expectancy from the current workbook, including Corsica and overseas areas.

    The published rules drop 2A and 2B (non-numeric codes) and the overseas departments
    (three-digit codes). Results for all other departments are unchanged.
    """
    register = Register(spark, data_dir)
    bands = workbook.population_bands(register.sheets, workbook.ALL_CODES_PATTERN)
    return life_tables.life_expectancy(
        count_deaths(register.deaths, overseas=True), bands
    )


def life_expectancy_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute male and female life expectancy as separate columns.

    Each sex uses its own population block in the workbook. Records of unknown sex are excluded.
    """
    register = Register(spark, data_dir)
    bands = workbook.population_bands_by_sex(register.sheets)
    return life_tables.life_expectancy_by_sex(
        count_deaths(register.deaths, ["sexe"]), bands
    )


def life_expectancy_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute life expectancy over a rolling five-year window to stabilize small departments.

    Deaths and population are summed before rates are computed, using only the years in the window
    that have population data.
    """
    return life_tables.pooled_life_expectancy(*load_counts_and_bands(spark, data_dir))


def life_expectancy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by life expectancy in each year, with year-over-year rank changes.

    Ties share a rank. Changes are measured against the previous calendar year only, never across
    missing years.
    """
    return life_tables.rank_departements(life_expectancy(spark, data_dir))


def national_life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete national life table for each year.

    Departments with no deaths at a given age still contribute their population. Unlike the
    published life expectancy, the table starts at age 0 and clamps negative survival to 0.
    """
    national_survival = demography.compute_national_survival(
        *load_counts_and_bands(spark, data_dir)
    )
    return demography.build_complete_life_table(national_survival)


def abridged_life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an abridged life table on the population age bands, including the open-ended band.

    Deaths are counted by age in completed years to match the population data.
    """
    register = Register(spark, data_dir)
    counts = count_deaths(register.deaths, overseas=True, completed_years=True)
    return abridged.abridged_life_table(counts, register.bands)


def life_expectancy_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute life expectancy at birth and at 60, correcting known issues in the published figure.

    Deaths are deduplicated and counted by completed age and department, including Corsica and
    overseas. Population comes from the current workbook, with no age cap on the open-ended band.
    """
    register = Register(spark, data_dir)
    counts = count_deaths(
        deduplicate(register.deaths), overseas=True, completed_years=True
    )
    bands = latest_bands(
        workbook.extract_band_cells(register.sheets, workbook.ALL_CODES_PATTERN)
    )
    return abridged.get_life_expectancy_at(
        abridged.abridged_life_table(counts, bands), ages=(0, 60)
    )


def life_expectancy_change_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year change in national life expectancy by age.

    Each year's contributions sum to its total change, showing which ages drove it.
    """
    national_survival = demography.compute_national_survival(
        *load_counts_and_bands(spark, data_dir)
    )
    return demography.decompose_change_by_age(national_survival)


def standardized_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crude and age-standardized death rates per department and year.

    Older populations have higher crude rates even when equally healthy. A `mortality_ratio` above
    1 means more deaths than expected from national age-specific rates.
    """
    return demography.compute_standardized_rates(
        *load_counts_and_bands(spark, data_dir)
    )


def premature_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths before 65 and the years of life lost by them, per département and year."""
    return demography.compute_premature_mortality(
        *load_counts_and_bands(spark, data_dir)
    )


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival by birth cohort and sex from death records alone.

    No population data is needed, so ages are not capped by the open-ended band. Survivors are not
    observed, so the result is valid only for extinct cohorts.
    """
    return demography.cohort_survival(Register(spark, data_dir).deaths)


def net_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five-year net migration per department and birth cohort.

    The estimate is the population change not explained by deaths, so it also includes errors in
    the population data. Where it is large, death rates based on that data should be reviewed.
    """
    register = Register(spark, data_dir)
    return migration.net_migration(register.deaths, register.bands)


def weekly_excess_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly deaths per department with the same week's mean over the previous five years.

    Weeks with no deaths are omitted. `baseline` is null for the register's first five years.
    """
    return weekly.weekly_excess(Register(spark, data_dir).deaths).drop("week_start")


def _load_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return life_tables.survival_probabilities(*load_counts_and_bands(spark, data_dir))
