"""National, standardized and cohort mortality metrics. Windows run over counts, not raw records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.functions.ages import completed_age, days_lived
from lifeledger.functions.survival import clamp, expected_years, survival_probability
from lifeledger.operators.exposure import (
    AREA_YEAR_KEY,
    deaths_by_band,
    exposure_by_age,
    filter_metropolitan_bands,
    distribute_band_population,
    with_population,
)

PER_INHABITANTS = 1000
PREMATURE_BEFORE = 65


def compute_national_survival(counts: DataFrame, bands: DataFrame) -> DataFrame:
    """Compute national deaths, population and clamped survival probability `pi` by year and age."""
    exposure = exposure_by_age(counts, filter_metropolitan_bands(bands), ["annee"])
    return exposure.withColumn("pi", clamp(survival_probability()))


def build_complete_life_table(survival: DataFrame) -> DataFrame:
    """Add the `survivors` fraction and `remaining_years` to `compute_national_survival` output."""
    by_age = Window.partitionBy("annee").orderBy("age")
    current_and_older = by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return survival.withColumns(
        {
            "survivors": F.product("pi").over(by_age),
            "remaining_years": expected_years(
                F.collect_list("pi").over(current_and_older)
            ),
        }
    )


def decompose_change_by_age(survival: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in life expectancy into a `contribution` per age.

    Uses stepwise replacement: the prior year's survival probabilities are replaced one age at a
    time, youngest first, over the ages present in both years. Contributions sum to the total.
    """
    prior_year = Window.partitionBy("age").orderBy("annee").rangeBetween(-1, -1)
    paired = survival.select(
        "annee",
        "age",
        F.max("pi").over(prior_year).alias("pi_old"),
        F.col("pi").alias("pi_new"),
    ).filter(F.col("pi_old").isNotNull())

    by_age = Window.partitionBy("annee").orderBy("age")
    younger = by_age.rowsBetween(Window.unboundedPreceding, -1)
    older = by_age.rowsBetween(1, Window.unboundedFollowing)
    survivors = F.coalesce(F.product("pi_new").over(younger), F.lit(1.0))
    remaining_years = expected_years(F.collect_list("pi_old").over(older))
    pi_delta = F.col("pi_new") - F.col("pi_old")
    return paired.withColumn(
        "contribution", survivors * pi_delta * (1 + remaining_years)
    )


def compute_standardized_rates(counts: DataFrame, bands: DataFrame) -> DataFrame:
    """Crude rate, age-standardized rate and mortality ratio per département and year.

    The standard is the whole country in the same year. Here an open band takes all higher ages.
    """
    populated_bands = filter_metropolitan_bands(bands).filter(F.col("population") > 0)
    band_deaths = deaths_by_band(counts, populated_bands).withColumnsRenamed(
        {"nombre_deces": "deaths", "population": "inhabitants"}
    )
    national_window = Window.partitionBy("annee", "age_de")
    with_national_totals = band_deaths.withColumns(
        {
            "national_deaths": F.sum("deaths").over(national_window),
            "national_inhabitants": F.sum("inhabitants").over(national_window),
        }
    )
    local_rate = F.col("deaths") / F.col("inhabitants")
    national_rate = F.col("national_deaths") / F.col("national_inhabitants")

    def weighted_rate(weight_col: str) -> Column:
        return (
            PER_INHABITANTS * F.sum(local_rate * F.col(weight_col)) / F.sum(weight_col)
        )

    rates = with_national_totals.groupBy(*AREA_YEAR_KEY).agg(
        F.sum("deaths").alias("nombre_deces"),
        F.sum("inhabitants").alias("population"),
        weighted_rate("inhabitants").alias("crude_rate"),
        weighted_rate("national_inhabitants").alias("standardized_rate"),
        F.sum(national_rate * F.col("inhabitants")).alias("expected_deaths"),
    )
    return rates.withColumn(
        "mortality_ratio", F.try_divide("nombre_deces", "expected_deaths")
    )


def compute_premature_mortality(
    counts: DataFrame, bands: DataFrame, age_limit: int = PREMATURE_BEFORE
) -> DataFrame:
    """Deaths before `age_limit` and the `years_lost` up to it, per département and year.

    A mean age at death is dominated by the old; these figures show where people die young. Both
    rates are per 1,000 inhabitants below the limit, and null without any. Deaths at ages that no
    band covers are left out.
    """
    distributed_bands = distribute_band_population(filter_metropolitan_bands(bands))
    num_ages_below = F.least("last_age", F.lit(age_limit - 1)) - F.col("first_age") + 1
    population = (
        distributed_bands.filter(num_ages_below > 0)
        .groupBy(*AREA_YEAR_KEY)
        .agg(
            F.sum(F.col("population").cast("long") * num_ages_below).alias("population")
        )
    )
    premature_deaths = with_population(
        counts.filter(F.col("age") < age_limit), distributed_bands
    )
    totals = premature_deaths.groupBy(*AREA_YEAR_KEY).agg(
        F.sum("nombre_deces").alias("nombre_deces"),
        F.sum(F.col("nombre_deces") * (age_limit - F.col("age"))).alias("years_lost"),
    )
    rates = {
        "death_rate": PER_INHABITANTS * F.try_divide("nombre_deces", "population"),
        "years_lost_rate": PER_INHABITANTS * F.try_divide("years_lost", "population"),
    }
    return (
        population.join(totals, list(AREA_YEAR_KEY), "left")
        .fillna(0)
        .withColumns(rates)
    )


def cohort_survival(deaths: DataFrame) -> DataFrame:
    """Compute survival by birth year, sex and completed age using the extinct generations method.

    The number at risk at an age is the number of deaths at or above it, so no population data is
    needed.
    """
    counts = (
        deaths.filter(F.col("sexe").isin(1, 2) & (days_lived() >= 0))
        .groupBy(
            F.year("date_naissance").alias("annee_naissance"),
            "sexe",
            completed_age().alias("age"),
        )
        .agg(F.count("*").alias("nombre_deces"))
    )
    by_age_desc = Window.partitionBy("annee_naissance", "sexe").orderBy(F.desc("age"))
    death_count = F.col("nombre_deces")
    age = F.col("age")
    at_risk = F.sum(death_count).over(by_age_desc)
    return counts.withColumns(
        {
            "reached_age": at_risk,
            "pi": (at_risk - death_count) / at_risk,
            "remaining_years": F.sum(death_count * age).over(by_age_desc) / at_risk
            - age
            + 0.5,
        }
    )
