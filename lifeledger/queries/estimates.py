"""Queries that run the statistical models."""

from pyspark.sql import DataFrame, SparkSession

from lifeledger.models import (
    age_profiles,
    episodes,
    gompertz,
    graduation,
    imputation,
    intervals,
    lee_carter,
    linkage,
    nowcast,
    relative_risk,
    seasonality,
    small_areas,
    smoothing,
)
from lifeledger.operators.demography import compute_national_survival
from lifeledger.operators.life_tables import survival_probabilities
from lifeledger.operators.records import parse_records, filter_record_lines
from lifeledger.queries.inputs import load_counts_and_bands
from lifeledger.sources.tables import Register


def life_expectancy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute life expectancy with a 95% bootstrap confidence interval.

    Small departments can differ through sampling noise alone. The bootstrap resamples every death
    count and clamps negative survival probabilities to 0.
    """
    survival = survival_probabilities(*load_counts_and_bands(spark, data_dir))
    return intervals.bootstrap_life_expectancy_intervals(survival)


def commune_life_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each commune's life expectancy from its ages at death and department death rates.

    The estimate pools all years and requires no commune-level census. `weight` is the weight
    given to the commune's own deaths.
    """
    register = Register(spark, data_dir)
    return small_areas.estimate_commune_life_expectancy(register.deaths, register.bands)


def commune_mean_age_shrunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean age at death per commune, with shrinkage toward the department mean.

    The minimum count threshold suppresses most communes, whereas this estimate covers them all.
    The `weight` of a commune's own mean is derived from the between-commune variance.
    """
    return small_areas.compute_shrunk_mean_ages(Register(spark, data_dir).deaths)


def commune_age_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group communes into four age-profile clusters to distinguish hospital and care-home towns.

    Deaths are counted by place of death, so mean ages are best compared within a cluster. Only
    communes with more than ten dated records are included.
    """
    profiles = age_profiles.age_profiles(Register(spark, data_dir).deaths)
    return age_profiles.cluster_profiles(profiles)


def map_smoothed_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spatially smoothed mean age at death per department and year for mapping.

    The neighbours' mean is weighted as ten extra records. This stabilizes departments with few
    deaths and fills in years with none.
    """
    register = Register(spark, data_dir)
    return smoothing.smooth_mean_ages(register.deaths, register.outlines)


def departement_relative_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate relative mortality risk per department, adjusted for age and calendar year.

    A `relative_risk` of 1.1 means mortality 10% above the national level for the same ages and
    years. Ages 90 and over are excluded.
    """
    return relative_risk.estimate_relative_risks(
        *load_counts_and_bands(spark, data_dir)
    )


def population_graduation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graduate population age bands into smooth single-year age counts.

    A uniform split makes death rates jump at band boundaries. Graduation minimizes the differences
    between adjacent ages while preserving each band's total.
    """
    return graduation.graduate(Register(spark, data_dir).bands)


def gompertz_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gompertz mortality curve per department and extrapolate it to age 100.

    Death rates grow roughly exponentially between ages 40 and 89. The fit extends that trend to
    ages with no population data.
    """
    return gompertz.fit_gompertz(*load_counts_and_bands(spark, data_dir))


def mortality_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast national death rates and life expectancy ten years ahead.

    A Lee-Carter mortality index is fitted to ages below 90 and projected using its mean drift.
    """
    return lee_carter.forecast_mortality(
        compute_national_survival(*load_counts_and_bands(spark, data_dir))
    )


def seasonal_deaths_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly deaths with each department's trend and seasonal baseline.

    The baseline accounts for higher winter mortality. `alert` flags months more than two standard
    deviations above it.
    """
    register = Register(spark, data_dir)
    return seasonality.detect_seasonal_alerts(
        seasonality.count_monthly_deaths(register.deaths, register.bands)
    )


def mortality_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect excess mortality episodes, such as heat waves and epidemics.

    Each episode is reported with its weeks, departments and excess deaths.
    """
    register = Register(spark, data_dir)
    return episodes.detect_mortality_episodes(register.deaths, register.outlines)


def late_deaths_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast final death counts, adjusting for late registrations.

    Recent years are undercounted. Each is scaled by a completion factor estimated from earlier
    years at the same reporting lag.
    """
    return nowcast.nowcast(Register(spark, data_dir).lines)


def age_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ages for records with no birth date and for a holdout set.

    Given names help predict birth year because their popularity changes over time. The holdout
    error is logged alongside that of a median baseline.
    """
    return imputation.impute_ages(Register(spark, data_dir).deaths)


def sex_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute sex for records with no valid value and for a holdout set.

    Predictions are based on the first given name. The holdout accuracy is logged.
    """
    return imputation.impute_sexes(Register(spark, data_dir).deaths)


def probabilistic_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each published line matches a stored death record.

    Records have no identifier and any field can contain typos. Seven fields are weighted by how
    rarely they agree by chance, and each line is returned with its best match.
    """
    register = Register(spark, data_dir)
    return linkage.link_records(
        parse_records(filter_record_lines(register.lines)), register.deaths
    )
