"""Tests for mortality rate models against direct numerical solutions on small random tables."""

import numpy as np
import pytest

from lifeledger.models.gompertz import fit_gompertz
from lifeledger.models.graduation import graduate
from lifeledger.models.intervals import bootstrap_life_expectancy_intervals
from lifeledger.models.lee_carter import forecast_mortality
from lifeledger.models.relative_risk import estimate_relative_risks
from lifeledger.operators.demography import compute_national_survival
from lifeledger.operators.life_tables import survival_probabilities
from tests.samples import make_death_counts_df, make_table_df, collect_sorted_rows

AREAS = ["01", "02", "03", "04"]
YEARS = [2015, 2016, 2018, 2019]
AGES = np.arange(95)


@pytest.fixture(scope="module")
def world(spark):
    """Return synthetic deaths and population by area, year and age, as arrays and as DataFrames.

    The last area has no deaths, one age band is empty, and some rows have unmatched join keys.
    """
    rng = np.random.default_rng(4)
    population_per_age = rng.integers(
        200, 2000, (len(AREAS), len(YEARS), len(AGES) // 5)
    )
    population_per_age[0, 1, 10] = 0
    population = population_per_age.repeat(5, axis=2)
    rate_multiplier = np.outer([1.0, 0.6, 1.7, 0.0], np.linspace(1.1, 0.9, len(YEARS)))[
        :, :, None
    ]
    deaths = rng.poisson(population * rate_multiplier * 0.02 * 1.09 ** (AGES - 70))

    bands = [
        (YEARS[y], AREAS[a], 5 * band, 5 * band + 4, 5 * int(n) + 3)
        for (a, y, band), n in np.ndenumerate(population_per_age)
    ]
    counts = {
        (AREAS[a], YEARS[y], age): int(n)
        for (a, y, age), n in np.ndenumerate(deaths)
        if n
    }
    counts |= {
        ("2A", 2015, 70): 9,
        ("01", 2017, 70): 9,
        ("01", None, None): 9,
        ("01", 2015, -3): 9,
    }
    bands += [(2015, "971", 0, 94, 5000), (2015, "01", 95, None, 70)]
    return (
        deaths,
        population,
        make_death_counts_df(spark, counts),
        make_table_df(spark, "population_bands", bands),
    )


def test_gompertz_solves_the_likelihood_equations(world):
    deaths, population, counts_df, bands_df = world
    *fitted_rows, zero_deaths_row = collect_sorted_rows(
        fit_gompertz(counts_df, bands_df)
    )
    assert zero_deaths_row == ("04", 0, None, None, None)
    centred_ages = AGES[40:90] - 70
    for area, (_, total, rate, growth, rate_at_100) in enumerate(fitted_rows):
        observed = deaths[area, :, 40:90].sum(axis=0)
        expected = population[area, :, 40:90].sum(axis=0) * rate * growth**centred_ages
        assert total == observed.sum() == pytest.approx(expected.sum(), rel=1e-10)
        assert centred_ages @ expected == pytest.approx(
            centred_ages @ observed, rel=1e-9
        )
        assert growth == pytest.approx(1.09, abs=0.01)
        assert rate_at_100 == pytest.approx(rate * growth**30)


def test_relative_risks_match_iterative_proportional_fitting(world):
    deaths, population, counts_df, bands_df = world
    deaths = deaths[:, :, :90]
    population = population[:, :, :90]
    fitted = population.astype(float)
    risks = np.ones(len(AREAS))
    for _ in range(200):
        for axes in (0, 1), (0, 2), (1, 2):
            marginal = np.maximum(fitted.sum(axes, keepdims=True), 1e-300)
            correction = deaths.sum(axes, keepdims=True) / marginal
            fitted *= correction
        risks *= correction.ravel()
    person_years = population.sum((1, 2))

    codes, actual_deaths, actual_person_years, actual_risks = zip(
        *collect_sorted_rows(estimate_relative_risks(counts_df, bands_df))
    )
    assert list(codes) == AREAS
    assert list(actual_deaths) == list(deaths.sum((1, 2)))
    assert list(actual_person_years) == list(person_years)
    assert actual_risks == pytest.approx(
        risks / np.average(risks, weights=person_years), rel=1e-7
    )


def test_forecast_extrapolates_rank_one_fit(world):
    deaths, population, counts_df, bands_df = world
    log_rates = np.log((deaths.sum(0) + 0.5) / population.sum(0))[:, :90]
    mean = log_rates.mean(axis=0)
    centred = log_rates - mean
    age_loadings = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    period_index = centred @ age_loadings
    projected_index = period_index[-1] + np.arange(1, 11) * (
        period_index[-1] - period_index[0]
    ) / (YEARS[-1] - YEARS[0])
    expected_rates = np.exp(mean + np.outer(projected_index, age_loadings))

    forecast = np.array(
        collect_sorted_rows(
            forecast_mortality(compute_national_survival(counts_df, bands_df))
        )
    )
    years, ages, actual_rates, expectancy = forecast.reshape(10, 90, 4).transpose(
        2, 0, 1
    )
    assert list(years[:, 0]) == list(range(2020, 2030)) and list(ages[0]) == list(
        range(90)
    )
    np.testing.assert_allclose(actual_rates, expected_rates, rtol=1e-9)
    np.testing.assert_allclose(
        expectancy[:, 7], (1 - expected_rates).cumprod(axis=1).sum(axis=1), rtol=1e-9
    )


def test_forecast_is_empty_for_single_year_input(world):
    _, _, counts_df, bands_df = world
    assert forecast_mortality(
        compute_national_survival(counts_df, bands_df.filter("annee = 2015"))
    ).isEmpty()


def test_bootstrap_intervals_match_larger_simulation(world):
    deaths, population, counts_df, bands_df = world
    survival_df = survival_probabilities(counts_df, bands_df)
    rows = collect_sorted_rows(bootstrap_life_expectancy_intervals(survival_df))
    assert rows == collect_sorted_rows(
        bootstrap_life_expectancy_intervals(survival_df.repartition(3))
    )
    assert len(rows) == 3 * len(YEARS)

    rng = np.random.default_rng(5)
    for code, year, estimate, lower, upper in rows:
        cell = AREAS.index(code), YEARS.index(year)
        ages = slice(1, np.flatnonzero(deaths[cell]).max() + 1)
        observed = deaths[cell][ages]
        exposure = np.maximum(population[cell][ages], 1)
        samples = np.vstack([observed, rng.poisson(observed, (20_000, len(observed)))])
        expectancies = np.maximum(1 - samples / exposure, 0).cumprod(axis=1).sum(axis=1)
        assert estimate == pytest.approx(expectancies[0])
        assert (
            0.005 < (expectancies < lower).mean() < 0.06
            and 0.94 < (expectancies < upper).mean() < 0.995
        )


@pytest.mark.parametrize(
    "bands",
    [
        [(0, 4, 500), (5, 9, 800), (10, 14, 300), (15, None, 77)],
        [
            (0, 4, 9000),
            (5, 9, 10),
            (10, 14, 0),
            (15, 19, 7),
            (20, 20, 4000),
            (21, 29, 50),
        ],
        [(0, 2, 30), (5, 7, 3), (8, None, 1000), (9, 12, 2**31 - 1), (13, 17, 1)],
        [(0, 4, 0)],
    ],
)
def test_graduation_minimizes_roughness_and_preserves_band_totals(spark, bands):
    bands_df = make_table_df(
        spark, "population_bands", [(2020, "971", *band) for band in bands]
    )
    population_by_age = dict(
        collect_sorted_rows(graduate(bands_df), "age", "population")
    )
    closed_bands = {
        min_age: range(min_age, max_age + 1)
        for min_age, max_age, _ in bands
        if max_age is not None
    }
    smoothed_ages = {age for ages in closed_bands.values() for age in ages}
    assert len(population_by_age) == len(smoothed_ages) + len(bands) - len(closed_bands)

    def compute_gradient(age: int) -> float:
        return sum(
            population_by_age[age] - population_by_age[neighbour]
            for neighbour in (age - 1, age + 1)
            if neighbour in smoothed_ages
        )

    for min_age, _, total in bands:
        ages = closed_bands.get(min_age, [min_age])
        assert min(population_by_age[age] for age in ages) >= 0
        assert sum(population_by_age[age] for age in ages) == pytest.approx(
            total, rel=1e-6
        )
        # At the optimum, moving population between ages within a band cannot reduce roughness.
        if min_age in closed_bands and total:
            max_gradient = max(
                compute_gradient(age) for age in ages if population_by_age[age] > 0
            )
            assert max_gradient <= min(map(compute_gradient, ages)) + 1e-6 * max(
                population_by_age.values()
            )
