"""Test small-area estimates against ground truth and brute-force implementations."""

from datetime import date, timedelta

import numpy as np
import pytest

from lifeledger.models.age_profiles import age_profiles, cluster_profiles
from lifeledger.models.small_areas import estimate_commune_life_expectancy
from lifeledger.models.smoothing import smooth_mean_ages
from lifeledger.sources.tables import Register
from tests.samples import (
    make_death_row,
    make_table_df,
    collect_sorted_rows,
    make_square_outline,
)


def make_death_at_age(age: float, place: str, year: int = 2020) -> tuple:
    death_date = date(year, 6, 1)
    return make_death_row(
        born=death_date - timedelta(round(age * 365)), died=death_date, place=place
    )


def test_smoothed_ages_satisfy_smoothing_equations(spark):
    chain = ["01", "02", "03"]
    island = ["2A"]
    pair = ["04", "05"]
    outlines = [
        make_square_outline(code, x)
        for code, x in zip(chain + island + pair, [0, 1, 2, 9, 20, 21])
    ]
    records = [
        make_death_at_age(60, "01001"),
        make_death_at_age(70, "01002"),
        make_death_at_age(90, "03001"),
        make_death_at_age(50, "2A004"),
    ]
    records += [
        make_death_at_age(40, "04001", 2021),
        make_death_at_age(10, "97101"),
        make_death_row(born=None, place="02001"),
    ]
    tables = make_table_df(spark, "deaths", records), make_table_df(
        spark, "departement_outlines", outlines
    )
    rows = collect_sorted_rows(smooth_mean_ages(*tables))

    assert [row[:4] for row in rows if row[2]] == [
        ("01", 2020, 2, 65.0),
        ("03", 2020, 1, 90.0),
        ("04", 2021, 1, 40.0),
        ("2A", 2020, 1, 50.0),
    ]
    smoothed_ages = {(code, year): smoothed for code, year, *_, smoothed in rows}
    left, middle, right = (smoothed_ages.pop((code, 2020)) for code in chain)
    assert left == pytest.approx((130 + 10 * middle) / 12)
    assert middle == pytest.approx((left + right) / 2)
    assert right == pytest.approx((90 + 10 * middle) / 11)
    disconnected_ages = [
        smoothed_ages.pop(key) for key in [("2A", 2020), ("04", 2021), ("05", 2021)]
    ]
    assert disconnected_ages == pytest.approx([50, 40, 40])
    assert list(smoothed_ages.values()) == [None] * 6


def lloyd_cost(points: np.ndarray, rng: np.random.Generator) -> float:
    centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
    for _ in range(200):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        centroids = np.array(
            [points[nearest == k].mean(axis=0) for k in np.unique(nearest)]
        )
    return distances.min(axis=1).sum()


def test_clustering_cost_is_comparable_to_k_means_with_restarts(spark, sample_register):
    profiles_df = age_profiles(Register(spark, str(sample_register)).deaths)
    rows = collect_sorted_rows(cluster_profiles(profiles_df))
    assert rows == collect_sorted_rows(cluster_profiles(profiles_df.repartition(5)))

    points = np.array([row[2] for row in rows])
    clusters = np.array([row[3] for row in rows])
    np.testing.assert_allclose(points.sum(axis=1), 1)
    centroids = np.array([points[clusters == k].mean(axis=0) for k in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    rng = np.random.default_rng(6)
    median_cost = np.median([lloyd_cost(points, rng) for _ in range(10)])
    assert distances[range(len(points)), clusters].sum() <= 1.05 * median_cost
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.99


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("lifeledger.models.age_profiles.MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_profiles(
            age_profiles(
                make_table_df(spark, "deaths", [make_death_at_age(50, "01001")] * 11)
            )
        )


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_identical_profiles_share_a_cluster(spark, kinds):
    ages = [44.9, 45, 70, 85][:kinds]
    records = [
        make_death_at_age(age, f"0{k}00{suffix}")
        for k, age in enumerate(ages)
        for suffix in (1, 2)
    ] * 11
    records += [make_death_at_age(80, "09001")] * 10 + [
        make_death_at_age(-1, "09001"),
        make_death_row(born=None, place="09001"),
    ]
    rows = collect_sorted_rows(
        cluster_profiles(age_profiles(make_table_df(spark, "deaths", records)))
    )
    assert len(rows) == 2 * kinds
    assert [profile.index(1.0) for _, _, profile, _ in rows[::2]] == list(range(kinds))
    assert [row[3] for row in rows[::2]] == [row[3] for row in rows[1::2]]
    assert len({row[3] for row in rows}) == kinds


def test_commune_life_expectancy_recovers_known_mortality(spark):
    rng = np.random.default_rng(7)
    ages = np.arange(1, 111)
    cumulative_hazard = np.cumsum(0.02 * 1.1 ** (ages - 70))
    factors = {f"01{n:03}": np.exp(rng.normal(0, 0.25)) for n in range(60)}
    sizes = dict(zip(factors, [5, 400] * 30))
    lifespans = {
        place: 1
        + np.searchsorted(
            cumulative_hazard * factor, rng.exponential(size=sizes[place])
        )
        for place, factor in factors.items()
    }
    all_lifespans = np.concatenate(list(lifespans.values()))
    bands = [
        (2020, "01", int(age), int(age), int((all_lifespans >= age).sum()))
        for age in ages
    ]
    records = [
        make_death_at_age(span, place)
        for place, spans in lifespans.items()
        for span in spans
    ]
    records += [
        make_death_at_age(80, "2A004"),
        make_death_at_age(-5, "01999"),
        make_death_row(born=None, place="01998"),
    ]
    tables = make_table_df(spark, "deaths", records), make_table_df(
        spark, "population_bands", bands
    )
    rows = {
        row.code_lieu_deces: row
        for row in estimate_commune_life_expectancy(*tables).collect()
    }

    assert rows.pop("2A004").esperance is None and rows.keys() == factors.keys()
    expected = {
        place: np.exp(-factor * cumulative_hazard).sum()
        for place, factor in factors.items()
    }

    def compute_mae(estimator, size: int) -> float:
        return np.mean(
            [abs(estimator(p) - expected[p]) for p in factors if sizes[p] == size]
        )

    departement_mae = compute_mae(lambda p: rows[p].esperance_departement, 400)
    assert compute_mae(lambda p: rows[p].esperance, 400) < departement_mae / 2
    assert compute_mae(lambda p: rows[p].esperance, 5) < compute_mae(
        lambda p: lifespans[p].mean() - 1, 5
    )
    assert np.mean([rows[p].low <= expected[p] <= rows[p].high for p in factors]) >= 0.8
