"""Tests for excess mortality episode detection, using Poisson counts with injected spikes."""

import math
from collections.abc import Callable
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifeledger.models.episodes import detect_mortality_episodes
from lifeledger.queries import estimates
from tests.samples import (
    make_death_row,
    make_table_df,
    collect_sorted_rows,
    make_square_outline,
)

ADJACENT_DEPARTMENTS = [f"{n:02}" for n in range(1, 31)]
OUTLINES = [
    make_square_outline(code, x) for x, code in enumerate(ADJACENT_DEPARTMENTS)
] + [make_square_outline("2A", 99)]
WEEK = timedelta(7)
WEEKS = [date(2010, 1, 4) + n * WEEK for n in range(520)]


def simulate_episodes(spark, baseline: float, multiplier: Callable[[str, date], float]):
    """Detect episodes in weekly department deaths simulated at `baseline` * `multiplier`, with a winter peak."""
    rng, counts = np.random.default_rng(5), []
    for week in WEEKS:
        seasonality = 1 + 0.25 * math.cos(2 * math.pi * week.timetuple().tm_yday / 365)
        for code in (*ADJACENT_DEPARTMENTS, "2A"):
            counts.append(
                (
                    f"{code}001",
                    week,
                    int(rng.poisson(baseline * seasonality * multiplier(code, week))),
                )
            )
    counts_df = spark.createDataFrame(
        counts, "code_lieu_deces string, date_deces date, n int"
    )
    exploded_df = counts_df.filter("n > 0").withColumn(
        "n", F.explode(F.sequence(F.lit(1), "n"))
    )
    records_df = exploded_df.withColumn("nom_prenom", F.col("n").cast("string")).drop(
        "n"
    )
    edge_case_rows = [
        make_death_row(died=None),
        make_death_row(place=None),
        make_death_row(died="2015-06-01"),
        make_death_row(died="1890-01-01"),
    ]
    deaths_df = make_table_df(spark, "deaths", edge_case_rows * 200).unionByName(
        records_df, allowMissingColumns=True
    )
    return detect_mortality_episodes(
        deaths_df, make_table_df(spark, "departement_outlines", OUTLINES)
    )


def test_noise_seasonality_and_duplicates_produce_no_episodes(spark):
    assert simulate_episodes(spark, 1.5, lambda *_: 1).isEmpty()


def test_tripled_coverage_produces_no_episodes(spark):
    assert simulate_episodes(
        spark, 4, lambda _, week: 3 if week >= WEEKS[230] else 1
    ).isEmpty()


def test_national_spike_undetectable_per_department_is_one_episode(spark):
    spike_weeks = WEEKS[175:177]
    (episode,) = simulate_episodes(
        spark, 2.5, lambda _, week: 2 if week in spike_weeks else 1
    ).collect()
    assert [episode.first_week, episode.last_week] == spike_weeks and len(
        episode.departements
    ) > 28
    assert episode.excess == pytest.approx(episode.nombre_deces / 2, rel=0.25)


def test_wave_spreading_across_year_boundary_is_one_episode(spark):
    start = date(2014, 12, 22)
    wave = [("01", 0), ("02", 0), ("02", 1), ("03", 1), ("04", 1), ("04", 2), ("2A", 1)]
    affected_cells = {(code, start + n * WEEK) for code, n in wave}
    episodes_df = simulate_episodes(
        spark, 2, lambda *cell: 20 if cell in affected_cells else 1
    )
    assert collect_sorted_rows(
        episodes_df, "first_week", "last_week", "departements"
    ) == [
        (start, start + 2 * WEEK, ["01", "02", "03", "04"]),
        (start + WEEK, start + WEEK, ["2A"]),
    ]


def test_may_1978_spike_in_sample_data_is_one_top_five_episode(spark, data_root):
    episodes_df = estimates.mortality_episodes(spark, str(data_root / "sf0.1"))
    start_weeks = [
        row.first_week for row in episodes_df.orderBy(F.desc("excess")).collect()
    ]
    (spike_start,) = [
        week for week in start_weeks if date(1978, 4, 20) < week < date(1978, 6, 10)
    ]
    assert spike_start in start_weeks[:5] and len(start_weeks) < 30
