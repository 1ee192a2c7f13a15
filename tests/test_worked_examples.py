"""Small test cases with hand-calculated expected results, independent of any reference SQL."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lifeledger.models import nowcast, seasonality, small_areas
from lifeledger.operators import demography, life_tables, mean_ages
from lifeledger.operators.gazetteer import commune_names
from lifeledger.operators.migration import net_migration
from lifeledger.operators.quality import audit_certificate_numbering
from lifeledger.operators.weekly import weekly_excess
from tests.samples import (
    make_death_counts_df,
    make_death_row,
    make_table_df,
    line,
    make_line_rows,
    collect_sorted_rows,
)

DEATH_DATE = date(2020, 4, 6)


def make_death_at_age(age: float | None, place: str = "01001", **overrides) -> tuple:
    birth_date = None if age is None else DEATH_DATE - timedelta(365 * age)
    return make_death_row(born=birth_date, died=DEATH_DATE, place=place, **overrides)


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


def test_rankings_break_ties_by_code_rank_nulls_lowest_and_use_exclusive_threshold(
    spark,
):
    ages = {
        "B": [70, 90, None],
        "A": [80] * 3,
        "C": [None] * 3,
        "D": [10, 20, 30],
        "E": [99, 99],
    }
    deaths_df = make_table_df(
        spark,
        "deaths",
        [make_death_at_age(age, place) for place in ages for age in ages[place]],
    )
    means_df = mean_ages.mean_ages(mean_ages.commune_totals(deaths_df), [2])
    assert collect_sorted_rows(
        mean_ages.rank_extremes(means_df, "code_lieu_deces", size=3).drop("threshold")
    ) == [
        ("highest", 1, "A", 80.0, 3),
        ("highest", 2, "B", 80.0, 3),
        ("highest", 3, "D", 20.0, 3),
        ("lowest", 1, "C", None, 3),
        ("lowest", 2, "D", 20.0, 3),
        ("lowest", 3, "A", 80.0, 3),
    ]


def test_cube_distinguishes_subtotal_from_null_sex(spark):
    deaths = [
        make_death_at_age(60, sexe=1),
        make_death_at_age(90, sexe=None),
        make_death_at_age(30, "02001", sexe=1),
    ]
    cube_df = mean_ages.mean_age_cube(make_table_df(spark, "deaths", deaths))
    assert collect_sorted_rows(
        cube_df.filter("level IN (3, 6, 7)").drop("annee_deces")
    ) == [
        (3, "01", None, 2, 75.0),
        (3, "02", None, 1, 30.0),
        (6, None, 1, 2, 45.0),
        (6, None, None, 1, 90.0),
        (7, None, None, 3, 60.0),
    ]


def test_flows_include_origin_and_destination_shares(spark):
    deaths = [
        make_death_at_age(70),
        make_death_at_age(80),
        make_death_at_age(40, "02001"),
        make_death_at_age(50, birthplace="99350"),
    ]
    assert collect_sorted_rows(
        mean_ages.birth_death_flows(make_table_df(spark, "deaths", deaths))
    ) == [
        ("02", "01", 2, 2 / 3, 2 / 3, 75.0),
        ("02", "02", 1, 1 / 3, 1.0, 40.0),
        ("99350", "01", 1, 1.0, 1 / 3, 50.0),
    ]


def test_weekly_baseline_counts_empty_years_and_compares_week_53_to_week_52(spark):
    weekly_counts = {
        (1974, 1): 1,
        (2014, 52): 9,
        (2015, 52): 4,
        (2015, 53): 7,
        (2019, 52): 6,
        (2020, 53): 3,
    }
    deaths = [
        make_death_row(died=date.fromisocalendar(*week, 7))
        for week in weekly_counts
        for _ in range(weekly_counts[week])
    ]
    result_df = weekly_excess(make_table_df(spark, "deaths", deaths)).filter(
        "iso_year IN (1974, 2019, 2020)"
    )
    assert collect_sorted_rows(
        result_df, "iso_year", "iso_week", "baseline", "excess"
    ) == approx_rows(
        [(1974, 1, None, None), (2019, 52, 2.6, 3.4), (2020, 53, 2.0, 1.0)]
    )


def test_standardized_rates_are_independent_of_age_structure(spark):
    young = [(0, 49, 300), (50, None, 100)]
    old = [(0, 49, 100), (50, None, 300)]
    bands = [
        (2020, code, *band)
        for code, age_bands in (("01", young), ("02", old))
        for band in age_bands
    ]
    death_counts = {
        ("01", 2020, 9): 3,
        ("01", 2020, 99): 10,
        ("02", 2020, 9): 1,
        ("02", 2020, 50): 30,
    }
    rates_df = demography.compute_standardized_rates(
        make_death_counts_df(spark, death_counts),
        make_table_df(spark, "population_bands", bands),
    )
    assert collect_sorted_rows(
        rates_df, "crude_rate", "standardized_rate", "mortality_ratio"
    ) == approx_rows([(32.5, 55.0, 1.0), (77.5, 55.0, 1.0)])


def test_cohort_survivors_equal_deaths_at_or_above_each_age(spark):
    death_dates = ["1980-06-01", "1981-05-31", "1990-06-01", "2000-06-01", "1899-01-01"]
    deaths_df = make_table_df(
        spark,
        "deaths",
        [make_death_row(born="1900-06-01", died=day) for day in death_dates],
    )
    assert collect_sorted_rows(
        demography.cohort_survival(deaths_df).drop("annee_naissance", "sexe")
    ) == [
        (80, 2, 4, 0.5, 8.0),
        (90, 1, 2, 0.5, 5.5),
        (100, 1, 1, 0.0, 0.5),
    ]


def test_pooling_sums_deaths_and_population_over_five_years_before_dividing(spark):
    bands = [
        (year, "01", 1, 1, population)
        for year, population in {2015: 10, 2016: 30, 2020: 10}.items()
    ]
    deaths_df = make_death_counts_df(
        spark, {("01", 2015, 1): 5, ("01", 2018, 1): 99, ("01", 2020, 1): 10}
    )
    pooled_df = life_tables.pooled_life_expectancy(
        deaths_df, make_table_df(spark, "population_bands", bands)
    )
    assert collect_sorted_rows(pooled_df.drop("code_departement")) == [
        (2015, 1, 5, 0.5),
        (2016, 2, 5, 0.875),
        (2020, 2, 10, 0.75),
    ]


def test_tied_expectancies_share_rank_and_rank_change_is_null_after_missing_year(spark):
    expectancies = {2017: [80.0, 80.0, 70.0], 2018: [60.0, 75.0, 90.0], 2020: [1.0]}
    rows = [
        (code, year, value)
        for year in expectancies
        for code, value in zip("ABC", expectancies[year])
    ]
    ranked_df = life_tables.rank_departements(
        spark.createDataFrame(
            rows, "code_departement string, annee int, esperance float"
        )
    )
    columns = "annee", "code_departement", "position", "year_median", "places_gained"
    assert collect_sorted_rows(ranked_df, *columns) == [
        *[
            (2017, "A", 1, 80.0, None),
            (2017, "B", 1, 80.0, None),
            (2017, "C", 3, 80.0, None),
        ],
        *[(2018, "A", 3, 75.0, -2), (2018, "B", 2, 75.0, -1), (2018, "C", 1, 75.0, 2)],
        (2020, "A", 1, 1.0, None),
    ]


def test_life_expectancy_by_sex_uses_sex_specific_population(spark):
    def union_by_sex(male_df, female_df):
        return male_df.withColumn("sexe", F.lit(1)).union(
            female_df.withColumn("sexe", F.lit(2))
        )

    deaths_df = union_by_sex(
        make_death_counts_df(spark, {("01", 2020, 1): 2}),
        make_death_counts_df(spark, {("01", 2020, 2): 2}),
    )
    bands_df = union_by_sex(
        *(
            make_table_df(spark, "population_bands", [(2020, "01", 1, 2, n)])
            for n in (8, 16)
        )
    )
    assert collect_sorted_rows(
        life_tables.life_expectancy_by_sex(deaths_df, bands_df)
    ) == [("01", 2020, 0.5, 1.75)]


def test_nowcast_scales_recent_years_by_development_factors(spark):
    triangle = {
        (2018, 2018): 4,
        (2018, 2019): 1,
        (2018, 2020): 1,
        (2019, 2019): 4,
        (2019, 2020): 3,
    }
    files = {}
    for (death_year, registration_year), count in (
        triangle | {(2020, 2020): 5}
    ).items():
        lines = [
            line(f"N{registration_year}-{n}", died=f"{death_year}0406")
            for n in range(count)
        ]
        files.setdefault(f"deces-{registration_year}.txt", []).extend(lines)
    result_df = nowcast.nowcast(
        make_table_df(spark, "death_lines", make_line_rows(files))
    )
    # Cumulative deaths grow from 8 to 12 between the first and second reporting years (factor 1.5),
    # and from 5 to 6 between the second and third (factor 1.2).
    assert collect_sorted_rows(
        result_df, "annee_deces", "reported", "expected_final"
    ) == approx_rows([(2018, 6, 6.0), (2019, 7, 7 * 1.2), (2020, 5, 5 * 1.5 * 1.2)])


def test_single_month_spike_shifts_seasonal_baseline_and_triggers_one_alert(spark):
    deaths_df = make_table_df(spark, "deaths", [make_death_row(died="2020-12-15")] * 12)
    bands_df = make_table_df(spark, "population_bands", [(2020, "01", 0, 4, 1)])
    result_df = seasonality.detect_seasonal_alerts(
        seasonality.count_monthly_deaths(deaths_df, bands_df)
    )
    expected_baseline = [
        (month, 1 + 2 * math.cos(math.pi * month / 6)) for month in range(1, 13)
    ]
    assert collect_sorted_rows(result_df, "month", "expected") == approx_rows(
        expected_baseline
    )
    assert collect_sorted_rows(
        result_df.filter("alert"), "month", "upper_limit"
    ) == approx_rows([(12, 3 + 2 * 3)])


def test_small_commune_means_shrink_toward_departement_mean(spark):
    deaths = [
        make_death_at_age(50),
        make_death_at_age(70),
        make_death_at_age(80, "01002"),
        make_death_at_age(100, "01002"),
    ]
    shrunk_df = small_areas.compute_shrunk_mean_ages(
        make_table_df(spark, "deaths", deaths)
    )
    # Within-commune variance is 200 and between-commune variance is (900 - 200) / 4. With two
    # deaths per commune, the weight is 350 / (350 + 200).
    assert collect_sorted_rows(
        shrunk_df, "age_moyen_deces", "weight", "shrunk_age"
    ) == approx_rows([(60, 7 / 11, 75 - 15 * 7 / 11), (90, 7 / 11, 75 + 15 * 7 / 11)])


def test_years_of_life_lost_are_counted_only_up_to_age_limit(spark):
    deaths_df = make_death_counts_df(
        spark, {("01", 2020, 60): 2, ("01", 2020, 64): 1, ("01", 2020, 65): 9}
    )
    bands_df = make_table_df(spark, "population_bands", [(2020, "01", 60, 69, 1000)])
    result_df = demography.compute_premature_mortality(deaths_df, bands_df)
    assert collect_sorted_rows(result_df) == [("01", 2020, 500, 3, 11, 6.0, 22.0)]


def test_commune_uses_most_frequent_name_with_alphabetical_tiebreak(spark):
    deaths = [
        make_death_row(town=town)
        for town in ("Laon ", "LAON", "LAN", "LAN", "LYON", "", None)
    ]
    deaths.append(make_death_row(town="ROME", birthplace="99127"))
    assert collect_sorted_rows(
        commune_names(make_table_df(spark, "deaths", deaths))
    ) == [("02002", "LAN", 5, 3, 0.4)]


def test_only_certificate_sequence_gaps_count_as_missing_deaths(spark):
    numbers = {
        "01001": ["1", "02", "2", "4", "5", "1219"],
        "01002": ["1219"],
        "00000": ["1", "3"],
    }
    deaths = [
        make_death_row(number, place=place, number=number)
        for place in numbers
        for number in numbers[place]
    ]
    deaths += [make_death_row(died="1935-01-01", number=number) for number in "13"]
    assert collect_sorted_rows(
        audit_certificate_numbering(make_table_df(spark, "deaths", deaths))
    ) == [
        ("00000", 2020, False, 2, 3, 0, 0, 0),
        ("01001", 1935, False, 2, 3, 0, 0, 0),
        ("01001", 2020, True, 6, 5, 1, 1, 1),
        ("01002", 2020, True, 1, 0, 0, 1, 0),
    ]


def test_net_migration_equals_cohort_population_change_plus_deaths(spark):
    bands = [
        (2010, "971", 60, 64, 110),
        (2015, "971", 65, 69, 90),
        (2010, "01", 60, 64, 5),
    ]
    birth_death_years = [
        ("1945", "2010"),
        ("1949", "2014"),
        ("1950", "2012"),
        ("1947", "2015"),
    ]
    deaths = [
        make_death_row(born=f"{b}-12-31", died=f"{d}-01-01", place="97101")
        for b, d in birth_death_years
    ]
    result_df = net_migration(
        make_table_df(spark, "deaths", deaths),
        make_table_df(spark, "population_bands", bands),
    )
    assert collect_sorted_rows(result_df) == [("971", 2010, 60, 110, 90, 2, -18, -36.0)]
