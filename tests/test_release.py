"""Tests for disclosure control, certificate version history and date heaping audits."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lifeledger import schemas
from lifeledger.operators.disclosure import compute_publishable_mean_ages
from lifeledger.operators.history import certificate_history, register_as_of
from lifeledger.operators.merging import latest_certificates
from lifeledger.operators.quality import audit_date_heaping
from lifeledger.operators.records import parse_records
from lifeledger.sources.tables import Register
from tests.samples import make_death_row, make_table_df, line, collect_sorted_rows


def persons(counts_by_place: dict[str, int], year: int = 2020) -> list[tuple]:
    places = [place for place, count in counts_by_place.items() for _ in range(count)]
    return [
        make_death_row(f"N{n}", died=date(year, 1, n), place=place)
        for n, place in enumerate(places, 1)
    ]


def collect_released_groups(spark, records: list[tuple]) -> list[tuple]:
    """Return each group's keys, count and whether its mean is published (minimum group size 3)."""
    groups = collect_sorted_rows(
        compute_publishable_mean_ages(
            make_table_df(spark, "deaths", records), smallest_group=3
        )
    )
    return [(*group, mean is not None) for *group, mean in groups]


def test_small_groups_roll_up_without_dropping_deaths(spark):
    records = persons({"01001": 3, "01002": 2, "01003": 1, "02001": 2, "03001": 1})
    assert collect_released_groups(
        spark, [*records, make_death_row(born=None, place="01002")]
    ) == [
        (2020, "01", "01001", 3, True),
        (2020, "01", None, 3, True),
        (2020, None, None, 3, True),
    ]


def test_undersized_remainder_is_pooled_with_smallest_publishable_group(spark):
    records = persons({"01001": 4, "01002": 3}) + persons({"01001": 1}, 2019) * 9
    assert collect_released_groups(spark, records) == [
        (2020, "01", "01001", 4, True),
        (None, None, None, 12, True),
    ]


def test_mean_is_suppressed_for_duplicates_and_variants_of_one_death(spark):
    variants = [
        make_death_row("DUVAL*ANNA/"),
        make_death_row(born="1940-05-03"),
        make_death_row(number="2"),
    ]
    assert collect_released_groups(spark, [make_death_row()] * 5 + variants) == [
        (None, None, None, 8, False)
    ]


def test_history_adds_versions_only_for_changes_including_reverts(spark):
    lines = [line(), line(), line("DUVAL*ANNA/", born=""), line()]
    rows = [
        (n, "a.txt", datetime(2021, n, 1), value)
        for n, value in enumerate(lines, start=1)
    ]
    history_df = certificate_history(
        parse_records(make_table_df(spark, "death_lines", rows))
    )
    changed_fields = ["nom_prenom", "date_naissance"]
    assert collect_sorted_rows(
        history_df, "version_no", "line_id", "valid_to", "changed_fields"
    ) == [
        (1, 1, date(2021, 3, 1), []),
        (2, 3, date(2021, 4, 1), changed_fields),
        (3, 4, None, changed_fields),
    ]


@pytest.mark.parametrize(
    "day", [date(2019, 8, 18), date(2021, 8, 19), date(2030, 1, 1)]
)
def test_register_as_of_returns_point_in_time_snapshot(spark, awkward_register, day):
    records_df = parse_records(Register(spark, str(awkward_register)).lines)
    expected_df = latest_certificates(
        records_df.filter(F.to_date("published_at") <= day)
    )
    snapshot_df = register_as_of(certificate_history(records_df), day)
    assert collect_sorted_rows(snapshot_df) == collect_sorted_rows(
        expected_df, *schemas.DEATHS.names
    )


def test_date_heaping_audit_flags_only_placeholder_birth_date(spark):
    days = [date(1940, 1, 1) + timedelta(n) for n in range(4 * 365 + 1)] * 5
    records = [make_death_row(born=day, died=None, birthplace="99350") for day in days]
    records += [make_death_row(born="1941-12-31", died=None, birthplace="99350")] * 40
    audit_df = audit_date_heaping(make_table_df(spark, "deaths", records))
    assert collect_sorted_rows(audit_df.filter("heaped")) == [
        ("date_naissance", True, 12, 31, 60, 20.0, True)
    ]
    assert collect_sorted_rows(
        audit_df.filter("month = 2 AND day = 29"), "records", "expected"
    ) == [(5, 5.0)]
