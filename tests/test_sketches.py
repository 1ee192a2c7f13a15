"""Tests that approximate aggregations stay within their error bounds."""

import bisect
from collections import Counter, defaultdict

import pytest

from lifeledger.queries import audits
from tests.comparison import run_sql

pytestmark = pytest.mark.parametrize(
    "register", ["awkward_register", "sample_register"], indirect=True
)


def records(register) -> list[tuple]:
    """Return (name, area, birth date, death date) for each death record."""
    columns = "nom_prenom, left(code_lieu_deces, 2) AS area, date_naissance, date_deces"
    table = run_sql(f"SELECT {columns} FROM deaths", register)
    return list(zip(*table.to_pydict().values()))


def test_approx_deciles_are_within_rank_error_bound(spark, register):
    ages = defaultdict(list)
    for _, area, birth_date, death_date in records(register):
        if area and birth_date and death_date:
            for group in area, None:
                ages[group].append((death_date - birth_date).days / 365)
    ages = {group: sorted(values) for group, values in ages.items()}

    rows = audits.approx_age_quantiles(spark, str(register)).collect()
    assert len(rows) == 9 * len(ages)
    for area, percentile, size, age in rows:
        min_rank = bisect.bisect_left(ages[area], age) + 1
        max_rank = bisect.bisect_right(ages[area], age)
        tolerance = 0.005 * size + 1
        assert size == len(ages[area]) and min_rank <= max_rank
        assert min_rank - tolerance <= size * percentile / 100 <= max_rank + tolerance


def test_approx_distinct_person_counts_are_within_tolerance(spark, register):
    people = defaultdict(list)
    for name, area, birth_date, death_date in records(register):
        if name and area and birth_date and death_date:
            for group in (
                (area, death_date.year),
                (area, None),
                (None, death_date.year),
                (None, None),
            ):
                people[group].append((name.upper(), birth_date, death_date))

    rows = audits.approx_distinct_persons(spark, str(register)).collect()
    assert {(area, year): n for area, year, n, _ in rows} == {
        g: len(p) for g, p in people.items()
    }
    for area, year, _, estimate in rows:
        assert estimate == pytest.approx(len(set(people[area, year])), rel=0.03, abs=2)


def test_approx_frequent_surnames_has_no_false_negatives(spark, register):
    counts = Counter(
        (death_date.year // 10 * 10, name.split("*")[0].strip(" ").upper())
        for name, _, _, death_date in records(register)
        if death_date and name and "*" in name and name.split("*")[0].strip(" ")
    )
    decade_totals = Counter(decade for decade, _ in counts.elements())

    rows = audits.approx_frequent_surnames(spark, str(register)).collect()
    frequent_keys = {
        key for key, count in counts.items() if count >= 0.002 * decade_totals[key[0]]
    }
    assert frequent_keys <= {(row.decade, row.surname) for row in rows}
    for decade, surname, estimate, total in rows:
        assert (
            total == decade_totals[decade] and counts[decade, surname] >= 0.001 * total
        )
        assert estimate == pytest.approx(counts[decade, surname], abs=0.001 * total)
