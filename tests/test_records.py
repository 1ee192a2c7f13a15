"""Tests for record-level field parsing, date validation and age calculation."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lifeledger import schemas
from lifeledger.functions.ages import completed_age, rounded_age
from lifeledger.functions.fixed_width import date_status, parse_date
from lifeledger.operators.records import parse_records, validate_records, with_ages
from tests.samples import (
    make_death_row,
    make_table_df,
    line,
    format_death_line,
    make_line_rows,
    collect_sorted_rows,
)

# The malformed dates and lines below are synthetic test data.
DATE_CASES = {
    "19450312": (date(1945, 3, 12), date(1945, 3, 12), "kept"),
    "20001015": (date(2000, 10, 15), date(2000, 10, 15), "kept"),
    "15821010": (date(1582, 10, 10), date(1582, 10, 10), "kept"),
    "20000315": (None, date(2000, 3, 15), "real_but_dropped"),
    "00001231": (None, None, "unknown_year"),
    "19450012": (None, None, "unknown_month"),
    "19450100": (None, None, "unknown_day"),
    "19000229": (None, None, "impossible"),
    "1945 101": (None, None, "malformed"),
    "١٩٤٠٠٣٠٥": (None, None, "malformed"),
    "1945": (None, None, "malformed"),
    "": (None, None, "blank"),
}


def make_lines_df(spark, *values):
    return make_table_df(
        spark, "death_lines", make_line_rows({"deces-2020.txt": list(values)})
    )


def test_date_parsing_and_status(spark):
    text = F.col("value")
    parsed_df = make_lines_df(spark, *DATE_CASES).select(
        text, parse_date(text), parse_date(text, corrected=True), date_status(text)
    )
    assert {text: tuple(rest) for text, *rest in parsed_df.collect()} == DATE_CASES


@pytest.mark.parametrize("year", [1, 1582, 1900, 2000, 2023, 2024, 9999])
def test_corrected_date_parsing_matches_python_for_all_mmdd_values(spark, year):
    def to_date_or_none(mmdd: int) -> date | None:
        try:
            return date(year, *divmod(mmdd, 100))
        except ValueError:
            return None

    input_df = spark.range(10_000).withColumn(
        "text", F.format_string(f"{year:04}%04d", "id")
    )
    parsed_df = input_df.select("id", parse_date(F.col("text"), corrected=True))
    assert dict(parsed_df.collect()) == {
        mmdd: to_date_or_none(mmdd) for mmdd in range(10_000)
    }


@pytest.mark.parametrize(
    "name", ["DUVAL*ANNE/", "ÉMERY*ZOÉ/", "𠮷DA*LÉO/", "\tTAB ", "X" * 80]
)
def test_record_round_trips_through_fixed_width_format(spark, name):
    record = make_death_row(name, town="SAINT-É")
    parsed_df = parse_records(
        make_lines_df(
            spark, format_death_line(record), format_death_line(record) + "é" * 500
        )
    )
    assert collect_sorted_rows(parsed_df, *schemas.DEATHS.names) == [record, record]


def test_short_lines_parse_to_blank_fields(spark):
    parsed_df = parse_records(make_lines_df(spark, "", "junk"))
    blanks = (None, None, "", "", "", None, "", "")
    assert collect_sorted_rows(parsed_df, *schemas.DEATHS.names) == [
        ("", *blanks),
        ("junk", *blanks),
    ]


def test_rejection_reason_is_first_failed_validation(spark):
    expected_reasons = {
        line(): None,
        line(born="20000101", place="2A004"): None,
        "   ": "blank",
        line(sexe="9")[:166]: "short",
        line(sexe="9", born=""): "bad_sex",
        line(born="19450000", died=""): "bad_birth_date",
        line(died="20201301"): "bad_death_date",
        line(born="20210101", place=""): "death_before_birth",
        line(place="2a004"): "bad_place",
    }
    validated_df = validate_records(make_lines_df(spark, *expected_reasons))
    assert (
        dict(collect_sorted_rows(validated_df, "value", "reason")) == expected_reasons
    )


def test_half_years_round_away_from_zero(spark):
    dates = "1950-01-15", "2020-07-15"
    records = [
        make_death_row("FORWARD", *dates),
        make_death_row("SWAPPED", *reversed(dates)),
    ]
    assert collect_sorted_rows(
        with_ages(make_table_df(spark, "deaths", records)), "age_rounded"
    ) == [(-71,), (71,)]


def test_ages_match_calendar_arithmetic_near_month_ends(spark):
    rng = random.Random(1)

    def sample_date_near_month_end() -> date:
        month_start = date(rng.randint(1990, 2004), rng.randint(1, 12), 1)
        return month_start - timedelta(rng.randint(0, 4))

    records = [
        make_death_row(
            born=sample_date_near_month_end(), died=sample_date_near_month_end()
        )
        for _ in range(4000)
    ]
    reference_age = F.round(F.months_between("date_deces", "date_naissance") / 12).cast(
        "int"
    )
    ages_df = make_table_df(spark, "deaths", records).select(
        "date_naissance", "date_deces", rounded_age(), reference_age, completed_age()
    )
    for birth_date, death_date, rounded, expected, completed in ages_df.collect():
        assert rounded == expected
        before_birthday = (death_date.month, death_date.day) < (
            birth_date.month,
            birth_date.day,
        )
        assert completed == death_date.year - birth_date.year - before_birthday
