"""Parse fixed-width lines into typed death records. Shuffle-free and streaming-compatible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeledger.functions.ages import fractional_age, rounded_age
from lifeledger.functions.files import is_record_file
from lifeledger.functions.fixed_width import (
    DATE_FIELDS,
    FIELD_POSITIONS,
    field_text,
    parse_date,
    parse_sex,
)
from lifeledger.functions.identity import death_year, has_certificate
from lifeledger.functions.places import PLACE_CODE_PATTERN, departement

ALL_FIELDS = tuple(FIELD_POSITIONS)
PLACE_AND_DATES = ("code_lieu_deces", "date_naissance", "date_deces")
CERTIFICATE_FIELDS = ("code_lieu_deces", "date_deces", "num_acte_deces")


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Keep only lines from record files, excluding incomplete and unrelated files."""
    return lines.filter(is_record_file())


def parse_records(
    lines: DataFrame,
    fields: Sequence[str] = ALL_FIELDS,
    *,
    corrected_dates: bool = False
) -> DataFrame:
    """Parse `fields` from each line's `value` into typed columns, without failing or dropping rows.

    Blank text becomes `''`; an unparseable sex or date becomes null. See `parse_date` for
    `corrected_dates`.
    """

    def parse_field(field: str) -> Column:
        text = F.col(field)
        if field in DATE_FIELDS:
            return parse_date(text, corrected=corrected_dates)
        return parse_sex(text) if field == "sexe" else text

    extracted = lines.withColumns({field: field_text(field) for field in fields})
    parsed = extracted.withColumns({field: parse_field(field) for field in fields})
    # A single-row generator blocks predicate pushdown, so downstream filters use the parsed fields.
    # With a plain projection, they would be pushed down and re-parse the line for every condition.
    return parsed.select(*lines.columns, F.inline(F.array(F.struct(*fields))))


def filter_lines_without_certificate(lines: DataFrame) -> DataFrame:
    """Return the raw lines that have no valid certificate key to merge on."""
    return (
        parse_records(lines, CERTIFICATE_FIELDS)
        .filter(~has_certificate())
        .select(*lines.columns)
    )


def validate_records(lines: DataFrame) -> DataFrame:
    """Parse lines with the corrected date rule and add a rejection `reason`, null if valid."""
    _, place_end = FIELD_POSITIONS["code_lieu_deces"]
    birth_date = F.col("date_naissance")
    death_date = F.col("date_deces")
    reason = (
        F.when(F.trim("value") == "", "blank")
        .when(F.length("value") < place_end, "short")
        .when(F.col("sexe").isNull() | ~F.col("sexe").isin(1, 2), "bad_sex")
        .when(birth_date.isNull(), "bad_birth_date")
        .when(death_date.isNull(), "bad_death_date")
        .when(death_date < birth_date, "death_before_birth")
        .when(~F.col("code_lieu_deces").rlike(PLACE_CODE_PATTERN), "bad_place")
    )
    return parse_records(lines, corrected_dates=True).withColumn("reason", reason)


def with_ages(deaths: DataFrame) -> DataFrame:
    """Add each record's department, year of death, rounded age and fractional age."""
    return deaths.withColumns(
        {
            "code_departement": departement(),
            "annee_deces": death_year(),
            "age_rounded": rounded_age(),
            "age_fractional": fractional_age(),
        }
    )
