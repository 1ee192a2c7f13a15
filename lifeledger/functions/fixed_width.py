"""Parse fields and dates from fixed-width lines in the `value` column."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published record layout: start and end position of each field in code points (1-based, inclusive).
FIELD_POSITIONS = {
    "nom_prenom": (1, 80),
    "sexe": (81, 81),
    "date_naissance": (82, 89),
    "code_lieu_naissance": (90, 94),
    "commune_naissance": (95, 124),
    "pays_ou_lieu_naissance": (125, 154),
    "date_deces": (155, 162),
    "code_lieu_deces": (163, 167),
    "num_acte_deces": (168, 176),
}
DATE_FIELDS = ("date_naissance", "date_deces")

# Dates are yyyyMMdd, with unknown components zero-filled.
DATE_PATTERN = r"^[0-9]{8}\z"
UNKNOWN_DATE_MARKER = "0000"


@cache
def field_text(field: str) -> Column:
    """Extract and trim a field; return an empty string if the line ends before it."""
    start, end = FIELD_POSITIONS[field]
    by_byte = F.substring(_ascii_bytes(), start, end - start + 1).cast("string")
    by_code_point = F.substring("value", start, end - start + 1)
    return F.trim(F.coalesce(by_byte, by_code_point))


def parse_sex(text: Column) -> Column:
    """Parse a one-character sex code as an integer; return null if it is not a digit."""
    return F.when(text.between("0", "9"), text.cast("int"))


def parse_date(text: Column, *, corrected: bool = False) -> Column:
    """Parse a yyyyMMdd date; return null if it is unknown or invalid.

    The published rule treats any value containing `0000` as unknown, which nulls dates from January
    to September 2000. With `corrected`, every valid date in the years 1 to 9999 is kept.
    """
    is_unknown = (
        text.startswith(UNKNOWN_DATE_MARKER)
        if corrected
        else text.contains(UNKNOWN_DATE_MARKER)
    )
    digits = F.when(~is_unknown & text.rlike(DATE_PATTERN), text.cast("int"))
    year = (digits / 10_000).cast("int")
    month = (digits / 100).cast("int") % 100
    day = digits % 100
    # Spark's date parsers raise an exception for every invalid value, which is slow. Date
    # arithmetic never fails, and an out-of-range day rolls over into another month.
    first_of_month = F.add_months(
        F.lit("0001-01-01").cast("date"), (year - 1) * 12 + month - 1
    )
    candidate_date = F.date_add(first_of_month, day - 1)
    return F.when(F.month(candidate_date) == month, candidate_date)


def date_status(text: Column) -> Column:
    """Return `kept` if `text` parses under the published rule, otherwise the rejection reason."""
    return (
        F.when(parse_date(text).isNotNull(), "kept")
        .when(text == "", "blank")
        .when(~text.rlike(DATE_PATTERN), "malformed")
        .when(text.substr(1, 4) == "0000", "unknown_year")
        .when(text.substr(5, 2) == "00", "unknown_month")
        .when(text.substr(7, 2) == "00", "unknown_day")
        .when(parse_date(text, corrected=True).isNull(), "impossible")
        .otherwise("real_but_dropped")
    )


@cache
def _ascii_bytes() -> Column:
    """Return the line as bytes if it is all ASCII, otherwise null.

    Indexing by code point scans the line from its start, which would dominate ingestion time.
    Nearly all lines are ASCII, which decodes identically as Latin-1 and can be sliced by byte.
    """
    raw_bytes = F.col("value").cast("binary")
    return F.when(
        F.octet_length(F.decode(raw_bytes, "ISO-8859-1")) == F.octet_length(raw_bytes),
        raw_bytes,
    )
