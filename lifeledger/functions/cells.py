"""Column expressions for parsing population workbook cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The workbook's two age-band header formats.
CLOSED_BAND_PATTERN = "([0-9]+) à ([0-9]+) ans"
OPEN_BAND_PATTERN = "([0-9]+) ans et plus"


def strip(cell: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.regexp_replace(cell, r"(?U)^\s+|\s+\z", "")


def parse_integer(cell: Column) -> Column:
    """Parse the integer part of a cell such as `12` or ` 12.6`; return null for other formats."""
    return F.regexp_extract(cell, r"(?U)^\s*([0-9]+)(?:\.[0-9]+)?\s*\z", 1).try_cast(
        "int"
    )


def parse_age_band(header: Column) -> Column:
    """Parse a header into (`age_de`, `age_jusqua`); null unless a pattern matches exactly once."""

    def matches_once(pattern: str) -> Column:
        return F.regexp_count(header, F.lit(pattern)) == 1

    def extract_age(pattern: str, group: int) -> Column:
        return F.regexp_extract(header, pattern, group).try_cast("int")

    def make_band(min_age: Column, max_age: Column) -> Column:
        return F.struct(min_age.alias("age_de"), max_age.alias("age_jusqua"))

    closed_band = make_band(
        extract_age(CLOSED_BAND_PATTERN, 1), extract_age(CLOSED_BAND_PATTERN, 2)
    )
    open_band = make_band(extract_age(OPEN_BAND_PATTERN, 1), F.lit(None).cast("int"))
    return F.when(matches_once(CLOSED_BAND_PATTERN), closed_band).when(
        matches_once(OPEN_BAND_PATTERN), open_band
    )
