"""Place code expressions. Codes are compared exactly as stored, never trimmed or case-folded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OVERSEAS_PREFIXES = ("97", "98")
ABROAD_PREFIX = "99"
UNKNOWN_PLACE_CODE = "00000"
PLACE_CODE_PATTERN = r"^(?:[0-9]{2}|2[AB])[0-9]{3}\z"


def is_non_empty(column: str) -> Column:
    """Return whether a string column is neither null nor empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def has_place() -> Column:
    """Return whether a record has a place of death."""
    return is_non_empty("code_lieu_deces")


def departement(*, overseas: bool = False) -> Column:
    """Return the department of death: the first two characters of the place code.

    With `overseas`, use the first three characters for overseas territories.
    """
    prefix = F.substring("code_lieu_deces", 1, 2)
    if not overseas:
        return prefix
    territory = F.substring("code_lieu_deces", 1, 3)
    return F.when(prefix.isin(*OVERSEAS_PREFIXES), territory).otherwise(prefix)


def birth_area() -> Column:
    """Return the department of birth, the full code for a foreign country, or null if unknown."""
    place_code = F.col("code_lieu_naissance")
    return F.when(place_code.startswith(ABROAD_PREFIX), place_code).when(
        place_code != "", place_code.substr(1, 2)
    )
