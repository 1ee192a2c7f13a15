"""Natural keys for death records, which have no unique identifier."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lifeledger.functions.ages import has_dates
from lifeledger.functions.places import has_place, is_non_empty

# Certificate numbers are scoped to a place and year; the placeholder marks a missing number.
CERTIFICATE_KEY = ("code_lieu_deces", "annee_deces", "num_acte_deces")
PLACEHOLDER_NUMBER = "0"

# Deduplication key for deaths repeated across overlapping files.
DEATH_KEY = ("nom_prenom", "date_naissance", "date_deces", "code_lieu_deces")


def death_year() -> Column:
    return F.year("date_deces")


def has_certificate() -> Column:
    """Return whether place, year and a non-placeholder number are all present. Never null."""
    has_number = is_non_empty("num_acte_deces") & (
        F.col("num_acte_deces") != PLACEHOLDER_NUMBER
    )
    return has_place() & F.col("date_deces").isNotNull() & has_number


def is_identifiable() -> Column:
    """Return whether a record has the name and both dates that identify a person. Never null."""
    return is_non_empty("nom_prenom") & has_dates()


def fingerprint(*key_columns: Column | str) -> Column:
    """Return a deterministic 64-bit hash of `key_columns`. Collisions are rare but possible.

    Prepending it to a grouping or join key speeds up the sort without changing the result. Spark
    uses an eight-byte sort prefix, which is often identical across places and names.
    """
    return F.xxhash64(*key_columns).alias("fingerprint")
