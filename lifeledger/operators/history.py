"""Version history (SCD Type 2) of each certificate across publications.

The merged deaths table keeps only the latest version. The history keeps every version, so results
can be reproduced from a snapshot of the register as of their publication date.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifeledger import schemas
from lifeledger.functions.identity import (
    CERTIFICATE_KEY,
    death_year,
    fingerprint,
    has_certificate,
)

NON_KEY_COLUMNS = tuple(
    name for name in schemas.DEATHS.names if name not in CERTIFICATE_KEY
)


def certificate_history(records: DataFrame) -> DataFrame:
    """Return one row per version of each valid certificate in the parsed records.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive, null if current).
    `changed_fields` lists the columns it updates. Unchanged records do not create a version.

    Records are first deduplicated to the latest per day with an aggregation, so a certificate's
    window partition has at most one row per day, however often it is republished.
    """
    key_columns = (fingerprint(*CERTIFICATE_KEY), *CERTIFICATE_KEY)
    latest_per_day = (
        records.filter(has_certificate())
        .withColumn("annee_deces", death_year())
        .groupBy(*key_columns, F.to_date("published_at").alias("valid_from"))
        .agg(
            F.max(F.struct("published_at", "line_id", *NON_KEY_COLUMNS)).alias("stated")
        )
    )
    by_day = Window.partitionBy("fingerprint", *CERTIFICATE_KEY).orderBy("valid_from")
    curr, prev = F.col("stated"), F.col("before")
    is_first = prev.isNull()
    is_changed = {
        name: ~is_first & ~curr[name].eqNullSafe(prev[name]) for name in NON_KEY_COLUMNS
    }
    changed_fields = F.array(
        *(F.when(is_changed[name], name) for name in NON_KEY_COLUMNS)
    )
    return (
        latest_per_day.withColumn("before", F.lag("stated").over(by_day))
        .filter(is_first | F.greatest(*is_changed.values()))
        .select(
            *CERTIFICATE_KEY,
            F.row_number().over(by_day).alias("version_no"),
            "valid_from",
            F.lead("valid_from").over(by_day).alias("valid_to"),
            *(f"stated.{name}" for name in ("line_id", *NON_KEY_COLUMNS)),
            F.array_compact(changed_fields).alias("changed_fields"),
        )
    )


def register_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Reconstruct the deaths table from `history` as it was at the end of the `as_of` date."""
    is_expired = (F.col("valid_to") <= as_of).eqNullSafe(True)
    return history.filter((F.col("valid_from") <= as_of) & ~is_expired).select(
        *schemas.DEATHS.names
    )
