"""Deduplicate records and upsert corrections and new editions into stored tables.

Each group's row is selected with a `min` or `max` aggregate rather than a ranking window. Partial
aggregation keeps one candidate per group, so even a heavily duplicated key shuffles one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lifeledger import schemas
from lifeledger.functions.fixed_width import DATE_FIELDS
from lifeledger.functions.identity import (
    CERTIFICATE_KEY,
    death_year,
    fingerprint,
    has_certificate,
    is_identifiable,
)
from lifeledger.functions.names import full_name
from lifeledger.functions.places import is_non_empty
from lifeledger.operators.lookups import look_up
from lifeledger.workspace import materialize

RECORD_COLUMNS = tuple(schemas.DEATHS.names)
BAND_KEY = ("annee", "departement", "age_de")

# Maximum number of duplicate fingerprints to broadcast: about 100 MB as a hash table.
MAX_BROADCAST_DUPLICATES = 2_000_000
# Minimum expected duplicate rate, used to skip the search for inputs that would exceed the limit.
MIN_DUPLICATE_RATIO = 0.001

_CERTIFICATE_KEY = ("fingerprint", *CERTIFICATE_KEY)


def deduplicate(
    deaths: DataFrame, broadcast_repeats: int = MAX_BROADCAST_DUPLICATES
) -> DataFrame:
    """Return one record per death, with its occurrence count in `copies`.

    Records with the same upper-cased name and dates are duplicates; those missing any of these must
    match on every column. The most complete record is kept, with ties broken by ascending values.

    With at most `broadcast_repeats` duplicated deaths, only their records are shuffled and the rest
    pass through. Otherwise, all records are grouped. Both paths return the same result.
    """
    fingerprinted = deaths.select(
        *RECORD_COLUMNS, fingerprint(full_name(), *DATE_FIELDS)
    )
    if deaths.count() * MIN_DUPLICATE_RATIO <= broadcast_repeats:
        counts = fingerprinted.groupBy("fingerprint").count()
        duplicate_keys = materialize(
            counts.filter(F.col("count") > 1).drop("count"), "repeated-deaths"
        )
        if duplicate_keys.count() <= broadcast_repeats:
            unique = fingerprinted.join(
                F.broadcast(duplicate_keys), "fingerprint", "anti"
            )
            duplicates = fingerprinted.join(
                F.broadcast(duplicate_keys), "fingerprint", "semi"
            )
            return _select_canonical_records(duplicates).union(
                unique.select(*RECORD_COLUMNS, F.lit(1))
            )
    return _select_canonical_records(fingerprinted)


def _select_canonical_records(fingerprinted: DataFrame) -> DataFrame:
    missing_count = sum(
        (
            ~is_non_empty(f.name)
            if isinstance(f.dataType, StringType)
            else F.isnull(f.name)
        ).cast("int")
        for f in schemas.DEATHS
    )
    value_columns = [name for name in RECORD_COLUMNS if name not in DATE_FIELDS]
    nulls_last = [
        part for name in value_columns for part in (F.isnull(name), F.col(name))
    ]
    canonical = (
        fingerprinted.groupBy(
            "fingerprint",
            F.when(is_identifiable(), full_name()).alias("person"),
            *DATE_FIELDS,
            F.when(~is_identifiable(), F.struct(*value_columns)).alias("unidentified"),
        )
        .agg(
            F.min(F.struct(missing_count, *nulls_last)).alias("best"),
            F.count("*").alias("copies"),
        )
        .withColumns({name: F.col("best")[name] for name in value_columns})
    )
    return materialize(canonical.select(*RECORD_COLUMNS, "copies"), "best-records")


def latest_certificates(records: DataFrame) -> DataFrame:
    """Return the latest published version of each valid certificate in the parsed records.

    Also adds `times_sent` and `first_published_at`. The result is independent of arrival order, so
    this works for both batch and streaming input.
    """
    value_columns = [
        name
        for name in RECORD_COLUMNS
        if name in records.columns and name not in CERTIFICATE_KEY
    ]
    return (
        _with_certificate_key(records.filter(has_certificate()))
        .groupBy(*_CERTIFICATE_KEY)
        .agg(
            F.max(F.struct("published_at", "line_id", *value_columns)).alias("latest"),
            F.count("*").alias("times_sent"),
            F.min("published_at").alias("first_published_at"),
        )
        .select(*CERTIFICATE_KEY, "latest.*", "times_sent", "first_published_at")
    )


def merge_certificates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `latest_certificates` output into `stored`, returning all records with an `action`.

    Corrections to stored records are rare. They are matched using only the key columns, and no full
    records are shuffled as long as the matched keys are small enough to broadcast.
    """
    keys = list(_CERTIFICATE_KEY)
    target = _with_certificate_key(stored)
    source = _with_certificate_key(updates)
    matched = (
        target.filter(has_certificate())
        .select(*keys)
        .distinct()
        .join(source, keys, "semi")
    )
    replaced = materialize(
        matched.withColumn("action", F.lit("replaced")), "replaced-certificates"
    )
    unchanged = look_up(target, replaced, keys, "anti").withColumn(
        "action", F.lit("kept")
    )
    upserts = source.join(replaced, keys, "left").fillna({"action": "inserted"})
    return unchanged.select(*RECORD_COLUMNS, "action").union(
        upserts.select(*RECORD_COLUMNS, "action")
    )


def _with_certificate_key(records: DataFrame) -> DataFrame:
    return records.withColumn("annee_deces", death_year()).select(
        "*", fingerprint(*CERTIFICATE_KEY)
    )


def latest_bands(edition: DataFrame) -> DataFrame:
    """Deduplicate `extract_band_cells` output by band, keeping the last occurrence in the sheet."""
    last_cell = F.max(
        F.struct("row_no", "column_no", "age_jusqua", "population")
    ).alias("last")
    bands = edition.groupBy(*BAND_KEY).agg(last_cell)
    return bands.select(*BAND_KEY, "last.age_jusqua", "last.population")


def merge_bands(stored: DataFrame, edition: DataFrame) -> DataFrame:
    """Upsert `extract_band_cells` output into `stored`, returning all bands with an `action`.

    No rows are deleted.
    """
    values = F.struct("age_jusqua", "population")
    source = latest_bands(edition).select(*BAND_KEY, values.alias("new"))
    target = stored.select(*BAND_KEY, values.alias("old"))
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .when(F.col("new") == F.col("old"), "unchanged")
        .otherwise("updated")
    )
    return (
        target.join(source, list(BAND_KEY), "full")
        .withColumn("current", F.coalesce("new", "old"))
        .select(
            *BAND_KEY,
            "current.*",
            F.col("old.population").alias("previous_population"),
            action.alias("action"),
        )
    )
