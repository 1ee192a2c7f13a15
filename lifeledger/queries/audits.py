"""Data quality audits: completeness, duplicates, registration delays and profiling."""

from pyspark.sql import DataFrame, SparkSession

from lifeledger.operators import distributions, publications, quality, workbook
from lifeledger.operators.near_duplicates import near_duplicates
from lifeledger.operators.person_clusters import cluster_lines
from lifeledger.operators.records import filter_record_lines
from lifeledger.sources.tables import Register


def missing_dates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all records and those with a missing birth or death date.

    Records with a missing date have no age and are excluded from means and life tables.
    """
    return quality.missing_dates(Register(spark, data_dir).deaths)


def date_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count date parsing outcomes per file, including failure reasons.

    `real_but_dropped` counts valid dates in 2000 that the published rule treats as unknown.
    """
    return quality.audit_dates(Register(spark, data_dir).lines)


def heaped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag date heaping: overrepresented birth or death days that suggest placeholder dates."""
    return quality.audit_date_heaping(Register(spark, data_dir).deaths)


def deaths_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the deaths table: null, empty and distinct counts, range and mode.

    All statistics are exact. A dominant value is usually a placeholder.
    """
    return quality.profile_columns(Register(spark, data_dir).deaths)


def certificate_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gaps and collisions in certificate numbers per place and year.

    These indicate missing or misattributed death records.
    """
    return quality.audit_certificate_numbering(Register(spark, data_dir).deaths)


def life_table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records used by the life table and those excluded, by reason.

    Life expectancy silently drops deaths with no matching population row. This audit counts every
    record under exactly one `outcome`.
    """
    register = Register(spark, data_dir)
    return quality.life_table_coverage(register.deaths, register.bands)


def sheet_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sum of each workbook row's age bands with its stated total.

    Ingestion treats unparseable cells as 0 and stops at a malformed header. In either case the
    row is not `balanced`.
    """
    return workbook.check_totals(Register(spark, data_dir).sheets)


def file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairwise overlap between monthly, quarterly and yearly files.

    Lines are compared without trailing filler. If `shared` equals a file's distinct line count,
    that file is a redundant subset of the other.
    """
    return publications.file_overlap(Register(spark, data_dir).lines)


def registration_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of registration delays, in years.

    Each death is counted once, in the earliest yearly file that contains it. `cumulative_share`
    shows how long a year's data takes to become complete.
    """
    return publications.registration_delays(Register(spark, data_dir).lines)


def near_duplicate_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate record pairs that exact deduplication misses.

    Both records share a place and date of death, and differ either in name (edit distance of at
    most two) or in birth date.
    """
    return near_duplicates(Register(spark, data_dir).deaths)


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the lines that refer to the same death, including its corrections.

    Lines are linked if they share a certificate, or a name and dates. Links are transitive, so a
    death stays in one cluster even when successive corrections change both keys.
    """
    return cluster_lines(filter_record_lines(Register(spark, data_dir).lines))


def age_quantiles_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and quartiles of age at death per commune.

    A date in the wrong century shifts a small commune's mean by years but barely moves its median.
    """
    return distributions.compute_commune_age_quartiles(Register(spark, data_dir).deaths)


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of age at death, per department and nationally.

    Each decile is an observed age, with a rank error of at most 0.1% of the group size.
    """
    return distributions.approximate_age_deciles(Register(spark, data_dir).deaths)


def approx_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare record counts with approximate distinct person counts to detect duplicate loads.

    A person is identified by name and both dates. A null department or year marks a total over
    that dimension.
    """
    return distributions.estimate_distinct_persons(Register(spark, data_dir).deaths)


def approx_frequent_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent surnames per decade to help identify placeholder names.

    Includes every surname with at least 0.2% of a decade's records, and none with less than 0.1%.
    """
    return distributions.find_frequent_surnames(Register(spark, data_dir).deaths)
