"""Table maintenance jobs. Each runs against a copy of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeledger.concurrency import side_by_side
from lifeledger.functions.identity import death_year
from lifeledger.operators import history
from lifeledger.operators.exposure import count_deaths
from lifeledger.operators.records import parse_records, filter_record_lines
from lifeledger.operators.workbook import population_bands
from lifeledger.plans import maintenance
from lifeledger.plans.population import refresh_population
from lifeledger.queries.inputs import to_published_counts
from lifeledger.sources.tables import Register, collect_file_names
from lifeledger.sources.versions import VersionedTable, YearPartitionedVersionedTable
from lifeledger.workspace import new_folder_path


def deaths_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the published lines into the deaths table and return the full merged table.

    The merge key is the certificate: place, year and number. The latest published line replaces
    earlier versions, and lines without a valid certificate key are quarantined.
    """
    register = Register(spark, data_dir)
    output_dir = new_folder_path(spark, "upsert")
    target = YearPartitionedVersionedTable(spark, f"{output_dir}/deaths")
    target.write(register.deaths)
    return maintenance.upsert_deaths(
        filter_record_lines(register.lines), target, f"{output_dir}/quarantine"
    )


def certificate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each certificate with its validity period and changed fields."""
    return history.certificate_history(
        parse_records(filter_record_lines(Register(spark, data_dir).lines))
    )


def deaths_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated death records and return them with their copy counts.

    Overlapping files inflate every count. Records with the same name (case-insensitive) and dates
    are treated as duplicates, and the most complete one is kept.
    """
    deaths = Register(spark, data_dir).deaths
    return maintenance.store_deduplicated(deaths, new_folder_path(spark, "deaths"))


def deaths_store_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deaths partitioned by year, rebuild only the largest year, and summarize each year.

    Partitioning lets a single year be read or repaired without touching the others.
    """
    deaths = Register(spark, data_dir).deaths
    table = maintenance.YearPartitionedTable(
        spark, new_folder_path(spark, "deaths-by-year")
    )
    year_counts = deaths.groupBy(death_year().alias("annee_deces")).count().dropna()
    sorted_counts = year_counts.orderBy(F.desc("count"), "annee_deces")
    largest_partition, _ = side_by_side(
        spark, sorted_counts.first, lambda: table.write(deaths)
    )
    is_rebuilt = F.lit(False)
    if largest_partition:
        table.rebuild_year(deaths, largest_partition.annee_deces)
        is_rebuilt = F.col("annee_deces").eqNullSafe(largest_partition.annee_deces)
    by_year = table.read().groupBy("annee_deces")
    return by_year.agg(
        F.count("*").alias("records"),
        F.min("date_deces").alias("first_death"),
        F.max("date_deces").alias("last_death"),
    ).withColumn("rebuilt", is_rebuilt)


def death_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed files, then all files, into the stored counts, counting each file once.

    Counts are additive, so new files never require a rescan of the stored records. `added` is the
    portion of each count contributed by the merged files.
    """
    register = Register(spark, data_dir)
    lines = filter_record_lines(register.lines)
    counts = maintenance.RunningCounts(spark, new_folder_path(spark, "counts"))
    counts.start(register.deaths)
    counts.merge(
        lines.filter(F.col("file_name").isin(collect_file_names(register.landed)))
    )
    counts.merge(lines)
    return to_published_counts(counts.read())


def population_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the workbook's population bands into the stored table and report the changes.

    Workbook values take precedence. Stored bands missing from the workbook are retained.
    """
    register = Register(spark, data_dir)
    target = VersionedTable(
        spark, new_folder_path(spark, "bands"), register.bands.schema
    )
    target.write(register.bands)
    return refresh_population(register.sheets, target)


def life_expectancy_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate life expectancy using the published lines and workbook, keeping previous values.

    `esperance_new_deaths` uses the new deaths with the old population, which separates the effects
    of the two updates.
    """
    register = Register(spark, data_dir)
    return maintenance.restate_life_expectancy(
        count_deaths(register.deaths),
        filter_record_lines(register.lines),
        old_bands=register.bands,
        new_bands=population_bands(register.sheets),
        results=VersionedTable(spark, new_folder_path(spark, "life-expectancy")),
    )
