"""Queries that inspect the catalogue and ingest the published files into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeledger import schemas
from lifeledger.concurrency import side_by_side
from lifeledger.functions.ages import has_dates
from lifeledger.functions.fixed_width import DATE_FIELDS
from lifeledger.operators import catalog, workbook
from lifeledger.operators.records import filter_record_lines
from lifeledger.plans.download import sync_downloads
from lifeledger.plans.ingest import (
    IncrementalDeathsTable,
    ingest_deaths,
    ingest_validated,
)
from lifeledger.plans.population import LoadedBands, ingest_population, load_population
from lifeledger.plans.preview import preview_table
from lifeledger.queries.inputs import create_landed_folder
from lifeledger.sources.download_folder import DownloadFolder
from lifeledger.sources.tables import Register, json_path, read_json, write_table
from lifeledger.workspace import materialize, new_folder_path


def catalog_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalogue listing with the reason it is fetched or skipped.

    A crawl ends at its first empty page. `verdict` is the first rule that rejects a resource, or
    `present` or `pending` if it passes all rules.
    """
    register = Register(spark, data_dir)
    return catalog.with_verdict(catalog.read_listings(register.pages), register.landed)


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of each catalogue title, flagging downloads that were since published anew.

    A new URL under a known title means that the publisher replaced the file. The download job goes
    by name and would never notice, so `needs_refetch` points those files out.
    """
    register = Register(spark, data_dir)
    return catalog.build_title_history(
        catalog.read_listings(register.pages), register.landed
    )


def download_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the listed death files that have not landed yet and return one row per fetched file.

    Content is read from the line archive, so no network access is needed. Each title is fetched
    once, using the URL of its earliest listing.
    """
    register = Register(spark, data_dir)
    folder = DownloadFolder(spark, new_folder_path(spark, "downloads"))
    report = sync_downloads(
        register.pages, folder, register.lines, landed=register.landed
    )
    return report.filter(F.col("status") == "fetched").select(
        "title", "url", "line_count"
    )


def deaths_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the published text files into a stored deaths table.

    The source files are first recreated from the archive. Every line of a `*.txt` file produces a
    record, even if malformed, so that data loss can be audited afterwards.
    """
    return ingest_deaths(
        _write_published_files(spark, data_dir), new_folder_path(spark, "deaths")
    )


def deaths_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deaths with a JSON export and read the export back with dates as strings.

    The export is for tools that cannot read Parquet. It contains the same records, with ISO dates.
    """
    table = new_folder_path(spark, "deaths")
    stored = ingest_deaths(_write_published_files(spark, data_dir), table, json=True)
    with_string_dates = stored.withColumns(
        {name: F.col(name).cast("string") for name in DATE_FIELDS}
    )
    return read_json(spark, json_path(table), with_string_dates.schema)


def deaths_validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid records, quarantine invalid lines and return each line's validation result.

    Unlike the default ingest, this preserves valid dates in the year 2000. `reason` is the first
    validation error, or null if the line was accepted.
    """
    output = new_folder_path(spark, "validated")
    lines = filter_record_lines(Register(spark, data_dir).lines)
    validated = ingest_validated(lines, f"{output}/deaths", f"{output}/quarantine")
    return validated.select("line_id", "file_name", *DATE_FIELDS, "reason")


def deaths_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the landed files, then the rest, and return record counts per file.

    A ledger of loaded files avoids reparsing the full history for each new file. Together, the
    runs produce the same records as one full ingest.
    """
    register = Register(spark, data_dir)
    folder = create_landed_folder(register)
    table = IncrementalDeathsTable(spark, new_folder_path(spark, "deaths"))
    table.load(folder)
    folder.add(register.lines)
    while table.load(folder):
        pass
    return (
        table.read()
        .groupBy("file_name", "run_no")
        .agg(
            F.count("*").alias("records"),
            F.count_if(~has_dates()).alias("missing_dates"),
        )
    )


def table_preview(
    spark: SparkSession, data_dir: str, table: str = "deaths"
) -> DataFrame:
    """Log a stored table's schema and return up to ten rows."""
    return preview_table(spark, Register(spark, data_dir).path(table))


def population_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbook's yearly sheets into an age-band table.

    Band columns are inferred from each sheet's headers. Only rows with a numeric code are loaded,
    and non-numeric cells default to 0.
    """
    return ingest_population(
        Register(spark, data_dir).sheets, new_folder_path(spark, "bands")
    )


def population_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age bands from the workbook's male and female blocks.

    The default ingest reads only the combined block. The column positions of the male and female
    blocks vary between sheets, so each is located by its label.
    """
    return workbook.population_bands_by_sex(Register(spark, data_dir).sheets)


def population_load_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals from `load_population` for new, existing and stale destinations.

    The loader reuses any committed table, which makes restarts cheap but can return stale data.
    `built` shows that the workbook is read only for an empty destination or a refresh.
    """
    register = Register(spark, data_dir)
    sheets_path = register.path("population_sheets")

    def load_new_destination() -> DataFrame:
        table = new_folder_path(spark, "bands")
        first = _yearly_totals("first", load_population(spark, sheets_path, table))
        return first.union(
            _yearly_totals("second", load_population(spark, sheets_path, table))
        )

    def load_stale_destination() -> DataFrame:
        table = new_folder_path(spark, "bands")
        write_table(register.bands, table, schemas.POPULATION_BANDS)
        stale = _yearly_totals("stale", load_population(spark, sheets_path, table))
        # Materialize now, because the refresh overwrites the underlying files.
        snapshot = materialize(stale, "totals")
        refreshed = load_population(spark, sheets_path, table, refresh=True)
        return snapshot.union(_yearly_totals("refresh", refreshed))

    new_totals, stale_totals = side_by_side(
        spark, load_new_destination, load_stale_destination
    )
    return new_totals.union(stale_totals)


def _write_published_files(spark: SparkSession, data_dir: str) -> DownloadFolder:
    folder = DownloadFolder(spark, new_folder_path(spark, "downloads"))
    folder.add(Register(spark, data_dir).lines)
    return folder


def _yearly_totals(attempt: str, loaded: LoadedBands) -> DataFrame:
    return loaded.bands.groupBy(
        F.lit(attempt).alias("attempt"), "annee", F.lit(loaded.built).alias("built")
    ).agg(F.count("*").alias("band_rows"), F.sum("population").alias("population"))
