"""CLI commands, each operating on the tables in one data directory.

Each command function defines the subcommand of the same name. Positional parameters become
arguments, keyword-only parameters become options, and the docstring is the help text.
"""

from pyspark.sql import DataFrame

from lifeledger import queries
from lifeledger.operators.records import filter_record_lines
from lifeledger.operators.workbook import ALL_CODES_PATTERN, NUMERIC_CODES_PATTERN
from lifeledger.plans import maintenance
from lifeledger.plans.download import (
    archive_downloads,
    raise_on_failed_downloads,
    sync_downloads,
)
from lifeledger.plans.full_run import run_all
from lifeledger.plans.ingest import (
    IncrementalDeathsTable,
    ingest_deaths,
    ingest_validated,
)
from lifeledger.plans.maps import publish_map
from lifeledger.plans.outlines import ingest_outlines
from lifeledger.plans.population import load_population
from lifeledger.plans.preview import preview_table
from lifeledger.plans.report import ReportOptions, write_report
from lifeledger.sources.download_folder import DownloadFolder
from lifeledger.sources.spreadsheets import read_sheets
from lifeledger.sources.tables import Register, read_table, write_table
from lifeledger.sources.versions import YearPartitionedVersionedTable
from lifeledger.sources.web import crawl_catalog
from lifeledger.streaming.jobs import DeathsIngestJob
from lifeledger.workspace import materialize


def crawl(data: Register, address: str) -> None:
    """Crawl the online catalogue and append the results to the saved pages."""
    crawl_catalog(data.spark, address).write.mode("append").parquet(
        data.path("catalog_pages")
    )


def workbook(data: Register, source: str) -> None:
    """Ingest the population workbook from an Excel file or one CSV file per sheet."""
    # Materialize first, so a failed read leaves the existing table intact.
    sheets = materialize(read_sheets(data.spark, source), "sheets")
    write_table(sheets, data.path("population_sheets"), replace=True)


def outlines(data: Register, source: str) -> None:
    """Ingest outlines from GeoJSON features with `code` and `nom`, and list rejected features."""
    _show_all(
        ingest_outlines(data.spark, source, data.path("departement_outlines")).rejected
    )


def download(data: Register, downloads: str, *, offline: bool) -> None:
    """Download missing death files listed in the catalogue; raise at the end if any failed."""
    folder = DownloadFolder(data.spark, downloads)
    results = sync_downloads(data.pages, folder, data.lines if offline else None)
    _show_all(results.filter(results.status != "present").drop("sha256"))
    raise_on_failed_downloads(results)


def ingest(
    data: Register, downloads: str, *, json: bool, corrected_dates: bool
) -> None:
    """Rebuild the deaths table from the text files in the download folder."""
    folder = DownloadFolder(data.spark, downloads)
    ingest_deaths(
        folder, data.path("deaths"), json=json, corrected_dates=corrected_dates
    )


def population(data: Register, *, json: bool, refresh: bool, islands: bool) -> None:
    """Build the age-band table from the stored workbook, unless the table already exists."""
    table_paths = data.path("population_sheets"), data.path("population_bands")
    code_pattern = ALL_CODES_PATTERN if islands else NUMERIC_CODES_PATTERN
    load_population(
        data.spark, *table_paths, refresh=refresh, json=json, codes=code_pattern
    )


def report(data: Register, output: str, *, options: ReportOptions) -> None:
    """Write counts, rankings and maps from the stored tables, and print the counts and rankings."""
    table_paths = map(data.path, ("deaths", "population_bands", "departement_outlines"))
    _show_lists(write_report(data.spark, *table_paths, output, options))


def run(
    data: Register,
    downloads: str,
    output: str,
    *,
    offline: bool,
    options: ReportOptions,
) -> None:
    """Run download, ingest and report, writing under the output folder. Safe to rerun."""
    folder = DownloadFolder(data.spark, downloads)
    _show_lists(run_all(data, folder, output, options, data.lines if offline else None))


def archive(data: Register, downloads: str) -> None:
    """Rebuild the table of raw published lines used by audits and corrections."""
    folder = DownloadFolder(data.spark, downloads)
    archive_downloads(folder, data.path("death_lines"), data.path("landed_files"))


def load(data: Register, downloads: str, output: str) -> None:
    """Incrementally load new files into `records` under the output folder."""
    IncrementalDeathsTable(data.spark, output).load(
        DownloadFolder(data.spark, downloads)
    )


def watch(data: Register, downloads: str, output: str, *, interval: str | None) -> None:
    """Stream records from incoming files into `table` under the output folder."""
    lines = DownloadFolder(data.spark, downloads).read_stream()
    DeathsIngestJob(data.spark, output, interval).run(lines)


def validate(data: Register, downloads: str, output: str) -> None:
    """Validate downloaded lines, writing to `deaths` and `quarantine` under the output folder."""
    lines = DownloadFolder(data.spark, downloads).read()
    ingest_validated(lines, f"{output}/deaths", f"{output}/quarantine")


def upsert(data: Register, output: str) -> None:
    """Upsert the archived lines into a new version of `deaths` under the output folder."""
    target = YearPartitionedVersionedTable(data.spark, f"{output}/deaths")
    if not target.latest():
        target.write(data.deaths)
    maintenance.upsert_deaths(
        filter_record_lines(data.lines), target, f"{output}/quarantine"
    )


def dedup(data: Register, output: str) -> None:
    """Deduplicate the death records and write the result to the output folder."""
    maintenance.store_deduplicated(data.deaths, output)


def draw(
    data: Register, values: str, metric: str, output: str, *, layer: str | None
) -> None:
    """Render a map of a metric from any stored table with a code_departement column."""
    publish_map(data.outlines, read_table(data.spark, values), metric, output, layer)


def preview(data: Register, *, table: str | None) -> None:
    """Show ten rows and the schema of a stored table."""
    preview_table(data.spark, table or data.path("deaths")).show(truncate=False)


def query(data: Register, name: str, *, output: str | None) -> None:
    """Run a predefined query and show its first rows, or write the full result to a new folder."""
    result = queries.get_queries()[name](data.spark, data.folder)
    if output:
        write_table(result, output)
    else:
        result.show(truncate=60)


PIPELINE_COMMANDS = (
    crawl,
    workbook,
    outlines,
    download,
    ingest,
    population,
    report,
    run,
)
MAINTENANCE_COMMANDS = (archive, load, watch, validate, upsert, dedup)
EXPLORATION_COMMANDS = (draw, preview, query)
COMMANDS = (*PIPELINE_COMMANDS, *MAINTENANCE_COMMANDS, *EXPLORATION_COMMANDS)


def _show_lists(sections: DataFrame) -> None:
    list_sections = sections.filter(~sections.section.startswith("map_")).drop("annee")
    _show_all(list_sections.orderBy("threshold", "section", "position"))


def _show_all(df: DataFrame) -> None:
    df.show(df.count(), truncate=False)
