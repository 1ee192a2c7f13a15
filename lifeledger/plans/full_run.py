"""End-to-end pipeline from the saved catalogue and the workbook to the report."""

from pyspark.sql import DataFrame

from lifeledger.plans.download import sync_downloads
from lifeledger.plans.ingest import ingest_deaths
from lifeledger.plans.population import load_population
from lifeledger.plans.report import ReportOptions, write_report
from lifeledger.sources.download_folder import DownloadFolder
from lifeledger.sources.tables import Register


def run_all(
    register: Register,
    downloads: DownloadFolder,
    output: str,
    options: ReportOptions = ReportOptions(),
    archive: DataFrame | None = None,
) -> DataFrame:
    """Run the download, both ingests and the analysis, and return the report.

    Tables are written under `output`. Files are extracted from `archive` if given, otherwise
    downloaded. The job is safe to rerun after an interruption at any point: only missing files are
    fetched, the band table is built only if missing or incomplete, and all other outputs are
    overwritten. Failed downloads are logged and retried on the next run.
    """
    spark = register.spark
    deaths_path = f"{output}/deaths"
    bands_path = f"{output}/population_bands"
    sync_downloads(register.pages, downloads, archive)
    ingest_deaths(downloads, deaths_path)
    load_population(spark, register.path("population_sheets"), bands_path)
    outlines_path = register.path("departement_outlines")
    return write_report(spark, deaths_path, bands_path, outlines_path, output, options)
