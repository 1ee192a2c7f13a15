"""Sync the download folder with the saved catalogue and archive the downloaded lines."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeledger import schemas
from lifeledger.concurrency import side_by_side
from lifeledger.functions.files import period_end
from lifeledger.operators.catalog import read_listings, select_files_to_fetch
from lifeledger.sources.download_folder import DownloadFolder
from lifeledger.sources.tables import create_local_dataframe, write_table
from lifeledger.sources.text_folder import FileMetadata
from lifeledger.sources.web import DownloadError, WebClient

log = logging.getLogger(__name__)

TRANSFERS_AT_ONCE = 8
# Each job rescans the archive, so files are extracted in batches.
TITLES_PER_JOB = 16


def get_pending_urls(
    pages: DataFrame, landed: DataFrame | None = None
) -> dict[str, str | None]:
    """Map title to URL for each death file listed in the catalogue `pages` but not in `landed`."""
    pending = select_files_to_fetch(read_listings(pages))
    if landed is not None:
        pending = pending.join(landed, F.col("title") == F.col("file_name"), "anti")
    return dict(pending.collect())


def sync_downloads(
    pages: DataFrame,
    folder: DownloadFolder,
    source: DataFrame | WebClient | None = None,
    *,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Fetch the pending files in the catalogue. See `get_pending_urls` and `fetch_files`."""
    return fetch_files(get_pending_urls(pages, landed), folder, source)


def fetch_files(
    urls: Mapping[str, str | None],
    folder: DownloadFolder,
    source: DataFrame | WebClient | None = None,
    publication_times: Mapping[str, datetime] | None = None,
) -> DataFrame:
    """Fetch the files in `urls` that are missing from `folder`.

    Files are downloaded byte for byte from their URLs, unless `source` is an archive of lines.
    Each file is committed as soon as it is complete, with metadata recording its publication time
    from the archive or `publication_times`. A failed download leaves no partial file and does not
    affect the others, so a rerun after a failure or interruption fetches only the missing files.

    Returns one row per `title` with its `url`, file metadata and `status`: `fetched`, `present`, or
    `failed` with a `cause`. Only titles and file metadata pass through the driver application.
    """
    existing = folder.receipts()
    missing = folder.lacking(urls)

    def fetch_from_archive(titles: list[str]) -> list[tuple]:
        added_files = folder.add_published(source, titles)
        return [
            (title, "fetched", *metadata, None)
            for title, metadata in added_files.items()
        ]

    def fetch_from_web(title: str) -> list[tuple]:
        client = source or WebClient()
        published_at = (publication_times or {}).get(title)
        try:
            metadata = client.fetch(folder, title, urls[title], published_at)
        except DownloadError as error:
            log.warning("cannot fetch %s: %s", title, error)
            return [(title, "failed", *FileMetadata(), str(error))]
        return [(title, "fetched", *metadata, None)]

    if isinstance(source, DataFrame):
        offsets = range(0, len(missing), TITLES_PER_JOB)
        jobs = [
            partial(fetch_from_archive, missing[i : i + TITLES_PER_JOB])
            for i in offsets
        ]
    else:
        jobs = [partial(fetch_from_web, title) for title in missing]
    folder.create()
    results = [
        (title, "present", *existing[title], None)
        for title in urls
        if title in existing
    ]
    for rows in side_by_side(folder.spark, *jobs, at_once=TRANSFERS_AT_ONCE):
        results += rows
    report = [(title, urls[title], *result) for title, *result in results]
    return create_local_dataframe(folder.spark, report, schemas.DOWNLOADS)


def raise_on_failed_downloads(report: DataFrame) -> None:
    """Raise a DownloadError listing the failures in a `sync_downloads` report, if any."""
    failed = (
        report.filter(F.col("status") == "failed").select("title", "cause").collect()
    )
    if failed:
        raise DownloadError("; ".join(f"{title}: {cause}" for title, cause in failed))


def archive_downloads(
    folder: DownloadFolder, lines_table: str, landed_table: str
) -> DataFrame:
    """Overwrite `lines_table` with the lines of the folder's files and return it.

    The file list is written to `landed_table`. Publication time comes from the file's metadata,
    falling back to the end of the period in its name. Landing time is used only as a last resort,
    so the download order of a backfill does not determine which correction takes precedence.
    """
    files = folder.files()
    write_table(files, landed_table, schemas.LANDED_FILES, replace=True)
    published_at = F.coalesce(
        "published_at", period_end().cast("timestamp_ntz"), "landed_at"
    )
    publication_times = files.select("file_name", published_at.alias("published_at"))
    lines = folder.read_numbered().join(publication_times, "file_name")
    return write_table(lines, lines_table, schemas.DEATH_LINES, replace=True)
