"""Download the publisher's catalog pages and the files they list."""

import hashlib
import json
import math
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from email.message import Message
from http.client import HTTPException
from itertools import count
from typing import NamedTuple
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from lifeledger import schemas
from lifeledger.sources.filesystem import Location
from lifeledger.sources.tables import create_local_dataframe
from lifeledger.sources.text_folder import FileMetadata, TextFolder

WEB_SCHEMES = ("https", "http")
TIMEOUT_SECONDS = 60
CHUNK_BYTES = 2**20

_TRANSFER_ERRORS = (OSError, HTTPException, ValueError)
_DOWNLOAD_RESULT_SCHEMA = pa.schema(
    dict(
        line_count=pa.int64(),
        size_bytes=pa.int64(),
        sha256=pa.string(),
        cause=pa.string(),
    )
)


class DownloadError(OSError):
    """Raised when a file cannot be downloaded completely."""


class FileSplit(NamedTuple):
    """The lines of a remote file that begin within the byte range [`start`, `end`).

    `edition` is the file's ETag or Last-Modified value. Without `end`, the split is the whole file.
    """

    url: str
    start: int = 0
    end: int | None = None
    edition: str | None = None


def crawl_catalog(spark: SparkSession, url_template: str) -> DataFrame:
    """Fetch pages 1, 2, ... until one is empty, and return them as `catalog_pages` rows.

    `url_template` must contain a `{page}` placeholder. The crawl's start time is used as its ID.
    """
    if "{page}" not in url_template:
        raise ValueError(f"{url_template} has no {{page}} for the page number")
    crawl_id = round(_utc_now().timestamp() * 1000)
    pages = []
    for page in count(1):
        with urlopen(
            url_template.replace("{page}", str(page)), timeout=TIMEOUT_SECONDS
        ) as response:
            body = response.read().decode()
        pages.append((crawl_id, page, _utc_now().replace(tzinfo=None), body))
        if not json.loads(body)["data"]:
            return create_local_dataframe(spark, pages, schemas.CATALOG_PAGES)


def read_documents(
    spark: SparkSession, source: str, schemes: Collection[str] = WEB_SCHEMES
) -> DataFrame:
    """Read the `path` and binary `content` of non-splittable files, such as workbooks.

    `source` is a URL, or a file, directory or glob pattern on a filesystem that Spark supports.
    """
    if urlsplit(source).scheme not in schemes:
        return spark.read.format("binaryFile").load(source).select("path", "content")

    def fetch_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            with urlopen(source, timeout=TIMEOUT_SECONDS) as response:
                yield pa.record_batch(
                    {"path": [urlsplit(source).path], "content": [response.read()]}
                )

    return spark.range(1, numPartitions=1).mapInArrow(
        fetch_document, "path string, content binary"
    )


@dataclass(frozen=True)
class WebClient:
    """Downloads files into a directory, byte for byte, using Spark tasks.

    URLs come from a remote catalog, so only `schemes` are allowed. `open_url` can be overridden,
    for example to add authentication. Spark has no writer for raw bytes, so tasks write through
    pyarrow, which supports local and mounted directories, HDFS, S3, GCS and Azure.
    """

    schemes: Collection[str] = WEB_SCHEMES
    open_url: Callable = urlopen
    bytes_per_task: int = 128 * 2**20

    def fetch(
        self,
        folder: TextFolder,
        name: str,
        url: str | None,
        published_at: datetime | None = None,
    ) -> FileMetadata:
        """Download `url` and commit it with its metadata as the file `name`.

        Each split is downloaded by its own task. The checksum cannot be parallelized, so a single
        task then computes it over the stored parts. If the download fails, nothing is committed
        and `DownloadError` is raised.
        """
        if (url or "").partition(":")[0].lower() not in self.schemes:
            raise DownloadError(f"no {' or '.join(self.schemes)} address")
        splits = self.split(url)
        with folder.staging() as staging_dir:
            parts_dir = Location(folder.spark, f"{staging_dir.path}/parts")
            parts_dir.create_folder()
            paths = [
                f"{parts_dir.qualified_path()}/part-{i:05}.txt"
                for i in range(len(splits))
            ]

            def download_splits(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    errors = [
                        self._copy(splits[i], paths[i]) for i in batch["id"].to_pylist()
                    ]
                    yield pa.record_batch({"cause": pa.array(errors, pa.string())})

            def summarize_download(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                errors = {
                    error for batch in batches for error in batch["cause"].to_pylist()
                }
                error_message = "; ".join(sorted(errors - {None}))
                result = (
                    {"cause": error_message}
                    if error_message
                    else _compute_file_stats(paths)
                )
                yield pa.RecordBatch.from_pylist([result], _DOWNLOAD_RESULT_SCHEMA)

            split_ids_df = folder.spark.range(len(splits), numPartitions=len(splits))
            results_df = split_ids_df.mapInArrow(
                download_splits, "cause string"
            ).repartition(1)
            ((*file_stats, error),) = results_df.mapInArrow(
                summarize_download, from_arrow_schema(_DOWNLOAD_RESULT_SCHEMA)
            ).collect()
            if error:
                raise DownloadError(error)
            metadata = FileMetadata(*file_stats, published_at)
            folder.land(parts_dir, name, metadata)
        return metadata

    def split(self, url: str) -> list[FileSplit]:
        """Split a large file if the server supports range requests and reports a file version."""
        try:
            with self.open_url(
                Request(url, method="HEAD"), timeout=TIMEOUT_SECONDS
            ) as response:
                headers = response.headers
            size = int(headers.get("Content-Length", 0))
            version = _get_remote_version(headers)
        except _TRANSFER_ERRORS:
            # Some servers reject HEAD requests. If the file itself is missing, the download will
            # report it.
            return [FileSplit(url)]
        split_size = self.bytes_per_task
        if size <= split_size or headers.get("Accept-Ranges") != "bytes" or not version:
            return [FileSplit(url)]
        return [
            FileSplit(url, start, start + split_size, version)
            for start in range(0, size, split_size)
        ]

    def download(self, file_split: FileSplit) -> Iterator[bytes]:
        """Yield the bytes of a split in chunks.

        Raises `OSError` if the file has changed, the wrong range is served or the response is
        truncated.
        """
        url, start, end, version = file_split
        # Read from one byte earlier to detect whether a line begins exactly at the split boundary.
        range_start = max(start - 1, 0)
        end = end or math.inf
        headers = {"Range": f"bytes={range_start}-"} if range_start else {}
        with self.open_url(
            Request(url, headers=headers), timeout=TIMEOUT_SECONDS
        ) as response:
            if version and _get_remote_version(response.headers) != version:
                raise OSError(f"{url} was published anew during its download")
            if range_start and not response.headers.get("Content-Range", "").startswith(
                f"bytes {range_start}-"
            ):
                raise OSError(f"{url} was not served from byte {range_start}")
            size = range_start + int(response.headers.get("Content-Length", 0))
            chunk = response.readline() if start else b""
            offset = range_start + len(chunk)
            while offset < end or not chunk.endswith(b"\n"):
                read_size = min(CHUNK_BYTES, end - offset)
                chunk = (
                    response.read(read_size)
                    if read_size > 0
                    else response.readline(CHUNK_BYTES)
                )
                if not chunk and offset < size:
                    raise OSError(f"{url} ended {size - offset} bytes early")
                if not chunk:
                    return
                offset += len(chunk)
                yield chunk

    def _copy(self, file_split: FileSplit, uri: str) -> str | None:
        """Download a split to `uri`, returning an error message on failure. Safe to retry."""
        fs, path = _resolve_filesystem(uri)
        temp_path = f"{path.rpartition('/')[0]}/.attempt-{uuid.uuid4().hex}"
        try:
            with fs.open_output_stream(temp_path, compression=None) as output:
                for chunk in self.download(file_split):
                    output.write(chunk)
        except _TRANSFER_ERRORS as exc:
            return f"{type(exc).__name__}: {exc}"
        fs.move(temp_path, path)
        return None


def _compute_file_stats(uris: Iterable[str]) -> dict:
    """Compute the line count, size and checksum of the concatenated part files."""
    digest = hashlib.sha256()
    line_count = 0
    size = 0
    last_byte = b"\n"
    for fs, path in map(_resolve_filesystem, uris):
        with fs.open_input_stream(path, compression=None) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                digest.update(chunk)
                line_count, size, last_byte = (
                    line_count + chunk.count(b"\n"),
                    size + len(chunk),
                    chunk[-1:],
                )
    line_count += last_byte != b"\n"
    return {"line_count": line_count, "size_bytes": size, "sha256": digest.hexdigest()}


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a pyarrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _get_remote_version(headers: Message) -> str | None:
    return headers.get("ETag") or headers.get("Last-Modified")


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)
