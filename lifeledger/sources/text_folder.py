"""A directory of named text files written by Spark tasks.

Each logical file, regardless of size, is stored as a directory of ordered part files, so it can be
written in parallel and committed with a single rename. Plain files added externally are read the
same way.
"""

import json
import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import AbstractContextManager
from datetime import datetime
from itertools import zip_longest
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lifeledger.sources.filesystem import Location
from lifeledger.sources.tables import SUCCESS_MARKER_OPTION

# Names may come from a remote catalog. Characters that could allow path traversal, hide a file from
# Spark or be interpreted as a glob are percent-encoded on disk.
_UNSAFE_NAME_PATTERN = re.compile(r"^[._]|[%/\\:*?\[\]{}\x00-\x1f]")
# Names over the filesystem's byte limit are split across nested directories with this suffix.
CONTINUATION_SUFFIX = "%-"
_MAX_NAME_LENGTH = 255
_METADATA_FILE_NAME = "_receipt.json"


class FileMetadata(NamedTuple):
    """Metadata recorded when a file is committed, stored alongside its part files."""

    line_count: int | None = None
    size_bytes: int | None = None
    sha256: str | None = None
    published_at: datetime | None = None


class TextFolder:
    """Lists and adds files in a directory. Existing files are never modified."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = Location(spark, self.path)

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._location.create_folder()

    def names(self) -> list[str]:
        """Return the names of the existing files."""
        return list(self._entries())

    def lacking(self, names: Collection[str]) -> list[str]:
        """Return the sorted subset of `names` missing from this directory."""
        return sorted(set(names).difference(self._entries()))

    def receipts(self) -> dict[str, FileMetadata]:
        """Return metadata by file name, with an empty `FileMetadata` for files that have none."""
        return {name: self._receipt(entry) for name, entry in self._entries().items()}

    def add(
        self, lines_df: DataFrame, names: Collection[str] | None = None
    ) -> list[str]:
        """Write the missing files in one job and return their names.

        `lines_df` must have `file_name`, `line_id` (the sort key within a file) and `value`. If
        `names` is given, only those files are written, and any without lines are created empty.
        All content is written by the executors.
        """
        if names is None:
            names = [
                row.file_name
                for row in lines_df.select("file_name").distinct().collect()
            ]
        missing_names = self.lacking(names)
        with self.staging() as staging_dir:
            if missing_names:
                _write_parts(_sort_lines(lines_df, missing_names), staging_dir)
            self._land_written(staging_dir, dict.fromkeys(missing_names))
        return missing_names

    def add_published(
        self, lines_df: DataFrame, names: Collection[str]
    ) -> dict[str, FileMetadata]:
        """Write the missing files like `add`, and return metadata collected during the write.

        Intended for a small number of files. `lines_df` must also have `published_at`.
        """
        missing_names = self.lacking(names)
        observation = Observation()
        if not missing_names:
            return {}
        metric_exprs = (
            F.struct(
                F.count_if(in_file).alias("line_count"),
                F.zeroifnull(F.sum(F.when(in_file, F.octet_length("value") + 1))).alias(
                    "size_bytes"
                ),
                F.max(F.when(in_file, F.col("published_at")))
                .cast("string")
                .alias("published_at"),
            )
            for in_file in (
                F.col("file_no") == file_no for file_no in range(len(missing_names))
            )
        )
        metrics_json = F.to_json(F.array(*metric_exprs)).alias("all")
        with self.staging() as staging_dir:
            _write_parts(
                _sort_lines(lines_df, missing_names).observe(observation, metrics_json),
                staging_dir,
            )
            # Spark optimizes away a plan that turns out to be empty, including its observation.
            metrics = (
                json.loads(observation.get.get("all", "[]"))
                if staging_dir.names()
                else []
            )
            metadata_by_name = dict(
                zip_longest(
                    missing_names,
                    map(_parse_metadata, metrics),
                    fillvalue=FileMetadata(0, 0),
                )
            )
            self._land_written(staging_dir, metadata_by_name)
        return metadata_by_name

    def staging(self) -> AbstractContextManager[Location]:
        """Return a context manager for a hidden staging subdirectory that is removed on exit."""
        return self._location.staging_folder()

    def land(
        self, parts_dir: Location, name: str, metadata: FileMetadata | None = None
    ) -> None:
        """Atomically commit staged part files and their metadata as the file `name`."""
        parts_dir.create_folder()
        if metadata:
            parts_dir.write_note(
                _METADATA_FILE_NAME, json.dumps(metadata._asdict(), default=str)
            )
        self._location.move_in(parts_dir.path, entry_name(name))

    def take(self, source: "TextFolder", names: Collection[str]) -> None:
        """Move the named files here from another directory on the same filesystem."""
        self.create()
        for entry in map(entry_name, names):
            self._location.move_in(f"{source.path}/{entry}", entry)

    def _entries(self) -> dict[str, str]:
        """Map file names to relative paths, skipping hidden entries such as uncommitted writes."""
        return {
            unquote(entry.replace(f"{CONTINUATION_SUFFIX}/", "")): entry
            for entry in self._list("")
        }

    def _list(self, prefix: str) -> Iterator[str]:
        for entry in Location(self.spark, f"{self.path}/{prefix}").names():
            if entry.endswith(CONTINUATION_SUFFIX):
                yield from self._list(f"{prefix}{entry}/")
            elif not entry.startswith((".", "_")):
                yield prefix + entry

    def _receipt(self, entry: str) -> FileMetadata:
        location = Location(self.spark, f"{self.path}/{entry}")
        if location.is_file() or not location.holds(_METADATA_FILE_NAME):
            return FileMetadata()
        return _parse_metadata(json.loads(location.read_note(_METADATA_FILE_NAME)))

    def _land_written(
        self, staging_dir: Location, metadata_by_name: Mapping[str, FileMetadata | None]
    ) -> None:
        for file_no, (name, metadata) in enumerate(metadata_by_name.items()):
            self.land(
                Location(self.spark, f"{staging_dir.path}/file_no={file_no}"),
                name,
                metadata,
            )


def entry_name(name: str) -> str:
    """Reversibly encode an arbitrary file name as a safe relative path."""

    def percent_encode(text: str) -> str:
        return _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)

    if len(percent_encode(name).encode()) <= _MAX_NAME_LENGTH:
        return percent_encode(name)
    # Each character takes at most four bytes, whether or not it is percent-encoded.
    step = (_MAX_NAME_LENGTH - len(CONTINUATION_SUFFIX)) // 4
    return f"{CONTINUATION_SUFFIX}/".join(
        percent_encode(name[i : i + step]) for i in range(0, len(name), step)
    )


def _sort_lines(lines_df: DataFrame, names: list[str]) -> DataFrame:
    """Globally sort the named files' lines, adding each file's index in `names` as `file_no`."""
    return (
        lines_df.filter(F.col("file_name").isin(names))
        .withColumn("file_no", F.array_position(F.lit(names), F.col("file_name")) - 1)
        .repartitionByRange("file_no", "line_id")
        .sortWithinPartitions("file_no", "line_id")
    )


def _write_parts(sorted_df: DataFrame, staging_dir: Location) -> None:
    writer = (
        sorted_df.select("file_no", "value").write.partitionBy("file_no").mode("append")
    )
    writer.options(maxRecordsPerFile=0, **{SUCCESS_MARKER_OPTION: False}).text(
        staging_dir.path, "none"
    )


def _parse_metadata(fields: dict) -> FileMetadata:
    *file_stats, published_at = FileMetadata(**fields)
    return FileMetadata(
        *file_stats, published_at and datetime.fromisoformat(published_at)
    )
