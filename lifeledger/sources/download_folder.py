"""Read the published death files as lines tagged with their source file name."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeledger import schemas
from lifeledger.functions.files import RECORD_SUFFIX, is_record_file, period_end
from lifeledger.sources.tables import create_local_dataframe, stream_reader
from lifeledger.sources.text_folder import CONTINUATION_SUFFIX, TextFolder

# A leading dot is percent-encoded on disk, and very long names are split across nested
# directories.
_RECORD_FILES_GLOB = f"{{*.txt,%2Etxt,*{CONTINUATION_SUFFIX}}}"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class DownloadFolder(TextFolder):
    """A download folder that reads single and multipart files transparently.

    Files are stored byte for byte as published. Lines that are not valid UTF-8 are decoded as
    Latin-1 to preserve accents and fixed-width field offsets.
    """

    def files(self) -> DataFrame:
        """Return the manifest: `file_name`, `landed_at` (UTC) and metadata for each file."""
        manifest_rows = [
            (name, self._location.modified(entry), *self._receipt(entry))
            for name, entry in self._entries().items()
        ]
        return create_local_dataframe(self.spark, manifest_rows, schemas.MANIFEST)

    def read(self, names: Collection[str] | None = None) -> DataFrame:
        """Read the files in `names` (default: all `*.txt`) as `file_name` and `value` rows."""
        if names is None:
            names = [name for name in self.names() if name.endswith(RECORD_SUFFIX)]
        return self._lines(self._scan(names, "text"))

    def read_stream(self) -> DataFrame:
        """Stream the same rows as `read`, processing each new file once."""
        self.create()
        lines = stream_reader(self.spark).text(
            f"{_escape_glob(self.path)}/{_RECORD_FILES_GLOB}"
        )
        return self._lines(lines).filter(is_record_file())

    def read_numbered(self) -> DataFrame:
        """Read all files as `line_id`, `file_name` and `value` rows, with IDs in line order.

        Files are ordered by period end. Lines are numbered within each input split, offset by the
        split's byte position across all files. IDs are therefore not consecutive, but no task has
        to count a whole file.
        """
        names = self.names()
        path = F.col("_metadata.file_path").alias("path")
        # This window covers only the file listing (one row per file), so no content is read.
        cumulative_bytes = F.sum("length").over(
            Window.orderBy(period_end(), "file_name", "path")
        )
        file_offsets = (
            self._with_file_name(self._scan(names, "binaryFile"), "length")
            .select("*", path)
            .select("path", (cumulative_bytes - F.col("length")).alias("file_start"))
        )
        lines = self._lines(self._scan(names, "text")).select(
            "*",
            path,
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("order"),
        )
        split_window = Window.partitionBy("path", "file_block_start").orderBy("order")
        # Double the offset to keep IDs unique: a split of n bytes can contain n + 1 empty lines.
        line_id = 2 * (F.col("file_start") + F.col("file_block_start")) + F.col(
            "line_no"
        )
        numbered_lines = lines.withColumn(
            "line_no", F.row_number().over(split_window)
        ).join(file_offsets, "path")
        return numbered_lines.select(line_id.alias("line_id"), "file_name", "value")

    def _scan(self, names: Collection[str], file_format: str) -> DataFrame:
        if not self._location.exists():
            raise FileNotFoundError(f"no download folder at {self.path}")
        entries = self._entries()
        paths = [_escape_glob(f"{self.path}/{entries[name]}") for name in names]
        return self.spark.read.load(paths, file_format, recursiveFileLookup=True)

    def _lines(self, raw_df: DataFrame) -> DataFrame:
        latin1_text = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
        text = F.coalesce(F.try_validate_utf8("value"), latin1_text)
        return self._with_file_name(raw_df, text.alias("value"))

    def _with_file_name(
        self, raw_df: DataFrame, content_col: Column | str
    ) -> DataFrame:
        """Select `content_col` with the logical `file_name` of its single or multipart file."""
        depth = self._location.qualified_path().count("/") + 1
        path = F.col("_metadata.file_path")
        relative_path = F.col("below")
        start_pos = F.length(F.substring_index(path, "/", depth)) + 2
        # The name is percent-encoded twice: once on disk and again in the URI.
        joined_path = F.replace(
            _unquote(relative_path), F.lit(f"{CONTINUATION_SUFFIX}/")
        )
        name = F.when(
            relative_path.contains("%"),
            _unquote(F.substring_index(joined_path, "/", 1)),
        ).otherwise(F.substring_index(relative_path, "/", 1))
        with_relative_path = raw_df.withColumn("below", F.substr(path, start_pos))
        return with_relative_path.select(name.alias("file_name"), content_col)


def _escape_glob(path: str) -> str:
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def _unquote(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
