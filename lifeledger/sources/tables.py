"""Read and write Parquet and JSON tables with their schemas."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lifeledger import schemas
from lifeledger.sources.filesystem import Location

ISO_DATE_FORMAT = "yyyy-MM-dd"

# `is_committed_table` relies on the `_SUCCESS` marker, which some clusters disable.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Expected contents of a table directory: part files, partitions and entries that Spark ignores.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|\w+=|_|\.spark-staging-|\..*\.crc$")


def read_table(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table or some of its directories. `schema` defaults to the stored schema."""
    reader = spark.read.option("datetimeRebaseMode", "CORRECTED")
    return (reader if schema is None else reader.schema(schema)).load(path, "parquet")


def read_outlines(spark: SparkSession, path: str) -> DataFrame:
    """Read an outlines table, including the `rings` column if present."""
    has_rings = "rings" in read_table(spark, path).columns
    schema = schemas.OUTLINES_WITH_RINGS if has_rings else schemas.DEPARTEMENT_OUTLINES
    return read_table(spark, path, schema)


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a recursive file stream reader that also picks up old files.

    By default, Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="100000d")


def write_table(
    frame: DataFrame,
    path: str,
    schema: StructType | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Write `frame` as Parquet and return a DataFrame that reads it back.

    If `schema` is given, columns are selected, reordered and cast to match it. Fails if the
    destination exists, unless it is a table and `replace` is set.
    """
    output_df = frame if schema is None else frame.to(schema)
    table_writer(output_df, path, replace=replace).parquet(path)
    return read_table(frame.sparkSession, path, output_df.schema)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines directory, failing on any record that doesn't match `schema`."""
    return spark.read.json(
        path, schema=schema, dateFormat=ISO_DATE_FORMAT, mode="FAILFAST"
    )


def write_json(frame: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write `frame` as JSON Lines with ISO dates."""
    table_writer(frame, path, replace=replace).json(path, dateFormat=ISO_DATE_FORMAT)


def table_writer(frame: DataFrame, path: str, *, replace: bool) -> DataFrameWriter:
    """Return a writer for `path`. Only tables can be overwritten, in case the path is mistyped."""
    if replace and not _is_replaceable(Location(frame.sparkSession, path)):
        raise FileExistsError(f"{path} holds something other than a table")
    mode = "overwrite" if replace else "errorifexists"
    return frame.write.mode(mode).option(SUCCESS_MARKER_OPTION, "true")


def json_path(table_path: str) -> str:
    """Return the sibling path for a table's JSON export."""
    return f"{table_path.rstrip('/')}.json"


def is_committed_table(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a complete table: a single file or a directory with `_SUCCESS`."""
    location = Location(spark, path)
    return location.is_file() or location.holds("_SUCCESS")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_file_names(files_df: DataFrame) -> list[str]:
    """Collect the sorted `file_name` values from a DataFrame with one row per file."""
    return sorted(row.file_name for row in files_df.select("file_name").collect())


def _is_replaceable(location: Location) -> bool:
    if location.is_file():
        return location.path.endswith(".parquet")
    return location.holds("_SUCCESS") or all(
        map(_TABLE_ENTRY_PATTERN.match, location.names())
    )


@dataclass(frozen=True)
class Register:
    """The input tables in a data directory, each stored as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    @property
    def deaths(self) -> DataFrame:
        return self._read("deaths", schemas.DEATHS)

    @property
    def lines(self) -> DataFrame:
        return self._read("death_lines", schemas.DEATH_LINES)

    @property
    def pages(self) -> DataFrame:
        return self._read("catalog_pages", schemas.CATALOG_PAGES)

    @property
    def landed(self) -> DataFrame:
        return self._read("landed_files", schemas.LANDED_FILES)

    @property
    def sheets(self) -> DataFrame:
        return self._read("population_sheets", schemas.POPULATION_SHEETS)

    @property
    def bands(self) -> DataFrame:
        return self._read("population_bands", schemas.POPULATION_BANDS)

    @property
    def outlines(self) -> DataFrame:
        return read_outlines(self.spark, self.path("departement_outlines"))

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path(table_name), schema)
