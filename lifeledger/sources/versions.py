"""Versioned tables. Each write adds a version, so an interrupted job never corrupts prior data."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lifeledger import schemas
from lifeledger.functions.identity import death_year
from lifeledger.sources.filesystem import Location
from lifeledger.sources.tables import (
    is_committed_table,
    collect_file_names,
    read_table,
    table_writer,
    write_table,
)

_PREFIX, _YEAR = "version-", "annee_deces="


@dataclass(frozen=True)
class VersionedTable:
    """A directory of Parquet tables `version-1`, `version-2`, ... with one writer at a time.

    A version becomes visible once its write is committed. Earlier versions stay readable.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None

    def latest(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        names = Location(self.spark, self.path).names()
        versions = [
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        ]
        versions_desc = sorted(versions, reverse=True)
        return next(
            (
                v
                for v in versions_desc
                if is_committed_table(self.spark, self.version_path(v))
            ),
            0,
        )

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version}"

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest."""
        path = self.version_path(self.latest() if version is None else version)
        if not is_committed_table(self.spark, path):
            raise FileNotFoundError(f"no committed table at {path}")
        return read_table(self.spark, path, self.schema)

    def write(self, df: DataFrame) -> DataFrame:
        """Write `df` as the next version, overwriting any partial output from a failed attempt."""
        return write_table(
            df, self.version_path(self.latest() + 1), self.schema, replace=True
        )


class YearPartitionedVersionedTable:
    """A versioned deaths table in which each version stores only the partitions it changes.

    Versions are partitioned by year of death and become visible once committed. Unchanged years
    are read from the last version that wrote them. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionedTable(spark, path)

    def latest(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return self._versions.latest()

    def read(
        self, version: int | None = None, years: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table as of `version` (default: latest), optionally restricted to `years`.

        `action` is the merge action that version recorded for each row, defaulting to `kept`.
        """
        version = self.latest() if version is None else version
        if not 0 < version <= self.latest():
            raise FileNotFoundError(
                f"no committed table at {self._versions.version_path(version)}"
            )
        partition_versions = {
            partition: version_no
            for version_no in range(1, version + 1)
            for partition in Location(
                self._spark, self._versions.version_path(version_no)
            ).names()
            if partition.startswith(_YEAR)
        }
        selected_partitions = (
            partition_versions
            if years is None
            else partition_versions.keys() & {f"{_YEAR}{y}" for y in years}
        )

        def read_partitions(changed: bool) -> DataFrame:
            partitions = (
                p
                for p in selected_partitions
                if (partition_versions[p] == version) == changed
            )
            paths = [
                f"{self._versions.version_path(partition_versions[p])}/{p}"
                for p in partitions
            ]
            return read_table(self._spark, paths, schemas.MERGED_DEATHS)

        deaths_df = read_partitions(changed=True).union(
            read_partitions(changed=False).withColumn("action", F.lit(None))
        )
        return deaths_df.fillna({"action": "kept"})

    def write(self, deaths: DataFrame) -> None:
        """Write the next version, fully replacing each year partition present in `deaths`."""
        # Rebalance to coalesce small partitions into few files and split large ones across tasks.
        rebalanced_df = deaths.withColumn("annee_deces", death_year()).hint(
            "rebalance", "annee_deces"
        )
        path = self._versions.version_path(self.latest() + 1)
        writer = table_writer(rebalanced_df, path, replace=True).partitionBy(
            "annee_deces"
        )
        writer.option("partitionOverwriteMode", "static").parquet(path)


class FileLedger:
    """Tracks the names of the files a job has ingested, with one table per run.

    A job begins run n, writes its output under that number and then commits. If it is interrupted,
    the next attempt reuses n and overwrites that output, so no data is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._commits = Location(spark, f"{path}/commits")

    def last_run(self) -> int:
        """Return the number of the last committed run, or 0 if there is none."""
        return max(map(int, self._commits.names()), default=0)

    def files(self) -> DataFrame:
        """Return the `file_name` and `run_no` of every file ingested by a committed run."""
        Location(self._spark, f"{self._path}/files").create_folder()
        entries_df = read_table(self._spark, f"{self._path}/files", schemas.LEDGER)
        return entries_df.filter(F.col("run_no") <= self.last_run())

    def begin(self, candidates_df: DataFrame) -> list[str]:
        """Begin the next run with the new `file_name` values in `candidates_df` and return them."""
        new_files_df = (
            candidates_df.select("file_name")
            .distinct()
            .join(self.files(), "file_name", "anti")
        )
        entries_df = write_table(
            new_files_df,
            f"{self._path}/files/run_no={self.last_run() + 1}",
            replace=True,
        )
        return collect_file_names(entries_df)

    def commit(self) -> None:
        """Commit the current run."""
        self._commits.create_empty_file(str(self.last_run() + 1))
