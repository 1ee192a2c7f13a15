"""Jobs that incrementally update stored records, counts and results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeledger import schemas
from lifeledger.concurrency import side_by_side
from lifeledger.functions.identity import death_year
from lifeledger.operators.exposure import AREA_YEAR_KEY, CELL_KEY, count_deaths
from lifeledger.operators.life_tables import life_expectancy
from lifeledger.operators.merging import (
    deduplicate,
    latest_certificates,
    merge_certificates,
)
from lifeledger.operators.records import (
    PLACE_AND_DATES,
    parse_records,
    filter_lines_without_certificate,
)
from lifeledger.sources.tables import (
    is_committed_table,
    read_table,
    table_writer,
    write_table,
)
from lifeledger.sources.versions import (
    FileLedger,
    VersionedTable,
    YearPartitionedVersionedTable,
)
from lifeledger.workspace import materialize


def upsert_deaths(
    lines: DataFrame, target: YearPartitionedVersionedTable, quarantine: str
) -> DataFrame:
    """Upsert `lines` into `target` by certificate key and return the new version.

    The key includes the year, so only the affected year partitions are read and written. The new
    version records each row's `action`. Lines without a valid certificate key go to `quarantine`.
    """
    updates, _ = side_by_side(
        lines.sparkSession,
        lambda: materialize(
            latest_certificates(parse_records(lines)), "latest-certificates"
        ),
        lambda: write_table(
            filter_lines_without_certificate(lines), quarantine, replace=True
        ),
    )
    (affected_years,) = updates.agg(F.collect_set("annee_deces")).first()
    target.write(merge_certificates(target.read(years=affected_years), updates))
    return target.read()


def store_deduplicated(deaths: DataFrame, table: str) -> DataFrame:
    """Overwrite `table` with the deduplicated deaths and return them with their `copies` count."""
    deduplicated = deduplicate(deaths)
    write_table(deduplicated, table, schemas.DEATHS, replace=True)
    return deduplicated


class YearPartitionedTable:
    """A deaths table partitioned by year of death, with a null partition for undated records."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def write(self, deaths: DataFrame) -> None:
        """Overwrite the entire table."""
        # Rebalance to coalesce small partitions into few files and split large ones across tasks.
        self._overwrite(
            _with_death_year(deaths).hint("rebalance", "annee_deces"), "static"
        )

    def rebuild_year(self, deaths: DataFrame, year: int) -> None:
        """Overwrite only the partition for `year` with that year's records from `deaths`."""
        start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
        death_date = F.col("date_deces")
        records = deaths.filter(
            (death_date >= start) & (death_date < F.add_months(start, 12))
        )
        if records.isEmpty():
            write_table(
                records,
                f"{self._path}/annee_deces={year}",
                schemas.DEATHS,
                replace=True,
            )
        else:
            self._overwrite(_with_death_year(records).hint("rebalance"), "dynamic")

    def read(self) -> DataFrame:
        """Return all records with `annee_deces`. Filtering on it enables partition pruning."""
        return read_table(self._spark, self._path, schemas.DEATHS_BY_YEAR)

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = table_writer(df, self._path, replace=True).partitionBy("annee_deces")
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(self._path)


def _with_death_year(deaths: DataFrame) -> DataFrame:
    return deaths.withColumn("annee_deces", death_year()).to(schemas.DEATHS_BY_YEAR)


class RunningCounts:
    """Stored death counts into which each published file is merged exactly once.

    For each cell, `nombre_deces` is the total and `added` is the part that came from merged files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._ledger = FileLedger(spark, f"{path}/ledger")

    def start(self, deaths: DataFrame) -> None:
        """Initialize the counts from `deaths`, which is never rescanned. Later calls are no-ops."""
        if not is_committed_table(self._spark, self._counts_path(0)):
            counts = count_deaths(deaths).withColumn("added", F.lit(0).cast("long"))
            write_table(counts, self._counts_path(0), replace=True)

    def merge(self, lines: DataFrame) -> None:
        """Add the records in `lines` to the counts, skipping files that were already merged."""
        if new_files := self._ledger.begin(lines):
            # Unlike a join, a filter is pushed down to the scan and avoids a shuffle on file name.
            new_lines = lines.filter(F.col("file_name").isin(new_files))
            next_run_path = self._counts_path(self._ledger.last_run() + 1)
            write_table(
                add_lines_to_counts(self.read(), new_lines), next_run_path, replace=True
            )
            self._ledger.commit()

    def read(self) -> DataFrame:
        """Return the counts as of the last committed merge."""
        path = self._counts_path(self._ledger.last_run())
        return read_table(self._spark, path, schemas.RUNNING_COUNTS)

    def _counts_path(self, run_no: int) -> str:
        return f"{self._path}/counts/run-{run_no}"


def add_lines_to_counts(counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `counts` with `nombre_deces` and `added` incremented by the deaths in `lines`."""
    new_counts = count_deaths(parse_records(lines, PLACE_AND_DATES))
    combined = counts.unionByName(
        new_counts.withColumn("added", F.col("nombre_deces")), True
    )
    return combined.groupBy(*CELL_KEY).agg(
        F.sum("nombre_deces").alias("nombre_deces"),
        F.coalesce(F.sum("added"), F.lit(0)).alias("added"),
    )


def restate_life_expectancy(
    counts: DataFrame,
    lines: DataFrame,
    old_bands: DataFrame,
    new_bands: DataFrame,
    results: VersionedTable,
) -> DataFrame:
    """Recompute life expectancy with new `lines` and `new_bands` as the next `results` version.

    If `results` has no version yet, the previous values are written first. Returns the values
    before the update, with only the new deaths, and with both changes, to show the effect of each.
    """
    merged = materialize(add_lines_to_counts(counts, lines), "merged-counts")

    def get_or_create_baseline() -> DataFrame:
        if results.latest():
            return results.read()
        initial_deaths = F.col("nombre_deces") - F.col("added")
        initial_counts = merged.filter(initial_deaths > 0).withColumn(
            "nombre_deces", initial_deaths
        )
        return results.write(life_expectancy(initial_counts, old_bands))

    baseline, with_new_deaths, restated = side_by_side(
        counts.sparkSession,
        get_or_create_baseline,
        lambda: materialize(life_expectancy(merged, old_bands), "with-new-deaths"),
        lambda: materialize(life_expectancy(merged, new_bands), "restated"),
    )
    stages = {
        "esperance_before": baseline,
        "esperance_new_deaths": with_new_deaths,
        "esperance_after": results.write(restated),
    }
    combined = merged.filter(F.col("added") > 0).select(*AREA_YEAR_KEY, "added")
    for name, stage in stages.items():
        combined = combined.unionByName(
            stage.withColumnRenamed("esperance", name), True
        )
    return (
        combined.groupBy(*AREA_YEAR_KEY)
        .agg(
            F.zeroifnull(F.sum("added")).alias("new_records"),
            *(F.max(name).alias(name) for name in stages),
        )
        .dropna("all", subset=list(stages))
    )
