"""Streaming jobs, each of which stores its tables and checkpoints under a single path.

Deaths can be registered or corrected years late, so no job sets a watermark or drops late data.
A job restarted with the same path resumes from its checkpoints.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lifeledger import schemas
from lifeledger.functions.ages import days_lived, mean_age
from lifeledger.functions.identity import CERTIFICATE_KEY, DEATH_KEY
from lifeledger.functions.places import has_place
from lifeledger.operators.exposure import AREA_YEAR_KEY, CELL_KEY, count_deaths
from lifeledger.operators.life_tables import (
    life_expectancy_from_curve,
    survival_curves,
    survival_probabilities,
)
from lifeledger.operators.mean_ages import PUBLISHED_THRESHOLD, age_total_aggregates
from lifeledger.operators.merging import latest_certificates
from lifeledger.operators.records import (
    ALL_FIELDS,
    CERTIFICATE_FIELDS,
    PLACE_AND_DATES,
    parse_records,
    filter_record_lines,
    filter_lines_without_certificate,
)
from lifeledger.operators.weekly import departement_week_columns
from lifeledger.sources.tables import read_table
from lifeledger.streaming.keyed_table import MergeOnReadTable

LATE_AFTER_DAYS = 400

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """Base class for streaming jobs.

    Without a trigger `interval` such as "1 minute", a job processes all available data and stops.
    """

    def __init__(self, spark: SparkSession, path: str, interval: str | None = None):
        self.spark = spark
        self.path = path
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def start(self, lines_df: DataFrame) -> list[StreamingQuery]:
        """Start consuming a stream of lines."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""

    def run(self, lines_df: DataFrame) -> None:
        """Start the queries and await termination. If any query fails, stop them all."""
        queries = active_queries = self.start(lines_df)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def _launch(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        checkpoint_path = f"{self.path}/checkpoints/{name}"
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**self._trigger)
            .start()
        )

    def _append(self, df: DataFrame, name: str) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option("path", f"{self.path}/{name}")
        return self._launch(writer, name)


class DeathsIngestJob(StreamingJob):
    """Appends each parsed record, tagged with its source file, to a deaths table exactly once."""

    def start(self, lines_df: DataFrame) -> list[StreamingQuery]:
        records_df = parse_records(filter_record_lines(lines_df)).select(
            *schemas.DEATHS_WITH_FILE.names
        )
        return [self._append(records_df, "table")]

    def read(self) -> DataFrame:
        return read_table(self.spark, f"{self.path}/table", schemas.DEATHS_WITH_FILE)


class UpsertJob(StreamingJob):
    """Base class for jobs that upsert each micro-batch into a table keyed by `keys`."""

    keys: tuple[str, ...]

    @property
    def table(self) -> MergeOnReadTable:
        return MergeOnReadTable(self.spark, f"{self.path}/table", self.keys)

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def _update(self, aggregated_df: DataFrame) -> StreamingQuery:
        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            self._store
        )
        return self._launch(writer, "table")


class MeanAgeJob(UpsertJob):
    """Maintains mean age at death and death count per commune, with one state row for each."""

    keys = ("code_lieu_deces",)

    def start(self, lines_df: DataFrame) -> list[StreamingQuery]:
        totals_df = (
            parse_records(filter_record_lines(lines_df), PLACE_AND_DATES)
            .filter(has_place())
            .groupBy(*self.keys)
            .agg(
                *age_total_aggregates(days_lived()),
                F.max("published_at").alias("last_published_at"),
            )
        )
        mean_ages_df = totals_df.select(
            *self.keys,
            mean_age().alias("age_moyen_deces"),
            "nombre_individus",
            (F.col("nombre_individus") > PUBLISHED_THRESHOLD).alias("publishable"),
            "last_published_at",
        )
        return [self._update(mean_ages_df)]


class LatestCertificatesJob(UpsertJob):
    """Maintains the latest version of each certificate and quarantines lines without a valid one.

    The state store holds `fields` for every certificate, so selecting fewer reduces its size.
    """

    keys = CERTIFICATE_KEY

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        interval: str | None = None,
        fields: Sequence[str] = ALL_FIELDS,
    ):
        super().__init__(spark, path, interval)
        self._fields = [
            name for name in ALL_FIELDS if name in (*fields, *CERTIFICATE_FIELDS)
        ]

    def start(self, lines_df: DataFrame) -> list[StreamingQuery]:
        lines_df = filter_record_lines(lines_df)
        with _use_rocksdb_state_store(self.spark):
            upsert_query = self._update(
                latest_certificates(parse_records(lines_df, self._fields))
            )
        return [
            upsert_query,
            self._append(filter_lines_without_certificate(lines_df), "quarantine"),
        ]

    def quarantined(self) -> DataFrame:
        return read_table(self.spark, f"{self.path}/quarantine", schemas.DEATH_LINES)


class LifeExpectancyJob(UpsertJob):
    """Maintains life expectancy per departement and year, using static population bands.

    The state store holds death counts. Each micro-batch recomputes only the affected
    (departement, year) pairs.
    """

    keys = AREA_YEAR_KEY

    def __init__(self, bands_df: DataFrame, path: str, interval: str | None = None):
        super().__init__(bands_df.sparkSession, path, interval)
        self._bands = bands_df
        self._counts = MergeOnReadTable(self.spark, f"{path}/counts", CELL_KEY)

    def start(self, lines_df: DataFrame) -> list[StreamingQuery]:
        return [
            self._update(
                count_deaths(
                    parse_records(filter_record_lines(lines_df), PLACE_AND_DATES)
                )
            )
        ]

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_df, batch_id)
        changed_keys_df = self._counts.changed_by(batch_id).select(*AREA_YEAR_KEY)
        counts_df = self._counts.read().join(
            changed_keys_df, list(AREA_YEAR_KEY), "semi"
        )
        curves_df = survival_curves(survival_probabilities(counts_df, self._bands))
        updates_df = curves_df.select(
            *AREA_YEAR_KEY,
            "nombre_deces",
            life_expectancy_from_curve().alias("esperance"),
        )
        self.table.upsert(updates_df, batch_id)


class WeeklyDeathsJob(UpsertJob):
    """Counts distinct deaths per departement and week, and how many were first published late.

    A death is on time if any of its lines is, and that line may arrive last. The state therefore
    tracks separate "sent" and "on_time" events per death. Each is deduplicated, and the difference
    between their counts is the number of late deaths.
    """

    keys = ("code_departement", "week_start")

    def start(self, lines_df: DataFrame) -> list[StreamingQuery]:
        delay_days = F.datediff(F.to_date("published_at"), "date_deces")
        records_df = (
            parse_records(filter_record_lines(lines_df), DEATH_KEY)
            .filter(has_place() & F.col("date_deces").isNotNull())
            .select(*DEATH_KEY, (delay_days <= LATE_AFTER_DAYS).alias("on_time"))
        )
        events = F.when(F.col("on_time"), F.lit(["sent", "on_time"])).otherwise(
            F.lit(["sent"])
        )
        death_count, on_time_count = (
            F.count_if(F.col("fact") == event) for event in ("sent", "on_time")
        )
        weekly_counts_df = (
            records_df.mapInArrow(_deduplicate_before_shuffle, records_df.schema)
            .select(*DEATH_KEY, F.explode(events).alias("fact"))
            .dropDuplicates()
            .groupBy(*departement_week_columns())
            .agg(
                death_count.alias("nombre_deces"),
                (death_count - on_time_count).alias("late_deaths"),
            )
        )
        with _use_rocksdb_state_store(self.spark):
            return [self._update(weekly_counts_df)]


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, since streaming `dropDuplicates` has no map-side step."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless configured otherwise.

    Intended for state with one row per death, which outgrows the executor heap.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
