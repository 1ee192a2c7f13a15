"""A merge-on-read Parquet table for streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeledger.functions.identity import fingerprint
from lifeledger.sources.filesystem import Location
from lifeledger.sources.tables import is_committed_table, write_table


@dataclass(frozen=True)
class MergeOnReadTable:
    """Stores only each batch's changed rows and resolves the latest row per key on read.

    Writes are idempotent, as a retried batch overwrites its own directory. After `snapshot_every`
    batches, a full snapshot is written to limit read amplification.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    snapshot_every: int = 20

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert `updates_df`, which must have at most one row per key."""
        self._write(updates_df, "changes", batch_id)
        if len(self._live_folders()) > self.snapshot_every:
            self._write(self.read(), "snapshot", batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        paths = self._live_folders()
        if not paths:
            raise FileNotFoundError(f"no batch has been stored at {self.path}")
        versions_df = self.spark.read.parquet(*paths)
        value_cols = [
            name for name in versions_df.columns if name not in (*self.keys, "batch_id")
        ]
        latest_exprs = [F.max_by(name, "batch_id").alias(name) for name in value_cols]
        latest_df = versions_df.groupBy(fingerprint(*self.keys), *self.keys).agg(
            *latest_exprs
        )
        return latest_df.drop("fingerprint")

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        return self.spark.read.parquet(self._folder("changes", batch_id)).drop(
            "batch_id"
        )

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        batch_df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_table(batch_df, self._folder(kind, batch_id), replace=True)

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{batch_id:012d}-{kind}"

    def _live_folders(self) -> list[str]:
        """Return the committed directories from the latest snapshot onward, newest first."""
        paths = []
        for name in reversed(Location(self.spark, self.path).names()):
            if is_committed_table(self.spark, f"{self.path}/{name}"):
                paths.append(f"{self.path}/{name}")
                if name.endswith("snapshot"):
                    break
        return paths
