"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lifeledger.sources.filesystem import Location


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lifeledger-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/lifeledger/{label}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession, label: str) -> str:
    """Create a new folder that is deleted when the application exits."""
    folder = new_folder_path(spark, label)
    Location(spark, folder).create_temporary_folder()
    return folder


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write `frame` to a temporary Parquet table and return a DataFrame that reads it.

    The table survives executor loss and has size statistics, so Spark broadcasts it only when it
    is small and can otherwise split skewed partitions when joining with it.
    """
    return _read_materialized(frame, create_temporary_folder(frame.sparkSession, label))


def materialize_in_buckets(
    frame: DataFrame, label: str, key: str, num_buckets: int
) -> DataFrame:
    """Materialize `frame` bucketed by `key`. The result stays bucketed without a catalog entry."""
    spark = frame.sparkSession
    table_name = f"lifeledger_{uuid.uuid4().hex}"
    writer = frame.write.bucketBy(num_buckets, key).option("compression", "zstd")
    writer.saveAsTable(
        table_name, "parquet", "append", path=create_temporary_folder(spark, label)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


class CheckpointTable:
    """A checkpoint for an iterative job. Only the latest version is retained."""

    def __init__(self, label: str):
        self._label = label
        self._latest: Location | None = None

    def replace(self, frame: DataFrame) -> DataFrame:
        """Materialize `frame`, then delete the previous checkpoint, which `frame` may read from."""
        folder = create_temporary_folder(frame.sparkSession, self._label)
        materialized_df = _read_materialized(frame, folder)
        if self._latest:
            self._latest.remove_temporary_folder()
        self._latest = Location(frame.sparkSession, folder)
        return materialized_df


def _read_materialized(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.mode("append").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
