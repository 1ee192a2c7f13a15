"""Backfill a streaming job from the archive of published lines.

The archive is split into several batches to limit micro-batch size. The job runs once per batch and
stops in between, as it would on a schedule.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeledger import schemas
from lifeledger.sources.download_folder import DownloadFolder
from lifeledger.sources.filesystem import Location
from lifeledger.sources.tables import stream_reader
from lifeledger.streaming.jobs import StreamingJob
from lifeledger.workspace import create_temporary_folder

DEFAULT_NUM_BATCHES = 3


def read_line_stream(spark: SparkSession, input_path: str) -> DataFrame:
    """Stream published lines from Parquet files arriving anywhere under `input_path`."""
    return stream_reader(spark).schema(schemas.DEATH_LINES).parquet(input_path)


def replay_lines(
    archive_df: DataFrame, job: StreamingJob, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay `archive_df` through `job` in roughly equal batches and return the job's output."""
    spark = archive_df.sparkSession
    staging_path = create_temporary_folder(spark, "deliveries")
    input_dir = Location(spark, f"{job.path}/inbox")
    # Write an empty file first, so even an empty archive triggers a batch and creates the table.
    archive_df.filter(F.lit(False)).write.parquet(input_dir.path)
    batched_df = archive_df.withColumn(
        "delivery", F.pmod(F.xxhash64("line_id"), num_batches)
    )
    batched_df.write.mode("append").partitionBy("delivery").parquet(staging_path)

    staging_dir = Location(spark, staging_path)
    for batch_no in range(num_batches):
        if staging_dir.holds(f"delivery={batch_no}"):
            input_dir.move_in(
                f"{staging_path}/delivery={batch_no}", f"delivery-{batch_no}"
            )
        job.run(read_line_stream(spark, input_dir.path))
    return job.read()


def replay_files(
    archive_df: DataFrame, job: StreamingJob, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay `archive_df` as text files into the job's input directory and return its output."""
    spark = archive_df.sparkSession
    staging_dir = DownloadFolder(spark, create_temporary_folder(spark, "deliveries"))
    input_dir = DownloadFolder(spark, f"{job.path}/inbox")
    file_names = sorted(staging_dir.add(archive_df))
    for batch_no in range(num_batches):
        input_dir.take(staging_dir, file_names[batch_no::num_batches])
        job.run(input_dir.read_stream())
    return job.read()
