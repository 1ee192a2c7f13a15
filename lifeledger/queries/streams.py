"""Streaming jobs, backfilled from the archive of published lines."""

from pyspark.sql import DataFrame, SparkSession

from lifeledger.sources.tables import Register
from lifeledger.streaming import jobs
from lifeledger.streaming.replay import replay_files, replay_lines
from lifeledger.workspace import new_folder_path


def stream_deaths_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the deaths table as text files arrive in a watched folder."""
    job = jobs.DeathsIngestJob(spark, new_folder_path(spark, "deaths-stream"))
    return replay_files(Register(spark, data_dir).lines, job)


def stream_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mean age at death per commune as lines arrive."""
    job = jobs.MeanAgeJob(spark, new_folder_path(spark, "mean-age-stream"))
    return replay_lines(Register(spark, data_dir).lines, job)


def stream_latest_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest version of each certificate, handling out-of-order corrections."""
    person_cols = ("nom_prenom", "sexe", "date_naissance")
    job = jobs.LatestCertificatesJob(
        spark, new_folder_path(spark, "certificate-stream"), fields=person_cols
    )
    return replay_lines(Register(spark, data_dir).lines, job).drop("published_at")


def stream_life_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update life expectancy per department and year as lines arrive."""
    register = Register(spark, data_dir)
    job = jobs.LifeExpectancyJob(
        register.bands, new_folder_path(spark, "life-expectancy-stream")
    )
    return replay_lines(register.lines, job)


def stream_weekly_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly deaths per department, deduplicating across overlapping files."""
    job = jobs.WeeklyDeathsJob(spark, new_folder_path(spark, "weekly-stream"))
    return replay_lines(Register(spark, data_dir).lines, job)
