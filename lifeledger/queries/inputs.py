"""Shared helpers for loading query inputs and formatting results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeledger.operators.exposure import count_deaths
from lifeledger.sources.download_folder import DownloadFolder
from lifeledger.sources.tables import Register, collect_file_names
from lifeledger.workspace import new_folder_path


def load_counts_and_bands(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the death counts and population age bands used to compute death rates."""
    register = Register(spark, data_dir)
    return count_deaths(register.deaths), register.bands


def create_landed_folder(register: Register) -> DownloadFolder:
    """Create a download folder populated with the files that have already landed."""
    folder = DownloadFolder(
        register.spark, new_folder_path(register.spark, "downloads")
    )
    folder.add(register.lines, collect_file_names(register.landed))
    return folder


def to_published_counts(counts: DataFrame) -> DataFrame:
    """Convert death counts to the published schema's column names and 32-bit integer types."""
    int_casts = {
        name: F.col(name).cast("int")
        for name, dtype in counts.dtypes
        if dtype == "bigint"
    }
    column_renames = {"annee": "annee_deces", "age": "age_deces"}
    return counts.withColumns(int_casts).withColumnsRenamed(column_renames)
