"""Preview a stored table to check that it was written."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lifeledger.sources.tables import read_table

log = logging.getLogger(__name__)


def preview_table(spark: SparkSession, table: str, num_rows: int = 10) -> DataFrame:
    """Log the schema of the Parquet table at `table` and return up to `num_rows` rows."""
    df = read_table(spark, table)
    log.info("schema of %s:\n%s", table, df.schema.treeString())
    return df.limit(num_rows)
