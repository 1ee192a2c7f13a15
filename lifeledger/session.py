"""SparkSession setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Size the partial aggregation's fast hash map to fit all department x year x age keys per task.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    # Some birth dates precede 1582 and must be written as proleptic Gregorian, without rebasing.
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    # Recording a call site for every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting applies."""
    conf = SparkConf().setAppName("lifeledger")
    conf.setAll(list({**DEFAULT_SPARK_CONF, **(conf_overrides or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
