"""Ingest a GeoJSON file into the map outlines table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeledger import schemas
from lifeledger.sources.geojson import read_features
from lifeledger.sources.tables import write_table
from lifeledger.workspace import materialize

log = logging.getLogger(__name__)


class IngestedOutlines(NamedTuple):
    """The stored `outlines`, and the `code`, `nom` and `reason` of each `rejected` feature."""

    outlines: DataFrame
    rejected: DataFrame

    def by_ring(self) -> DataFrame:
        """Return one row per stored ring and one per rejected feature."""
        rings = self.outlines.select("code", "nom", F.inline("rings"))
        return rings.unionByName(self.rejected, allowMissingColumns=True)


def ingest_outlines(spark: SparkSession, source: str, table: str) -> IngestedOutlines:
    """Overwrite `table` with the valid features in `source`. A missing name defaults to the code.

    The source is materialized first, so a read failure leaves the existing table unchanged.
    """
    features = materialize(read_features(spark, source), "features")
    valid = features.filter(F.col("reason").isNull()).withColumn(
        "nom", F.coalesce("nom", "code")
    )
    rejected = features.filter(F.col("reason").isNotNull()).select(
        "code", "nom", "reason"
    )
    for reason, count in rejected.groupBy("reason").count().collect():
        log.warning("%d features of %s are rejected as %s", count, source, reason)
    stored = write_table(valid, table, schemas.OUTLINES_WITH_RINGS, replace=True)
    return IngestedOutlines(stored, rejected)
