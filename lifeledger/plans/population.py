"""Jobs that ingest the population workbook into the age-band table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lifeledger import schemas
from lifeledger.operators.merging import merge_bands
from lifeledger.operators.workbook import (
    NUMERIC_CODES_PATTERN,
    extract_band_cells,
    population_bands,
)
from lifeledger.sources.filesystem import Location
from lifeledger.sources.tables import (
    is_committed_table,
    json_path,
    read_table,
    write_json,
    write_table,
)
from lifeledger.sources.versions import VersionedTable
from lifeledger.workspace import materialize


class LoadedBands(NamedTuple):
    bands: DataFrame
    built: bool


def ingest_population(
    sheets: DataFrame,
    table: str,
    *,
    json: bool = False,
    codes: str = NUMERIC_CODES_PATTERN,
) -> DataFrame:
    """Write the workbook's age bands to `table` and return them.

    If `json` is set, also export JSON Lines. Raises FileExistsError before writing anything if a
    destination already exists.
    """
    for destination in [table, json_path(table)] if json else [table]:
        if Location(sheets.sparkSession, destination).exists():
            raise FileExistsError(destination)
    stored = write_table(
        population_bands(sheets, codes), table, schemas.POPULATION_BANDS
    )
    if json:
        write_json(stored, json_path(table))
    return stored


def load_population(
    spark: SparkSession,
    workbook_path: str,
    table: str,
    *,
    refresh: bool = False,
    json: bool = False,
    codes: str = NUMERIC_CODES_PATTERN,
) -> LoadedBands:
    """Return the age-band table at `table`, building it if necessary.

    A committed table is reused without reading the workbook, even if stale. The table is built from
    the sheets at `workbook_path` only if it is missing or partially written, or `refresh` is set.
    If `json` is set, a newly built table is also exported as JSON Lines.
    """
    if not refresh and is_committed_table(spark, table):
        return LoadedBands(
            read_table(spark, table, schemas.POPULATION_BANDS), built=False
        )
    bands = population_bands(
        read_table(spark, workbook_path, schemas.POPULATION_SHEETS), codes
    )
    stored = write_table(bands, table, schemas.POPULATION_BANDS, replace=True)
    if json:
        write_json(stored, json_path(table), replace=True)
    return LoadedBands(stored, built=True)


def refresh_population(sheets: DataFrame, target: VersionedTable) -> DataFrame:
    """Merge a new workbook release into `target` as a new version and return the band changes."""
    changes = materialize(
        merge_bands(target.read(), extract_band_cells(sheets)), "band-changes"
    )
    target.write(changes.to(schemas.POPULATION_BANDS))
    return changes
