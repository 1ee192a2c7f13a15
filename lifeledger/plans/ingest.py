"""Jobs that ingest raw published lines into the deaths table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeledger import schemas
from lifeledger.concurrency import side_by_side
from lifeledger.functions.files import is_record_file
from lifeledger.operators.records import parse_records, validate_records
from lifeledger.sources.download_folder import DownloadFolder
from lifeledger.sources.tables import json_path, read_table, write_json, write_table
from lifeledger.sources.versions import FileLedger
from lifeledger.workspace import materialize

log = logging.getLogger(__name__)


def ingest_deaths(
    folder: DownloadFolder,
    table: str,
    *,
    json: bool = False,
    corrected_dates: bool = False,
) -> DataFrame:
    """Overwrite `table` with one record per line of the folder's `*.txt` files and return it.

    If `json` is set, also export JSON Lines from the written table, so the text is parsed once.
    """
    records = parse_records(folder.read(), corrected_dates=corrected_dates)
    stored = write_table(records, table, schemas.DEATHS, replace=True)
    if json:
        write_json(stored, json_path(table), replace=True)
    return stored


def ingest_validated(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write valid records to `table` and invalid lines, unchanged, to `quarantine`.

    Returns each line's parsed fields and rejection `reason`, which is null for valid lines.
    """
    is_invalid = F.col("reason").isNotNull()
    # Parse each line once and keep the raw text only for invalid lines.
    parsed = validate_records(lines).withColumn(
        "value", F.when(is_invalid, F.col("value"))
    )
    validated = materialize(parsed, "verdicts")
    valid = validated.filter(~is_invalid)
    invalid = validated.filter(is_invalid)
    n_valid, n_invalid, n_total = side_by_side(
        lines.sparkSession,
        lambda: write_table(valid, table, schemas.DEATHS, replace=True).count(),
        lambda: write_table(
            invalid[[*lines.columns, "reason"]], quarantine, replace=True
        ).count(),
        lines.count,
    )
    if n_valid + n_invalid != n_total:
        raise RuntimeError(
            f"{n_valid} accepted and {n_invalid} rejected, but {n_total} lines read"
        )
    log.info("accepted %d lines and quarantined %d", n_valid, n_invalid)
    return validated.drop("value")


class IncrementalDeathsTable:
    """A deaths table that is loaded incrementally from new files.

    Under `path`, `records` is partitioned by run and `ledger` tracks the files already loaded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._records = f"{path}/records"
        self._ledger = FileLedger(spark, f"{path}/ledger")

    def load(self, folder: DownloadFolder) -> list[str]:
        """Append the records from the folder's new `*.txt` files and return the file names."""
        run_no = self._ledger.last_run() + 1
        new_files = self._ledger.begin(folder.files().filter(is_record_file()))
        records = parse_records(folder.read(new_files))
        partition_path = f"{self._records}/run_no={run_no}"
        write_table(records, partition_path, schemas.DEATHS_WITH_FILE, replace=True)
        self._ledger.commit()
        log.info("run %d loaded %d files", run_no, len(new_files))
        return new_files

    def read(self) -> DataFrame:
        """Return the records from all committed runs, with their `file_name` and `run_no`."""
        records = read_table(self._spark, self._records, schemas.LOADED_DEATHS)
        return records.filter(F.col("run_no") <= self._ledger.last_run())
