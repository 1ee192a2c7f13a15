"""Tests that jobs return the same rows when their tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lifeledger.operators.person_clusters import cluster_lines
from lifeledger.plans import ingest, maintenance
from lifeledger.sources.download_folder import DownloadFolder
from lifeledger.sources.tables import Register, read_table
from lifeledger.sources.versions import YearPartitionedVersionedTable
from tests.samples import collect_sorted_rows


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def write_files(lines: DataFrame, register: Register, path: str) -> DataFrame:
    folder = DownloadFolder(register.spark, path)
    folder.add(lines)
    return folder.read()


def validate(lines: DataFrame, register: Register, path: str) -> DataFrame:
    ingest.ingest_validated(lines, f"{path}/deaths", f"{path}/quarantine")
    return read_table(register.spark, f"{path}/quarantine")


def upsert(lines: DataFrame, register: Register, path: str) -> DataFrame:
    target = YearPartitionedVersionedTable(register.spark, f"{path}/deaths")
    target.write(register.deaths)
    return maintenance.upsert_deaths(lines, target, f"{path}/quarantine")


def cluster(lines: DataFrame, register: Register, path: str) -> DataFrame:
    return cluster_lines(lines)


@pytest.mark.parametrize("job", [write_files, validate, upsert, cluster])
def test_task_retry_does_not_drop_or_duplicate_rows(
    spark, awkward_register, tmp_path, job
):
    register = Register(spark, str(awkward_register))
    retried_rows = collect_sorted_rows(
        job(inject_task_failures(register.lines), register, str(tmp_path / "retried"))
    )
    assert retried_rows and retried_rows == collect_sorted_rows(
        job(register.lines, register, str(tmp_path / "plain"))
    )
