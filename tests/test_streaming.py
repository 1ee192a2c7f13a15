"""Tests for streaming jobs with late-arriving data, restarts and replayed batches."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from lifeledger import schemas
from lifeledger.sources.download_folder import DownloadFolder
from lifeledger.streaming import jobs
from lifeledger.streaming.keyed_table import MergeOnReadTable
from lifeledger.streaming.replay import read_line_stream
from tests.samples import make_death_row, make_table_df, line, collect_sorted_rows

SOON = datetime(2020, 5, 1)
LATE = datetime(2024, 5, 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends (line_id, published_at, value) rows and runs a job on them."""
    input_dir = str(tmp_path / "inbox")

    def append_and_run(job: jobs.StreamingJob, *lines: tuple) -> None:
        if lines:
            rows = [
                (line_id, "a.txt", published_at, value)
                for line_id, published_at, value in lines
            ]
            make_table_df(spark, "death_lines", rows).write.mode("append").parquet(
                input_dir
            )
        job.run(read_line_stream(spark, input_dir))

    return append_and_run


def test_files_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    for new_files in ["b.txt", "c.txt.tmp"], [], ["a.txt"]:
        for name in new_files:
            (download_dir / name).write_text(f"{line()}\n")
        job = jobs.DeathsIngestJob(spark, str(tmp_path / "job"))
        job.run(DownloadFolder(spark, str(download_dir)).read_stream())
    assert collect_sorted_rows(job.read()) == [
        ("a.txt", *make_death_row()),
        ("b.txt", *make_death_row()),
    ]


def test_new_file_with_old_modification_time_is_ingested(spark, tmp_path):
    download_dir = tmp_path / "downloads"
    job = jobs.DeathsIngestJob(spark, str(tmp_path / "job"))
    download_dir.mkdir()
    for name, modified_at in ("new.txt", LATE), ("old.txt", SOON):
        (download_dir / name).write_text(f"{line()}\n")
        os.utime(download_dir / name, (modified_at.timestamp(),) * 2)
        job.run(DownloadFolder(spark, str(download_dir)).read_stream())
    assert collect_sorted_rows(job.read(), "file_name") == [("new.txt",), ("old.txt",)]


def test_batch_retry_after_uncommitted_write_is_idempotent(spark, tmp_path, deliver):
    class FailAfterWriteJob(jobs.MeanAgeJob):
        def _store(self, updates_df, batch_id):
            super()._store(updates_df, batch_id)
            raise OSError("lost before the commit")

    path = str(tmp_path / "job")
    deliver(
        jobs.MeanAgeJob(spark, path), (1, LATE, line()), (2, SOON, line(place="02001"))
    )
    with pytest.raises(StreamingQueryException):
        deliver(FailAfterWriteJob(spark, path), (3, SOON, line(born="")))
    job = jobs.MeanAgeJob(spark, path)
    deliver(job)
    totals = collect_sorted_rows(
        job.read(), "code_lieu_deces", "nombre_individus", "last_published_at"
    )
    assert totals == [("01001", 2, LATE), ("02001", 1, SOON)]
    assert collect_sorted_rows(job.table.changed_by(1), "code_lieu_deces") == [
        ("01001",)
    ]


def test_older_version_does_not_overwrite_newer_version(spark, tmp_path, deliver):
    job = jobs.LatestCertificatesJob(spark, str(tmp_path / "job"))
    deliver(job, (1, LATE, line("NEWER", born="")), (2, LATE, line(number="0")))
    deliver(job, (3, SOON, line("OLDER")))
    columns = "nom_prenom", "date_naissance", "times_sent", "first_published_at"
    assert collect_sorted_rows(job.read(), *columns) == [("NEWER", None, 2, SOON)]
    assert job.quarantined().schema == schemas.DEATH_LINES
    assert collect_sorted_rows(job.quarantined(), "line_id") == [(2,)]


def test_late_record_updates_only_its_death_year(spark, tmp_path, deliver):
    bands_df = make_table_df(
        spark, "population_bands", [(year, "01", 1, 1, 4) for year in (2001, 2020)]
    )
    job = jobs.LifeExpectancyJob(bands_df, str(tmp_path / "job"))
    old_line = line(born="20001101", died="20011101")
    recent_line = line(born="20190406")
    deliver(job, (1, SOON, old_line), (2, SOON, recent_line))
    deliver(job, (3, LATE, old_line))
    assert collect_sorted_rows(job.read()) == [
        ("01", 2001, 2, 0.5),
        ("01", 2020, 1, 0.75),
    ]
    assert collect_sorted_rows(job.table.changed_by(1), "annee") == [(2001,)]


def test_late_count_is_corrected_when_earlier_publication_arrives(
    spark, tmp_path, deliver
):
    job = jobs.WeeklyDeathsJob(spark, str(tmp_path / "job"))
    week_start = date(2020, 4, 6)
    deliver(
        job,
        (1, LATE, line(born="")),
        (2, LATE, line(born="", number="2")),
        (3, SOON, line()),
    )
    assert collect_sorted_rows(job.read()) == [("01", week_start, 2, 1)]
    deliver(job, (4, SOON, line(born="")), (5, LATE, line()))
    assert collect_sorted_rows(job.read()) == [("01", week_start, 2, 0)]


def test_merge_on_read_upserts_are_idempotent_across_snapshots(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    expected = {}
    for batch_id, updates in enumerate(
        [{1: 1, None: 1}, {2: 2}, {1: None}, {None: 4}, {2: 5}]
    ):
        for _ in range(2):
            updates_df = spark.createDataFrame(
                list(updates.items()), "key int, value int"
            )
            table.upsert(updates_df, batch_id)
        expected |= updates
        assert dict(table.read().collect()) == expected
    assert any(path.name.endswith("snapshot") for path in tmp_path.iterdir())
