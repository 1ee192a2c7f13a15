"""Tests for the catalogue, the download folder and the download job. All URLs are fake."""

import hashlib
import logging
import os
from datetime import datetime

import pytest

from lifeledger import schemas
from lifeledger.operators.catalog import read_listings
from lifeledger.plans import download
from lifeledger.plans.download import (
    archive_downloads,
    raise_on_failed_downloads,
    sync_downloads,
)
from lifeledger.plans.maintenance import upsert_deaths
from lifeledger.queries import acquisition, streams
from lifeledger.sources import web
from lifeledger.sources.download_folder import DownloadFolder
from lifeledger.sources.tables import collect_file_names, read_table
from lifeledger.sources.versions import YearPartitionedVersionedTable
from tests.awkward import MALFORMED_BODIES, FILE_NAMES
from tests.samples import (
    NOON,
    file_stamps,
    make_table_df,
    line,
    make_line_rows,
    make_page_body,
    collect_sorted_rows,
    settings,
    write_register,
)

LOCAL_CLIENT = web.WebClient(schemes=["file"])


def make_catalog_pages_df(spark, *bodies):
    return make_table_df(
        spark, "catalog_pages", [(1, n, NOON, body) for n, body in enumerate(bodies, 1)]
    )


def make_archive_df(spark, files: dict[str, list[str]]):
    return make_table_df(spark, "death_lines", make_line_rows(files)[::-1])


def make_local_catalog(spark, sources: dict):
    """Build a catalogue that maps each title to a local file URL, or null if it has no path."""
    urls = {title: path and path.as_uri() for title, path in sources.items()}
    resources = (
        {"title": title, "format": "txt", "url": url} for title, url in urls.items()
    )
    return make_catalog_pages_df(spark, make_page_body(*resources))


def read_part_files(directory) -> bytes:
    return b"".join(part.read_bytes() for part in sorted(directory.glob("part-*")))


def test_malformed_pages_are_logged_and_do_not_end_pagination(spark, caplog):
    bodies = [
        *MALFORMED_BODIES,
        make_page_body("before"),
        make_page_body(),
        make_page_body("after"),
    ]
    with caplog.at_level(logging.WARNING, "lifeledger"):
        assert collect_sorted_rows(
            read_listings(make_catalog_pages_df(spark, *bodies)), "title"
        ) == [("before",)]
    assert f"{len(MALFORMED_BODIES)} unreadable catalogue pages" in caplog.text


def test_only_missing_files_are_fetched(spark, tmp_path):
    (tmp_path / "deces-2018.txt").write_text("an older edition\n")
    snapshot = file_stamps(tmp_path)
    titles = [
        "deces-2018.txt",
        "deces-2019.txt",
        "deces-2020.txt",
        "deces-2019-M01.txt",
    ]
    archive_df = make_archive_df(
        spark, {name: ["b", "", "é", "b"] for name in titles if "201" in name}
    )
    pages_df = make_catalog_pages_df(spark, make_page_body(*titles))
    folder = DownloadFolder(spark, str(tmp_path))

    status_df = sync_downloads(pages_df, folder, archive_df)
    assert collect_sorted_rows(
        status_df, "title", "status", "line_count", "size_bytes", "published_at"
    ) == [
        ("deces-2018.txt", "present", None, None, None),
        ("deces-2019.txt", "fetched", 4, 8, NOON),
        ("deces-2020.txt", "fetched", 0, 0, None),
    ]
    assert read_part_files(tmp_path / "deces-2019.txt").decode() == "b\n\né\nb\n"
    assert snapshot.items() <= file_stamps(tmp_path).items()

    snapshot = file_stamps(tmp_path)
    assert (
        collect_sorted_rows(sync_downloads(pages_df, folder, archive_df), "status")
        == [("present",)] * 3
    )
    assert file_stamps(tmp_path) == snapshot


def test_staging_files_from_interrupted_download_are_ignored(spark, tmp_path):
    staging_dir = tmp_path / "_staging-0" / "file_name=deces-2019.txt"
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.txt").write_text("half a fi")
    folder = DownloadFolder(spark, str(tmp_path))
    archive_df = make_archive_df(spark, {"deces-2019.txt": ["whole"]})
    sync_downloads(
        make_catalog_pages_df(spark, make_page_body("deces-2019.txt")),
        folder,
        archive_df,
    )
    assert collect_sorted_rows(folder.read()) == [("deces-2019.txt", "whole")]


def test_files_in_subfolders_are_not_read(spark, tmp_path):
    download_dir = tmp_path / "down loads [2020]"
    (download_dir / "old").mkdir(parents=True)
    (download_dir / "old" / "deces-2019.txt").write_text("superseded\n")
    (download_dir / "deces-2019.txt").write_text("current\n")
    assert collect_sorted_rows(DownloadFolder(spark, str(download_dir)).read()) == [
        ("deces-2019.txt", "current")
    ]


def test_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = [*FILE_NAMES, "../deces-up.txt", "/deces-root.txt", "deces-{a,b}?.txt"]
    folder = DownloadFolder(spark, str(tmp_path / "downloads"))
    folder.add(make_archive_df(spark, {name: [name] for name in names}))

    assert [path.name for path in tmp_path.iterdir()] == ["downloads"]
    assert sorted(folder.names()) == sorted(names)
    txt_names = sorted(name for name in names if name.endswith(".txt"))
    assert (
        collect_sorted_rows(folder.read())
        == collect_sorted_rows(folder.read(txt_names))
        == [(n, n) for n in txt_names]
    )


def test_titles_exceeding_file_name_limit_are_fetched_once(spark, tmp_path):
    titles = [f"deces-{'é' * 200}{year}{'_.' * 200}.txt" for year in (2019, 2020)]
    archive_df = make_archive_df(spark, {titles[0]: ["a"], titles[1]: ["b"]})
    pages_df = make_catalog_pages_df(spark, make_page_body(*titles))
    folder = DownloadFolder(spark, str(tmp_path))
    assert collect_sorted_rows(
        sync_downloads(pages_df, folder, archive_df), "title"
    ) == [(t,) for t in titles]
    assert collect_sorted_rows(folder.read()) == list(zip(titles, "ab"))
    assert (
        collect_sorted_rows(sync_downloads(pages_df, folder), "status")
        == [("present",)] * 2
    )


@pytest.mark.parametrize(
    "query", [streams.stream_deaths_ingest, acquisition.deaths_incremental_load]
)
def test_long_file_names_are_not_truncated(spark, tmp_path, query):
    names = sorted(f"{'x' * length}.txt" for length in (248, 251, 252, 600))
    files = {name: [line()] for name in [*names, f"{'x' * 600}.tmp"]}
    data_dir = write_register(tmp_path, death_lines=make_line_rows(files))
    assert collect_sorted_rows(query(spark, str(data_dir)), "file_name") == [
        (name,) for name in names
    ]


def test_part_files_preserve_line_order_for_long_and_short_files(spark, tmp_path):
    files = {"long.txt": [f"line {n}" for n in range(400)], "short.txt": ["z", "a"]}
    folder = DownloadFolder(spark, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert folder.add(make_archive_df(spark, files)) == list(files)

    assert len(list((tmp_path / "long.txt").glob("part-*"))) > 1
    assert {
        name: read_part_files(tmp_path / name).decode().splitlines() for name in files
    } == files
    line_counts_df = folder.read().groupBy("file_name").count()
    assert collect_sorted_rows(line_counts_df) == [("long.txt", 400), ("short.txt", 2)]


def test_interrupted_archive_sync_keeps_completed_files(spark, tmp_path, monkeypatch):
    titles = ["deces-2019.txt", "deces-2020.txt"]
    folder = DownloadFolder(spark, str(tmp_path))
    pages_df = make_catalog_pages_df(spark, make_page_body(*titles))
    archive_df = make_archive_df(spark, dict.fromkeys(titles, "a"))
    original_add_published = folder.add_published

    def fail_on_second_file(lines_df, names):
        if titles[1] in names:
            raise OSError("application lost")
        return original_add_published(lines_df, names)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(download, "TITLES_PER_JOB", 1)
        patch.setattr(folder, "add_published", fail_on_second_file)
        sync_downloads(pages_df, folder, archive_df)
    rerun_df = sync_downloads(pages_df, folder, archive_df)
    assert collect_sorted_rows(rerun_df, "title", "status") == list(
        zip(titles, ["present", "fetched"])
    )


def test_crawl_and_download_preserve_source_bytes(spark, tmp_path):
    source_path = tmp_path / "content"
    source_bytes = f"{line()}\r\n{line('ZOÉ')}".encode("latin-1")
    source_path.write_bytes(source_bytes)
    resource = {"title": "deces-2020.txt", "format": "txt", "url": source_path.as_uri()}
    bodies = [
        make_page_body("notice.txt"),
        make_page_body(resource),
        make_page_body(),
        "junk",
    ]
    for page, body in enumerate(bodies, start=1):
        (tmp_path / f"page-{page}.json").write_text(body)

    pages_df = web.crawl_catalog(spark, f"{tmp_path.as_uri()}/page-{{page}}.json")
    assert collect_sorted_rows(pages_df, "page") == [(1,), (2,), (3,)]
    folder = DownloadFolder(spark, str(tmp_path / "down loads%"))
    with pytest.raises(
        web.DownloadError, match="deces-2020.txt: no https or http address"
    ):
        raise_on_failed_downloads(sync_downloads(pages_df, folder))
    raise_on_failed_downloads(sync_downloads(pages_df, folder, LOCAL_CLIENT))
    assert read_part_files(tmp_path / "down loads%" / "deces-2020.txt") == source_bytes
    expected_metadata = 2, len(source_bytes), hashlib.sha256(source_bytes).hexdigest()
    assert collect_sorted_rows(
        folder.files(), "line_count", "size_bytes", "sha256"
    ) == [expected_metadata]
    assert collect_sorted_rows(folder.read(), "value") == [(line(),), (line("ZOÉ"),)]


def test_download_failures_are_isolated_and_only_failed_files_are_retried(
    spark, tmp_path
):
    sources = {f"deces-{year}.txt": tmp_path / str(year) for year in (2018, 2019)}
    pages_df = make_local_catalog(spark, sources | {"deces-2020.txt": None})
    folder = DownloadFolder(spark, str(tmp_path / "downloads"))
    sources["deces-2019.txt"].write_text("good\n")
    first_run = collect_sorted_rows(
        sync_downloads(pages_df, folder, LOCAL_CLIENT), "title", "status", "cause"
    )
    assert [status for _, status, _ in first_run] == ["failed", "fetched", "failed"]
    assert "No such file" in first_run[0][2] and os.listdir(folder.path) == [
        "deces-2019.txt"
    ]

    snapshot = file_stamps(tmp_path / "downloads")
    sources["deces-2018.txt"].write_text("mended\n")
    second_run = collect_sorted_rows(
        sync_downloads(pages_df, folder, LOCAL_CLIENT), "title", "status"
    )
    assert [status for _, status in second_run] == ["fetched", "present", "failed"]
    assert snapshot.items() <= file_stamps(tmp_path / "downloads").items()


@pytest.mark.parametrize("from_archive", [False, True])
def test_upsert_prefers_later_file_regardless_of_arrival_order(
    spark, tmp_path, from_archive
):
    folder = DownloadFolder(spark, str(tmp_path / "downloads"))
    for title, name in ("deces-2020.txt", "CORRECTED"), (
        "the-deces-2020-t1.txt",
        "MISTYPED",
    ):
        (tmp_path / name).write_text(line(name))
        # In the archive both files have the same publication time.
        source = (
            make_archive_df(spark, {title: [line(name)]})
            if from_archive
            else LOCAL_CLIENT
        )
        sync_downloads(
            make_local_catalog(spark, {title: tmp_path / name}), folder, source
        )
    lines_df = archive_downloads(
        folder, str(tmp_path / "lines"), str(tmp_path / "landed")
    )
    target = YearPartitionedVersionedTable(spark, str(tmp_path / "deaths"))
    target.write(make_table_df(spark, "deaths", []))
    merged_df = upsert_deaths(lines_df, target, str(tmp_path / "quarantine"))
    assert lines_df.count() == 2 and collect_sorted_rows(merged_df, "nom_prenom") == [
        ("CORRECTED",)
    ]


def test_archive_assigns_ordered_line_ids_across_input_splits(spark, tmp_path):
    files = {
        "a é.txt": [""] * 300,
        "b.tmp": [f"line {n % 7}" for n in range(300)],
        "c.txt": [],
    }
    folder = DownloadFolder(spark, str(tmp_path / "downloads"))
    folder.add(make_archive_df(spark, files), files)
    os.utime(tmp_path / "downloads" / "b.tmp", (0, 86_400))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128"}):
        lines_df = archive_downloads(
            folder, str(tmp_path / "lines"), str(tmp_path / "landed")
        )

    line_ids, names, timestamps, values = zip(*collect_sorted_rows(lines_df))
    assert len(set(line_ids)) == 600 and timestamps[-1] == datetime(1970, 1, 2)
    assert list(zip(names, values)) == [
        (name, value) for name in files for value in files[name]
    ]
    landed_df = read_table(spark, str(tmp_path / "landed"))
    assert landed_df.schema == schemas.LANDED_FILES and collect_file_names(
        landed_df
    ) == list(files)
