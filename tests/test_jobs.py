"""Tests for batch job outputs, preservation of existing data and crash recovery."""

import json
import logging
from datetime import datetime

import pytest

from lifeledger import schemas
from lifeledger.operators.exposure import count_deaths
from lifeledger.plans import full_run, ingest, maintenance, population
from lifeledger.plans.preview import preview_table
from lifeledger.plans.report import ReportOptions, write_report
from lifeledger.sources.download_folder import DownloadFolder
from lifeledger.sources.tables import Register, read_table
from lifeledger.sources.versions import (
    FileLedger,
    VersionedTable,
    YearPartitionedVersionedTable,
)
from tests.samples import (
    make_death_row,
    file_stamps,
    make_table_df,
    line,
    make_line_rows,
    collect_sorted_rows,
)

SHEET = [
    ("2020", 4, [None, None, "0 à 4 ans", "5 ans et plus"]),
    ("2020", 5, ["01", "Ain", "50", "9"]),
]
SHEET_BANDS = [(2020, "01", 0, 4, 50), (2020, "01", 5, None, 9)]


class SimulatedCrash(Exception):
    """Raised to simulate a Spark application crash."""


def stop(*_, **__):
    raise SimulatedCrash


def make_lines_df(spark, files: dict[str, list[str]]):
    return make_table_df(spark, "death_lines", make_line_rows(files))


def make_download_folder(spark, path, files: dict[str, list[str]]) -> DownloadFolder:
    path.mkdir(exist_ok=True)
    for name, values in files.items():
        (path / name).write_text("".join(f"{value}\n" for value in values))
    return DownloadFolder(spark, str(path))


class TestIngest:
    def test_rerun_overwrites_table_and_preserves_pre_gregorian_dates(
        self, spark, tmp_path
    ):
        files = {
            "a.txt": [line(born="15821010")],
            "b.TXT": [line()],
            "c.txt.tmp": [line()],
        }
        folder = make_download_folder(spark, tmp_path / "downloads", files)
        for _ in range(2):
            deaths_df = ingest.ingest_deaths(folder, str(tmp_path / "deaths"))
            assert collect_sorted_rows(deaths_df) == [make_death_row(born="1582-10-10")]
        assert spark.read.parquet(str(tmp_path / "deaths")).schema == schemas.DEATHS
        assert not (tmp_path / "deaths.json").exists()

    def test_json_export_has_numeric_values_and_iso_dates(self, spark, tmp_path):
        folder = make_download_folder(
            spark, tmp_path / "downloads", {"a.txt": [line(born="09870102")]}
        )
        for _ in range(2):
            ingest.ingest_deaths(folder, str(tmp_path / "deaths"), json=True)
        (part_file,) = (tmp_path / "deaths.json").glob("part-*")
        record = json.loads(part_file.read_text())
        assert (record["sexe"], record["date_naissance"]) == (2, "0987-01-02")

    @pytest.mark.parametrize("destination", ["", "notes.txt"])
    def test_refuses_to_overwrite_non_table_path(self, spark, tmp_path, destination):
        folder = make_download_folder(spark, tmp_path, {"notes.txt": [line()]})
        snapshot = file_stamps(tmp_path)
        with pytest.raises(FileExistsError, match="other than a table"):
            ingest.ingest_deaths(folder, str(tmp_path / destination))
        assert file_stamps(tmp_path) == snapshot

    def test_rejected_lines_are_quarantined_unchanged(self, spark, tmp_path):
        lines_df = make_lines_df(spark, {"a.txt": [line(), f"{line(sexe='9')}\t "]})
        table_path = str(tmp_path / "deaths")
        quarantine_path = str(tmp_path / "quarantine")
        ingest.ingest_validated(lines_df, table_path, quarantine_path)
        assert collect_sorted_rows(read_table(spark, table_path)) == [make_death_row()]
        rejected = collect_sorted_rows(
            read_table(spark, quarantine_path), "file_name", "value", "reason"
        )
        assert rejected == [("a.txt", f"{line(sexe='9')}\t ", "bad_sex")]

    def test_files_load_exactly_once_despite_crash_before_commit(
        self, spark, tmp_path, monkeypatch
    ):
        table = ingest.IncrementalDeathsTable(spark, str(tmp_path / "deaths"))
        download_dir = tmp_path / "downloads"
        assert table.load(
            make_download_folder(spark, download_dir, {"a.txt": [line()]})
        ) == ["a.txt"]
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(FileLedger, "commit", stop)
            table.load(make_download_folder(spark, download_dir, {"b.txt": [line()]}))
        assert collect_sorted_rows(table.read(), "file_name") == [("a.txt",)]

        folder = make_download_folder(
            spark, download_dir, {"a.txt": ["changed since"], "c.txt": [line()]}
        )
        assert table.load(folder) == ["b.txt", "c.txt"]
        assert table.load(folder) == []
        loaded = collect_sorted_rows(table.read(), "file_name", "run_no", "sexe")
        assert loaded == [("a.txt", 1, 2), ("b.txt", 2, 2), ("c.txt", 2, 2)]


class TestPopulation:
    @pytest.fixture
    def workbook(self, spark, tmp_path) -> str:
        make_table_df(spark, "population_sheets", SHEET).write.parquet(
            str(tmp_path / "sheets")
        )
        return str(tmp_path / "sheets")

    @pytest.mark.parametrize("existing", ["bands", "bands.json"])
    def test_ingest_refuses_to_overwrite_existing_output(
        self, spark, tmp_path, existing
    ):
        (tmp_path / existing).mkdir()
        sheets_df = make_table_df(spark, "population_sheets", SHEET)
        with pytest.raises(FileExistsError):
            population.ingest_population(sheets_df, str(tmp_path / "bands"), json=True)
        assert file_stamps(tmp_path) == {}

    def test_existing_table_is_reused_without_workbook(self, spark, tmp_path, workbook):
        table_path = tmp_path / "bands"
        assert population.load_population(
            spark, workbook, str(table_path), json=True
        ).built
        assert (tmp_path / "bands.json" / "_SUCCESS").exists()
        snapshot = file_stamps(table_path)
        bands_df, built = population.load_population(
            spark, str(tmp_path / "nowhere"), str(table_path)
        )
        assert (
            not built
            and collect_sorted_rows(bands_df) == SHEET_BANDS
            and file_stamps(table_path) == snapshot
        )

    def test_partially_written_table_is_rebuilt(self, spark, tmp_path, workbook):
        (tmp_path / "bands").mkdir()
        (tmp_path / "bands" / "part-0.parquet").write_text("cut off")
        bands_df, built = population.load_population(
            spark, workbook, str(tmp_path / "bands")
        )
        assert built and collect_sorted_rows(bands_df) == SHEET_BANDS

    def test_refresh_is_idempotent(self, spark, tmp_path):
        target = VersionedTable(spark, str(tmp_path), schemas.POPULATION_BANDS)
        initial_rows = [(1974, "01", 0, 4, 1), (2020, "01", 0, 4, 40)]
        target.write(make_table_df(spark, "population_bands", initial_rows))
        sheets_df = make_table_df(spark, "population_sheets", SHEET)
        for expected_actions in ["inserted", "kept", "updated"], [
            "kept",
            "unchanged",
            "unchanged",
        ]:
            changes_df = population.refresh_population(sheets_df, target)
            assert [
                action for (action,) in collect_sorted_rows(changes_df, "action")
            ] == expected_actions
            assert collect_sorted_rows(target.read()) == [initial_rows[0], *SHEET_BANDS]
        assert collect_sorted_rows(target.read(1)) == initial_rows


class TestMaintenance:
    def test_interrupted_upsert_can_be_rerun(self, spark, tmp_path):
        target = YearPartitionedVersionedTable(spark, str(tmp_path / "deaths"))
        initial_rows = [
            make_death_row("A"),
            make_death_row("A"),
            make_death_row("B", number="0"),
        ]
        target.write(make_table_df(spark, "deaths", initial_rows))
        uncommitted_dir = tmp_path / "deaths" / "version-2" / "annee_deces=2020"
        uncommitted_dir.mkdir(parents=True)
        (uncommitted_dir / "part-0.parquet").write_text("cut off")
        assert collect_sorted_rows(target.read().drop("action")) == initial_rows

        newer_rows = make_line_rows({"a.txt": [line("LATEST")]}, datetime(2024, 1, 1))
        older_rows = make_line_rows(
            {"b.txt": ["", line("OLDER"), line("NEW", number="2")]}
        )[1:]
        invalid_row = (9, "b.txt", datetime(2024, 1, 1), line("C", number="0"))
        lines_df = make_table_df(
            spark, "death_lines", [*newer_rows, *older_rows, invalid_row]
        )
        for _ in range(2):
            merged_df = maintenance.upsert_deaths(
                lines_df, target, str(tmp_path / "quarantine")
            )
            records = collect_sorted_rows(merged_df, *schemas.DEATHS.names)
            assert records == [
                initial_rows[2],
                make_death_row("LATEST"),
                make_death_row("NEW", number="2"),
            ]
        assert collect_sorted_rows(read_table(spark, str(tmp_path / "quarantine"))) == [
            invalid_row
        ]

    def test_upsert_writes_only_changed_year_partitions(self, spark, tmp_path):
        table_path = tmp_path / "deaths"
        quarantine_path = str(tmp_path / "quarantine")
        target = YearPartitionedVersionedTable(spark, str(table_path))
        initial_rows = [
            make_death_row("A", died="2019-04-06"),
            make_death_row("B"),
            make_death_row("C", died=None),
        ]
        target.write(make_table_df(spark, "deaths", initial_rows))
        snapshot = file_stamps(table_path / "version-1")
        for correction in line("B2"), line("D", died="20210406"):
            merged_df = maintenance.upsert_deaths(
                make_lines_df(spark, {"a": [correction]}), target, quarantine_path
            )

        expected_actions = [
            ("A", "kept"),
            ("B2", "kept"),
            ("C", "kept"),
            ("D", "inserted"),
        ]
        assert (
            collect_sorted_rows(merged_df, "nom_prenom", "action") == expected_actions
        )
        written_partitions = sorted(
            str(path.relative_to(table_path))
            for path in table_path.glob("version-[23]/annee*")
        )
        assert written_partitions == [
            "version-2/annee_deces=2020",
            "version-3/annee_deces=2021",
        ]
        assert file_stamps(table_path / "version-1") == snapshot
        assert collect_sorted_rows(target.read(1).drop("action")) == initial_rows

    def test_deduplicated_table_has_only_deaths_columns(self, spark, tmp_path):
        maintenance.store_deduplicated(
            make_table_df(spark, "deaths", [make_death_row()] * 3), str(tmp_path)
        )
        assert collect_sorted_rows(read_table(spark, str(tmp_path))) == [
            make_death_row()
        ]

    def test_rebuild_year_leaves_other_partitions_unchanged(self, spark, tmp_path):
        table = maintenance.YearPartitionedTable(spark, str(tmp_path))
        unaffected_rows = [make_death_row(died="2019-12-31"), make_death_row(died=None)]
        table.write(
            make_table_df(
                spark,
                "deaths",
                [*unaffected_rows, make_death_row(), make_death_row(died="2021-01-01")],
            )
        )
        partition_dirs = [
            tmp_path / f"annee_deces={y}" for y in (2019, "__HIVE_DEFAULT_PARTITION__")
        ]
        snapshots = list(map(file_stamps, partition_dirs))

        new_row = make_death_row("NEW", died="2020-12-31")
        corrected_df = make_table_df(
            spark, "deaths", [new_row, make_death_row(died="2019-01-01")]
        )
        table.rebuild_year(corrected_df, 2020)
        table.rebuild_year(corrected_df, 2021)
        assert all(snapshots) and list(map(file_stamps, partition_dirs)) == snapshots
        assert collect_sorted_rows(table.read(), *schemas.DEATHS.names) == [
            *unaffected_rows,
            new_row,
        ]

    def test_running_counts_merge_each_file_exactly_once(
        self, spark, tmp_path, monkeypatch
    ):
        counts = maintenance.RunningCounts(spark, str(tmp_path))
        counts.start(
            make_table_df(
                spark, "deaths", [make_death_row(), make_death_row(died=None)]
            )
        )
        counts.start(make_table_df(spark, "deaths", []))
        first_batch = {"a.txt": [line(), line(died="")]}
        counts.merge(make_lines_df(spark, first_batch))
        all_lines_df = make_lines_df(spark, first_batch | {"b.txt": [line(), line()]})
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(FileLedger, "commit", stop)
            counts.merge(all_lines_df)
        counts.merge(all_lines_df)
        counts.merge(all_lines_df)
        assert collect_sorted_rows(counts.read()) == [
            ("01", 2020, 80, 4, 3),
            ("01", None, None, 2, 1),
        ]

    def test_restatement_keeps_previous_version_readable(self, spark, tmp_path):
        results_table = VersionedTable(spark, str(tmp_path))
        counts_df = count_deaths(
            make_table_df(spark, "deaths", [make_death_row(born="2019-04-06")])
        )
        lines_df = make_lines_df(spark, {"a.txt": [line(born="20190406")]})
        old_bands_df, new_bands_df = (
            make_table_df(spark, "population_bands", [(2020, "01", 1, 1, n)])
            for n in (4, 16)
        )
        restated_df = maintenance.restate_life_expectancy(
            counts_df, lines_df, old_bands_df, new_bands_df, results_table
        )
        assert collect_sorted_rows(restated_df) == [("01", 2020, 1, 0.75, 0.5, 0.875)]
        assert [
            collect_sorted_rows(results_table.read(n), "esperance") for n in (1, 2)
        ] == [[(0.75,)], [(0.875,)]]


class TestReport:
    def test_single_year_maps_include_each_outline_once(
        self, spark, tmp_path, awkward_register
    ):
        register = Register(spark, str(awkward_register))
        table_paths = map(
            register.path, ["deaths", "population_bands", "departement_outlines"]
        )
        write_report(spark, *table_paths, str(tmp_path), ReportOptions([10], year=2020))
        for metric in "esperance", "age_moyen_deces":
            map_df = read_table(spark, str(tmp_path / f"map_{metric}"))
            assert collect_sorted_rows(
                map_df, "code", "nom", "contour"
            ) == collect_sorted_rows(register.outlines)
            assert map_df.filter(map_df[metric].isNotNull()).count() > 0

    def test_run_resumed_after_crash_at_each_stage_matches_clean_run(
        self, spark, tmp_path, awkward_register, monkeypatch
    ):
        register = Register(spark, str(awkward_register))

        def run_pipeline(name: str) -> list[tuple]:
            folder = DownloadFolder(spark, str(tmp_path / name / "downloads"))
            output_path = str(tmp_path / name)
            options = ReportOptions([1])
            return collect_sorted_rows(
                full_run.run_all(register, folder, output_path, options, register.lines)
            )

        for stage in "ingest_deaths", "load_population", "write_report":
            with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
                patch.setattr(full_run, stage, stop)
                run_pipeline("stopped")
        reused_dirs = [
            tmp_path / "stopped" / name for name in ("downloads", "population_bands")
        ]
        snapshots = list(map(file_stamps, reused_dirs))
        assert run_pipeline("stopped") == run_pipeline("unbroken")
        assert list(map(file_stamps, reused_dirs)) == snapshots


def test_preview_returns_full_rows_and_logs_schema(spark, awkward_register, caplog):
    register = Register(spark, str(awkward_register))
    with caplog.at_level(logging.INFO, "lifeledger"):
        preview_df = preview_table(spark, register.path("deaths"))
    assert preview_df.count() == 10 and preview_df.exceptAll(register.deaths).isEmpty()
    assert "date_deces: date" in caplog.text
    assert preview_table(spark, register.path("landed_files")).count() == 3
