"""End-to-end CLI tests using synthetic source files."""

import json

import pytest

from lifeledger import cli
from lifeledger.sources.tables import read_table
from tests.samples import (
    make_death_row,
    file_stamps,
    make_table_df,
    line,
    make_line_rows,
    make_page_body,
    collect_sorted_rows,
    make_square_outline,
    write_register,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_source_files_to_maps(spark, tmp_path, run):
    data_dir = tmp_path / "data"
    download_dir = tmp_path / "downloads"
    output_dir = tmp_path / "output"
    (tmp_path / "1.json").write_text(make_page_body("deces-2020.txt"))
    (tmp_path / "2.json").write_text(make_page_body())
    (tmp_path / "2020.csv").write_text("\n\n\n\n,,80 à 84 ans\n01,Ain,50\n")
    geometry = {"type": "Polygon", "coordinates": [make_square_outline("01", 0)[2]]}
    feature = {"properties": {"code": "01", "nom": "Ain"}, "geometry": geometry}
    (tmp_path / "map.geojson").write_text(json.dumps({"features": [feature]}))
    archive_df = make_table_df(
        spark,
        "death_lines",
        make_line_rows({"deces-2020.txt": [line(), line(born="")]}),
    )
    archive_df.write.parquet(str(data_dir / "death_lines.parquet"))

    run("crawl", data_dir, f"{tmp_path.as_uri()}/{{page}}.json")
    run("workbook", data_dir, tmp_path / "2020.csv")
    run("outlines", data_dir, tmp_path / "map.geojson")
    assert "deces-2020.txt" in run("download", data_dir, download_dir, "--offline")
    run("ingest", data_dir, download_dir, "--json")
    run("population", data_dir)
    assert "DUVAL*ANNE/" in run("preview", data_dir)
    stdout = run("report", data_dir, output_dir, "--thresholds", 1, "--pictures")

    assert "commune_highest" in stdout and "01001" in stdout
    assert (
        "01 Ain: 79.9"
        in (output_dir / "map_esperance/_pictures/esperance-2020.svg").read_text()
    )
    assert (
        run("run", data_dir, download_dir, tmp_path / "again", "--thresholds", 1)
        == stdout
    )
    run("query", data_dir, "missing_dates_report", "--output", tmp_path / "counts")
    assert collect_sorted_rows(read_table(spark, str(tmp_path / "counts"))) == [(2, 1)]


def test_maintenance_commands_on_shared_download_dir(spark, tmp_path, run):
    data_dir = write_register(tmp_path / "data", deaths=[make_death_row("OLD")] * 2)
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    (download_dir / "deces-2020.txt").write_text(
        f"{line('FIRST')}\n{line('LAST')}\njunk\n"
    )

    def read_names(table: str) -> list[str]:
        return [
            name
            for (name,) in collect_sorted_rows(
                read_table(spark, str(tmp_path / table)), "nom_prenom"
            )
        ]

    run("archive", data_dir, download_dir)
    for command in "load", "watch", "validate":
        run(command, data_dir, download_dir, tmp_path / command)
    for command in "upsert", "dedup":
        run(command, data_dir, tmp_path / command)
    assert (
        read_names("load/records")
        == read_names("watch/table")
        == ["FIRST", "LAST", "junk"]
    )
    assert read_names("validate/deaths") == ["FIRST", "LAST"]
    assert read_names("upsert/deaths/version-2") == ["LAST"]
    assert read_names("dedup") == ["OLD"]


def test_source_failure_leaves_existing_table_unchanged(spark, tmp_path, run):
    data_dir = write_register(
        tmp_path,
        deaths=[make_death_row()],
        departement_outlines=[make_square_outline("01", 0)],
    )
    (tmp_path / "map.geojson").write_text("<html>moved</html>")
    original_mtimes = file_stamps(tmp_path)
    with pytest.raises(FileNotFoundError, match="no download folder"):
        run("ingest", data_dir, tmp_path / "mistyped")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        run("outlines", data_dir, tmp_path / "map.geojson")
    assert file_stamps(tmp_path) == original_mtimes


def test_draw_renders_any_stored_metric(spark, tmp_path, run):
    records = [
        make_death_row(),
        make_death_row(),
        make_death_row(died="2019-04-06"),
        make_death_row(place="02001"),
    ]
    outlines = [make_square_outline("01", 0), make_square_outline("02", 1)]
    data_dir = write_register(
        tmp_path / "data", deaths=records, departement_outlines=outlines
    )
    counts_dir = tmp_path / "counts"
    image_dir = tmp_path / "map_nombre_deces" / "_pictures"
    run("query", data_dir, "death_counts", "--output", counts_dir)

    with pytest.raises(ValueError, match="several rows"):
        run("draw", data_dir, counts_dir, "nombre_deces", tmp_path)
    run(
        "draw", data_dir, counts_dir, "nombre_deces", tmp_path, "--layer", "annee_deces"
    )
    assert "02 Area 02: no value" in (image_dir / "nombre_deces-2019.svg").read_text()

    read_table(spark, str(counts_dir)).filter("annee_deces = 2020").write.parquet(
        f"{counts_dir}-2020"
    )
    run("draw", data_dir, f"{counts_dir}-2020", "nombre_deces", tmp_path)
    assert "01 Area 01: 2.000" in (image_dir / "nombre_deces-all.svg").read_text()


def test_queries_are_listed_with_descriptions(run):
    assert "Life expectancy per département and year." in run("queries")
