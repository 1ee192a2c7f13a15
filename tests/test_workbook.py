"""Tests for parsing workbook files into age bands. Malformed headers and cells are synthetic."""

from pathlib import PurePosixPath

import pandas as pd

from lifeledger.operators import workbook
from lifeledger.sources import spreadsheets
from tests.samples import make_table_df, collect_sorted_rows

SHEET = """Estimates

By age
,,Ensemble,,,Hommes,,,Femmes,,
,,0 à 4 ans,5 ans et plus (p),Total,0 à 4 ans,5 ans et +,Total,0 à 4 ans,5 ans et plus,Total
 01 ,"Ain, l'",10.9,1 234,12,4,1,5,6,..
2A,Corse,7,3,10,3,1,4,4,2,6
France,,17,3,20
"""


def test_parses_sheets_exported_as_csv(spark, tmp_path):
    (tmp_path / "2020.csv").write_text(SHEET, encoding="utf-8-sig")
    (tmp_path / "À savoir.csv").write_text(SHEET)
    sheets_df = spreadsheets.read_sheets(spark, str(tmp_path))
    assert collect_sorted_rows(sheets_df.groupBy("sheet_name").count()) == [
        ("2020", 8),
        ("À savoir", 8),
    ]

    bands_df = workbook.population_bands(sheets_df)
    assert collect_sorted_rows(bands_df) == [
        (2020, "01", 0, 4, 10),
        (2020, "01", 5, None, 0),
    ]
    with_corsica_df = workbook.population_bands(sheets_df, workbook.ALL_CODES_PATTERN)
    assert collect_sorted_rows(
        with_corsica_df.where("departement = '2A'"), "population"
    ) == [(3,), (7,)]
    bands_by_sex = collect_sorted_rows(
        workbook.population_bands_by_sex(sheets_df), "sexe", "age_de", "population"
    )
    assert bands_by_sex == [(1, 0, 4), (2, 0, 6), (2, 5, 0)]
    totals_df = workbook.check_totals(sheets_df)
    checks = collect_sorted_rows(
        totals_df, "code", "loaded", "unreadable_cells", "balanced"
    )
    assert checks == [
        ("01", True, 1, False),
        ("2A", False, 0, True),
        ("France", False, 0, True),
    ]


def test_reads_all_sheets_from_excel_file(monkeypatch):
    sheets = {"2019": pd.DataFrame([["01", ""], ["", "7"]]), "2020": pd.DataFrame()}
    monkeypatch.setattr(pd, "read_excel", lambda *_, **__: sheets)
    assert spreadsheets.open_sheets(PurePosixPath("ages.xls"), b"") == {
        "2019": [["01", ""], ["", "7"]],
        "2020": [],
    }


def test_header_must_match_exactly_one_age_band(spark):
    headers = {
        "2001": "de 0 à 4 ans révolus",
        "2002": "0 à 1 ans, 2 à 4 ans",
        "2003": "0 à 1 ans, 2 à 4 ans, 5 ans et plus",
        "2004": "0 a 4 ans",
    }
    rows = [
        (year, 4, [None, None, header, "9 ans et plus"])
        for year, header in headers.items()
    ]
    rows += [(year, 5, ["01"]) for year in headers]
    bands_df = workbook.population_bands(
        make_table_df(spark, "population_sheets", rows)
    )
    assert collect_sorted_rows(bands_df, "annee", "age_de", "age_jusqua") == [
        (2001, 0, 4),
        (2001, 9, None),
        (2003, 5, None),
        (2003, 9, None),
    ]
