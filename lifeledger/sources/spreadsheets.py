"""Read the population workbook into `population_sheets`, with one row per worksheet row."""

import csv
import io
from collections.abc import Iterable, Iterator
from pathlib import PurePosixPath

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lifeledger import schemas
from lifeledger.sources.web import read_documents


def read_sheets(spark: SparkSession, source: str) -> DataFrame:
    """Read workbook rows from `source`, which may be a URL, file, directory or glob pattern.

    A `.csv` file is treated as a single sheet named after the file. Any other file is opened as an
    Excel workbook, which requires `xlrd` (.xls) or `openpyxl` (.xlsx) on the executors.
    """
    return read_documents(spark, source).mapInPandas(
        _parse_sheet_rows, schemas.POPULATION_SHEETS
    )


def _parse_sheet_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in batch.itertuples(index=False):
            rows = [
                (sheet_name, row_no, [cell or None for cell in cells])
                for sheet_name, sheet in open_sheets(
                    PurePosixPath(path), content
                ).items()
                for row_no, cells in enumerate(sheet)
            ]
            yield pd.DataFrame(rows, columns=schemas.POPULATION_SHEETS.names)


def open_sheets(path: PurePosixPath, content: bytes) -> dict[str, Iterable[list[str]]]:
    """Parse a file into rows of strings, keyed by sheet name. Blank cells become empty strings."""
    if path.suffix.lower() == ".csv":
        return {
            path.stem: csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        }
    sheets = pd.read_excel(
        io.BytesIO(content), None, header=None, dtype=str, na_filter=False
    )
    return {
        sheet_name: sheet.to_numpy().tolist() for sheet_name, sheet in sheets.items()
    }
