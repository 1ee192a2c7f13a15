"""Builders for small test inputs. All names, lines and pages here are synthetic."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lifeledger import schemas

TABLE_SCHEMAS = {
    "deaths": schemas.DEATHS,
    "death_lines": schemas.DEATH_LINES,
    "catalog_pages": schemas.CATALOG_PAGES,
    "landed_files": schemas.LANDED_FILES,
    "population_sheets": schemas.POPULATION_SHEETS,
    "population_bands": schemas.POPULATION_BANDS,
    "departement_outlines": schemas.DEPARTEMENT_OUTLINES,
}
NOON = datetime(2021, 3, 1, 12)


def make_death_row(
    name="DUVAL*ANNE/",
    born="1940-03-05",
    died="2020-04-06",
    place="01001",
    number="1",
    sexe=2,
    birthplace="02002",
    town="VILLE",
) -> tuple:
    """Build a row of the deaths table. Dates may be ISO strings, date objects or None."""
    birth_date, death_date = (
        date.fromisoformat(str(day)) if day else None for day in (born, died)
    )
    return name, sexe, birth_date, birthplace, town, "", death_date, place, number


def line(
    name="DUVAL*ANNE/",
    born="19400305",
    died="20200406",
    place="01001",
    number="1",
    sexe="2",
    birthplace="02002",
    town="VILLE",
) -> str:
    """Build a fixed-width death record line."""
    return (
        f"{name:80}{sexe:1}{born:8}{birthplace:5}{town:60}{died:8}{place:5}{number:9}"
    )


def format_death_line(record: tuple) -> str:
    """Format a row of the deaths table as a fixed-width line."""
    name, sexe, born, birthplace, town, _, died, place, number = (
        "" if value is None else str(value) for value in record
    )
    born = born.replace("-", "")
    died = died.replace("-", "")
    return line(name, born, died, place, number, sexe, birthplace, town)


def make_line_rows(
    files: dict[str, list[str]], published_at: datetime = NOON
) -> list[tuple]:
    """Build rows of the death_lines table, numbered from 1 in input order."""
    file_lines = [(name, value) for name, values in files.items() for value in values]
    return [
        (i, name, published_at, value)
        for i, (name, value) in enumerate(file_lines, start=1)
    ]


def make_page_body(*titles: str | dict) -> str:
    """Build catalog page JSON. Strings become text file resources; dicts are used as is."""
    resources = [
        (
            {"title": t, "format": "txt", "url": f"https://files.invalid/{t}"}
            if isinstance(t, str)
            else t
        )
        for t in titles
    ]
    return json.dumps({"data": resources, "page_size": 6})


def make_square_outline(code: str, x: int, y: int = 0) -> tuple:
    """Build a row of the outlines table for the unit square at (x, y)."""
    corners = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
    return code, f"Area {code}", [(float(lon), float(lat)) for lon, lat in corners]


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_table_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the named register table."""
    return spark.createDataFrame(
        make_arrow_table(rows, TABLE_SCHEMAS[table_name]), TABLE_SCHEMAS[table_name]
    )


def make_death_counts_df(
    spark: SparkSession, death_counts: dict[tuple, int]
) -> DataFrame:
    """Create a DataFrame from death counts keyed by (département, year, age)."""
    schema = StructType.fromDDL(
        "code_departement string, annee int, age int, nombre_deces long"
    )
    rows = [(*key, count) for key, count in death_counts.items()]
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_register(folder: Path, **tables: list[tuple]) -> Path:
    """Write every register table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return folder


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, selecting only `columns` if given."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def file_stamps(folder: Path) -> dict[Path, int]:
    """Return the modification time of each file under `folder`, in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
