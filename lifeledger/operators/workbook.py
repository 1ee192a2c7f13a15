"""Unpivot the population workbook's wide yearly sheets into one row per age band.

Columns vary between sheets, so the layout is inferred from the data: each sheet's header rows are
parsed into an array of band columns, which is then joined to that sheet's data rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeledger import schemas
from lifeledger.functions.cells import parse_age_band, strip, parse_integer

# Workbook layout. Row and column indexes are zero-based.
YEAR_SHEET_PATTERN = r"^[0-9]{4}\z"
LABEL_ROW = 3
HEADER_ROW = 4
FIRST_BAND_COLUMN = 2
SEX_LABELS = {1: "Hommes", 2: "Femmes"}
TOTAL_HEADER = "Total"

# Patterns for the codes to load. The published numeric-only rule excludes Corsica (2A and 2B).
NUMERIC_CODES_PATTERN = r"^[0-9]+\z"
ALL_CODES_PATTERN = r"^(?:[0-9]+|2[AB])\z"


def extract_band_cells(
    sheets: DataFrame, codes: str = NUMERIC_CODES_PATTERN
) -> DataFrame:
    """Return the `population_bands` rows with their source `row_no` and `column_no`."""
    bands = _band_columns(F.lit(FIRST_BAND_COLUMN))
    return _unpivot(
        sheets, _extract_headers(sheets).select("annee", bands.alias("bands")), codes
    )


def population_bands(
    sheets: DataFrame, codes: str = NUMERIC_CODES_PATTERN
) -> DataFrame:
    """Return one row per département and age band from the first block (both sexes).

    The block ends before the first header that is not an age band. Unparseable cells default to 0.
    """
    return extract_band_cells(sheets, codes).select(*schemas.POPULATION_BANDS.names)


def population_bands_by_sex(
    sheets: DataFrame, codes: str = NUMERIC_CODES_PATTERN
) -> DataFrame:
    """Return age-band rows from the male (`sexe` 1) and female (2) blocks, located by label."""
    blocks = [
        F.struct(
            F.lit(sex).alias("sexe"), _find_column_index("labels", label).alias("start")
        )
        for sex, label in SEX_LABELS.items()
    ]
    layouts = (
        _extract_headers(sheets)
        .select("annee", "headers", F.inline(F.array(*blocks)))
        .filter(F.col("start").isNotNull())
        .select("annee", "sexe", _band_columns(F.col("start")).alias("bands"))
    )
    return _unpivot(sheets, layouts, codes).select(
        "annee", "departement", "sexe", "age_de", "age_jusqua", "population"
    )


def check_totals(sheets: DataFrame) -> DataFrame:
    """Reconcile the sum of the band cells with the stated total for each row that has a code."""
    layouts = _extract_headers(sheets).select(
        "annee",
        _band_columns(F.lit(FIRST_BAND_COLUMN))["column_no"].alias("columns"),
        _find_column_index("headers", TOTAL_HEADER).alias("total_column"),
    )
    band_values = F.transform(
        "columns", lambda index: parse_integer(F.get("cells", index))
    )
    rows = _data_rows(sheets).filter(F.col("code") != "").join(layouts, "annee", "left")
    parsed_rows = rows.withColumns(
        {
            "band_columns": F.coalesce(F.array_size("columns"), F.lit(0)),
            "readable": F.coalesce(F.array_compact(band_values), F.array()),
            "stated_total": parse_integer(F.get("cells", "total_column")).cast("long"),
        }
    )
    return parsed_rows.select(
        "annee",
        "row_no",
        "code",
        F.col("code").rlike(NUMERIC_CODES_PATTERN).alias("loaded"),
        "band_columns",
        (F.col("band_columns") - F.array_size("readable")).alias("unreadable_cells"),
        F.aggregate("readable", F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "band_sum"
        ),
        "stated_total",
    ).withColumn("balanced", F.col("band_sum") == F.col("stated_total"))


def _filter_year_sheets(sheets: DataFrame) -> DataFrame:
    name = F.col("sheet_name")
    return sheets.filter(name.rlike(YEAR_SHEET_PATTERN)).withColumn(
        "annee", name.try_cast("int")
    )


def _data_rows(sheets: DataFrame) -> DataFrame:
    rows = _filter_year_sheets(sheets).filter(F.col("row_no") > HEADER_ROW)
    return rows.withColumn("code", strip(F.get("cells", 0)))


def _extract_headers(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet with its trimmed block `labels` and column `headers`."""

    def get_row_cells(row_no: int) -> Column:
        return F.max(F.when(F.col("row_no") == row_no, F.transform("cells", strip)))

    return (
        _filter_year_sheets(sheets)
        .filter(F.col("row_no").isin(LABEL_ROW, HEADER_ROW))
        .groupBy("annee")
        .agg(
            get_row_cells(LABEL_ROW).alias("labels"),
            get_row_cells(HEADER_ROW).alias("headers"),
        )
    )


def _find_column_index(array_column: str, text: str) -> Column:
    return (F.nullif(F.array_position(array_column, text), F.lit(0)) - 1).cast("int")


def _band_columns(start: Column) -> Column:
    """Return the contiguous band `headers` from index `start` as (`column_no`, `band`) structs."""
    columns = F.transform(
        F.slice("headers", start + 1, F.array_size("headers")),
        lambda header, i: F.struct(
            (start + i).alias("column_no"), parse_age_band(header).alias("band")
        ),
    )
    end_flags = F.array_append(
        F.transform(columns, lambda column: column["band"].isNull()), True
    )
    return F.slice(columns, 1, (F.array_position(end_flags, True) - 1).cast("int"))


def _unpivot(sheets: DataFrame, layouts: DataFrame, codes: str) -> DataFrame:
    return (
        _data_rows(sheets)
        .filter(F.col("code").rlike(codes))
        .join(layouts, "annee")
        .select("*", F.inline("bands"))
        .select(
            *layouts.drop("bands").columns,
            F.col("code").alias("departement"),
            "band.*",
            F.coalesce(parse_integer(F.get("cells", "column_no")), F.lit(0)).alias(
                "population"
            ),
            "row_no",
            "column_no",
        )
    )
