"""Schemas of the stored tables, applied on read to avoid schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DEATHS = _build_schema(
    nom_prenom=StringType(),
    sexe=IntegerType(),
    date_naissance=DateType(),
    code_lieu_naissance=StringType(),
    commune_naissance=StringType(),
    pays_ou_lieu_naissance=StringType(),
    date_deces=DateType(),
    code_lieu_deces=StringType(),
    num_acte_deces=StringType(),
)

DEATHS_WITH_FILE = StructType([StructField("file_name", StringType()), *DEATHS.fields])

LOADED_DEATHS = StructType(
    [*DEATHS_WITH_FILE.fields, StructField("run_no", IntegerType())]
)

MERGED_DEATHS = StructType([*DEATHS.fields, StructField("action", StringType())])

DEATHS_BY_YEAR = StructType([*DEATHS.fields, StructField("annee_deces", IntegerType())])

DEATH_LINES = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    published_at=TimestampNTZType(),
    value=StringType(),
)

CATALOG_PAGES = _build_schema(
    crawl_id=LongType(),
    page=IntegerType(),
    fetched_at=TimestampNTZType(),
    body=StringType(),
)

_FILE_METADATA_FIELDS = {
    "line_count": LongType(),
    "size_bytes": LongType(),
    "sha256": StringType(),
    "published_at": TimestampNTZType(),
}

DOWNLOADS = _build_schema(
    title=StringType(),
    url=StringType(),
    status=StringType(),
    **_FILE_METADATA_FIELDS,
    cause=StringType()
)

MANIFEST = _build_schema(
    file_name=StringType(), landed_at=TimestampNTZType(), **_FILE_METADATA_FIELDS
)

LEDGER = _build_schema(file_name=StringType(), run_no=IntegerType())

LANDED_FILES = _build_schema(file_name=StringType(), landed_at=TimestampNTZType())

RUNNING_COUNTS = _build_schema(
    code_departement=StringType(),
    annee=IntegerType(),
    age=IntegerType(),
    nombre_deces=LongType(),
    added=LongType(),
)

POPULATION_SHEETS = _build_schema(
    sheet_name=StringType(),
    row_no=IntegerType(),
    cells=ArrayType(StringType()),
)

POPULATION_BANDS = _build_schema(
    annee=IntegerType(),
    departement=StringType(),
    age_de=IntegerType(),
    age_jusqua=IntegerType(),
    population=IntegerType(),
)

_CONTOUR = ArrayType(_build_schema(lon=DoubleType(), lat=DoubleType()))
_RINGS = ArrayType(
    _build_schema(part_no=IntegerType(), ring_no=IntegerType(), contour=_CONTOUR)
)

DEPARTEMENT_OUTLINES = _build_schema(
    code=StringType(), nom=StringType(), contour=_CONTOUR
)

OUTLINES_WITH_RINGS = StructType(
    [*DEPARTEMENT_OUTLINES.fields, StructField("rings", _RINGS)]
)
