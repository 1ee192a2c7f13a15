"""Column expressions for extracting metadata from published file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_SUFFIX = ".txt"
YEARLY_FILE_PATTERN = r"^deces-([0-9]{4})\.txt\z"
_PERIOD_PATTERN = r"deces-([0-9]{4})(?:-t([1-4])|-m(0[1-9]|1[0-2]))?\."


def is_record_file() -> Column:
    """Return whether `file_name` has the suffix required for ingestion (case-sensitive)."""
    return F.col("file_name").endswith(RECORD_SUFFIX)


def file_year() -> Column:
    """The year of a yearly file such as `deces-2019.txt`; null for any other `file_name`."""
    return F.regexp_extract("file_name", YEARLY_FILE_PATTERN, 1).try_cast("int")


def period_end() -> Column:
    """Return the exclusive end date of the year, quarter or month in `file_name`, or null."""
    file_name = F.lower("file_name")
    year, quarter, month = (
        F.regexp_extract(file_name, _PERIOD_PATTERN, n).try_cast("int")
        for n in (1, 2, 3)
    )
    months = F.coalesce(3 * quarter, month, F.lit(12))
    return F.add_months(F.make_date(year, F.lit(1), F.lit(1)), months)
