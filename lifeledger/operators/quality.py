"""Data quality audits of the register and of the records that jobs exclude."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.functions.ages import has_dates
from lifeledger.functions.fixed_width import DATE_FIELDS, date_status, field_text
from lifeledger.functions.identity import CERTIFICATE_KEY, death_year, has_certificate
from lifeledger.functions.names import full_name
from lifeledger.functions.places import (
    ABROAD_PREFIX,
    UNKNOWN_PLACE_CODE,
    PLACE_CODE_PATTERN,
)
from lifeledger.operators.exposure import (
    AREA_YEAR_KEY,
    CELL_KEY,
    count_key_columns,
    distribute_band_population,
)
from lifeledger.operators.weekly import REGISTER_START_YEAR

LEAP_YEAR_SHARE = 0.25
MEAN_MONTH_LENGTHS = (31, 28 + LEAP_YEAR_SHARE, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)

# Flag days that exceed this multiple of the expected count by this many standard deviations.
HEAP_RATIO, HEAP_DEVIATIONS = 1.25, 4


def missing_dates(deaths: DataFrame) -> DataFrame:
    """Return one row with the `total` record count and the count with `missing_dates`."""
    return deaths.agg(
        F.count("*").alias("total"), F.count_if(~has_dates()).alias("missing_dates")
    )


def audit_dates(lines: DataFrame) -> DataFrame:
    """Count lines per file, date field and `date_status`."""
    # Avoid `unpivot`: Spark's generated code for the date rules fails to compile after it.
    dates = [
        F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in DATE_FIELDS
    ]
    return (
        lines.select(
            "file_name", *(field_text(field).alias(field) for field in DATE_FIELDS)
        )
        .select("file_name", F.inline(F.array(*dates)))
        .groupBy("file_name", "field", date_status(F.col("text")).alias("status"))
        .agg(F.count("*").alias("line_count"))
    )


def audit_date_heaping(deaths: DataFrame) -> DataFrame:
    """Count `records` per observed calendar day, date `field` and `born_abroad`.

    Clerks enter placeholders such as 31 December for unknown days. These parse but bias ages. A day
    is flagged `heaped` if it significantly exceeds the count `expected` from the rest of its month.
    """
    born_abroad = (
        F.col("code_lieu_naissance").startswith(ABROAD_PREFIX).eqNullSafe(True)
    )
    daily_counts = (
        deaths.unpivot(
            [born_abroad.alias("born_abroad")], list(DATE_FIELDS), "field", "date"
        )
        .filter(F.col("date").isNotNull())
        .groupBy(
            "field",
            "born_abroad",
            F.month("date").alias("month"),
            F.day("date").alias("day"),
        )
        .agg(F.count("*").alias("records"))
    )
    observed = F.col("records")
    expected = F.col("expected")
    is_february = F.col("month") == 2
    weight = F.when(is_february & (F.col("day") == 29), LEAP_YEAR_SHARE).otherwise(1.0)
    month_length = F.element_at(F.lit(list(MEAN_MONTH_LENGTHS)), F.col("month"))
    rest_of_month = (
        F.sum(observed).over(Window.partitionBy("field", "born_abroad", "month"))
        - observed
    )
    threshold = HEAP_RATIO * expected + HEAP_DEVIATIONS * F.sqrt(expected + 1)
    with_expected = daily_counts.withColumn(
        "expected", rest_of_month * weight / (month_length - weight)
    )
    return with_expected.withColumn("heaped", observed > threshold)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column as a string: null, empty and distinct counts, min, max and mode.

    All statistics are exact and derived from value counts computed in a single scan.
    """
    text, count = F.col("text"), F.col("count")
    value = F.when(text != "", text)
    most_frequent = F.min(F.when(text != "", F.struct(-count, text, count)))
    stats = (
        _value_counts(df)
        .groupBy("column_no")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(text.isNull(), count)).alias("null_count"),
            F.sum(F.when(text == "", count)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            most_frequent["text"].alias("top_value"),
            most_frequent["count"].alias("top_count"),
        )
    )
    columns = df.sparkSession.tvf.posexplode(F.lit(df.columns))
    profile = columns.toDF("column_no", "column_name").join(stats, "column_no", "left")
    return profile.drop("column_no").fillna(0)


def _value_counts(df: DataFrame) -> DataFrame:
    """Count each `text` value per `column_no`. Dates are cast to strings only after aggregation."""
    cells = [
        F.struct(
            F.lit(column_no).alias("column_no"),
            (F.lit(None) if dtype == "date" else df[name]).cast("string").alias("text"),
            (df[name] if dtype == "date" else F.lit(None)).cast("date").alias("day"),
        )
        for column_no, (name, dtype) in enumerate(df.dtypes)
    ]
    counts = (
        df.select(F.inline(F.array(*cells))).groupBy("column_no", "text", "day").count()
    )
    return counts.withColumn(
        "text", F.coalesce("text", F.col("day").cast("string"))
    ).drop("day")


def audit_certificate_numbering(deaths: DataFrame) -> DataFrame:
    """Check the completeness of certificate number sequences per place and year.

    Town halls number from 1, so a gap indicates a death missing from the register. A sequence ends
    at `highest_number`, the last point up to which most numbers are present, and `missing_numbers`
    counts its gaps. Outliers beyond it are counted in `stray_numbers` and don't imply data loss.
    Gaps are ignored for groups that aren't `checkable`: malformed, unknown or foreign places, and
    years before the register began. `contested_numbers` counts numbers shared by different people.
    Only all-digit numbers are included, and leading zeros are ignored.
    """
    number_column = F.col("num_acte_deces")
    number = F.when(number_column.rlike(r"^[0-9]+\z"), number_column.try_cast("long"))
    person_hash = F.xxhash64(full_name(), "date_naissance", "date_deces")
    certificates = (
        deaths.filter(has_certificate() & (number > 0))
        .withColumns(
            {
                "annee_deces": death_year(),
                "num_acte_deces": number,
                "person": person_hash,
            }
        )
        .groupBy(*CERTIFICATE_KEY)
        .agg(
            F.count("*").alias("records"),
            (F.min("person") < F.max("person")).alias("contested"),
        )
    )
    # Bucket numbers by length and first two digits to keep window partitions small.
    group_keys = ("code_lieu_deces", "annee_deces")
    digits = number_column.cast("string")
    buckets = certificates.groupBy(
        *group_keys, F.length(digits), F.left(digits, F.lit(2))
    ).agg(
        F.sum("records").alias("records"),
        F.count("*").alias("numbers"),
        F.max("num_acte_deces").alias("last"),
        F.count_if("contested").alias("contested"),
    )
    running_total = F.sum("numbers").over(
        Window.partitionBy(*group_keys).orderBy("last")
    )
    is_dense = 2 * F.col("so_far") > F.col("last")
    max_number, num_present = (
        F.max(F.when(is_dense, F.col(n)).otherwise(0)) for n in ("last", "so_far")
    )
    place = F.col("code_lieu_deces")
    is_domestic = place.rlike(PLACE_CODE_PATTERN) & ~place.startswith(ABROAD_PREFIX)
    is_checkable = (
        is_domestic
        & (place != UNKNOWN_PLACE_CODE)
        & (F.col("annee_deces") >= REGISTER_START_YEAR)
    )
    return (
        buckets.withColumn("so_far", running_total)
        .groupBy(*group_keys)
        .agg(
            is_checkable.alias("checkable"),
            F.sum("records").alias("records"),
            max_number.alias("highest_number"),
            F.when(is_checkable, max_number - num_present)
            .otherwise(0)
            .alias("missing_numbers"),
            (F.sum("numbers") - num_present).alias("stray_numbers"),
            F.sum("contested").alias("contested_numbers"),
        )
    )


def life_table_coverage(deaths: DataFrame, bands: DataFrame) -> DataFrame:
    """Count records by department, year and life table `outcome` (used, or why excluded)."""
    cells = (
        deaths.select(*count_key_columns())
        .replace("", None, "code_departement")
        .groupBy(*CELL_KEY)
    )
    age_coverage = (
        distribute_band_population(bands)
        .groupBy(*AREA_YEAR_KEY)
        .agg(
            F.flatten(F.collect_set(F.sequence("first_age", "last_age"))).alias(
                "covered_ages"
            )
        )
    )
    known_areas = bands.select(
        F.col("departement").alias("code_departement"), F.lit(True).alias("known")
    )
    age = F.col("age")
    outcome = (
        F.when(F.col("code_departement").isNull(), "no_place")
        .when(age.isNull(), "no_date")
        .when(age < 0, "negative_age")
        .when(F.col("known").isNull(), "unknown_departement")
        .when(F.col("covered_ages").isNull(), "unknown_year")
        .when(~F.array_contains("covered_ages", age), "age_not_covered")
        .when(age == 0, "age_zero")
        .otherwise("used")
    )
    return (
        cells.count()
        .join(known_areas.distinct(), "code_departement", "left")
        .join(age_coverage, list(AREA_YEAR_KEY), "left")
        .groupBy(
            "code_departement",
            F.col("annee").alias("annee_deces"),
            outcome.alias("outcome"),
        )
        .agg(F.sum("count").alias("records"))
    )
