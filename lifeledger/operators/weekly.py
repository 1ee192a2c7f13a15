"""Weekly excess deaths relative to the same week in previous years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.functions.places import departement, has_place

REGISTER_START_YEAR = 1970
BASELINE_YEARS = 5
LAST_REGULAR_WEEK = 52


def departement_week_columns() -> list[Column]:
    """Return the `code_departement` and `week_start` (Monday of the week of death) columns."""
    week_start = F.trunc("date_deces", "week")
    return [departement().alias("code_departement"), week_start.alias("week_start")]


def weekly_excess(
    deaths: DataFrame,
    baseline_years: int = BASELINE_YEARS,
    register_start: int = REGISTER_START_YEAR,
) -> DataFrame:
    """Compute excess deaths per département and ISO week.

    The baseline is the mean for the same week over the previous `baseline_years` years. Week 53 is
    compared with week 52. The baseline is null if its window starts before `register_start`.
    """
    weekly_counts = (
        deaths.filter(has_place() & F.col("date_deces").isNotNull())
        .groupBy(*departement_week_columns())
        .agg(F.count("*").alias("nombre_deces"))
        .select(
            "code_departement",
            "week_start",
            F.extract(F.lit("YEAROFWEEK"), "week_start").alias("iso_year"),
            F.weekofyear("week_start").alias("iso_week"),
            "nombre_deces",
        )
    )
    baseline_window = (
        Window.partitionBy(
            "code_departement", F.least("iso_week", F.lit(LAST_REGULAR_WEEK))
        )
        .orderBy("iso_year")
        .rangeBetween(-baseline_years, -1)
    )
    regular_week_deaths = F.when(
        F.col("iso_week") <= LAST_REGULAR_WEEK, F.col("nombre_deces")
    )
    mean = (
        F.coalesce(F.sum(regular_week_deaths).over(baseline_window), F.lit(0))
        / baseline_years
    )
    baseline = F.when(F.col("iso_year") - baseline_years >= register_start, mean)
    excess = F.col("nombre_deces") - F.col("baseline")
    return weekly_counts.withColumn("baseline", baseline).withColumn("excess", excess)
