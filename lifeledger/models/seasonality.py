"""Trend and seasonality model of monthly deaths, with excess mortality alerts (Serfling 1963)."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.functions.identity import death_year
from lifeledger.functions.places import departement
from lifeledger.operators.exposure import AREA_YEAR_KEY, filter_metropolitan_bands

# Prevents floating-point noise from triggering alerts on a perfect fit.
ALERT_MARGIN = 1e-6


def count_monthly_deaths(deaths: DataFrame, bands: DataFrame) -> DataFrame:
    """Count deaths for all twelve months of each metropolitan département-year in `bands`."""
    months = (
        filter_metropolitan_bands(bands)
        .select(F.col("departement").alias("code_departement"), "annee")
        .distinct()
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    )
    counts = deaths.groupBy(
        departement().alias("code_departement"),
        death_year().alias("annee"),
        F.month("date_deces").alias("month"),
    ).agg(F.count("*").alias("nombre_deces"))
    return months.join(counts, [*AREA_YEAR_KEY, "month"], "left").fillna(
        {"nombre_deces": 0}
    )


def detect_seasonal_alerts(monthly_counts: DataFrame) -> DataFrame:
    """Add `expected`, `upper_limit` and `alert` columns to the output of `count_monthly_deaths`.

    Each département is fitted by least squares with an intercept, a linear trend and one annual
    harmonic. Because every year has all twelve months, these terms are orthogonal and each
    coefficient is a ratio of two sums.
    """
    area_window = Window.partitionBy("code_departement")
    deaths = F.col("nombre_deces")
    angle = F.col("month") * (2 * math.pi / 12)

    def project_onto(term: Column) -> Column:
        coefficient = F.try_divide(
            F.sum(deaths * term).over(area_window), F.sum(term * term).over(area_window)
        )
        return F.coalesce(coefficient, F.lit(0.0)) * term

    terms = [F.lit(1.0), F.col("trend"), F.cos(angle), F.sin(angle)]
    residual_std = F.sqrt(F.avg((deaths - F.col("expected")) ** 2).over(area_window))
    return (
        monthly_counts.withColumn(
            "trend", F.col("annee") - F.avg("annee").over(area_window)
        )
        .withColumn("expected", sum(map(project_onto, terms)))
        .withColumn("upper_limit", F.col("expected") + 2 * residual_std)
        .withColumn("alert", deaths - F.col("upper_limit") > ALERT_MARGIN)
        .drop("trend")
    )
