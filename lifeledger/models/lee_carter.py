"""Forecasts of national death rates by age (Lee and Carter 1992)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.functions.survival import clamp, expected_years
from lifeledger.workspace import materialize

# The open-ended band starts here in older editions, so higher ages aren't comparable across years.
AGE_LIMIT = 90


def forecast_mortality(national: DataFrame, horizon: int = 10) -> DataFrame:
    """Forecast `death_rate` by age and `esperance_to_90` for `horizon` years after `national` ends.

    Log rates are fitted as a(age) + b(age) k(year), and k is extrapolated with its mean yearly
    drift. Only ages with a positive population in every year are included. At least two years of
    data are required.
    """
    table = materialize(national, "national-table")
    num_years = table.agg(F.count_distinct("annee")).scalar()
    log_rate = F.log((F.col("nombre_deces") + 0.5) / F.col("population")).alias(
        "log_rate"
    )
    series = (
        table.where((F.col("age") < AGE_LIMIT) & (F.col("population") > 0))
        .groupBy("age")
        .agg(F.sort_array(F.collect_list(F.struct("annee", log_rate))).alias("series"))
        .where((F.array_size("series") == num_years) & (F.array_size("series") >= 2))
        .select("age", "series.annee", "series.log_rate")
    )
    # A single group is safe: the SVD input has one row per age, regardless of register size.
    trends = series.groupBy().applyInPandas(
        _fit, "age int, last int, level double, drift double"
    )

    years_ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    rates = trends.select("*", years_ahead).select(
        (F.col("last") + F.col("ahead")).alias("annee"),
        "age",
        F.exp(F.col("level") + F.col("ahead") * F.col("drift")).alias("death_rate"),
    )
    year_window = (
        Window.partitionBy("annee")
        .orderBy("age")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    survival_probs = F.collect_list(clamp(1 - F.col("death_rate"))).over(year_window)
    return rates.withColumn("esperance_to_90", expected_years(survival_probs))


def _fit(series: pd.DataFrame) -> pd.DataFrame:
    """Return each age's fitted log rate in the last year and its yearly drift."""
    years = series["annee"].iloc[0]
    log_rates = np.stack(series["log_rate"])
    mean = log_rates.mean(axis=1)
    age_factors, singular_values, year_factors = np.linalg.svd(
        log_rates - mean[:, None], full_matrices=False
    )
    fitted = singular_values[0] * np.outer(age_factors[:, 0], year_factors[0])
    drift = (fitted[:, -1] - fitted[:, 0]) / (years[-1] - years[0])
    return series[["age"]].assign(
        last=years[-1], level=mean + fitted[:, -1], drift=drift
    )
