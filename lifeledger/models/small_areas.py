"""Small-area estimates for every commune, using shrinkage toward the department mean."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.functions.ages import DAYS_PER_YEAR, days_lived, has_dates, rounded_age
from lifeledger.functions.places import departement, has_place
from lifeledger.models.credibility import (
    estimate_variances,
    group_moments,
    with_parent_mean,
)
from lifeledger.operators.exposure import count_deaths, exposure_by_age
from lifeledger.workspace import materialize

Z_SCORE_95 = 1.96

_PARENT_KEY = ["code_departement"]


def compute_shrunk_mean_ages(deaths: DataFrame) -> DataFrame:
    """Compute mean age at death per commune, shrinking small samples toward the department mean."""
    moments = (
        deaths.filter(has_place() & has_dates())
        .groupBy("code_lieu_deces")
        .agg(*group_moments(days_lived()))
        .withColumn("code_departement", departement())
    )
    communes = with_parent_mean(materialize(moments, "commune-moments"), _PARENT_KEY)
    weight = estimate_variances(communes, _PARENT_KEY).weight()
    raw_mean = F.col("mean") / DAYS_PER_YEAR
    parent_mean = F.col("parent_mean") / DAYS_PER_YEAR
    return communes.select(
        "code_lieu_deces",
        F.col("n").alias("dated_records"),
        raw_mean.alias("age_moyen_deces"),
        weight.alias("weight"),
        (parent_mean + weight * (raw_mean - parent_mean)).alias("shrunk_age"),
    )


def estimate_commune_life_expectancy(deaths: DataFrame, bands: DataFrame) -> DataFrame:
    """Estimate life expectancy per commune over all years, with a 95% interval.

    Assumes proportional hazards, so no commune-level census is needed: a commune's death rates
    are its department's multiplied by `relative_mortality`. That factor is estimated from the mean
    department cumulative hazard at the commune's ages at death, which halves when mortality
    doubles. This mean is shrunk toward the department mean.

    Every commune with a dated death gets a row. Estimates are null if population data is missing.
    """
    hazards = materialize(
        _compute_cumulative_hazards(count_deaths(deaths), bands), "hazards"
    )
    moments = materialize(_compute_hazard_moments(deaths, hazards), "commune-hazards")
    communes = with_parent_mean(moments, _PARENT_KEY).withColumns(
        {
            "mean": F.try_divide("mean", "parent_mean"),
            "scatter": F.try_divide("scatter", F.col("parent_mean") ** 2),
            "parent_mean": F.lit(1.0),
        }
    )
    variances = estimate_variances(
        communes.filter(F.col("mean").isNotNull()), _PARENT_KEY
    )
    weight = F.when(F.col("mean").isNotNull(), variances.weight())
    shrunk_mean = 1 + weight * (F.col("mean") - 1)
    relative_error = F.try_divide(F.sqrt((1 - weight) * variances.between), shrunk_mean)
    estimates = communes.withColumns(
        {
            "weight": weight,
            "relative_mortality": F.try_divide(F.lit(1.0), shrunk_mean),
            "margin": F.exp(Z_SCORE_95 * relative_error),
        }
    )
    hazard_ratio = F.col("relative_mortality")
    margin = F.col("margin")
    baselines = hazards.withColumn("esperance_departement", _years_lived(F.lit(1.0)))
    return estimates.join(baselines, _PARENT_KEY, "left").select(
        "code_lieu_deces",
        "code_departement",
        F.col("n").alias("nombre_deces"),
        "weight",
        hazard_ratio,
        _years_lived(hazard_ratio).alias("esperance"),
        _years_lived(hazard_ratio * margin).alias("low"),
        _years_lived(hazard_ratio / margin).alias("high"),
        "esperance_departement",
    )


def _compute_cumulative_hazards(counts: DataFrame, bands: DataFrame) -> DataFrame:
    """Build each department's `hazard` array of cumulative death rates, starting at age 1."""
    exposure = exposure_by_age(counts, bands, _PARENT_KEY).filter(
        "age > 0 AND population > 0"
    )
    by_age = Window.partitionBy(*_PARENT_KEY).orderBy("age")
    hazard = F.sum(F.col("nombre_deces") / F.col("population")).over(by_age)
    age_gap = F.coalesce(F.lead("age").over(by_age) - F.col("age"), F.lit(1))
    steps = F.sort_array(F.collect_list(F.struct("age", "step")))["step"]
    zero_padding = F.array_repeat(F.lit(0.0), F.min("age") - 1)
    return (
        exposure.withColumn("step", F.array_repeat(hazard, age_gap))
        .groupBy(*_PARENT_KEY)
        .agg(F.concat(zero_padding, F.flatten(steps)).alias("hazard"))
    )


def _compute_hazard_moments(deaths: DataFrame, hazards: DataFrame) -> DataFrame:
    """Compute the moments of the cumulative hazard at death for each commune."""
    age_counts = (
        deaths.filter(has_place() & (days_lived() >= 0))
        .groupBy("code_lieu_deces", rounded_age().alias("age"))
        .count()
        .withColumn("code_departement", departement())
    )
    capped_age = F.least("age", F.array_size("hazard"))
    hazard_at_death = F.coalesce(F.get("hazard", capped_age - 1), F.lit(0.0))
    hazard = F.when(F.col("hazard").isNotNull(), hazard_at_death)
    n = F.sum("count")
    total = F.sum(F.col("count") * hazard)
    scatter = F.greatest(F.sum(F.col("count") * hazard**2) - total**2 / n, F.lit(0.0))
    return (
        age_counts.join(hazards, _PARENT_KEY, "left")
        .groupBy("code_lieu_deces")
        .agg(n.alias("n"), total.alias("total"), scatter.alias("scatter"))
        .withColumn("code_departement", departement())
    )


def _years_lived(hazard_ratio: Column) -> Column:
    return F.aggregate(
        "hazard", F.lit(0.0), lambda acc, x: acc + F.exp(-hazard_ratio * x)
    )
