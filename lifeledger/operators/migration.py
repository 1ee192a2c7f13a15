"""Net migration by the residual method: cohort population change not explained by deaths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeledger.functions.ages import has_dates
from lifeledger.functions.identity import death_year
from lifeledger.operators.demography import PER_INHABITANTS


def net_migration(deaths: DataFrame, bands: DataFrame, years: int = 5) -> DataFrame:
    """Estimate net migration over `years` per department for each non-empty, closed age band.

    Populations are as of 1 January. `net_migration` is the cohort's population change plus its
    deaths at places whose code starts with the department code. `yearly_rate` is per 1,000 of the
    mean population. A large residual indicates either migration or an incorrect population figure.
    """
    closed_bands = bands.filter(
        F.col("age_jusqua").isNotNull() & (F.col("population") > 0)
    )
    join_keys = ["departement", "annee", "age_de", "age_jusqua"]
    end_bands = closed_bands.withColumns(
        {name: F.col(name) - years for name in join_keys[1:]}
    )
    cohorts = closed_bands.withColumnRenamed("population", "population_start").join(
        end_bands.withColumnRenamed("population", "population_end"), join_keys
    )
    age_at_start = F.col("annee") - F.col("born") - 1
    in_cohort = (
        (F.col("prefix") == F.col("departement"))
        & (F.col("start") == F.col("annee"))
        & age_at_start.between(F.col("age_de"), F.col("age_jusqua"))
    )
    start_pop, end_pop = (
        F.col(f"population_{suffix}").cast("long") for suffix in ("start", "end")
    )
    residual = end_pop - start_pop + F.col("nombre_deces")
    return (
        cohorts.join(_cohort_deaths(deaths, bands, years), in_cohort, "left")
        .groupBy(
            F.col("departement").alias("code_departement"),
            *("annee", "age_de", "population_start", "population_end"),
        )
        .agg(F.zeroifnull(F.sum("count")).alias("nombre_deces"))
        .withColumn("net_migration", residual)
        .withColumn(
            "yearly_rate",
            PER_INHABITANTS * residual / (years * (start_pop + end_pop) / 2),
        )
    )


def _cohort_deaths(deaths: DataFrame, bands: DataFrame, years: int) -> DataFrame:
    """Count deaths by place `prefix` and birth year within `years` of each `start` year."""
    (code_lengths,) = bands.agg(F.collect_set(F.length("departement"))).first()
    place = F.left("code_lieu_deces", F.lit(max(code_lengths, default=0))).alias(
        "place"
    )
    prefixes = [F.left("place", F.lit(length)) for length in code_lengths]
    return (
        deaths.filter(has_dates() & F.col("code_lieu_deces").isNotNull())
        .groupBy(
            place, F.year("date_naissance").alias("born"), death_year().alias("died")
        )
        .count()
        .withColumn("prefix", F.explode(F.array_distinct(F.array("place", *prefixes))))
        .withColumn("start", F.explode(F.sequence(F.col("died") - (years - 1), "died")))
    )
