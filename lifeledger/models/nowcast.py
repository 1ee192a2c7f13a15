"""Chain-ladder estimates of final death counts for recent years, based on registration delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeledger.operators.publications import registration_delays, filter_yearly_lines
from lifeledger.workspace import materialize


def nowcast(lines: DataFrame) -> DataFrame:
    """Return the `reported` and `expected_final` death counts per département and year.

    A year's `completion` factor is the growth seen in earlier years' counts beyond the delay it
    has reached. Only years within the range of the yearly files are estimated.
    """
    files = filter_yearly_lines(lines.select("file_name").distinct())
    first_year, last_year = map(
        F.lit, files.agg(F.min("file_year"), F.max("file_year")).first()
    )
    delays = materialize(
        registration_delays(lines)
        .filter(F.col("annee_deces").between(first_year, last_year))
        .withColumn("years_observed", last_year - F.col("annee_deces")),
        "registration-delays",
    )
    reported = delays.groupBy("code_departement", "annee_deces", "years_observed").agg(
        F.sum("nombre_deces").alias("reported")
    )
    return (
        reported.join(_compute_completion_factors(delays), "years_observed", "left")
        .fillna({"completion": 1.0})
        .withColumn("expected_final", F.col("reported") * F.col("completion"))
        .drop("years_observed")
    )


def _compute_completion_factors(delays: DataFrame) -> DataFrame:
    """For each `years_observed`, multiply the development factors from that delay onwards."""
    triangle = delays.groupBy("years_observed", "delay_years").agg(
        F.sum("nombre_deces").alias("n")
    )
    step, delay = F.col("step"), F.col("delay_years")
    before, after = (
        F.sum(F.when(delay <= step + offset, F.col("n"))) for offset in (0, 1)
    )
    factors = (
        triangle.filter(F.col("years_observed") > 0)
        .withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.col("years_observed") - 1))
        )
        .groupBy("step")
        .agg(F.coalesce(after / before, F.lit(1.0)).alias("factor"))
    )
    return (
        factors.withColumn("years_observed", F.explode(F.sequence(F.lit(0), step)))
        .groupBy("years_observed")
        .agg(F.product("factor").alias("completion"))
    )
