"""Quantiles, distinct counts and frequent items, computed without collecting a group's records."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.functions.ages import DAYS_PER_YEAR, days_lived, has_dates
from lifeledger.functions.identity import death_year, is_identifiable
from lifeledger.functions.names import full_name, surname
from lifeledger.functions.places import departement, has_place


def compute_commune_age_quartiles(deaths: DataFrame) -> DataFrame:
    """Compute exact quartiles of age at death per commune, without interpolation.

    Uses a histogram of days lived, whose size is bounded by the maximum lifespan even for the
    largest commune.
    """
    histogram = (
        deaths.filter(has_place() & has_dates())
        .groupBy("code_lieu_deces", days_lived().alias("days"))
        .count()
    )
    by_age = Window.partitionBy("code_lieu_deces").orderBy("days")
    full_partition = by_age.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(by_age),
            "total": F.sum("count").over(full_partition),
        }
    )

    def quartile(number: int) -> Column:
        is_at_or_above = 4 * F.col("so_far") >= number * F.col("total")
        return F.min(F.when(is_at_or_above, F.col("days"))) / DAYS_PER_YEAR

    return cumulative.groupBy("code_lieu_deces").agg(
        F.sum("count").alias("dated_records"),
        quartile(1).alias("q1"),
        quartile(2).alias("median"),
        quartile(3).alias("q3"),
    )


def approximate_age_deciles(deaths: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate the deciles of age at death per department and overall (null department code)."""
    percents = list(range(10, 100, 10))
    probabilities = [percent / 100 for percent in percents]
    deciles = F.percentile_approx("days", probabilities, math.ceil(1 / rank_error))
    return (
        deaths.filter(has_place() & has_dates())
        .select(departement().alias("code_departement"), days_lived().alias("days"))
        .rollup("code_departement")
        .agg(F.count("*").alias("dated_records"), deciles.alias("deciles"))
        .select("*", F.explode(F.map_from_arrays(F.lit(percents), "deciles")))
        .select(
            "code_departement",
            F.col("key").alias("percent"),
            "dated_records",
            (F.col("value") / DAYS_PER_YEAR).alias("age_deces"),
        )
    )


def estimate_distinct_persons(deaths: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Count records and estimate distinct persons per department and year, with all subtotals.

    Each record is added to one HyperLogLog sketch, and subtotals are unions of those sketches. The
    default sketch size has a standard error of 0.8%.
    """
    person_hash = F.xxhash64(full_name(), "date_naissance", "date_deces")
    sketches = (
        deaths.filter(has_place() & is_identifiable())
        .select(
            departement().alias("code_departement"),
            death_year().alias("annee_deces"),
            person_hash.alias("person"),
        )
        .groupBy("code_departement", "annee_deces")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("person", lg_config_k).alias("sketch"),
        )
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("code_departement", "annee_deces").agg(
        F.sum("records").alias("records"),
        F.least(estimate, F.sum("records")).alias("persons"),
    )


def find_frequent_surnames(deaths: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find surnames that account for at least a `min_support` fraction of a decade's records.

    Surnames below half of `min_support` are never returned. One frequent-items sketch per decade
    keeps the frequency error under `min_support` / 8, so shuffle size does not grow with surname
    cardinality.
    """
    k = math.ceil(2 / min_support)
    max_tracked = math.ceil(30 / min_support)
    top_surnames = F.call_function(
        "approx_top_k", "surname", F.lit(k), F.lit(max_tracked)
    )
    decade = (F.floor(death_year() / 10) * 10).cast("int")
    return (
        deaths.filter(F.col("date_deces").isNotNull())
        .select(decade.alias("decade"), surname().alias("surname"))
        .filter(F.col("surname") != "")
        .groupBy("decade")
        .agg(top_surnames.alias("commonest"), F.count("*").alias("decade_records"))
        .select(
            "decade",
            F.inline("commonest").alias("surname", "estimated_count"),
            "decade_records",
        )
        .filter(
            F.col("estimated_count") >= 0.75 * min_support * F.col("decade_records")
        )
    )
