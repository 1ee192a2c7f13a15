"""Mean age at death and record counts.

Means are represented as three additive totals, which allows partial aggregation before the shuffle
and rollups to coarser levels without rescanning the records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.functions.ages import days_lived, mean_age
from lifeledger.functions.identity import death_year
from lifeledger.functions.places import birth_area, departement, has_place

# A mean is published only for a place with more records than this.
PUBLISHED_THRESHOLD = 10000
RANKING_SIZE = 10

TOTAL_COLUMNS = ("nombre_individus", "dated_records", "days_lived")


def age_total_aggregates(days: Column) -> list[Column]:
    """Build the `TOTAL_COLUMNS` aggregates from `days` lived. Nulls only add to the row count."""
    aggregates = F.count("*"), F.count(days), F.sum(days)
    return [aggregate.alias(name) for aggregate, name in zip(aggregates, TOTAL_COLUMNS)]


def sum_totals() -> list[Column]:
    """Build the aggregates that roll up existing `TOTAL_COLUMNS`."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def age_totals(deaths: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `TOTAL_COLUMNS` grouped by `keys` for records with a place of death."""
    return (
        deaths.filter(has_place())
        .groupBy(*keys)
        .agg(*age_total_aggregates(days_lived()))
    )


def commune_totals(deaths: DataFrame) -> DataFrame:
    return age_totals(deaths, "code_lieu_deces")


def departement_totals(deaths: DataFrame) -> DataFrame:
    return age_totals(deaths, departement().alias("code_departement"))


def mean_ages(
    totals: DataFrame, thresholds: Sequence[int] = (PUBLISHED_THRESHOLD,)
) -> DataFrame:
    """Return mean age and record count for each `threshold` and group whose count exceeds it."""
    keys = [name for name in totals.columns if name not in TOTAL_COLUMNS]
    return totals.select(
        explode_thresholds(thresholds),
        *keys,
        mean_age().alias("age_moyen_deces"),
        "nombre_individus"
    ).filter(F.col("nombre_individus") > F.col("threshold"))


def explode_thresholds(thresholds: Sequence[int]) -> Column:
    """Return a `threshold` column that explodes each row into one per distinct threshold."""
    return F.explode(F.lit(sorted(set(thresholds)))).alias("threshold")


def rank_extremes(
    means: DataFrame, code_column: str, size: int = RANKING_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top and bottom `size` rows of `mean_ages` per threshold and `by`.

    Ties are broken by `code_column`, and null means rank lowest. Spark limits each ranking to
    `size` rows per task before the shuffle, so no task sorts all places.
    """
    mean = F.col("age_moyen_deces")
    is_highest = F.col("direction") == "highest"
    rank_window = Window.partitionBy(*by, "threshold", "direction").orderBy(
        F.when(is_highest, mean).desc_nulls_last(),
        F.when(~is_highest, mean).asc_nulls_first(),
        code_column,
    )
    return (
        means.withColumn("direction", F.explode(F.lit(["highest", "lowest"])))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= size)
        .select(
            *by,
            "threshold",
            "direction",
            "position",
            code_column,
            mean,
            "nombre_individus"
        )
    )


def mean_age_cube(deaths: DataFrame) -> DataFrame:
    """Compute record count and mean age for every grouping set of department, year and sex.

    `level` is the grouping ID, with bits 4, 2 and 1 set for the respective rolled-up dimensions.
    The cube expands pre-aggregated totals rather than individual records.
    """
    base_totals = age_totals(
        deaths,
        departement().alias("code_departement"),
        death_year().alias("annee_deces"),
        "sexe",
    )
    dimensions = ["code_departement", "annee_deces", "sexe"]
    return (
        base_totals.cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("level"), *sum_totals())
        .select(
            "level",
            *dimensions,
            "nombre_individus",
            mean_age().alias("age_moyen_deces")
        )
    )


def birth_death_flows(deaths: DataFrame) -> DataFrame:
    """Compute record count, shares and mean age per birth area and department of death."""
    flows = age_totals(
        deaths,
        birth_area().alias("birth_area"),
        departement().alias("code_departement"),
    )
    record_count = F.col("nombre_individus")

    def share_within(partition_column: str) -> Column:
        return record_count / F.sum(record_count).over(
            Window.partitionBy(partition_column)
        )

    return flows.select(
        "birth_area",
        "code_departement",
        record_count,
        share_within("birth_area").alias("share_of_origin"),
        share_within("code_departement").alias("share_of_destination"),
        mean_age().alias("age_moyen_deces"),
    )
