"""Statistical disclosure control: aggregates that do not reveal an individual's age at death."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeledger.functions.ages import days_lived, has_dates, mean_age
from lifeledger.functions.identity import death_year
from lifeledger.functions.places import departement, has_place
from lifeledger.operators.mean_ages import sum_totals, age_total_aggregates
from lifeledger.workspace import materialize

MIN_GROUP_SIZE = 5

# Columns to suppress for undersized groups, in suppression order.
_QUASI_IDENTIFIERS = ("code_lieu_deces", "code_departement", "annee_deces")


def compute_publishable_mean_ages(
    deaths: DataFrame, smallest_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute the count and mean age of dated deaths per year and commune, pooling small groups.

    A death may have duplicates with different spellings, numbers and birth dates, so a group meets
    the `smallest_group` threshold only if it has that many distinct death dates.

    Undersized groups are rolled up to department level (null commune), then nationally, then across
    all years. If the residual group is still too small, the smallest publishable group is merged
    into it. Pooling drops no records, so totals are preserved. The mean is null if the entire
    dataset is below the threshold.
    """
    groups = (
        deaths.filter(has_place() & has_dates())
        .groupBy("code_lieu_deces", death_year().alias("annee_deces"))
        .agg(
            *age_total_aggregates(days_lived()),
            F.collect_set("date_deces").alias("days")
        )
        .withColumn("code_departement", departement())
    )
    is_publishable = F.array_size("days") >= smallest_group

    def generalize(df: DataFrame, keep_when: Column, *columns: str) -> DataFrame:
        # Keep only as many distinct dates as the threshold check needs.
        dates = F.slice(
            F.array_distinct(F.flatten(F.collect_set("days"))), 1, smallest_group
        )
        suppressed = df.withColumns(
            {name: F.when(keep_when, F.col(name)) for name in columns}
        )
        return suppressed.groupBy(*_QUASI_IDENTIFIERS).agg(
            *sum_totals(), dates.alias("days")
        )

    for column in _QUASI_IDENTIFIERS:
        groups = generalize(groups, is_publishable, column)
    groups = materialize(groups, "release-groups")
    if not groups.filter(~is_publishable).isEmpty():
        by_size = groups.filter(is_publishable).orderBy(
            "nombre_individus", *reversed(_QUASI_IDENTIFIERS)
        )
        for smallest in by_size.take(1):
            key_matches = [
                F.col(name).eqNullSafe(smallest[name]) for name in _QUASI_IDENTIFIERS
            ]
            groups = generalize(groups, ~F.least(*key_matches), *_QUASI_IDENTIFIERS)
    mean = F.when(is_publishable, mean_age()).alias("age_moyen_deces")
    return groups.select(*reversed(_QUASI_IDENTIFIERS), "nombre_individus", mean)
