"""Credibility weights for shrinking group means toward their parent mean (Bühlmann 1967)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Variances:
    """Within-group variance of records and between-group variance of the true group means."""

    within: float
    between: float

    def weight(self) -> Column:
        """Return the credibility weight (0 to 1) for group size `n`; 1 if both variances are 0."""
        signal = F.col("n") * self.between
        return F.coalesce(F.try_divide(signal, signal + self.within), F.lit(1.0))


def group_moments(value: Column) -> list[Column]:
    """Return the aggregates `n` (count), `total` and `scatter` (sum of squared deviations)."""
    n = F.count(value)
    return [
        n.alias("n"),
        F.sum(value).alias("total"),
        (n * F.var_pop(value)).alias("scatter"),
    ]


def with_parent_mean(groups: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
    """Add each group's `mean` and the `parent_mean` of all records sharing its `parent_keys`."""
    parents = groups.groupBy(*parent_keys).agg(
        (F.sum("total") / F.sum("n")).alias("parent_mean")
    )
    return groups.join(parents, list(parent_keys)).withColumn(
        "mean", F.col("total") / F.col("n")
    )


def estimate_variances(groups: DataFrame, parent_keys: Sequence[str] = ()) -> Variances:
    """Estimate within-group and between-group variances by the method of moments.

    `groups` must have the columns `n`, `scatter`, `mean` and `parent_mean`.
    """
    stats = groups.agg(
        F.sum("n").alias("records"),
        F.count("*").alias("groups"),
        F.count_distinct(F.lit(1), *parent_keys).alias("parents"),
        F.sum("scatter").alias("scatter"),
        F.sum(F.col("n") * (F.col("mean") - F.col("parent_mean")) ** 2).alias("spread"),
    ).first()
    if not stats.groups or stats.records == stats.groups:
        return Variances(within=0.0, between=0.0)
    within = stats.scatter / (stats.records - stats.groups)
    excess_sum_of_squares = stats.spread - within * (stats.groups - stats.parents)
    return Variances(within, between=max(0.0, excess_sum_of_squares) / stats.records)
