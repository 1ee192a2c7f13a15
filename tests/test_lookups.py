"""Tests that joins with tables too large to broadcast return the same rows and mitigate key skew."""

import pytest
from pyspark.sql import functions as F

from lifeledger import queries
from lifeledger.operators.lookups import look_up
from lifeledger.workspace import materialize
from tests.comparison import assert_same_rows
from tests.samples import collect_sorted_rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def sides(spark):
    """Return a skewed DataFrame (a third of keys 0, a third null) and a lookup table of even keys."""
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    lookup_df = spark.range(0, 3000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    return spark.range(3000, numPartitions=16).withColumn("key", join_key), materialize(
        lookup_df, "even"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, sides, how):
    skewed_df, lookup_df = sides
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted_rows(
            look_up(skewed_df, lookup_df, "key", how)
        ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "carried", ["map(id, id)", "struct(map(id, id))", "parse_json('1')"]
)
def test_salted_join_supports_unhashable_columns(spark, sides, carried):
    skewed_df, lookup_df = sides
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            look_up(
                skewed_df.withColumn("carried", F.expr(carried)), lookup_df, "key"
            ).count()
            == 3000
        )


def test_salting_spreads_hot_keys_across_partitions(spark, sides):
    def get_max_partition_rows(joined_df) -> int:
        return max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )

    skewed_df, lookup_df = sides
    with settings(spark, NO_BROADCAST_CONF | FIXED_PARTITIONS_CONF):
        assert get_max_partition_rows(skewed_df.join(lookup_df, "key", "left")) >= 1000
        assert get_max_partition_rows(look_up(skewed_df, lookup_df, "key")) < 500


@pytest.mark.parametrize(("threshold", "salted"), [("1MB", False), ("1k", True)])
def test_broadcast_threshold_determines_join_strategy(
    spark, sides, capsys, threshold, salted
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        look_up(*sides, "key").explain()
    plan = capsys.readouterr().out
    assert ("salt" in plan, "BroadcastHashJoin" in plan) == (salted, not salted)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "catalog_resources",
            "deaths_upsert",
            "near_duplicate_deaths",
            "person_clusters",
        ),
        *("age_imputation", "sex_imputation", "probabilistic_record_linkage"),
    ],
)
def test_query_results_are_unchanged_with_broadcast_disabled(
    spark, awkward_register, name
):
    def run_query():
        return (
            queries.get_queries()[name](spark, str(awkward_register))
            .toArrow()
            .flatten()
        )

    expected = run_query()
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(run_query(), expected)
