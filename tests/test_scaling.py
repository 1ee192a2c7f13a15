"""Tests for query plan and workspace properties needed to scale to a large cluster."""

import re
from types import SimpleNamespace

import pytest

from lifeledger import queries, workspace
from lifeledger.operators.merging import deduplicate
from lifeledger.plans import report
from lifeledger.sources.filesystem import Location
from lifeledger.sources.tables import Register
from tests.samples import collect_sorted_rows

QUERIES = queries.get_queries()
JVM_ONLY_QUERIES = [
    *(
        "life_expectancy",
        "life_expectancy_pooled",
        "national_life_table",
        "abridged_life_table",
    ),
    *("mean_age_commune", "commune_rankings", "mean_age_cube", "age_quantiles_commune"),
    *(
        "weekly_excess_deaths",
        "cohort_survival",
        "life_table_coverage",
        "missing_dates_report",
    ),
]


def capture_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JVM_ONLY_QUERIES)
def test_deaths_are_scanned_once_and_aggregated_before_shuffle(
    spark, sample_register, capsys, name
):
    plan = capture_plan(QUERIES[name](spark, str(sample_register)), capsys)
    assert not re.search(
        "Python|InPandas|InArrow|ExistingRDD|Cartesian|NestedLoop", plan
    )
    (after_scan,) = plan.split("/deaths.parquet")[1:]
    assert "nom_prenom" not in plan
    assert after_scan.index("HashAggregate") < after_scan.index("Exchange")


def test_place_filter_is_pushed_down_to_scan(spark, sample_register, capsys):
    plan = capture_plan(QUERIES["life_expectancy"](spark, str(sample_register)), capsys)
    assert (
        "PushedFilters: [IsNotNull(code_lieu_deces), Not(EqualTo(code_lieu_deces,))"
        in plan
    )


def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_register, capsys
):
    plan = capture_plan(
        QUERIES["commune_rankings"](spark, str(sample_register)), capsys
    )
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_report_scans_deaths_once(
    spark, awkward_register, tmp_path, monkeypatch, capsys
):
    plans = []

    def with_plan_capture(write_fn):
        return lambda df, *args, **kwargs: (
            plans.append(capture_plan(df, capsys)) or write_fn(df, *args, **kwargs)
        )

    monkeypatch.setattr(report, "materialize", with_plan_capture(report.materialize))
    monkeypatch.setattr(report, "write_table", with_plan_capture(report.write_table))
    tables = ["deaths", "population_bands", "departement_outlines"]
    input_paths = map(Register(spark, str(awkward_register)).path, tables)
    report.write_report(spark, *input_paths, str(tmp_path))
    assert "".join(plans).count("/deaths.parquet") == 1


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_checkpoint_cleanup_deletes_only_superseded_versions(spark, tmp_path):
    table = workspace.CheckpointTable("numbers")
    initial_df = table.replace(spark.range(3))
    files = initial_df.inputFiles()
    assert table.replace(initial_df.union(initial_df)).count() == 6
    assert files and not any(Location(spark, path).exists() for path in files)
    Location(spark, str(tmp_path)).remove_temporary_folder()
    assert tmp_path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_duplicates_are_broadcast_only_within_threshold(
    spark, awkward_register, capsys
):
    deaths_df = Register(spark, str(awkward_register)).deaths
    broadcast_df = deduplicate(deaths_df)
    assert "BroadcastHashJoin" in capture_plan(broadcast_df, capsys)
    for threshold in 0, 10:
        shuffled_df = deduplicate(deaths_df, broadcast_repeats=threshold)
        assert "Broadcast" not in capture_plan(shuffled_df, capsys)
        assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(broadcast_df)
