"""Accuracy tests for imputation and record linkage on held-out records."""

import logging
import random
from collections import Counter
from statistics import mean, median

from lifeledger.models.imputation import impute_ages, impute_sexes
from lifeledger.sources.tables import Register
from tests.comparison import run_sql
from tests.samples import make_death_row, make_table_df, collect_sorted_rows

HOLDOUT_CONDITION = "coalesce(day(date_deces) % 5 = 0, false)"


def test_age_imputation_outperforms_median_baseline(spark, sample_register, caplog):
    training_ages_sql = f"""
        SELECT (date_deces - date_naissance) / 365 AS age FROM deaths
        WHERE NOT {HOLDOUT_CONDITION} AND age >= 0"""
    median_age = median(run_sql(training_ages_sql, sample_register)["age"].to_pylist())
    with caplog.at_level(logging.INFO, "lifeledger"):
        rows = impute_ages(Register(spark, str(sample_register)).deaths).collect()

    test_rows = [row for row in rows if row.role == "test"]
    mae = mean(abs(row.predicted_age - row.age_deces) for row in test_rows)
    assert mae <= 0.8 * mean(abs(median_age - row.age_deces) for row in test_rows)
    assert f"{mae:.3f}"[:-1] in caplog.text


def test_age_imputation_covers_edge_case_records(spark, awkward_register):
    roles_sql = f"""
        SELECT CASE WHEN date_naissance IS NULL THEN 'missing' ELSE 'test' END AS role FROM deaths
        WHERE date_deces IS NOT NULL
          AND (date_naissance IS NULL OR ({HOLDOUT_CONDITION} AND date_naissance <= date_deces))"""
    rows = impute_ages(Register(spark, str(awkward_register)).deaths).collect()
    expected = run_sql(roles_sql, awkward_register)["role"].to_pylist()
    assert Counter(row.role for row in rows) == Counter(expected)
    assert all(0 <= row.predicted_age <= 120 for row in rows)


def test_holdout_birth_dates_do_not_leak_into_training(spark):
    training = [
        make_death_row(f"A*N{year // 10}/", f"{year}-01-01")
        for year in range(1920, 1980)
    ]

    def predict_ages(birth_date: str) -> list[tuple]:
        holdout = [make_death_row("A*N193/", birth_date, "2020-04-05")] * 50 + [
            make_death_row("A*N197/", None)
        ]
        imputed_df = impute_ages(make_table_df(spark, "deaths", training + holdout))
        return collect_sorted_rows(imputed_df, "role", "predicted_age")

    young, old, *_ = predictions = predict_ages("1935-01-01")
    assert predictions == predict_ages("2019-01-01")
    assert young[1] < 55 and old[1] > 75


def test_sex_imputation_matches_majority_vote_baseline(spark, sample_register):
    baseline_sql = rf"""
        WITH named AS (
            SELECT sexe, {HOLDOUT_CONDITION} AS tested,
                   regexp_extract(upper(nom_prenom), '\*([^ /]*)', 1) AS name
            FROM deaths WHERE sexe IN (1, 2)
        ),
        votes AS (SELECT name, avg(sexe) > 1.5 AS female FROM named WHERE NOT tested GROUP BY name)
        SELECT count(*) AS tested, avg((coalesce(female, false) = (sexe = 2))::INT) AS accuracy
        FROM named LEFT JOIN votes USING (name) WHERE tested"""
    (baseline,) = run_sql(baseline_sql, sample_register).to_pylist()
    imputed_df = impute_sexes(Register(spark, str(sample_register)).deaths)
    rows = imputed_df.filter("role = 'test'").collect()
    assert len(rows) == baseline["tested"]
    assert (
        mean(row.predicted_sexe == row.sexe for row in rows)
        >= baseline["accuracy"] - 0.005
    )


def test_sex_imputation_handles_edge_case_names(spark):
    training = [
        make_death_row("A*ANNE/"),
        make_death_row("B*LUC ANNE/", sexe=1),
        make_death_row("C*JEANNE/", None, None),
    ]
    mislabeled = [make_death_row("A*ANNE/", died="2020-04-05", sexe=1)] * 5
    expected = {
        "d*anne luc/": 2,
        "D*LUC/": 1,
        "D*CORINNE/": 2,
        "D*XYZ/": 1,
        "NO STAR": 1,
        None: 1,
    }
    unlabeled = [
        make_death_row(name, sexe=sexe)
        for name, sexe in zip(expected, [0, 9, None] * 2)
    ]
    rows = impute_sexes(
        make_table_df(spark, "deaths", training + mislabeled + unlabeled)
    ).collect()
    assert {
        row.nom_prenom: row.predicted_sexe for row in rows if row.role == "missing"
    } == expected
    assert [row.predicted_sexe for row in rows if row.role == "test"] == [2] * 5
