"""Imputation of missing age and sex from the first given name.

Both models are aggregate tables joined back to the records. Records from every fifth day of the
month are held out as a test set, so each run reports its own evaluation metrics.
"""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lifeledger.concurrency import side_by_side
from lifeledger.functions.ages import DAYS_PER_YEAR, days_lived, fractional_age
from lifeledger.functions.identity import death_year
from lifeledger.functions.names import first_given_name
from lifeledger.models.credibility import estimate_variances, group_moments
from lifeledger.operators.lookups import look_up
from lifeledger.workspace import materialize

log = logging.getLogger(__name__)

TEST_DAYS = (5, 10, 15, 20, 25, 30)

MAX_AGE = 120.0
# Fallback mean and variance of age at death when the training data is insufficient.
UNINFORMED_AGE, UNINFORMED_VARIANCE = 75.0, 400.0
# Weight of the prior, in records, when shrinking group statistics toward the overall ones.
PRIOR_RECORDS = 10
SUFFIX_LENGTH = 2


def impute_ages(deaths: DataFrame) -> DataFrame:
    """Compute `predicted_age` for records with no birth date (`role` missing) and the test set.

    The prediction is a precision-weighted average of the mean age for the sex and decade of death,
    and the age implied by when the given name was popular. The test error is logged.
    """
    records = deaths.filter(
        F.col("date_deces").isNotNull() & ~(days_lived() < 0).eqNullSafe(True)
    )
    records = records.withColumns(
        {
            "role": _assign_role(F.col("date_naissance").isNotNull()),
            "age_deces": fractional_age(),
            "given_name": first_given_name(),
            "stratum": F.struct("sexe", F.floor(death_year() / 10).alias("decade")),
        }
    )
    training = records.filter(F.col("role") == "training")
    overall_stats = _compute_overall_age_stats(training)

    prior_age = F.coalesce("usual_age", F.lit(overall_stats.age))
    prior_precision = 1 / F.coalesce("age_variance", F.lit(overall_stats.variance))
    name_precision = F.coalesce("name_precision", F.lit(0.0))
    age_by_name = F.coalesce(
        _years_since_epoch("date_deces") - F.col("name_birth"), F.lit(0.0)
    )
    estimate = (prior_precision * prior_age + name_precision * age_by_name) / (
        prior_precision + name_precision
    )
    stratum_stats, name_stats = side_by_side(
        deaths.sparkSession,
        lambda: materialize(
            _compute_stratum_age_stats(training, overall_stats), "usual-ages"
        ),
        lambda: _estimate_birth_by_name(training, overall_stats),
    )
    to_predict = records.filter(F.col("role") != "training")
    enriched = look_up(
        look_up(to_predict, stratum_stats, "stratum"),
        name_stats,
        "given_name",
        source=to_predict,
    )
    predicted = F.round(F.least(F.greatest(estimate, F.lit(0.0)), F.lit(MAX_AGE)), 2)
    output_cols = (
        "nom_prenom",
        "sexe",
        "date_deces",
        "code_lieu_deces",
        "role",
        "age_deces",
    )
    predictions = materialize(
        enriched.select(*output_cols, predicted.alias("predicted_age")), "ages"
    )
    prediction_cols = F.col("predicted_age"), F.lit(overall_stats.median)
    errors = _compute_test_metrics(
        predictions, *(F.abs(col - F.col("age_deces")) for col in prediction_cols)
    )
    log.info(
        "mean absolute error on test records: %s years; of the training median: %s",
        *errors
    )
    return predictions


def impute_sexes(deaths: DataFrame) -> DataFrame:
    """Compute `predicted_sexe` for records with no valid sex (`role` missing) and the test set.

    The prediction is a majority vote among training records with the same first given name. Tied
    or unseen names fall back to names with the same suffix. The test accuracy is logged.
    """
    records = deaths.withColumns(
        {
            "role": _assign_role(F.col("sexe").isin(1, 2)),
            "given_name": first_given_name(),
        }
    )
    female_margin = F.sum(F.when(F.col("sexe") == 2, 1).otherwise(-1))
    name_groups = records.filter(F.col("role") == "training").groupBy("given_name")
    name_votes = materialize(
        name_groups.agg(female_margin.alias("name_lead")).filter(
            F.col("given_name") != ""
        ),
        "name-votes",
    )
    suffix = F.right("given_name", F.lit(SUFFIX_LENGTH)).alias("ending")
    suffix_margin = F.sum(F.signum("name_lead")).alias("ending_lead")
    suffix_votes = materialize(
        name_votes.groupBy(suffix).agg(suffix_margin), "ending-votes"
    )

    def predict_sex(margin: Column) -> Column:
        return F.when(margin > 0, 2).otherwise(1)

    output_cols = ("nom_prenom", "date_deces", "sexe", "role")
    to_predict = records.filter(F.col("role") != "training").select(
        *output_cols, "given_name", suffix
    )
    enriched = look_up(
        look_up(to_predict, name_votes, "given_name"),
        suffix_votes,
        "ending",
        source=to_predict,
    )
    prediction_cols = {
        "predicted_sexe": predict_sex(
            F.coalesce(F.nullifzero("name_lead"), "ending_lead")
        ),
        "by_name_alone": predict_sex(F.col("name_lead")),
    }
    predictions = materialize(
        enriched.withColumns(prediction_cols).select(*output_cols, *prediction_cols),
        "sexes",
    )
    correct_flags = (
        (F.col(name) == F.col("sexe")).cast("int") for name in prediction_cols
    )
    accuracies = _compute_test_metrics(predictions, *correct_flags)
    log.info(
        "accuracy on test records: %s; of the first given name alone: %s", *accuracies
    )
    return predictions.drop("by_name_alone")


def _assign_role(is_known: Column) -> Column:
    held_out = F.day("date_deces").isin(*TEST_DAYS)
    return F.when(is_known, F.when(held_out, "test").otherwise("training")).otherwise(
        "missing"
    )


def _compute_test_metrics(predictions: DataFrame, *scores: Column) -> Row:
    return predictions.filter(F.col("role") == "test").agg(*map(F.avg, scores)).first()


def _years_since_epoch(date_col: str) -> Column:
    return F.unix_date(date_col) / DAYS_PER_YEAR


def _compute_overall_age_stats(training: DataFrame) -> Row:
    variance = F.coalesce(
        F.nullifzero(F.var_pop("age_deces")), F.lit(UNINFORMED_VARIANCE)
    )
    return training.agg(
        F.coalesce(F.avg("age_deces"), F.lit(UNINFORMED_AGE)).alias("age"),
        variance.alias("variance"),
        (F.median(days_lived()) / DAYS_PER_YEAR).alias("median"),
        F.avg(_years_since_epoch("date_naissance")).alias("birth"),
    ).first()


def _compute_stratum_age_stats(training: DataFrame, overall_stats: Row) -> DataFrame:
    def shrink_to_prior(sum_col: str, prior: float) -> Column:
        return (F.col(sum_col) + PRIOR_RECORDS * prior) / (F.col("n") + PRIOR_RECORDS)

    strata = training.groupBy("stratum").agg(*group_moments(F.col("age_deces")))
    return strata.select(
        "stratum",
        shrink_to_prior("total", overall_stats.age).alias("usual_age"),
        shrink_to_prior("scatter", overall_stats.variance).alias("age_variance"),
    )


def _estimate_birth_by_name(training: DataFrame, overall_stats: Row) -> DataFrame:
    """Estimate the time of birth (`name_birth`) and its `name_precision` for each given name.

    The estimate divides the name's normal density of birth dates by the overall density. Names
    that are no more concentrated in time than births overall are uninformative and are dropped.
    """
    birth_moments = training.groupBy("given_name").agg(
        *group_moments(_years_since_epoch("date_naissance"))
    )
    name_stats = materialize(birth_moments, "name-births").withColumns(
        {
            "mean": F.col("total") / F.col("n"),
            "parent_mean": F.lit(overall_stats.birth).cast("double"),
        }
    )
    variances = estimate_variances(name_stats)
    weight = variances.weight()
    name_variance = (F.col("scatter") + PRIOR_RECORDS * variances.within) / (
        F.col("n") - 1 + PRIOR_RECORDS
    )
    precision = 1 / F.greatest(
        name_variance + (1 - weight) * variances.between, F.lit(1.0)
    )
    precision_gain = precision - 1 / max(variances.within + variances.between, 1.0)
    offset = F.try_divide(
        weight * (F.col("mean") - F.col("parent_mean")) * precision, precision_gain
    )
    return name_stats.filter(precision_gain > 0).select(
        "given_name",
        (F.col("parent_mean") + offset).alias("name_birth"),
        precision_gain.alias("name_precision"),
    )
