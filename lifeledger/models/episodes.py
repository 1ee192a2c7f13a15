"""Detection of excess mortality episodes, such as heat waves and epidemics.

An episode is a set of weekly alerts that are adjacent in time or space. Each week is scanned over
zones of three sizes: a département, a département with its neighbours, and the country (after
Kulldorff 1997). This detects episodes even when no single département has enough deaths to reach
significance. After the weekly aggregation, table sizes are bounded by the number of zones and
weeks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifeledger.functions.identity import DEATH_KEY
from lifeledger.functions.places import has_place
from lifeledger.operators.components import connected_components
from lifeledger.operators.maps import neighbours
from lifeledger.operators.weekly import LAST_REGULAR_WEEK, departement_week_columns
from lifeledger.workspace import materialize

# Length of the control windows before and after each week, and of the gap that keeps an ongoing
# episode out of them.
CONTROL_WEEKS, GAP_WEEKS = 26, 4
# Number of weeks on either side in the seasonal moving average.
SEASON_HALF_WINDOW = 2
# Minimum observed-to-expected ratio for an alert, as tiny deviations are significant on large data.
MIN_RATIO = 1.2

_COUNTRY = "country"


def detect_mortality_episodes(
    deaths: DataFrame, boundaries: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Return each episode's weeks, `departements`, `alerts`, deaths, `excess` and `peak_score`.

    A zone's baseline is its level in the preceding or following half year, whichever is higher,
    times the national seasonal factor. A lasting change in register coverage therefore raises no
    alert. Deaths are deduplicated, so a redelivered file raises none either.

    Alerts are selected at the given `false_discovery_rate`, keeping only the strongest where zones
    overlap. They are merged into an episode if they share a département with a gap of at most one
    week, or are adjacent in the same week. `peak_score` is in standard deviations.
    """
    unique_deaths = (
        deaths.filter(has_place() & F.col("date_deces").isNotNull())
        .select(*DEATH_KEY)
        .distinct()
    )
    weekly_counts = materialize(
        unique_deaths.groupBy(*departement_week_columns()).count(), "weekly-deaths"
    )
    adjacency = neighbours(boundaries).withColumnRenamed("code", "code_departement")
    cells = _expand_to_zones(weekly_counts, adjacency)
    tests = materialize(
        _compute_likelihood_ratios(cells, _compute_seasonal_factors(weekly_counts)),
        "zone-tests",
    )
    alerts = materialize(
        _suppress_overlapping_alerts(
            _filter_significant(tests, false_discovery_rate), cells
        ),
        "alerts",
    )
    return (
        alerts.join(
            connected_components(_build_alert_edges(alerts, adjacency)), "node", "left"
        )
        .groupBy(F.coalesce("component", "node").alias("episode"))
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("codes")))).alias(
                "departements"
            ),
            F.count("*").alias("alerts"),
            F.sum("nombre_deces").alias("nombre_deces"),
            F.sum(F.col("nombre_deces") - F.col("usual")).alias("excess"),
            F.sqrt(2 * F.max("evidence")).alias("peak_score"),
        )
        .drop("episode")
    )


def _expand_to_zones(weekly_counts: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Explode each département-week into one row per `zone` that contains it."""
    own_code = F.array("code_departement")
    centres = F.when(F.array_size("neighbours") > 0, F.concat(own_code, "neighbours"))
    neighbourhoods = F.transform(
        centres, lambda centre: F.concat(F.lit("around "), centre)
    )
    zones = F.concat(own_code, F.coalesce(neighbourhoods, F.array()), F.lit([_COUNTRY]))
    return weekly_counts.join(adjacency, "code_departement", "left").select(
        *weekly_counts.columns, F.explode(zones).alias("zone")
    )


def _compute_seasonal_factors(weekly_counts: DataFrame) -> DataFrame:
    """Compute `season` per `week_of_year`: smoothed deaths relative to an average week."""
    offsets = F.sequence(F.lit(-SEASON_HALF_WINDOW), F.lit(SEASON_HALF_WINDOW))
    return (
        weekly_counts.filter(F.weekofyear("week_start") <= LAST_REGULAR_WEEK)
        .withColumn("step", F.explode(offsets))
        .groupBy(
            F.pmod(_week_of_year() + F.col("step"), LAST_REGULAR_WEEK).alias(
                "week_of_year"
            )
        )
        .agg(F.sum("count").alias("deaths"))
        .select(
            "week_of_year",
            (F.col("deaths") / F.avg("deaths").over(Window.partitionBy())),
        )
        .toDF("week_of_year", "season")
    )


def _week_of_year() -> Column:
    return F.least(F.weekofyear("week_start"), F.lit(LAST_REGULAR_WEEK)) - 1


def _compute_likelihood_ratios(
    cells: DataFrame, seasonal_factors: DataFrame
) -> DataFrame:
    """Compute expected deaths (`usual`) and an excess test statistic (`evidence`) per zone-week.

    The statistic is the log-likelihood ratio of the split of deaths between the week and its
    control weeks, which accounts for sampling noise in both. By the Chernoff bound,
    `exp(-evidence)` is a valid p-value.
    """
    deaths = F.col("nombre_deces")
    season = F.col("season")
    control = F.col("control")
    zone_window = Window.partitionBy("zone").orderBy(F.unix_date("week_start"))
    min_days = 7 * (GAP_WEEKS + 1)
    max_days = 7 * (GAP_WEEKS + CONTROL_WEEKS)
    control_windows = (
        zone_window.rangeBetween(-max_days, -min_days),
        zone_window.rangeBetween(min_days, max_days),
    )
    pooled_rate = (deaths + control) / (season + CONTROL_WEEKS)
    log_likelihood_ratio = deaths * F.log(deaths / season / pooled_rate)
    log_likelihood_ratio += control * F.log(control / CONTROL_WEEKS / pooled_rate)
    expected = season * control / CONTROL_WEEKS
    return (
        cells.groupBy("zone", "week_start")
        .agg(F.sum("count").alias("nombre_deces"))
        .join(seasonal_factors, _week_of_year() == F.col("week_of_year"))
        .withColumn(
            "control",
            F.greatest(
                *(F.sum(deaths / season).over(w) for w in control_windows), F.lit(1.0)
            ),
        )
        .select(
            "zone",
            "week_start",
            deaths,
            expected.alias("usual"),
            F.when(deaths >= MIN_RATIO * expected, log_likelihood_ratio)
            .otherwise(0.0)
            .alias("evidence"),
        )
    )


def _filter_significant(tests: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Keep significant tests, using the Benjamini-Hochberg procedure on an `evidence` histogram."""
    bucket = F.least(F.floor(10 * F.col("evidence")), F.lit(1000))
    histogram = sorted(tests.groupBy(bucket).count().collect())
    rank = num_tests = sum(count for _, count in histogram)
    for bucket_index, count in histogram:
        if math.exp(-bucket_index / 10) <= false_discovery_rate * rank / num_tests:
            return tests.filter(bucket >= bucket_index)
        rank -= count
    return tests.filter(F.lit(False))


def _suppress_overlapping_alerts(alerts: DataFrame, cells: DataFrame) -> DataFrame:
    """Greedily select non-overlapping alerts for each week, in descending order of `evidence`.

    Each alert includes the `codes` of its départements that had deaths.
    """

    def append_if_disjoint(selected: Column, alert: Column) -> Column:
        overlaps = F.arrays_overlap(F.flatten(selected["codes"]), alert["codes"])
        return F.when(overlaps, selected).otherwise(F.array_append(selected, alert))

    alert = F.struct("evidence", "zone", "codes", "nombre_deces", "usual")
    return (
        alerts.join(cells, ["zone", "week_start"])
        .groupBy(*alerts.columns)
        .agg(F.collect_set("code_departement").alias("codes"))
        .groupBy("week_start")
        .agg(F.sort_array(F.collect_list(alert), asc=False).alias("ranked"))
        .select(
            "week_start",
            F.inline(
                F.aggregate("ranked", F.slice("ranked", 1, 0), append_if_disjoint)
            ),
        )
        .withColumn("node", F.xxhash64("zone", "week_start"))
    )


def _build_alert_edges(alerts: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Link alerts that share a département within two weeks or are adjacent in the same week."""
    alert_cells = alerts.select(
        "node", F.explode("codes").alias("code_departement"), "week_start"
    )
    neighbour_cells = alert_cells.join(adjacency, "code_departement").select(
        "node", F.explode("neighbours"), "week_start"
    )
    next_weeks = F.explode(
        F.array(*(F.date_add("week_start", days) for days in (7, 14)))
    )
    candidate_cells = alert_cells.withColumn("week_start", next_weeks).union(
        neighbour_cells
    )
    return (
        candidate_cells.withColumnRenamed("node", "one")
        .join(
            alert_cells.withColumnRenamed("node", "other"),
            ["code_departement", "week_start"],
        )
        .select("one", "other", F.year("week_start").alias("locality"))
    )
