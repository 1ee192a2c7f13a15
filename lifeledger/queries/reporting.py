"""Queries for mean age at death, rankings and map tables, plus the combined report jobs."""

from pyspark.sql import DataFrame, SparkSession

from lifeledger.concurrency import side_by_side
from lifeledger.operators import disclosure, gazetteer, life_tables, maps, mean_ages
from lifeledger.operators.exposure import count_deaths
from lifeledger.plans.full_run import run_all
from lifeledger.plans.maps import LIFE_EXPECTANCY_MAP, MEAN_AGE_MAP, MapSpec
from lifeledger.plans.report import ReportOptions, write_report
from lifeledger.queries.inputs import create_landed_folder
from lifeledger.sources.tables import Register
from lifeledger.workspace import new_folder_path

# The published record count threshold, plus a lower one that includes small areas.
THRESHOLDS = (mean_ages.PUBLISHED_THRESHOLD, 10)


def mean_age_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean age at death and record count for each commune above a threshold.

    A commune has one row per `threshold` that its record count exceeds. Records with missing dates
    are counted but excluded from the mean. Duplicates and negative ages are not filtered out.
    """
    totals = mean_ages.commune_totals(Register(spark, data_dir).deaths)
    return mean_ages.mean_ages(totals, THRESHOLDS)


def mean_age_departement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean age at death and record count for each department above a threshold.

    The mean is computed over records, so large communes carry more weight. All overseas locations
    are grouped under code 97 or 98.
    """
    totals = mean_ages.departement_totals(Register(spark, data_dir).deaths)
    return mean_ages.mean_ages(totals, THRESHOLDS)


def commune_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten communes by mean age at death.

    Both rankings are computed per threshold. Null means rank lowest, and ties are broken by code.
    """
    return mean_ages.rank_extremes(mean_age_commune(spark, data_dir), "code_lieu_deces")


def departement_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten departments by mean age at death."""
    return mean_ages.rank_extremes(
        mean_age_departement(spark, data_dir), "code_departement"
    )


def commune_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent birthplace name per commune code, to label means and rankings."""
    return gazetteer.commune_names(Register(spark, data_dir).deaths)


def publishable_mean_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean ages per commune, pooling small groups to prevent re-identification."""
    return disclosure.compute_publishable_mean_ages(Register(spark, data_dir).deaths)


def mean_age_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean age and record count by department, year and sex, with all subtotals.

    `level` distinguishes subtotals from groups with an unknown year or sex, as both contain nulls.
    """
    return mean_ages.mean_age_cube(Register(spark, data_dir).deaths)


def birth_death_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and mean ages by area of birth and department of death.

    Retirement migration raises the mean age at the destination. The two share columns give each
    flow as a fraction of its origin and destination totals.
    """
    return mean_ages.birth_death_flows(Register(spark, data_dir).deaths)


def map_life_expectancy(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Write the life expectancy map table for one or all years and return it without geometry.

    Outlines with no data are kept with null values so that the map has no gaps. The stored table
    includes the geometry.
    """
    map_df = _life_expectancy_map(Register(spark, data_dir), year)
    return LIFE_EXPECTANCY_MAP.write(map_df, new_folder_path(spark, "maps")).drop(
        "contour", "rings"
    )


def map_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean age map table and return it without geometry.

    There is one row per outline and threshold. The mean is null where there are too few records.
    """
    map_df = _mean_age_map(Register(spark, data_dir))
    return MEAN_AGE_MAP.write(map_df, new_folder_path(spark, "maps")).drop(
        "contour", "rings"
    )


def map_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render SVG maps of life expectancy per year and mean age per threshold."""
    register = Register(spark, data_dir)
    output_dir = new_folder_path(spark, "maps")

    def render_map(spec: MapSpec, map_df: DataFrame) -> DataFrame:
        return spec.draw(spec.write(map_df, output_dir), output_dir)

    by_year, by_threshold = side_by_side(
        spark,
        lambda: render_map(LIFE_EXPECTANCY_MAP, _life_expectancy_map(register)),
        lambda: render_map(MEAN_AGE_MAP, _mean_age_map(register)),
    )
    return by_year.union(by_threshold)


def mortality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a long-format report of counts, the four rankings and both maps from stored tables.

    All sections share one scan of the records. Both map tables are written alongside the report.
    """
    table_names = ("deaths", "population_bands", "departement_outlines")
    table_paths = map(Register(spark, data_dir).path, table_names)
    return write_report(
        spark, *table_paths, new_folder_path(spark, "report"), ReportOptions(THRESHOLDS)
    )


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from raw inputs by running the download, both ingests and the analysis.

    The download folder is seeded with the landed files. `deaths` and `population_bands` are rebuilt
    from scratch; the stored tables are not used.
    """
    register = Register(spark, data_dir)
    output_dir = new_folder_path(spark, "run")
    downloads = create_landed_folder(register)
    return run_all(
        register, downloads, output_dir, ReportOptions(THRESHOLDS), register.lines
    )


def _life_expectancy_map(register: Register, year: int | None = None) -> DataFrame:
    expectancy = life_tables.life_expectancy(
        count_deaths(register.deaths), register.bands
    )
    return maps.life_expectancy_map(register.outlines, expectancy, year)


def _mean_age_map(register: Register) -> DataFrame:
    totals = mean_ages.departement_totals(register.deaths)
    return maps.mean_age_map(register.outlines, totals, THRESHOLDS)
