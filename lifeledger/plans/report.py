"""Analysis job that computes record counts, rankings and map tables in one scan of the records."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeledger import schemas
from lifeledger.concurrency import side_by_side
from lifeledger.functions.ages import days_lived
from lifeledger.functions.places import departement, has_place
from lifeledger.operators.exposure import CELL_KEY, count_key_columns
from lifeledger.operators.life_tables import life_expectancy
from lifeledger.operators.maps import life_expectancy_map, mean_age_map
from lifeledger.operators.mean_ages import (
    PUBLISHED_THRESHOLD,
    TOTAL_COLUMNS,
    sum_totals,
    mean_ages,
    rank_extremes,
    age_total_aggregates,
)
from lifeledger.plans.maps import LIFE_EXPECTANCY_MAP, MEAN_AGE_MAP, MapSpec
from lifeledger.sources.tables import read_outlines, read_table, write_table
from lifeledger.workspace import materialize

REPORT_COLUMNS = {
    "section": "string",
    "threshold": "int",
    "code": "string",
    "annee": "int",
    "position": "int",
    "value": "double",
    "headcount": "bigint",
}


@dataclass(frozen=True)
class ReportOptions:
    """Options for `write_report`.

    Mean ages are computed for each of `thresholds`, and life expectancy for `year` (all years if
    None). `include_age_zero` and `clamped` enable the corrections in `life_tables.life_expectancy`.
    """

    thresholds: Sequence[int] = (PUBLISHED_THRESHOLD,)
    year: int | None = None
    pictures: bool = False
    include_age_zero: bool = False
    clamped: bool = False


class _Summary(NamedTuple):
    places: DataFrame
    counts: DataFrame


def write_report(
    spark: SparkSession,
    deaths_table: str,
    bands_table: str,
    outlines_table: str,
    output: str,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Write both map tables and the long-format `report` under `output`, and return the report.

    Its sections are `total`, `missing_dates`, the four rankings such as `commune_highest`,
    `map_life_expectancy` and `map_mean_age`. Columns that a section doesn't use are null.
    """
    summary = _summarize(read_table(spark, deaths_table, schemas.DEATHS))
    bands = read_table(spark, bands_table, schemas.POPULATION_BANDS)
    outlines = read_outlines(spark, outlines_table)

    def write_map(section_name: str, spec: MapSpec, table: DataFrame) -> DataFrame:
        stored = spec.write(table, output)
        if options.pictures:
            spec.draw(stored, output)
        return _build_section(stored, section=F.lit(section_name), value=spec.metric)

    communes = summary.places.filter(has_place())
    thresholds = options.thresholds
    departements = communes.groupBy(departement().alias("code_departement")).agg(
        *sum_totals()
    )

    def build_counts_and_rankings() -> DataFrame:
        rankings = _rankings(communes, departements, thresholds)
        return materialize(
            _record_counts(summary.places).union(rankings), "report-lists"
        )

    def write_expectancy_map() -> DataFrame:
        expectancy = life_expectancy(
            summary.counts,
            bands,
            include_age_zero=options.include_age_zero,
            clamped=options.clamped,
        )
        table = life_expectancy_map(outlines, expectancy, options.year)
        return write_map("map_life_expectancy", LIFE_EXPECTANCY_MAP, table)

    def write_age_map() -> DataFrame:
        table = mean_age_map(outlines, departements, thresholds)
        return write_map("map_mean_age", MEAN_AGE_MAP, table)

    sections = side_by_side(
        spark, build_counts_and_rankings, write_expectancy_map, write_age_map
    )
    return write_table(
        reduce(DataFrame.union, sections), f"{output}/report", replace=True
    )


def _summarize(deaths: DataFrame) -> _Summary:
    """Aggregate the report's inputs in one scan: age totals per place and death counts per cell."""
    totals = materialize(
        deaths.select(
            "code_lieu_deces", *count_key_columns(), days_lived().alias("days")
        )
        .groupingSets([["code_lieu_deces"], CELL_KEY], "code_lieu_deces", *CELL_KEY)
        .agg(
            (F.grouping("code_lieu_deces") == 0).alias("per_place"),
            *age_total_aggregates(F.col("days")),
        ),
        "report-totals",
    )
    is_per_place = F.col("per_place")
    death_count = F.col("nombre_individus").alias("nombre_deces")
    return _Summary(
        places=totals.filter(is_per_place).drop("per_place", *CELL_KEY),
        counts=totals.filter(~is_per_place).select(*CELL_KEY, death_count),
    )


def _build_section(rows: DataFrame, **overrides: Column | str) -> DataFrame:
    """Project `rows` onto the report schema.

    Each column comes from `overrides`, falling back to the same column in `rows`, then to null.
    """

    def resolve(name: str) -> Column:
        source = overrides.get(name, name if name in rows.columns else F.lit(None))
        return F.col(source) if isinstance(source, str) else source

    return rows.select(
        *(
            resolve(name).cast(dtype).alias(name)
            for name, dtype in REPORT_COLUMNS.items()
        )
    )


def _record_counts(places: DataFrame) -> DataFrame:
    total = F.sum("nombre_individus")
    dated = F.sum("dated_records")
    counts = places.agg(
        total.alias("total"), (total - dated).alias("missing_dates")
    ).fillna(0)
    return _build_section(counts.unpivot([], counts.columns, "section", "headcount"))


def _rankings(
    communes: DataFrame, departements: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    def with_level(level: str, totals: DataFrame, key: str) -> DataFrame:
        return totals.select(
            F.lit(level).alias("level"), F.col(key).alias("code"), *TOTAL_COLUMNS
        )

    place_totals = with_level("commune", communes, "code_lieu_deces").union(
        with_level("departement", departements, "code_departement")
    )
    return _build_section(
        rank_extremes(mean_ages(place_totals, thresholds), "code", by=["level"]),
        section=F.concat_ws("_", "level", "direction"),
        value="age_moyen_deces",
        headcount="nombre_individus",
    )
