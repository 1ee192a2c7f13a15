"""Write map tables and optionally render them as SVG images."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeledger.operators.maps import build_map_table
from lifeledger.operators.pictures import render_maps
from lifeledger.sources.filesystem import Location
from lifeledger.sources.tables import write_table
from lifeledger.sources.text_folder import TextFolder, entry_name
from lifeledger.workspace import materialize


@dataclass(frozen=True)
class MapSpec:
    """Specification for a map of `metric`, with one image per value of the optional `layer` column.

    The layer value replaces the `{}` placeholder in `title`.
    """

    metric: str
    layer: str | None
    title: str

    def write(self, table: DataFrame, output: str) -> DataFrame:
        """Write a map table, including outlines, to `map_<metric>` under `output` and return it."""
        return write_table(table, self._path(output), replace=True)

    def draw(self, map_table: DataFrame, output: str) -> DataFrame:
        """Write SVG files for the table returned by `write` and return each `file_name` and `svg`.

        The files go in the table's `_pictures` subfolder, so overwriting the table deletes them.
        """
        file_name = F.concat(
            F.concat_ws("-", F.lit(self.metric), "layer"), F.lit(".svg")
        )
        rendered = render_maps(map_table, self.metric, self.layer, self.title)
        images = materialize(
            rendered.select(file_name.alias("file_name"), "svg"), "pictures"
        )
        _write_pictures(images, f"{self._path(output)}/_pictures")
        return images

    def _path(self, output: str) -> str:
        return f"{output}/map_{self.metric}"


LIFE_EXPECTANCY_MAP = MapSpec("esperance", "annee", "Life expectancy in years, {}")
MEAN_AGE_MAP = MapSpec(
    "age_moyen_deces",
    "threshold",
    "Mean age at death, where there are more than {} records",
)


def publish_map(
    outlines: DataFrame,
    values: DataFrame,
    metric: str,
    output: str,
    layer: str | None = None,
) -> DataFrame:
    """Write and render a map of `metric`.

    `values` must have at most one row per `code_departement` and `layer`.
    """
    layers = [layer] if layer else []
    if (
        not values.groupBy("code_departement", *layers)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise ValueError(
            f"a département has several rows of {metric}; name their layer"
        )
    spec = MapSpec(metric, layer, f"{metric}, {layer} {{}}" if layer else metric)
    return spec.draw(
        spec.write(build_map_table(outlines, values, metric, layers), output), output
    )


def _write_pictures(images: DataFrame, path: str) -> None:
    """Write each `svg` as a standalone file that a browser can open.

    Each image is a single row, so it produces exactly one part file.
    """
    spark = images.sparkSession
    folder = Location(spark, path)
    lines = images.withColumns({"line_id": F.lit(1), "value": F.col("svg")})
    with folder.staging_folder() as staging:
        for entry in map(entry_name, TextFolder(spark, staging.path).add(lines)):
            (part_file,) = Location(spark, f"{staging.path}/{entry}").names()
            folder.move_in(f"{staging.path}/{entry}/{part_file}", entry)
