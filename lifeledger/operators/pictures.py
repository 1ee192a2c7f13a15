"""Render map tables as SVG images. Each image is aggregated from one row per outline."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifeledger.operators.maps import all_rings, build_map_table

# Sequential palette from light to dark, plus a neutral colour for departments without a value.
SHADES = ("#86b6ef", "#5598e7", "#2a78d6", "#1c5cab", "#104281")
NO_VALUE, SURFACE, INK = "#e1e0d9", "#fcfcfb", "#0b0b0b"

# Layout in pixels: the map's square bounding box and the spacing around it.
MAP_SIZE = 640
MARGIN = 24
HEADING = 56
LEGEND_WIDTH = 150
LEGEND_STEP = 22


def render_maps(
    table: DataFrame, metric: str, layer: str | None, title: str
) -> DataFrame:
    """Render one `svg` per `layer` value (e.g. year) of a stored map table, or one named `all`.

    Colours are assigned by quantile bins shared across layers, so maps are comparable and outliers
    don't distort the scale. Hovering over an area shows its value.
    """
    values = table.select(
        F.col("code").alias("code_departement"),
        (F.col(layer) if layer else F.lit("all")).cast("string").alias("layer"),
        F.col(metric).cast("double").alias("value"),
    )
    quantiles = [i / len(SHADES) for i in range(1, len(SHADES))]
    layers, bin_edges = values.agg(
        F.collect_set("layer"), F.percentile("value", quantiles)
    ).first()
    bin_edges = bin_edges or []
    outlines = table.dropDuplicates(["code"])
    shapes = outlines.select(
        "code", "nom", _svg_path_data(outlines).alias("points")
    ).withColumn("layer", F.explode(F.lit(layers).cast("array<string>")))
    area = F.struct("code", _svg_path_element(F.col("value"), bin_edges).alias("svg"))
    polygons = F.sort_array(F.collect_list(area))
    heading = F.format_string(
        f'<text x="{MARGIN}" y="{MARGIN + 12}" font-size="18">%s</text>',
        _escape_xml(F.replace(F.lit(title), F.lit("{}"), "layer")),
    )
    svg = F.concat_ws(
        "\n",
        F.lit(_svg_header()),
        heading,
        polygons["svg"],
        F.lit(_svg_legend(bin_edges)),
        F.lit("</svg>"),
    )
    return (
        build_map_table(shapes, values, "value", ["layer"])
        .groupBy("layer")
        .agg(svg.alias("svg"))
    )


def _svg_path_data(outlines: DataFrame) -> Column:
    """Build SVG path data for all rings, scaling longitude for the map's central latitude."""
    vertices = outlines.select(F.inline(F.flatten(all_rings(outlines))))
    bounds = vertices.agg(
        F.min("lon"), F.max("lon"), F.min("lat"), F.max("lat")
    ).first()
    west, east, south, north = (bound or 0.0 for bound in bounds)
    lon_scale = math.cos(math.radians((south + north) / 2))
    scale = MAP_SIZE / (max((east - west) * lon_scale, north - south) or 1.0)

    def project_point(point: Column) -> Column:
        x = MARGIN + (point["lon"] - west) * lon_scale * scale
        return F.format_string("%.1f,%.1f", x, HEADING + (north - point["lat"]) * scale)

    def ring_to_path(ring: Column) -> Column:
        return F.format_string(
            "M%sZ", F.array_join(F.transform(ring, project_point), " ")
        )

    return F.array_join(F.transform(all_rings(outlines), ring_to_path), " ")


def _svg_path_element(value: Column, bin_edges: Sequence[float]) -> Column:
    shade = F.lit(list(SHADES))[
        sum(((value > edge).cast("int") for edge in bin_edges), F.lit(0))
    ]
    value_text = F.when(value.isNull(), "no value").otherwise(
        F.format_string("%.4g", value)
    )
    label = F.concat(F.col("code"), F.lit(" "), F.col("nom"), F.lit(": "), value_text)
    return F.format_string(
        f'<path d="%s" fill="%s" fill-rule="evenodd" stroke="{SURFACE}"><title>%s</title></path>',
        "points",
        F.when(value.isNull(), NO_VALUE).otherwise(shade),
        _escape_xml(label),
    )


def _escape_xml(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, "&", "&amp;"), "<", "&lt;")


def _svg_header() -> str:
    width = MAP_SIZE + LEGEND_WIDTH + 3 * MARGIN
    height = MAP_SIZE + HEADING + MARGIN
    return (
        f'<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 {width} {height}" fill="{INK}" '
        f'font-family="sans-serif" font-size="13">\n'
        f'<rect width="{width}" height="{height}" fill="{SURFACE}"/>'
    )


def _svg_legend(bin_edges: Sequence[float]) -> str:
    labels = [f"up to {edge:.4g}" for edge in bin_edges]
    labels += [f"above {last_edge:.4g}" for last_edge in bin_edges[-1:]]
    entries = [*reversed(list(zip(SHADES, labels))), (NO_VALUE, "no value")]
    left = MAP_SIZE + 2 * MARGIN
    return "\n".join(
        f'<g transform="translate({left} {HEADING + row * LEGEND_STEP})">'
        f'<rect width="20" height="20" fill="{shade}"/><text x="28" y="15">{label}</text></g>'
        for row, (shade, label) in enumerate(entries)
    )
