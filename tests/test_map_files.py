"""Tests for GeoJSON outline ingestion and SVG map rendering."""

import json
import re
from xml.etree import ElementTree

from lifeledger.operators.maps import life_expectancy_map, neighbours
from lifeledger.operators.pictures import NO_VALUE, SHADES
from lifeledger.plans.maps import LIFE_EXPECTANCY_MAP, publish_map
from lifeledger.plans.outlines import ingest_outlines
from lifeledger.sources.tables import Register
from tests.samples import make_table_df, collect_sorted_rows, make_square_outline

SVG_NAMESPACES = {"": "http://www.w3.org/2000/svg"}


def test_all_rings_are_rendered_and_invalid_features_are_reported(
    spark, tmp_path, caplog
):
    mainland = make_square_outline("01", 0)[2]
    hole = [(0.2, 0.2), (0.3, 0.2), (0.2, 0.3), (0.2, 0.2)]
    island = [(lon + 5, lat) for lon, lat in hole]
    geometries = {
        "01": {"type": "MultiPolygon", "coordinates": [[island], [mainland, hole]]},
        "02": {"type": "Polygon", "coordinates": [hole]},
        "03": None,
        "04": {"type": "Point", "coordinates": [1, 2]},
        "05": {"type": "Polygon", "coordinates": [[[1]]]},
        None: {"type": "Polygon", "coordinates": [hole]},
    }
    features = [
        {
            "type": "Feature",
            "geometry": geometry,
            "properties": {"code": code, "nom": "Côte"},
        }
        for code, geometry in geometries.items()
    ]
    path = tmp_path / "outlines.geojson"
    register = Register(spark, str(tmp_path))
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    ingested = ingest_outlines(spark, str(path), register.path("departement_outlines"))

    assert collect_sorted_rows(ingested.by_ring().drop("nom")) == [
        ("01", 1, 0, island, None),
        ("01", 2, 0, mainland, None),
        ("01", 2, 1, hole, None),
        ("02", 1, 0, hole, None),
        ("03", None, None, None, "no_geometry"),
        ("04", None, None, None, "not_polygon"),
        ("05", None, None, None, "bad_coordinates"),
        (None, None, None, None, "no_code"),
    ]
    assert "rejected as not_polygon" in caplog.text
    assert collect_sorted_rows(register.outlines.drop("rings")) == [
        ("01", "Côte", mainland),
        ("02", "Côte", hole),
    ]
    assert collect_sorted_rows(neighbours(register.outlines)) == [
        ("01", ["02"]),
        ("02", ["01"]),
    ]
    rates_df = spark.createDataFrame([("01", 1.0)], ["code_departement", "rate"])
    ((_, svg),) = publish_map(
        register.outlines, rates_df, "rate", str(tmp_path)
    ).collect()
    svg_paths = ElementTree.fromstring(svg).findall("path", SVG_NAMESPACES)
    assert [svg_path.get("d").count("M") for svg_path in svg_paths] == [3, 1]


def test_each_svg_renders_all_outlines_with_shared_colour_scale(spark, tmp_path):
    outlines = [make_square_outline(f"0{n}", n) for n in range(5)] + [
        ("2A", "<Île> & co", make_square_outline("", 0, 3)[2])
    ]
    rows = [(f"0{n}", 2019, 70.0 + n) for n in range(5)]
    rows += [("00", 2020, 74.0), ("01", 2020, -900.0)]
    expectancy_df = spark.createDataFrame(
        rows, ["code_departement", "annee", "esperance"]
    )
    map_df = life_expectancy_map(
        make_table_df(spark, "departement_outlines", outlines), expectancy_df
    )
    stored_df = LIFE_EXPECTANCY_MAP.write(map_df, str(tmp_path))
    svg_by_name = dict(LIFE_EXPECTANCY_MAP.draw(stored_df, str(tmp_path)).collect())

    fills = {}
    for year in 2019, 2020:
        svg_text = (
            tmp_path / "map_esperance" / "_pictures" / f"esperance-{year}.svg"
        ).read_text()
        assert svg_text == f"{svg_by_name.pop(f'esperance-{year}.svg')}\n"
        svg_root = ElementTree.fromstring(svg_text)
        assert (
            svg_root.find("text", SVG_NAMESPACES).text
            == f"Life expectancy in years, {year}"
        )
        *_, width, height = map(float, svg_root.get("viewBox").split())
        svg_paths = svg_root.findall("path", SVG_NAMESPACES)
        vertices = re.findall(
            r"([-\d.]+),([-\d.]+)",
            " ".join(svg_path.get("d") for svg_path in svg_paths),
        )
        points = [(float(x), float(y)) for x, y in vertices]
        assert all(0 < x < width and 0 < y < height for x, y in points)
        assert points[-1][1] < points[0][1], "north is up"
        assert (
            svg_paths[-1].find("title", SVG_NAMESPACES).text
            == "2A <Île> & co: no value"
        )
        fills[year] = [svg_path.get("fill") for svg_path in svg_paths]

    assert not svg_by_name and stored_df.count() == 8
    assert fills[2019] == [*SHADES, NO_VALUE]
    assert fills[2020] == [SHADES[-1], SHADES[0], *[NO_VALUE] * 4]
