"""GeoJSON parsing, ring containment, map exports."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import collect, jam, local, write_tables
from jamcurve.functions import geo
from jamcurve.plans import maps

# Geometries and polygons below are made up for the tests.
LINE = '{"type":"LineString","coordinates":[[-46.60,-23.50],[-46.61,-23.51],[-46.62,-23.52]]}'


def test_only_proper_line_strings_parse(spark):
    texts = [LINE, "", "bad", None, '{"type":"Point","coordinates":[-46.6,-23.5]}',
             '{"type":"LineString","coordinates":[[-46.6,-23.5]]}',
             '{"type":"LineString","coordinates":[[-46.6,-23.5],[-46.6]]}',
             '{"type":"LineString","coordinates":[[-46.6,-23.5],[-46.7,-23.6]',
             '{"type":"LineString","coordinates":[[-46,-23],[-47,-24]]}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(geo.linestring_points("t")).collect()]
    assert got[0] == [{"lon": -46.60, "lat": -23.50}, {"lon": -46.61, "lat": -23.51},
                      {"lon": -46.62, "lat": -23.52}] or [p.asDict() for p in got[0]] == [
        {"lon": -46.60, "lat": -23.50}, {"lon": -46.61, "lat": -23.51}, {"lon": -46.62, "lat": -23.52}]
    assert got[1:8] == [None] * 7
    assert [p.asDict() for p in got[8]] == [{"lon": -46.0, "lat": -23.0}, {"lon": -47.0, "lat": -24.0}]


def test_even_odd_containment(spark):
    square = "0,0;10,0;10,10;0,10;0,0"
    df = spark.createDataFrame([(5.0, 5.0), (15.0, 5.0), (-1.0, 5.0), (5.0, 11.0)], "x double, y double")
    got = [r[0] for r in df.select(geo.inside_ring(F.col("x"), F.col("y"), geo.parse_ring(F.lit(square)))).collect()]
    assert got == [True, False, False, False]


def test_zone_tag_reports_each_containing_zone(spark, tmp_path):
    zones = [("Z1", "São Paulo", "-46.7,-23.6;-46.5,-23.6;-46.5,-23.4;-46.7,-23.4;-46.7,-23.6"),
             ("Z2", "São Paulo", "-46.65,-23.55;-46.55,-23.55;-46.55,-23.45;-46.65,-23.45;-46.65,-23.55"),
             ("Z3", "São Paulo", "-45.0,-22.0;-44.0,-22.0;-44.0,-21.0;-45.0,-21.0;-45.0,-22.0")]
    t = local("2024-03-12 08:00")
    jams = [jam(t, "Av. A", 3, 1.0, line=LINE), jam(t, "Av. A", 3, 1.0, line="bad"),
            jam(t, "Av. A", 3, 1.0, line='{"type":"LineString","coordinates":[[-40.0,-20.0],[-40.1,-20.1]]}')]
    root = write_tables(spark, tmp_path, jams=jams, zones=zones)
    got = sorted((r["line_geojson"], r["zone"]) for r in collect(maps.zone_tag(spark, root)))
    assert got == [(LINE, "Z1"), (LINE, "Z2")]


def test_polyline_export_puts_a_separator_after_every_line(spark, tmp_path):
    other = '{"type":"LineString","coordinates":[[-46.1,-23.1],[-46.2,-23.2]]}'
    t = local("2024-03-12 08:00")
    jams = [jam(t, "Av. A", 3, 100.0, line=LINE), jam(t, "Av. A", 3, 100.0, line=other),
            jam(t, "Av. A", 3, 100.0, line="bad")]
    aliases = [{"line_no": 1, "new_street": "AV A", "street": "Av. A"}]
    root = write_tables(spark, tmp_path, jams=jams, street_aliases=aliases)
    rows = collect(maps.map_polyline_export(spark, root), ["row_no"])
    assert [r["row_no"] for r in rows] == list(range(1, 8))
    # text order: the LINE text sorts before the other one ('6' < '1' is false: compare '-46.60' vs '-46.1')
    first, second = sorted([LINE, other])
    n_first = 3 if first == LINE else 2
    assert rows[n_first]["lat"] is None and rows[n_first]["lon"] is None
    assert rows[-1]["lat"] is None
    centre = collect(maps.map_center(spark, root))
    assert centre[0]["n_points"] == 5


def test_geojson_numbers_have_no_exponent(spark):
    line = [(-46.766252, -23.5), (1e-5, 12345678.5), (-46.0, 1e7)]
    df = spark.createDataFrame([([{"x": x, "y": y} for x, y in line],)], "line array<struct<x:double,y:double>>")
    text = df.select(geo.line_to_geojson("line")).first()[0]
    assert text == ('{"type":"LineString","coordinates":[[-46.766252,-23.500000],[0.000010,12345678.500000],'
                    '[-46.000000,10000000.000000]]}')
    assert "E" not in text


def test_decimal_text(spark):
    from jamcurve.functions.geo import decimal_text

    want = {-46.0: "-46.000000", -46.6: "-46.600000", -23.1234567: "-23.1234567", 0.0: "0.000000", 0.0005: "0.000500", -0.00012345678: "-0.00012345678",
            1.25e-20: "0.0000000000000000000125", 12345678.5: "12345678.500000", 1e9: "1000000000.000000", -123456789.123: "-123456789.123000"}
    rows = spark.createDataFrame([(x,) for x in want], "x double")
    assert {r.x: r.t for r in rows.select("x", decimal_text(F.col("x")).alias("t")).collect()} == want
