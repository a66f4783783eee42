"""Geometry expressions: GeoJSON LineString parsing, point-in-ring tests, serialisation.

All of them are native column expressions (``from_json`` and higher-order
array functions), evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from jamcurve import schemas


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def linestring_points(text: Column | str) -> Column:
    """Points ``array<struct<lon, lat>>`` of a GeoJSON LineString text, else null.

    The text parses when it is a JSON object with "type" equal to
    "LineString" and "coordinates" an array of at least two [lon, lat] pairs
    of numbers.  Anything else (null, empty, cut off, other geometry types)
    gives null, never an error.  The text is parsed once per row: the parsed
    value is bound to a lambda variable instead of being re-parsed for each
    test.
    """
    # Read as the only element of an array, so that nothing may follow the object.
    listed = F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), ArrayType(schemas.GEOJSON_LINE), {"mode": "PERMISSIVE"})

    def points(g: Column) -> Column:
        coords = g["coordinates"]
        valid = ((g["type"] == F.lit("LineString"))
                 & (F.size(coords) >= 2)
                 & F.forall(coords, lambda c: (F.size(c) == 2) & c[0].isNotNull() & c[1].isNotNull()))
        return F.when(F.coalesce(valid, F.lit(False)),
                      F.transform(coords, lambda c: F.struct(c[0].alias("lon"), c[1].alias("lat"))))

    return F.transform(F.array(listed), lambda a: F.when(F.size(a) == 1, points(a[0])))[0]


def parse_ring(points_text: Column | str) -> Column:
    """A polygon ring 'lon,lat;lon,lat;...' as ``array<struct<lon, lat>>``."""
    pairs = F.split(_col(points_text), ";")
    return F.transform(pairs, lambda p: F.struct(
        F.split(p, ",")[0].cast("double").alias("lon"),
        F.split(p, ",")[1].cast("double").alias("lat")))


def inside_ring(lon: Column, lat: Column, ring: Column) -> Column:
    """Even-odd (ray casting) test of a point against a closed ring of points."""
    n = F.size(ring)
    edges = F.sequence(F.lit(0), n - 2)

    def crossing(acc, i):
        a = ring[i]
        b = ring[i + 1]
        straddles = (a["lat"] > lat) != (b["lat"] > lat)
        x_cross = F.try_divide((b["lon"] - a["lon"]) * (lat - a["lat"]), b["lat"] - a["lat"]) + a["lon"]
        hit = straddles & (lon < x_cross)
        return acc + F.when(hit, 1).otherwise(0)

    return F.when(n >= 4, F.pmod(F.aggregate(edges, F.lit(0), crossing), F.lit(2)) == 1) \
        .otherwise(F.lit(False))


def line_to_geojson(line: Column | str) -> Column:
    """Feed point list ``array<struct<x, y>>`` as compact GeoJSON LineString text.

    Numbers are written as in the jam history, so that a segment has the same
    text in both: see :func:`decimal_text`.
    """
    # Each number is turned into text once, then padded.
    texts = F.transform(_col(line), lambda p: F.array(p["x"].cast("string"), p["y"].cast("string")))
    coords = F.transform(texts, lambda p: F.concat(F.lit("["), padded_decimal(p[0]), F.lit(","), padded_decimal(p[1]), F.lit("]")))
    return F.concat(F.lit('{"type":"LineString","coordinates":['),
                    F.array_join(coords, ","), F.lit("]}"))


def decimal_text(x: Column, decimals: int = 6) -> Column:
    """Shortest decimal that reads back as the same double, without exponent, with at least ``decimals`` decimals."""
    return padded_decimal(x.cast("string"), decimals)


def padded_decimal(text: Column, decimals: int = 6) -> Column:
    """The text of a double without exponent, with at least ``decimals`` decimals."""
    plain = F.rpad(text, F.greatest(F.length(text), F.instr(text, ".") + decimals), "0")
    # Spark writes numbers below 0.001 and from 10 million up as <digit>.<digits>E<exponent>.
    exponent = F.regexp_extract(text, r"E(-?\d+)", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(text, r"^-|\.|E.*", ""), r"(?<=.)0+$", "")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    small = F.concat(F.lit("0."), F.rpad(F.concat(F.repeat(F.lit("0"), -exponent - 1), digits), F.greatest(F.length(digits) - exponent - 1, F.lit(decimals)), "0"))
    part = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(F.rpad(digits, exponent + 1, "0"), F.lit("."), F.rpad(part, F.greatest(F.length(part), F.lit(decimals)), "0"))
    return F.when(~text.contains("E"), plain).otherwise(F.concat(sign, F.when(exponent < 0, small).otherwise(large)))
