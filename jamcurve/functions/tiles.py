"""Web map tiles: points on the spherical Mercator map, and lines spread over the tiles they cross."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_x(lon: Column, zoom: int) -> Column:
    """Distance from the map's west edge, in tiles."""
    return (lon + 180.0) / 360.0 * float(1 << zoom)


def map_y(lat: Column, zoom: int) -> Column:
    """Distance from the map's north edge, in tiles."""
    return (1.0 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2.0 * float(1 << zoom)


def line_shares(lines: DataFrame, zoom: int, points: str = "points") -> DataFrame:
    """One row per tile that a stretch of a line crosses, with ``x``, ``y`` and ``share`` of the line's length on the map.

    ``points`` holds the line's (lon, lat) points, at least two; all other
    columns are kept.  The shares of a line add up to 1.  A line whose points
    all coincide lies wholly in their tile.
    """
    kept = [c for c in lines.columns if c != points]
    # Generators between the steps keep each position from being computed again at every use.
    placed = lines.select(*kept, F.explode(F.array(F.transform(points, lambda p: F.struct(
        map_x(p["lon"], zoom).alias("x"), map_y(p["lat"], zoom).alias("y"))))).alias("_at"))
    pairs = F.zip_with(F.slice("_at", 1, F.size("_at") - 1), F.slice("_at", 2, F.size("_at") - 1), lambda a, b: F.struct(
        a["x"].alias("x0"), a["y"].alias("y0"), (b["x"] - a["x"]).alias("dx"), (b["y"] - a["y"]).alias("dy"),
        F.hypot(b["x"] - a["x"], b["y"] - a["y"]).alias("length")))
    measured = placed.select(*kept, F.explode(F.array(pairs)).alias("_pairs")).select(
        "*", F.aggregate("_pairs", F.lit(0.0), lambda total, s: total + s["length"]).alias("_total"), F.size("_pairs").alias("_n"))
    stretches = measured.select(*kept, "_total", "_n", F.inline("_pairs")).select(
        *kept, "x0", "y0", "dx", "dy", F.when(F.col("_total") > 0, F.try_divide("length", "_total")).otherwise(1.0 / F.col("_n")).alias("_weight")).where("_weight > 0")
    # First the columns of tiles that a stretch crosses, then the tiles of each column.
    columns = _cut(stretches, "x", F.lit(0.0), F.lit(1.0)).withColumnsRenamed({"_from": "_west", "_to": "_east"})
    tiles = _cut(columns, "y", F.col("_west"), F.col("_east"))
    return tiles.select(*kept, "x", "y", (F.col("_weight") * (F.col("_to") - F.col("_from"))).alias("share")).where("share > 0")


def _cut(stretches: DataFrame, axis: str, since: Column, until: Column) -> DataFrame:
    """Cut the part ``since`` .. ``until`` (0 to 1) of each stretch at the tile edges of an axis; adds the tile number and ``_from``, ``_to``."""
    start, step = F.col(f"{axis}0"), F.col(f"d{axis}")
    a, b = start + step * since, start + step * until
    numbered = stretches.select("*", F.explode(F.sequence(F.floor(F.least(a, b)).cast("int"), F.floor(F.greatest(a, b)).cast("int"))).alias(axis))
    # Where the stretch meets the tile's two edges; a stretch along the axis meets none.
    low, high = F.try_divide(F.col(axis) - start, step), F.try_divide(F.col(axis) + 1 - start, step)
    return numbered.select("*", F.greatest(since, F.least(low, high)).alias("_from"), F.least(until, F.greatest(low, high)).alias("_to"))
