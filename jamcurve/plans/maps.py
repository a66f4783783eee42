"""Map data of a period: affected segments, their points, centres, polyline export, zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve.functions import geo, tiles
from jamcurve.functions import timefn as tf
from jamcurve.operators import profile, sequence
from jamcurve.operators.base import CATEGORY_ALL
from jamcurve.plans.common import DEFAULT_END, DEFAULT_START, period_segment_base, segment_base
from jamcurve.session import work_root
from jamcurve.sources import tables

# Side of the square grid cells used to pair points with candidate zones, in degrees.
ZONE_CELL_DEG = 0.05

# Zoom levels of the heat map; web maps end at these latitudes.
HEATMAP_ZOOMS = range(10, 17)
MAX_LATITUDE = 85.0


def map_segments(spark: SparkSession, root: str, start: str = DEFAULT_START,
                 end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Distinct affected geometries per street in the period, with their bucket count."""
    base = (period_segment_base(spark, root, start, end, stored_base=stored_base)
            .where(F.col("category") == CATEGORY_ALL))
    return (base.groupBy("new_street", "line_geojson")
            .agg(F.countDistinct("bucket_us").cast("int").alias("n_buckets")))


def _points(df: DataFrame) -> DataFrame:
    """Explode each row's parsed geometry into (pos, lon, lat) rows; bad texts give none."""
    return (df.select("*", F.posexplode(geo.linestring_points("line_geojson")).alias("pos", "p"))
            .withColumn("lon", F.col("p.lon")).withColumn("lat", F.col("p.lat")).drop("p"))


def map_points(spark: SparkSession, root: str, start: str = DEFAULT_START,
               end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Ordered points (lat, lon) of every distinct affected geometry of the period."""
    geoms = map_segments(spark, root, start, end, stored_base).select("line_geojson").distinct()
    return _points(geoms).select("line_geojson", F.col("pos").cast("int").alias("pos"), "lon", "lat")


def map_center(spark: SparkSession, root: str, start: str = DEFAULT_START,
               end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Mean latitude of the points of each street's distinct affected segments.

    Each (street, segment) row is parsed in place, so no join between
    segments and points is needed.
    """
    segs = map_segments(spark, root, start, end, stored_base).select("new_street", "line_geojson")
    pts = segs.select("new_street", F.explode_outer(geo.linestring_points("line_geojson")).alias("p"))
    return (pts.groupBy("new_street")
            .agg(F.avg("p.lat").alias("center_lat"), F.count("p").alias("n_points")))


def map_polyline_export(spark: SparkSession, root: str, start: str = DEFAULT_START,
                        end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Each street's segments as one point sequence with a null separator after every line.

    Segments are numbered per street in text order by a running sum of their
    sizes (points + separator), so every point gets its row number without a
    global sort of all points; the running sum is computed slice by slice, so a
    street with very many segments is spread over many tasks.
    """
    # A segment that does not parse has size 0 and explodes to nothing (concat
    # with a null array is null); no filter on the parse result is needed, which
    # Catalyst would push below the aggregation and evaluate on every base row.
    segs = map_segments(spark, root, start, end, stored_base).select("new_street", "line_geojson")
    pts = geo.linestring_points("line_geojson")
    sized = segs.withColumn("n", F.when(pts.isNull(), F.lit(0)).otherwise(F.size(pts) + 1).cast("long"))
    numbered = sequence.running_offsets(sized, "new_street", "line_geojson", "n")
    rows = F.concat(F.transform(geo.linestring_points("line_geojson"),
                                lambda p: F.struct(p["lat"].alias("lat"), p["lon"].alias("lon"))),
                    F.array(F.struct(F.lit(None).cast("double").alias("lat"),
                                     F.lit(None).cast("double").alias("lon"))))
    points = numbered.select("new_street", "offset", F.posexplode(rows).alias("pos", "p"))
    return points.select("new_street", (F.col("offset") + F.col("pos") + 1).cast("long").alias("row_no"),
                         F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))


def zone_cells(zones: DataFrame, cell_deg: float = ZONE_CELL_DEG) -> DataFrame:
    """Grid cells covered by each zone's bounding box, with the zone's ring.

    Joining points to zones on the cell is an equi-join: each point meets only
    the zones whose box covers its cell, and the exact ring test runs on those
    candidates alone.
    """
    ring = geo.parse_ring("points")
    z = zones.select(F.col("name").alias("zone"), ring.alias("ring"))
    lons = F.transform("ring", lambda p: p["lon"])
    lats = F.transform("ring", lambda p: p["lat"])
    z = z.select("zone", "ring",
                 F.floor(F.array_min(lons) / cell_deg).alias("x0"), F.floor(F.array_max(lons) / cell_deg).alias("x1"),
                 F.floor(F.array_min(lats) / cell_deg).alias("y0"), F.floor(F.array_max(lats) / cell_deg).alias("y1"))
    return (z.withColumn("cx", F.explode(F.sequence("x0", "x1")))
            .withColumn("cy", F.explode(F.sequence("y0", "y1")))
            .select("zone", "ring", "cx", "cy"))


def tag_zones(points: DataFrame, cells: DataFrame, lon: str = "lon", lat: str = "lat",
              cell_deg: float = ZONE_CELL_DEG) -> DataFrame:
    """Rows of ``points`` paired with every zone whose ring contains (lon, lat), even-odd rule.

    ``cells`` comes from :func:`zone_cells` with the same ``cell_deg``.
    """
    keyed = points.withColumn("cx", F.floor(F.col(lon) / cell_deg)) \
        .withColumn("cy", F.floor(F.col(lat) / cell_deg))
    joined = keyed.join(cells, ["cx", "cy"], "inner")
    return joined.where(geo.inside_ring(F.col(lon), F.col(lat), F.col("ring"))) \
        .drop("cx", "cy", "ring")


def zone_tag(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct parsing jam geometry with the feed zones containing its first point."""
    geoms = tables.read_table(spark, root, "jams").select("line_geojson").distinct()
    # The first point comes out of a generator over the parsed points, so the
    # texts are parsed after the distinct (one parse per geometry) and texts
    # that do not parse simply yield no row.
    first = (geoms.select("line_geojson", F.explode(F.slice(geo.linestring_points("line_geojson"), 1, 1))
                          .alias("p"))
             .select("line_geojson", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat")))
    cells = tables.broadcast_if_small(zone_cells(tables.read_table(spark, root, "zones")))
    return tag_zones(first, cells).select("line_geojson", "zone")


def first_point_zones(geoms: DataFrame, cells: DataFrame) -> DataFrame:
    """(line_geojson, zone) for distinct geometry texts whose first point lies in a zone."""
    first = (geoms.select("line_geojson", F.explode(F.slice(geo.linestring_points("line_geojson"), 1, 1))
                          .alias("p"))
             .select("line_geojson", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat")))
    return tag_zones(first, cells).select("line_geojson", "zone")


def zone_profile(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str | None = DEFAULT_END,
                 stored_base: str | None = None) -> DataFrame:
    """Congestion profile of each feed zone for a period (category 3-4-5, all days).

    A segment belongs to every zone containing its first point; each zone's
    profile is the three-step profile over its segments' base rows.  Segments
    are tagged once per distinct geometry, then joined back to the base rows.
    """
    work_root(spark)   # the checkpoint folder must be set
    # The base rows feed both the tagging of their geometries and the profile;
    # they are checkpointed once so the history is scanned and deduplicated once.
    base = (period_segment_base(spark, root, start, end, stored_base=stored_base)
            .where(F.col("category") == CATEGORY_ALL)
            .select("bucket_us", "new_street", "line_geojson", "length_km")
            .checkpoint())
    cells = tables.broadcast_if_small(zone_cells(tables.read_table(spark, root, "zones")))
    tags = first_point_zones(base.select("line_geojson").distinct(), cells)
    return profile.three_step(base.join(tags, "line_geojson"), ["zone"]).select("zone", "time_hm", "length_km")


def heatmap_tiles(spark: SparkSession, root: str, zooms: range = HEATMAP_ZOOMS, stored_base: str | None = None) -> DataFrame:
    """The history's congested kilometres per web map tile, for each category, day class and zoom level.

    A segment's kilometres are spread evenly along its line as drawn on the
    map.  Lines are cut at the deepest zoom only; a tile of a lower zoom is the
    sum of the four below it, so all zooms have the same total.  Segments that
    do not parse or leave the map are left out.
    """
    base = segment_base(spark, root, 30, stored_base=stored_base).where("length_km is not null")
    day = tf.day_class(tf.weekday_number("bucket_us"))
    # Each geometry is parsed and cut once, for its at most four sums.
    sums = base.groupBy("line_geojson", "category", day.alias("weekday")).agg(F.sum("length_km").alias("km"))
    lines = sums.groupBy("line_geojson").agg(F.collect_list(F.struct("category", "weekday", "km")).alias("sums"))
    drawn = lines.select("sums", F.explode(F.array(geo.linestring_points("line_geojson"))).alias("points")).where(
        F.forall("points", lambda p: (F.abs(p["lon"]) < 180.0) & (F.abs(p["lat"]) <= MAX_LATITUDE)))
    shares = tiles.line_shares(drawn, zooms[-1]).select("x", "y", "share", F.inline("sums"))
    deepest = shares.groupBy("category", "weekday", "x", "y").agg(F.sum(F.col("km") * F.col("share")).alias("km"))
    levels = F.explode(F.array(*(F.struct(F.lit(z).alias("zoom"), F.shiftright("x", zooms[-1] - z).alias("x"), F.shiftright("y", zooms[-1] - z).alias("y")) for z in zooms)))
    return (deepest.select("category", "weekday", levels.alias("t"), "km").groupBy("category", "weekday", "t.zoom", "t.x", "t.y")
            .agg(F.sum("km").alias("km")))
