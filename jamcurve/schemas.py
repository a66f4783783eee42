"""Explicit schemas of every input table and of the feed document.

Sources are always read with these schemas, never by inference, so that a
file with a missing or re-typed column fails loudly instead of silently
changing the meaning of a query.
"""

from pyspark.sql import types as T

JAMS = T.StructType([
    T.StructField("pub_utc_date", T.TimestampType()),
    T.StructField("jam_uuid", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("speed_kmh", T.DoubleType()),
    T.StructField("delay_s", T.IntegerType()),
    T.StructField("road_type", T.IntegerType()),
    T.StructField("line_geojson", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

FEED_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("zone", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

STREET_ALIASES = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("new_street", T.StringType()),
    T.StructField("street", T.StringType()),
])

STREET_OPTIONS = T.StructType([
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
])

REGION_CENTERS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("city_la", T.DoubleType()),
    T.StructField("city_lo", T.DoubleType()),
    T.StructField("mpbx_center", T.DoubleType()),
])

ZONES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("points", T.StringType()),
])

BASELINE_SLOTS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("time_hm", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("mean_m10", T.DoubleType()),
    T.StructField("mean_p10", T.DoubleType()),
])

OBSERVED_SLOWNESS = T.StructType([
    T.StructField("obs_date", T.DateType()),
    T.StructField("slot", T.StringType()),
    T.StructField("km", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])

CORRIDORS = T.StructType([
    T.StructField("new_street", T.StringType()),
    T.StructField("corridor", T.StringType()),
])

TABLES = {
    "jams": JAMS,
    "feed_docs": FEED_DOCS,
    "street_aliases": STREET_ALIASES,
    "street_options": STREET_OPTIONS,
    "region_centers": REGION_CENTERS,
    "zones": ZONES,
    "baseline_slots": BASELINE_SLOTS,
    "observed_slowness": OBSERVED_SLOWNESS,
    "corridors": CORRIDORS,
}

# A feed point as the feed writes it: x = longitude, y = latitude.
POINT = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])
LINE = T.ArrayType(POINT)

FEED_JAM = T.StructType([
    T.StructField("uuid", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("delay", T.IntegerType()),
    T.StructField("roadType", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("line", LINE),
])

# The feed document: only the fields the jobs use; others are ignored.
FEED_PAYLOAD = T.StructType([
    T.StructField("endTime", T.StringType()),
    T.StructField("endTimeMillis", T.LongType()),
    T.StructField("jams", T.ArrayType(FEED_JAM)),
])

# A GeoJSON geometry as text: type plus a list of [lon, lat] pairs.
GEOJSON_LINE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.ArrayType(T.DoubleType()))),
])
