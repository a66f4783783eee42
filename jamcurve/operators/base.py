"""Per-segment base rows: mean jam length per bucket, street and geometry.

Both severity categories come out of one aggregation: the '3-4-5' mean over
all deduplicated rows and the '4-5' mean over the level 4-5 rows are kept as
separate sums and counts of the same group and split into two rows only after
the shuffle, so the deduplicated rows are shuffled once, not twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcurve.functions import timefn as tf

CATEGORY_ALL = "3-4-5"
CATEGORY_SEVERE = "4-5"
CATEGORIES = (CATEGORY_ALL, CATEGORY_SEVERE)

BASE_KEYS = ["category", "bucket", "new_street", "street", "line_geojson"]
BASE_COLUMNS = ["category", "bucket", "new_street", "street", "line_geojson",
                "length_km", "week", "weekday", "time_hm"]


def segment_base(deduped: DataFrame, minutes: int = 30, in_time_order: bool = False) -> DataFrame:
    """Base rows with an internal ``bucket_us`` (local microseconds) key.

    ``deduped`` carries ``ts_us, line_geojson, street, new_street, level,
    length``.  ``length_km`` is the mean length (nulls ignored) / 1000, null
    when every length of the group is null.  With ``in_time_order`` the rows are
    dealt out by time, so that those of a day can be written without another shuffle.
    """
    severe = F.col("level") >= 4
    bucketed = deduped.withColumn("bucket_us", tf.round_micros("ts_us", minutes))
    if in_time_order:
        bucketed = bucketed.repartitionByRange("bucket_us", "line_geojson")
    grouped = (bucketed
               .groupBy("bucket_us", "new_street", "street", "line_geojson")
               .agg(F.sum("length").alias("sum_all"),
                    F.count("length").alias("n_all"),
                    F.sum(F.when(severe, F.col("length"))).alias("sum_45"),
                    F.count(F.when(severe, F.col("length"))).alias("n_45"),
                    F.count(F.when(severe, F.lit(1))).alias("rows_45")))
    per_category = F.array(
        F.struct(F.lit(CATEGORY_ALL).alias("category"),
                 (F.try_divide(F.col("sum_all"), F.col("n_all")) / 1000.0).alias("length_km")),
        F.when(F.col("rows_45") > 0,
               F.struct(F.lit(CATEGORY_SEVERE).alias("category"),
                        (F.try_divide(F.col("sum_45"), F.col("n_45")) / 1000.0).alias("length_km"))))
    return (grouped
            .select("bucket_us", "new_street", "street", "line_geojson",
                    F.explode(per_category).alias("c"))
            .where(F.col("c").isNotNull())
            .select(F.col("c.category").alias("category"), "bucket_us", "new_street",
                    "street", "line_geojson", F.col("c.length_km").alias("length_km")))


def with_calendar(base: DataFrame) -> DataFrame:
    """Add the output columns derived from ``bucket_us``: bucket, week, weekday, time_hm."""
    week = tf.weekday_number("bucket_us")
    return (base
            .withColumn("bucket", tf.ntz_from_micros("bucket_us"))
            .withColumn("week", week)
            .withColumn("weekday", tf.day_class(week))
            .withColumn("time_hm", tf.hm_label("bucket_us")))


def present_base(base: DataFrame) -> DataFrame:
    """The public base columns, in order."""
    return with_calendar(base).select(*BASE_COLUMNS)
